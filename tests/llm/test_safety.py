"""Odd collections that the text operators have to survive.  All texts are made up."""

import os
import random
from types import FunctionType

import numpy as np
import pytest

from tickframe.llm import language_id, packing, page_text, secret_scan, simhash, toxicity


def test_documents_without_declared_languages_stay(spark):
    rows = [(i, f"This is an English text about number {i}", None, None) for i in range(100)] + [(100, "123", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert language_id.with_known_language(docs).count() == 100


def test_small_languages_count_if_asked(spark):
    texts = {"en": "the quick brown fox jumps over the lazy dog", "de": "der schnelle braune Fuchs springt über den faulen Hund"}
    rows = [(i, f"{texts[lang]} {lang}", lang, None) for i, lang in enumerate(["en"] * 30 + ["de"] * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert language_id.with_known_language(docs, least_documents=5).count() == 36


def test_nothing_to_compare(spark):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    assert simhash.near_duplicates(docs.where("false")).count() == 0
    assert simhash.near_duplicates(docs).first()["component_id"] == 1


def test_very_long_white_space_has_the_ids_of_its_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    named = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    mine = packing.load_tokenizer()
    rng = random.Random(1)
    for space in (" ", "\n", " \n", " "):
        text = "word" + space * 150_000 + rng.choice(["next", "\x1c", "."]) + " end"
        assert np.array_equal(packing.token_ids(mine, text)[:-1], named.encode(text, add_special_tokens=False).ids)
    assert len(packing.token_ids(mine, "a" + " " * 2_000_000 + "b")) > 2


def test_long_shared_lines_of_articles_stay(spark):
    quote = "A passage that many articles of this site quote is still part of what each of them says"
    pages = [(i, f"http://h.example/{i}", f"<article><p>{' '.join(f'own{i}word{k}' for k in range(60))}</p><p>{quote}</p><p>Share this</p></article>") for i in range(8)]
    got = page_text.page_texts(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert all(quote in r["text"] and "Share this" not in r["text"] for r in got)
    assert isinstance(page_text._sets_apart, FunctionType)  # only plain functions reach executors by value


def test_saved_chains_carry_no_session(spark):
    rows = [(i, "you idiot" if i % 3 == 0 else "good day", float(i % 3 == 0)) for i in range(60)]
    chain = toxicity.fit_chain(spark.createDataFrame(rows, "doc_id long, text string, toxic double"), ["toxic"])
    assert not chain.models[0].hasSummary
    scores = toxicity.toxicity_scores(spark.createDataFrame([(1, "idiot"), (2, "day")], "doc_id long, text string"), chain)
    assert [r["p_toxic"] > 0.5 for r in scores.orderBy("doc_id").collect()] == [True, False]


def test_forest_is_measured_on_held_out_findings(spark):
    rng = random.Random(2)
    rows = [(k, [float(20 * k + rng.randrange(10))] * len(secret_scan.FEATURES)) for k in (0, 1) for _ in range(100)]
    rates = secret_scan.held_out_rates(spark.createDataFrame(rows, "label int, features array<double>"))
    assert rates["found"] > 0.9 and rates["false_alarms"] < 0.1


def test_session_settings_stay(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    simhash.near_duplicates(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")).count()
    assert spark.conf.get(name) == before
