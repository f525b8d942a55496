"""Phrases against a plain count.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from tickframe.llm import phrases


def plain_collocations(rows, least, most, best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, most + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in found.items():
            inside = any(
                len(q) > len(phrase) and b >= a and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))
                for q, b in found.items()
            )
            if not inside:
                cuts = [(1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rng = random.Random(5)
    signs = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\x0b", ";"]
    words = ["a", "b", "A", "ä", "Ä", "the", "new", "york", "x y", "\x00", "\U0001f600", "a/b"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice(signs) for _ in range(n))

    rows = [(text(rng.randrange(60)), rng.choice(["en", "de", None, "und"])) for _ in range(200)]
    rows += [("New York City is big", "en")] * 30 + [(None, "en"), ("", None), ("...", "de"), ("word" * 50_000, "en"), (text(20_000), "fr")]
    table = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, phrase int, a string").repartition(5)
    for held, common in ((2_000_000, 1), (300, 100)):  # many partial bundles, and common words spread
        monkeypatch.setattr(phrases, "ROWS_HELD", held)
        monkeypatch.setattr(phrases, "COMMON_SHARE", common)
        got = phrases.collocations(table, least_count=8, best=50)
        assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows, 8, 5, 50)


def test_empty_tables_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    a, n, l, r = 7_000_000_000_001, 90_000_000_000_000_007, 9_000_000_000_011, 8_000_000_000_009
    one = spark.createDataFrame([("en", "x y", a)], "lang string, phrase string, a long")
    parts = spark.createDataFrame([("en", "x", l), ("en", "y", r)], "lang string, phrase string, a long")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    assert phrases.scored(one, parts, totals).first()["score"] == 1000 * a * n // (l * r)


def test_rows_of_counts_do_not_multiply_with_first_words():
    words = [f"w{i}" for i in range(20_000)]
    batch = pa.record_batch({"lang": ["en"], "text": [" ".join(words)]})
    made = pa.Table.from_batches(phrases._counter(2, None)(iter([batch])))
    assert made.num_rows <= 256
    assert sum(map(sum, made["n"].to_pylist())) == len(words) - 1
