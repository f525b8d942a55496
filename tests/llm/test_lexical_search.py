"""Ranked search against scoring every document.  All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tickframe.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, best):
    found = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, words = len(found), sum(sum(c.values()) for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    result = []
    for item, text in set(items):
        scores = []
        for doc, counts in found:
            m = 10 + 90 * sum(counts.values()) * n_docs // words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in set(terms(text)) if counts[t]
            )
            if score > 0:
                scores.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(result)


@pytest.mark.parametrize("block, ranges", [(1 << 15, 256), (7, 1)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, block, ranges):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "RANGES", ranges)
    rng = random.Random(11)
    vocabulary = ["a", "B", "b", "é", "É", "x1", "0", "\U0001f600", "ab", "zu", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return "".join(w + rng.choice([" ", "-", "_", "\n", ", "]) for w in rng.choices(vocabulary, weights, k=n))

    docs = [(i, text(rng.randrange(1, 40))) for i in range(300)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)]  # many equal scores
    docs += [(2000, None), (2001, ""), (2002, "--"), (2003, "a " * 100_000), (5, docs[5][1])]
    items = [(i, text(rng.randrange(1, 30))) for i in range(15)] + [(20, docs[3][1]), (20, docs[3][1]), (21, None), (22, "unseen")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for pack_bytes in (1 << 20, 300):
        got = lexical_search.ranked_documents(table, asked, pack_bytes=pack_bytes)
        assert sorted(tuple(r) for r in got.collect()) == plain_search(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "c d")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical_search.ranked_documents(docs.where("false"), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.where("false")).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.ranked_documents(docs, items).collect()] == [("x", 1, 1)]


def test_quadrants_hold_the_largest_impact():
    rng = np.random.default_rng(1)
    cells = np.unique(rng.integers(0, 50, (400, 2)), axis=0)
    values = rng.integers(1, 1000, len(cells))
    treap = lexical_search.build_treap(cells[:, 0], cells[:, 1], values)
    assert treap.largest[0] == values.max()
    for row in range(50):
        columns, sums = lexical_search.best_columns(treap, np.array([row]), np.array([3]), 1000)
        mine = cells[:, 0] == row
        assert dict(zip(columns, sums)) == dict(zip(cells[mine, 1], 3 * values[mine]))
