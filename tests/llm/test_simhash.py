"""Fingerprints and components against direct calculation."""

import random

import numpy as np
import xxhash

from tickframe.llm import simhash
from tickframe.llm.components import connected_components


def slow_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(marks):
    parent = {m: m for m in marks}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= 4:
                parent[root(a)] = root(b)
    return {m: root(m) for m in parent}


def test_components_equal_all_pairs_even_when_buckets_are_split(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "one", "One two", "É a b c d"]
    for _ in range(40):
        words = [rng.choice(vocabulary) for _ in range(120)]
        for _ in range(4):  # near copies with one word changed
            words[rng.randrange(120)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, "one", 9), (None, "one", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")
    marks = {i: slow_fingerprint(t) for i, t, _ in rows}
    roots = slow_components(set(marks.values()))
    smallest = {}
    for i, mark in marks.items():
        if i is not None:
            smallest[roots[mark]] = min(i, smallest.get(roots[mark], i))
    for limit in (20_000, 3):
        got = simhash.near_duplicates(docs, bucket_limit=limit).collect()
        assert len(got) == len(rows)
        for row in got:
            assert row["fingerprint"] == f"{marks[row['doc_id']]:016x}"
            assert row["component_id"] == smallest[roots[marks[row["doc_id"]]]]


def test_thresholds_cover_the_distance():
    both = np.full((64, 64), 250.0)
    np.fill_diagonal(both, 500.0)
    for total in (1000, 10_000_000):
        plan = simhash.search_plan(total, both, 4)
        assert sum(threshold + 1 for _, threshold in plan) == 5


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e", "x"), (2, "A b c d e", "y"), (3, "other words are here now", None), (3, "other words are here now", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    assert simhash.without_near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert all(found[i] == 0 for i in range(1, 61)) and found[101] == 100
