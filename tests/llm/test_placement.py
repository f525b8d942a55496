"""Shards, packed sequences and vector search."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from tickframe.llm import packing, sharding, vector_search

TEXTS = [None, "", "a", "same", "same", "naïve <|endoftext|> text", "word " * 3000, *[f"text {i} " * (i % 40) for i in range(200)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, "same", "again"), (None, "same", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string")


def test_shards_are_balanced_and_keep_equal_texts_together(docs):
    got = sharding.balanced_shards(docs, 4, rows_per_chunk=20).collect()
    slots, loads, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for row in got:
        slots[row["shard"]].append(row["slot"])
        loads[row["shard"]] += row["size"]
        homes[row["text_crc32"], row["size"]].add(row["shard"])
    assert len(got) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())
    rest = sorted(loads.values())[:3]  # one text fills a shard
    assert rest[-1] - rest[0] <= 400
    assert sharding.balanced_shards(docs.where("false"), 4).count() == 0


def test_every_token_is_packed_once(docs):
    from tokenizers import Tokenizer
    import os

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, fill = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, rows_per_chunk=50).collect():
        pieces[row["doc_id"]].append(row)
        fill[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted({(r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in pieces[doc_id]})
        assert sum(length for _, length, _, _ in own) == len(ids)
        for start, length, crc, total in own:
            assert crc == zlib.crc32(ids[start : start + length].tobytes()) and total == len(ids)
    for placed in fill.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(docs.where("false")).count() == 0


def test_patterns_waste_little():
    rng = np.random.default_rng(3)
    sizes, counts = np.unique(rng.integers(1, 513, 5000), return_counts=True)
    histogram = dict(zip(sizes.tolist(), counts.tolist(), strict=True))
    plan = packing.plan_sequences(histogram, 512)
    packed = defaultdict(int)
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 512
        for size, n in pattern.items():
            packed[size] += n * times
    assert packed == histogram
    assert sum(times for _, times in plan) <= 1.02 * (sizes * counts).sum() / 512 + 1


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 340)]  # ties
    odd = [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, [0.0] * 6), (405, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = vector_search.top_inner_products(table, table.where("vec_id % 20 = 0"), block_rows=100, query_rows=5)
    found = defaultdict(list)
    for row in got.orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    usable = [*vectors, (404, [0.0] * 6)]
    ids = np.array([v[0] for v in usable])
    whole = np.floor(np.array([v[1] for v in usable], np.float32).astype(float) * 1024).astype(int)
    for at in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[at]
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True) if i != ids[at])[:10]
        assert found[ids[at]] == [(i, -s) for s, i in best]
    assert set(found) == set(ids[ids % 20 == 0].tolist())
