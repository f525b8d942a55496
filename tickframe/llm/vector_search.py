"""Exact top-k inner products with a bit-sliced index.

The index keeps, for a block of rows, one bitmap per bit of each quantised
component.  A query's scores are the weighted sum of its components' slices,
added for all rows of a block at once with carry-save adders, and come out as
bit slices again.  The best rows are read from them from the most significant
slice downward; rows that are still tied at the boundary go by smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.llm.staging import staged

SCALE = 1024
TOP = 10

# Rows of one index block, and queries scored against a block by one task.
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096

INDEX_SCHEMA = "block long, dims int, bits int, rows int, lows binary, ids binary, slices binary"


def quantised(vector: Column) -> Column:
    """``floor(1024 * x)`` of each component as longs."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector exists and holds finite numbers only."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def slice_block(ids: np.ndarray, values: np.ndarray) -> dict:
    """Bit slices of a block: components are counted from their lowest value, so
    no slice holds a sign."""
    lows = values.min(axis=0)
    raised = (values - lows).astype(np.uint64)
    bits = max(1, int(raised.max()).bit_length())
    width = -(-len(ids) // 64) * 64
    slices = np.zeros((values.shape[1], bits, width // 8), np.uint8)
    for bit in range(bits):
        on = ((raised >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8).T
        slices[:, bit, : -(-len(ids) // 8)] = np.packbits(on, axis=1, bitorder="little")
    return {
        "dims": values.shape[1], "bits": bits, "rows": len(ids), "lows": lows.tobytes(),
        "ids": ids.tobytes(), "slices": slices.tobytes(),
    }


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Index blocks of ``vectors`` (``vec_id``, ``vector`` of longs)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}  # by number of components
        made, first = 0, TaskContext.get().partitionId() << 32

        def block(rows: list) -> pa.RecordBatch:
            nonlocal made
            made += 1
            ids = np.array([r[0] for r in rows], np.int64)
            cells = slice_block(ids, np.array([r[1] for r in rows], np.int64)) | {"block": first + made}
            names = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([cells[n]], kind) for n, kind in zip(names, kinds, strict=True)], names=names
            )

        for batch in batches:
            flat, offsets = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
            for vec_id, low, high in zip(batch.column(0).to_pylist(), offsets[:-1], offsets[1:], strict=True):
                rows = waiting.setdefault(int(high - low), [])
                rows.append((vec_id, flat[low:high]))
                if len(rows) == block_rows:
                    yield block(waiting.pop(int(high - low)))
        for rows in waiting.values():
            yield block(rows)

    return vectors.select("vec_id", "vector").mapInArrow(build, INDEX_SCHEMA)


def add_slices(levels: dict[int, np.ndarray]) -> np.ndarray:
    """Sum of bitmaps by weight (a power of two), as slices from the lowest up.

    Three bitmaps of one weight become a sum of that weight and a carry of the
    next, until one bitmap is left of each weight."""
    total, weight = [], 0
    words = next(iter(levels.values())).shape[1]
    while levels:
        stack = levels.pop(weight, np.zeros((1, words), np.uint64))
        carries = []
        while len(stack) > 1:
            third = max(1, len(stack) // 3)
            a, b = stack[:third], stack[third : 2 * third]
            if len(stack) == 2:
                stack, carry = a ^ b, a & b
            else:
                c, differ = stack[2 * third : 3 * third], a ^ b
                carry = (a & b) | (differ & c)
                stack = np.concatenate([differ ^ c, stack[3 * third :]])
            carries.append(carry)
        total.append(stack[0])
        weight += 1
        if carries:
            levels[weight] = np.concatenate([*carries, *([levels[weight]] if weight in levels else [])])
    return np.array(total)


def best_rows(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores among ``allowed`` rows."""
    certain, tied = np.zeros_like(allowed), allowed
    for piece in scores[::-1]:
        higher = tied & piece
        count = int(np.bitwise_count(certain | higher).sum())
        if count > top:
            tied = higher
        else:
            certain, tied = certain | higher, tied & ~piece
            if count == top:
                tied = np.zeros_like(tied)
                break
    chosen, boundary = (np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (certain, tied))
    boundary = boundary[np.argsort(ids[boundary], kind="stable")][: top - len(chosen)]
    return np.concatenate([chosen, boundary])


def search_block(index: dict, query_id: int, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a block's best rows for one query."""
    ids, lows, slices = index["ids"], index["lows"], index["slices"]
    dims, bits, words = slices.shape
    size = np.abs(query)
    # A negative component adds the complement of its slices instead.
    constant = int((query * lows).sum()) - int(size[query < 0].sum()) * ((1 << bits) - 1)
    signed = index["complement"][query < 0], slices[query >= 0]
    weights = np.concatenate([size[query < 0], size[query >= 0]])
    ordered = np.concatenate(signed)
    levels: dict[int, list] = {}
    for shift in range(int(weights.max()).bit_length()):
        own = ordered[(weights >> shift) & 1 == 1]
        for bit in range(bits if len(own) else 0):
            levels.setdefault(shift + bit, []).append(own[:, bit])
    if levels:
        scores = add_slices({weight: np.concatenate(parts) for weight, parts in levels.items()})
    else:
        scores = np.zeros((1, words), np.uint64)
    allowed = np.zeros(words * 64, np.uint8)
    allowed[: len(ids)] = ids != query_id
    places = best_rows(scores, np.packbits(allowed, bitorder="little").view(np.uint64), ids, top)
    on = (scores[:, places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1)
    values = (on.astype(np.int64) << np.arange(len(scores))[:, None]).sum(axis=0)
    return ids[places], values + constant


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    top: int = TOP,
    block_rows: int = BLOCK_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """The ``top`` rows of ``vectors`` by inner product for each row of ``queries``.

    Both tables have an id and a vector; components are quantised to
    ``floor(1024 * x)`` and scores are exact integers.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  A query
    never finds rows with its own id, nor rows with another number of components.
    Rows with a null id and vectors that are null, empty or hold a null or
    non-finite component take no part.  Rows repeated with the same id and vector
    count once in either table, so no neighbour takes two ranks.
    """

    def prepared(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        return df.where(F.col(id_column).isNotNull() & usable(vector)).select(
            F.col(id_column).cast("long").alias("vec_id"), quantised(vector).alias("vector")
        ).distinct()

    index = staged(build_index(prepared(vectors), block_rows), "vector-index")
    asked = staged(prepared(queries), "vector-queries")
    groups = 1 + asked.count() // query_rows
    packs = asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("pack")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    )
    # Each index block meets each pack of queries in a row of its own.
    every_pack = F.explode(F.expr(f"sequence(0L, {groups - 1}L)"))
    meetings = index.select("block", every_pack.alias("pack")).join(packs, "pack")
    work = index.join(meetings, "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                slices = np.frombuffer(row["slices"], np.uint64).reshape(row["dims"], row["bits"], -1)
                index = {
                    "ids": np.frombuffer(row["ids"], np.int64), "lows": np.frombuffer(row["lows"], np.int64),
                    "slices": slices, "complement": ~slices,
                }
                found = []
                for query in row["queries"]:
                    if len(query["vector"]) == row["dims"]:
                        ids, scores = search_block(index, query["vec_id"], np.array(query["vector"], np.int64), top)
                        found.append((np.full(len(ids), query["vec_id"]), ids, scores))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"]
                    )

    best = work.select("dims", "bits", "lows", "ids", "slices", "queries").mapInArrow(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )
