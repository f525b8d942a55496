"""Best documents for queries of many words, with a K2-treap over terms and documents.

Documents are indexed in blocks.  A block is a grid with a row for each query term
and a column for each document; a cell holds the impact of the term in the
document.  The grid is cut into quadrants again and again; only quadrants with
entries are stored, level by level, each with the largest impact inside it.

A query follows the rows of all its terms at once.  It holds ranges of columns, and
the largest impacts of its terms in a range bound the score of every document in
it.  The ranges with the highest bounds are halved first, and ranges below the
best documents found so far are never opened, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.llm.staging import map_texts, staged

BEST = 10

# Documents and postings of a block at most.
BLOCK_DOCUMENTS = 1 << 15
BLOCK_POSTINGS = 1 << 22

# Stands for a null id inside a block.
NO_ID = -(1 << 63)

# Query text searched in one pass over the documents; more queries take more passes.
PACK_BYTES = 16 << 20

# Ranges halved in one step.
RANGES = 256

# Lower-cases A-Z; every ASCII sign but letters and digits parts terms.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def impacts(counts: np.ndarray, sizes: np.ndarray, documents: int, words: int) -> np.ndarray:
    """How much ``counts`` occurrences say in documents of ``sizes`` terms, before the
    weight of the term: frequent terms saturate, and long documents count less."""
    longer = 10 + 90 * sizes * documents // words
    return 1_000_000_000 * counts // (1000 * counts + 8 * longer)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass
class Treap:
    """Quadrants of all levels in one array, from the whole grid to single cells."""

    depth: int
    largest: np.ndarray  # largest impact inside each quadrant
    children: np.ndarray  # place of each of its four quadrants, or -1


def _interleaved(rows: np.ndarray, columns: np.ndarray, bits: int) -> np.ndarray:
    code = np.zeros(len(rows), np.int64)
    for bit in range(bits):
        code |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
    return code


def build_treap(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Treap:
    """Treap of a grid given by its filled cells."""
    depth = max(1, int(max(rows.max(), columns.max())).bit_length())
    code = _interleaved(rows, columns, depth)
    order = np.argsort(code)
    code, value = code[order], values[order]
    levels = [(value, np.full((len(code), 4), -1, np.int32))]
    for _ in range(depth):
        first = np.flatnonzero(np.concatenate([[True], code[1:] >> 2 != code[:-1] >> 2]))
        above = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(code))))
        children = np.full((len(first), 4), -1, np.int32)
        children[above, code & 3] = np.arange(len(code))
        value, code = np.maximum.reduceat(value, first), code[first] >> 2
        levels.append((value, children))
    levels.reverse()
    starts = np.cumsum([0] + [len(v) for v, _ in levels])
    for (_, children), start in zip(levels, starts[1:], strict=True):
        children[children >= 0] += start
    # One more quadrant without entries stands for every missing one.
    largest = np.concatenate([*(v for v, _ in levels), [0]])
    return Treap(depth, largest, np.vstack([*(c for _, c in levels), np.full((1, 4), -1, np.int32)]))


def best_columns(treap: Treap, rows: np.ndarray, weights: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns whose weighted sum over ``rows`` is above 0 and not below that of the
    column ranked ``best``, with their sums; all ties are returned."""
    cells = np.zeros((1, len(rows)), np.int32)
    level, column, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([np.iinfo(np.int64).max])
    found_columns, found_sums, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
    while len(bound):
        if len(bound) > RANGES:
            order = np.argpartition(-bound, RANGES)
            now, later = order[:RANGES], order[RANGES:]
        else:
            now, later = np.arange(len(bound)), np.arange(0)
        bit = rows >> (treap.depth - 1 - level[now])[:, None] & 1
        halves = [treap.children[cells[now], 2 * bit + side] for side in (0, 1)]
        cells = np.vstack([*halves, cells[later]])
        level = np.concatenate([level[now] + 1, level[now] + 1, level[later]])
        column = np.concatenate([2 * column[now], 2 * column[now] + 1, column[later]])
        bound = np.concatenate([*(treap.largest[half] @ weights for half in halves), bound[later]])
        ends = (level == treap.depth) & (bound >= least)
        if ends.any():
            found_columns, found_sums = np.append(found_columns, column[ends]), np.append(found_sums, bound[ends])
            if len(found_sums) >= best:
                least = max(1, -np.partition(-found_sums, best - 1)[best - 1])
            kept = found_sums >= least
            found_columns, found_sums = found_columns[kept], found_sums[kept]
        open_ = (level < treap.depth) & (bound >= least)
        cells, level, column, bound = cells[open_], level[open_], column[open_], bound[open_]
    return found_columns, found_sums


BLOCK_SCHEMA = "doc_ids array<long>, sizes array<long>, postings array<int>, terms array<int>, counts array<int>"


def index_blocks(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """One row for each block of documents: their ids and sizes in terms, how many
    ``postings`` each has, and the numbers and counts of the terms in ``numbers``."""

    def block(ids: list, sizes: list, found: list[dict[int, int]]) -> pa.RecordBatch:
        terms = [t for counts in found for t in counts]
        counts = [n for counts in found for n in counts.values()]
        columns = [(ids, pa.int64()), (sizes, pa.int64()), ([len(f) for f in found], pa.int32()), (terms, pa.int32()), (counts, pa.int32())]
        return pa.RecordBatch.from_arrays(
            [pa.array([values], pa.list_(kind)) for values, kind in columns],
            names=["doc_ids", "sizes", "postings", "terms", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, found, postings = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                terms = terms_of(text or b"")
                if not terms:
                    continue
                counts = Counter(map(numbers.get, terms))
                counts.pop(None, None)
                ids.append(NO_ID if doc_id is None else doc_id)
                sizes.append(len(terms))
                found.append(counts)
                postings += len(counts)
                if len(ids) >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                    yield block(ids, sizes, found)
                    ids, sizes, found, postings = [], [], [], 0
        if ids:
            yield block(ids, sizes, found)

    return map_texts(docs, run, BLOCK_SCHEMA)


def search_blocks(
    blocks: DataFrame, rows_of: np.ndarray, queries: list[np.ndarray], weights: np.ndarray, documents: int, words: int, best: int
) -> DataFrame:
    """The best documents of each block for each query: ``query``, ``doc_id``, ``score``.

    ``rows_of`` gives the grid's row of every term number; ``weights`` go by row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, sizes, postings, terms, counts = (c[at].values.to_numpy() for c in batch.columns)
                if not len(terms):
                    continue
                # Neighbouring columns hold documents of like size, so that bounds are close.
                order = np.lexsort([ids, sizes])
                column = np.empty(len(ids), np.int64)
                column[order] = np.arange(len(ids))
                values = impacts(counts.astype(np.int64), np.repeat(sizes, postings), documents, words)
                treap = build_treap(rows_of[terms], np.repeat(column, postings), values)
                found = []
                for query, rows in enumerate(queries):
                    rows = rows[rows < 1 << treap.depth]
                    columns, sums = best_columns(treap, rows, weights[rows], best)
                    docs = ids[order[columns]]
                    first = np.lexsort([docs, -sums])[:best]
                    found.append((np.full(len(first), query), docs[first], sums[first]))
                query, docs, sums = (np.concatenate(c) for c in zip(*found, strict=True))
                columns = [pa.array(query), pa.array(docs, mask=docs == NO_ID), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return blocks.mapInArrow(run, "query long, doc_id long, score long")


def _search(docs: DataFrame, texts: list[str | None], best: int) -> DataFrame:
    """``query`` (place in ``texts``), ``doc_id`` and ``score`` of each block's best documents."""
    terms = [set(terms_of((text or "").encode("utf-8", "surrogatepass"))) for text in texts]
    numbers = {term: number for number, term in enumerate(sorted(set().union(*terms)))}
    blocks = staged(index_blocks(docs, numbers), "term-index")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    count, documents, words = blocks.agg(F.count("*"), F.sum(F.size("doc_ids")), F.sum(size)).first()
    holding = dict(blocks.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # Rare terms lie next to each other, so that most quadrants around them are empty.
    by_rarity = sorted(range(len(numbers)), key=lambda term: holding.get(term, 0))
    rows_of = np.empty(len(numbers), np.int64)
    rows_of[by_rarity] = np.arange(len(numbers))
    weights = np.array([term_weight(documents or 0, holding.get(term, 0)) for term in by_rarity], np.int64)
    queries = [rows_of[[numbers[t] for t in found]] if found else np.empty(0, np.int64) for found in terms]
    return search_blocks(blocks.repartition(max(1, count)), rows_of, queries, weights, documents or 0, words or 1, best)


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    best: int = BEST,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """The ``best`` documents of all ``docs`` for each item: item id, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores go by id.

    Terms are runs of letters, digits and non-ASCII characters.  Only documents that
    share a weighty term with the item are ranked.  Null and empty texts have no
    terms: such documents are never found, such items find nothing.  Repeated
    documents are each ranked; repeated items are searched once.  Ids have to be
    whole numbers; a null id comes first among equals.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    asked = items.select(F.col(item_id_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text")).distinct()
    packs = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pack_bytes
    spark, results = docs.sparkSession, []
    for pack in range(packs):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(packs)) == pack).collect()
        if not rows:
            continue
        found = _search(chosen, [row["text"] for row in rows], best)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"query long, item_id {dict(asked.dtypes)['item_id']}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        results.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        empty = asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
        return empty.where(F.lit(False))
    return reduce(DataFrame.unionAll, results)
