"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per bit of a 64-bit hash: it is set when more than
half of the document's word shingles have it set.  Documents whose fingerprints
differ in few bits are linked, and linked documents form components.

Links are found with the generalised pigeonhole principle.  The 64 bits are
split into parts; each part gets its own threshold, and the thresholds are low
enough that two fingerprints within the distance limit must agree within the
threshold of some part.  Bits that tend to be set together share a part, and a
dynamic program picks the thresholds that cost the fewest probes and
candidates.  Every candidate is then verified on all 64 bits.

Only distinct fingerprints are compared, and a bucket of candidates returns a
spanning forest of its links, so a large group of copies never turns into all
of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.staging import map_texts, staged

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Shingles hashed at a time, which bounds the memory a very long text takes.
SHINGLES_PER_STEP = 1 << 18

# Fingerprints compared by one task; larger buckets are split into blocks and
# every pair of blocks is compared on its own.
BUCKET_LIMIT = 20_000

# Cost of shuffling one probe, in comparisons of two fingerprints.
PROBE_COST = 50.0

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit number.

    ASCII letters are lower-cased and words are separated by ASCII white space.
    A text with fewer words than a shingle is one shingle; a text without words
    (null included) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    set_bits = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for low in range(0, count, SHINGLES_PER_STEP):
        high = min(low + SHINGLES_PER_STEP, count)
        spans = zip(starts[low:high].tolist(), ends[low + size - 1 : high + size - 1].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
        octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        for k in range(8):
            set_bits[8 * k : 8 * k + 8] += np.bincount(octets[:, k], minlength=256) @ _BYTE_BITS
    majority = (2 * set_bits > count).astype(np.uint64)
    return int((majority << np.arange(BITS, dtype=np.uint64)).sum())


def with_fingerprints(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) per row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter(
                (fingerprint(text.as_py(), shingle_words) for text in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return map_texts(chosen, compute, "doc_id long, fingerprint long")


def bit_statistics(marks: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            bits = ((values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
            both += bits.T @ bits
            rows += len(values)
        counts = np.append(both.ravel(), rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["cell", "n"])

    cells = marks.select("fingerprint").mapInArrow(partial, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(BITS * BITS + 1)
    for row in cells.collect():  # 4,097 rows whatever the input
        counts[row["cell"]] = row["n"]
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def correlated_parts(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups, keeping correlated bits together."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0.0)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        seed = max(sorted(free), key=lambda bit: correlation[bit, sorted(free)].sum())
        group = [seed]
        free.remove(seed)
        while len(group) < size:
            nearest = max(sorted(free), key=lambda bit: correlation[bit, group].sum())
            group.append(nearest)
            free.remove(nearest)
        groups.append(sorted(group))
    return groups


def part_costs(total: int, both: np.ndarray, group: list[int], most: int) -> list[float]:
    """Estimated cost of searching one part with thresholds -1 (not at all) to ``most``."""
    share = np.diag(both)[group] / max(total, 1)
    distance = np.array([1.0])  # probability of each number of differing bits
    for differs in 2 * share * (1 - share):
        distance = np.convolve(distance, [1 - differs, differs])
    costs, probes = [0.0], 0
    for threshold in range(most + 1):
        probes += comb(len(group), threshold)
        candidates = total * total * distance[: threshold + 1].sum()
        costs.append(PROBE_COST * probes * total + candidates)
    return costs


def allocate_thresholds(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Cheapest thresholds whose sum is ``budget``, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold, more in enumerate(part, start=-1):
                candidate = (cost + more, [*chosen, threshold])
                if used + threshold not in step or candidate < step[used + threshold]:
                    step[used + threshold] = candidate
        best = step
    return best[budget]


def search_plan(total: int, both: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Parts of bits with the threshold each is searched with.

    Two fingerprints that exceed the threshold of every part differ in at least
    ``sum(threshold + 1)`` bits, so that sum has to be ``max_distance + 1``.
    """
    plans = []
    for parts in range(1, max_distance + 2):
        groups = correlated_parts(total, both, parts)
        costs = [part_costs(total, both, group, min(max_distance, 3)) for group in groups]
        try:
            cost, thresholds = allocate_thresholds(costs, max_distance + 1 - parts)
        except KeyError:
            continue
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def probes(marks: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """One row per fingerprint, part and value within the part's threshold."""
    keys = []
    for part, (group, threshold) in enumerate(plan):
        mask = _signed(sum(1 << bit for bit in group))
        for flips in range(threshold + 1):
            for chosen in combinations(group, flips):
                keys.append((part, mask, _signed(sum(1 << bit for bit in chosen))))
    table = F.array(*[F.struct(F.lit(p).alias("part"), F.lit(m).cast("long").alias("mask"), F.lit(f).cast("long").alias("flip")) for p, m, f in keys])
    return marks.select("fingerprint", F.explode(table).alias("k")).select(
        F.col("k.part").alias("part"),
        F.col("fingerprint").bitwiseAND(F.col("k.mask")).bitwiseXOR(F.col("k.flip")).alias("value"),
        (F.col("k.flip") == 0).alias("own"),
        "fingerprint",
    )


def link_forest(members: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """A spanning forest of the links among fingerprints: each yield links one
    fingerprint to several others.  A fingerprint that has been reached is not
    compared again, so tight groups take about one pass."""
    left = np.unique(members)
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            current = frontier.pop()
            near = np.bitwise_count(left ^ current) <= max_distance
            if near.any():
                found = left[near]
                yield int(current), found
                frontier.extend(found)
                left = left[~near]


def links(marks: DataFrame, max_distance: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within the distance."""
    total, both = bit_statistics(marks)
    if total < 2:
        return marks.sparkSession.createDataFrame([], "a long, b long")
    probed = probes(marks, search_plan(total, both, max_distance))
    crowded = (
        probed.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > bucket_limit)
        .select("part", "value", F.ceil(F.col("n") / bucket_limit).cast("int").alias("blocks"))
    )
    dealt = (
        probed.join(crowded, ["part", "value"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    buckets = (
        dealt.groupBy("part", "value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"), F.max("own").alias("own"))
        .where(F.col("own") & (F.size("members") > 1))
        .select("members")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values, offsets = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
            left, right = [], []
            for low, high in zip(offsets[:-1], offsets[1:], strict=True):
                for current, found in link_forest(values[low:high], max_distance):
                    left.append(np.full(len(found), current, np.uint64))
                    right.append(found)
            if left:
                a, b = np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return buckets.mapInArrow(verify, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Component of every document: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over links.

    Every row gets a row: null and empty texts have fingerprint 0 and are linked
    like any other, repeated rows are equal texts, and a component whose ids are
    all null has a null id.  Other columns are ignored.
    """
    marks = staged(with_fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = staged(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = connected_components(links(distinct, max_distance, bucket_limit))
    labelled = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return marks.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The document with the smallest id of every component, unchanged.

    Rows that repeat an id count as one document, of which one row stays.  Rows
    with a null id cannot be told apart and all stay.  Options are those of
    :func:`near_duplicates`."""
    found = staged(near_duplicates(docs, id_column, text_column, **options), "near-duplicates")
    copies = staged(found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_copy")).distinct(), "copies")
    kept = docs.join(copies, docs[id_column] == copies["_copy"], "left_anti")
    if found.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").isEmpty():
        return kept
    named, unnamed = kept.where(F.col(id_column).isNotNull()), kept.where(F.col(id_column).isNull())
    return named.dropDuplicates([id_column]).unionByName(unnamed)
