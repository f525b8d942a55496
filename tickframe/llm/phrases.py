"""Phrases that occur more often than their parts would by chance.

Counts travel in bundles: a task deals the phrases it has counted into a fixed number
of parts and passes on one row for each, so its rows do not multiply with the
different words that phrases begin with.  The bundles of one part are merged phrase by
phrase.

The texts are passed through once for each phrase length.  A phrase can only be
frequent if its first and its last words are, so each pass counts the
extensions of frequent phrases only.  Those are marked in a bitmap of fixed size,
whatever the size of the corpus: two phrases may share a mark, which costs a
needless count but never loses a phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.llm.staging import map_texts, staged

LEAST_COUNT = 100
MOST_WORDS = 5
BEST = 2_000
NO_LANGUAGE = "und"

# Bits of the bitmap that marks frequent phrases (8 MB).
MARK_BITS = 26

# Phrases counted by a task before it passes its bundles on.
ROWS_HELD = 2_000_000

# Phrases of a language are dealt into so many parts by their first word, which keeps
# those that begin alike together and compresses well.  After a very common word the
# second one counts too, as no part could hold them all.
PARTS = 256
COMMON_SHARE = 100  # a word is common if it makes up at least a hundredth of a language

# Bundles written out at a time; their phrases are only then spelt out.
BUNDLES_PER_BATCH = 64

_END = b"\xff"  # never part of UTF-8 text

# Lower-cases A-Z, turns signs that end a piece into the end mark and tabs into spaces.
_SIGNS = bytes(
    b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)
)


def split_words(texts: list[bytes]) -> pa.Array:
    """The words of all texts in order, with an end mark between pieces."""
    signs = np.frombuffer(_END.join(texts).translate(_SIGNS), np.uint8)
    written = signs != 32
    ends = signs == 255
    starts = written.copy()
    starts[1:] &= ~written[:-1] | ends[1:] | ends[:-1]
    letters = signs[written]
    offsets = np.append(np.flatnonzero(starts[written]), len(letters)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word, from its first and last eight bytes and its length.

    Equal words have equal hashes everywhere; different words may share one."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    eight = np.ndarray(len(letters) + 1, "<u8", np.append(letters, np.zeros(8, np.uint8)), strides=(1,))
    start, end = offsets[:-1], offsets[1:]
    size = end - start
    head = eight[start] & _FIRST_BYTES[np.minimum(size, 8)]
    tail = eight[np.maximum(start, end - 8)] & _FIRST_BYTES[np.minimum(size, 8)]
    return _mixed(_mixed(size.astype(np.uint64), head), tail)


_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _mixed(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(29)) ^ more) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(32))


class Words(dict):
    """Numbers of the words a task has counted, from 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbers_of(self, words: pa.Array) -> np.ndarray:
        coded = words.dictionary_encode()
        known = np.fromiter(map(self.__getitem__, coded.dictionary.to_pylist()), np.int32, len(coded.dictionary))
        return known[coded.indices.to_numpy()] if len(known) else np.empty(0, np.int32)


def marks_of(group: str, parts: list[np.ndarray]) -> np.ndarray:
    """Place in the bitmap of each phrase, given the hashes of its words in order."""
    mixed = np.full(len(parts[0]), xxhash.xxh3_64_intdigest(group), np.uint64)
    for part in parts:
        mixed = _mixed(mixed, part)
    return mixed & np.uint64((1 << MARK_BITS) - 1)


def _marked(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _summed(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of word numbers with the sum of their counts."""
    names = [str(i) for i in range(rows.shape[1])]
    table = pa.table([*(pa.array(rows[:, i]) for i in range(rows.shape[1])), pa.array(counts)], names=[*names, "n"])
    grouped = table.group_by(names, use_threads=False).aggregate([("n", "sum")])
    return np.column_stack([grouped[name].to_numpy() for name in names]), grouped["n_sum"].to_numpy()


def _bundles(
    groups: list[str], words: Words, rows: np.ndarray, counts: np.ndarray, common: frozenset[bytes]
) -> Iterator[pa.RecordBatch]:
    """One row for each language and part, with its phrases, joined by line feeds, and
    their counts."""
    known = pa.array(list(words), pa.large_binary())
    hashes = word_hashes(known)
    dealt = hashes[rows[:, 1]]
    if rows.shape[1] > 2:
        spread = np.fromiter((word in common for word in words), bool, len(words))[rows[:, 1]]
        dealt[spread] = _mixed(dealt[spread], hashes[rows[spread, 2]])
    part = (dealt % np.uint64(PARTS)).astype(np.int32)
    order = np.lexsort([*rows.T[-2:0:-1], part, rows[:, 0]])
    rows, part, counts = rows[order], part[order], counts[order]
    changes = (part[1:] != part[:-1]) | (rows[1:, 0] != rows[:-1, 0])
    edges = np.concatenate([[0], np.flatnonzero(changes) + 1, [len(rows)]])
    texts = known.cast(pa.large_string()).cast(pa.string())
    for at in range(0, len(edges) - 1, BUNDLES_PER_BATCH):
        here = edges[at : at + BUNDLES_PER_BATCH + 1]
        starts, span = here[:-1], slice(here[0], here[-1])
        spelt = pc.binary_join_element_wise(*(texts.take(pa.array(column)) for column in rows[span, 1:].T), " ")
        offsets = pa.array(here - here[0], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(groups, pa.string()).take(pa.array(rows[starts, 0])), pa.array(part[starts]),
                pc.binary_join(pa.ListArray.from_arrays(offsets, spelt), "\n"),
                pa.ListArray.from_arrays(offsets, pa.array(counts[span], pa.int32())),
            ],
            names=["lang", "part", "phrases", "n"],
        )


def _counter(length: int, bitmap: np.ndarray | None, common: frozenset[bytes] = frozenset()) -> Callable:
    """Task that counts phrases of ``length`` words whose shorter ones are marked."""

    def phrases(group: str, found: pa.Array, words: Words) -> np.ndarray:
        """The phrases that may be frequent, as rows of word numbers."""
        ends = np.frombuffer(found.buffers()[2], np.uint8)[np.frombuffer(found.buffers()[1], np.int64)[:-1]] == 255
        count = max(0, len(found) - length + 1)
        kept = ~np.logical_or.reduce([ends[k : k + count] for k in range(length)])
        if bitmap is not None and count:
            hashes = word_hashes(found)
            shorter = _marked(bitmap, marks_of(group, [hashes[k : k + count + 1] for k in range(length - 1)]))
            kept &= shorter[:-1] & shorter[1:]
        at = np.flatnonzero(kept)
        used = np.zeros(len(found), bool)
        for k in range(length):
            used[at + k] = True
        numbers = np.zeros(len(found), np.int32)
        numbers[used] = words.numbers_of(found.filter(pa.array(used)))
        return np.column_stack([numbers[at + k] for k in range(length)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[str, int] = {}
        words, held, waiting, size = Words(), None, [], 0
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for group, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                texts.setdefault(group, []).append(text)
            for group, found in texts.items():
                rows = phrases(group, split_words(found), words)
                code = np.full((len(rows), 1), groups.setdefault(group, len(groups)), np.int32)
                waiting.append(np.hstack([code, rows]))
                size += len(rows)
            if size >= ROWS_HELD:
                held, waiting, size = _joined(held, waiting), [], 0
                if len(held[1]) >= ROWS_HELD // 2 or len(words) >= ROWS_HELD:
                    yield from _bundles(list(groups), words, *held, common)
                    words, held = Words(), None
        if size or held:
            yield from _bundles(list(groups), words, *_joined(held, waiting), common)

    return run


def _joined(held: tuple[np.ndarray, np.ndarray] | None, waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    fresh = np.vstack(waiting) if waiting else held[0][:0]
    rows, counts = fresh, np.ones(len(fresh), np.int64)
    if held:
        rows, counts = np.vstack([held[0], fresh]), np.concatenate([held[1], counts])
    return _summed(rows, counts)


def phrase_counts(
    texts: DataFrame, length: int, bitmap: np.ndarray | None = None, common: frozenset[bytes] = frozenset()
) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, the occurrences of phrases of ``length`` words.

    ``texts`` has ``lang`` and ``text`` without nulls; phrases that begin with a
    ``common`` word are spread over all parts.  One shuffle moves the bundles;
    they are merged where they arrive."""
    schema = "lang string, part int, phrases string, n array<int>"
    bundles = map_texts(texts.select("lang", "text"), _counter(length, bitmap, common), schema)
    key = ["lang", "part"]
    phrase = F.split("phrases", "\n").alias("phrase")
    opened = bundles.repartition(*key).select(*key, F.explode(F.arrays_zip(phrase, "n")).alias("_e"))
    merged = opened.groupBy(*key, F.col("_e.phrase").alias("phrase")).agg(F.sum("_e.n").alias("a"))
    return merged.select("lang", "phrase", "a")


def phrase_bitmap(frequent: DataFrame, length: int) -> np.ndarray:
    """Bitmap of fixed size with the marks of all ``frequent`` phrases of ``length`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, places = np.array(batch.column(0).to_pylist()), np.empty(batch.num_rows, np.int64)
            for group in set(groups.tolist()):
                mine = batch.column(1).filter(pa.array(groups == group)).cast(pa.binary())
                hashes = word_hashes(split_words([b" ".join(mine.to_pylist())])).reshape(len(mine), length)
                places[groups == group] = marks_of(group, list(hashes.T))
            yield pa.RecordBatch.from_arrays([pa.array(places)], names=["place"])

    places = frequent.select("lang", "phrase").mapInArrow(run, "place long")
    cells = places.groupBy(F.shiftright("place", 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (MARK_BITS - 5), np.uint32)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    return bitmap.view(np.uint8)


def scored(candidates: DataFrame, frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """Add to each candidate its weakest cut: ``l`` and ``r``, the counts of the two
    parts, and ``score``.  Products are exact decimals of up to 38 digits."""
    words = F.split("phrase", " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("_left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("_right"),
    )
    left = frequent.select("lang", F.col("phrase").alias("_left"), F.col("a").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("_right"), F.col("a").alias("r"))
    counted = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).join(F.broadcast(totals), "lang")
    exact = {name: f"cast({name} as decimal(19,0))" for name in ("a", "n", "l", "r")}
    score = F.expr("(1000 * {a} * {n}) div ({l} * {r})".format(**exact))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n"))
    return counted.groupBy("lang", "phrase", "a").agg(weakest.alias("_cut")).select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.n", "_cut.score")


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    least_count: int = LEAST_COUNT,
    most_words: int = MOST_WORDS,
    best: int = BEST,
) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a`` (its
    count), ``l`` and ``r`` (those of the parts at its weakest cut), ``n`` (all
    words of the language) and ``score``, 1000 times the ratio of ``a`` to what
    chance would give.

    Phrases have 2 to ``most_words`` words and at least ``least_count`` occurrences,
    and none always occurs inside a longer one.  Null texts are empty, a null
    language is ``und``, repeated rows count as often as they occur, and a table
    without words has no phrases.  Ties go to the more frequent phrase, then to
    the smaller one by bytes.
    """
    texts = docs.select(
        F.coalesce(F.col(language_column).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    words = staged(phrase_counts(texts, 1), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    share = F.col("a") * COMMON_SHARE >= F.col("n")
    common = frozenset(row["phrase"].encode() for row in words.join(F.broadcast(totals), "lang").where(share).collect())
    lengths = [words.where(F.col("a") >= least_count)]
    for length in range(2, most_words + 1):
        counts = phrase_counts(texts, length, phrase_bitmap(lengths[-1], length - 1), common).where(F.col("a") >= least_count)
        lengths.append(staged(counts, f"phrase-counts-{length}"))
        if lengths[-1].isEmpty():
            break
    frequent = reduce(DataFrame.unionAll, lengths)
    candidates = reduce(DataFrame.unionAll, lengths[1:])
    # A phrase that always occurs inside a longer one does so inside one that is a word longer.
    inner = [F.regexp_replace("phrase", end, "") for end in (" [^ ]*$", "^[^ ]* ")]
    around = candidates.select("lang", F.explode(F.array(*inner)).alias("phrase"), F.col("a").alias("_longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    alone = candidates.join(around, ["lang", "phrase"], "left").where("_longer is null or _longer < a").drop("_longer")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(alone, frequent, totals).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
