"""Passages of benchmark items inside documents, found by winnowing.

Both sides are fingerprinted alike: of every ``WINDOW`` consecutive hashes of
``GRAM`` words the smallest is kept.  A run of ``SPAN`` shared words holds a
whole window of equal hashes, so both sides keep the same one and the run is
always found.  Documents are joined to the items on these fingerprints, and
every match is extended word by word; a stretch of at least ``SPAN`` equal
words, or a whole shorter item, counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.staging import map_texts

SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1

# Item text held by one pass over the documents; larger sets of items are dealt
# into blocks of this size, and the documents are passed through one after
# another.
BLOCK_BYTES = 32 << 20

_NEVER = np.uint64(2**64 - 1)

# Lower-cases ASCII letters and turns every other ASCII sign but digits into a
# space; bytes of all other characters stay and belong to words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of digits, letters and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive word numbers; a run with an
    unknown word (number 0) gets the largest hash."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed, known = np.zeros(count, np.uint64), np.ones(count, bool)
    for k in range(size):
        part = words[k : k + count]
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + part
        known &= part != 0
        mixed ^= mixed >> np.uint64(29)
    return np.where(known, mixed, _NEVER)


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that are the smallest of some window."""
    if len(hashes) < WINDOW:
        return np.empty(0, np.int64)
    count = len(hashes) - WINDOW + 1
    least = hashes[:count]
    for k in range(1, WINDOW):
        least = np.minimum(least, hashes[k : k + count])
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), least, np.zeros(WINDOW - 1, np.uint64)])
    highest = padded[: len(hashes)]
    for k in range(1, WINDOW):
        highest = np.maximum(highest, padded[k : k + len(hashes)])
    return np.flatnonzero((highest == hashes) & (hashes != _NEVER))


class ItemIndex:
    """Fingerprints of a block of items."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.numbers: dict[bytes, int] = {}
        self.texts: list[np.ndarray] = []
        self.item_ids: list[list] = []  # items with equal words are searched once
        known: dict[bytes, int] = {}
        for item_id, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)], np.uint64)
            if len(words):
                place = known.setdefault(words.tobytes(), len(self.texts))
                if place == len(self.texts):
                    self.texts.append(words)
                    self.item_ids.append([])
                self.item_ids[place].append(item_id)
        places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for text, words in enumerate(self.texts):
            size = GRAM if len(words) >= SPAN else len(words)
            hashes = gram_hashes(words, size)
            for at in winnow(hashes) if len(words) >= SPAN else [0]:
                places[size if len(words) < SPAN else 0][int(hashes[at])].append((text, int(at)))
        self.places = {size: dict(found) for size, found in places.items()}
        self.sorted = {size: np.sort(np.array(list(found), np.uint64)) for size, found in self.places.items()}

    def _hits(self, size: int, hashes: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        table, found = self.sorted[size], hashes[at]
        nearest = table[np.minimum(np.searchsorted(table, found), len(table) - 1)]
        for place in at[nearest == found].tolist():
            for text, start in self.places[size][int(hashes[place])]:
                yield place, text, start

    def spans(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Stretches ``(start, end, text)`` of a document's words that occur in items."""
        doc = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        found = []
        for size in self.places:
            if size:  # items shorter than a span have to occur whole
                hashes = gram_hashes(doc, size)
                for place, text, _ in self._hits(size, hashes, np.flatnonzero(hashes != _NEVER)):
                    if np.array_equal(doc[place : place + size], self.texts[text]):
                        found.append((place, place + size, text))
                continue
            hashes = gram_hashes(doc, GRAM)
            reached: dict[tuple[int, int], int] = {}  # how far each alignment has been compared
            for place, text, start in self._hits(0, hashes, winnow(hashes)):
                if reached.get((text, place - start), -1) > place:
                    continue
                item = self.texts[text]
                ahead = min(len(doc) - place, len(item) - start)
                differs = np.flatnonzero(doc[place : place + ahead] != item[start : start + ahead])
                end = place + (int(differs[0]) if len(differs) else ahead)
                back = min(place, start)
                differs = np.flatnonzero(doc[place - back : place] != item[start - back : start])
                begin = place - back + (int(differs[-1]) + 1 if len(differs) else 0)
                reached[text, place - start] = max(end, place + 1)
                if end - begin >= SPAN:
                    found.append((begin, end, text))
        return found


def covered(spans: list[tuple]) -> int:
    """Number of words inside at least one of the spans."""
    total, reached = 0, 0
    for start, end in sorted((s[0], s[1]) for s in spans):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def item_blocks(items: DataFrame, id_column: str, text_column: str, block_bytes: int) -> Iterator[ItemIndex]:
    """Indexes of bounded size that hold all items."""
    chosen = items.select(F.col(id_column).alias("item"), F.col(text_column).cast("string").alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        rows = chosen.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield ItemIndex([(row["item"], row["text"]) for row in rows])


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """What each document shares with the items: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside shared passages) and ``spans``, the passages as
    word ranges with the item they come from.

    One row per input row, repeated rows included.  Null and empty texts have no
    words and no hits; without items nothing is hit.
    """
    schema = "doc_id long, text string, n_words long, n_hit long, spans array<struct<start:long,end:long,item_id:long>>"
    result = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.lit(None).cast("array<struct<start:long,end:long,item_id:long>>").alias("spans"),
    )

    def search(index: ItemIndex) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, n_hit, spans = [], [], []
                for text, earlier in zip(batch.column(1), batch.column(4), strict=True):
                    words = words_of(text.as_py())
                    found = [(s["start"], s["end"], s["item_id"]) for s in earlier.as_py() or []]
                    found += [(a, b, item) for a, b, t in index.spans(words) for item in index.item_ids[t]]
                    n_words.append(len(words))
                    n_hit.append(covered(found))
                    spans.append([{"start": a, "end": b, "item_id": item} for a, b, item in found])
                columns = [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64())]
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item_id", pa.int64())]))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], names=batch.schema.names)

        return run

    for index in item_blocks(items, item_id_column, item_text_column, block_bytes):
        result = map_texts(result, search(index), schema)
    return result.drop("text")


def without_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows of ``docs`` that share no passage with any item, unchanged."""
    at = docs.columns.index(text_column)

    def clean(index: ItemIndex) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.spans(words_of(t.as_py())) for t in batch.column(at)], pa.bool_()))

        return run

    for index in item_blocks(items, item_id_column, item_text_column, block_bytes):
        docs = map_texts(docs, clean(index), docs.schema)
    return docs
