"""Training sequences packed from token counts by column generation.

Documents are tokenized, cut at the sequence length, and counted by length
class.  How many sequences of which pattern (so many pieces of each class) are
needed is a cutting-stock problem: a linear program over patterns, whose new
columns come from a knapsack solved by dynamic programming at the current
prices.  Whole parts of the solution are kept, and the few pieces left over are
packed best-fit.  All this works on the histogram, whose size does not depend on
the corpus; the pieces themselves are ranked inside their class and the ranks
are dealt to the patterns.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.llm.numbering import ROWS_PER_CHUNK, numbered
from tickframe.llm.staging import map_texts, staged

SEQUENCE_TOKENS = 2048

# Lengths are rounded up to multiples of this for the linear program.
CLASS_TOKENS = 4

# Id that closes every document.
END_ID = 1

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}

# The split pattern of the byte-level vocabulary, with possessive repeats.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# The linear program ends when it is within this share of its lower bound.
LP_GAP = 2e-4


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Tokenizer of a file of ranks (default: the one in ``$TOKENIZER_DIR``)."""
    lines = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


# A run of white space longer than the split pattern can step back over, before other text.
_LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}(?=[\S\x1c-\x1f])")


def _parts(text: str) -> Iterator[str]:
    """The text cut where the split pattern cuts it in any case: before a very long run of
    white space and before its last sign, which goes with the word behind it."""
    start = 0
    if len(text) > 100_000:
        for run in _LONG_SPACE.finditer(text):
            yield text[start : run.start()]
            yield text[run.start() : run.end() - 1]
            start = run.end() - 1
    yield text[start:]


def token_ids(tokenizer: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a text and the closing id; a null text has the closing id only."""
    ids = [tokenizer.encode_to_numpy(part, allowed_special="all") for part in _parts(text or "")]
    return np.append(np.concatenate(ids), END_ID).astype("<u4")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Most valuable filling of a sequence (each class any number of times)."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        value[room] = value[room - 1]
        if fits:
            offers = prices[:fits] + value[room - sizes[:fits]]
            best = int(offers.argmax())
            if offers[best] > value[room] + 1e-12:
                value[room], choice[room] = offers[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(value[capacity]), pattern


def greedy_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of a largest-first packing, a good start for the linear program."""
    left, patterns = demand.astype(np.int64), []
    while left.any():
        room, pattern = capacity, np.zeros(len(sizes))
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= int(pattern[i]) * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= (pattern * times).astype(np.int64)
        patterns.append(pattern)
    return np.array(patterns)


def _times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Matrix times vector without a threaded library, which the driver's
    process may not be able to start."""
    return (matrix * vector).sum(axis=1)


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often each is used, by column generation.

    A revised simplex on ``patterns @ uses = demand``.  The most valuable known
    pattern enters at each step; when no known one is worth more than a
    sequence, the knapsack prices a new one.  It ends when the knapsack finds
    none either, or when the solution is near its lower bound.
    """
    known = greedy_patterns(sizes, demand, capacity)
    # Tiny distinct additions keep the simplex from cycling between ties.
    demand = demand * (1 + 1e-6 * ((np.arange(len(sizes)) * 0.618034) % 1))
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    uses, bound = _times(inverse, demand), (sizes * demand).sum() / capacity
    for _ in range(100 * len(sizes)):
        if uses.sum() <= bound * (1 + LP_GAP):
            break
        prices = inverse.sum(axis=0)
        worth = _times(known, prices)
        pattern = known[worth.argmax()]
        if worth.max() <= 1 + 1e-6:
            value, pattern = best_pattern(np.maximum(prices, 0), sizes, capacity)
            bound = max(bound, (np.maximum(prices, 0) * demand).sum() / max(value, 1))
            if value <= 1 + 1e-6:
                break
            known = np.vstack([known, pattern])
        direction = _times(inverse, pattern)
        ratios = np.where(direction > 1e-9, uses / np.where(direction > 1e-9, direction, 1), np.inf)
        leaving = int(ratios.argmin())
        basis[:, leaving] = pattern
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row
        uses = np.maximum(_times(inverse, demand), 0)
    return basis, uses


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{class: pieces}`` with the number of sequences made by each.

    ``histogram`` has the number of pieces by class, a class being the length in
    units.  Every piece is planned exactly once."""
    left = dict(histogram)
    plan = []
    if left:
        sizes = np.array(sorted(left))
        basis, uses = solve_patterns(sizes, np.array([left[s] for s in sizes], float), capacity)
        for column, times in zip(basis.T, np.floor(uses + 1e-6).astype(int), strict=True):
            pattern = {int(s): int(n) for s, n in zip(sizes, column, strict=True) if n}
            times = min([int(times), *(left[s] // n for s, n in pattern.items())])
            if times > 0:
                plan.append((pattern, times))
                for s, n in pattern.items():
                    left[s] -= n * times
    rooms: list[list] = []  # what rounding left over, largest first into the tightest room
    for size in sorted(left, reverse=True):
        for _ in range(left[size]):
            fitting = [room for room in rooms if room[0] >= size]
            if fitting:
                room = min(fitting, key=lambda r: r[0])
            else:
                room = [capacity, {}]
                rooms.append(room)
            room[0] -= size
            room[1][size] = room[1].get(size, 0) + 1
    return plan + [(pattern, 1) for _, pattern in rooms]


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Place every token of every document in a sequence.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` (which of
    the document's ids it holds), ``ids_crc32``, ``doc_tokens``, ``sequence_id``
    and ``offset`` (its place in the sequence).  Only documents longer than a
    sequence are cut.  Null and empty texts are one closing id; repeated rows are
    packed as often as they occur; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(tokenizer, text.as_py())
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start : start + sequence_tokens]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 5)], names=names
            )

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = staged(
        map_texts(chosen, cut, schema).withColumn("class", F.ceil(F.col("length") / CLASS_TOKENS).cast("int")),
        "token-pieces",
    )
    histogram = {row["class"]: row["n"] for row in pieces.groupBy("class").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(histogram, sequence_tokens // CLASS_TOKENS)

    # For each class, the ranks at which its patterns begin.
    begins: dict[int, list[tuple[int, int, int]]] = {size: [] for size in histogram}
    given, sequences = dict.fromkeys(histogram, 0), 0
    for pattern, times in plan:
        for size, n in pattern.items():
            begins[size].append((given[size], n, sequences))
            given[size] += n * times
        sequences += times
    tables = {size: np.array(rows).T for size, rows in begins.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, ranks = batch.column("class").to_numpy(), batch.column("rank").to_numpy()
            sequence = np.empty(len(ranks), np.int64)
            for size in np.unique(kinds).tolist():
                first, each, base = tables[size]
                own = kinds == size
                row = np.searchsorted(first, ranks[own], side="right") - 1
                sequence[own] = base[row] + (ranks[own] - first[row]) // each[row]
            kept = batch.select(["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence)], names=[*kept.schema.names, "sequence_id"])

    ranked = numbered(pieces, "class", ["doc_id", "start", "ids_crc32"], "rank", rows_per_chunk)
    placed = ranked.mapInArrow(deal, schema + ", sequence_id long")
    before = (
        Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
