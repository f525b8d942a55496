"""Secrets left in texts, with a random forest that removes false alarms.

Every run of letters, digits and key signs that is long enough and has a digit, or
an issuer's mark, is a candidate, and so is every value assigned to the name of a
credential, however short or plain.  Most are harmless: card and order numbers, checksums, file names.
A random forest tells them apart by their length, the changes between kinds of
characters, how much of them dictionary words cover, whether they are part of a
path, and the words next to them.  It learns from labelled findings; without
labels of its own it learns from candidates whose nature is plain from their
format or from the name they are assigned to, and then judges every candidate.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.staging import map_texts, staged

# Labelled findings the forest is fitted on, by label.
TRAINING_FINDINGS = 10_000

# Size of the dictionary, which is sent to every task.
DICTIONARY_WORDS = 100_000

SHORTEST = 12
CONTEXT = 40
MASK = "[secret]"

_CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9+/_\-])(?:(?:AKIA|ASIA)[0-9A-Z]{16}(?![A-Za-z0-9+/_\-])|[A-Za-z+/_\-]*+[0-9][A-Za-z0-9+/_\-]*+={0,2})"
)
# A value assigned to a credential's name: in quotes, or up to a space or the next assignment.
_ASSIGNMENT = re.compile(
    r"(?=[pstabc])(?:pass(?:w|phrase|code)|pwd|secret(?!ar)|token(?!s\b|i[sz])|(?:api|access|private)[_\- ]?key|auth(?!or(?!i))|credential|bearer)"
    r"[\w\-]{0,40}[\"']?[ \t]{0,8}(?:=>|[:=]{1,3})[ \t]{0,8}(?:(?:bearer|basic)[ \t]+)?"
    r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|((?:(?![,;][ \t]*[\w\-]+[\"']?[ \t]*[:=])[^\s\"'&<>])+))",
    re.I,
)
_CLOSING = ".,;:!?)]}"
# Values that only stand for a credential, and words of a sentence after a colon.
_STAND_IN = re.compile(r"none|null|nil|true|false|undefined|\*+|x{3,}|\$\w+|\$?\{+[^{}]*\}*|[a-z_]\w*(?:\.[a-z_]\w*)*\([^()]*", re.I)
_WORD = re.compile(r"[^\W\d_][^\W\d_A-Z]*")
_SENTENCE = re.compile(r"[.,;:!?]?[ \t]+[^\W\d_]")
_LETTERS = re.compile(r"[A-Za-z]{4,}")
# Names that credentials are assigned to, and names of harmless long values.
_CREDENTIAL = re.compile(r"passw|passwd|pwd|secret|token|api.?key|access.?key|private.?key|auth|credential|bearer", re.I)
_HARMLESS = re.compile(r"sha\d*|md5|commit|checksum|digest|etag|uuid|guid|order|invoice|phone|tel|isbn|card|version|build", re.I)
_NAMED = re.compile(r"(?:sha\d+|md5|commit|checksum|digest|etag|uuid|guid|order|invoice|isbn)[\"']?\s*[:=# ]\s*[\"']?\Z", re.I)
# Key formats with the issuer's mark: cloud access keys, code-host and chat tokens.
_ISSUED = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}")
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)

FEATURES = [
    "length", "digits", "upper_case", "signs", "changes", "variety", "entropy", "dictionary", "path", "assigned",
    "credential_word", "harmless_word",
]


def _kind(sign: str) -> int:
    return 0 if sign.isdigit() else 1 if sign.isupper() else 2 if sign.islower() else 3


def features(value: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """The numbers the forest sees of a candidate, in the order of ``FEATURES``."""
    size, kinds, counts = len(value), [_kind(c) for c in value], Counter(value)
    covered = 0
    for run in _LETTERS.findall(value.lower()):
        at = 0
        while at < len(run) - 3:
            word = next((n for n in range(min(12, len(run) - at), 3, -1) if run[at : at + n] in dictionary), 0)
            covered += word
            at += word or 1
    return [
        float(size),
        kinds.count(0) / size,
        kinds.count(1) / size,
        kinds.count(3) / size,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / size,
        len(counts) / size,
        -sum(n / size * math.log2(n / size) for n in counts.values()),
        covered / size,
        float("/" in value or before.endswith(("/", ".", "\\")) or after.startswith((".", "/"))),
        float(before.rstrip("\"' ").endswith(("=", ":"))),
        float(bool(_CREDENTIAL.search(before))),
        float(bool(_HARMLESS.search(before))),
    ]


def plain_verdict(value: str, before: str, after: str, assigned: bool) -> int | None:
    """1 for a sure secret, 0 for a sure false alarm, null where it is open.

    ``assigned`` says that the value is assigned to a credential's name."""
    if _ISSUED.fullmatch(value):
        return 1
    if assigned:
        if _STAND_IN.fullmatch(value):
            return 0
        said = before.endswith((": ", ":\t")) and _WORD.fullmatch(value)
        return 1 if not said else 0 if _SENTENCE.match(after) else None
    if not re.search("[A-Za-z]", value) or _UUID.fullmatch(value) or _NAMED.search(before):
        return 0
    return None


def candidate_spans(text: str) -> list[tuple[int, int, bool]]:
    """Start and end of every candidate in order, and whether it is assigned to a
    credential's name."""
    assigned = []
    for match in _ASSIGNMENT.finditer(text):
        start, end = match.span(match.lastindex)
        if match.lastindex == 3:
            end = start + len(match[3].rstrip(_CLOSING))
        if end > start:
            assigned.append((start, end, True))
    spans, at = [], 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(assigned) and assigned[at][1] <= start:
            at += 1
        if end - start >= SHORTEST and (at == len(assigned) or end <= assigned[at][0]):
            spans.append((start, end, False))
    return sorted(spans + assigned)


def dictionary_of(docs: DataFrame, words: int = DICTIONARY_WORDS) -> frozenset[str]:
    """The words of at least four letters that most documents have."""
    split = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{4,12}"), F.lit(0))))
    counts = docs.select(split.alias("word")).groupBy("word").count().where("count > 2")
    frequent = staged(counts.orderBy(F.desc("count"), "word").limit(words), "dictionary")
    return frozenset(row["word"] for row in frequent.collect())


def candidates(docs: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Every candidate of ``docs`` (``doc_id``, ``text_key``, ``text``) with its
    place, features and plain verdict."""
    kinds = dict(docs.dtypes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                for start, end, assigned in candidate_spans(text):
                    value, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
                    at.append(row)
                    verdict = plain_verdict(value, before, after, assigned)
                    found.append((start, end - start, features(value, before, after, dictionary), verdict))
            starts, lengths, numbers, verdicts = zip(*found, strict=True) if found else ([], [], [], [])
            rows = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.float64())), pa.array(verdicts, pa.int32()),
                ],
                names=["doc_id", "text_key", "start", "length", "features", "label"],
            )

    schema = f"doc_id {kinds['doc_id']}, text_key long, start long, length long, features array<double>, label int"
    return map_texts(docs.select("doc_id", "text_key", "text"), scan, schema)


def judged(findings: DataFrame, labelled: DataFrame, training_findings: int = TRAINING_FINDINGS) -> DataFrame:
    """Add ``probability`` and ``secret`` to findings with a forest fitted on
    ``labelled`` findings (``features`` and ``label``).

    If the labels know only one kind, nothing can be learnt: findings then keep
    their own label, and open ones count as secrets."""
    draw = F.xxhash64("features")
    samples = [labelled.where(F.col("label") == k).orderBy(draw).limit(training_findings) for k in (0, 1)]
    training = staged(samples[0].unionByName(samples[1]).select("label", "features"), "labelled-findings")
    if training.select("label").distinct().count() < 2:
        certain = F.coalesce(F.col("label"), F.lit(1)).cast("double")
        return findings.withColumn("probability", certain).withColumn("secret", certain >= 0.5)
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=30, maxDepth=6, seed=7)
    model = forest.fit(training.withColumn("vector", array_to_vector("features")))
    scored = model.transform(findings.withColumn("vector", array_to_vector("features")))
    return (
        scored.withColumnRenamed("probability", "_shares").withColumn("probability", vector_to_array("_shares")[1])
        .withColumn("secret", F.col("probability") >= 0.5).drop("vector", "rawPrediction", "_shares", "prediction")
    )


def held_out_rates(labelled: DataFrame, every: int = 4) -> dict[str, float | None]:
    """How a forest fitted on the other labelled findings judges one in ``every``: the
    share of secrets it finds and that of harmless values it takes for secrets."""
    held = F.pmod(F.xxhash64("features", F.lit("held out")), F.lit(every)) == 0
    found = judged(labelled.where(held), labelled.where(~held))
    rates = found.groupBy("label").agg(F.avg(F.col("secret").cast("double")).alias("share"))
    shares = {row["label"]: row["share"] for row in rates.collect()}
    return {"found": shares.get(1), "false_alarms": shares.get(0)}


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.col(text_column).cast("string")
    return docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def find_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", labelled: DataFrame | None = None
) -> DataFrame:
    """Every candidate of every document: ``doc_id``, ``text_key`` (a hash of the
    text), ``start`` and ``length`` in characters, ``probability`` and ``secret``.

    ``labelled`` may bring findings judged by people (``features`` and a 0/1
    ``label``).  Without them, the forest learns from plain findings.  Null and empty texts have no candidates; repeated rows return
    their findings again.
    """
    chosen = _keyed(docs, id_column, text_column)
    findings = staged(candidates(chosen, dictionary_of(chosen)), "secret-candidates")
    known = findings.where(F.col("label").isNotNull()) if labelled is None else labelled
    found = judged(findings, known)
    return found.select("doc_id", "text_key", "start", "length", "probability", "secret")


def without_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows of ``docs`` with every secret replaced by ``[secret]``; other
    columns and other texts stay as they are."""
    found = find_secrets(docs, id_column, text_column).where("secret")
    spans = staged(
        found.groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("_spans")), "secrets"
    ).withColumnRenamed("text_key", "_text_key")
    at = docs.columns.index(text_column)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(at), batch.column(batch.num_columns - 1), strict=True):
                text, parts, reached = text.as_py(), [], 0
                for span in spans.as_py() or []:
                    parts += [text[reached : span["start"]], MASK]
                    reached = span["start"] + span["length"]
                texts.append(text if not parts else "".join([*parts, text[reached:]]))
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    key = F.xxhash64(F.col(text_column).cast("string"))
    joined = docs.join(spans, key == spans["_text_key"], "left").drop("_text_key")
    return map_texts(joined, mask, docs.schema)
