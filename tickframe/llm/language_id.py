"""Language of documents from several kinds of evidence.

The text gives a likelihood for every language, from character trigrams.  The
language a page declares in its markup, the suffix of its address and the usual
languages of its host are further witnesses.  How far each can be trusted is
counted over all documents: for every declared code, suffix and host, how often
the text spoke for which language.  A host's counts are smoothed towards its
suffix's, and those towards the whole collection's, so a small host leans on the
others.  Bayes' rule adds the logarithms.

A text may also be in none of the languages.  That outcome has a likelihood of its
own, from a background model in which all trigrams are about equally likely, those
of the average language a little more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.llm.staging import map_texts, staged

# Documents of each declared language that the trigram model is fitted on.
SAMPLE_PER_LANGUAGE = 1_000

# Documents that have to declare a code before it counts as a language; with fewer,
# its trigrams say little.
LEAST_DOCUMENTS = 20

# Power of the average language's shares in the background model.  Nearer to 1, texts
# that mix known languages fit it better than any of these.
BACKGROUND_POWER = 0.1

# Documents whose most likely language is less probable are not accepted.
LEAST_PROBABILITY = 0.5

# Trigrams are hashed into so many cells.
CELLS = 1 << 15

# Trigrams of running text depend on each other; more than this many do not make
# the text's verdict any surer.
EVIDENCE_TRIGRAMS = 200

# Pseudo-counts that pull a group's languages towards those of the larger group.
PRIOR_WEIGHT = 5.0

LETTERS_PER_STEP = 1 << 20


def trigram_cells(text: str | None) -> Iterator[np.ndarray]:
    """Hashed trigrams of the lower-cased words of a text, a bounded part at a time.

    Everything but letters counts as a break, and trigrams hold letters of one
    word with at most a break at either end."""
    text = text or ""
    for start in range(0, len(text), LETTERS_PER_STEP):
        part = text[start : start + LETTERS_PER_STEP + 2].lower()
        signs = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), "<u4")
        letters = np.where((signs >= 97) & (signs <= 122) | (signs >= 0xC0) & (signs != 0xD7) & (signs != 0xF7), signs, 0)
        a, b, c = letters[:-2], letters[1:-1], letters[2:]
        inside = b != 0
        mixed = (a[inside] * np.uint32(0x9E3779B1)) ^ (b[inside] * np.uint32(0x85EBCA77)) ^ (c[inside] * np.uint32(0xC2B2AE3D))
        yield (mixed ^ (mixed >> np.uint32(15))) % np.uint32(CELLS)


def fit_trigrams(labelled: DataFrame, languages: list[str]) -> np.ndarray:
    """Log-probability of each trigram cell under each language, and in a last row
    under the background model.

    ``labelled`` has ``language`` (one of ``languages``) and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), CELLS), np.int64)
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for cells in trigram_cells(text.as_py()):
                    totals[languages.index(language)] += np.bincount(cells, minlength=CELLS)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], names=["cell", "n"])

    counted = map_texts(labelled.select("language", "text"), count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # at most one row for each language and cell
    counts = np.zeros(len(languages) * CELLS)
    counts[found["cell"].to_numpy(np.int64)] += found["n"].to_numpy()
    counts = counts.reshape(len(languages), CELLS)
    # Unseen cells share as much as there are seen ones, so small samples are not drowned.
    counts += np.maximum(np.count_nonzero(counts, axis=1, keepdims=True), 1) / CELLS
    shares = counts / counts.sum(axis=1, keepdims=True)
    background = shares.mean(axis=0) ** BACKGROUND_POWER
    return np.log(np.vstack([shares, background / background.sum()])).astype(np.float32)


def declared_languages(codes: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> dict[str, int]:
    """Two- or three-letter codes that enough documents declare, with their number."""
    counts = codes.groupBy("declared").agg(F.count("*").alias("n"))
    known = counts.where(F.col("declared").rlike("^[a-z]{2,3}$") & (F.col("n") >= least_documents))
    return {row["declared"]: row["n"] for row in known.orderBy("declared").collect()}


def language_sample(evidence: DataFrame, languages: dict[str, int], per_language: int) -> DataFrame:
    """A fixed sample of documents by declared language: those with the smallest draws.

    Draws spread evenly, so of a large language only those below a bound that leaves
    several times the sample are ranked at all."""
    order = Window.partitionBy("declared").orderBy("draw", "doc_id")
    draw = F.xxhash64("doc_id", F.lit("language"))
    low = F.lit(False)
    for code, n in languages.items():
        bound = int(2**64 * min(1.0, (4 * per_language + 100) / n)) - 2**63 - 1
        low = low | ((F.col("declared") == code) & (draw <= bound))
    drawn = (
        evidence.where(low & F.col("text").rlike(r"\p{L}"))
        .select("doc_id", "declared", draw.alias("draw"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
        .select("doc_id", F.col("declared").alias("language"))
    )
    # At most per_language rows for each language.
    return evidence.join(F.broadcast(drawn), "doc_id").select("language", "text")


def text_likelihoods(evidence: DataFrame, model: np.ndarray) -> DataFrame:
    """Add ``likelihood`` (logarithms by language) and ``letters``; drops ``text``."""
    kept = [c for c in evidence.columns if c != "text"]
    kinds = dict(evidence.dtypes)
    table = np.ascontiguousarray(model.T)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, letters = [], []
            for text in batch.column("text"):
                total, n = np.zeros(table.shape[1]), 0
                for cells in trigram_cells(text.as_py()):
                    total += np.bincount(cells, minlength=CELLS) @ table if len(cells) > CELLS else table[cells].sum(axis=0)
                    n += len(cells)
                rows.append((total * (min(n, EVIDENCE_TRIGRAMS) / max(n, 1))).tolist())
                letters.append(n)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(rows, pa.list_(pa.float64())), pa.array(letters, pa.int64())],
                names=[*kept, "likelihood", "letters"],
            )

    schema = ", ".join(f"`{c}` {kinds[c]}" for c in kept)
    return map_texts(evidence, score, f"{schema}, likelihood array<double>, letters long")


def _normalised(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / total)


def _smoothed(counts: Column, wider: Column) -> Column:
    return _normalised(F.zip_with(counts, wider, lambda n, p: n + PRIOR_WEIGHT * p))


def _votes(scored: DataFrame, keys: list[str], languages: int) -> DataFrame:
    votes = F.array(*[F.sum((F.col("vote") == k).cast("double")) for k in range(languages)])
    return scored.where(F.col("letters") > 0).groupBy(*keys).agg(votes.alias("votes"))


def fused_languages(scored: DataFrame, languages: list[str], least_probability: float) -> DataFrame:
    """Posterior of each document's languages from all evidence.

    The last likelihood is that of a text in none of ``languages``."""
    best = F.array_max("likelihood")
    scored = staged(scored.withColumn("vote", F.array_position("likelihood", best) - 1), "language-evidence")
    size = len(languages) + 1
    row = _votes(scored, [], size).first()
    votes = np.array([v or 0.0 for v in row["votes"]]) + 1.0
    overall = F.array(*[F.lit(float(v)) for v in votes / votes.sum()])

    suffixes = _votes(scored, ["suffix"], size).select("suffix", _smoothed(F.col("votes"), overall).alias("of_suffix"))
    hosts = _votes(scored, ["host", "suffix"], size).join(suffixes, "suffix").select(
        "host", "suffix", _smoothed(F.col("votes"), F.col("of_suffix")).alias("of_host")
    )
    # Likelihood of a declared code under each language: its votes over the language's.
    share = F.array(*[F.lit(float(v)) for v in votes])
    codes = _votes(scored, ["declared"], size).select(
        "declared", F.zip_with("votes", share, lambda n, all_n: (n + 0.01) / (all_n + 1)).alias("of_code")
    )
    even = F.array(*[F.lit(1.0)] * size)
    fused = (
        scored.join(hosts, ["host", "suffix"], "left").join(codes, "declared", "left")
        .withColumn("prior", F.zip_with(F.coalesce("of_host", overall), F.when(F.col("declared") == "", even).otherwise(F.coalesce("of_code", even)), lambda p, q: F.log(p) + F.log(q)))
        .withColumn("total", F.zip_with("likelihood", "prior", lambda x, y: x + y))
        .withColumn("highest", F.array_max("total"))
        .withColumn("probability", 1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("highest"))))
    )
    names = F.array(*[F.lit(name) for name in languages], F.lit(None).cast("string"))
    spoken = (F.col("letters") > 0) & (F.array_position("total", F.col("highest")) < size)
    return fused.select(
        "doc_id",
        F.when(spoken, F.element_at(names, F.array_position("total", F.col("highest")).cast("int"))).alias("language"),
        F.when(spoken, F.col("probability")).otherwise(F.lit(0.0)).alias("probability"),
        (spoken & (F.col("probability") >= least_probability)).alias("accepted"),
    )


def document_languages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    declared_column: str = "lang",
    address_column: str = "source",
    per_language: int = SAMPLE_PER_LANGUAGE,
    least_probability: float = LEAST_PROBABILITY,
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """``doc_id``, ``language``, ``probability`` and ``accepted`` of every document.

    ``declared_column`` holds the language a page's markup declares (``de-AT``
    counts as ``de``), ``address_column`` its URL, host or other origin.  The
    languages told apart are those that ``least_documents`` declare.  Null and empty
    texts, texts without letters and those that fit none of the languages have no
    language and are not accepted; a
    null declaration or address is no evidence.  Where no language is declared often
    enough, there is nothing to reject a text by: all with letters are accepted,
    without a language.  Repeated rows each return a row.
    """
    address = F.lower(F.coalesce(F.col(address_column).cast("string"), F.lit("")))
    host = F.regexp_extract(address, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/@]*@)?([^/:?#]*)", 1)
    evidence = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
        F.regexp_extract(F.lower(F.coalesce(F.col(declared_column).cast("string"), F.lit(""))), r"^\s*([a-z]*)", 1).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"\.([a-z]+)$", 1).alias("suffix"),
    )
    languages = declared_languages(evidence.select("declared"), least_documents)
    if not languages:
        return evidence.select(
            "doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"),
            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("accepted"),
        )
    model = fit_trigrams(language_sample(evidence, languages, per_language), list(languages))
    return fused_languages(text_likelihoods(evidence, model), list(languages), least_probability)


def with_known_language(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose language is accepted, unchanged.

    Rows that share an id are accepted or rejected together; options are those of
    :func:`document_languages`."""
    verdicts = document_languages(docs, id_column, **options)
    rejected = staged(verdicts.where(~F.col("accepted")).select(F.col("doc_id").alias("_rejected")).distinct(), "rejected")
    return docs.join(rejected, docs[id_column].eqNullSafe(rejected["_rejected"]), "left_anti")
