"""Toxic documents by a chain of classifiers.

Categories are predicted one after another: the model of each category sees the
words of a document and the probabilities of the categories before it.  For
training, those probabilities come from models that have not seen the document
(out of fold), so a later model learns how far it can trust the earlier ones.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.staging import staged
from tickframe.session import checkpoint_root

# Labelled documents the chain is fitted on.
TRAINING_ROWS = 10_000

# Words each category contributes to the features.
WORDS_PER_CATEGORY = 500

# Letters of a stem.
STEM_LETTERS = 4

FOLDS = 3
LEAST_PROBABILITY = 0.5


@dataclass
class ToxicityChain:
    """Fitted models in the order of their categories."""

    categories: list[str]
    words: CountVectorizerModel | None
    models: list[LogisticRegressionModel | float]  # a number where a label never varies


def terms(text: Column) -> Column:
    """Distinct lower-cased words and runs of punctuation of a text, and the stems
    of longer words (``idio-``), which inflected and compound forms share."""
    split = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))
    words = F.array_distinct(split)
    long_words = F.filter(words, lambda word: F.length(word) > STEM_LETTERS)
    return F.concat(words, F.transform(long_words, lambda word: F.concat(word.substr(1, STEM_LETTERS), F.lit("-"))))


def telling_words(rows: DataFrame, categories: list[str], per_category: int) -> list[str]:
    """Words whose presence goes most with each category, by chi-squared."""
    totals = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    seen = rows.select(F.explode(F.array_distinct("terms")).alias("term"), *categories)
    counts = staged(seen.groupBy("term").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n >= 5"), "word-counts")
    chosen: set[str] = set()
    for category in categories:
        n, positive = float(max(totals["n"], 1)), float(totals[category] or 0)
        expected = F.col("n") * positive / n
        spread = expected * (1 - positive / n) * (1 - F.col("n") / n) + 1e-9
        strength = (F.col(category) - expected) * (F.col(category) - expected) / spread
        chosen.update(row["term"] for row in counts.orderBy(F.desc(strength), "term").limit(per_category).collect())
    return sorted(chosen)


def _with_probability(rows: DataFrame, model: LogisticRegressionModel | float, inputs: list[str], name: str) -> DataFrame:
    if isinstance(model, float):
        return rows.withColumn(name, F.lit(model))
    assembled = VectorAssembler(inputCols=inputs, outputCol="_inputs").transform(rows)
    scored = model.transform(assembled)
    return scored.withColumn(name, vector_to_array("_probability")[1]).drop("_inputs", "_raw", "_probability", "_prediction")


def _fit(rows: DataFrame, inputs: list[str], label: str) -> LogisticRegressionModel | float:
    share = rows.agg(F.avg(label)).first()[0]
    if share in (None, 0, 1):
        return float(share or 0)
    learner = LogisticRegression(
        featuresCol="_inputs", labelCol=label, rawPredictionCol="_raw", probabilityCol="_probability",
        predictionCol="_prediction", regParam=0.0003, elasticNetParam=1.0, maxIter=25, standardization=False,
    )
    model = learner.fit(VectorAssembler(inputCols=inputs, outputCol="_inputs").transform(rows))
    # A fitted model carries its training summary, and with it the whole session, into every
    # task that applies it.  The saved model is free of both.
    path = f"{checkpoint_root(rows.sparkSession)}/toxicity-model-{uuid.uuid4().hex}"
    model.save(path)
    return LogisticRegressionModel.load(path)


def fit_chain(
    labelled: DataFrame, categories: list[str], folds: int = FOLDS, words_per_category: int = WORDS_PER_CATEGORY
) -> ToxicityChain:
    """Fit the chain on ``doc_id``, ``text`` and a 0/1 column for each category."""
    rows = staged(
        labelled.select("doc_id", terms(F.col("text")).alias("terms"), *[F.col(c).cast("double").alias(c) for c in categories]),
        "toxicity-terms",
    )
    vocabulary = telling_words(rows, categories, words_per_category)
    if not vocabulary:
        shares = rows.agg(*[F.avg(c).alias(c) for c in categories]).first()
        return ToxicityChain(categories, None, [float(shares[c] or 0) for c in categories])
    words = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="words")
    words.setBinary(True)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(folds))
    rows = staged(words.transform(rows).drop("terms").withColumn("fold", fold), "toxicity-features")
    inputs, models = ["words"], []
    for at, category in enumerate(categories):
        models.append(_fit(rows, inputs, category))
        if at + 1 < len(categories):
            name = f"p_{category}"
            parts = [
                _with_probability(rows.where(F.col("fold") == k), _fit(rows.where(F.col("fold") != k), inputs, category), inputs, name)
                for k in range(folds)
            ]
            held_out = parts[0]
            for part in parts[1:]:
                held_out = held_out.unionByName(part)
            rows = staged(held_out, "toxicity-features")
            inputs = [*inputs, name]
    return ToxicityChain(categories, words, models)


def toxicity_scores(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id`` and ``p_<category>`` for every row of ``docs`` (``doc_id``, ``text``)."""
    rows = docs.select("doc_id", terms(F.col("text")).alias("terms"))
    rows = chain.words.transform(rows) if chain.words else rows
    inputs = ["words"]
    for category, model in zip(chain.categories, chain.models, strict=True):
        rows = _with_probability(rows, model, inputs, f"p_{category}")
        inputs = [*inputs, f"p_{category}"]
    return rows.select("doc_id", *[f"p_{c}" for c in chain.categories])


def labelled_documents(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAINING_ROWS) -> DataFrame:
    """A fixed sample of at most ``rows`` labelled documents.

    Labels with a null id or a null category are passed over."""
    known = labels.where(F.col("doc_id").isNotNull()).dropna(subset=categories).dropDuplicates(["doc_id"])
    drawn = known.orderBy(F.xxhash64("doc_id", F.lit("training")), "doc_id").limit(rows)
    return docs.join(F.broadcast(drawn.select("doc_id", *categories)), "doc_id").select("doc_id", "text", *categories)


def toxic_documents(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    training_rows: int = TRAINING_ROWS,
    least_probability: float = LEAST_PROBABILITY,
) -> DataFrame:
    """Category probabilities of every document, and ``toxic``: whether the last
    category of the chain is likely.

    ``labels`` has ``doc_id`` and a 0/1 column for each category.  The chain is
    fitted on a bounded sample and applied to all rows.  Null and empty texts are
    scored as texts without words; repeated rows each return a row; without
    labels nothing is toxic.
    """
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    chain = fit_chain(labelled_documents(chosen, labels, categories, training_rows), categories)
    return toxicity_scores(chosen, chain).withColumn("toxic", F.col(f"p_{categories[-1]}") >= least_probability)
