"""Operators over the change feed of the collection.

An event has a resume position ``event_seq``, a commit time ``cluster_time``,
an ``operationType`` (insert, update, replace, delete), the ``document_key``
it touches and the document after the change.  Redelivered events repeat an
``event_seq`` with the same values; every operator here counts them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.times import floor_to_seconds, parse_tx_time, seconds_between
from tickframe.operators.series import layout
from tickframe.sources.tables import TICK_FIELDS

INSERT = "insert"
DELETE = "delete"

STATE_COLUMNS = [*TICK_FIELDS, "last_seq"]


def unique_events(changes: DataFrame) -> DataFrame:
    """One row per ``event_seq`` (redelivered copies dropped)."""
    return changes.dropDuplicates(["event_seq"])


def inserted_documents(changes: DataFrame) -> DataFrame:
    """Insert events unwrapped: ``event_seq`` and the five document fields."""
    return changes.where(F.col("operationType") == INSERT).select(
        "event_seq", *[F.col(f"fullDocument.{f}").alias(f) for f in TICK_FIELDS]
    )


def latest_events(events: DataFrame) -> DataFrame:
    """The deciding (greatest ``event_seq``) event of every document key.

    Output: ``_id`` (the key), the document fields, ``last_seq`` and
    ``deleted``.  ``max_by`` is a mergeable aggregate, so a key with very many
    events is reduced on the map side.  Redelivered events are harmless: the
    greatest ``event_seq`` wins whatever the copies.  Deleted keys are kept as
    tombstones so that a replayed older event can never bring them back.
    """
    last = F.max_by(
        F.struct(
            F.col("event_seq"),
            (F.col("operationType") == DELETE).alias("deleted"),
            *[F.col(f"fullDocument.{f}").alias(f) for f in TICK_FIELDS if f != "_id"],
        ),
        F.col("event_seq"),
    )
    return events.groupBy(F.col("document_key").alias("_id")).agg(last.alias("_e")).select(
        "_id",
        *[F.col(f"_e.{f}").alias(f) for f in TICK_FIELDS if f != "_id"],
        F.col("_e.event_seq").alias("last_seq"),
        F.col("_e.deleted").alias("deleted"),
    )


def merge_state(state: DataFrame, events: DataFrame) -> DataFrame:
    """Fold ``events`` into a state table with tombstones.

    ``state`` has the columns of :func:`latest_events`.  The result keeps, per
    key, whichever of the stored row and the new events has the greatest
    sequence number, so applying the same events again changes nothing.
    """
    new = latest_events(events)
    return newest(state.select(new.columns).unionByName(new), "_id")


def newest(documents: DataFrame, *key: str) -> DataFrame:
    """The row with the greatest ``last_seq`` of every ``key``."""
    pick = F.max_by(F.struct(*[F.col(c) for c in documents.columns if c not in key]), F.col("last_seq"))
    return documents.groupBy(*key).agg(pick.alias("_s")).select(*key, "_s.*")


def current_documents(state: DataFrame) -> DataFrame:
    """The live documents of a state table: tombstones removed."""
    return state.where(~F.col("deleted")).select(*STATE_COLUMNS)


def apply_change_feed(changes: DataFrame) -> DataFrame:
    """Current state of every document the feed touches; deleted ones absent."""
    return current_documents(latest_events(changes))


def operation_counts(changes: DataFrame) -> DataFrame:
    """Events per UTC hour of commit and operation type, copies counted once."""
    return changes.groupBy(
        floor_to_seconds("cluster_time", 3600).alias("hour_start"), "operationType"
    ).agg(F.count_distinct("event_seq").alias("events"))


def ingest_rate_per_second(changes: DataFrame) -> DataFrame:
    """Inserted documents per UTC second of commit, copies counted once."""
    return (
        changes.where(F.col("operationType") == INSERT)
        .groupBy(floor_to_seconds("cluster_time", 1).alias("second_start"))
        .agg(F.count_distinct("event_seq").alias("inserts"))
    )


def commit_latency(changes: DataFrame) -> DataFrame:
    """Observation-to-commit delay of inserted documents per UTC minute of commit.

    Copies are dropped first (one shuffle on ``event_seq``); the per-minute
    aggregate then only ships partial sums.
    """
    inserts = unique_events(changes.where(F.col("operationType") == INSERT))
    timed = inserts.withColumn("_obs", parse_tx_time("fullDocument.tx_time")).where(
        F.col("_obs").isNotNull()
    )
    latency = seconds_between("cluster_time", "_obs")
    return timed.groupBy(floor_to_seconds("cluster_time", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(latency).alias("avg_latency"),
        F.max(latency).alias("max_latency"),
    )


def late_inserts(inserts: DataFrame, seconds: int = 60) -> DataFrame:
    """Insert events committed more than ``seconds`` after observation.

    ``inserts`` holds ``event_seq``, ``cluster_time`` and the document fields.
    Works on batch and streaming frames alike.
    """
    parsed = inserts.withColumn("tx_ts", parse_tx_time("tx_time"))
    return (
        parsed.withColumn("lag_seconds", seconds_between("cluster_time", "tx_ts"))
        .where(F.col("lag_seconds") > seconds)
        .select("event_seq", "_id", "company_symbol", "tx_ts", "cluster_time", "lag_seconds")
    )


def document_versions(changes: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """History of every document: one row per event that is not a delete, valid from
    its commit until that of the document's next event.

    The events of a document are a series by commit time and ``event_seq``, so one
    that changes all the time is split like any other hot series.
    """
    events = unique_events(changes).select(
        F.lpad(F.col("event_seq").cast("string"), 20, "0").alias("_id"), "event_seq", "cluster_time", "operationType", "document_key",
        *[F.col(f"fullDocument.{f}").alias(f) for f in TICK_FIELDS if f != "_id"],
    )
    lay = layout(events, after=1, key="document_key", time_col="cluster_time", chunk_seconds=chunk_seconds)
    rows = lay.finish(lay.frame.withColumn("valid_to", F.lead("cluster_time").over(lay.window())))
    return rows.where(F.col("operationType") != DELETE).select(
        "event_seq", F.col("document_key").alias("_id"), "company_symbol", "company_name", "price", "tx_time",
        F.col("cluster_time").alias("valid_from"), "valid_to",
    )


def documents_as_of(versions: DataFrame, moment: Column) -> DataFrame:
    """The documents as they stood at ``moment``, from their history: changes
    committed by then are in, a delete or change at that very moment too."""
    valid = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return versions.where(valid).select(*TICK_FIELDS)
