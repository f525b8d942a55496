"""The current state of the documents a change feed touches, as a table.

Rows hold the latest document per ``_id`` with its ``last_seq`` and a
``deleted`` tombstone flag.  The table is partitioned by the insert day read
from the object id (its first 8 hex digits are the insert second; ids of any
other shape go to the null partition).  Changes mostly touch recent
documents, so a merge reads and rewrites only the days its events touch,
never the whole table.

A merge is idempotent: per key the greatest ``event_seq`` wins against both
the stored row and the new events, and tombstones keep a replayed older
event from bringing a deleted document back.  A batch that fails half way
can therefore simply be applied again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.changes import current_documents, latest_events, newest
from tickframe.sources.sinks import claim_table

STATE_SCHEMA = (
    "_id string, company_symbol string, company_name string, price double, tx_time string, "
    "last_seq long, deleted boolean, id_day int"
)
STATE_COLUMNS = ["_id", "company_symbol", "company_name", "price", "tx_time", "last_seq", "deleted"]


def id_day(object_id: Column) -> Column:
    """UTC day number of the insert second in an object id, or null."""
    head = F.substring(object_id, 1, 8)
    seconds = F.when(head.rlike("^[0-9a-fA-F]{8}$"), F.conv(head, 16, 10).cast("long"))
    return F.floor(seconds / 86_400).cast("int")


class DocumentState:
    """State table at ``path``, partitioned by ``id_day``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame | None:
        """All stored rows, tombstones included, or None before the first merge."""
        try:
            return self.spark.read.schema(STATE_SCHEMA).parquet(self.path)
        except AnalysisException:
            return None

    def documents(self) -> DataFrame | None:
        """The live documents (tombstones removed)."""
        stored = self.read()
        return None if stored is None else current_documents(stored)

    def start(self, documents: DataFrame) -> None:
        """Begin with documents that no event has touched yet; copies are dropped."""
        before_all = F.lit(-(1 << 63)).cast("long")
        self.merge_latest(documents.withColumn("last_seq", before_all).withColumn("deleted", F.lit(False)))

    def _touched(self, latest: DataFrame) -> DataFrame | None:
        """Stored rows of the insert days that the events of ``latest`` touch."""
        stored = self.read()
        if stored is None:
            return None
        touched = [r[0] for r in latest.select(id_day(F.col("_id"))).distinct().collect()]
        days = F.col("id_day").isin([d for d in touched if d is not None])
        return stored.where(days | F.col("id_day").isNull() if None in touched else days)

    def pending(self, latest: DataFrame) -> DataFrame:
        """The rows of :func:`latest_events` that would change the table, each with
        ``stored``, the document it holds now (null if none)."""
        stored = self._touched(latest)
        if stored is None:
            return latest.withColumn("stored", F.lit(None).cast("struct<company_symbol:string,tx_time:string>"))
        document = F.when(~F.col("deleted"), F.struct("company_symbol", "tx_time"))
        known = stored.select("_id", F.col("last_seq").alias("_seen"), document.alias("stored"))
        return latest.join(known, "_id", "left").where("_seen is null or _seen < last_seq").drop("_seen")

    def merge(self, events: DataFrame) -> None:
        """Fold change events into the table, rewriting only the days they touch."""
        self.merge_latest(latest_events(events))

    def merge_latest(self, latest: DataFrame) -> None:
        """:meth:`merge` with one event per document.

        Rows are range-partitioned on (day, ``_id``) once, for merging as well as for
        writing, so a task writes one or two days instead of a file for every
        day.  The merged rows are checkpointed to the shared checkpoint folder,
        which cuts the plan's read of the table, and then replace exactly those
        day partitions.
        """
        claim_table(self.spark, self.path)
        stored, new = self._touched(latest), latest.select(*STATE_COLUMNS)
        both = new if stored is None else stored.select(*STATE_COLUMNS).unionByName(new)
        dealt = both.withColumn("id_day", id_day(F.col("_id"))).repartitionByRange("id_day", "_id")
        merged = newest(dealt, "id_day", "_id").checkpoint(eager=True)
        (
            merged
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("id_day")
            .parquet(self.path)
        )
