"""The collection with its moving averages, kept current from the change feed.

A change moves the average of a document and of its neighbours in the series, at
the place it leaves and at the place it takes.  Only these rows are computed
again, and only they are written, as a new layer of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.times import parse_tx_time, utc_day
from tickframe.operators.changes import latest_events
from tickframe.operators.joins import broadcast_if_small
from tickframe.operators.series import enrich_ticks
from tickframe.sources.layers import LayeredTable
from tickframe.sources.state import DocumentState
from tickframe.sources.tables import ENRICHED_SCHEMA, TICK_FIELDS
from tickframe.streaming.feeds import DRAIN, change_stream

DAY = "trade_day"
SERIES = ["_kn", "_kv"]


def _in_series(rows: DataFrame) -> DataFrame:
    """Add a key of the row's series; ticks without a symbol form one of their own."""
    symbol = F.col("company_symbol")
    return rows.withColumn("_kn", symbol.isNull()).withColumn("_kv", F.coalesce(symbol, F.lit("")))


class EnrichedCollection:
    """Enriched ticks under ``path``, partitioned by UTC day of observation.

    The average covers ``before`` rows, the row itself and ``after`` rows, by time
    (nulls first), then ``_id``.  Next to the table lies the state of every
    document, which tells where a changed document stood and whether an event is
    news: older and repeated events change nothing.  A small table of the days on which
    each series has ticks tells which days hold the neighbours of a change.
    """

    def __init__(self, spark: SparkSession, path: str, before: int = 1, after: int = 1):
        self.before, self.after = before, after
        self.state = DocumentState(spark, f"{path.rstrip('/')}/documents")
        schema = T.StructType([*ENRICHED_SCHEMA.fields, T.StructField(DAY, T.DateType())])
        self.table = LayeredTable(spark, f"{path.rstrip('/')}/enriched", schema, "_id", DAY)
        listed = T.StructType([schema["company_symbol"], schema[DAY]])
        self.days = LayeredTable(spark, f"{path.rstrip('/')}/days", listed, "company_symbol", DAY)

    def start(self, ticks: DataFrame) -> None:
        """Begin with the ticks that were there before the feed."""
        enriched = enrich_ticks(ticks, self.before, self.after, dedupe=True)
        self.table.replace(enriched.withColumn(DAY, utc_day("tx_time")))
        self.days.replace(self.table.read().select("company_symbol", DAY).distinct())
        self.state.start(ticks.select(*TICK_FIELDS))

    def read(self) -> DataFrame:
        return self.table.read().select(*ENRICHED_SCHEMA.fieldNames())

    def _near_days(self, changes: DataFrame) -> DataFrame:
        """Days of each changed series that hold a change (``_hit``) or rows whose
        averages, or the prices these need, lie near one."""
        places = changes.where("not deleted").select("company_symbol", "tx_time").unionByName(
            changes.where("stored is not null").select("stored.company_symbol", "stored.tx_time")
        )
        hit = _in_series(places.select("company_symbol", utc_day(parse_tx_time("tx_time")).alias(DAY)).distinct()).checkpoint(eager=True)
        known = _in_series(self.days.read()).join(broadcast_if_small(hit.select(*SERIES).distinct()), SERIES, "left_semi")
        both = known.withColumn("_hit", F.lit(False)).unionByName(hit.withColumn("_hit", F.lit(True)))
        days = both.groupBy(*SERIES, "company_symbol", DAY).agg(F.max("_hit").alias("_hit"))
        # A change may empty its own day.  Every other day holds a row, so as many of these
        # as a change reaches rows are enough on either side.
        order = Window.partitionBy(*SERIES).orderBy(F.col(DAY).asc_nulls_first())
        counted = days.withColumn("_n", F.count_if(~F.col("_hit")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        at = F.when(F.col("_hit"), F.col("_n"))
        last = F.max(at).over(order.rowsBetween(Window.unboundedPreceding, 0))
        following = F.min(at).over(order.rowsBetween(0, Window.unboundedFollowing))
        reach = self.before + self.after
        near = counted.withColumn("_near", F.col("_hit") | (F.col("_n") - last <= reach) | (following - F.col("_n") < reach))
        return near.where("_near").select(*SERIES, "company_symbol", DAY, "_hit")

    def apply(self, events: DataFrame) -> None:
        """Bring the table up to date with a batch of change events.

        Only the days that hold neighbours of a change are read, and of these only the
        changed series.  If the batch fails half way, applying it again gives the same
        table.
        """
        latest = latest_events(events).checkpoint(eager=True)
        changes = self.state.pending(latest).checkpoint(eager=True)
        if changes.isEmpty():
            return
        near = self._near_days(changes).checkpoint(eager=True)
        days = [r[0] for r in near.select(DAY).distinct().collect()]
        wanted = broadcast_if_small(near.select(*[F.col(c).alias(f"_w{c}") for c in (*SERIES, DAY)]))
        stored = _in_series(self.table.read(days))
        same = [F.col(c).eqNullSafe(F.col(f"_w{c}")) for c in (*SERIES, DAY)]
        rows = stored.join(wanted, same, "left_semi").join(changes.select("_id"), "_id", "left_anti")

        # Changed documents at their new places and, as "_gone", at their old ones.
        placed = changes.where("not deleted").withColumn("tx_time", parse_tx_time("tx_time"))
        left = changes.where("stored is not null").select(
            "_id", F.col("stored.company_symbol").alias("company_symbol"), parse_tx_time("stored.tx_time").alias("tx_time")
        )
        together = _in_series(
            rows.select(*TICK_FIELDS, F.lit(False).alias("_new"), F.lit(False).alias("_gone"))
            .unionByName(placed.select(*TICK_FIELDS, F.lit(True).alias("_new"), F.lit(False).alias("_gone")))
            .unionByName(left.select("*", F.lit(True).alias("_new"), F.lit(True).alias("_gone")), allowMissingColumns=True)
        )
        order = Window.partitionBy(*SERIES).orderBy(F.col("tx_time").asc_nulls_first(), "_id", "_gone")
        touched = F.max("_new").over(order.rowsBetween(-self.before, self.after))
        marked = together.withColumn("_near", touched).where(~F.col("_gone")).withColumn(DAY, utc_day("tx_time"))
        average = F.avg("price").over(order.rowsBetween(-self.before, self.after))
        updated = marked.withColumn("movingAverage", average).where("_near")
        old_day, new_day = utc_day(parse_tx_time("stored.tx_time")), utc_day(parse_tx_time("tx_time"))
        moved = changes.where("stored is not null").where(F.col("deleted") | ~old_day.eqNullSafe(new_day))
        removed = moved.select("_id", old_day.alias(DAY), F.lit(True).alias("_gone"))
        names = [*ENRICHED_SCHEMA.fieldNames(), DAY, "_gone"]

        held = marked.select("company_symbol", DAY, F.lit(False).alias("_gone"))
        hit = near.where("_hit").select("company_symbol", DAY, F.lit(True).alias("_gone"))
        listed = held.unionByName(hit).groupBy("company_symbol", DAY).agg(F.min("_gone").alias("_gone"), F.max("_gone").alias("_hit"))
        listed = listed.where("_hit").drop("_hit").checkpoint(eager=True)
        self.table.change(updated.select(*names).unionByName(removed, allowMissingColumns=True))
        self.days.change(listed)
        self.state.merge_latest(latest)


def start_enrichment(
    spark: SparkSession,
    source: str | DataFrame,
    collection: EnrichedCollection,
    checkpoint: str,
    trigger: dict = DRAIN,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``collection`` current from the change feed, batch by batch."""
    stream = source if isinstance(source, DataFrame) else change_stream(spark, source, max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        collection.apply(batch)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(**trigger).start()
