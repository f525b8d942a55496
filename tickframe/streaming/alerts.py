"""Alerts when a symbol's moving average passes a set price, kept from the change feed.

The average of an event covers its price and the one before it in the series, by
observation time.  An event that arrives late can therefore change its own alert and
those of the two events that follow; these are computed again, and alerts that no
longer hold are withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.times import utc_day
from tickframe.operators.joins import broadcast_if_small
from tickframe.operators.series import SYMBOL, TIME, layout
from tickframe.sources.layers import LayeredTable
from tickframe.streaming.feeds import DRAIN, change_stream
from tickframe.streaming.ticker import usable_inserts

DAY = "trade_day"
REACH = 2
ALERT_COLUMNS = ["event_seq", SYMBOL, TIME, "average", "direction"]


class PriceAlerts:
    """Events and their alerts under ``path``, partitioned by UTC day of observation.

    A second, small table lists the days on which each symbol has events.  It tells
    which days hold the neighbours of an event, so a batch reads these days only,
    however long or sparse a series is.
    """

    def __init__(self, spark: SparkSession, path: str, threshold: float = 43.0):
        self.threshold = threshold
        day = T.StructField(DAY, T.DateType())
        event = T.StructType.fromDDL(f"event_seq long, {SYMBOL} string, {TIME} timestamp, price double, average double, direction string")
        self.events = LayeredTable(spark, f"{path.rstrip('/')}/events", T.StructType([*event.fields, day]), "event_seq", DAY)
        self.days = LayeredTable(spark, f"{path.rstrip('/')}/days", T.StructType([T.StructField(SYMBOL, T.StringType()), day]), SYMBOL, DAY)

    def read(self) -> DataFrame:
        """The alerts that hold after all events so far."""
        return self.events.read().where(F.col("direction").isNotNull()).select(*ALERT_COLUMNS)

    def _judged(self, rows: DataFrame, chunk_seconds: int | None) -> DataFrame:
        """Average and alert of each event that has a new one at most two places before it."""
        ordered = rows.withColumn("_id", F.lpad(F.col("event_seq").cast("string"), 20, "0")).withColumn("company_name", F.lit(""))
        lay = layout(ordered, before=REACH, chunk_seconds=chunk_seconds)
        w = lay.window()
        high = F.col("average") - self.threshold > 1e-9 * abs(self.threshold)
        averaged = lay.frame.withColumn("average", F.avg("price").over(w.rowsBetween(-1, 0))).withColumn("_high", high)
        was_high = F.lag("_high").over(w)
        direction = F.when(F.col("_high") & ~was_high, "up").when(~F.col("_high") & was_high, "down")
        judged = averaged.withColumn("direction", direction).withColumn("_near", F.max("_new").over(w.rowsBetween(-REACH, 0)))
        return lay.finish(judged).where("_near")

    def apply(self, batch: DataFrame, chunk_seconds: int | None = None) -> None:
        """Take in a batch of :func:`usable_inserts`.  Events that come again, also after
        a batch that failed half way, change nothing."""
        new = batch.dropDuplicates(["event_seq"]).withColumn(DAY, utc_day(TIME)).checkpoint(eager=True)
        if new.isEmpty():
            return
        touched = new.select(SYMBOL, DAY).distinct().checkpoint(eager=True)
        known = self.days.read().join(broadcast_if_small(touched.select(SYMBOL).distinct()), SYMBOL, "left_semi")
        listed = known.withColumn("_new", F.lit(False)).unionByName(touched.withColumn("_new", F.lit(True)))
        listed = listed.groupBy(SYMBOL, DAY).agg(F.max("_new").alias("_new"), F.min("_new").alias("_unlisted"))
        # Every listed day has an event, so two days each way hold all neighbours.
        around = Window.partitionBy(SYMBOL).orderBy(DAY).rowsBetween(-REACH, REACH)
        near = listed.withColumn("_near", F.max("_new").over(around)).where("_near").select(SYMBOL, DAY, "_unlisted").checkpoint(eager=True)
        days = [r[0] for r in near.select(DAY).distinct().collect()]
        stored = self.events.read(days).join(broadcast_if_small(near.select(SYMBOL, DAY)), [SYMBOL, DAY], "left_semi")
        names = ["event_seq", SYMBOL, TIME, "price", DAY]
        together = stored.join(new.select("event_seq"), "event_seq", "left_anti").select(*names, F.lit(False).alias("_new")).unionByName(
            new.select(*names, F.lit(True).alias("_new"))
        )
        judged = self._judged(together, chunk_seconds).select(*names, "average", "direction", F.lit(False).alias("_gone"))
        self.events.change(judged)
        self.days.change(near.where("_unlisted").select(SYMBOL, DAY, F.lit(False).alias("_gone")))


def start_alerts(
    spark: SparkSession,
    source: str | DataFrame,
    alerts: PriceAlerts,
    checkpoint: str,
    trigger: dict = DRAIN,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``alerts`` current from the change feed, batch by batch."""
    stream = source if isinstance(source, DataFrame) else change_stream(spark, source, max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        alerts.apply(batch)

    return usable_inserts(stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(**trigger).start()
