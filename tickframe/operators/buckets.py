"""Ticks regrouped into one document per symbol and hour, as document stores lay out
time series, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import epoch_micros, floor_to_seconds
from tickframe.operators.quality import dedupe_ticks
from tickframe.operators.series import SYMBOL, TIME, layout, with_parsed_time
from tickframe.sources.tables import TICK_FIELDS

BUCKET_TICKS = 1_000


def bucket_ticks(ticks: DataFrame, size: int = BUCKET_TICKS, chunk_seconds: int | None = None) -> DataFrame:
    """Buckets of at most ``size`` ticks (one per ``_id``) for each symbol and UTC hour.

    Ticks without a symbol or a parsable time have buckets of their own.  Inside a
    group they go by time, then ``_id``, and only the last bucket may be smaller.
    A very large group is numbered in chunks, so no task holds more than a chunk."""
    hourly = with_parsed_time(dedupe_ticks(ticks)).withColumn("hour_start", floor_to_seconds(TIME, 3600))
    named = F.when(F.col(SYMBOL).isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col(SYMBOL)))
    group = F.concat_ws("|", epoch_micros("hour_start").cast("string"), named)
    lay = layout(hourly.withColumn("_group", group), key="_group", chunk_seconds=chunk_seconds)
    so_far = lay.window().rowsBetween(Window.unboundedPreceding, -1)
    rows = lay.core(lay.frame).withColumn("_one", F.lit(1).cast("long"))
    rows = rows.withColumn("_place", F.coalesce(F.sum("_one").over(so_far), F.lit(0)))
    if lay.chunked:
        rows = lay.with_chunk_prefix(rows, "_one", "sum", "_before")
        rows = rows.withColumn("_place", F.col("_place") + F.coalesce("_before", F.lit(0)))
    observation = F.struct("_id", "company_name", "price", "tx_time")
    buckets = rows.groupBy(SYMBOL, "hour_start", F.expr(f"_place div {int(size)}").alias("bucket_no")).agg(
        F.count("*").alias("ticks"), F.sort_array(F.collect_list(F.struct("_place", observation.alias("o")))).alias("_o")
    )
    return buckets.select(SYMBOL, "hour_start", "bucket_no", "ticks", F.col("_o.o").alias("observations"))


def unpacked_buckets(buckets: DataFrame) -> DataFrame:
    """The flat documents of the collection again."""
    return buckets.select(SYMBOL, F.explode("observations").alias("o")).select(SYMBOL, "o.*").select(*TICK_FIELDS)
