"""Aggregations over ticks: maxima, rankings, price bars and summaries.

Every grouping here runs as a partial aggregate before its shuffle, so a hot
symbol or name (one symbol may carry a large share of all ticks) is combined
on the map side and never reaches one task whole.  "First" and "last" tick
values use ``min_by`` / ``max_by`` on ``(tx_ts, _id)``, which are mergeable
aggregates, instead of sorted windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import floor_to_seconds, utc_day

SYMBOL = "company_symbol"
TIME = "tx_ts"


def _series_order() -> Column:
    return F.struct(F.col(TIME), F.col("_id"))


def sql_view(df: DataFrame, name: str, text: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and answer ``text`` over it.

    ``args`` binds named parameters (``:threshold``) as literals, so values
    never need to be formatted into the SQL text.  The result is planned by
    Catalyst together with the view's own plan.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(text, args=args)


def max_price(ticks: DataFrame, by: str = "company_name", key_alias: str = "_id") -> DataFrame:
    """Highest non-null price per exact value of ``by``; null keys form one row.

    Output columns ``key_alias`` and ``maxprice``.  Repeated rows change nothing.
    """
    return ticks.groupBy(F.col(by).alias(key_alias)).agg(F.max("price").alias("maxprice"))


def leaderboard_order(value: str = "maxprice", key: str = "_id") -> list[Column]:
    """Highest value first, null values last, ties by key with null keys last."""
    return [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()]


def dense_positions(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Add 1-based positions in ``order`` without moving all rows to one task.

    The rows are range-partitioned and sorted, then checkpointed to the shared
    checkpoint folder so that partition contents are fixed.  Each partition's
    row count (one small row per partition) gives its starting offset, and a
    row's position is that offset plus its index inside the partition, read
    from ``monotonically_increasing_id``.  Ties in ``order`` must already be
    broken for the positions to be reproducible.
    """
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    indexed = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        indexed.join(F.broadcast(offsets), "_pid")
        .withColumn(out, F.col("_offset") + local_index + 1)
        .drop("_pid", "_mid", "_offset")
    )


def price_leaderboard(maxima: DataFrame) -> DataFrame:
    """Rows of :func:`max_price` with ``position`` 1..n from the highest price."""
    return dense_positions(maxima, leaderboard_order())


def top_leaderboard(maxima: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of :func:`price_leaderboard`.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    best ``n`` rows, so only ``n`` rows per task travel.
    """
    top = maxima.orderBy(*leaderboard_order()).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*leaderboard_order())).cast("long"))


def ticks_by_minute(valid: DataFrame) -> DataFrame:
    """Valid ticks with their UTC minute (``minute_start``), one row per ``_id``.

    Copies of a tick share symbol and time, so they are dropped inside their
    minute: one exchange on (symbol, minute) serves this and the groupings by
    minute that follow, and a hot symbol is spread over its minutes.
    """
    minute = floor_to_seconds(TIME, 60)
    ticks = valid.select(SYMBOL, "_id", "price", TIME).repartition(SYMBOL, minute)
    return ticks.withColumn("minute_start", minute).dropDuplicates([SYMBOL, "minute_start", "_id"])


def minute_bars(valid: DataFrame) -> DataFrame:
    """Open, high, low and close price and tick count per symbol and UTC minute."""
    order = _series_order()
    return ticks_by_minute(valid).groupBy(SYMBOL, "minute_start").agg(
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"),
        F.count(F.lit(1)).alias("ticks"),
    )


def daily_bars(valid: DataFrame) -> DataFrame:
    """Price bars per symbol and UTC day, from the day's minute bars."""
    return minute_bars(valid).groupBy(SYMBOL, utc_day("minute_start").alias("trade_day")).agg(
        F.min_by("open_price", "minute_start").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "minute_start").alias("close_price"),
        F.sum("ticks").alias("ticks"),
    )


def daily_coverage(valid: DataFrame) -> DataFrame:
    """Minutes with at least one tick, per symbol and UTC day, and the share
    of the day's 1,440 minutes they cover: how complete each symbol's feed is.

    Copies of a tick fall in the same minute, so no de-duplication is needed;
    the distinct (symbol, minute) pairs are reduced on the map side first.
    """
    minutes = valid.select(SYMBOL, floor_to_seconds(TIME, 60).alias("_minute")).distinct()
    return (
        minutes.groupBy(SYMBOL, utc_day("_minute").alias("trade_day"))
        .agg(F.count(F.lit(1)).alias("active_minutes"))
        .withColumn("coverage", F.col("active_minutes") / F.lit(1440.0))
    )


def daily_close_change(clean: DataFrame) -> DataFrame:
    """Daily close per symbol and its change against the previous trading day.

    The window over days runs on one row per symbol and day, which the
    partial aggregate has already reduced.
    """
    closes = clean.groupBy(SYMBOL, utc_day(TIME).alias("trade_day")).agg(
        F.max_by("price", _series_order()).alias("close_price")
    )
    w = Window.partitionBy(SYMBOL).orderBy("trade_day")
    return closes.withColumn("prev_close", F.lag("close_price").over(w)).withColumn(
        "change_pct",
        F.when(F.col("prev_close") != 0, F.col("close_price") / F.col("prev_close") - 1),
    )


def top_gainers(changes: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` symbols with the largest close-to-close gain.

    ``row_number() <= n`` is planned with a per-task group limit before the
    exchange, so each task ships at most ``n`` rows per day.
    """
    w = Window.partitionBy("trade_day").orderBy(F.col("change_pct").desc(), F.col(SYMBOL).asc())
    return (
        changes.where(F.col("change_pct").isNotNull())
        .withColumn("place", F.row_number().over(w))
        .where(F.col("place") <= n)
        .select("trade_day", F.col("place").cast("int").alias("place"), SYMBOL, "change_pct")
    )


def price_trend_slope(clean: DataFrame) -> DataFrame:
    """Least-squares slope of price against time in days, per symbol.

    ``regr_slope`` merges covariance and variance moments, which is stable
    for times around 2e4 days; it is null when all ticks share one time.
    """
    days = F.unix_micros(TIME) / F.lit(86_400_000_000.0)
    return clean.groupBy(SYMBOL).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col("price"), days).alias("slope_per_day"),
    )


def symbol_activity_summary(valid: DataFrame) -> DataFrame:
    """One row per symbol: count, first and last time, price range, mean and
    last price, from partial results per minute."""
    minutes = ticks_by_minute(valid).groupBy(SYMBOL, "minute_start").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min(TIME).alias("first_ts"),
        F.max(TIME).alias("last_ts"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("sum_price"),
        F.max_by("price", _series_order()).alias("last_price"),
    )
    return minutes.groupBy(SYMBOL).agg(
        F.sum("ticks").alias("ticks"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        (F.sum("sum_price") / F.sum("ticks")).alias("avg_price"),
        F.max_by("last_price", "minute_start").alias("last_price"),
    )


def latest_price(clean: DataFrame) -> DataFrame:
    """Most recent tick per symbol (latest time, then greatest ``_id``)."""
    latest = F.max_by(F.struct("price", TIME, "_id"), _series_order())
    return clean.groupBy(SYMBOL).agg(latest.alias("_t")).select(
        SYMBOL, F.col("_t.price").alias("price"), F.col(f"_t.{TIME}").alias(TIME), F.col("_t._id").alias("_id")
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile price per symbol.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most ``n / accuracy``: 0.01 % of the ticks by default.
    """
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return clean.groupBy(SYMBOL).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        SYMBOL, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def approx_distinct_symbols_per_hour(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct symbols per UTC hour.

    Uses a HyperLogLog sketch (``hll_sketch_agg``) per hour: a few kilobytes
    per group whatever the data size, merged across tasks.  At
    ``lg_config_k = 14`` the relative standard error is about 0.8 %, and small
    counts stay in the sketch's exact list mode.
    """
    return clean.groupBy(floor_to_seconds(TIME, 3600).alias("hour_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(SYMBOL, lg_config_k)).alias("symbols")
    )


def heavy_hitters(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all ticks, with their counts.

    Counts per symbol are partial aggregates, so the shuffle carries one row per
    symbol and task.  The total (null symbols included) is a scalar subquery over
    the same aggregate, which Spark computes once and reuses.
    """
    counts = ticks.groupBy(SYMBOL).agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col(SYMBOL).isNotNull() & (F.col("est_count") >= F.lit(share) * total))


def company_symbol_conflicts(ticks: DataFrame) -> DataFrame:
    """Company names seen under two or more distinct symbols.

    The distinct (name, symbol) pairs are reduced first; the set collected
    per name is then bounded by the number of listed symbols, not by ticks.
    """
    pairs = ticks.where(F.col(SYMBOL).isNotNull() & F.col("company_name").isNotNull()).select(
        "company_name", SYMBOL
    ).distinct()
    return (
        pairs.groupBy("company_name")
        .agg(F.array_sort(F.collect_list(SYMBOL)).alias("symbols"))
        .withColumn("n_symbols", F.size("symbols").cast("long"))
        .where(F.col("n_symbols") >= 2)
        .select("company_name", "n_symbols", "symbols")
    )
