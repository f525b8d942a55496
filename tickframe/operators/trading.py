"""The market as a whole, traded volume and trading rules.

All operators take priced ticks (:func:`priced_ticks`): a symbol, a finite price
above 0 and a parsable time.  Copies of a tick share ``_id`` and values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import floor_to_seconds, utc_day
from tickframe.operators.series import SYMBOL, TIME, layout, ordered_series, valid_ticks

BAR_VOLUME = 10_000


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a symbol, a finite price above 0 and a parsable time, ``tx_ts`` added."""
    return valid_ticks(ticks).where((F.col("price") > 0) & (F.col("price") < float("inf")))


def running_total(df: DataFrame, group: str, order: str, values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its running total over the whole table.

    ``group`` never falls along ``order``.  Groups are added up side by side; only
    one row for each of them passes through a single task."""
    inside = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(group).agg(*[F.sum(v).alias(v) for v in values])
    starts = sums.select(group, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}") for v in values])
    totals = df.select(*[c for c in df.columns if c not in values], *[F.sum(v).over(inside).alias(v) for v in values])
    joined = totals.join(F.broadcast(starts), group)
    return joined.select(*[(F.col(c) + F.col(f"_{c}")).alias(c) if c in values else F.col(c) for c in df.columns])


def market_index(priced: DataFrame) -> DataFrame:
    """Equal-weighted price index for each UTC minute with a tick.

    Every symbol counts with its latest price relative to its first one, times 100,
    from its first tick on.  A symbol adds to the index only in minutes in which it
    trades, by how much its relative price changed; the running total of these
    changes carries silent symbols along without a row for each symbol and minute.
    Ticks are reduced to one row per symbol and minute before they are shuffled.
    """
    order = F.struct(F.col(TIME), F.col("_id"))
    minutes = priced.groupBy(SYMBOL, floor_to_seconds(TIME, 60).alias("minute_start")).agg(
        F.min_by("price", order).alias("_first"), F.max_by("price", order).alias("_last")
    )
    series = Window.partitionBy(SYMBOL).orderBy("minute_start")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    relative = minutes.withColumn("_level", F.col("_last") / F.first("_first").over(so_far))
    before = F.lag("_level").over(series)
    moves = relative.select(
        "minute_start", (F.col("_level") - F.coalesce(before, F.lit(0.0))).alias("_sum"), before.isNull().cast("long").alias("symbols")
    )
    changes = moves.groupBy("minute_start").agg(F.sum("symbols").alias("symbols"), F.sum("_sum").alias("_sum"))
    totals = running_total(changes.withColumn("_day", utc_day("minute_start")), "_day", "minute_start", ["symbols", "_sum"])
    return totals.select("minute_start", "symbols", (100 * F.col("_sum") / F.col("symbols")).alias("index_level"))


def traded(priced: DataFrame, volumes: DataFrame) -> DataFrame:
    """Priced ticks with the ``quantity`` above 0 reported for their ``_id``, each once.

    Both tables may hold copies.  Each is shuffled on ``_id`` once, which serves
    both dropping its copies and the join."""
    reported = volumes.where(F.col("quantity") > 0).select("_id", "quantity").dropDuplicates(["_id"])
    return priced.select("_id", SYMBOL, TIME, "price", "company_name").dropDuplicates(["_id"]).join(reported, "_id")


def volume_weighted_prices(priced: DataFrame, volumes: DataFrame) -> DataFrame:
    """Trades, volume and volume-weighted average price per symbol and UTC day."""
    return traded(priced, volumes).groupBy(SYMBOL, utc_day(TIME).alias("trade_day")).agg(
        F.count("*").alias("trades"),
        F.sum("quantity").alias("volume"),
        (F.sum(F.col("price") * F.col("quantity")) / F.sum("quantity")).alias("vwap"),
    )


def volume_bars(priced: DataFrame, volumes: DataFrame, bar_volume: int = BAR_VOLUME, chunk_seconds: int | None = None) -> DataFrame:
    """Price bars of ``bar_volume`` traded shares per symbol.

    A tick belongs to the bar in which the volume before it ends; ticks are never
    split, so a large trade may leave later bar numbers out.  The volume before a
    chunk of a split series comes from the table of chunk totals."""
    lay = layout(traded(priced, volumes), chunk_seconds=chunk_seconds)
    rows = lay.core(lay.frame)
    earlier = lay.window().rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_volume", F.coalesce(F.sum("quantity").over(earlier), F.lit(0)))
    if lay.chunked:
        rows = lay.with_chunk_prefix(rows, "quantity", "sum", "_before")
        rows = rows.withColumn("_volume", F.col("_volume") + F.coalesce("_before", F.lit(0)))
    order = F.struct(F.col(TIME), F.col("_id"))
    return rows.groupBy(SYMBOL, F.expr(f"_volume div {int(bar_volume)}").alias("bar_no")).agg(
        F.min(TIME).alias("start_time"),
        F.max(TIME).alias("end_time"),
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"),
        F.sum("quantity").alias("volume"),
        F.count("*").alias("ticks"),
    )


def backtest_crossover(priced: DataFrame, short: int = 5, long: int = 20, chunk_seconds: int | None = None) -> DataFrame:
    """Growth of a symbol held only while its ``short``-tick mean is above its
    ``long``-tick mean, next to that of holding it all the time.

    The step to the next tick is held if the short mean exceeds the long one by more
    than a billionth; ticks without a full long window are not.  A step needs only
    its own neighbours, and growth is a product of steps, so the parts of a split
    series multiply up to the whole."""
    lay = ordered_series(priced, before=long, after=1, chunk_seconds=chunk_seconds)
    w = lay.window()
    recent, full = w.rowsBetween(1 - short, 0), w.rowsBetween(1 - long, 0)
    above = F.avg("price").over(recent) - F.avg("price").over(full) > 1e-9 * F.avg("price").over(full)
    held = (F.count("*").over(full) == long) & above
    rows = lay.frame.withColumn("_next", F.lead("price").over(w)).withColumn("_held", held & F.col("_next").isNotNull())
    rows = lay.core(rows.withColumn("_entry", F.col("_held") & ~F.coalesce(F.lag("_held").over(w), F.lit(False))))
    order = F.struct(F.col(TIME), F.col("_id"))
    return rows.groupBy(SYMBOL).agg(
        F.count("*").alias("ticks"),
        F.count_if("_held").alias("held_steps"),
        F.count_if("_entry").alias("entries"),
        F.coalesce(F.product(F.when(F.col("_held"), F.col("_next") / F.col("price"))), F.lit(1.0)).alias("strategy_growth"),
        (F.max_by("price", order) / F.min_by("price", order)).alias("hold_growth"),
    )
