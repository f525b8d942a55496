"""Per-symbol series operators: moving averages and other ordered windows.

A *series* is the ticks of one ``company_symbol`` in :func:`series_order`:
parsed observation time (nulls first), then ``_id``, then price and name.
The order is total, so every result is independent of input order and
partitioning.

Layout
------
Ordered windows need the rows of a series together and sorted.  For
ordinary series that is one hash exchange on the symbol and one sort, shared
by every window expression of a job.  A *hot* series (one symbol can hold a
large share of all ticks) would then be one long task, so when a series is
larger than :data:`HOT_SERIES_ROWS` the rows are laid out in *chunks*
instead: time buckets of the series (rows without a time are bucketed by the
first characters of ``_id``, which is their order).  A window frame that
looks ``k`` rows back or ahead only needs the last ``k`` rows of the
preceding chunks or the first ``k`` of the following ones, so those *halo*
rows are copied into each chunk, the windows run per (symbol, chunk) in
parallel, and only each chunk's own rows are kept.  Running quantities
(session numbers, running peaks) combine a per-chunk local scan with a
prefix over the small per-chunk table.  Both layouts give the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe.functions.times import epoch_micros, parse_tx_time, seconds_between

SYMBOL = "company_symbol"
TIME = "tx_ts"

# A series with more rows than this is split into time chunks.  Each window of a job
# buffers its whole partition, so a row costs a task up to 500 bytes of memory.
HOT_SERIES_ROWS = 1_000_000
# Rows aimed at per chunk when a hot series is split.
TARGET_CHUNK_ROWS = 500_000
# Rows aimed at per task.  Ticks shrink so much in a shuffle that tasks sized by bytes
# could hold many millions.
TASK_ROWS = 250_000
MOST_TASKS = 20_000
MIN_CHUNK_SECONDS = 60

HELPERS = ["_kn", "_kv", "_width", "_chunk", "_target", "_core"]
KEY_COLUMNS = ["_kn", "_kv"]
# Chunks of rows without a time sort before every time bucket.
_NULL_TIME_BASE = -(1 << 52)


def series_order(time_col: str = TIME, named: bool = True) -> list[Column]:
    """Series order: time (nulls first), then ``_id``, then price and name.

    Price and name only matter for rows that share time and ``_id`` but
    differ (an appended document can reuse an id); they make the order total,
    so rows that still tie are identical in every output column.  Rows without
    names (not ``named``) need none for that.
    """
    order = [
        F.col(time_col).asc_nulls_first(),
        F.col("_id").asc_nulls_first(),
        F.col("price").asc_nulls_first(),
    ]
    return [*order, F.col("company_name").asc_nulls_first()] if named else order


def _reverse_series_order(time_col: str = TIME) -> list[Column]:
    return [
        F.col(time_col).desc_nulls_last(),
        F.col("_id").desc_nulls_last(),
        F.col("price").desc_nulls_last(),
        F.col("company_name").desc_nulls_last(),
    ]


def series_window(key: str = SYMBOL, time_col: str = TIME) -> WindowSpec:
    """Window over whole series: by ``key``, in :func:`series_order`."""
    return Window.partitionBy(key).orderBy(*series_order(time_col))


def chunk_id(time_col: str, chunk_seconds: int | Column) -> Column:
    """Chunk of a row: a long that never decreases along series order.

    Rows with a time fall in buckets of ``chunk_seconds`` (a number, or a
    column giving each row's width; a null width puts the whole series in
    chunk 0).  Rows without a time (they sort first) are bucketed by the code
    points of the first two characters of ``_id``, their next order key.
    """
    seconds = chunk_seconds if isinstance(chunk_seconds, Column) else F.lit(chunk_seconds)
    micros = epoch_micros(time_col)
    width = seconds.cast("long") * 1_000_000
    timed = ((micros - F.pmod(micros, width)) / width).cast("long")
    first = F.coalesce(F.ascii(F.substring("_id", 1, 1)), F.lit(0)).cast("long")
    second = F.coalesce(F.ascii(F.substring("_id", 2, 1)), F.lit(0)).cast("long")
    untimed = F.when(F.col("_id").isNull(), F.lit(_NULL_TIME_BASE - 1)).otherwise(
        F.lit(_NULL_TIME_BASE) + first * (1 << 21) + second
    )
    chunk = F.when(F.col(time_col).isNull(), untimed).otherwise(timed)
    return F.when(seconds.isNull(), F.lit(0).cast("long")).otherwise(chunk)


@dataclass
class SeriesLayout:
    """Rows of many series arranged for ordered windows.

    ``frame`` holds the rows (plus halo copies when ``chunked``);
    :meth:`window` is the window to use on it; :meth:`finish` keeps each
    row once, without helper columns.
    """

    frame: DataFrame
    key: str = SYMBOL
    time_col: str = TIME
    chunked: bool = False

    @property
    def partition(self) -> list[str]:
        return [*KEY_COLUMNS, "_target"] if self.chunked else [self.key]

    def window(self) -> WindowSpec:
        named = "company_name" in self.frame.columns
        return Window.partitionBy(*self.partition).orderBy(*series_order(self.time_col, named))

    def core(self, df: DataFrame) -> DataFrame:
        """Only the rows each chunk owns, helper columns kept."""
        return df.where(F.col("_core")) if self.chunked else df

    def finish(self, df: DataFrame) -> DataFrame:
        return self.core(df).drop(*HELPERS) if self.chunked else df

    def with_chunk_prefix(self, core: DataFrame, column: str, combine: str, out: str, later: bool = False) -> DataFrame:
        """Add ``out``: ``combine`` ("sum", "max" or "min") of ``column`` over all
        earlier chunks of the row's series (null for the first chunk), or over all
        ``later`` ones.

        The per-chunk table is small; joining it back on the window's own
        partitioning columns moves only that table.
        """
        agg = {"sum": F.sum, "max": F.max, "min": F.min}[combine]
        per_chunk = core.groupBy(*KEY_COLUMNS, "_target").agg(agg(column).alias("_c"))
        order = F.desc("_target") if later else F.asc("_target")
        earlier = Window.partitionBy(*KEY_COLUMNS).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        prefix = per_chunk.select(*KEY_COLUMNS, "_target", agg("_c").over(earlier).alias(out))
        return core.join(prefix, [*KEY_COLUMNS, "_target"])


def hot_series(
    df: DataFrame,
    key: str = SYMBOL,
    time_col: str = TIME,
    hot_rows: int | None = None,
    target_rows: int | None = None,
) -> list[tuple[bool, str, int]]:
    """The series with more than ``hot_rows`` rows, each with a chunk width.

    One aggregate over the key and time columns gives every series' row count
    and time span; the width of a hot series aims at ``target_rows`` per
    chunk (defaults: :data:`HOT_SERIES_ROWS`, :data:`TARGET_CHUNK_ROWS`).
    Returned as ``(key is null, key or "", width in seconds)``; at
    most ``rows / hot_rows`` entries, so the list is small whatever the data.
    The answer is remembered per input plan for the session, so jobs over the
    same input decide once; a stale answer only changes speed, never results,
    because every layout gives the same rows.
    """
    return _measured_series(df, key, time_col, hot_rows, target_rows)[0]


def _measured_series(
    df: DataFrame, key: str, time_col: str, hot_rows: int | None = None, target_rows: int | None = None
) -> tuple[list[tuple[bool, str, int]], int]:
    """:func:`hot_series` and the number of rows of all series."""
    hot_rows = HOT_SERIES_ROWS if hot_rows is None else hot_rows
    target_rows = TARGET_CHUNK_ROWS if target_rows is None else target_rows
    probe = df.select(key, time_col)
    memo_key = (probe.semanticHash(), key, hot_rows, target_rows)
    if memo_key not in _HOT_SERIES:
        _HOT_SERIES[memo_key] = _find_hot_series(probe, key, time_col, hot_rows, target_rows)
    return _HOT_SERIES[memo_key]


_HOT_SERIES: dict[tuple, tuple[list[tuple[bool, str, int]], int]] = {}


def _find_hot_series(df: DataFrame, key: str, time_col: str, hot_rows: int, target_rows: int) -> tuple[list, int]:
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(epoch_micros(time_col)).alias("lo"),
        F.max(epoch_micros(time_col)).alias("hi"),
    )
    long_ones = F.collect_list(F.when(F.col("n") > hot_rows, F.struct(key, "n", "lo", "hi")))
    found = per_key.agg(F.sum("n").alias("rows"), long_ones.alias("hot")).first()
    hot = []
    for row in found["hot"]:
        span = 1.0 if row["lo"] is None else max(1.0, (row["hi"] - row["lo"]) / 1_000_000)
        width = max(MIN_CHUNK_SECONDS, int(span * target_rows / row["n"]))
        hot.append((row[key] is None, row[key] or "", width))
    return hot, found["rows"] or 0


def with_chunk_widths(
    df: DataFrame,
    key: str = SYMBOL,
    time_col: str = TIME,
    chunk_seconds: int | None = None,
    auto: bool = True,
    min_seconds: int = 1,
    hot: list[tuple[bool, str, int]] | None = None,
) -> DataFrame | None:
    """Add ``_kn``, ``_kv`` (null-safe series key) and ``_width``, the chunk
    width of the row's series, or return None when nothing is to be chunked.

    With ``chunk_seconds`` every series gets that width.  Otherwise only hot
    series (:func:`hot_series`, unless given as ``hot``) get one, through a
    broadcast of the small hot list; all other series keep a null width, that is
    a single chunk.
    """
    keyed = df.withColumn("_kn", F.col(key).isNull()).withColumn("_kv", F.coalesce(F.col(key), F.lit("")))
    if chunk_seconds:
        return keyed.withColumn("_width", F.lit(max(chunk_seconds, min_seconds)).cast("long"))
    if not auto:
        return None
    hot = hot_series(df, key, time_col) if hot is None else hot
    if not hot:
        return None
    widths = df.sparkSession.createDataFrame(hot, "_kn boolean, _kv string, _width long").withColumn(
        "_width", F.greatest(F.col("_width"), F.lit(min_seconds).cast("long"))
    )
    return keyed.join(F.broadcast(widths), KEY_COLUMNS, "left")


def layout(
    df: DataFrame,
    before: int = 0,
    after: int = 0,
    time_range_seconds: int = 0,
    key: str = SYMBOL,
    time_col: str = TIME,
    chunk_seconds: int | None = None,
    auto: bool = True,
    measured: tuple[list[tuple[bool, str, int]], int] | None = None,
) -> SeriesLayout:
    """Arrange ``df`` for windows reaching ``before`` rows back, ``after`` rows
    ahead or ``time_range_seconds`` back in time.

    With ``chunk_seconds`` every series is split into chunks of that width.
    Without it (``auto``) only the hot series (:func:`hot_series`) are split,
    each with its own width, and when no series is hot the plain layout is
    used.  ``measured`` gives the hot series and the number of rows where they are
    known already.
    """
    if measured is None and auto and not chunk_seconds:
        measured = _measured_series(df, key, time_col)
    hot, rows_in_all = measured or (None, 0)
    keyed = with_chunk_widths(df, key, time_col, chunk_seconds, auto, max(time_range_seconds, 1), hot)
    if keyed is None:
        return SeriesLayout(_dealt(df, rows_in_all, key), key, time_col, False)
    rows = keyed.withColumn("_chunk", chunk_id(time_col, F.col("_width")))
    # Series without a width are one chunk and need no halo: only the rows of
    # split series take part in the chunk table and the edge extraction.
    split = rows.where(F.col("_width").isNotNull())
    chunks = split.select(*KEY_COLUMNS, "_chunk").distinct()
    chunks = chunks.withColumn("_ci", F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy("_chunk")))
    targets = chunks.select(*KEY_COLUMNS, F.col("_ci").alias("_ti"), F.col("_chunk").alias("_target"))

    def halo(edge: DataFrame, steps: list[int]) -> DataFrame:
        indexed = edge.join(chunks, [*KEY_COLUMNS, "_chunk"])
        fanned = indexed.withColumn("_step", F.explode(F.array(*[F.lit(s) for s in steps])))
        fanned = fanned.withColumn("_ti", F.col("_ci") + F.col("_step")).drop("_ci", "_step")
        return fanned.join(targets, [*KEY_COLUMNS, "_ti"]).drop("_ti").withColumn("_core", F.lit(False))

    within = Window.partitionBy(*KEY_COLUMNS, "_chunk")
    pieces = [rows.withColumn("_target", F.col("_chunk")).withColumn("_core", F.lit(True))]
    # Ranking sorts all rows of a task, and a task reading files can get any number of
    # them, so the rows of a large table are first dealt out evenly.
    ranked = _dealt(split, rows_in_all, "_id", time_col)
    if before:
        # dense_rank keeps exact copies together; "<= before" is planned as a
        # per-task group limit ahead of the exchange.
        tail = ranked.withColumn("_r", F.dense_rank().over(within.orderBy(*_reverse_series_order(time_col))))
        pieces.append(halo(tail.where(F.col("_r") <= before).drop("_r"), list(range(1, before + 1))))
    if after:
        head = ranked.withColumn("_r", F.dense_rank().over(within.orderBy(*series_order(time_col))))
        pieces.append(halo(head.where(F.col("_r") <= after).drop("_r"), list(range(-after, 0))))
    if time_range_seconds:
        micros = epoch_micros(time_col)
        width = F.col("_width") * 1_000_000
        bucket_end = micros - F.pmod(micros, width) + width
        recent = split.where(micros >= bucket_end - time_range_seconds * 1_000_000)
        pieces.append(halo(recent, [1]))
    frame = reduce(lambda a, b: a.unionByName(b), [p.select(*pieces[0].columns) for p in pieces])
    return SeriesLayout(_dealt(frame, rows_in_all, *KEY_COLUMNS, "_target"), key, time_col, True)


def _dealt(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """Deal a large table out by ``key`` to so many tasks that none holds too many rows."""
    if rows <= HOT_SERIES_ROWS:
        return df
    tasks = min(MOST_TASKS, max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)))
    return df.repartition(tasks, *key)


def with_parsed_time(df: DataFrame, source: str = "tx_time", target: str = TIME) -> DataFrame:
    """Add ``target``, the parsed form of the ISO text column ``source``."""
    return df.withColumn(target, parse_tx_time(source))


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a symbol, a price and a parsable time; ``tx_ts`` added.

    The null checks reach the Parquet scan as pushed filters.
    """
    return (
        with_parsed_time(ticks)
        .where(F.col(SYMBOL).isNotNull() & F.col("price").isNotNull())
        .where(F.col(TIME).isNotNull())
    )


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """:func:`valid_ticks` with one row per ``_id`` (copies share an ``_id``)."""
    return valid_ticks(ticks).dropDuplicates(["_id"])


def ordered_series(
    valid: DataFrame,
    before: int = 0,
    after: int = 0,
    time_range_seconds: int = 0,
    chunk_seconds: int | None = None,
    measured: tuple[list[tuple[bool, str, int]], int] | None = None,
) -> SeriesLayout:
    """Lay out valid ticks for series windows, one row per ``_id``.

    Copies of a document share ``_id`` and time, so they sit next to each
    other in series order (and in one chunk); dropping a row whose predecessor
    has the same ``_id`` removes them without the extra shuffle a
    ``dropDuplicates`` would cost.  Later windows on :meth:`SeriesLayout.window`
    reuse the exchange and the sort.
    """
    lay = layout(valid, before, after, time_range_seconds, chunk_seconds=chunk_seconds, measured=measured)
    w = lay.window()
    deduped = (
        lay.frame.withColumn("_same_as_prev", F.lag("_id").over(w) == F.col("_id"))
        .where(~F.coalesce(F.col("_same_as_prev"), F.lit(False)))
        .drop("_same_as_prev")
    )
    return SeriesLayout(deduped, lay.key, lay.time_col, lay.chunked)


def moving_average(
    df: DataFrame,
    before: int = 1,
    after: int = 1,
    value: str = "price",
    key: str = SYMBOL,
    time_col: str = TIME,
    out: str = "movingAverage",
    chunk_seconds: int | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Mean of ``value`` over the ``before`` previous, the current and the ``after``
    next rows of each series.

    Frames shrink at the ends of a series, nulls are skipped and an all-null
    frame gives null.  Null keys form one series, as ``partitionBy`` groups them.
    With ``dedupe``, copies of a document (same ``_id``, hence same values) are
    dropped first, inside the same exchange and sort.
    """
    lay = layout(df, before, after, key=key, time_col=time_col, chunk_seconds=chunk_seconds)
    frame = lay.frame
    if dedupe:
        same = F.lag("_id").over(lay.window()) == F.col("_id")
        frame = frame.withColumn("_same_as_prev", same).where(
            ~F.coalesce(F.col("_same_as_prev"), F.lit(False))
        ).drop("_same_as_prev")
    w = lay.window().rowsBetween(-before, after)
    return lay.finish(frame.withColumn(out, F.avg(value).over(w)))


def enrich_ticks(
    ticks: DataFrame,
    before: int = 1,
    after: int = 1,
    chunk_seconds: int | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Replace ``tx_time`` by its parsed timestamp and add ``movingAverage``.

    Keeps every row (repeats included, unless ``dedupe``) and every other
    column as it is.
    """
    parsed = with_parsed_time(ticks)
    averaged = moving_average(parsed, before=before, after=after, chunk_seconds=chunk_seconds, dedupe=dedupe)
    return averaged.withColumn("tx_time", F.col(TIME)).drop(TIME)


def average_above(enriched: DataFrame, threshold: float = 43.0, column: str = "movingAverage") -> DataFrame:
    """Rows whose average is strictly above ``threshold``; null averages drop out.

    Apply it after the window, never before: filtering first would change the
    neighbours of the remaining rows.
    """
    return enriched.where(F.col(column) > F.lit(threshold))


def _with_returns(frame: DataFrame, w: WindowSpec) -> DataFrame:
    return frame.withColumn("prev_price", F.lag("price").over(w)).withColumn(
        "ret",
        F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1),
    )


def tick_returns(valid: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """One row per tick with ``prev_price`` and ``ret = price / prev_price - 1``
    (null when ``prev_price`` is null or 0)."""
    lay = ordered_series(valid, before=1, chunk_seconds=chunk_seconds)
    return lay.finish(_with_returns(lay.frame, lay.window()))


def price_spikes(valid: DataFrame, share: float = 0.1, chunk_seconds: int | None = None) -> DataFrame:
    """Ticks whose price moves more than ``share`` away from the previous tick
    of the symbol: likely bad prints to check before analytics.

    Output: ``_id``, symbol, time, ``prev_price``, ``price`` and ``move``
    (``price / prev_price - 1``); ticks after a zero price are not judged.
    """
    returns = tick_returns(valid, chunk_seconds)
    return returns.where(F.abs(F.col("ret")) > share).select(
        "_id", SYMBOL, TIME, "prev_price", "price", F.col("ret").alias("move")
    )


def rolling_volatility(valid: DataFrame, ticks: int = 20, chunk_seconds: int | None = None) -> DataFrame:
    """Sample standard deviation of the returns of the last ``ticks`` ticks."""
    lay = ordered_series(valid, before=ticks, chunk_seconds=chunk_seconds)
    w = lay.window()
    frame = _with_returns(lay.frame, w)
    last = w.rowsBetween(-(ticks - 1), 0)
    n = F.count("ret").over(last)
    return lay.finish(frame.withColumn("volatility", F.when(n >= 2, F.stddev_samp("ret").over(last))))


def bollinger_bands(valid: DataFrame, ticks: int = 20, width: float = 2.0, chunk_seconds: int | None = None) -> DataFrame:
    """Mean price of the last ``ticks`` ticks with bands ``width`` population
    standard deviations above and below."""
    lay = ordered_series(valid, before=ticks - 1, chunk_seconds=chunk_seconds)
    w = lay.window().rowsBetween(-(ticks - 1), 0)
    out = (
        lay.frame.withColumn("mid", F.avg("price").over(w))
        .withColumn("_sd", F.stddev_pop("price").over(w))
        .withColumn("upper", F.col("mid") + F.lit(width) * F.col("_sd"))
        .withColumn("lower", F.col("mid") - F.lit(width) * F.col("_sd"))
        .drop("_sd")
    )
    return lay.finish(out)


def moving_average_crossover(
    valid: DataFrame, short: int = 5, long: int = 20, chunk_seconds: int | None = None
) -> DataFrame:
    """Ticks where the ``short``-tick mean crosses the ``long``-tick mean.

    The sign of ``short_avg - long_avg`` is decided in exact decimal arithmetic
    (``long * sum_short - short * sum_long``), so a flat stretch of equal prices
    never shows a crossing caused by rounding.  Only ticks from position
    ``long + 1`` on are considered (the frame of ``long + 1`` rows ending at
    the tick is full), where both means and the previous ones are complete.
    """
    lay = ordered_series(valid, before=long, chunk_seconds=chunk_seconds)
    w = lay.window()
    ws = w.rowsBetween(-(short - 1), 0)
    wl = w.rowsBetween(-(long - 1), 0)
    exact = F.col("price").cast("decimal(24,8)")
    sign = F.signum(F.lit(long) * F.sum(exact).over(ws) - F.lit(short) * F.sum(exact).over(wl))
    marked = (
        lay.frame.withColumn("short_avg", F.avg("price").over(ws))
        .withColumn("long_avg", F.avg("price").over(wl))
        .withColumn("_full", F.count(F.lit(1)).over(w.rowsBetween(-long, 0)) > long)
        .withColumn("_sign", sign)
        .withColumn("_prev_sign", F.lag("_sign").over(w))
    )
    direction = (
        F.when((F.col("_prev_sign") <= 0) & (F.col("_sign") > 0), F.lit("up"))
        .when((F.col("_prev_sign") >= 0) & (F.col("_sign") < 0), F.lit("down"))
    )
    out = marked.withColumn("direction", direction).where(F.col("_full") & F.col("direction").isNotNull())
    return lay.finish(out.drop("_full", "_sign", "_prev_sign"))


def time_range_average(valid: DataFrame, seconds: int = 60, chunk_seconds: int | None = None) -> DataFrame:
    """Mean price and count of the symbol's ticks in ``[t - seconds, t]``.

    A range frame on the time itself, so every tick at exactly ``t`` counts.  Series
    are in this order already, so they are sorted and held once.
    """
    lay = ordered_series(valid, time_range_seconds=seconds, chunk_seconds=chunk_seconds)
    # Only SQL takes an interval as the bound of a frame.
    frame = (
        f"(PARTITION BY {', '.join(lay.partition)} ORDER BY {TIME} "
        f"RANGE BETWEEN INTERVAL {int(seconds)} SECONDS PRECEDING AND CURRENT ROW)"
    )
    return lay.finish(
        lay.frame.withColumns({"avg_60s": F.expr(f"avg(price) OVER {frame}"), "n_60s": F.expr(f"count(price) OVER {frame}")})
    )


def max_drawdown(valid: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Largest fall from the running peak price, one row per symbol.

    Ticks with a price of 0 or less are left out.  Among ticks reaching the
    largest drawdown the earliest one names ``trough_price`` and ``peak_price``.
    The running peak of a chunked series is the larger of the chunk's own
    running maximum and the maximum of all earlier chunks.
    """
    lay = ordered_series(valid.where(F.col("price") > 0), chunk_seconds=chunk_seconds)
    running = lay.window().rowsBetween(Window.unboundedPreceding, 0)
    rows = lay.core(lay.frame).withColumn("_peak", F.max("price").over(running))
    if lay.chunked:
        rows = lay.with_chunk_prefix(rows, "price", "max", "_before")
        rows = rows.withColumn("_peak", F.greatest("_peak", F.coalesce("_before", "_peak")))
    dd = rows.withColumn("_dd", (F.col("_peak") - F.col("price")) / F.col("_peak"))
    first_worst = F.min_by(
        F.struct(F.col("_dd"), F.col("_peak"), F.col("price")),
        F.struct((-F.col("_dd")).alias("d"), F.col(TIME), F.col("_id")),
    )
    return (
        dd.groupBy(SYMBOL)
        .agg(first_worst.alias("_w"))
        .select(
            SYMBOL,
            F.col("_w._dd").alias("max_drawdown"),
            F.col("_w._peak").alias("peak_price"),
            F.col("_w.price").alias("trough_price"),
        )
    )


def tick_gaps(valid: DataFrame, seconds: int = 300, chunk_seconds: int | None = None) -> DataFrame:
    """Silences longer than ``seconds`` between consecutive ticks of a symbol."""
    lay = ordered_series(valid, before=1, chunk_seconds=chunk_seconds)
    w = lay.window()
    out = (
        lay.frame.withColumn("prev_id", F.lag("_id").over(w))
        .withColumn("gap_start", F.lag(TIME).over(w))
        .withColumn("gap_end", F.col(TIME))
        .withColumn("gap_seconds", seconds_between("gap_end", "gap_start"))
    )
    return lay.finish(out).where(F.col("gap_seconds") > seconds).select(
        SYMBOL, "prev_id", "_id", "gap_start", "gap_end", "gap_seconds"
    )


def _series_of_runs(valid: DataFrame, chunk_seconds: int | None) -> list[SeriesLayout]:
    """Lay out series to find runs in; split series apart from all others.

    The runs of a series that is not split are whole in its task, so only those of
    split series are shuffled again.  Names take no part in runs and stay behind.
    """
    ticks = valid.select("_id", SYMBOL, TIME, "price")
    if chunk_seconds:
        return [ordered_series(ticks, chunk_seconds=chunk_seconds)]
    hot, rows = _measured_series(valid, SYMBOL, TIME)
    if not hot:
        return [ordered_series(ticks, measured=(hot, rows))]
    is_hot = F.coalesce(F.col(SYMBOL).isin([symbol for missing, symbol, _ in hot if not missing]), F.lit(any(missing for missing, *_ in hot)))
    return [ordered_series(ticks.where(~is_hot), measured=([], rows)), ordered_series(ticks.where(is_hot), measured=(hot, rows))]


def _numbered_runs(lay: SeriesLayout, value: str, starts_run: Callable[[Column, Column], Column], min_ticks: int = 1) -> DataFrame:
    """Number the runs of each series: a run begins where ``starts_run`` holds for
    the ``value`` of a tick and that of the tick before (null for the first tick).

    Run numbers count run starts from the beginning of the series; a chunk
    adds the starts of all earlier chunks to its own running count, and its first
    tick follows the last one of those.  ``_place`` counts the ticks of the series or
    chunk.  With ``min_ticks`` above 1, runs of a single tick may be left out.
    """
    w = lay.window()
    rows, before, after = lay.frame, F.lag(value).over(w), F.lead(value).over(w)
    if lay.chunked:
        # Chunks are read for their rows and for the prefixes.  With the same columns and
        # filter each time, as joins on the chunk ask for, they are shuffled only once.
        rows = rows.where(F.col("_target").isNotNull()).withColumn(SYMBOL, F.when(~F.col("_kn"), F.col("_kv")))
        rows = rows.withColumn("_tick", F.struct(TIME, "_id", "price"))
        rows = lay.with_chunk_prefix(rows, "_tick", "max", "_before_chunk").drop("_tick")
        same = F.coalesce(F.lag("_id").over(w), F.col("_before_chunk._id")) == F.col("_id")
        rows = rows.withColumn("_same_as_prev", same).where(~F.coalesce(F.col("_same_as_prev"), F.lit(False)))
        before = F.coalesce(before, F.col(f"_before_chunk.{value}"))
    starts = starts_run(F.col(value), before)
    flagged = rows.withColumns({"_start": starts.cast("long"), "_alone": starts & after.isNotNull() & starts_run(after, F.col(value))})
    if min_ticks > 1:
        flagged = flagged.where(~F.col("_alone"))
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.withColumns({"_run": F.sum("_start").over(so_far), "_place": F.row_number().over(w)})
    if lay.chunked:
        numbered = lay.with_chunk_prefix(numbered, "_start", "sum", "_before")
        numbered = numbered.withColumn("_run", F.col("_run") + F.coalesce(F.col("_before"), F.lit(0)))
    return numbered


def _first_last(value: str, place: str | None = None) -> tuple[Column, Column]:
    """``value`` of the first and of the last tick.  By its ``place``, a number, ticks
    are grouped without a sort, unless the value is a text."""
    order = F.col(place) if place else F.struct(F.col(TIME), F.col("_id"))
    return F.min_by(value, order), F.max_by(value, order)


def tick_sessions(valid: DataFrame, seconds: int = 300, chunk_seconds: int | None = None) -> DataFrame:
    """Split each series into sessions at silences longer than ``seconds``."""

    def starts_session(time: Column, before: Column) -> Column:
        return F.coalesce(seconds_between(time, before) > seconds, F.lit(True))

    def sessions(lay: SeriesLayout) -> DataFrame:
        # A session can go on in the next chunk, where places start again.
        first_price, last_price = _first_last("price", None if lay.chunked else "_place")
        return _numbered_runs(lay, TIME, starts_session).groupBy(SYMBOL, "_run").agg(
            F.min(TIME).alias("session_start"),
            F.max(TIME).alias("session_end"),
            F.count(F.lit(1)).alias("ticks"),
            first_price.alias("first_price"),
            last_price.alias("last_price"),
        ).drop("_run")

    return reduce(DataFrame.unionByName, [sessions(lay) for lay in _series_of_runs(valid, chunk_seconds)])


def frozen_price_runs(valid: DataFrame, min_ticks: int = 10, chunk_seconds: int | None = None) -> DataFrame:
    """Maximal runs of at least ``min_ticks`` consecutive ticks at one price."""

    def changed(price: Column, before: Column) -> Column:
        return F.coalesce(before != price, F.lit(True))

    first_id, last_id = _first_last("_id")
    runs = [
        _numbered_runs(lay, "price", changed, min_ticks)
        .groupBy(SYMBOL, "_run")
        .agg(
            first_id.alias("first_id"),
            last_id.alias("last_id"),
            F.min(TIME).alias("start_ts"),
            F.max(TIME).alias("end_ts"),
            F.first("price").alias("price"),
            F.count(F.lit(1)).alias("ticks"),
        )
        .where(F.col("ticks") >= min_ticks)
        .drop("_run")
        for lay in _series_of_runs(valid, chunk_seconds)
    ]
    return reduce(DataFrame.unionByName, runs)


def _ema_partitions(alpha: float):
    """Arrow-batch scan computing the EMA over sorted, symbol-clustered rows.

    Carries the current symbol, its EMA and the last ``_id`` across batches;
    repeated ``_id`` rows (exact copies) are skipped.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = object()
        ema = 0.0
        last_id = None
        for pdf in batches:
            symbols = pdf[SYMBOL].tolist()
            ids = pdf["_id"].tolist()
            prices = pdf["price"].tolist()
            keep = []
            out = []
            for i in range(len(ids)):
                if symbols[i] != key:
                    key = symbols[i]
                    ema = prices[i]
                    last_id = ids[i]
                elif ids[i] == last_id:
                    continue
                else:
                    ema = alpha * prices[i] + (1.0 - alpha) * ema
                    last_id = ids[i]
                keep.append(i)
                out.append(ema)
            part = pdf.iloc[keep].copy()
            part["ema"] = out
            yield part

    return scan


def _ema_chunks(alpha: float):
    """Each chunk's share of the average over sorted, chunk-clustered rows:
    ``_own`` as if nothing came before the chunk, and ``_weight``, how much the
    average before it still counts."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, own, weight, place = None, 0.0, 1.0, 0
        for pdf in batches:
            out = []
            for *key, price in zip(*(pdf[c] for c in [*KEY_COLUMNS, "_target", "price"])):
                if key != chunk:
                    chunk, own, weight, place = key, 0.0, 1.0, 0
                own = alpha * price + (1.0 - alpha) * own
                weight *= 1.0 - alpha
                place += 1
                out.append((own, weight, place))
            yield pdf.assign(**{name: [o[i] for o in out] for i, name in enumerate(("_own", "_weight", "_place"))})

    return scan


def _ema_carry(ends: pd.DataFrame) -> pd.DataFrame:
    """The average before each chunk of a series; the series starts at its first price."""
    ends = ends.sort_values("_target")
    before, carries = ends["_first"].iloc[0], []
    for own, weight in zip(ends["_own"], ends["_weight"]):
        carries.append(before)
        before = own + weight * before
    return ends[[*KEY_COLUMNS, "_target"]].assign(_before=carries)


def exponential_moving_average(valid: DataFrame, span: int = 10, chunk_seconds: int | None = None) -> DataFrame:
    """Exponentially weighted mean with ``alpha = 2 / (span + 1)``.

    Input: :func:`valid_ticks` rows (copies allowed; they are dropped).  The
    first tick of a series starts the average at its own price.

    Ordinary series: the recurrence runs in Arrow batches over partitions
    clustered by symbol and sorted by time, carrying its state across batches.
    Hot series: each chunk runs the recurrence on its own, and the average
    before it is carried along the small table of chunk ends, so chunks run in
    parallel and no history is cut off.
    """
    alpha = 2.0 / (span + 1)
    schema = "_id string, company_symbol string, tx_ts timestamp, price double, ema double"
    lay = ordered_series(valid, chunk_seconds=chunk_seconds)
    if lay.chunked:
        rows = lay.frame.select("_id", SYMBOL, TIME, "price", *KEY_COLUMNS, "_target")
        key = [*KEY_COLUMNS, "_target"]
        kinds = dict(rows.dtypes)
        key_schema = ", ".join(f"{c} {kinds[c]}" for c in key)
        parts = rows.repartition(*key).sortWithinPartitions(*key, TIME, "_id").mapInPandas(
            _ema_chunks(alpha),
            f"_id string, company_symbol string, tx_ts timestamp, price double, {key_schema}, "
            "_own double, _weight double, _place long",
        )
        ends = parts.groupBy(*key).agg(
            F.max_by("_own", "_place").alias("_own"),
            F.max_by("_weight", "_place").alias("_weight"),
            F.min_by("price", "_place").alias("_first"),
        )
        carried = ends.groupBy(*KEY_COLUMNS).applyInPandas(_ema_carry, f"{key_schema}, _before double")
        return parts.join(carried, key).select(
            "_id", SYMBOL, TIME, "price", (F.col("_own") + F.col("_weight") * F.col("_before")).alias("ema")
        )
    cols = ["_id", SYMBOL, TIME, "price"]
    ordered = (
        valid.select(*cols)
        .repartition(SYMBOL)
        .sortWithinPartitions(SYMBOL, TIME, "_id")
    )
    return ordered.mapInPandas(_ema_partitions(alpha), schema)


def _keyed(df: DataFrame, key: str = SYMBOL) -> DataFrame:
    return df.withColumn("_kn", F.col(key).isNull()).withColumn("_kv", F.coalesce(F.col(key), F.lit("")))


def update_moving_average(
    current: DataFrame,
    added: DataFrame,
    before: int = 1,
    after: int = 1,
    chunk_seconds: int | None = None,
    out: str = "movingAverage",
    full_fraction: float | None = None,
) -> DataFrame:
    """Moving averages of ``current`` plus ``added`` rows, recomputing only
    what the new rows can change.

    ``current`` holds rows with their averages in ``out``; ``added`` holds new
    rows without.  Both carry ``tx_ts``.  Hot series of ``current`` are cut
    into time chunks (every series, with ``chunk_seconds``); other series are
    one chunk each.  A new row can only change rows of its own chunk and of
    the nearest non-empty
    chunk on either side (a row's neighbours lie in its chunk or the adjacent
    non-empty ones), so those *affected* chunks are recomputed, with one more
    chunk on each side as context, and every other row is carried over as it
    is.  The result equals a full recomputation over both tables.

    With ``full_fraction``, a batch that reaches more than that share of all
    chunks (one aggregate over the small chunk table decides) is applied by a
    single full pass instead, which is then cheaper than the bookkeeping.
    """
    hot = [] if chunk_seconds else hot_series(current)
    if chunk_seconds:
        keyed_current = with_chunk_widths(current, chunk_seconds=chunk_seconds)
        keyed_added = with_chunk_widths(added, chunk_seconds=chunk_seconds)
    else:
        widths = current.sparkSession.createDataFrame(hot, "_kn boolean, _kv string, _width long")
        keyed_current = _keyed(current).join(F.broadcast(widths), KEY_COLUMNS, "left")
        keyed_added = _keyed(added).join(F.broadcast(widths), KEY_COLUMNS, "left")
    keyed_current = keyed_current.withColumn("_chunk", chunk_id(TIME, F.col("_width"))).drop("_width")
    # The batch and the chunk table are small and read several times below:
    # checkpoint them once to the shared checkpoint folder.
    keyed_added = keyed_added.withColumn("_chunk", chunk_id(TIME, F.col("_width"))).drop("_width")
    keyed_added = keyed_added.checkpoint(eager=True)
    chunk_cols = [*KEY_COLUMNS, "_chunk"]
    chunks = keyed_current.select(*chunk_cols).unionByName(keyed_added.select(*chunk_cols)).distinct()
    chunks = chunks.withColumn(
        "_ci", F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy("_chunk"))
    ).checkpoint(eager=True)
    touched = keyed_added.select(*chunk_cols).distinct().join(chunks, chunk_cols)

    def around(reach: int) -> DataFrame:
        shifted = touched.withColumn("_d", F.explode(F.sequence(F.lit(-reach), F.lit(reach))))
        shifted = shifted.select(*KEY_COLUMNS, (F.col("_ci") + F.col("_d")).alias("_ci")).distinct()
        return shifted.join(chunks, [*KEY_COLUMNS, "_ci"]).select(*chunk_cols)

    affected = around(max(before, after))
    if full_fraction is not None:
        counts = chunks.join(affected.withColumn("_a", F.lit(1)), chunk_cols, "left").agg(
            F.count(F.lit(1)).alias("all"), F.count("_a").alias("hit")
        ).first()
        if counts["hit"] > full_fraction * counts["all"]:
            both = current.drop(out).unionByName(added, allowMissingColumns=True)
            full = moving_average(both, before, after, out=out, chunk_seconds=None)
            return full.select(*current.columns)
    context = around(max(before, after) + 1)
    kept = keyed_current.join(affected, chunk_cols, "left_anti")
    context_rows = keyed_current.join(context, chunk_cols, "left_semi").drop(out).unionByName(
        keyed_added, allowMissingColumns=True
    )
    # Many chunks of one hot series are spread over tasks again.
    lay = layout(context_rows.withColumnRenamed("_chunk", "_part"), before, after, chunk_seconds=chunk_seconds, auto=bool(hot))
    averaged = lay.core(lay.frame.withColumn(out, F.avg("price").over(lay.window().rowsBetween(-before, after))))
    recomputed = averaged.drop("_chunk").withColumnRenamed("_part", "_chunk").join(affected, chunk_cols, "left_semi")
    columns = current.columns
    return kept.select(*columns).unionByName(recomputed.select(*columns))
