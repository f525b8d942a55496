"""Synthetic market data: securities, symbols, price paths and tick tables.

Everything random is a *seeded draw*: ``xxhash64(seed, tag, keys...)``
reduced modulo the range wanted.  A draw depends only on its keys, never on
partitioning or task order, so the same seed rebuilds the same tables on any
cluster, and a lost task recomputes exactly what it produced before.

Prices are integer cents.  A move of ``ppm`` parts per million turns ``c``
into ``floor((c * (1000000 + ppm) + 500000) / 1000000)``: the price is rounded
to the cent at every step, so low prices can stay frozen (under 5.00 a move of
at most 0.1 % is below half a cent).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.times import format_utc
from tickframe.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small

KINDS = ("adjective", "noun", "ending")
OPEN_CENTS_MIN = 100
OPEN_CENTS_MAX = 10_000
PPM_SCALE = 1_000_000
STEP_CHUNK = 1024


def draw(seed: int, tag: str, *keys: Column) -> Column:
    """Seeded 64-bit hash of ``(seed, tag, keys)``; the source of all randomness."""
    return F.xxhash64(F.lit(seed), F.lit(tag), *keys)


def uniform_int(seed: int, tag: str, low: int, high: int, *keys: Column) -> Column:
    """Seeded integer uniform in ``low..high`` (inclusive)."""
    return F.lit(low) + F.pmod(draw(seed, tag, *keys), F.lit(high - low + 1))


def _clean_word(word: Column) -> Column:
    return F.regexp_replace(F.upper(word), r"^\s+|\s+$", "")


def build_securities(spark: SparkSession, words: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Invent ``n`` securities from the word lists of ``words``.

    ``words`` has ``kind`` (adjective, noun, ending), ``idx`` (0-based line
    within its kind) and ``word``.  Each part is a line of its kind drawn with
    replacement, every line equally likely (a repeated entry weighs more),
    upper-cased with outer white space removed.  ``open_cents`` is uniform in
    100..10000.  A negative ``n`` gives one security, zero gives none.
    """
    n = 1 if n < 0 else n
    lines = words.select("kind", "idx", _clean_word(F.col("word")).alias("word"))
    sizes = {r["kind"]: r["n"] for r in lines.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    securities = spark.range(0, n).withColumnRenamed("id", "security_id")
    for kind in KINDS:
        size = sizes.get(kind, 0)
        if size == 0:
            raise ValueError(f"no {kind} entries in the word list")
        pick = F.pmod(draw(seed, kind, F.col("security_id")), F.lit(size))
        table = lines.where(F.col("kind") == kind).select(
            F.col("idx").alias(f"_{kind}_idx"), F.col("word").alias(kind)
        )
        # The exact count above bounds the list: broadcast it when small.
        if size <= BROADCAST_ROW_LIMIT:
            table = F.broadcast(table)
        securities = securities.withColumn(f"_{kind}_idx", pick).join(table, f"_{kind}_idx").drop(f"_{kind}_idx")
    return securities.select(
        "security_id",
        *KINDS,
        F.concat_ws(" ", *[F.col(k) for k in KINDS]).alias("company_name"),
        uniform_int(seed, "open", OPEN_CENTS_MIN, OPEN_CENTS_MAX, F.col("security_id")).alias("open_cents"),
    )


def _greedy_symbols(pdf: pd.DataFrame) -> pd.DataFrame:
    """Shortest free candidate per row, rows taken in ``security_id`` order."""
    taken: set[str] = set()
    out = []
    for adj, suffix in zip(pdf["_a"], pdf["_suffix"]):
        symbol = None
        for x in range(1, len(adj)):
            candidate = adj[:x] + suffix
            if candidate not in taken:
                taken.add(candidate)
                symbol = candidate
                break
        out.append(symbol)
    return pd.DataFrame({"security_id": pdf["security_id"].to_numpy(), "company_symbol": out})


def assign_symbols(securities: DataFrame) -> DataFrame:
    """Give each security the shortest symbol no earlier security holds.

    Candidates are the first ``x`` characters of the upper-cased adjective
    followed by the first characters of noun and ending, for ``x`` from 1 to
    ``length - 1``; rows are served in ``security_id`` order and a row with no
    free candidate gets null.

    The greedy assignment splits exactly into independent groups: two
    candidates can only be equal when they start with the same character and
    end with the same two initials.  Within one adjective and suffix only the
    first ``length - 1`` rows can ever win a candidate, so the rest are null
    without entering a group; that bounds every group by the word lists, not
    by the number of securities.  Groups run in ``applyInPandas``.
    """
    base = securities.select(
        "security_id",
        F.upper("adjective").alias("_a"),
        F.concat(F.substring(F.upper("noun"), 1, 1), F.substring(F.upper("ending"), 1, 1)).alias("_suffix"),
    ).withColumn("_len", F.length("_a"))
    short_suffix = base.where(F.length("_suffix") != 2).limit(1).count() > 0
    max_len = base.agg(F.max("_len")).first()[0] or 0
    w = Window.partitionBy("_a", "_suffix").orderBy("security_id")
    contenders = (
        base.where(F.col("_len") >= 2)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= F.lit(max(max_len - 1, 1)))
        .where(F.col("_rank") <= F.col("_len") - 1)
    )
    first = F.substring("_a", 1, 1)
    group = first if short_suffix else F.concat(first, F.lit("\u0000"), F.col("_suffix"))
    assigned = (
        contenders.withColumn("_group", group)
        .repartition("_group")
        .sortWithinPartitions("_group", "security_id")
        .groupBy("_group")
        .applyInPandas(
            lambda pdf: _greedy_symbols(pdf.sort_values("security_id")),
            "security_id long, company_symbol string",
        )
    )
    return securities.select("security_id").join(assigned, "security_id", "left")


def _compound_scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compound moves over rows sorted by (security_id, step), carrying the
    current security and price across Arrow batches."""
    current = None
    cents = 0
    last_step = None
    for pdf in batches:
        ids = pdf["security_id"].tolist()
        steps = pdf["step"].tolist()
        ppms = pdf["ppm"].tolist()
        opens = pdf["open_cents"].tolist()
        keep = []
        out = []
        for i in range(len(ids)):
            if ids[i] != current:
                current = ids[i]
                cents = opens[i]
                last_step = None
            if steps[i] == last_step:
                continue
            cents = (cents * (PPM_SCALE + ppms[i]) + PPM_SCALE // 2) // PPM_SCALE
            last_step = steps[i]
            keep.append(i)
            out.append(cents)
        part = pdf.iloc[keep].drop(columns=["ppm", "open_cents"])
        part["cents"] = pd.Series(out, index=part.index, dtype="int64")
        yield part


def compound_moves(moves: DataFrame) -> DataFrame:
    """Price path in cents from ``(security_id, step, ppm, open_cents)`` rows.

    The recurrence is sequential per security, so the rows are clustered by
    security and sorted by step, then scanned in Arrow batches that carry the
    last price forward: a long path streams through one task without being
    held in memory.  Extra columns pass through.
    """
    extra = [c for c in moves.columns if c not in ("security_id", "step", "ppm", "open_cents")]
    schema = ", ".join(
        ["security_id long", "step long"]
        + [f"`{f.name}` {f.dataType.simpleString()}" for f in moves.schema.fields if f.name in extra]
        + ["cents long"]
    )
    ordered = (
        moves.select("security_id", "step", *extra, "ppm", "open_cents")
        .repartition("security_id")
        .sortWithinPartitions("security_id", "step")
    )
    return ordered.mapInPandas(_compound_scan, schema)


def compound_prices(moves: DataFrame, securities: DataFrame) -> DataFrame:
    """Cents after every move, per security; moves of unknown securities are dropped."""
    opens = broadcast_if_small(securities.select("security_id", "open_cents"))
    return compound_moves(moves.select("security_id", "step", "ppm").join(opens, "security_id")).select(
        "security_id", "step", "cents"
    )


def _tick_time(start_seconds: int) -> Column:
    return F.timestamp_seconds(F.lit(start_seconds) + F.col("step") - 1)


def moves_to_ticks(moves: DataFrame, securities: DataFrame, start_seconds: int) -> DataFrame:
    """Tick documents from stored moves: price is cents / 100, one second per step."""
    sec = broadcast_if_small(securities.select("security_id", "open_cents", "company_symbol", "company_name"))
    paths = compound_moves(moves.select("security_id", "step", "ppm").join(sec, "security_id"))
    return paths.select(
        "security_id",
        "step",
        "company_symbol",
        "company_name",
        (F.col("cents") / 100.0).alias("price"),
        format_utc(_tick_time(start_seconds)).alias("tx_time"),
    )


def _steps(steps: int) -> tuple[Column, Column]:
    """Two-level step generator: chunks of ``STEP_CHUNK`` steps, then steps,
    so no row ever holds an array longer than ``STEP_CHUNK``."""
    chunks = F.explode(F.sequence(F.lit(0), F.lit((max(steps, 1) - 1) // STEP_CHUNK).cast("long")))
    start = F.col("_chunk") * STEP_CHUNK + 1
    end = F.least(F.lit(steps).cast("long"), start + STEP_CHUNK - 1)
    return chunks, F.explode(F.sequence(start, end))


def build_ticks(
    securities: DataFrame,
    steps: int,
    start_seconds: int,
    seed: int = 0,
    volatility: int = 1,
) -> DataFrame:
    """Random-walk ticks: one row per security and step 1..``steps``.

    A move is a seeded integer ppm uniform in ``-1000 v .. 1000 v``; prices are
    compounded from ``open_cents`` as in :func:`compound_moves` and the opening
    price itself is never emitted.  ``tx_time`` is ``start + step - 1`` seconds.
    ``_id`` is 24 hex digits: the tick's second, the security and the step.
    """
    if steps <= 0:
        raise ValueError("steps must be positive")
    width = int(round(1000 * volatility))
    chunks, step_values = _steps(steps)
    listed = securities.select("security_id", "company_symbol", "company_name", "open_cents")
    expanded = (
        listed.withColumn("_chunk", chunks)
        .withColumn("step", step_values)
        .drop("_chunk")
        .withColumn("ppm", uniform_int(seed, "move", -width, width, F.col("security_id"), F.col("step")))
    )
    paths = compound_moves(expanded)
    tick_time = _tick_time(start_seconds)
    return paths.select(
        F.format_string("%08x%08x%08x", F.unix_seconds(tick_time), F.col("security_id"), F.col("step")).alias("_id"),
        "security_id",
        "step",
        "company_symbol",
        "company_name",
        (F.col("cents") / 100.0).alias("price"),
        format_utc(tick_time).alias("tx_time"),
    )


def generate_stock_data(
    spark: SparkSession,
    words: DataFrame,
    n: int = 10,
    steps: int = 60,
    start_seconds: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Securities from the word lists, unique symbols, then random-walk ticks
    in the collection's schema."""
    securities = build_securities(spark, words, n, seed)
    symbols = assign_symbols(securities)
    listed = securities.join(symbols, "security_id")
    ticks = build_ticks(listed, steps, start_seconds, seed)
    return ticks.select("_id", "company_symbol", "company_name", "price", "tx_time")
