"""Data-quality operators: de-duplication, validation, lateness and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import epoch_micros, seconds_between
from tickframe.operators.joins import broadcast_if_small
from tickframe.operators.series import layout, with_parsed_time
from tickframe.sources.tables import TICK_FIELDS

SYMBOL = "company_symbol"


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One row per ``_id``; rows with equal content but another ``_id`` stay.

    Copies share their ``_id`` and values, so which copy survives does not
    matter.  The partial aggregate drops copies before the shuffle.
    """
    return ticks.dropDuplicates(["_id"])


REASON_NULL_SYMBOL = "null_symbol"
REASON_NULL_NAME = "null_name"
REASON_BAD_PRICE = "bad_price"
REASON_BAD_TIME = "bad_time"


def validate_ticks(ticks: DataFrame) -> DataFrame:
    """Tag each tick with the first rule it breaks, or null when it passes.

    Rules in order: symbol present, name present, price present and above 0,
    time parsable.  Output: the tick columns with ``tx_ts`` in place of
    ``tx_time``, and ``reason``.
    """
    parsed = with_parsed_time(ticks)
    reason = (
        F.when(F.col(SYMBOL).isNull(), F.lit(REASON_NULL_SYMBOL))
        .when(F.col("company_name").isNull(), F.lit(REASON_NULL_NAME))
        .when(F.col("price").isNull() | (F.col("price") <= 0), F.lit(REASON_BAD_PRICE))
        .when(F.col("tx_ts").isNull(), F.lit(REASON_BAD_TIME))
    )
    return parsed.select("_id", SYMBOL, "company_name", "price", "tx_ts", reason.alias("reason"))


def inserted_at(object_id: str = "_id"):
    """Insert second carried in the first 8 hex digits of an object id."""
    return F.timestamp_seconds(F.conv(F.substring(F.col(object_id), 1, 8), 16, 10).cast("long"))


def late_ticks(ticks: DataFrame, seconds: int = 60) -> DataFrame:
    """Ticks stored more than ``seconds`` after their observation time.

    The insert time is read from the object id, so no extra column is needed.
    Lateness is decided per row before copies are dropped, so only the late
    rows reach the de-duplication shuffle.
    """
    late = (
        with_parsed_time(ticks)
        .where(F.col("tx_ts").isNotNull())
        .withColumn("inserted_at", inserted_at())
        .withColumn("lag_seconds", seconds_between("inserted_at", "tx_ts"))
        .where(F.col("lag_seconds") > seconds)
        .select("_id", SYMBOL, "tx_ts", "inserted_at", "lag_seconds")
    )
    return dedupe_ticks(late)


def orphan_ticks(ticks: DataFrame, securities: DataFrame) -> DataFrame:
    """Ticks (one per ``_id``) whose symbol matches no listed security exactly."""
    listed = broadcast_if_small(securities.select(SYMBOL).where(F.col(SYMBOL).isNotNull()).distinct())
    candidates = ticks.where(F.col(SYMBOL).isNotNull())
    return dedupe_ticks(candidates.join(listed, SYMBOL, "left_anti")).select(*TICK_FIELDS)


def ticks_with_security(ticks: DataFrame, securities: DataFrame) -> DataFrame:
    """Pair every tick (one per ``_id``) with each security of the same symbol."""
    sec = broadcast_if_small(
        securities.select(
            "security_id", SYMBOL, F.col("company_name").alias("_sec_name"), "open_cents"
        ).where(F.col(SYMBOL).isNotNull())
    )
    joined = with_parsed_time(ticks.where(F.col(SYMBOL).isNotNull())).join(sec, SYMBOL)
    # The broadcast join keeps the scan's partitioning; copies of a tick are
    # then dropped per (tick, security) pair, after unmatched ticks are gone.
    return joined.dropDuplicates(["_id", "security_id"]).select(
        "_id",
        "security_id",
        SYMBOL,
        "price",
        "tx_ts",
        "open_cents",
        F.coalesce(F.col("company_name") == F.col("_sec_name"), F.lit(False)).alias("name_matches"),
    )


COMPARED = ["company_symbol", "company_name", "price", "tx_time"]


def reconcile(dump: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare a dump with the collection by ``_id``.

    Status ``only_dump`` or ``only_ticks`` for ids on one side, ``differs``
    when no dump row of an id equals its tick (nulls compare equal).  Both
    sides are tagged and unioned, then grouped twice, first by id and values
    and then by id; a single exchange on ``_id`` serves both groupings.
    """
    tagged = dump.select("_id", *COMPARED, F.lit(1).alias("_d"), F.lit(0).alias("_t")).unionByName(
        ticks.select("_id", *COMPARED, F.lit(0).alias("_d"), F.lit(1).alias("_t"))
    ).where(F.col("_id").isNotNull())
    by_value = tagged.repartition("_id").groupBy("_id", *COMPARED).agg(
        F.max("_d").alias("_d"), F.max("_t").alias("_t")
    )
    by_id = by_value.groupBy("_id").agg(
        F.max("_d").alias("in_dump"),
        F.max("_t").alias("in_ticks"),
        F.max((F.col("_d") * F.col("_t"))).alias("equal"),
    )
    status = (
        F.when(F.col("in_ticks") == 0, F.lit("only_dump"))
        .when(F.col("in_dump") == 0, F.lit("only_ticks"))
        .when(F.col("equal") == 0, F.lit("differs"))
    )
    return by_id.select("_id", status.alias("status")).where(F.col("status").isNotNull())


UNRESOLVED = "unresolved"


def _plain(name: str):
    """Text without outer spaces in upper case; empty text matches nothing."""
    text = F.upper(F.trim(name))
    return F.when(text != "", text)


def _listed_by(securities: DataFrame, column: str, prefix: str) -> DataFrame:
    """For every plain ``column``: how many securities have it, and one of them."""
    record = F.struct("security_id", SYMBOL, "company_name")
    found = securities.groupBy(_plain(column).alias(f"{prefix}_key")).agg(F.count("*").alias(f"{prefix}_n"), F.min(record).alias(prefix))
    return broadcast_if_small(found.where(F.col(f"{prefix}_key").isNotNull()))


def repair_identity(ticks: DataFrame, securities: DataFrame) -> DataFrame:
    """Give every tick (one per ``_id``) the symbol and name of its security.

    The security is found by symbol, or by name where no security has the symbol;
    outer spaces and case do not matter.  A tick that fits several securities, or
    none, keeps its own texts and is ``unresolved``.
    """
    by_symbol, by_name = _listed_by(securities, SYMBOL, "_s"), _listed_by(securities, "company_name", "_c")
    docs = dedupe_ticks(ticks).withColumn("_s_key", _plain(SYMBOL)).withColumn("_c_key", _plain("company_name"))
    matched = docs.join(by_symbol, "_s_key", "left").join(by_name, "_c_key", "left")
    security = F.when(F.col("_s_n") == 1, F.col("_s")).when(F.col("_s_n").isNull() & (F.col("_c_n") == 1), F.col("_c"))
    matched = matched.withColumn("_x", security)
    unresolved = F.col("_x").isNull()
    same = F.col(SYMBOL).eqNullSafe(F.col(f"_x.{SYMBOL}")) & F.col("company_name").eqNullSafe(F.col("_x.company_name"))
    return matched.select(
        "_id",
        "_x.security_id",
        *[F.when(unresolved, F.col(c)).otherwise(F.col(f"_x.{c}")).alias(c) for c in (SYMBOL, "company_name")],
        "price",
        "tx_time",
        F.when(unresolved, F.lit(UNRESOLVED)).when(same, F.lit("unchanged")).otherwise(F.lit("repaired")).alias("status"),
    )


def repair_prices(ticks: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Replace missing and impossible prices (one tick per ``_id``) by what the
    symbol's nearest good prices suggest.

    The value lies on the straight line between the good prices before and after, at
    the tick's time; with one of them only, it is that one.  A tick without a symbol,
    a parsable time or any good price in its series gets null.  Series are split when
    they are hot; the good prices next to a chunk come from the table of chunks.
    """
    good = (F.col("price") > 0) & (F.col("price") < float("inf"))
    docs = with_parsed_time(ticks).withColumn("_good", F.coalesce(good, F.lit(False)))
    placed = F.col(SYMBOL).isNotNull() & F.col("tx_ts").isNotNull()
    known = F.when(F.col("_good"), F.struct(epoch_micros("tx_ts").alias("at"), "_id", "price"))
    lay = layout(docs.where(placed).withColumn("_known", known), chunk_seconds=chunk_seconds)
    rows = lay.core(lay.frame)
    if lay.chunked:
        rows = lay.with_chunk_prefix(rows, "_known", "max", "_before")
        rows = lay.with_chunk_prefix(rows, "_known", "min", "_after", later=True)
    # Both windows run forwards along their order; good prices grow with time.  Copies
    # of a tick are neighbours and change neither, so they are dropped in the same pass.
    so_far = lay.window().rowsBetween(Window.unboundedPreceding, 0)
    to_come = Window.partitionBy(*lay.partition).orderBy(F.desc("tx_ts"), F.desc("_id")).rowsBetween(Window.unboundedPreceding, 0)
    copy = F.coalesce(F.lag("_id").over(lay.window()) == F.col("_id"), F.lit(False))
    rows = rows.withColumn("_a", F.max("_known").over(so_far)).withColumn("_copy", copy).where(~F.col("_copy"))
    rows = rows.withColumn("_b", F.min("_known").over(to_come))
    if lay.chunked:
        rows = rows.withColumn("_a", F.coalesce("_a", "_before")).withColumn("_b", F.coalesce("_b", "_after"))
    a, b = F.col("_a"), F.col("_b")
    share = (epoch_micros("tx_ts") - a["at"]) / (b["at"] - a["at"])
    between = F.when(a["at"] == b["at"], a["price"]).otherwise(a["price"] + (b["price"] - a["price"]) * share)
    guess = F.when(a.isNotNull() & b.isNotNull(), between).otherwise(F.coalesce(a["price"], b["price"]))
    names = ["_id", SYMBOL, "company_name", "tx_time", "price", "_good"]
    every = rows.select(*names, guess.alias("_guess")).unionByName(dedupe_ticks(docs.where(~placed)).select(*names, F.lit(None).cast("double").alias("_guess")))
    status = F.when(F.col("_good"), F.lit("unchanged")).when(F.col("_guess").isNotNull(), F.lit("repaired")).otherwise(F.lit("unrepaired"))
    return every.select(
        "_id", SYMBOL, "company_name", "tx_time", F.col("price").alias("original_price"),
        F.when(F.col("_good"), F.col("price")).otherwise(F.col("_guess")).alias("price"), status.alias("status"),
    )
