"""Forecasts of a symbol's next price from its last moves.

Prices often swing back after a small move and run on after a large one, more so
the shorter the time between ticks.  The model is a table: past steps are sorted
into cells by the two moves before them and the time since the last tick, and each
cell holds the median move that followed.  The median is what keeps the mean
distance to the true price lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import seconds_between
from tickframe.operators.series import SYMBOL, TIME, ordered_series

# Cells along each feature, and steps a cell needs to be trusted.
BINS = 12
LEAST_STEPS = 30

FEATURES = ["move_1", "move_2", "gap"]
MODEL_SCHEMA = "cell array<int>, next_move double, steps long, edges array<array<double>>"


def steps(priced: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Each tick with the price before it and the features known before it came."""
    lay = ordered_series(priced, before=3, chunk_seconds=chunk_seconds)
    w = lay.window()
    earlier = [F.lag("price", k).over(w) for k in (1, 2, 3)]
    rows = lay.frame.select(
        "*", *[p.alias(f"_p{k}") for k, p in enumerate(earlier, 1)], seconds_between(F.col(TIME), F.lag(TIME).over(w)).alias("gap")
    )
    return lay.finish(
        rows.withColumn("prev_price", F.col("_p1"))
        .withColumn("move_1", F.coalesce(F.col("_p1") / F.col("_p2") - 1, F.lit(0.0)))
        .withColumn("move_2", F.coalesce(F.col("_p2") / F.col("_p3") - 1, F.lit(0.0)))
        .drop("_p1", "_p2", "_p3")
    ).where("prev_price is not null")


def _cell(edges: list[Column]) -> Column:
    """Number of edges below each feature."""
    return F.array(*[F.size(F.filter(e, lambda x: F.col(f) > x)) for f, e in zip(FEATURES, edges, strict=True)])


def learned_moves(known: DataFrame, bins: int = BINS, least_steps: int = LEAST_STEPS) -> DataFrame:
    """The model learned from :func:`steps`: a table of at most ``bins`` cubed rows."""
    shares = [k / bins for k in range(1, bins)]
    edges = known.agg(*[F.percentile_approx(f, shares, 10_000).alias(f) for f in FEATURES]).first()
    lists = [sorted(set(edges[f] or [])) for f in FEATURES]
    columns = [F.array(*[F.lit(x) for x in e]).cast("array<double>") for e in lists]
    moves = known.groupBy(_cell(columns).alias("cell")).agg(
        F.percentile_approx(F.col("price") / F.col("prev_price") - 1, 0.5, 10_000).alias("next_move"), F.count("*").alias("steps")
    )
    return moves.where(F.col("steps") >= least_steps).withColumn("edges", F.array(*columns))


def forecast(later: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``forecast`` to :func:`steps`; where the model knows nothing the last price stands."""
    first = model.select("edges").first()
    if first is None:
        return later.withColumn("forecast", F.col("prev_price"))
    columns = [F.array(*[F.lit(x) for x in e]).cast("array<double>") for e in first["edges"]]
    # The model has at most a few thousand rows.
    moved = later.withColumn("cell", _cell(columns)).join(F.broadcast(model.select("cell", "next_move")), "cell", "left")
    return moved.withColumn("forecast", F.col("prev_price") * (1 + F.greatest(F.coalesce("next_move", F.lit(0.0)), F.lit(-0.5)))).drop("cell", "next_move")


def forecast_errors(forecasts: DataFrame, symbols: DataFrame | None = None) -> dict[str, float | None]:
    """Mean relative distance of the forecast and of the last price from the true
    price, over all rows or those of ``symbols``."""
    rows = forecasts if symbols is None else forecasts.join(symbols.select(SYMBOL), SYMBOL, "left_semi")
    found = rows.agg(*[F.avg(F.abs(F.col(c) - F.col("price")) / F.col("price")).alias(c) for c in ("forecast", "prev_price")]).first()
    return {"forecast": found["forecast"], "last_price": found["prev_price"]}
