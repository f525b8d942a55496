"""Symbols judged by their hourly returns: swing with the market, groups that move
together and simulated outlooks.

Only UTC hours that hold a priced tick of any symbol count.  A silent symbol keeps
its price, so its return is 0 in every such hour after its first tick.  These zeros
are never stored: :func:`hourly_returns` has a row for each hour in which a symbol
trades, and the table of hours says how many more there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.times import floor_to_seconds
from tickframe.operators.joins import broadcast_if_small
from tickframe.operators.series import SYMBOL, TIME

# Returns that vary less than this count as constant.
LEAST_VARIANCE = 1e-18
# Simulated days per symbol: the share of days below a quantile is then within
# 0.0025 (one standard error) of the true chance.
SIMULATIONS = 40_000


def hourly_returns(priced: DataFrame) -> DataFrame:
    """``close`` and ``ret`` of each symbol in each hour it trades; the first hour has
    no return.  Ticks are reduced to hours before they are shuffled, and copies of a
    tick do no harm."""
    closes = priced.groupBy(SYMBOL, floor_to_seconds(TIME, 3600).alias("hour")).agg(
        F.max_by("price", F.struct(TIME, "_id")).alias("close")
    )
    before = F.lag("close").over(Window.partitionBy(SYMBOL).orderBy("hour"))
    return closes.withColumn("ret", F.col("close") / before - 1)


def market_hours(returns: DataFrame) -> DataFrame:
    """One row per hour: its number from 0, the mean return of all symbols that have
    one (``market``), and count, mean and variance of the market over later hours.

    The windows pass one row per hour of the whole span through one task."""
    hours = returns.groupBy("hour").agg(F.coalesce(F.sum("ret"), F.lit(0.0)).alias("_sum"), F.count_if(F.col("ret").isNull()).alias("_first"))
    in_order = Window.orderBy("hour")
    listed = F.sum("_first").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = hours.select("hour", (F.row_number().over(in_order) - 1).alias("hour_no"), (F.col("_sum") / listed).alias("market"))
    later = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    return numbered.select(
        "*",
        F.count("*").over(later).alias("later_hours"),
        F.avg("market").over(later).alias("later_mean"),
        F.var_pop("market").over(later).alias("later_variance"),
    )


def market_beta(returns: DataFrame) -> DataFrame:
    """Beta and correlation of each symbol's returns with the market's, over all hours
    after its first; null where a variance they divide by vanishes."""
    returns = returns.checkpoint(eager=True)
    hours = broadcast_if_small(market_hours(returns).checkpoint(eager=True))
    traded = returns.join(hours.select("hour", "market"), "hour").groupBy(SYMBOL).agg(
        F.min("hour").alias("hour"),
        F.count("ret").alias("_k"),
        F.coalesce(F.avg("ret"), F.lit(0.0)).alias("_mean"),
        F.coalesce(F.var_pop("ret"), F.lit(0.0)).alias("_var"),
        F.coalesce(F.sum(F.col("ret") * F.col("market")), F.lit(0.0)).alias("_product"),
    )
    n, k, mean = F.col("later_hours"), F.col("_k"), F.col("_mean")
    # Hours without a trade add returns of 0 to mean and variance.
    variance = (k * F.col("_var") + mean * mean * k * (n - k) / n) / n
    covariance = (F.col("_product") - k * mean * F.col("later_mean")) / n
    market = F.col("later_variance")
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), covariance / F.sqrt(variance) / F.sqrt(market)))
    return traded.join(hours, "hour").where(n > 0).select(
        SYMBOL,
        n.alias("hours"),
        F.when(market >= LEAST_VARIANCE, covariance / market).alias("beta"),
        F.when((market >= LEAST_VARIANCE) & (variance >= LEAST_VARIANCE), correlation).alias("correlation"),
    )


def _with_hours(returns: DataFrame) -> DataFrame:
    returns = returns.checkpoint(eager=True)
    hours = market_hours(returns).select("hour", "hour_no", "later_hours")
    return returns.join(broadcast_if_small(hours), "hour")


def simulate_outlook(returns: DataFrame, steps: int = 24, seed: int = 7, simulations: int = SIMULATIONS) -> DataFrame:
    """Quantiles of each symbol's price after ``steps`` more hours, each with a return
    drawn from all its own past ones.

    A symbol's draws depend on ``seed`` and its name only.  A task holds one symbol's
    hours at a time."""

    def outlook(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour_no")
        hours, last = int(rows["later_hours"].iloc[0]), rows["close"].iloc[-1]
        moves = np.ones(hours)
        moves[: len(rows) - 1] += rows["ret"].to_numpy()[1:]
        names = ["company_symbol", "last_close", "p05", "p50", "p95"]
        if not hours:
            return pd.DataFrame(columns=names)
        draws = np.random.default_rng([seed, int(rows["_key"].iloc[0]) % 2**64])
        growth = np.ones(simulations)
        for _ in range(steps):
            growth *= moves[draws.integers(0, hours, simulations)]
        low, middle, high = np.quantile(last * growth, [0.05, 0.5, 0.95], method="inverted_cdf")
        return pd.DataFrame([(rows["company_symbol"].iloc[0], last, low, middle, high)], columns=names)

    keyed = _with_hours(returns).withColumn("_key", F.xxhash64(SYMBOL))
    return keyed.groupBy(SYMBOL).applyInPandas(outlook, f"{SYMBOL} string, last_close double, p05 double, p50 double, p95 double")


def return_points(returns: DataFrame) -> DataFrame:
    """Each symbol as a point with one coordinate per hour: its returns scaled to mean 0
    and variance 1, and 0 before it has any.  Symbols that never move are left out."""
    least = LEAST_VARIANCE

    def point(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour_no")
        first, later = int(rows["hour_no"].iloc[0]), int(rows["later_hours"].iloc[0])
        moves = np.zeros(first + 1 + later)
        moves[rows["hour_no"].to_numpy()[1:]] = rows["ret"].to_numpy()[1:]
        own = moves[first + 1 :]
        if not later or own.var() < least:
            return pd.DataFrame(columns=["company_symbol", "point"])
        moves[first + 1 :] = (own - own.mean()) / own.std()
        return pd.DataFrame({"company_symbol": [rows["company_symbol"].iloc[0]], "point": [moves]})

    return _with_hours(returns).groupBy(SYMBOL).applyInPandas(point, f"{SYMBOL} string, point array<double>")


def _placed(points: DataFrame, before: np.ndarray, centres: np.ndarray) -> DataFrame:
    """Points with the number of the nearest centre ``before`` (``group_no``) and now
    (``nearest``), the ``distance`` to the present centre of the old group, and by how
    much the nearest one is nearer (``excess``)."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.zeros((len(rows), 4))
            for i, p in enumerate(rows["point"]):
                group = np.argmin(np.linalg.norm(before - p, axis=1))
                distances = np.linalg.norm(centres - p, axis=1)
                found[i] = group, distances.argmin(), distances[group], distances[group] - distances.min()
            yield rows.assign(group_no=found[:, 0], nearest=found[:, 1], distance=found[:, 2], excess=found[:, 3]).astype({"group_no": "int64", "nearest": "int64"})

    return points.mapInPandas(place, f"{SYMBOL} string, point array<double>, group_no long, nearest long, distance double, excess double")


def cluster_symbols(returns: DataFrame, k: int = 10, seed: int = 7, tolerance: float = 1e-7) -> DataFrame:
    """Sort symbols into ``k`` groups whose returns move together.

    Bisecting k-means gives the first centres; unlike the plain one it copes with fewer
    different points than groups.  Groups are then settled: they are formed and their
    means taken until no symbol is nearer to another group's mean than to its own, by
    more than ``tolerance``.  A group left empty starts again from the symbol farthest
    from its centre, so there are fewer than ``k`` only if there are fewer different
    points.  Only the centres, one number per group and hour, visit the driver.
    """
    points = return_points(returns).checkpoint(eager=True)
    if points.isEmpty():
        return points.sparkSession.createDataFrame([], f"{SYMBOL} string, group_no long, group_size long, distance double")
    vectors = points.select(array_to_vector("point").alias("features"))
    centres = np.array(BisectingKMeans(k=k, seed=seed, maxIter=4).fit(vectors).clusterCenters())
    before, sizes = centres, None
    while True:
        placed = _placed(points, before, centres)
        groups = placed.groupBy("nearest").agg(
            Summarizer.mean(array_to_vector("point")).alias("mean"),
            F.count("*").alias("size"),
            F.max("excess").alias("excess"),
            F.max_by("point", F.col("distance") - F.col("excess")).alias("farthest"),
            F.max(F.col("distance") - F.col("excess")).alias("reach"),
        ).orderBy("nearest").collect()
        if sizes and max(g["excess"] for g in groups) <= tolerance:
            size = F.get(F.array(*[F.lit(n).cast("long") for n in sizes]), F.col("group_no").cast("int"))
            return placed.select(SYMBOL, "group_no", size.alias("group_size"), "distance")
        means = np.array([g["mean"].toArray() for g in groups])
        widest = max(groups, key=lambda g: g["reach"])
        if len(groups) < k and widest["reach"] > tolerance:
            before = centres = np.vstack([means, widest["farthest"]])
            sizes = None
        else:
            before, centres, sizes = centres[[g["nearest"] for g in groups]], means, [g["size"] for g in groups]
