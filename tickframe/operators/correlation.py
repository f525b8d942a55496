"""Correlation of minute returns between pairs of symbols.

A self-join on the minute would emit every pair of symbols trading in every
minute, which grows with the square of the symbols per minute.  Instead the
returns of a symbol are packed into one row, symbols are hashed into blocks and
every pair of blocks is one group (each row is sent to as many groups as there
are blocks).  A symbol with fewer returns than a pair needs common minutes is in no
pair and is sent nowhere.  A group works through its symbols in tiles and computes all
pair sums of two tiles at once as dense matrix products, ``n = Ma' Mb``,
``Sxy = Xa' Xb`` and so on.  Its memory is bounded by the returns of two blocks and
two dense tiles, whatever the number of symbols.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYMBOL = "company_symbol"
# Most symbols and returns aimed at in a block, and blocks that keep a cluster busy.
BLOCK_SYMBOLS = 1_024
BLOCK_RETURNS = 2_000_000
BUSY_BLOCKS = 16
# Symbols in a tile, and memory aimed at for one dense (minutes x symbols) tile.
TILE_SYMBOLS = 64
TILE_BYTES = 64 * 1024 * 1024


def minute_returns(bars: DataFrame) -> DataFrame:
    """``close(m) / close(m - 1 minute) - 1`` where both minutes have bars and
    the earlier close is not 0.  The bars are read once; a symbol has at most one for
    each minute, however many ticks it has."""
    order = Window.partitionBy(SYMBOL).orderBy("minute_start")
    before = F.col("minute_start") - F.expr("INTERVAL 1 MINUTE")
    return (
        bars.select(SYMBOL, "minute_start", "close_price")
        .withColumn("_prev_close", F.when(F.lag("minute_start").over(order) == before, F.lag("close_price").over(order)))
        .where(F.col("_prev_close") != 0)
        .select(SYMBOL, "minute_start", (F.col("close_price") / F.col("_prev_close") - 1).alias("ret"))
    )


def _dense(tile: pd.DataFrame, minutes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the sorted ``minutes`` each symbol has (as 0 and 1), its returns there, and
    these less the symbol's mean: correlation does not change, and the sums lose far
    less to cancellation."""
    held, raw, centred = (np.zeros((len(minutes), len(tile))) for _ in range(3))
    for column, (at, ret) in enumerate(zip(tile["minutes"], tile["rets"], strict=True)):
        place = np.minimum(np.searchsorted(minutes, at), len(minutes) - 1)
        here = minutes[place] == at
        held[place[here], column] = 1.0
        raw[place[here], column] = ret[here]
        centred[place[here], column] = ret[here] - ret.mean()
    return held, raw, centred


def _tile_pairs(a: pd.DataFrame, b: pd.DataFrame, min_n: int) -> tuple[np.ndarray, ...]:
    """Places in ``a`` and ``b`` of the pairs that have a correlation, its ``n`` and its value."""
    minutes = np.unique(np.concatenate(a["minutes"].to_list()))
    (fa, raw_a, xa), (fb, raw_b, xb) = _dense(a, minutes), _dense(b, minutes)
    n = fa.T @ fb
    i, j = (np.flatnonzero((n >= min_n).any(axis=axis)) for axis in (1, 0))
    fa, raw_a, xa, fb, raw_b, xb = fa[:, i], raw_a[:, i], xa[:, i], fb[:, j], raw_b[:, j], xb[:, j]
    n = n[np.ix_(i, j)]
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        sx, sy, sxy = xa.T @ fb, fa.T @ xb, xa.T @ xb
        sxx, syy = (xa * xa).T @ fb, fa.T @ (xb * xb)
        # Size of the raw returns, to tell a constant series from a varying one.
        qa, qb = (raw_a * raw_a).T @ fb, fa.T @ (raw_b * raw_b)
        var_x = sxx - sx * sx / n
        var_y = syy - sy * sy / n
        corr = (sxy - sx * sy / n) / np.sqrt(var_x * var_y)
    rel = 1e-15
    # A series that is flat over the common minutes leaves rounding noise only.
    ok = (n >= min_n) & (var_x > np.maximum(rel * qa, 1e-12 * sxx)) & (var_y > np.maximum(rel * qb, 1e-12 * syy))
    at = np.nonzero(ok)
    return i[at[0]], j[at[1]], n[at].astype("int64"), np.clip(corr[at], -1.0, 1.0)


def _pair_stats(min_n: int):
    def stats(pdf: pd.DataFrame) -> pd.DataFrame:
        # Symbols with few returns share tiles, which then span few minutes.
        pdf = pdf.assign(_size=pdf["minutes"].map(len)).sort_values(["_size", SYMBOL])
        same = pdf["_ga"].iat[0] == pdf["_gb"].iat[0]
        blocks = [pdf[pdf["_block"] == pdf[side].iat[0]] for side in ("_ga", "_gb")]
        width = int(min(TILE_SYMBOLS, max(8, TILE_BYTES // (8 * pdf["_size"].max()))))
        tiles = [[block.iloc[k : k + width] for k in range(0, len(block), width)] for block in blocks]
        found = [pd.DataFrame({"symbol_a": [], "symbol_b": [], "n": [], "corr": []}).astype({"symbol_a": object, "symbol_b": object, "n": "int64"})]
        for k, a in enumerate(tiles[0]):
            for m, b in enumerate(tiles[1][k:] if same else tiles[1]):
                i, j, n, corr = _tile_pairs(a, b, min_n)
                once = i < j if same and m == 0 else np.ones(len(i), bool)
                one, other = a[SYMBOL].to_numpy(object)[i[once]], b[SYMBOL].to_numpy(object)[j[once]]
                first = (one < other).astype(bool)
                pairs = {"symbol_a": np.where(first, one, other), "symbol_b": np.where(first, other, one), "n": n[once], "corr": corr[once]}
                if len(first):
                    found.append(pd.DataFrame(pairs))
        return pd.concat(found[1:] or found, ignore_index=True)

    return stats


def block_pairs(returns: DataFrame, min_n: int, block_size: int | None = None) -> DataFrame:
    """Packed returns of each symbol that can be in a pair, once for every pair of blocks
    (``_ga``, ``_gb``) that its own ``_block`` is in."""
    minute = F.unix_micros("minute_start")
    packed = (
        returns.where(F.col("ret").isNotNull() & ~F.isnan("ret"))
        .groupBy(SYMBOL)
        .agg(F.collect_list(F.struct(minute.alias("minute"), "ret")).alias("_r"))
        .where(F.size("_r") >= min_n)
        .select(SYMBOL, F.col("_r.minute").alias("minutes"), F.col("_r.ret").alias("rets"))
        .checkpoint(eager=True)
    )
    held = packed.agg(F.count("*").alias("symbols"), F.coalesce(F.sum(F.size("minutes")), F.lit(0)).alias("returns")).first()
    if block_size is None:
        n_blocks = max(
            min(BUSY_BLOCKS, math.ceil(held["symbols"] / TILE_SYMBOLS)),
            math.ceil(held["symbols"] / BLOCK_SYMBOLS),
            math.ceil(held["returns"] / BLOCK_RETURNS),
        )
    else:
        n_blocks = math.ceil(held["symbols"] / block_size)
    n_blocks = max(1, n_blocks)
    blocked = packed.withColumn("_block", F.pmod(F.xxhash64(SYMBOL), F.lit(n_blocks)).cast("int"))
    fanned = blocked.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    groups = fanned.withColumn("_ga", F.least("_block", "_other")).withColumn("_gb", F.greatest("_block", "_other")).drop("_other")
    # Small rows cause long work here, so tasks are counted by groups instead of bytes.
    return groups.repartition(min(2_000, n_blocks * (n_blocks + 1) // 2), "_ga", "_gb")


def pairwise_return_correlation(
    returns: DataFrame, min_n: int = 30, block_size: int | None = None
) -> DataFrame:
    """Pearson correlation of the returns of every pair of symbols ``a < b``.

    ``n`` counts the minutes where both have a return; pairs with ``n`` below
    ``min_n`` or a constant series are left out.  Without ``block_size``, the
    symbols in a block, blocks are sized by the symbols and returns there are.
    """
    schema = "symbol_a string, symbol_b string, n long, corr double"
    return block_pairs(returns, min_n, block_size).groupBy("_ga", "_gb").applyInPandas(_pair_stats(min_n), schema)
