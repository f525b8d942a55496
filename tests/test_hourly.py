"""Groups and outlooks of symbols against plain calculations."""

import numpy as np
import pytest

from tickframe.operators import hourly
from tickframe.operators.trading import priced_ticks
from tickframe.plans import analytics
from tickframe.sources.tables import TICK_SCHEMA


def dense_returns(spark, folder):
    """Returns of every symbol, silent hours included, by filling a whole table."""
    ticks = priced_ticks(spark.read.parquet(str(folder / "ticks.parquet"))).toPandas().drop_duplicates("_id")
    ticks["hour"] = ticks["tx_ts"].dt.floor("h")
    last = ticks.sort_values(["tx_ts", "_id"]).groupby(["hour", "company_symbol"])["price"].last()
    closes = last.unstack().sort_index().ffill()
    return closes, (closes / closes.shift() - 1).iloc[1:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_are_settled(spark, data_dir, scale):
    _, returns = dense_returns(spark, data_dir / scale)
    returns = returns.loc[:, returns.var(ddof=0) >= 1e-18]
    points = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).T
    found = analytics.symbol_groups(spark, str(data_dir / scale)).toPandas().set_index("company_symbol")
    assert sorted(found.index) == sorted(points.index)
    groups = found["group_no"].reindex(points.index)
    assert sorted(groups.unique()) == list(range(min(10, len(points.round(9).drop_duplicates()))))
    centres = points.groupby(groups).mean().sort_index().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centres[None], axis=2)
    own = distances[np.arange(len(points)), groups]
    assert (own - distances.min(axis=1)).max() < 1e-6
    assert np.allclose(own, found["distance"].reindex(points.index), atol=1e-6)
    assert (found["group_size"] == found.groupby("group_no")["distance"].transform("size")).all()


def test_few_different_symbols_make_few_groups(spark):
    prices = {"A": [1, 2, 1, 3], "B": [2, 4, 2, 6], "C": [5, 4, 5, 1], "FLAT": [1, 1, 1, 1], "ONE": [3]}
    ticks = [(f"{s}{h}", s, s, float(p), f"2026-03-02T0{h}:00:00Z") for s, row in prices.items() for h, p in enumerate(row)]
    returns = hourly.hourly_returns(priced_ticks(spark.createDataFrame(ticks, TICK_SCHEMA)))
    found = {r.company_symbol: r for r in hourly.cluster_symbols(returns).collect()}
    assert set(found) == {"A", "B", "C"}
    assert found["A"].group_no == found["B"].group_no != found["C"].group_no
    assert [found[s].group_size for s in "ABC"] == [2, 2, 1]
    empty = hourly.hourly_returns(priced_ticks(spark.createDataFrame([], TICK_SCHEMA)))
    assert hourly.cluster_symbols(empty).count() == hourly.simulate_outlook(empty).count() == hourly.market_beta(empty).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outlooks_match_other_draws(spark, data_dir, scale):
    closes, returns = dense_returns(spark, data_dir / scale)
    found = analytics.price_outlooks(spark, str(data_dir / scale)).toPandas().set_index("company_symbol")
    returns = returns.dropna(axis=1, how="all")
    assert sorted(found.index) == sorted(returns.columns)
    rng = np.random.default_rng(1)
    for symbol in list(found.index)[:40]:
        row, own = found.loc[symbol], returns[symbol].dropna().to_numpy()
        assert row["last_close"] == closes[symbol].iloc[-1]
        days = row["last_close"] * np.prod(1 + rng.choice(own, (40_000, 24)), axis=1)
        for share, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert (days < row[name] * (1 - 1e-9)).mean() <= share + 0.02
            assert (days <= row[name] * (1 + 1e-9)).mean() >= share - 0.02


def test_outlooks_do_not_depend_on_partitions(spark, data_dir):
    returns = hourly.hourly_returns(priced_ticks(spark.read.parquet(str(data_dir / "sf0.001" / "ticks.parquet"))))
    first = sorted(hourly.simulate_outlook(returns).collect())
    assert first == sorted(hourly.simulate_outlook(returns.repartition(13)).collect())
