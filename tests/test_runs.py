"""Runs of ticks in split and in whole series.  The ticks are made up."""

import pytest

from tickframe.operators import series

SCHEMA = "_id string, company_symbol string, company_name string, price double, tx_ts timestamp"


def ticks_of_two_symbols(spark):
    """Two symbols with a tick every ten minutes; A has ten times as many ticks."""
    return spark.range(5_500).selectExpr(
        "lpad(hex(id), 24, '0') _id",
        "if(id % 11 = 0, 'B', 'A') company_symbol",
        "'N' company_name",
        "double(floor(id / 50)) price",
        "timestamp_seconds(1772409600 + id * 60) tx_ts",
    )


@pytest.mark.parametrize("job", [series.frozen_price_runs, series.tick_sessions], ids=["frozen prices", "sessions"])
def test_ticks_are_read_once_for_whole_and_once_for_split_series(spark, monkeypatch, job):
    whole = sorted(map(tuple, job(ticks_of_two_symbols(spark)).collect()))
    monkeypatch.setattr(series, "HOT_SERIES_ROWS", 1_000)
    monkeypatch.setattr(series, "TARGET_CHUNK_ROWS", 700)
    runs = job(ticks_of_two_symbols(spark))
    assert sorted(map(tuple, runs.collect())) == whole
    plan = runs._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert "_before_chunk" in plan
    assert plan.count("Range (") == 2
    assert "company_name" not in plan


@pytest.mark.parametrize("job", [lambda t, s: series.frozen_price_runs(t, 3, s), lambda t, s: series.tick_sessions(t, 20, s)], ids=["frozen prices", "sessions"])
@pytest.mark.parametrize("symbol", ["A", None])
def test_split_series_have_the_runs_of_whole_ones(spark, job, symbol):
    # Seconds, ids and prices: copies, and an id that is used again in the next minute.
    ticks = [(0, "a", 1.0), (0, "a", 1.0), (15, "b", 1.0), (59, "c", 1.0), (60, "c", 2.0), (61, "d", 1.0), (61, "e", 1.0), (130, "f", 1.0)]
    ticks += [(185 + k, f"g{k:02}", 3.0) for k in range(0, 200, 10)] + [(400, "h", 4.0), (600, "i", 4.0), (601, "j", 4.0)]
    rows = spark.createDataFrame([(i, symbol, "N", p, t) for t, i, p in ticks], "_id string, company_symbol string, company_name string, price double, s long")
    rows = rows.selectExpr("_id", "company_symbol", "company_name", "price", "timestamp_seconds(s) tx_ts")
    whole = sorted(map(str, job(rows, None).collect()))
    assert len(whole) > 2
    assert sorted(map(str, job(rows, 60).collect())) == whole


def test_no_ticks_have_no_runs(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert series.frozen_price_runs(none).collect() == series.tick_sessions(none).collect() == []


def test_sessions_sort_a_whole_series_once(spark, capsys):
    series.tick_sessions(ticks_of_two_symbols(spark)).explain()
    assert capsys.readouterr().out.count("Sort [") == 1
