"""One long series is never the work of a single task.  The ticks are made up."""

import pytest
from pyspark.sql import functions as F

from tickframe.operators import forecast, quality, series


@pytest.mark.parametrize("job", [quality.repair_prices, series.time_range_average, series.tick_sessions, forecast.steps], ids=["repaired prices", "averages by time", "sessions", "steps to learn from"])
def test_a_series_of_more_than_a_million_ticks_is_split(spark, capsys, job):
    start = F.lit(1_772_409_600)
    ticks = spark.range(1_200_000).select(
        F.lpad(F.hex("id"), 24, "0").alias("_id"),
        F.lit("A").alias("company_symbol"),
        F.lit("N").alias("company_name"),
        F.lit(2.5).alias("price"),
        F.date_format(F.timestamp_seconds(start + F.col("id")), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("tx_time"),
    )
    job(ticks if job is quality.repair_prices else series.valid_ticks(ticks)).explain()
    assert "_target" in capsys.readouterr().out


@pytest.mark.parametrize("job", [series.tick_sessions, series.time_range_average, forecast.steps], ids=["sessions", "averages by time", "steps to learn from"])
def test_tasks_of_a_large_table_hold_a_bounded_number_of_ticks(spark, monkeypatch, job):
    monkeypatch.setattr(series, "HOT_SERIES_ROWS", 1_000)
    monkeypatch.setattr(series, "TASK_ROWS", 500)
    ticks = spark.range(20_000).select(  # 200 symbols, each with a tick every ten minutes
        F.lpad(F.hex("id"), 24, "0").alias("_id"),
        F.concat(F.lit("S"), F.col("id") % 200).alias("company_symbol"),
        F.lit("N").alias("company_name"),
        F.lit(2.5).alias("price"),
        F.timestamp_seconds(F.lit(1_772_409_600) + F.floor(F.col("id") / 200) * 600).alias("tx_ts"),
    )
    held = job(ticks).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert held < 2_000


def test_averages_by_time_sort_a_series_once(spark, capsys):
    ticks = spark.range(10).selectExpr("'A' company_symbol", "'N' company_name", "string(id) _id", "2.5D price", "timestamp_seconds(id) tx_ts")
    series.time_range_average(ticks).explain()
    assert capsys.readouterr().out.count("Sort [") == 1


def test_tasks_that_read_a_large_table_do_not_sort_it(spark, monkeypatch, capsys):
    monkeypatch.setattr(series, "HOT_SERIES_ROWS", 1_000)
    ticks = spark.range(5_000).selectExpr("'A' company_symbol", "'N' company_name", "string(id) _id", "2.5D price", "timestamp_seconds(id) tx_ts")
    series.layout(ticks, before=2, after=1).frame.explain()
    plan = capsys.readouterr().out.splitlines()
    reads = [at for at, line in enumerate(plan) if "Range (" in line]
    assert len(reads) > 2
    for at in reads:
        above = next(k for k in range(at, -1, -1) if "Exchange" in plan[k])
        assert not [line for line in plan[above:at] if "Sort [" in line]
