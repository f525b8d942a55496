"""How ticks are brought together by minute.  The ticks are made up."""

from tickframe.operators import aggregates


def test_minutes_are_not_shuffled_next_to_times(spark, capsys):
    # The last two ticks have neither an id nor different times; the first is there twice.
    ticks = spark.createDataFrame(
        [("A", "a", 1.0, 5), ("A", "a", 1.0, 5), ("A", "b", 3.0, 59), ("A", "c", 2.0, 60), (None, None, 4.0, 61), (None, None, 4.0, 61)],
        "company_symbol string, _id string, price double, s long",
    ).selectExpr("company_symbol", "_id", "price", "timestamp_seconds(s) tx_ts")
    bars = aggregates.minute_bars(ticks)
    rows = bars.selectExpr("company_symbol", "unix_seconds(minute_start)", "open_price", "close_price", "ticks").collect()
    assert sorted(map(tuple, rows), key=str) == [("A", 0, 1.0, 3.0, 2), ("A", 60, 2.0, 2.0, 1), (None, 60, 4.0, 4.0, 1)]
    bars.explain()
    above, exchange, below = capsys.readouterr().out.partition("Exchange ")
    assert exchange and "Exchange " not in below
    assert "minute_start" in above and "minute_start" not in below
