"""Shuffles of the joins between ticks and their quantities."""

import contextlib
import io

from tickframe.plans import analytics


def test_ticks_and_quantities_are_shuffled_once_each(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            analytics.daily_vwap(spark, str(data_dir / "sf0.01")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.getvalue().splitlines() if "Exchange" in line]
    assert sum("hashpartitioning(_id" in line for line in exchanges) == 2
    assert len(exchanges) == 3  # and once by symbol and day
