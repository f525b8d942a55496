"""Feeds and write-backs through formats other than Parquet.

All events and ticks below are made up for the tests.
"""

from __future__ import annotations

import json
import os

from tickframe.operators import aggregates, series


def _event(seq: int, time: str, price: float) -> dict:
    document = {"_id": f"{seq:024x}", "company_symbol": "AAL", "company_name": "ALPHA", "price": price, "tx_time": f"2026-03-02T{time}Z"}
    return {
        "event_seq": seq, "cluster_time": f"2026-03-02T{time}Z", "operationType": "insert",
        "document_key": document["_id"], "fullDocument": document,
    }


def test_minute_bars_shuffle_the_ticks_once(spark, data_dir):
    ticks = spark.read.parquet(f"{data_dir}/sf0.001/ticks.parquet")
    plan = aggregates.minute_bars(series.valid_ticks(ticks))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
