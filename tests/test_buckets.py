"""Hourly buckets hold every document of the collection once, in order."""

import pytest

from tests.compare import assert_same_rows
from tickframe.operators.buckets import bucket_ticks, unpacked_buckets
from tickframe.operators.series import with_parsed_time
from tickframe.plans import collection


@pytest.mark.parametrize("scale, size, chunk_seconds", [("odd", 7, None), ("sf0.01", 3, 600), ("sf0.01", 1000, None)])
def test_buckets_unpack_to_the_collection(spark, data_dir, scale, size, chunk_seconds):
    ticks = spark.read.parquet(str(data_dir / scale / "ticks.parquet"))
    buckets = bucket_ticks(ticks, size, chunk_seconds).cache()
    assert_same_rows(unpacked_buckets(buckets), ticks.distinct().toPandas())
    times = {r["_id"]: r["tx_ts"] for r in with_parsed_time(ticks).select("_id", "tx_ts").collect()}
    groups = {}
    for row in sorted(buckets.collect(), key=lambda r: r["bucket_no"]):
        groups.setdefault((row["company_symbol"], row["hour_start"]), []).append(row)
    for (_, hour), rows in groups.items():
        assert [r["bucket_no"] for r in rows] == list(range(len(rows)))
        assert all(r["ticks"] == len(r["observations"]) == size for r in rows[:-1]) and 0 < rows[-1]["ticks"] <= size
        ids = [o["_id"] for r in rows for o in r["observations"]]
        assert ids == sorted(ids, key=lambda i: (times[i] or 0, i))
        assert all((times[i] is None) == (hour is None) for i in ids)


def test_written_buckets(spark, data_dir):
    folder = str(data_dir / "odd")
    ids = spark.read.parquet(f"{folder}/ticks.parquet").select("_id").distinct().count()
    assert unpacked_buckets(collection.hourly_buckets(spark, folder)).count() == ids
