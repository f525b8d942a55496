"""Repaired prices against a plain walk along each series."""

import math

import pytest

from tickframe.operators.series import with_parsed_time
from tickframe.plans import collection


def usable(price):
    return price is not None and 0 < price < math.inf


@pytest.mark.parametrize("scale, chunk_seconds", [("odd", None), ("sf0.01", None), ("sf0.01", 3600)])
def test_prices_lie_between_their_neighbours(spark, data_dir, scale, chunk_seconds):
    folder = data_dir / scale
    ticks = with_parsed_time(spark.read.parquet(str(folder / "ticks.parquet"))).dropDuplicates(["_id"]).collect()
    series, expected = {}, {}
    for t in ticks:
        expected[t["_id"]] = (t["price"], "unchanged") if usable(t["price"]) else (None, "unrepaired")
        if t["company_symbol"] is not None and t["tx_ts"] is not None:
            series.setdefault(t["company_symbol"], []).append((t["tx_ts"], t["_id"], t["price"]))
    for rows in series.values():
        rows.sort(key=lambda r: r[:2])
        for i, (time, _id, price) in enumerate(rows):
            if usable(price):
                continue
            a = next((r for r in reversed(rows[:i]) if usable(r[2])), None)
            b = next((r for r in rows[i + 1 :] if usable(r[2])), None)
            if a and b:
                value = a[2] if a[0] == b[0] else a[2] + (b[2] - a[2]) * ((time - a[0]) / (b[0] - a[0]))
            elif a or b:
                value = (a or b)[2]
            else:
                continue
            expected[_id] = (value, "repaired")
    got = {r["_id"]: (r["price"], r["status"]) for r in collection.repaired_prices(spark, str(folder), chunk_seconds).collect()}
    assert got.keys() == expected.keys()
    for _id, (price, status) in expected.items():
        assert got[_id][1] == status
        assert got[_id][0] == price or math.isclose(got[_id][0], price, rel_tol=1e-9)
