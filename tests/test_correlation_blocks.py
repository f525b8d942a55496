"""Which symbols are compared, and how often their returns are copied.  The returns are made up."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tickframe.operators.correlation import block_pairs, pairwise_return_correlation

SCHEMA = "company_symbol string, minute_start timestamp, ret double"


def returns_of(rng, symbol, minutes):
    return [(symbol, datetime(2026, 3, 2) + timedelta(minutes=m), rng.gauss(0, 0.01)) for m in minutes]


def test_symbols_that_can_be_in_no_pair_are_not_copied(spark):
    rng = random.Random(1)
    rows = [r for s in range(300) for r in returns_of(rng, f"few{s}", rng.sample(range(90), 5))]
    rows += [r for s in "ABC" for r in returns_of(rng, s, range(40))]
    copies = block_pairs(spark.createDataFrame(rows, SCHEMA), 30).select("company_symbol").collect()
    assert sorted(r[0] for r in copies) == ["A", "B", "C"]


@pytest.mark.parametrize("block_size", [None, 7])
def test_many_tiles_find_every_pair_once(spark, block_size):
    rng = random.Random(2)
    kept = {f"s{i}": sorted(rng.sample(range(80), rng.choice([20, 45, 70]))) for i in range(150)}
    rows = [r for s, minutes in kept.items() for r in returns_of(rng, s, minutes)]
    ret = {}
    for symbol, minute, value in rows:
        ret.setdefault(symbol, {})[minute] = value
    expected = {}
    for a in ret:
        for b in ret:
            both = sorted(ret[a].keys() & ret[b].keys())
            if a < b and len(both) >= 30:
                expected[a, b] = (len(both), np.corrcoef([ret[a][m] for m in both], [ret[b][m] for m in both])[0, 1])
    found = pairwise_return_correlation(spark.createDataFrame(rows, SCHEMA), 30, block_size).collect()
    assert len(found) == len(expected)
    for r in found:
        n, corr = expected[r["symbol_a"], r["symbol_b"]]
        assert r["n"] == n and r["corr"] == pytest.approx(corr, abs=1e-9)
