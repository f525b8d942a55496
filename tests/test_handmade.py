"""Operators on small hand-made tables with known answers.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickframe.functions.times import format_utc, parse_tx_time
from tickframe.operators import aggregates, generator, series
from tickframe.operators.changes import apply_change_feed
from tickframe.sources.documents import parse_tick_documents

TICKS = [
    ("01", "AAL", "ALPHA ANT LABS", 40.0, "2024-01-01T00:00:00Z"),
    ("02", "AAL", "ALPHA ANT LABS", 43.0, "2024-01-01T00:00:01Z"),
    ("03", "AAL", "ALPHA ANT LABS", 46.0, "2024-01-01T00:00:01Z"),
    ("04", "AAL", "ALPHA ANT LABS", 49.0, "2024-01-01T00:00:09Z"),
    ("05", "ALAL", "ALPHA ANT LABS", 50.0, "2024-01-01T00:00:00Z"),
    ("06", "BBF", "BETA BEE FOODS", 10.0, "2024-01-01T00:00:00Z"),
    ("07", "BBF", "BETA BEE FOODS", None, "2024-01-01T00:00:01Z"),
    ("08", "BBF", "BETA BEE FOODS", 20.0, "not-a-time"),
    ("09", None, "GAMMA GNU LLC", None, "2024-01-01T00:00:00Z"),
]
SCHEMA = "_id string, company_symbol string, company_name string, price double, tx_time string"
CENTRED = {"01": 41.5, "02": 43.0, "03": 46.0, "04": 47.5, "05": 50.0, "06": 15.0, "07": 10.0, "08": 15.0, "09": None}
TRAILING = {"01": 40.0, "02": 41.5, "03": 44.5, "04": 47.5, "05": 50.0, "06": 15.0, "07": 10.0, "08": 20.0, "09": None}


@pytest.fixture
def ticks(spark):
    shuffled = [TICKS[i] for i in (4, 8, 1, 6, 0, 3, 7, 2, 5)]
    return spark.createDataFrame(shuffled, SCHEMA).repartition(3)


def test_centred_and_trailing_average(ticks):
    parsed = series.with_parsed_time(ticks)
    centred = {r["_id"]: r["movingAverage"] for r in series.moving_average(parsed, 1, 1).collect()}
    trailing = {r["_id"]: r["movingAverage"] for r in series.moving_average(parsed, 1, 0).collect()}
    assert centred == CENTRED
    assert trailing == TRAILING


def test_average_above_is_strict_and_after_the_window(ticks):
    rows = series.average_above(series.enrich_ticks(ticks), 43.0).collect()
    assert sorted(r["_id"] for r in rows) == ["03", "04", "05"]


def test_enrich_keeps_rows_and_parses_time(ticks):
    enriched = series.enrich_ticks(ticks)
    assert enriched.columns == ["_id", "company_symbol", "company_name", "price", "tx_time", "movingAverage"]
    assert dict(enriched.dtypes)["tx_time"] == "timestamp"
    bad = enriched.where(F.col("_id") == "08").first()
    assert bad["tx_time"] is None


def test_leaderboard_order_and_positions(spark, ticks):
    board = aggregates.price_leaderboard(aggregates.max_price(ticks)).orderBy("position").collect()
    assert [(r["_id"], r["maxprice"], r["position"]) for r in board] == [
        ("ALPHA ANT LABS", 50.0, 1),
        ("BETA BEE FOODS", 20.0, 2),
        ("GAMMA GNU LLC", None, 3),
    ]
    top = aggregates.top_leaderboard(aggregates.max_price(ticks), 2).orderBy("position").collect()
    assert [r["_id"] for r in top] == ["ALPHA ANT LABS", "BETA BEE FOODS"]


def test_dense_positions_across_many_partitions(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 97).alias("v")).repartition(13)
    ranked = aggregates.dense_positions(df, [F.col("v").desc(), F.col("id")])
    rows = ranked.collect()
    expected = sorted(((r["v"], r["id"]) for r in rows), key=lambda x: (-x[0], x[1]))
    got = sorted(rows, key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, 5001))
    assert [(r["v"], r["id"]) for r in got] == expected


def test_parse_rules(spark):
    cases = [
        ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10)),
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10)),
        ("2024-01-01T10:00:00+02:00", dt.datetime(2024, 1, 1, 8)),
        ("2024-01-01T10:00:00.1234567Z", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
        ("2024-01-01T10:00:00.5-01:30", dt.datetime(2024, 1, 1, 11, 30, 0, 500000)),
        ("2024-02-30T10:00:00Z", None),
        ("2024-01-01T24:00:00Z", None),
        ("2024-01-01T10:00:60Z", None),
        ("2024-01-01T10:00:00z", None),
        ("2024-01-01T10:00:00Z\n", None),
        ("1741000000", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r["t"] for r in df.select(parse_tx_time("s").alias("t")).collect()]
    assert got == [e for _, e in cases]


def test_parse_and_format_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00.999",), ("2024-11-03T01:30:00Z",)], "s string")
        out = df.select(format_utc(parse_tx_time("s")).alias("f"), F.unix_micros(parse_tx_time("s")).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r["f"] for r in out] == ["2024-03-10T02:30:00Z", "2024-11-03T01:30:00Z"]
    assert out[0]["m"] == 1710037800999000


def test_compound_rounds_every_step(spark):
    moves = spark.createDataFrame(
        [(1, 1, 900), (1, 2, -500), (1, 3, 250), (2, 1, 900), (2, 2, 900), (2, 3, 900), (3, 1, 5)],
        "security_id long, step long, ppm long",
    )
    securities = spark.createDataFrame([(1, 10000), (2, 400)], "security_id long, open_cents long")
    rows = sorted(tuple(r) for r in generator.compound_prices(moves, securities).collect())
    assert rows == [(1, 1, 10009), (1, 2, 10004), (1, 3, 10007), (2, 1, 400), (2, 2, 400), (2, 3, 400)]


def test_assign_symbols(spark):
    adjectives = ["ABLE", "ACID", "ADEPT", "ABLE", "ABLE", "ABLE", "A"]
    rows = [(i, a, "cat", "labs") for i, a in enumerate(adjectives)]
    securities = spark.createDataFrame(rows, "security_id long, adjective string, noun string, ending string")
    got = dict(tuple(r) for r in generator.assign_symbols(securities).collect())
    assert got == {0: "ACL", 1: "ACCL", 2: "ADCL", 3: "ABCL", 4: "ABLCL", 5: None, 6: None}


def test_change_feed_fold(spark):
    doc = "struct<_id:string,company_symbol:string,company_name:string,price:double,tx_time:string>"
    events = spark.createDataFrame(
        [
            (1, "insert", "a", ("a", "S", "N", 1.0, "t")),
            (2, "update", "a", ("a", "S", "N", 2.0, "t")),
            (3, "insert", "b", ("b", "S", "N", 3.0, "t")),
            (3, "insert", "b", ("b", "S", "N", 3.0, "t")),
            (4, "replace", "b", ("b", "S", "N", 4.0, "t")),
            (5, "delete", "a", None),
            (6, "insert", "c", ("c", "S", "N", 6.0, "t")),
        ],
        f"event_seq long, operationType string, document_key string, fullDocument {doc}",
    )
    rows = sorted((r["_id"], r["price"], r["last_seq"]) for r in apply_change_feed(events).collect())
    assert rows == [("b", 4.0, 4), ("c", 6.0, 6)]


def test_document_parsing(spark):
    # Made-up dump lines: object ids, plain ids, quoted prices, $date, junk.
    lines = spark.createDataFrame(
        [
            (1, '{"_id": {"$oid": "01"}, "price": 1, "tx_time": "2024-01-01T00:00:01Z", "company_symbol": "A"}'),
            (2, '{"_id": "02", "price": "1.5", "tx_time": {"$date": "2024-01-01T00:00:02Z"}, "x": true}'),
            (3, '{"price": "abc", "company_name": "N"}'),
            (4, ""),
            (5, '{"_id": "05", "price": 2.'),
            (6, "[1, 2]"),
        ],
        "line_no long, doc string",
    )
    rows = {r["line_no"]: r for r in parse_tick_documents(lines).collect()}
    assert (rows[1]["status"], rows[1]["_id"], rows[1]["price"], rows[1]["company_symbol"]) == ("ok", "01", 1.0, "A")
    assert (rows[2]["_id"], rows[2]["price"], rows[2]["tx_time"]) == ("02", 1.5, "2024-01-01T00:00:02Z")
    assert (rows[3]["status"], rows[3]["_id"], rows[3]["price"], rows[3]["company_name"]) == ("ok", None, None, "N")
    assert [rows[i]["status"] for i in (4, 5, 6)] == ["malformed"] * 3
    assert rows[5]["_id"] is None


def test_crossover_ignores_flat_prices(spark):
    prices = [10.0] * 25 + [10.1, 10.2, 10.3, 9.0, 8.0, 7.0] + [7.0] * 10
    base = dt.datetime(2024, 1, 1)
    rows = [(f"{i:03d}", "S", "N", p, (base + dt.timedelta(seconds=i)).isoformat() + "Z") for i, p in enumerate(prices)]
    df = series.valid_ticks(spark.createDataFrame(rows, SCHEMA))
    out = series.moving_average_crossover(df).orderBy("_id").collect()
    assert [(r["_id"], r["direction"]) for r in out] == [("025", "up"), ("028", "down")]


def test_update_moving_average_equals_full_recompute(spark):
    import random

    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)

    # Made-up ticks: three symbols plus null ones, some without a time.
    def tick(i):
        symbol = rng.choice(["AA", "BB", "CC", None])
        when = None if rng.random() < 0.05 else base + dt.timedelta(seconds=rng.randint(0, 4 * 3600))
        price = None if rng.random() < 0.05 else round(rng.uniform(1, 100), 2)
        return (f"{i:06x}", symbol, "NAME", price, when)

    schema = "_id string, company_symbol string, company_name string, price double, tx_ts timestamp"
    old = spark.createDataFrame([tick(i) for i in range(400)], schema)
    new = spark.createDataFrame([tick(i) for i in range(400, 406)], schema)
    current = series.moving_average(old, chunk_seconds=None)
    updated = series.update_moving_average(current, new, chunk_seconds=600, full_fraction=None)
    full = series.moving_average(old.unionByName(new), chunk_seconds=None)

    def rows(df):
        return sorted((r["_id"], r["movingAverage"]) for r in df.collect())

    assert rows(updated) == rows(full)


def test_pairwise_correlation_against_brute_force(spark):
    import math
    import random

    from tickframe.operators.correlation import pairwise_return_correlation

    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    # Made-up minute returns: eleven symbols, missing minutes, one flat series.
    for s in range(11):
        for m in range(80):
            if rng.random() < 0.3:
                continue
            value = 0.001 if s == 10 else rng.gauss(0, 0.01)
            rows.append((f"S{s:02d}", base + dt.timedelta(minutes=m), value))
    returns = spark.createDataFrame(rows, "company_symbol string, minute_start timestamp, ret double")
    got = {
        (r["symbol_a"], r["symbol_b"]): (r["n"], r["corr"])
        for r in pairwise_return_correlation(returns, 30, block_size=3).collect()
    }
    series_of = {}
    for sym, minute, value in rows:
        series_of.setdefault(sym, {})[minute] = value
    expected = {}
    symbols = sorted(series_of)
    for i, a in enumerate(symbols):
        for b in symbols[i + 1 :]:
            common = sorted(set(series_of[a]) & set(series_of[b]))
            if len(common) < 30:
                continue
            xs = [series_of[a][m] for m in common]
            ys = [series_of[b][m] for m in common]
            mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
            vx = sum((x - mx) ** 2 for x in xs)
            vy = sum((y - my) ** 2 for y in ys)
            if vx <= 1e-30 or vy <= 1e-30:
                continue
            cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
            expected[(a, b)] = (len(common), cov / math.sqrt(vx * vy))
    assert set(got) == set(expected)
    assert len(expected) > 20
    for pair, (n, corr) in expected.items():
        assert got[pair][0] == n
        assert math.isclose(got[pair][1], corr, rel_tol=1e-9, abs_tol=1e-12)
