"""Jobs without a reference query, checked against brute force or by property."""

from __future__ import annotations

import contextlib
import io
import json
import math
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_frame
from tickframe.operators import generator
from tickframe.plans import analytics, collection, feeds, market
from tickframe.plans.reference_sql import reference_sql
from tickframe.session import work_dir
from tickframe.sources.state import DocumentState
from tickframe.sources.tables import read_table

SF = "sf0.01"


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / SF)


def _clean_series(folder: str) -> pd.DataFrame:
    """Clean ticks in series order, from the reference SQL of the same rules."""
    sql = reference_sql("tick_returns")
    frame = duckdb_frame(Path(folder), sql)
    return frame.sort_values(["company_symbol", "tx_ts", "_id"])


def test_heavy_hitters(spark, folder):
    got = analytics.heavy_hitter_symbols(spark, folder).toPandas().set_index("company_symbol")["est_count"]
    con = duckdb.connect()
    ticks = con.execute(f"SELECT company_symbol FROM read_parquet('{folder}/ticks.parquet')").fetchdf()
    total = len(ticks)
    counts = ticks.dropna().groupby("company_symbol").size()
    assert set(counts[counts >= 0.01 * total].index) <= set(got.index)
    assert all(counts[s] >= 0.009 * total and abs(got[s] - counts[s]) <= 0.001 * total for s in got.index)


def _json_kind(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    if isinstance(value, str):
        return "string"
    if value is None:
        return None
    if isinstance(value, list):
        kinds = [_json_kind(v) for v in value]
        merged = None
        for k in kinds:
            merged = _merge(merged, k)
        return ("array", merged)
    return ("struct", {k: _json_kind(v) for k, v in value.items()})


def _merge(a, b):
    if a is None:
        return b
    if b is None:
        return a
    if a == b:
        return a
    if isinstance(a, str) and isinstance(b, str) and {a, b} == {"bigint", "double"}:
        return "double"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "struct":
        keys = set(a[1]) | set(b[1])
        return ("struct", {k: _merge(a[1].get(k), b[1].get(k)) for k in keys})
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "array":
        return ("array", _merge(a[1], b[1]))
    return "string"


def _ddl(kind) -> str:
    if kind is None:
        return "string"
    if isinstance(kind, str):
        return kind
    if kind[0] == "array":
        return f"array<{_ddl(kind[1])}>"
    return "struct<" + ",".join(f"{k}:{_ddl(v)}" for k, v in sorted(kind[1].items())) + ">"


def test_document_schema_matches_a_json_walk(spark, folder):
    got = dict(tuple(r) for r in collection.document_schema(spark, folder).collect())
    con = duckdb.connect()
    merged: dict = {}
    for (doc,) in con.execute(f"SELECT doc FROM read_parquet('{folder}/tick_docs.parquet')").fetchall():
        try:
            parsed = json.loads(doc)
        except (json.JSONDecodeError, TypeError):
            continue
        if not isinstance(parsed, dict):
            continue
        for key, value in parsed.items():
            merged[key] = _merge(merged.get(key), _json_kind(value))
    assert got == {k: _ddl(v) for k, v in merged.items()}
    assert got["tx_time"] == "string"


def test_build_securities_is_seeded_and_well_formed(spark, folder):
    words = read_table(spark, folder, "name_words")
    first = generator.build_securities(spark, words, 300, seed=5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = generator.build_securities(spark, words.repartition(7), 300, seed=5)
        rows_b = sorted(tuple(r) for r in second.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows_a = sorted(tuple(r) for r in first.collect())
    assert rows_a == rows_b
    assert [r[0] for r in rows_a] == list(range(300))
    lists = {
        k: {w.upper().strip() for (w,) in read_table(spark, folder, "name_words").where(F.col("kind") == k).select("word").collect()}
        for k in generator.KINDS
    }
    for sid, adj, noun, ending, name, cents in rows_a:
        assert adj in lists["adjective"] and noun in lists["noun"] and ending in lists["ending"]
        assert name == f"{adj} {noun} {ending}"
        assert 100 <= cents <= 10000
    assert generator.build_securities(spark, words, 0).count() == 0
    assert generator.build_securities(spark, words, -4).count() == 1


def test_build_ticks_walks_by_at_most_a_tenth_of_a_percent(spark, folder):
    ticks = market.random_walk_ticks(spark, folder).toPandas()
    securities = read_table(spark, folder, "securities").where(F.col("company_symbol").isNotNull()).toPandas()
    assert ticks["_id"].is_unique
    assert len(ticks) == len(securities) * market.TICK_STEPS
    opens = securities.set_index("security_id")["open_cents"]
    for sid, grp in ticks.sort_values(["security_id", "step"]).groupby("security_id"):
        cents = [opens[sid]] + [round(p * 100) for p in grp["price"]]
        for before, after in zip(cents, cents[1:]):
            assert abs(after - before) <= math.floor(before * 0.001 + 0.5)
            if before < 500:
                assert after == before
    assert ticks["tx_time"].min() == "2026-03-02T00:00:00Z"


def test_generated_stock_data(spark, folder):
    out = market.generated_stock_data(spark, folder, n=700, steps=5).toPandas()
    assert len(out) == 700 * 5  # securities without a free symbol included
    assert list(out.columns) == ["_id", "company_symbol", "company_name", "price", "tx_time"]
    assert out["_id"].is_unique
    per_symbol = out.groupby("company_symbol")["company_name"].nunique()
    assert (per_symbol == 1).all()
    assert (out.groupby("tx_time").size() == 700).all() and out["tx_time"].nunique() == 5


def test_minute_bars_stream_never_exceeds_the_exact_bars(spark, folder):
    got = feeds.streamed_minute_bars(spark, folder, lateness="0 seconds").toPandas()
    exact = duckdb_frame(
        Path(folder),
        """
        WITH u AS (SELECT DISTINCT * FROM tick_changes WHERE operationType = 'insert')
        SELECT fullDocument.company_symbol AS company_symbol,
               fullDocument.price AS price, fullDocument.tx_time AS tx_time FROM u
        """,
    )
    assert len(got) > 0
    assert (got["low_price"] <= got["open_price"]).all() and (got["close_price"] <= got["high_price"]).all()
    assert got.groupby(["company_symbol", "minute_start"]).size().max() == 1
    assert got["ticks"].sum() <= len(exact)


def test_enrich_write_back_is_idempotent(spark, folder):
    target = work_dir(spark, "test_write_back")
    first = collection.enrich_and_write_back(spark, folder, target).count()
    second = collection.enrich_and_write_back(spark, folder, target)
    assert second.count() == first
    assert second.select("_id").distinct().count() == first
    with pytest.raises(ValueError):
        collection.enrich_and_write_back(spark, folder, f"{folder}/ticks.parquet")


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_plan_shapes(spark, folder):
    plan = _plan(analytics.centred_moving_average(spark, folder))
    assert plan.count("Exchange (") == 1
    pushed = _plan(collection.symbol_ticks(spark, folder, "FIN"))
    assert "EqualTo(company_symbol,FIN)" in pushed
    assert "ReadSchema: struct<_id:string,company_symbol:string,company_name:string,price:double,tx_time:string>" in pushed
    maxima = _plan(analytics.company_maxima(spark, folder))
    assert "ReadSchema: struct<company_name:string,price:double>" in maxima
    assert "partial_max" in maxima


def test_format_then_parse_truncates_to_the_second(spark, folder):
    from tickframe.functions.times import format_utc, parse_tx_time

    updates = read_table(spark, folder, "tick_updates").where(F.col("tx_time").isNotNull())
    trip = updates.select(
        F.unix_micros("tx_time").alias("m"),
        F.unix_micros(parse_tx_time(format_utc("tx_time"))).alias("back"),
    )
    bad = trip.where(F.col("back") != F.col("m") - F.pmod("m", F.lit(1_000_000)))
    assert trip.count() > 0 and bad.count() == 0


def test_chunked_plan_limits_edge_rows_before_the_exchange(spark, folder):
    plan = _plan(analytics.tick_return_series(spark, folder, chunk_seconds=3600))
    assert "WindowGroupLimit" in plan
    assert "hashpartitioning(_kn" in plan


@pytest.mark.parametrize("chunk_seconds", [None, 60])
def test_dedupe_inside_the_window_equals_drop_duplicates(spark, folder, chunk_seconds):
    from tickframe.operators import series

    ticks = read_table(spark, folder, "ticks")
    inside = series.enrich_ticks(ticks, chunk_seconds=chunk_seconds, dedupe=True)
    separate = series.enrich_ticks(ticks.dropDuplicates(["_id"]), chunk_seconds=chunk_seconds)
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))

    got = rows(inside)
    assert len(got) == ticks.select("_id").distinct().count()
    assert got == rows(separate)


def test_state_table_refuses_foreign_paths(spark, folder):
    foreign = work_dir(spark, "test_foreign_state")
    spark.createDataFrame([("not ours",)], "value string").write.text(foreign)
    with pytest.raises(ValueError):
        DocumentState(spark, foreign).merge(read_table(spark, folder, "tick_changes").limit(10))
    assert spark.read.text(foreign).count() == 1


def test_read_collection_from_json_lines(spark, folder):
    from tickframe.sources.tables import TICK_SCHEMA, read_collection

    ticks = read_table(spark, folder, "ticks")
    path = work_dir(spark, "test_json_collection")
    ticks.write.json(path)
    back = read_collection(spark, path, fmt="json")
    assert back.schema == TICK_SCHEMA
    got = sorted(tuple(r) for r in back.fillna("").collect())
    assert got == sorted(tuple(r) for r in ticks.fillna("").collect())
