"""Document history, dumps, repaired identities and forecasts on made-up documents."""

import json
import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tickframe.operators import forecast
from tickframe.operators.changes import document_versions, documents_as_of
from tickframe.operators.quality import repair_identity
from tickframe.plans import analytics, collection
from tickframe.session import work_dir
from tickframe.sources.documents import dump_collection, loaded_ticks, read_dump
from tickframe.sources.tables import CHANGE_SCHEMA, SECURITY_SCHEMA, TICK_SCHEMA

START = datetime(2026, 3, 2)


def event(seq, kind, key, price=None):
    doc = None if kind == "delete" else (key, "A", "B", price, None)
    return (seq, START + timedelta(minutes=seq // 2), kind, key, doc)


@pytest.mark.parametrize("chunk_seconds", [None, 60])
def test_documents_as_of_any_moment(spark, chunk_seconds):
    events = [
        event(2, "insert", "x", 1.0), event(4, "update", "x", 2.0), event(5, "replace", "x", 3.0), event(8, "delete", "x"),
        event(12, "insert", "x", 4.0), event(3, "insert", "y", 9.0), event(9, "delete", "z"),
    ]
    versions = document_versions(spark.createDataFrame(events + events[:3], CHANGE_SCHEMA).repartition(4), chunk_seconds).cache()
    assert versions.count() == 5
    for minute in range(9):
        state = {}
        for seq, time, kind, key, doc in sorted(events):
            if time <= START + timedelta(minutes=minute):
                state.pop(key, None)
                if kind != "delete":
                    state[key] = doc[3]
        got = documents_as_of(versions, F.lit(START + timedelta(minutes=minute)))
        assert {r["_id"]: r["price"] for r in got.collect()} == state


TEXTS = ['quote " and \\ slash', " outer  spaces\t", "line\nbreak\r \u0085", "é\U0001f600\x00", "", None, "null", "[1]"]


def test_dump_loads_as_the_same_collection(spark):
    prices = [1.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, None, 1e22, 123456789.125]
    rows = [(f"{i:024x}", t, t, p, t) for i, (t, p) in enumerate(zip(TEXTS, prices))]
    rows += [("a", "s", "n", float("inf"), "t"), ("b", "s", "n", float("nan"), "t")]
    path = work_dir(spark, "dump") + "/dump"
    dump_collection(spark.createDataFrame(rows, TICK_SCHEMA), path)
    back = {r["_id"]: r["doc"] for r in read_dump(spark, path).collect()}
    assert len(back) == len(rows)
    for _id, symbol, name, price, time in rows:
        price = price if price is not None and math.isfinite(price) else None
        assert len(back[_id].splitlines()) == 1
        assert json.loads(back[_id]) == {"_id": {"$oid": _id}, "company_symbol": symbol, "company_name": name, "price": price, "tx_time": time}
    loaded = loaded_ticks(read_dump(spark, path).select(F.lit(1).cast("long").alias("line_no"), "doc"))
    assert {tuple(r) for r in loaded.collect()} == {(*r[:3], None if r[3] in (float("inf"), None) or r[3] != r[3] else r[3], r[4]) for r in rows}
    with pytest.raises(Exception, match="(?i)exists"):
        dump_collection(spark.createDataFrame(rows, TICK_SCHEMA), path)


def test_every_document_is_dumped(spark, data_dir):
    folder = str(data_dir / "odd")
    ids = spark.read.parquet(f"{folder}/ticks.parquet").select("_id").distinct().count()
    for fmt in ("text", "parquet"):
        assert collection.dumped_collection(spark, folder, fmt).select("_id").distinct().count() == ids


def test_unclear_identities_stay(spark):
    listed = [(1, "AB", "ONE CO"), (2, "cd", "TWO CO"), (3, "EF", "TWIN"), (4, "GH", "TWIN"), (5, "IJ", "X"), (6, " ij", "Y"), (7, None, "NO SYMBOL")]
    securities = spark.createDataFrame([(i, "a", "b", "c", n, s, 1) for i, s, n in listed], SECURITY_SCHEMA)
    ticks = [
        (" ab ", "junk", 1), ("AB", "ONE CO", 1), ("zz", "two co", 2), ("ZZ", "twin", None), ("ef", "TWIN", 3), ("ij", "X", None),
        (None, None, None), ("", " ", None), (None, "no symbol ", 7),
    ]
    rows = [(str(i), s, n, 1.0, "t") for i, (s, n, _) in enumerate(ticks)]
    got = {r["_id"]: r for r in repair_identity(spark.createDataFrame(rows, TICK_SCHEMA), securities).collect()}
    assert [got[str(i)]["security_id"] for i in range(len(ticks))] == [t[2] for t in ticks]
    assert got["3"]["company_symbol"] == "ZZ" and got["3"]["status"] == "unresolved" and got["1"]["status"] == "unchanged"
    assert tuple(got["2"])[2:4] == ("cd", "TWO CO")


def test_forecasts_beat_the_last_price(spark, data_dir):
    found = analytics.next_price_forecasts(spark, str(data_dir / "sf0.1"))
    assert found.where("not (forecast > 0 and forecast < double('inf'))").count() == 0
    assert found.count() == found.select("_id").distinct().count() > 0
    busy = spark.read.parquet(str(data_dir / "sf0.1" / "ticks.parquet")).groupBy("company_symbol").count().where("count > 3000")
    errors = forecast.forecast_errors(found, busy)
    assert errors["forecast"] < 0.95 * errors["last_price"]


def test_forecasts_without_history(spark):
    schema = "_id string, company_symbol string, company_name string, price double, tx_ts timestamp"
    rows = spark.createDataFrame([("1", "A", "B", 1.0, START), ("2", "A", "B", 2.0, START)], schema)
    model = forecast.learned_moves(forecast.steps(rows.where("false")))
    assert [r["forecast"] for r in forecast.forecast(forecast.steps(rows), model).collect()] == [1.0]
