"""Made-up document lines that are nearly JSON, and averages over split series."""

import pytest
from pyspark.sql import functions as F

from tickframe.operators.series import exponential_moving_average
from tickframe.sources.documents import infer_document_schema, parse_tick_documents
from tickframe.session import work_dir

BAD = ["", " ", None, "{'price': 1}", '{"price": NaN}', '{"price":1}{"price":2}', '{"price":1}}', "[1]", '[{"price":1}]', "3", '{"price":', '{"a":1} x', '{"_id":"a"},"b":{"c":2}', '{"_id":"a"},{"b":2}', '{"a":1},"end of line"] [', '{"a":1},"end of line":1} {']
GOOD = ['{"price": 1}', ' {"price": "2", "note": "}{"} ', "{}", '{"Price": 5, "price": 2.5}', '{"long":123456789012345678901,\n"x":{"b":1,"a":[true]}}', '{"empty": {}, "huge": -123456789012345678901234567890123456789012, "text": ": 12345678901234567890123 ,"}']


def test_only_whole_objects_are_documents(spark):
    lines = spark.createDataFrame(list(enumerate(BAD + GOOD)), "line_no long, doc string")
    got = {r["line_no"]: r["status"] for r in parse_tick_documents(lines).collect()}
    assert [got[i] for i in range(len(got))] == ["malformed"] * len(BAD) + ["ok"] * len(GOOD)


def test_schema_of_odd_documents(spark):
    lines = spark.createDataFrame(list(enumerate(BAD + GOOD)), "line_no long, doc string")
    got = dict(infer_document_schema(spark, lines, work_dir(spark, "schema")).collect())
    assert got == {
        "Price": "bigint", "price": "string", "note": "string", "long": "bigint", "x": "struct<a:array<boolean>,b:bigint>",
        "empty": "struct<>", "huge": "bigint", "text": "string",
    }


@pytest.mark.parametrize("span", [10, 200])
def test_split_average_equals_the_whole(spark, span):
    rows = spark.range(3000).select(
        F.format_string("%024x", "id").alias("_id"), F.lit("A").alias("company_symbol"), F.lit("B").alias("company_name"),
        F.timestamp_seconds(F.col("id") * 7).alias("tx_ts"), (10 + F.pmod(F.xxhash64("id"), F.lit(90))).cast("double").alias("price"),
    )
    whole = {r["_id"]: r["ema"] for r in exponential_moving_average(rows, span).collect()}
    split = {r["_id"]: r["ema"] for r in exponential_moving_average(rows, span, chunk_seconds=1000).collect()}
    assert split.keys() == whole.keys()
    assert max(abs(split[k] - whole[k]) for k in whole) < 1e-9
