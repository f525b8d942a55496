"""Declared schemas and readers of the tables a tick store holds.

Every reader passes a declared schema, so no job pays for schema inference and
a stray file with other types fails loudly.  Parquet scans prune columns and
take pushed filters from the plan above them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICK_FIELDS = ["_id", "company_symbol", "company_name", "price", "tx_time"]

TICK_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("company_symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("tx_time", T.StringType()),
    ]
)

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("company_symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("tx_time", T.TimestampType()),
        T.StructField("movingAverage", T.DoubleType()),
    ]
)

TICK_DOC_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("doc", T.StringType())]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("cluster_time", T.TimestampType()),
        T.StructField("operationType", T.StringType()),
        T.StructField("document_key", T.StringType()),
        T.StructField("fullDocument", TICK_SCHEMA),
    ]
)

UPDATE_SCHEMA = ENRICHED_SCHEMA

PRICE_MOVE_SCHEMA = T.StructType(
    [
        T.StructField("security_id", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("ppm", T.LongType()),
    ]
)

TICK_VOLUME_SCHEMA = T.StructType(
    [T.StructField("_id", T.StringType()), T.StructField("quantity", T.LongType())]
)

SECURITY_SCHEMA = T.StructType(
    [
        T.StructField("security_id", T.LongType()),
        T.StructField("adjective", T.StringType()),
        T.StructField("noun", T.StringType()),
        T.StructField("ending", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("company_symbol", T.StringType()),
        T.StructField("open_cents", T.LongType()),
    ]
)

NAME_WORD_SCHEMA = T.StructType(
    [
        T.StructField("word_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("idx", T.LongType()),
        T.StructField("word", T.StringType()),
    ]
)

SCHEMAS = {
    "ticks": TICK_SCHEMA,
    "tick_docs": TICK_DOC_SCHEMA,
    "tick_changes": CHANGE_SCHEMA,
    "tick_updates": UPDATE_SCHEMA,
    "tick_volumes": TICK_VOLUME_SCHEMA,
    "price_moves": PRICE_MOVE_SCHEMA,
    "securities": SECURITY_SCHEMA,
    "name_words": NAME_WORD_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (a Parquet file or folder) inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables of :data:`SCHEMAS` from ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_collection(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = TICK_SCHEMA,
    **options: str,
) -> DataFrame:
    """Read a whole collection as a table.

    ``fmt`` and ``options`` go straight to ``spark.read`` so that any source
    with a Spark connector can stand in for Parquet.  ``schema=None`` lets the
    source infer one.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
