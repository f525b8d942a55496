"""Loading JSON Lines dumps of the tick collection.

The dump is a table of ``(line_no, doc)`` text lines.  Lines are parsed in
the JVM with ``from_json``; lines that are blank, cut short or not a JSON
object are marked ``malformed`` and kept aside with their text, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.documents import (
    STRICT,
    is_malformed,
    is_one_object,
    number_or_null,
    parse_document,
    unwrap_date,
    unwrap_object_id,
)
from tickframe.sources.tables import TICK_FIELDS

STATUS_OK = "ok"
STATUS_MALFORMED = "malformed"


def parse_tick_documents(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row per line: ``line_no``, ``status`` and the five tick fields.

    Malformed lines get null fields.  With ``keep_text`` the raw ``doc`` of
    malformed lines is kept for the quarantine (null for good lines).
    """
    parsed = lines.withColumn("_p", parse_document(F.col("doc")))
    bad = is_malformed(F.col("doc"), F.col("_p"))

    def field(c):
        return F.when(~bad, c)

    out = parsed.select(
        "line_no",
        F.when(bad, F.lit(STATUS_MALFORMED)).otherwise(F.lit(STATUS_OK)).alias("status"),
        field(unwrap_object_id(F.col("_p._id"))).alias("_id"),
        field(F.col("_p.company_symbol")).alias("company_symbol"),
        field(F.col("_p.company_name")).alias("company_name"),
        field(number_or_null(F.col("_p.price"))).alias("price"),
        field(unwrap_date(F.col("_p.tx_time"))).alias("tx_time"),
        *([F.when(bad, F.col("doc")).alias("doc")] if keep_text else []),
    )
    return out


def loaded_ticks(lines: DataFrame) -> DataFrame:
    """The tick rows of the good lines of a dump, in the collection's schema."""
    return parse_tick_documents(lines).where(F.col("status") == STATUS_OK).select(*TICK_FIELDS)


def infer_document_schema(spark: SparkSession, lines: DataFrame, staging_path: str) -> DataFrame:
    """Merged schema of schemaless documents, one row per top-level field.

    The lines are written once as text to ``staging_path`` (a new folder)
    and read back with
    Spark's JSON reader at a sampling ratio of 1, so schema inference is a
    distributed job over every document.  Malformed lines are dropped from the
    inference.  Types merge as the JSON reader merges them: whole numbers give
    ``bigint``, any fraction ``double``, mixed kinds ``string``, objects
    ``struct`` with fields sorted by name.  Two things the reader leaves out are
    added: fields that only ever hold an empty object, and whole numbers of any
    length, which are cut to the digits of a long before it sees them.
    """
    # A line break is white space between the parts of a document.
    documents = lines.where(is_one_object(F.col("doc"))).select(F.regexp_replace("doc", r"[\r\n]+", " ").alias("doc"))
    number = r"([:,\[]\s*-?\d{18})\d+(?=\s*[,}\]])"
    documents.select(F.regexp_replace("doc", number, "$1").alias("doc")).write.text(staging_path)
    name = "spark.sql.caseSensitive"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        schema = spark.read.options(samplingRatio="1.0", **STRICT).json(staging_path).schema
    finally:
        spark.conf.set(name, before)
    rows = [(f.name, _plain_type(f.dataType).simpleString()) for f in schema.fields]
    names = spark.read.text(staging_path).select(F.explode(F.json_object_keys("value")).alias("field")).distinct()
    known = spark.createDataFrame(rows, "field string, data_type string")
    return names.join(F.broadcast(known), "field", "left").select("field", F.coalesce("data_type", F.lit("struct<>")).alias("data_type"))


def _plain_type(kind: T.DataType) -> T.DataType:
    """Whole numbers too long for a long are read as decimals; they count as ``bigint``."""
    if isinstance(kind, T.DecimalType):
        return T.LongType() if kind.scale == 0 else T.DoubleType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_plain_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _plain_type(f.dataType)) for f in kind.fields])
    return kind


def as_documents(ticks: DataFrame) -> DataFrame:
    """Each tick as one JSON document on a single line: ``_id`` and ``doc``.

    Nulls are written out, as is the object id.  Numbers read back as the same
    double; JSON has none for infinities and NaN, which become null.  Line breaks
    of every kind are escaped, so no reader splits a document.
    """
    price = F.when(F.abs("price") < float("inf"), F.col("price"))
    fields = [F.struct(F.col("_id").alias("$oid")).alias("_id"), "company_symbol", "company_name", price.alias("price"), "tx_time"]
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    for sign in ("\u0085", "\u2028", "\u2029"):
        doc = F.replace(doc, F.lit(sign), F.lit(f"\\u{ord(sign):04x}"))
    return ticks.select("_id", doc.alias("doc"))


def dump_collection(ticks: DataFrame, path: str | None, fmt: str = "text", options: dict[str, str] | None = None) -> None:
    """Write the documents of a collection through the connector ``fmt``; the text
    format gives JSON Lines.  An existing dump is never written over."""
    ticks.transform(as_documents).select("doc").write.format(fmt).options(**(options or {})).save(path)


def read_dump(spark: SparkSession, path: str | None, fmt: str = "text", options: dict[str, str] | None = None) -> DataFrame:
    """``_id`` and text of every document of a dump."""
    lines = spark.read.format(fmt).options(**(options or {})).load(path).toDF("doc")
    return lines.select(unwrap_object_id(parse_document(F.col("doc"))["_id"]).alias("_id"), "doc")
