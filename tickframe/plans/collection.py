"""Jobs that read, load, check and write the tick collection.

Jobs that write put their output under a fresh folder of the shared
checkpoint root (see :func:`tickframe.session.work_dir`) and return what they
read back from it, so the returned rows are the rows that were stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.times import format_utc
from tickframe.operators import buckets, quality, series
from tickframe.session import work_dir
from tickframe.sources import documents, sinks
from tickframe.sources.tables import ENRICHED_SCHEMA, TICK_FIELDS, TICK_SCHEMA, read_table, table_path


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticks")


def scan_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The whole tick collection with its declared schema, every stored row."""
    return _ticks(spark, folder)


def tick_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick's ``_id``, its text time and the parsed timestamp."""
    return series.with_parsed_time(_ticks(spark, folder)).select("_id", "tx_time", "tx_ts")


def update_times_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """The timestamps of the update rows in the collection's ISO text form."""
    updates = read_table(spark, folder, "tick_updates")
    return updates.select("_id", format_utc("tx_time").alias("tx_time"))


def most_frequent_symbol(ticks: DataFrame) -> str | None:
    """The non-null symbol with the most rows (ties: smallest symbol)."""
    top = (
        ticks.where(F.col("company_symbol").isNotNull())
        .groupBy("company_symbol")
        .count()
        .orderBy(F.col("count").desc(), F.col("company_symbol"))
        .first()
    )
    return None if top is None else top["company_symbol"]


def symbol_ticks(spark: SparkSession, folder: str, symbol: str | None = None) -> DataFrame:
    """Every tick of one symbol (exact match), filtered in the Parquet scan.

    Without ``symbol`` the most frequent symbol is used.  The symbol is a
    literal in the plan, so the equality becomes a pushed filter and row
    groups whose statistics exclude it are skipped.
    """
    if symbol is None:
        symbol = most_frequent_symbol(_ticks(spark, folder))
    return _ticks(spark, folder).where(F.col("company_symbol") == F.lit(symbol))


def deduplicated_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the collection with one row per ``_id`` and read it back."""
    out = work_dir(spark, "dedupe_ticks")
    quality.dedupe_ticks(_ticks(spark, folder)).write.parquet(out)
    return spark.read.schema(TICK_SCHEMA).parquet(out)


def validated_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every tick with the first rule it breaks.

    One pass writes both tables: rows that pass go to ``<out>/table=clean``,
    the rest with their reason to ``<out>/table=quarantine``.
    """
    out = work_dir(spark, "validate_ticks")
    checked = quality.validate_ticks(_ticks(spark, folder))
    table = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("table", table).write.partitionBy("table").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select(
        "_id", "company_symbol", "company_name", "price", "tx_ts", "reason"
    )


def parsed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON Lines dump into typed rows; quarantine malformed lines.

    One pass writes the good rows to ``<out>/status=ok`` and the malformed
    lines, with their text, to ``<out>/status=malformed``.
    """
    out = work_dir(spark, "parse_tick_documents")
    parsed = documents.parse_tick_documents(read_table(spark, folder, "tick_docs"), keep_text=True)
    parsed.write.partitionBy("status").parquet(out)
    return spark.read.schema(parsed.schema).parquet(out).select(
        "line_no", "status", "_id", "company_symbol", "company_name", "price", "tx_time"
    )


def reload_from_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dump into a collection, dropping its old contents, and read it back."""
    target = work_dir(spark, "reload_collection")
    lines = read_table(spark, folder, "tick_docs")
    sinks.reload_collection(lines, target)
    return sinks.VersionedTable(spark, target).read(schema=TICK_SCHEMA)


def document_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Merged schema of the dump's documents, one row per top-level field."""
    staging = work_dir(spark, "infer_document_schema")
    return documents.infer_document_schema(spark, read_table(spark, folder, "tick_docs"), staging)


def replace_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Write the update rows into the parsed collection, replaced whole by ``_id``.

    Null and conflicting update keys go to a quarantine table; the result is
    written to a new path and read back.
    """
    out = work_dir(spark, "upsert_replace")
    target = (
        series.with_parsed_time(_ticks(spark, folder))
        .withColumn("tx_time", F.col("tx_ts"))
        .drop("tx_ts")
        .withColumn("movingAverage", F.lit(None).cast("double"))
    )
    good, bad = sinks.split_updates(read_table(spark, folder, "tick_updates"))
    bad.write.parquet(f"{out}/quarantine")
    sinks.require_new_path(f"{out}/collection", table_path(folder, "ticks"))
    sinks.upsert_replace(target, good).write.parquet(f"{out}/collection")
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{out}/collection")


def enrich_and_write_back(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Enrich the de-duplicated collection and replace each document by ``_id``
    in ``target`` (a new path, never the input).

    Running it again with the same input gives the same collection.
    """
    source = table_path(folder, "ticks")
    target = target or work_dir(spark, "enrich_write_back")
    sinks.require_new_path(target, source)
    enriched = series.enrich_ticks(_ticks(spark, folder), dedupe=True)
    table = sinks.VersionedTable(spark, target)
    current = table.read(schema=ENRICHED_SCHEMA)
    new = enriched if current is None else sinks.upsert_replace(current, enriched)
    table.commit(new, "enrich")
    return table.read(schema=ENRICHED_SCHEMA)


def archived_ticks(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive the ticks by UTC day of observation and read the archive back."""
    archive = archive or work_dir(spark, "archive_by_day")
    parsed = series.with_parsed_time(quality.dedupe_ticks(_ticks(spark, folder)))
    sinks.archive_by_day(parsed, archive)
    schema = T.StructType([*TICK_SCHEMA.fields, T.StructField("tx_ts", T.TimestampType()), T.StructField("trade_day", T.DateType())])
    back = spark.read.schema(schema).parquet(archive)
    return back.select(*TICK_FIELDS, "tx_ts", "trade_day")


def dump_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ids only in the dump, only in the collection, or different between them."""
    dump = documents.parse_tick_documents(read_table(spark, folder, "tick_docs")).where(
        (F.col("status") == documents.STATUS_OK) & F.col("_id").isNotNull()
    )
    return quality.reconcile(dump, _ticks(spark, folder))


def late_tick_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks stored more than a minute after observation."""
    return quality.late_ticks(_ticks(spark, folder), 60)


def orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks whose symbol is not a listed security."""
    return quality.orphan_ticks(_ticks(spark, folder), read_table(spark, folder, "securities"))


def ticks_joined_to_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick paired with the securities of its symbol."""
    return quality.ticks_with_security(_ticks(spark, folder), read_table(spark, folder, "securities"))


def apply_enrichment_batch(table: sinks.VersionedTable, batch: DataFrame, batch_id: str) -> int | None:
    """Bring an enriched table up to date with a batch of new tick rows.

    Only the time chunks the batch can change are recomputed (see
    :func:`tickframe.operators.series.update_moving_average`); all other rows
    are carried over.  The new table is committed as a new version and the
    batch is logged, so applying the same batch again does nothing.  Returns
    the new version, or None when skipped.
    """
    if table.applied(batch_id):
        return None
    current = table.read(schema=ENRICHED_SCHEMA).withColumnRenamed("tx_time", "tx_ts")
    added = series.with_parsed_time(batch.select(*TICK_FIELDS)).drop("tx_time")
    new = series.update_moving_average(current, added).withColumnRenamed("tx_ts", "tx_time")
    return table.commit(new.select(*ENRICHED_SCHEMA.fieldNames()), batch_id)


def enrich_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """Build the enriched table from the collection, then apply the dump's
    good rows as an appended batch, recomputing only what it can change."""
    table = sinks.VersionedTable(spark, work_dir(spark, "incremental_enrich"))
    table.commit(series.enrich_ticks(_ticks(spark, folder)), "base")
    batch = documents.loaded_ticks(read_table(spark, folder, "tick_docs")).where(F.col("_id").isNotNull())
    apply_enrichment_batch(table, batch, "tick_docs")
    return table.read(schema=ENRICHED_SCHEMA)


def repaired_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Give ticks the symbol and name of their security and write them to a new place.

    One pass writes both tables: ``<out>/table=repaired`` and, for ticks that stay
    unclear, ``<out>/table=quarantine``."""
    out = work_dir(spark, "repair_tick_identity")
    repaired = quality.repair_identity(_ticks(spark, folder), read_table(spark, folder, "securities"))
    table = F.when(F.col("status") == quality.UNRESOLVED, F.lit("quarantine")).otherwise(F.lit("repaired"))
    repaired.withColumn("table", table).write.partitionBy("table").parquet(out)
    return spark.read.schema(repaired.schema).parquet(out).select(*repaired.columns)


def dumped_collection(spark: SparkSession, folder: str, fmt: str = "text", options: dict[str, str] | None = None) -> DataFrame:
    """Dump the collection as JSON documents and read the dump back."""
    out = f"{work_dir(spark, 'dump_collection')}/dump"
    documents.dump_collection(quality.dedupe_ticks(_ticks(spark, folder)), out, fmt, options)
    return documents.read_dump(spark, out, fmt, options)


def hourly_buckets(spark: SparkSession, folder: str, size: int = buckets.BUCKET_TICKS) -> DataFrame:
    """Write the collection as one document per symbol and hour and read it back."""
    out = f"{work_dir(spark, 'bucket_ticks')}/buckets"
    packed = buckets.bucket_ticks(_ticks(spark, folder), size)
    packed.write.parquet(out)
    return spark.read.schema(packed.schema).parquet(out)


def repaired_prices(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Write the collection with repaired prices to a new place and read it back."""
    out = f"{work_dir(spark, 'repair_prices')}/collection"
    repaired = quality.repair_prices(_ticks(spark, folder), chunk_seconds)
    repaired.write.parquet(out)
    return spark.read.schema(repaired.schema).parquet(out)
