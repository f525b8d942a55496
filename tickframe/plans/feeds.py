"""Jobs over the change feed, batch and streaming.

Streaming jobs read the feed table as a file stream, drain it
(``availableNow``) into a sink under a fresh work folder with its own
checkpoint, and return what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import changes as ops
from tickframe.session import work_dir
from tickframe.sources.state import DocumentState
from tickframe.sources.tables import TICK_SCHEMA, read_table, table_path
from tickframe.streaming import feeds
from tickframe.streaming.alerts import PriceAlerts, start_alerts

INSERT_SINK_SCHEMA = (
    "event_seq long, _id string, company_symbol string, company_name string, price double, tx_time string"
)


def stream_source(folder: str, name: str) -> str:
    """Glob naming one table of ``folder``, so a file stream can follow it
    whether it is a single file or a folder of files."""
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tick_changes")


def current_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the feed into the current state of the documents it touches, write
    the state table (with tombstones) and return its live documents."""
    state = DocumentState(spark, work_dir(spark, "apply_change_feed"))
    state.merge(_changes(spark, folder))
    return state.documents()


def operation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Change events per UTC hour and operation type."""
    return ops.operation_counts(_changes(spark, folder))


def ingest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted documents per UTC second of commit."""
    return ops.ingest_rate_per_second(_changes(spark, folder))


def commit_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Observation-to-commit delay of inserts per UTC minute."""
    return ops.commit_latency(_changes(spark, folder))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streamed_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the feed, keep inserts, unwrap them into a file sink."""
    base = work_dir(spark, "stream_inserts")
    _drain(feeds.start_insert_stream(spark, stream_source(folder, "tick_changes"), f"{base}/sink", f"{base}/checkpoint"))
    return spark.read.schema(INSERT_SINK_SCHEMA).parquet(f"{base}/sink")


def streamed_unique_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a sink with each event once."""
    base = work_dir(spark, "stream_dedupe_changes")
    _drain(feeds.start_dedupe_changes(spark, stream_source(folder, "tick_changes"), f"{base}/sink", f"{base}/checkpoint"))
    return spark.read.schema(read_table(spark, folder, "tick_changes").schema).parquet(f"{base}/sink")


def streamed_company_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Highest inserted price per company name, kept current by a stream."""
    base = work_dir(spark, "stream_company_max_price")
    _drain(feeds.start_company_max_price(spark, stream_source(folder, "tick_changes"), f"{base}/result", f"{base}/checkpoint"))
    return spark.read.schema("_id string, maxprice double, bucket long").parquet(f"{base}/result").drop("bucket")


def streamed_late_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for inserts committed more than a minute after observation."""
    base = work_dir(spark, "stream_late_inserts")
    _drain(feeds.start_late_insert_alerts(spark, stream_source(folder, "tick_changes"), f"{base}/sink", f"{base}/checkpoint"))
    return spark.read.schema(
        "event_seq long, _id string, company_symbol string, tx_ts timestamp, cluster_time timestamp, lag_seconds double"
    ).parquet(f"{base}/sink")


def streamed_minute_bars(spark: SparkSession, folder: str, lateness: str = "10 minutes") -> DataFrame:
    """Minute bars from streamed inserts, closed by a watermark."""
    base = work_dir(spark, "stream_minute_bars")
    _drain(feeds.start_minute_bars(spark, stream_source(folder, "tick_changes"), f"{base}/sink", f"{base}/checkpoint", lateness))
    return spark.read.schema(
        "company_symbol string, minute_start timestamp, open_price double, high_price double, "
        "low_price double, close_price double, ticks long"
    ).parquet(f"{base}/sink")


def streamed_state(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed to a state table batch by batch as it streams."""
    base = work_dir(spark, "stream_upsert_changes")
    _drain(feeds.start_state_upserts(spark, stream_source(folder, "tick_changes"), f"{base}/state", f"{base}/checkpoint"))
    return DocumentState(spark, f"{base}/state").documents()


def ingested_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Append the tick files to a collection table as a stream, every row kept."""
    base = work_dir(spark, "ingest_tick_stream")
    _drain(feeds.start_tick_ingest(spark, stream_source(folder, "ticks"), f"{base}/collection", f"{base}/checkpoint"))
    return spark.read.schema(TICK_SCHEMA).parquet(f"{base}/collection")


def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of every document the feed touches and read it back.

    The table is sorted by ``valid_from`` across files, so looking at an early
    moment skips the files that begin later."""
    out = f"{work_dir(spark, 'document_versions')}/history"
    versions = ops.document_versions(_changes(spark, folder))
    versions.repartitionByRange("valid_from").write.parquet(out)
    return spark.read.schema(versions.schema).parquet(out)


def streamed_price_alerts(spark: SparkSession, folder: str, threshold: float = 43.0) -> DataFrame:
    """Alerts for every symbol whose moving average passes ``threshold``, kept current
    while the feed streams."""
    base = work_dir(spark, "stream_price_alerts")
    alerts = PriceAlerts(spark, f"{base}/alerts", threshold)
    _drain(start_alerts(spark, stream_source(folder, "tick_changes"), alerts, f"{base}/checkpoint"))
    return alerts.read()
