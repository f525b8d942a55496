"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.session import checkpoint_root


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it
    back.

    The table is computed once however many plans read it afterwards, its
    lineage ends there, and it survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Documents handed to a function at a time.  Texts may be long, and what is made of
# them is held next to them.
TEXTS_PER_BATCH = 1_000


def map_texts(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` with batches small enough for long texts.

    Spark bounds its own batches by bytes; they are cut further inside the task, so
    no setting of the session changes."""
    size = TEXTS_PER_BATCH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(batch.slice(at, size) for batch in batches for at in range(0, batch.num_rows, size))

    return df.mapInArrow(run, schema)
