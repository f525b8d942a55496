"""Gapless positions inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows numbered by one task.
ROWS_PER_CHUNK = 250_000


def numbered(rows: DataFrame, group: str, order: list[str], name: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``name``: the place of each row in its ``group``, from 0 without gaps.

    A group may hold any share of the rows: it is dealt into chunks by a hash of
    the ``order`` columns, chunks are numbered in parallel, and the small table
    of chunk sizes gives each chunk its first place.  Rows that agree in every
    ``order`` column are numbered among themselves in any order.
    """
    chunks = 1 + rows.count() // rows_per_chunk
    chunked = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order, F.lit("chunk")), F.lit(chunks)).cast("int"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        chunked.groupBy(group, "_chunk").agg(F.count("*").alias("_n"))
        .select(group, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(*order)) - 1
    return (
        chunked.withColumn("_place", place).join(firsts, [group, "_chunk"])
        .withColumn(name, (F.col("_first") + F.col("_place")).cast("long"))
        .drop("_chunk", "_place", "_first")
    )
