"""Tables that take small changes without being rewritten.

Changed rows are added as a new layer; the newest layer that holds a key gives its
row, and a removed key leaves a mark.  A layer shows once the log names it, so a
failed write changes nothing, and no file that a plan may be reading is replaced.
Layers are partitioned alike, and a key's rows are resolved within each partition,
so readers of some partitions touch no others.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# After so many layers the next change is written together with all rows as a new
# first layer.
MOST_LAYERS = 50


class LayeredTable:
    """Rows of ``schema`` at ``path``, unique by ``key`` in each ``partition``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, partition: str):
        self.spark, self.path, self.key, self.partition = spark, path.rstrip("/"), key, partition
        self.schema = schema
        kind = schema[partition]
        stored = [f for f in schema.fields if f.name != partition]
        extra = [T.StructField("_gone", T.BooleanType()), T.StructField("_layer", T.LongType()), T.StructField("layer", T.StringType())]
        self._stored = T.StructType([*stored, *extra, kind])

    def layers(self) -> list[str]:
        """Folders that make up the table, oldest first."""
        try:
            log = self.spark.read.schema("number long, folder string, whole boolean").json(f"{self.path}/_commits").collect()
        except AnalysisException:
            return []
        records = sorted(log, key=lambda r: r["number"])
        first = max((i for i, r in enumerate(records) if r["whole"]), default=0)
        return [r["folder"] for r in records[first:]]

    def read(self, partitions: list | None = None) -> DataFrame:
        """Current rows, of the given ``partitions`` only if there are any (null counts
        as one)."""
        folders = self.layers()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        data = f"{self.path}/data"
        rows = self.spark.read.schema(self._stored).option("basePath", data).parquet(*[f"{data}/layer={f}" for f in folders])
        if partitions is not None:
            chosen = F.col(self.partition).isin([p for p in partitions if p is not None])
            rows = rows.where(chosen | F.col(self.partition).isNull() if None in partitions else chosen)
        if len(folders) == 1:
            return rows.select(*self.schema.fieldNames())
        others = [f for f in self.schema.fieldNames() if f not in (self.key, self.partition)]
        newest = F.max_by(F.struct("_gone", *others), "_layer").alias("_r")
        current = rows.groupBy(self.partition, self.key).agg(newest).where(~F.col("_r._gone"))
        return current.select(*[F.col(f if f in (self.key, self.partition) else f"_r.{f}").alias(f) for f in self.schema.fieldNames()])

    def _write(self, rows: DataFrame, whole: bool, number: int) -> None:
        folder = uuid.uuid4().hex
        (
            rows.withColumn("_layer", F.lit(number).cast("long")).repartitionByRange(self.partition, self.key)
            .write.partitionBy(self.partition).parquet(f"{self.path}/data/layer={folder}")
        )
        record = self.spark.createDataFrame([(number, folder, whole)], "number long, folder string, whole boolean")
        record.coalesce(1).write.mode("append").json(f"{self.path}/_commits")

    def _next(self) -> int:
        try:
            return 1 + self.spark.read.schema("number long").json(f"{self.path}/_commits").agg(F.max("number")).first()[0]
        except AnalysisException:
            return 0

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        self._write(rows.select(*self.schema.fieldNames()).withColumn("_gone", F.lit(False)), True, self._next())

    def change(self, rows: DataFrame) -> None:
        """Set the given rows, or remove those marked ``_gone``, which need only key and
        partition.  A row that moves to another partition has to be removed from its
        old one."""
        names = self.schema.fieldNames()
        if len(self.layers()) < MOST_LAYERS:
            self._write(rows.select(*names, "_gone"), False, self._next())
            return
        key = [self.key, self.partition]
        changed = rows.select(*[F.col(c).alias(f"_{c}") for c in key])
        current = self.read()
        kept = current.join(changed, (current[self.key] == changed[f"_{self.key}"]) & current[self.partition].eqNullSafe(changed[f"_{self.partition}"]), "left_anti")
        self.replace(kept.unionByName(rows.where(~F.col("_gone")).select(*names)))
