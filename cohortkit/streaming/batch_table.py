"""A table that a stream adds to, one part per micro-batch.

A replayed micro-batch overwrites its own part, so a stream that is stopped at
any point and restarted leaves the same table as one that was not. Parts of a
full epoch are folded into one, so a reader opens a bounded number of parts and
one folder per past epoch, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.partitioned import child_names, path_exists

EPOCH = 500


@dataclass(frozen=True)
class BatchTable:
    """Rows of ``schema`` under ``root``; ``reduce`` may shrink an epoch's rows as long as readers apply it again.

    Superseded parts stay where they are and are not read any more; they may
    be removed by age once the stream is past their epoch.
    """

    root: str
    schema: T.StructType
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows
    epoch: int = EPOCH

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store what micro-batch ``batch_id`` adds and return it as stored."""
        epoch = batch_id // self.epoch
        spark = rows.sparkSession
        if epoch and not self._is_folded(spark, epoch - 1):
            past = self._parts(spark, [epoch - 1]).select(*self.schema.names)
            self.reduce(past).hint("rebalance").write.mode("overwrite").parquet(self._folded(epoch - 1))
        path = f"{self.root}/parts/epoch={epoch}/batch={batch_id}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(path)
        return spark.read.schema(self.schema).parquet(path)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows added so far, or those of micro-batches before ``before``."""
        epochs = [int(name.removeprefix("epoch=")) for name in child_names(spark, f"{self.root}/parts")]
        folded = [epoch for epoch in epochs if self._is_folded(spark, epoch)]
        rows = spark.createDataFrame([], self.schema)
        if folded:
            rows = spark.read.schema(self.schema).parquet(*map(self._folded, folded))
        waiting = sorted(set(epochs) - set(folded))
        if waiting:
            parts = self._parts(spark, waiting)
            parts = parts if before is None else parts.where(F.col("batch") < before)
            rows = rows.unionByName(parts.select(*self.schema.names))
        return rows

    def _parts(self, spark: SparkSession, epochs: list[int]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        base = f"{self.root}/parts"
        return spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/epoch={epoch}" for epoch in epochs])

    def _folded(self, epoch: int) -> str:
        return f"{self.root}/folded/epoch={epoch}"

    def _is_folded(self, spark: SparkSession, epoch: int) -> bool:
        return path_exists(spark, f"{self._folded(epoch)}/_SUCCESS")
