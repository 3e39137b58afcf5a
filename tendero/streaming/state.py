"""Batch-keyed state for ``foreachBatch`` jobs.

Each micro-batch writes its rows under ``{name}/batch_id=N`` with overwrite,
so a batch that Spark replays after a failure replaces its own output and
nothing is counted twice.  Reads of the state before batch N prune the
``batch_id`` partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.sinks.files import exists


class BatchState:
    """A folder of per-batch Parquet outputs with a fixed schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Rows written by one batch."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, before: int | None = None, after: int | None = None) -> DataFrame:
        """Rows of all batches, or of those before ``before`` and after ``after``."""
        if not exists(self.path):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(self.path)
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        if after is not None:
            df = df.filter(F.col("batch_id") > after)
        return df.drop("batch_id")

    def batch_ids(self) -> list[int]:
        """Batch ids present in the folder, in order."""
        from pyarrow import fs as pafs
        from tendero.sinks.files import _fs
        if not exists(self.path):
            return []
        filesystem, base = _fs(self.path)
        infos = filesystem.get_file_info(pafs.FileSelector(base))
        return sorted(int(i.base_name.split("=", 1)[1]) for i in infos
                      if i.type == pafs.FileType.Directory and i.base_name.startswith("batch_id="))

    def finished(self) -> int:
        """The newest batch that is written whole, or -1."""
        return next((b for b in reversed(self.batch_ids()) if exists(f"{self.path}/batch_id={b}/_SUCCESS")), -1)

    def latest(self, before: int) -> DataFrame:
        """Rows of the newest batch before ``before`` (a snapshot), or no rows."""
        ids = [b for b in self.batch_ids() if b < before]
        return self.read_batch(ids[-1]) if ids else self.spark.createDataFrame([], self.schema)
