"""Intermediate tables and files in the folder that the whole cluster shares."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tendero.session import shared_dir


def new_folder(spark: SparkSession, job: str) -> str:
    """The URI of a folder that does not exist yet, under ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return posixpath.join(base.rstrip("/"), "tendero", job, uuid.uuid4().hex)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder and read back.

    This cuts the lineage: what follows reads the files, which survive the
    loss of executors, and the rows are computed once.
    """
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000):
    """Meanwhile Python tasks get at most ``rows`` rows at a time.

    An executor holds several copies of a batch for each of its tasks, and
    Spark's usual 10,000 rows of text are tens of megabytes.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    if not 0 < int(usual) < rows:
        spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def filesystem(uri: str):
    """The ``pyarrow`` file system that holds ``uri``, and the path within it."""
    from pyarrow import fs
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)
