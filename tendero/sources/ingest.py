"""Ingest of the raw point-of-sale tables.

Each table is read with its declared types and empty text becomes NULL.
Rows with a NULL in an identifying key column, and exact copies of an
earlier row, are quarantined with their reason; the first copy is kept.
Kept rows are written as typed Parquet tables and quarantined rows to one
quarantine table (table name, reason, copies, the row as JSON).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.tasks import dealt, tasks_for
from tendero.sources.schemas import KEY_COLUMNS, SALES_TABLES
from tendero.sources.tables import typed


def split_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows) of one typed, normalized table.

    Exact copies are found by grouping on all columns, one shuffle per
    table; each distinct row is kept once when its key is complete.  Hardly
    any row has a copy, so the rows of a large table are dealt to tasks of
    bounded size before they are grouped.
    """
    cols = df.columns
    counted = dealt(df, cols, tasks_for(df)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    key_ok = F.lit(True)
    for k in KEY_COLUMNS[name]:
        key_ok = key_ok & F.col(k).isNotNull()
    kept = counted.filter(key_ok).select(*cols)
    row_json = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    bad = counted.filter(~key_ok).select(F.lit(name).alias("table_name"), F.lit("null_key").alias("reason"),
                                         F.col("_copies").cast("bigint").alias("copies"), row_json.alias("row"))
    dup = counted.filter(key_ok & (F.col("_copies") > 1)).select(
        F.lit(name).alias("table_name"), F.lit("duplicate_row").alias("reason"),
        (F.col("_copies") - 1).cast("bigint").alias("copies"), row_json.alias("row"))
    return kept, bad.unionByName(dup)


def ingest_tables(spark: SparkSession, raw_root: str, out_root: str,
                  tables: list[str] | None = None) -> DataFrame:
    """Ingest ``{raw_root}/{table}.parquet`` into ``{out_root}/{table}`` and
    ``{out_root}/_quarantine``; returns read, kept and quarantined counts per table,
    read back from what was written."""
    tables = tables or SALES_TABLES
    for i, name in enumerate(tables):
        df = typed(spark.read.parquet(f"{raw_root.rstrip('/')}/{name}.parquet"), name)
        kept, quarantined = split_table(df, name)
        kept.write.mode("overwrite").parquet(f"{out_root}/{name}")
        quarantined.write.mode("overwrite" if i == 0 else "append").parquet(f"{out_root}/_quarantine")
    q = (spark.read.parquet(f"{out_root}/_quarantine").groupBy("table_name")
         .agg(F.sum("copies").alias("rows_quarantined")))
    kept_counts = None
    for name in tables:
        c = spark.read.parquet(f"{out_root}/{name}").agg(F.count(F.lit(1)).alias("rows_kept")) \
                 .select(F.lit(name).alias("table_name"), "rows_kept")
        kept_counts = c if kept_counts is None else kept_counts.unionByName(c)
    out = kept_counts.join(q, "table_name", "left") \
                     .withColumn("rows_quarantined", F.coalesce("rows_quarantined", F.lit(0)).cast("bigint"))
    return out.select("table_name", (F.col("rows_kept") + F.col("rows_quarantined")).cast("bigint").alias("rows_read"),
                      F.col("rows_kept").cast("bigint").alias("rows_kept"), "rows_quarantined")
