"""Tasks of bounded size for steps that sort or group many rows by key.

After a shuffle, Spark sizes tasks by compressed bytes.  Sales lines compress
so well that one task of the usual size needs gigabytes to sort and group
them, or spills.  Here rows are counted instead, so a task's memory stays
the same however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task sorts and groups at once.
TASK_ROWS = 250_000


def tasks_for(table: DataFrame) -> int | None:
    """How many tasks the rows of ``table`` need; None if Spark's own choice, a task for each core at least, keeps them small enough.

    The rows are counted, which is cheap for a stored table.
    """
    spark, needed = table.sparkSession, -(-table.count() // TASK_ROWS)
    if needed <= spark.sparkContext.defaultParallelism:
        return None
    # No fewer than other shuffles have, so that joins needn't shuffle these rows again.
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt(df: DataFrame, keys: list[str], tasks: int | None) -> DataFrame:
    """``df`` with the rows of each key in one of ``tasks`` tasks; as it is for None."""
    return df.repartition(tasks, *[F.col(k) for k in keys]) if tasks else df
