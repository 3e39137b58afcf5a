"""Typed reads of the point-of-sale tables.

``typed`` accepts any DataFrame (Parquet, a catalog table, JDBC) and returns
it with the declared column types, with empty text read as NULL as the
source system does.  Only declared columns are kept, so Catalyst prunes the
rest at the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.text import blank_to_null
from tendero.sources.schemas import SCHEMAS


def typed(df: DataFrame, name: str, *, normalize: bool = True) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``.

    A declared column that ``df`` lacks is an error.  With ``normalize``,
    empty text becomes NULL; dates and numbers are untouched, so their
    filters still reach the Parquet scan.
    """
    if missing := [c for c, _ in SCHEMAS[name] if c not in df.columns]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    cols = []
    for c, t in SCHEMAS[name]:
        col = F.col(c)
        if t == "string":
            col = col.cast("string")
            if normalize:
                col = blank_to_null(col)
        else:
            col = col.cast(t)
        cols.append(col.alias(c))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, *, normalize: bool = True) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    return typed(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name, normalize=normalize)


def load_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None,
                *, normalize: bool = True) -> dict[str, DataFrame]:
    """Read several tables of a folder; all declared tables by default."""
    names = list(names) if names is not None else list(SCHEMAS)
    return {n: read_table(spark, root, n, normalize=normalize) for n in names}
