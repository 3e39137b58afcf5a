"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months_month_end(d: Column, months: int) -> Column:
    """Add months; a month-end date lands on the month end of the target.

    ``2023-02-28`` plus 12 months gives ``2024-02-29``.  Spark's
    ``add_months`` alone would give ``2024-02-28``.
    """
    shifted = F.add_months(d, months)
    return F.when(d == F.last_day(d), F.last_day(shifted)).otherwise(shifted)
