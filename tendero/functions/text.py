"""Text helpers with the null rules of the source system.

The source system stores empty text as NULL and treats NULL as empty when
it concatenates.  Spark's ``concat`` returns NULL for any NULL part, so the
helpers below spell out the source behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or empty text, the value otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != F.lit(""), c)


def cat(*parts: Column | str) -> Column:
    """Concatenate, reading NULL parts as empty text (never NULL itself)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("", *cols)


def spaced(*parts: Column | str) -> Column:
    """Join parts with one space each, keeping the spaces around NULL parts.

    ``spaced(a, NULL, b)`` gives ``'a  b'``; ``concat_ws(' ', ...)`` would
    collapse the gap.
    """
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")) for p in parts]
    out = cols[0]
    for c in cols[1:]:
        out = F.concat(out, F.lit(" "), c)
    return out


def digit_run(c: Column | str, n: int) -> Column:
    """The n-th (1-based) run of digits in the text, NULL when there is none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.get(F.regexp_extract_all(c, F.lit(r"(\d+)"), 1), n - 1)


def clean_name(c: Column | str) -> Column:
    """Catalog name cleaning: trim outer double quotes, drop CR, LF and tab."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(F.btrim(c, F.lit('"')), "\r\n\t", "")
