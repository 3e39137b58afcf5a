"""Joins that stay balanced when one key carries a large share of the rows.

Sales data is skewed by nature: the walk-in buyer card sits on about a third
of all tickets and the plastic bag on about a tenth of all lines.  A plain
shuffle join sends every row of such a key to one task.  ``skew_join``
finds the hot keys and salts them: their rows spread over many tasks and
the other side's few matching rows are repeated into each, while all other
keys join as usual.  It is one pass and one shuffle join, and every row is
joined exactly as in the plain join.

Hot keys come from a frequent-items sketch over the key column alone.  Tasks
sketch their own rows and the sketches are merged, so no key is shuffled.
"""

from __future__ import annotations

import time
from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys holding more than this share of the rows are handled as hot keys.
HOT_SHARE = 0.01
# Tables up to this size in memory may be broadcast.
BROADCAST_MAX_BYTES = 128 << 20
# Keys that a sketch follows at once; its counts are off by less than 1/1000 of the rows.
SKETCH_KEYS = 10_000

# Findings per plan (``DataFrame.semanticHash``), so a job that joins the same
# input several times measures it once.  A finding is trusted for
# ``_SEEN_SECONDS`` only, since a table can grow while a session runs; a stale
# hot-key list only changes which path a row takes, never the result.
_SEEN: OrderedDict = OrderedDict()
_SEEN_MAX = 512
_SEEN_SECONDS = 600


def _remember(kind: str, df: DataFrame, extra, compute):
    key = (kind, df.semanticHash(), extra)
    now = time.monotonic()
    if key in _SEEN and now - _SEEN[key][0] < _SEEN_SECONDS:
        _SEEN.move_to_end(key)
        return _SEEN[key][1]
    value = compute()
    _SEEN[key] = (now, value)
    _SEEN.move_to_end(key)
    if len(_SEEN) > _SEEN_MAX:
        _SEEN.popitem(last=False)
    return value


def row_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take: a word for each column and one more, and the bytes of its texts."""
    texts = [F.octet_length(c) for c, kind in df.dtypes if kind in ("string", "binary")]
    each = sum((F.coalesce(t, F.lit(0)) for t in texts), F.lit(8 * (len(df.columns) + 1)).cast("bigint"))
    return df.agg(F.sum(each)).first()[0] or 0


def is_bounded(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether the rows of ``df`` take at most ``max_bytes`` (measured once per plan)."""
    return _remember("bytes", df, max_bytes, lambda: row_bytes(df) <= max_bytes)


def broadcast_if_bounded(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it takes at most ``max_bytes``, else ``df``.

    The measuring runs once over the (small) table; beyond the bound the join
    stays a shuffle join that adaptive execution may still convert.
    """
    return F.broadcast(df) if is_bounded(df, max_bytes) else df


def hot_keys(df: DataFrame, keys: list[str], share: float = HOT_SHARE) -> list[int]:
    """Hashes (``xxhash64``) of the ``keys`` values that hold more than about ``share`` of the rows of ``df``.

    There are at most ``1 / share`` of them.  NULL keys never join and don't count.
    """
    def compute():
        row = df.dropna(subset=keys).select(F.xxhash64(*keys).alias("key")).selectExpr(
            "count(*) as n", f"approx_top_k(key, {int(1 / share)}, {SKETCH_KEYS}) as top").first()
        return [t["item"] for t in row.top if t["count"] > max(1, row.n * share)] if row.n else []
    return _remember("hot", df, (tuple(keys), share), compute)


def salt_count(spark) -> int:
    """Tasks a hot key is spread over: the shuffle width, between 8 and 256."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, min(256, n))


def skew_join(big: DataFrame, other: DataFrame, keys: list[str], how: str = "inner",
              share: float = HOT_SHARE, salts: int | None = None,
              max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``big.join(other, keys, how)`` with the hot keys of ``big`` spread over many tasks.

    Rows of a hot key get a salt in ``0..salts-1`` from a hash of their other
    columns, so a retried task salts its rows the same way; ``other``'s rows
    of hot keys are repeated once per salt (at most ``salts`` copies of the
    rows of ``1 / share`` keys).  Rows with a NULL key match nothing and are
    spread likewise.  All other rows keep salt 0.  The join on keys and salt
    is then one shuffle join in which each row of ``big`` meets exactly the
    rows it would have met, so the result equals the plain join.  ``how`` is
    ``inner`` or ``left``.

    When ``other`` is small enough to broadcast (``max_bytes``), ``big`` is
    never shuffled for this join, so hot keys cost nothing and the plain
    broadcast join is used.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"skew_join supports inner and left joins, not {how}")
    if is_bounded(other, max_bytes):
        return big.join(F.broadcast(other), keys, how)
    n = salts or salt_count(big.sparkSession)
    hot = F.xxhash64(*keys).isin(hot_keys(big, keys, share))
    lost = F.lit(False)
    for key in keys:
        lost = lost | F.col(key).isNull()
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns if c not in keys]), F.lit(n)).cast("int")
    b = big.withColumn("_salt", F.when(hot | lost, salt).otherwise(F.lit(0)))
    o = other.withColumn("_salt", F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))))
    return b.join(o, keys + ["_salt"], how).drop("_salt")
