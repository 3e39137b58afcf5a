"""Mixing documents of several sources to target shares of words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Copies are counted in steps of 2 ** -SCALE, so that prefix sums are exact integers.
SCALE = 20
#: A source's documents of about one size are dealt to so many groups.
DEALT = 64


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    if isinstance(weights, Mapping):
        found = F.lit(None).cast("double")
        for name, weight in weights.items():
            found = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(found)
        return F.coalesce(found, F.lit(0.0))
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (order % len(weights) + 1).cast("int"))


def targets(sources: DataFrame, weights: Sequence[float] | Mapping[str | None, float],
            share: float = 1.5, most: int = 2) -> DataFrame:
    """``(source, source_size, target)`` for ``sources``, one row ``(source, source_size)`` each.

    The sources share ``share`` times the total size by weight.  A target
    stops at ``most`` times its source's size, and what it leaves is shared
    by weight among the others until none is above.  With the sources in
    order of size for weight, that is one pass: a source is full exactly if
    its part of what those before it leave would reach its limit.
    """
    order = Window.orderBy("_ratio", F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(most))
    ranked = (sources.withColumn("_weight", _weight(weights))
                     .withColumn("_limit", F.when(F.col("_weight") > 0, limit).otherwise(F.lit(0.0)))
                     .withColumn("_ratio", F.when(F.col("_weight") > 0, F.col("_limit") / F.col("_weight"))
                                            .otherwise(F.lit(0.0))))
    full = (ranked.withColumn("_total", F.sum("source_size").over(everyone) * F.lit(float(share)))
                  .withColumn("_left", F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                  .withColumn("_weights", F.sum("_weight").over(rest))
                  .withColumn("_full", F.col("_ratio") * F.col("_weights") <= F.col("_left")))
    open_ = ~F.col("_full")
    level = ((F.col("_total") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everyone), F.lit(0.0)))
             / F.sum(F.when(open_, F.col("_weight"))).over(everyone))
    return full.select("source", "source_size",
                       F.when(F.col("_full"), F.col("_limit")).otherwise(level * F.col("_weight")).alias("target"))


def mix(docs: DataFrame, size: Column, weights: Sequence[float] | Mapping[str | None, float],
        share: float = 1.5, most: int = 2, seed: int = 17,
        id_col: str = "doc_id", source_col: str = "source", into: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``into``: ``size, source_size, target, copies``.

    ``weights`` is a map from source to weight (others get none), or a cycle
    dealt to the sources in code point order, null last.  ``copies`` says how
    often the mix takes the document, so that each source's taken size comes
    near its target: systematic sampling sums the expected copies of the
    source's documents in order, adds one random offset, and takes a document
    once for each integer that the sum crosses there.  Documents go in order
    of size, so large and small ones are taken alike, and no document is
    taken more than ``most`` times.

    The order is fixed by size, a hash of the id and ``seed``, so reruns
    agree.  No task sees a whole source: counts per group of one source and
    similar size give each group its place in the sum.  A null source is a
    source of its own; repeated rows count and are taken each for itself; an
    empty table gives no rows.  Names that begin with ``_mix`` are reserved.
    """
    by = ["_mix_null", "_mix_source", "_mix_class", "_mix_deal"]
    magnitude = F.greatest(F.floor(F.log2(F.greatest(F.col("_mix_size"), F.lit(1)))) - 5, F.lit(0)).cast("int")
    keyed = (docs.withColumn("_mix_size", size.cast("long"))
                 .withColumn("_mix_null", F.col(source_col).isNull())
                 .withColumn("_mix_source", F.coalesce(F.col(source_col), F.lit("")))
                 .withColumn("_mix_hash", F.xxhash64(F.lit(seed), F.col(id_col)))
                 .withColumn("_mix_class", F.floor(F.col("_mix_size") / F.pow(F.lit(2.0), magnitude))
                             * F.pow(F.lit(2.0), magnitude).cast("long"))
                 .withColumn("_mix_deal", F.pmod(F.col("_mix_hash"), F.lit(DEALT)).cast("int")))
    groups = keyed.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.sum("_mix_size").alias("_size"))
    sources = (groups.groupBy("_mix_null", "_mix_source").agg(F.sum("_size").alias("source_size"))
                     .select(F.when(~F.col("_mix_null"), F.col("_mix_source")).alias("source"), "source_size"))
    goals = targets(sources, weights, share, most).select(
        F.col("source").isNull().alias("_mix_null"), F.coalesce("source", F.lit("")).alias("_mix_source"),
        "source_size", "target")
    ahead = (Window.partitionBy("_mix_null", "_mix_source").orderBy("_mix_class", "_mix_deal")
                   .rowsBetween(Window.unboundedPreceding, -1))
    one = 1 << SCALE
    rate = F.when(F.col("source_size") > 0, F.least(F.round(F.col("target") / F.col("source_size") * one), F.lit(most * one)))
    placed = (groups.withColumn("_ahead", F.coalesce(F.sum("_n").over(ahead), F.lit(0)))
                    .join(goals, ["_mix_null", "_mix_source"])
                    .select(*by, "_ahead", "source_size", "target", F.coalesce(rate, F.lit(0)).cast("long").alias("_rate"),
                            F.pmod(F.xxhash64(F.lit(seed), "_mix_null", "_mix_source"), F.lit(one)).alias("_offset")))
    within = Window.partitionBy(*by).orderBy("_mix_size", "_mix_hash", id_col)
    crossed = lambda place: F.shiftright(place * F.col("_rate") + F.col("_offset"), SCALE)
    place = F.col("_ahead") + F.col("_mix_row")
    return (keyed.withColumn("_mix_row", F.row_number().over(within)).join(placed, by)
                 .select(*docs.columns, F.struct(
                     F.col("_mix_size").alias("size"), "source_size", "target",
                     (crossed(place) - crossed(place - 1)).alias("copies")).alias(into)))


def take(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """The rows of ``mix`` repeated as often as it takes them, without its column."""
    rows = mixed.where(F.col(f"{into}.copies") > 0)
    return rows.withColumn(into, F.explode(F.sequence(F.lit(1), F.col(f"{into}.copies").cast("int")))).drop(into)
