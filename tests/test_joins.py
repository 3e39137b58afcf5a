"""Skew-aware joins return exactly the rows of the plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tendero.functions.joins import broadcast_if_bounded, hot_keys, skew_join


@pytest.fixture(scope="module")
def skewed(spark):
    # One card on most rows, a few ordinary cards, NULL cards and an unknown card.
    big = ([("222222222222", i, f"t{i}") for i in range(400)]
           + [(f"c{i % 7}", 1000 + i, f"t{i}") for i in range(60)]
           + [(None, 2000 + i, "n") for i in range(5)]
           + [("unknown", 3000, "u"), ("unknown", 3000, "u")])
    other = ([("222222222222", "walk-in", 1), ("222222222222", "walk-in copy", 2)]
             + [(f"c{i}", f"name{i}", i) for i in range(5)] + [(None, "null card", 9)])
    return (spark.createDataFrame(big, "card string, n int, note string"),
            spark.createDataFrame(other, "card string, name string, k int"))


def _rows(df):
    return sorted(map(tuple, df.select("card", "n", "note", "name", "k").collect()), key=str)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_bytes", [0, 100_000])
def test_skew_join_equals_plain_join(skewed, how, max_bytes):
    # max_bytes=0 forces the salted path; 100,000 lets the small side be broadcast.
    big, other = skewed
    got = skew_join(big, other, ["card"], how, share=0.05, salts=8, max_bytes=max_bytes)
    assert _rows(got) == _rows(big.join(other, ["card"], how))


def test_hot_keys_finds_only_heavy_keys(skewed):
    big, _ = skewed
    hot = hot_keys(big, ["card"], share=0.05)
    assert {r.card for r in big.where(F.xxhash64("card").isin(hot)).collect()} == {"222222222222"}
    assert hot_keys(big.limit(0), ["card"]) == []


def test_hot_keys_among_many(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 40 == 0, -1).otherwise(F.col("id") % 90_000).alias("a"), F.lit("x").alias("b"))
    assert hot_keys(rows, ["a", "b"]) == [rows.where("a = -1").select(F.xxhash64("a", "b")).first()[0]]


def test_broadcast_if_bounded_keeps_every_row(skewed):
    _, other = skewed
    assert broadcast_if_bounded(other, max_bytes=50).count() == other.count()
    assert broadcast_if_bounded(other).count() == other.count()
