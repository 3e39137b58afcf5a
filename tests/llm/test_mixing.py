"""Mixing sources to target weights, on small tables made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tendero.llm.mixing import mix, take, targets, word_count

SCHEMA = "doc_id long, text string, source string, mix string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), "abc"[i % 3] if i % 10 else None, "kept") for i in range(600)]
    return spark.createDataFrame([*rows, (600, None, "a", "kept"), (601, "", "b", None), (None, "no id", "c", None), (5, "again", "c", "")], SCHEMA)


def test_targets_share_by_weight_up_to_the_limit(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    found = {r.source: r.target for r in targets(sources, (3, 1, 2)).collect()}
    # a would get 157.5 and stops at 20; b and the source without name share the other 295 as 1 to 2.
    assert found == {"a": 20.0, "b": pytest.approx(295 / 3), None: pytest.approx(590 / 3)}


def test_taken_sizes_come_near_targets_and_no_document_is_taken_too_often(docs):
    rows = mix(docs, word_count(), (3, 1, 2), into="taken").select("doc_id", "source", "taken.*").collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 60
        assert all(0 <= r.copies <= 2 for r in own)


def test_reruns_agree_in_other_partitions(docs):
    once = mix(docs, word_count(), (3, 1, 2), into="taken").select("doc_id", "text", "taken.copies").collect()
    again = mix(docs.repartition(5), word_count(), (3, 1, 2), into="taken").select("doc_id", "text", "taken.copies").collect()
    assert sorted(once, key=str) == sorted(again, key=str)


def test_taking_repeats_rows_and_keeps_all_columns(docs):
    mixed = mix(docs, word_count(), {"a": 1.0}, share=0.2, into="taken").cache()
    out = take(mixed, "taken")
    assert out.columns == docs.columns
    assert out.count() == mixed.agg(F.sum("taken.copies")).first()[0]
    assert {r.source for r in out.select("source").distinct().collect()} == {"a"}


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA), word_count(), (3, 1), into="taken").count() == 0
