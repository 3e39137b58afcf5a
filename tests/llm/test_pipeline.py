"""The corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline
from tendero.llm.storage import saved

SYLLABLES = "ba de ki lo mu na re si to va".split()


def test_each_stage_decides_and_keeps_the_columns(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda n=80: " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))
    item, copied = prose(30), prose()
    texts = {i: prose() for i in range(200)} | {300: copied, 301: copied, 302: prose(40) + " " + item + " " + prose(40),
                                                303: "!!! $$$ ### " * 50, 304: None}
    folder = str(tmp_path)
    rows = [(i, t, "aa" if i % 2 else None, None if i % 5 == 0 else f"s{i % 5}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
        left.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert docs.columns == columns or len(left) == 5
    judged, distinct, clean, mixed, written = left
    assert set(texts) - set(judged) == {303}
    assert set(judged) - set(distinct) == {301}
    assert set(distinct) - set(clean) == {302}
    assert set(mixed) <= set(clean) and max(mixed.count(i) for i in set(mixed)) <= 2 and len(mixed) > len(clean)
    assert sorted(written) == sorted(mixed)
    assert corpus_pipeline.run(spark, folder).count() == len(written)
