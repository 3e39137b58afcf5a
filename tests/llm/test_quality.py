"""Quality judgements on held-out documents, made up for the tests."""

import random

import numpy as np

from tendero.llm.quality import CLASSES, ORDER, judged, kneser_ney

SYLLABLES = "ba de ki lo mu na re si to va".split()


def _prose(rng, n=60):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)).capitalize() + "."


def test_probabilities_sum_to_one():
    counts = np.random.default_rng(0).poisson(0.01, CLASSES ** ORDER)
    sums = np.exp(kneser_ney(counts)).reshape(-1, CLASSES).sum(1)
    assert np.allclose(sums, 1, atol=1e-4)


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(5)
    rows = [(i, _prose(rng), "aa" if i % 3 else None, "x") for i in range(400)]
    junk = [(1000 + i, _prose(rng).upper().replace(" ", "!! ") + " $$$ ###" * 20, "aa", "x") for i in range(20)]
    odd = [(2000, None, "aa", "x"), (2001, "", None, "x"), (None, _prose(rng), "zz", "x"), (3, _prose(rng), "aa", "x"), (2002, _prose(rng, 50_000), "aa", "x")]
    docs = spark.createDataFrame(rows + junk + odd, "doc_id long, text string, lang string, most string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 400, 2)] + [(None,), (0,)], "doc_id long")
    out = judged(docs, trusted)
    assert out.columns == [*docs.columns, "quality"]
    found = out.collect()
    assert len(found) == docs.count()
    assert not any(r.quality.good for r in found if r.doc_id and 1000 <= r.doc_id < 2000)
    held_out = [r.quality.good for r in found if r.doc_id is None or r.doc_id >= 2000 or r.doc_id % 2]
    assert sum(held_out) >= 0.98 * (len(held_out) - 10)
    assert all(r.quality.good for r in found if r.doc_id is None or r.doc_id >= 2000)


def test_limits_come_from_all_trusted_documents(spark):
    rng = random.Random(6)
    # The rare languages have more digits than the common one, each document its own share of them.
    digits = lambda: " ".join(w if rng.random() > share else str(rng.randint(10, 99)) for w in _prose(rng).split())
    rows = [(i, _prose(rng), "aa") for i in range(2000)]
    for i in range(2000, 2410):
        share = rng.uniform(0.1, 0.5)
        rows.append((i, digits(), "bb" if i < 2400 else "cc"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("lang = 'aa' or lang = 'bb' and doc_id % 2 = 0 or doc_id = 2400").select("doc_id")
    found = judged(docs, trusted, sample=40).collect()
    for lang in ("aa", "bb"):
        good = [r.quality.good for r in found if r.lang == lang]
        assert sum(good) >= 0.98 * len(good)
    assert sum(r.quality.good for r in found if r.lang == "cc") >= 9  # one trusted document


def test_without_trusted_documents_or_any(spark):
    docs = spark.createDataFrame([(1, "$$$", "aa")], "doc_id long, text string, lang string")
    nobody = spark.createDataFrame([], "doc_id long")
    assert judged(docs, nobody).first().quality.good
    assert judged(docs.limit(0), nobody).count() == 0
