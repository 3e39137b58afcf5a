"""Benchmark items in documents, made up for the tests."""

import random
import re

import pytest

from tendero.llm import decontamination
from tendero.llm.decontamination import contaminated, decontaminated

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"


def _found(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item string")
    table = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    clean = {r.doc_id for r in decontaminated(docs, table).collect()}
    out = {(r.doc_id, r.item_id): r.containment for r in contaminated(docs, table).collect()}
    assert clean == set(range(len(texts))) - {d for d, _ in out}
    return out


def test_items_are_found_by_their_share_of_shingles(spark):
    noise = " ".join(f"w{i}" for i in range(30_000))
    # A word changed at the end costs one of 11 shingles, one in the middle five.
    texts = [noise + " " + ITEM + " " + noise, ITEM.upper().replace(" ", ", "), ITEM.replace("fifteen", "x"), ITEM.replace("eight", "x"), "", None]
    found = _found(spark, texts, [ITEM, "too short to tell", None, "", ITEM])
    assert found == {(0, 0): 1.0, (0, 4): 1.0, (1, 0): 1.0, (1, 4): 1.0, (2, 0): 10 / 11, (2, 4): 10 / 11}


def test_without_items_or_documents(spark):
    assert _found(spark, [ITEM, None], []) == {}
    assert _found(spark, [], [ITEM]) == {}


def test_short_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "Goethe"), (3, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "He asked: who wrote Faust"), (2, "Faust, who wrote?"), (3, "goethe"), (4, None)], "doc_id long, text string")
    assert sorted(map(tuple, contaminated(docs, items).collect())) == [(1, 1, 1.0), (3, 2, 1.0)]


@pytest.mark.parametrize("bits", [2, 24])  # the small filter lets nearly every hash pass
def test_containment_equals_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(decontamination, "FILTER_BITS", bits)
    rng = random.Random(bits)
    prose = lambda n: [rng.choice("ab cd ef gh ij kl mn op qr st uv wx".split()) for _ in range(n)]
    items = [prose(rng.choice([1, 2, 4, 5, 9, 30, 70])) for _ in range(60)]
    texts = []
    for i in range(60):
        words = list(items[i])
        for _ in range(rng.choice([0, 0, 1, 3])):
            words[rng.randrange(len(words))] = "new"
        texts.append(", ".join(prose(rng.randrange(200)) + words[:rng.choice([len(words), len(words) - 2])] + prose(5)).upper())
    expected = {}
    for i, item in enumerate(items):
        size = min(5, len(item))
        shingles = {tuple(item[j:j + size]) for j in range(len(item) - size + 1)}
        for d, text in enumerate(texts):
            words = re.findall(r"\w+", text.lower())
            share = len(shingles & {tuple(words[j:j + size]) for j in range(len(words) - size + 1)}) / len(shingles)
            if share >= 0.8:
                expected[d, i] = share
    assert expected and _found(spark, texts, [" ".join(i) for i in items]) == expected
