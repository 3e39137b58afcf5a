"""SimHash groups against brute force, on fingerprints and texts made up for the tests."""

import random
import re

import pytest
import xxhash

from tendero.llm import simhash
from tendero.llm.components import connected_components


def _print(text):
    """The fingerprint bit by bit, as defined."""
    words = re.findall("[^ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def _least(members, most):
    """The least id that each member, an id and a fingerprint, reaches by links of at most ``most`` bits."""
    least = dict.fromkeys(members)
    least = {m: m[0] for m in least}
    changed = True
    while changed:
        changed = False
        for a in members:
            for b in members:
                if (a[1] ^ b[1]).bit_count() <= most and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(5)
    prose = lambda n: [rng.choice(["Alpha", "beta", "Äther", "x\x1cy", "delta", "eins", "zwei"]) + str(rng.randrange(30)) for _ in range(n)]
    texts = ["", " ", None, "one", "one two", "ONE two\tthree"]
    for _ in range(12):
        words = prose(rng.choice([5, 400]))
        texts.append(" ".join(words))
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            texts.append(" \n".join(changed))
    expected = _least([(i, _print(t)) for i, t in enumerate(texts)], 2)
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.fingerprint % 2 ** 64): r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(texts) - 5


@pytest.mark.parametrize("most", [1, 2, 3])
@pytest.mark.parametrize("crowded", [3, 200])
def test_links_equal_brute_force(spark, monkeypatch, most, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(most)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints)[:8]:
        prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(6)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = {tuple(r) for r in simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"), most).collect()}
    mask = (1 << 64) - 1
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= most}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (90, 80), (7, 7), (None, 3)], "x long, y long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


def test_odd_rows_have_a_group(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away"
    rows = [(3, text), (9, text.upper()), (None, text), (3, text), (5, None), (4, ""), (6, " \t\n"), (7, "word " * 200_000)]
    out = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted((str(r.doc_id), r.component_id) for r in out.collect())
    assert found == sorted([("3", 3), ("3", 3), ("9", 3), ("None", 3), ("5", 4), ("4", 4), ("6", 4), ("7", 7)])


def test_one_document_of_each_group_stays(spark):
    text, other, third = ("the quick brown fox jumps over the lazy dog and runs away", "something else entirely is written here",
                          "a text that has no id and appears two times")
    rows = [(3, text, "x"), (9, text, "y"), (3, text, "x"), (None, text, "z"), (9, other, None), (None, third, "u"), (None, third, "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    out = simhash.without_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in out.collect()) == [("3", text), ("9", other), ("None", third)]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
