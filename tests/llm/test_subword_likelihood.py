"""Document likelihoods; the texts are made up for the tests."""

import math
import os
import zlib
from collections import Counter
from itertools import combinations

import pytest

from tendero.llm.subword_likelihood import Lattice, score_documents


def _all_cuts(pieces, text):
    """The summed probability of every way to cut ``text``."""
    total = 0.0
    for n in range(len(text)):
        for cut in combinations(range(1, len(text)), n):
            parts = [text[a:b] for a, b in zip((0, *cut), (*cut, len(text)))]
            total += math.prod(math.exp(pieces[p]) if p in pieces else 0 for p in parts)
    return total


def test_lattice_sums_over_all_cuts():
    pieces = {p: math.log(0.01 * (i + 1)) for i, p in enumerate(["▁", "a", "b", "ab", "▁a", "ba", "bab", "▁ab", "abab"])}
    pieces |= {f"<0x{b:02X}>": math.log(1e-4) for b in range(256)}
    lattice = Lattice(pieces)
    for word in ("a", "ab", "abab", "babbab"):
        assert math.exp(lattice.score(word)) == pytest.approx(_all_cuts(pieces, "▁" + word))
    assert lattice.score("ü") == pytest.approx(pieces["▁"] + 2 * math.log(1e-4))
    assert math.isfinite(lattice.score("ab" * 20_000))


def test_scores_of_all_rows(spark):
    texts = ["The cat sat on the mat.", "the dog sat", None, "", "a cat and a dog " * 3000, "ünïcode 東京 🙂", "zyx" * 400]
    rows = [(i, texts[i % len(texts)], "x") for i in range(60)] + [(None, "nameless", "x"), (4, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = score_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert len(found) == len(rows)
    held = {i for i in range(60) if zlib.crc32(str(i).encode()) % 7 == 2}
    tokens = [(i, [*(t or "").encode().lower().split(), None]) for i, t, _ in rows]
    learnt = Counter(w for i, own in tokens if i not in held for w in own)
    n, v = sum(learnt.values()), len(learnt)
    wanted = sorted((str(i), len(own), sum(learnt[w] > 0 for w in own),
                     round(sum(math.log10((learnt[w] + 1) / (n + v + 1)) for w in own), 4)) for i, own in tokens)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == wanted
    assert all(r.train_tokens == n and r.held_out == (r.doc_id in held) and -math.inf < r.score < 0 for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
