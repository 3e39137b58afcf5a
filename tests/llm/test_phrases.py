"""Phrase counts and scores against brute force, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tendero.llm import phrases
from tendero.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, n string, words int"


def _expected(rows, longest, least, inside, top):
    counts, sizes = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in kept.items():
            if any(len(q) > len(p) and 100 * b >= inside * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in kept.items()):
                continue
            score, k = min((10 ** 6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, part", [(3, 10 ** 6), (3, 60), (4, 100), (2, 100)])
def test_all_columns(spark, monkeypatch, longest, part):
    monkeypatch.setattr(phrases, "GROUP_BYTES", 2000)
    rng = random.Random(longest)
    vocabulary = ["of", "the", "The", "a", "New", "York", "city", "é", "É", "x\x1cy", "ein", "12"]
    rows = []
    for i in range(300):
        words = rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randrange(40))
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for w in words)
        rows.append((i, text, rng.choice(["en", "de", None, ""]), "x", 1))
    rows += [(1, "New York city hall " * 30, "en", "y", 2)] * 2 + [(None, None, "en", None, None), (9, "", None, "z", 3), (10, "one", "xx", "z", 3)]
    found = collocations(spark.createDataFrame(rows, SCHEMA), longest, least=5, top=20, part=part)
    assert sorted(map(tuple, found.collect())) == _expected(rows, longest, 5, 50, 20)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
