"""Byte-level BPE against the tokenizer library; the texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
import tiktoken

from tendero.llm import byte_pairs
from tendero.llm.byte_pairs import PATTERN, Encoder, decoded, encoded, read_ranks


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def _library(path):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


TEXTS = ["The quick brown fox, it's here... 12.5% of naïve café-goers", None, "", " ", "\n\n \t x", "<|endoftext|>inside", "東京 🙂 ﬁ é",
         "aaaa" * 100, "abababab" * 50, "word " * 30_000, "\x00\x01  end", "we'll WE'LL don't", "Привет, мир", "a" * 3000]


def test_ids_and_texts(spark, vocabulary):
    rows = [(i, t, b"x", 1) for i, t in enumerate(TEXTS)] + [(None, "again", b"y", 2), (3, "again", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary, decoded int")
    found = decoded(encoded(docs, vocabulary), vocabulary).collect()
    library = _library(vocabulary)
    wanted = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found), key=str) == sorted(wanted, key=str)


def test_random_words(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "QUERY_BYTES", 5000)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 2000)
    rng = random.Random(7)
    signs = "aabcdeeeinorst" * 3 + "éñüß東-.,!'0123 \n"
    texts = ["".join(rng.choice(signs) for _ in range(rng.choice((3, 40, 600)))) for _ in range(600)]
    encoder, library = Encoder(read_ranks(vocabulary)), _library(vocabulary)
    for start in range(0, 600, 150):
        part = texts[start:start + 150]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(part)] == library.encode_ordinary_batch(part)


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decoded(encoded(docs, vocabulary), vocabulary).collect() == []
