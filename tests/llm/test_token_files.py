"""Token files against the tokenizer itself; the texts are made up for the tests."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tendero.llm import token_files
from tendero.llm.token_files import grouped, pack, read_tokens, unpack, write_tokens


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 1000])
def test_values_of_all_lengths_round_trip(n):
    values = (np.random.default_rng(n).random(n) ** 8 * (2 ** 32 - 1)).astype(np.uint32)
    control, data = pack(values)
    assert unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n).tolist() == values.tolist()


def test_files_hold_what_the_tokenizer_says(spark, vocabulary):
    texts = ["The quick brown fox, it's here... 12.5% of naïve café-goers", None, "", "<|endoftext|>inside <|startoftext|>", "a b c\x1cd\x85e",
             "é ́x ﬁ İstanbul ΑΣ 東京 🙂", "x" * 5000, "end.,., don't we'll I'M\x0b\x0c\x00", "word " * 50_000, "the, the. The,"]
    rows = [(len(texts) - i, t, "x") for i, t in enumerate(texts)] + [(None, "first", "y"), (3, "again", "z")]
    files = write_tokens(spark.createDataFrame(rows, "doc_id long, text string, ids string"), vocabulary)
    found = sorted(read_tokens(*files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    library = Tokenizer.from_file(vocabulary)
    wanted = sorted((str(i), library.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, _ in rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == wanted
    at = 0
    for r in found:
        assert r.start == at
        at += len(r.ids) // 4


def test_empty_table(spark, vocabulary):
    assert read_tokens(*write_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary)).count() == 0


def test_tasks_get_few_rows_at_a_time(spark, vocabulary, monkeypatch):
    setting, limits, save = "spark.sql.execution.arrow.maxRecordsPerBatch", [], token_files.saved

    def watched(df, job):
        limits.append(int(spark.conf.get(setting)))
        return save(df, job)
    monkeypatch.setattr(token_files, "saved", watched)
    usual = spark.conf.get(setting)
    write_tokens(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), vocabulary)
    assert limits == [1000, 1000] and spark.conf.get(setting) == usual


def test_groups_join_short_texts_and_part_long_ones():
    texts = ["a" * n for n in (3, 0, 4, 2, 25, 1, 1, 9, 12, 1)] + [None]
    for rows in (1, 3, len(texts)):
        batches = [pa.record_batch({"text": pa.array(texts[i:i + rows], pa.string())}) for i in range(0, len(texts), rows)]
        groups = [g["text"].to_pylist() for g in grouped(batches, size=10) if len(g)]
        assert sum(groups, []) == texts and len(groups) == 4
        assert all(sum(len(t or "") for t in g[1:]) < 10 for g in groups)
