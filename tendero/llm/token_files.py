"""Token ids of a corpus in compact binary files.

Frequent tokens get small numbers: an id is stored as its rank by frequency,
in as few whole bytes as it needs.  The byte lengths stand apart, two bits
each, so a reader finds all values of a block with table lookups and a
prefix sum, without a loop over them.

A corpus is a folder with the file ``ranks.u32`` (token ids, most frequent
first) and data files.  A data file is a sequence of frames, one for a run of
documents: the counts of documents, of those without id, of tokens and of
data bytes as four ``int64``; document ids as ``int64``; tokens per document
as ``uint32``; control bytes of four lengths each; data bytes.  All numbers
are little-endian.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.storage import filesystem, new_folder, saved, small_batches

#: For each control byte the byte lengths of its four values.
LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], np.uint8)
#: Words whose ids a task remembers from one group of texts to the next.
REMEMBERED = 600_000
#: Text that a task encodes at once.
GROUP_BYTES = 6 << 20


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``values``."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    quads[:len(values)] = extra
    quads = quads.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of ``pack``'s control and data bytes."""
    lengths = LENGTHS[control].ravel()[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    values = data[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.nonzero(lengths > k)[0]
        values[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


class WordEncoder:
    """A tokenizer that encodes each distinct word of a group of texts once.

    For byte-level tokenizers that lower-case, drop white space and never
    join words: a text's ids are then those of its words in a row.  A word
    of Latin letters goes straight to the vocabulary's merges, without the
    pipeline for other scripts; commas and full stops after it are tokens
    apart.  A text that names a special token is encoded whole, since these
    are found before words are.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "u4")
        self.code = self.dtype.char
        # Byte-level vocabularies write a byte as a visible character: itself, or one from U+0100 on.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        shown = {b: chr(b) for b in range(256)} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.letters = {code: "".join(shown[b] for b in chr(code).encode()) for code in range(128, 256)}
        self.bases: dict[bytes, bytes] = {}

    def _library(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, self.dtype).tobytes()

    def _word(self, word: bytes) -> bytes:
        base = word.rstrip(b".,")
        if (ids := self.bases.get(base)) is None:
            text = base.decode().lower()
            if not (text.isalpha() and max(text) <= "\xff"):
                return self._library(word)
            merged = self.tokenizer.model.tokenize(text if text.isascii() else text.translate(self.letters))
            self.bases[base] = ids = array(self.code, [t.id for t in merged]).tobytes()
        return ids + self._tail(word[len(base):]) if len(base) < len(word) else ids

    def _tail(self, marks: bytes) -> bytes:
        if marks not in self.bases:
            self.bases[marks] = self._library(marks)
        return self.bases[marks]

    def encode(self, texts: pa.StringArray, end_id: int) -> pa.BinaryArray:
        """The ids of each text and ``end_id``, as numbers of ``dtype``."""
        if len(self.bases) > REMEMBERED:
            self.bases.clear()
        texts = texts.fill_null("")
        special = np.zeros(len(texts), bool)
        for token in self.special:
            special |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        whole = {int(i): self._library(texts[int(i)].as_py().encode()) for i in np.nonzero(special)[0]}
        if whole:
            texts = pc.if_else(pa.array(special), "", texts)

        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = [self._word(w) for w in words.dictionary.cast(pa.binary()).to_pylist()]
        # 32 bits are enough for places in a group, since Arrow's texts have no longer offsets.
        size = np.fromiter(map(len, ids), np.int32, len(ids)) // self.dtype.itemsize
        known, first = np.frombuffer(b"".join(ids), self.dtype), np.cumsum(size, dtype=np.int32) - size
        at = words.indices.to_numpy()
        after = np.zeros(len(at) + 1, np.int32)  # ids up to each word
        np.cumsum(size[at], out=after[1:])
        found = known[np.repeat(first[at] - after[:-1], size[at]) + np.arange(after[-1], dtype=np.int32)]

        # Each text's ids and its end, one after the other.
        bounds = after[split.offsets.to_numpy() - split.offsets[0].as_py()]
        ends = bounds[1:] + np.arange(len(texts), dtype=np.int32)
        out = np.full(len(found) + len(texts), end_id, self.dtype)
        out[np.arange(len(found), dtype=np.int32) + np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))] = found
        offsets = np.concatenate([[0], ends + 1]).astype(np.int32) * self.dtype.itemsize
        encoded = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])
        if whole:
            end = np.array([end_id], self.dtype).tobytes()
            encoded = pa.array([whole[i] + end if i in whole else x for i, x in enumerate(encoded.to_pylist())], pa.binary())
        return encoded


def grouped(batches: Iterable[pa.RecordBatch], size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in groups of about ``size`` bytes: less than that after a group's first text."""
    held, filled = [], 0
    for batch in batches:
        ends = filled + np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
        start = 0
        for cut in np.flatnonzero(np.diff(ends // size, prepend=0)).tolist():
            held.append(batch.slice(start, cut - start))
            yield pa.concat_batches(held)
            held, start = [], cut
        held.append(batch.slice(start))
        filled = int(ends[-1]) % size if len(ends) else filled
    if held:
        yield pa.concat_batches(held)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every text and ``end_id``, as binary numbers of the vocabulary's width.

    Most of the work is in words that a task hasn't met before, so it takes
    four partitions where there are enough for all cores.
    """
    def encode(batches):
        # Python workers are reused, and may still hold what earlier stages needed.
        pa.default_memory_pool().release_unused()
        encoder = WordEncoder(tokenizer)
        for group in grouped(batches):
            if len(group):
                yield pa.RecordBatch.from_arrays([group["doc_id"], encoder.encode(group["text"], end_id)], names=["doc_id", "ids"])
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions() // 4)
    return rows.coalesce(tasks).mapInArrow(encode, "doc_id long, ids binary")


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int = 1) -> tuple[str, DataFrame]:
    """Encode ``docs`` and write the ids in ascending ``doc_id`` order.

    Returns the folder and its files ``(file, first_id, tokens)``, in which
    only files of tasks that ended well are listed.  A null text is empty
    and has the end id alone.  Rows without id come first, and repeated ids
    follow each other.
    """
    spark = docs.sparkSession
    folder, width = new_folder(spark, "tokens"), WordEncoder(tokenizer).dtype
    with small_batches(spark):
        ids = saved(tokenized(docs, tokenizer, end_id), "token-ids")

    def count(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            for text in batch["ids"].to_pylist():
                found = np.bincount(np.frombuffer(text, width))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})

    counts = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    with small_batches(spark):
        order = [r.id for r in counts.orderBy(F.desc("n"), "id").collect()]  # no more rows than the vocabulary has
    rank = np.zeros(max(order, default=0) + 1, np.uint32)
    rank[order] = np.arange(len(order))
    files, path = filesystem(folder)
    files.create_dir(path, recursive=True)
    with files.open_output_stream(f"{path}/ranks.u32") as out:
        out.write(np.array(order, "<u4").tobytes())

    def write(batches):
        files, path = filesystem(folder)
        name, out, first, tokens = f"{uuid.uuid4().hex}.tokens", None, None, 0
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                texts = part["ids"].to_pylist()
                values = np.frombuffer(b"".join(texts), width)
                control, data = pack(rank[values])
                if out is None:
                    out, first = files.open_output_stream(f"{path}/{name}"), part["doc_id"][0].as_py()
                out.write(np.array([len(texts), part["doc_id"].null_count, len(values), len(data)], "<i8").tobytes())
                out.write(part["doc_id"].fill_null(0).to_numpy().astype("<i8").tobytes())
                out.write(np.array([len(t) // width.itemsize for t in texts], "<u4").tobytes())
                out.write(control)
                out.write(data)
                tokens += len(values)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [posixpath.join(folder, name)], "first_id": pa.array([first], pa.int64()),
                                              "tokens": [tokens]})

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ids.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    with small_batches(spark):
        return folder, saved(ordered.mapInArrow(write, "file string, first_id long, tokens long"), "token-files")


def read_tokens(folder: str, files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the order written: the ids before it, and its own as ``uint32`` bytes."""
    before = Window.orderBy(F.asc_nulls_first("first_id")).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches):
        store, path = filesystem(folder)
        with store.open_input_stream(f"{path}/ranks.u32") as f:
            order = np.frombuffer(f.read(), "<u4")
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                store, path = filesystem(file)
                with store.open_input_stream(path) as f:
                    while head := f.read(32):
                        docs, unnamed, tokens, size = np.frombuffer(head, "<i8").tolist()
                        ids = np.frombuffer(f.read(8 * docs), "<i8")
                        lengths = np.frombuffer(f.read(4 * docs), "<u4").astype(np.int64)
                        control = np.frombuffer(f.read(-(-tokens // 4)), np.uint8)
                        values = order[unpack(control, np.frombuffer(f.read(size), np.uint8), tokens)]
                        ends = np.cumsum(lengths)
                        raw = values.astype("<u4").tobytes()
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(ids, mask=np.arange(docs) < unnamed), "start": start + ends - lengths,
                            "ids": pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary())})
                        start += tokens
    return placed.repartition("file").mapInArrow(read, "doc_id long, start long, ids binary")

