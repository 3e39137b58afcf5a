"""Byte-level BPE in SQL: each task encodes and decodes its texts with recursive DuckDB queries.

A text is cut into words by a pattern, and each different word of a task is
encoded once.  A word starts as one token for each byte.  Every round joins
its neighbouring tokens with the merge table and contracts the leftmost pair
of least rank, for all words at once, until no pair is left to merge.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: Words are letters, digits, or other signs with the space before them; white space; English endings.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Different words whose ids a task remembers.
REMEMBERED = 500_000
#: Bytes of text, and of words, that one query takes.
GROUP_BYTES = 2 << 20
QUERY_BYTES = 1 << 19
#: Longer words are encoded by themselves, in a query that keeps no past rounds.
LONG = 256

# A pair's two ids make one number.  ``best`` holds the pair to contract next:
# its merged id and the places of its two tokens, packed so that the least
# number is the leftmost pair of least rank.  It is null once a word is done.
ROUNDS = """
with recursive state(word, place, id, best) {key} as (
    select word, place, id, -1::hugeint from tokens
    union {all}
    (with contracted as (
        select word, place,
               case when best >= 0 and place = (best & 4294967295)::bigint then null
                    when best >= 0 and place = ((best >> 32) & 4294967295)::bigint then (best >> 64)::bigint
                    else id end as id
        from state where best is not null and id is not null),
    pairs as (
        select word, place, lead(place) over line as next_place, (id << 32) | lead(id) over line as pair
        from contracted where id is not null
        window line as (partition by word order by place)),
    least as (
        select word, min((merges.id::hugeint << 64) | (place::hugeint << 32) | next_place) as best
        from pairs join merges using (pair) group by word)
    select word, place, id, best from contracted left join least using (word)))
select word, list(id order by place) as ids from state
where id is not null and best is null group by word order by word
"""

DECODED = """
select text, unhex(string_agg(hex, '' order by place)) as bytes
from tokens join vocabulary using (id) group by text order by text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def _database(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    """An in-memory database with the table ``vocabulary``; a task has one core, and spills nothing."""
    db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    tokens = pa.table({"id": pa.array(ranks.values(), pa.int64()), "hex": [t.hex() for t in ranks]})
    db.from_arrow(tokens).create("vocabulary")
    return db


class Encoder:
    """Encodes texts word by word, and remembers the words it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern, self.db = ranks, regex.compile(pattern), _database(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # A pair merges if the vocabulary has its two tokens in a row.
        self.db.execute("""
            create table merges as
            select (l.id << 32) | r.id as pair, w.id
            from (select id, hex, unnest(range(2, length(hex), 2)) as cut from vocabulary) w
            join vocabulary l on l.hex = w.hex[:cut] join vocabulary r on r.hex = w.hex[cut + 1:]""")
        self._forget()

    def _forget(self):
        self.known: dict[str, int] = {}
        self.ids, self.sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]

    def _merge(self, words: list[bytes]) -> pa.Table:
        """``(word, ids)``: the ids of each of ``words`` after all rounds."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        places = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        tokens = pa.table({"word": np.repeat(np.arange(len(words)), sizes), "place": places, "id": self.bytes[text]})
        self.db.register("tokens", tokens)
        long = len(words) == 1 and len(words[0]) > LONG
        return self.db.sql(ROUNDS.format(key="using key (word, place)" if long else "", all="" if long else "all")).to_arrow_table()

    def _learn(self, words: list[str]):
        """Encode new ``words``; one that is a token itself needs no rounds."""
        raw = [w.encode() for w in words]
        found: list[np.ndarray | None] = [None] * len(raw)
        groups, size = [[]], 0
        for i, word in enumerate(raw):
            if word in self.ranks:
                found[i] = np.array([self.ranks[word]], np.uint32)
            elif len(word) > LONG:
                groups.insert(0, [i])
            else:
                if size + len(word) > QUERY_BYTES:
                    groups.append([])
                    size = 0
                groups[-1].append(i)
                size += len(word)
        for group in filter(None, groups):
            ids = self._merge([raw[i] for i in group])["ids"].combine_chunks()
            flat, at = ids.flatten().to_numpy().astype(np.uint32), ids.offsets.to_numpy() - ids.offsets[0].as_py()
            for i, start, end in zip(group, at[:-1].tolist(), at[1:].tolist()):
                found[i] = flat[start:end]
        self.ids.append(np.concatenate(found))
        self.sizes.append(np.fromiter(map(len, found), np.int64, len(found)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self._forget()
        known, before = self.known, len(self.known)
        words = [[known.setdefault(w, len(known)) for w in self.pattern.findall(text)] for text in texts]
        if len(known) > before:
            self._learn(list(known)[before:])
            self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        ids, sizes = self.ids[0], self.sizes[0]
        starts, out = np.cumsum(sizes) - sizes, []
        for text in words:
            text = np.array(text, np.int64)
            n = sizes[text]
            ends = np.cumsum(n)
            out.append(ids[np.repeat(starts[text] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)].astype("<u4").tobytes())
        return out


class Decoder:
    """Turns ids back into bytes: each token's bytes, aggregated in order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.db = _database(ranks)

    def decode(self, texts: list[bytes]) -> list[bytes]:
        ids = np.frombuffer(b"".join(texts), "<u4")
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
        self.db.register("tokens", pa.table({"text": np.repeat(np.arange(len(texts)), sizes), "place": np.arange(len(ids)),
                                             "id": ids.astype(np.int64)}))
        found, out = self.db.sql(DECODED).to_arrow_table(), [b""] * len(texts)
        for text, content in zip(found["text"].to_pylist(), found["bytes"].to_pylist()):
            out[text] = content
        return out


def _groups(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` that hold up to ``size`` bytes in ``column``, or one row."""
    ends, start = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(), dtype=np.int64), 0
    while start < len(batch):
        end = max(int(np.searchsorted(ends, size + (ends[start - 1] if start else 0), "right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def _with_column(rows: DataFrame, source: str, into: str, make, size: int) -> DataFrame:
    """``rows`` with a binary column that ``make()`` computes from the values of ``source``, a group at a time."""
    kept = [f for f in rows.schema.fields if f.name != into]

    def apply(batches):
        convert = make()
        for batch in batches:
            for part in _groups(batch, source, size):
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), pa.array(convert(part[source]), pa.binary())],
                                                 names=[*(f.name for f in kept), into])
    schema = rows.select(*(f"`{f.name}`" for f in kept)).schema.add(into, "binary")
    return rows.mapInArrow(apply, schema)


def encoded(docs: DataFrame, ranks: str, pattern: str = PATTERN, text_col: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with each text's token ids, as little-endian unsigned 32-bit numbers, in the binary column ``into``.

    ``ranks`` names a rank file that every executor can read.  Special tokens
    in a text are ordinary text.  A null text counts as empty and has no ids.
    Other columns pass through, repeated rows each give a row, and a column
    of the name ``into`` is replaced.  The time for one word grows with the
    square of its length; that of a text only with its words.
    """
    def make():
        encoder = Encoder(read_ranks(ranks), pattern)
        return lambda texts: encoder.encode([t or "" for t in texts.to_pylist()])
    return _with_column(docs, text_col, into, make, GROUP_BYTES)


def decoded(docs: DataFrame, ranks: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids in ``ids_col`` stand for, in the binary column ``into``; null ids give none."""
    def make():
        decoder = Decoder(read_ranks(ranks))
        return lambda ids: decoder.decode([i or b"" for i in ids.to_pylist()])
    return _with_column(docs, ids_col, into, make, 2 * GROUP_BYTES)
