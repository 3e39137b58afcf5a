"""Finding short benchmark items inside long documents.

Every item keeps a sketch, the smallest hashes among its shingles, and the
sketches of all items are a table.  Documents send only those of their
shingle hashes that a small filter says may be in it.  Where a document meets
an item's sketch, both texts are compared shingle by shingle.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tendero.llm.storage import saved

WORD = re.compile(r"\w+")
#: Hashes are looked up by their first bits, so the filter has this size for any number of items.
FILTER_BITS = 24
#: Items of one document go to this many groups, so that no group has many.
GROUPS = 64


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingle_hashes(words: list[str], lengths: list[int]) -> np.ndarray:
    """A 64-bit hash of each run of words, for every one of ``lengths``."""
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    out = []
    for length in lengths:
        if length <= len(words):
            n = len(words) - length + 1
            mixed = each[:n] + np.uint64(length)
            for i in range(1, length):
                mixed *= np.uint64(0x9E3779B97F4A7C15)
                mixed += each[i:i + n]
            mixed ^= mixed >> np.uint64(31)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            out.append(mixed ^ (mixed >> np.uint64(29)))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _shingles(words: list[str], length: int) -> set[tuple]:
    return set(zip(*(words[i:] for i in range(length))))


def sketches(items: DataFrame, length: int, least: float) -> DataFrame:
    """``(item, text, words, hash)``: the sketch of each different item, a row for each hash.

    A text that contains the share ``least`` of an item's ``n`` shingles
    lacks at most ``(1 - least) * n`` of them, so one hash more than that is
    sure to meet the text: no item is missed.  Items are partitioned by size,
    each partition up to twice as large as the one before, and the largest
    size in it says how many hashes its sketches need.  ``words`` is the
    length of the item's shingles, less than ``length`` in a shorter item.
    """
    schema = items.select("item", "text").schema.add("words", "integer").add("hash", "long")

    def sketch(batches):
        for batch in batches:
            at, lengths, hashes = [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                words = _words(text)
                size = min(len(words), length)
                if n := len(_shingles(words, size)) if size else 0:
                    needed = int((1 - least) * (1 << (n - 1).bit_length()) + 1e-9) + 1
                    found = np.unique(shingle_hashes(words, [size]))[:needed]
                    at += [i] * len(found)
                    lengths += [size] * len(found)
                    hashes.append(found)
            part = batch.take(pa.array(at, pa.int64()))
            found = np.concatenate(hashes or [np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["item"], part["text"], pa.array(lengths, pa.int32()), pa.array(found)],
                                             names=["item", "text", "words", "hash"])
    return items.distinct().mapInArrow(sketch, schema)


def _meets(known: DataFrame):
    """A function of texts: those of their shingle hashes that may be among ``known`` sketches."""
    places = known.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("place")).distinct().toArrow()["place"].to_numpy()
    lengths = sorted(r.words for r in known.select("words").distinct().collect())  # no more than a shingle has words
    filled = np.zeros(1 << FILTER_BITS, bool)
    filled[places] = True
    shared = known.sparkSession.sparkContext.broadcast(np.packbits(filled))

    @F.arrow_udf("array<bigint>")
    def meets(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:  # one at a time, since a batch may hold many long ones
            hashes = shingle_hashes(_words(text.as_py()), lengths)
            place = hashes >> np.uint64(64 - FILTER_BITS)
            filled = shared.value[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1
            out.append(np.unique(hashes[filled > 0]).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))
    return meets


@F.arrow_udf(ArrayType(DoubleType()))
def _containment(texts: pa.Array, items: pa.Array) -> pa.Array:
    """For each text, the share of each item's shingles that it has; items come with the length of their shingles."""
    out = []
    for text, found in zip(texts, items):
        words, own, shares = _words(text.as_py()), {}, []
        for item in found.as_py():
            size = item["words"]
            if size not in own:
                own[size] = _shingles(words, size)
            shingles = _shingles(_words(item["text"]), size)
            shares.append(len(shingles & own[size]) / len(shingles))
        out.append(shares)
    return pa.array(out, pa.list_(pa.float64()))


def _leaks(rows: DataFrame, text: str, items: DataFrame, length: int, least: float) -> tuple[DataFrame, DataFrame, Column]:
    """``rows`` that may contain an item, each with a number; ``(number, item, containment)`` of what they do contain;
    and a condition that holds for all other rows."""
    known = saved(sketches(items, length, least), "item-sketches")
    meets = _meets(known)(F.col(text))
    met = saved(rows.withColumn("met", meets).where(F.size("met") > 0).withColumn("number", F.monotonically_increasing_id()), "item-meetings")
    pairs = (met.select("number", F.explode("met").alias("hash")).join(known, "hash")
             .select("number", F.struct("item", "text", "words").alias("found")).distinct())
    grouped = pairs.groupBy("number", F.pmod(F.xxhash64("found"), F.lit(GROUPS))).agg(F.collect_list("found").alias("found"))
    compared = met.select("number", F.col(text).alias("own")).join(grouped, "number").select(
        "number", F.explode(F.arrays_zip("found", _containment("own", "found").alias("share"))).alias("of"))
    leaks = compared.where(F.col("of.share") >= least).select("number", F.col("of.found.item").alias("item"), F.col("of.share").alias("containment"))
    return met, leaks, F.size(meets) == 0


def contaminated(docs: DataFrame, items: DataFrame, length: int = 5, least: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item that a document contains.

    Containment is the share of an item's distinct ``length``-word shingles
    that the text has; from ``least`` on the item counts as contained.  Case
    and punctuation don't matter.  An item with fewer words than a shingle is
    contained where all its words stand in a row.  Items without words are
    never found; a null or empty text contains nothing.  Repeated documents
    each give their rows, repeated items count once.

    Items stay a table, so there may be any number of them; tasks hold a
    filter of fixed size.
    """
    known = items.select(F.col("item_id").alias("item"), "text")
    met, leaks, _ = _leaks(docs.select("doc_id", "text"), "text", known, length, least)
    return leaks.join(met.select("number", "doc_id"), "number").select("doc_id", F.col("item").alias("item_id"), "containment")


def decontaminated(docs: DataFrame, items: DataFrame, length: int = 5, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain none of ``items`` (see ``contaminated``)."""
    known = items.select(F.col("item_id").alias("item"), "text")
    # ``docs`` may have columns of any name, so they stay together on the way.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    met, leaks, free = _leaks(rows, "row.text", known, length, least)
    spared = met.join(leaks.select("number").distinct(), "number", "left_anti")
    return rows.where(free).select("row.*").unionByName(spared.select("row.*"))
