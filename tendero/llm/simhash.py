"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.components import connected_components
from tendero.llm.storage import saved

BITS = 64
SEED = 42
#: Candidates sharing one key before they are told apart by a second key.
CROWDED = 200


def simhash(text: bytes | None, words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of ``text``; 0 if it has no words.

    A bit is set if more than half of the shingles' XXH64 values have it.
    ``bytes.lower`` and ``bytes.split`` know ASCII letters and ASCII white
    space only, whatever the language.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    n = max(len(tokens) - words + 1, 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, words: int = 3) -> Column:
    """The SimHash of a text column as a long (the same 64 bits, signed)."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(x, words) for x in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(found.view(np.int64))
    return of(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _variants(bits: range | list[int], parts: int) -> list[tuple[int, int]]:
    """``(i, mask)`` for each of ``bits``: the mask keeps the part that holds bit ``i``, without it."""
    bits, out = list(bits), []
    for p in range(parts):
        part = bits[len(bits) * p // parts:len(bits) * (p + 1) // parts]
        whole = sum(1 << i for i in part)
        out += [(i, (whole & ~(1 << i)) - (1 << 64 if (whole & ~(1 << i)) >> 63 else 0)) for i in part]
    return out


def _with_keys(rows: DataFrame, keys: Column, bit: str, rest: str) -> DataFrame:
    return (rows.select("*", F.explode(keys).alias("_v"))
                .select(*rows.columns, F.col("_v.i").alias(bit), F.col("print").bitwiseAND(F.col("_v.mask")).alias(rest)))


def _literal(variants: list[tuple[int, int]]) -> Column:
    return F.array(*(F.struct(F.lit(i).alias("i"), F.lit(m).cast("long").alias("mask")) for i, m in variants))


def _verified(rows: DataFrame, keys: list[str], max_bits: int) -> DataFrame:
    other = rows.select(*keys, F.col("print").alias("other"))
    return (rows.join(other, keys)
                .where((F.col("print") < F.col("other"))
                       & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits))
                .select("print", "other"))


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has the distinct fingerprints in column ``print``.  They are
    cut into ``max_bits // 2 + 1`` parts, so that two close ones differ by at
    most one bit in some part.  Every part is indexed once per bit with that
    bit blanked out; close fingerprints then share a key, and the pairs that
    share one are verified.  Only keys with several fingerprints go on.
    Where more than ``CROWDED`` share a key, the other bits are cut and
    indexed in the same way, so no crowded key is paired up as a whole.
    """
    parts = max_bits // 2 + 1
    first = _variants(range(BITS), parts)
    index = _with_keys(prints.select("print"), _literal(first), "bit", "rest")
    shared = saved(index.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("bit", "rest"))).where("n > 1"),
                   "simhash-index")
    found = _verified(shared.where(F.col("n") <= CROWDED), ["bit", "rest"], max_bits)
    if parts == 1:  # no more than two fingerprints differ in one bit alone
        return found.distinct()
    crowded = shared.where(F.col("n") > CROWDED)
    second = None
    for p in range(parts):
        own = range(BITS * p // parts, BITS * (p + 1) // parts)
        others = _literal(_variants([i for i in range(BITS) if i not in own], parts))
        second = F.when(F.col("bit").between(own[0], own[-1]), others) if second is None else second.when(
            F.col("bit").between(own[0], own[-1]), others)
    finer = _with_keys(crowded, second, "bit2", "rest2")
    return found.union(_verified(finer, ["bit", "rest", "bit2", "rest2"], max_bits)).distinct()


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(print, component_id)``: the smallest ``id`` that each fingerprint of ``prints`` (``id, print``) reaches by links."""
    distinct = saved(prints.groupBy("print").agg(F.min("id").alias("least")), "simhash")
    groups = connected_components(links(distinct, max_bits))
    linked = distinct.join(groups, F.col("print") == F.col("node"))
    least = linked.groupBy("root").agg(F.min("least").alias("component"))
    return saved(distinct.join(linked.join(least, "root").select("print", "component"), "print", "left")
                         .select("print", F.coalesce("component", "least").alias("component_id")), "simhash")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ by at most ``max_bits`` are linked;
    ``component_id`` is the smallest id that links can reach, the document's
    own included.  Equal texts meet once as one fingerprint, so groups of
    copies cost no more than one document.  A null text counts as empty:
    fingerprint 0, linked like any other.  A row with a null id is kept and
    takes its group's component, but never names one.  Repeated rows each
    give a row.
    """
    prints = saved(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, words).alias("print")), "simhash")
    return (prints.join(_groups(prints, max_bits), "print", "left")
                  .select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``doc_id``, rows without id last.

    Groups are of texts, so a repeated id loses no text that is no near
    duplicate, and copies without id go like others.  Of rows that agree in
    id and text one stays.
    """
    # A row is known by its id and text; the place of the id puts rows without one last.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    prints = saved(docs.select(row.alias("id"), fingerprint("text", words).alias("print")), "simhash")
    first = saved(_groups(prints, max_bits).select("component_id").distinct(), "simhash")
    # ``docs`` may have columns of any name, so they stay together on the way.
    whole = docs.select(row.alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = whole.join(first, F.col("id") == F.col("component_id"), "left_semi")
    if prints.groupBy("id").count().where("count > 1").take(1):  # else all rows differ, and none need to meet
        kept = kept.dropDuplicates(["id"])
    return kept.select("row.*")
