"""Telling well-formed text from junk by how surprising its characters are.

A model of trusted text gives every document a perplexity: repeated words,
shouting and stray symbols are rare there, whatever the words.  The model is
an interpolated n-gram model with modified Kneser-Ney smoothing over classes
of characters.  There are few classes, so the model has a bound that no
corpus exceeds, and documents are scored where they lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.storage import saved

ORDER = 4
CLASSES = 48
#: Characters of ordinary text added to every document, so that short ones aren't judged by a few letters.
PADDING = 100
#: With so many trusted documents, a language's own spread counts as much as that of all languages.
FEW = 50


def _classes() -> np.ndarray:
    """The class of each character up to U+FFFF: 0 stands before a text, 1 is any symbol."""
    out = np.ones(1 << 16, np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        if "a" <= char <= "z":
            out[code] = 2 + code - ord("a")
        elif char.isupper():
            out[code] = 28
        elif char.isdigit():
            out[code] = 29
        elif char.isalpha():
            out[code] = 36 + code % 12
    for i, marks in enumerate([" \t ", "\r\n", ".", ",", "!", "?'\"-:;()"]):
        for char in marks:
            out[ord(char)] = 30 + i
    return out


def grams(text: str, classes: np.ndarray) -> np.ndarray:
    """The number of each run of ``ORDER`` character classes that ends at a character of ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    padded = np.zeros(len(codes) + ORDER - 1, np.int32)
    padded[ORDER - 1:] = classes[np.minimum(codes, 0xFFFF)]
    out = padded[:len(codes)].copy()
    for i in range(1, ORDER):
        out *= CLASSES
        out += padded[i:len(codes) + i]
    return out


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Natural logarithm of each n-gram's last class given those before it, from counts of all n-grams.

    Below the highest order a count says in how many contexts the n-gram was
    seen.  What the three discounts (of counts 1, 2 and more) take off a
    context's n-grams goes to the next lower order.
    """
    orders = [counts.astype(np.float32)]
    while len(orders[0]) > CLASSES:
        orders.insert(0, (orders[0].reshape(CLASSES, -1) > 0).sum(0).astype(np.float32))
    lower = np.full((1, CLASSES), 1 / CLASSES, np.float32)
    for seen in orders:
        n = [np.count_nonzero(seen == i) for i in (1, 2, 3, 4)]
        base = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        steps = [i - (i + 1) * base * n[i] / n[i - 1] if n[i - 1] else i * 0.5 for i in (1, 2, 3)]
        discounts = np.array([0, *(min(max(d, 0.1), i) for i, d in zip((1, 2, 3), steps))], np.float32)
        seen = seen.reshape(-1, CLASSES)
        taken = np.minimum(discounts[np.minimum(seen, 3).astype(np.int8)], seen)
        total = seen.sum(1, keepdims=True)
        to_lower = np.where(total > 0, taken.sum(1, keepdims=True) / np.maximum(total, 1), 1)
        # The lower order knows the context without its first class.
        wider = np.tile(lower, (len(seen) // len(lower), 1))
        lower = ((seen - taken) / np.maximum(total, 1) + to_lower * wider).astype(np.float32)
    return np.log(lower).ravel()


def _count(trusted: DataFrame) -> list[np.ndarray]:
    """N-gram counts of the two halves of ``trusted``."""
    def count(batches):
        classes, total = _classes(), np.zeros((2, CLASSES ** ORDER), np.int64)
        for batch in batches:
            for text, half in zip(batch["text"].to_pylist(), batch["half"].to_pylist()):
                found, n = np.unique(grams(text or "", classes), return_counts=True)
                total[half][found] += n
        for half in (0, 1):
            used = np.nonzero(total[half])[0]
            yield pa.RecordBatch.from_pydict({"half": pa.array([half] * len(used), pa.int32()), "gram": used, "n": total[half][used]})
    rows = (trusted.select("text", "half").mapInArrow(count, "half int, gram long, n long")
                   .groupBy("half", "gram").agg(F.sum("n").alias("n")).toArrow())  # CLASSES ** ORDER rows for a half at most
    out = np.zeros((2, CLASSES ** ORDER), np.float32)
    out[rows["half"].to_numpy(), rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return list(out)


def judged(docs: DataFrame, trusted: DataFrame, sample: int = 20_000, quantile: float = 0.999, slack: float = 0.5,
           into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: ``surprise, most, good``.

    ``trusted`` names documents known to be well written (``doc_id``); the
    model learns from at most ``sample`` of them, chosen by a hash.
    ``surprise`` is the logarithm of a document's perplexity per character.
    ``most`` is what its language allows: the ``quantile`` of the surprise of
    all its trusted documents, and ``slack`` times the way there from their
    median on top.  A document is ``good`` up to that.  The fewer trusted
    documents a language has, the more the way from its median is that of all
    languages together, since few documents don't show how far good ones spread.

    Two models learn from half of the documents each, and each judges the
    other half, so none is judged by a model that knows it.  A language
    without trusted documents, null too, gets the limit of all together;
    without any, all documents are good.  A null or empty text is as good as
    the average.  Rows without id are judged like others; repeated rows
    each stay.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")
    named = trusted.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(sample)
    known = saved(docs.join(F.broadcast(named), "doc_id", "left_semi").select("text", half.alias("half")), "trusted")
    counts = _count(known)
    models = [kneser_ney(c) for c in reversed(counts)]
    usual = -sum(float(c @ m) for c, m in zip(counts, models)) / max(sum(float(c.sum(dtype=np.float64)) for c in counts), 1)
    shared = docs.sparkSession.sparkContext.broadcast(models)  # CLASSES ** ORDER numbers each

    @F.arrow_udf("double")
    def surprise(texts: pa.Array, halves: pa.Array) -> pa.Array:
        classes, out = _classes(), []
        for text, own in zip(texts.to_pylist(), halves.to_pylist()):
            found = grams(text or "", classes)
            out.append((PADDING * usual - float(shared.value[own][found].sum(dtype=np.float64))) / (PADDING + len(found)))
        return pa.array(out, pa.float64())

    def spread(rows):
        at = lambda q: F.percentile_approx("surprise", F.lit(q), F.lit(10_000))
        return rows.agg(F.count("surprise").alias("n"), at(0.5).alias("middle"), ((1 + slack) * (at(quantile) - at(0.5))).alias("way"))
    # Scored before the join, so that no text is shuffled, however many documents are trusted.
    scored = saved(docs.where("doc_id is not null").select("doc_id", "lang", surprise("text", half).alias("surprise")), "surprise")
    seen = saved(scored.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi").select("lang", "surprise"), "trusted")
    together = spread(seen.groupBy()).first()
    overall = together.middle + together.way if together.n else None
    way = (F.col("n") * F.col("way") + FEW * F.lit(together.way).cast("double")) / (F.col("n") + FEW)
    by_language = saved(spread(seen.where("lang is not null").groupBy("lang")).select("lang", (F.col("middle") + way).alias("most")),
                        "quality-limits")
    names = {"lang": "_of_lang", "most": "_most"}
    rows = docs.withColumn("_surprise", surprise("text", half)).join(
        by_language.withColumnsRenamed(names), F.col("lang") == F.col("_of_lang"), "left")
    most = F.coalesce(F.col("_most"), F.lit(overall).cast("double"))
    return rows.select(*docs.columns, F.struct(
        F.col("_surprise").alias("surprise"), most.alias("most"),
        F.coalesce(F.col("_surprise") <= most, F.lit(True)).alias("good")).alias(into))
