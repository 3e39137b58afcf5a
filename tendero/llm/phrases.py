"""Phrases whose words belong together, counted in subtrees of the corpus's suffix tree.

Every place in the corpus starts a suffix; cut to the longest phrase's
length, all suffixes form a tree whose nodes are phrases.  The tree is
divided by prefixes, so that each part fits a task's memory: a word that
starts too many suffixes is divided by the word after it, and so on.  Each
part is built on its own, and a phrase's count is the total of the leaves
below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.storage import saved

#: Text that a task takes apart at once, in bytes.
GROUP_BYTES = 8 << 20
#: Bytes between which no phrase runs; all become full stops.
BREAKS = b".,;:!?\n\x0b\x0c\r"
TO_STOP = bytes.maketrans(BREAKS, b"." * len(BREAKS))


def _languages(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """Each language of ``batch`` with the words of its texts in a row; a full stop stands for every break."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(size // GROUP_BYTES)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        part = batch.slice(start, end - start)
        for lang in part["lang"].unique().to_pylist():
            texts = part.filter(pc.equal(part["lang"], lang))["text"].fill_null(b"").to_pylist()
            line = b".".join([b"", *texts, b""]).lower().translate(TO_STOP).replace(b".", b" . ")
            yield lang, pc.ascii_split_whitespace(pa.array([line.strip()], pa.binary()).view(pa.string())).flatten()


def _hashes(words: list[bytes], lang: str) -> np.ndarray:
    """A word's 64-bit number within its language; 0 is for breaks."""
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((0 if w == b"." else xxhash.xxh64_intdigest(w, seed) or 1 for w in words), np.uint64, len(words)).view(np.int64)


def _word_counts(batches):
    for batch in batches:
        for lang, words in _languages(batch):
            counts = words.value_counts()
            found = counts.field("values").cast(pa.binary())
            out = pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts)), found.view(pa.string()), pa.array(_hashes(found.to_pylist(), lang)),
                 counts.field("counts")], names=["lang", "word", "code", "n"])
            yield out.filter(pc.not_equal(out["code"], 0))


def _suffixes(words: pa.Array, lang: str, depth: int) -> np.ndarray:
    """The suffixes of two words or more, cut to ``depth``: a row of word numbers for each depth, 0 after a piece's end."""
    coded = words.dictionary_encode()
    line = _hashes(coded.dictionary.cast(pa.binary()).to_pylist(), lang)[coded.indices.to_numpy()]
    line = np.concatenate([line, np.zeros(depth, np.int64)])
    out = np.stack([line[d:len(line) - depth + d] for d in range(depth)])
    for d in range(1, depth):
        out[d][out[d - 1] == 0] = 0
    return out[:, out[1] != 0]


def _counted(suffixes: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different suffixes in order, and how often each occurs."""
    order = np.lexsort(suffixes[::-1])
    suffixes = suffixes[:, order]
    first = np.flatnonzero(np.concatenate([[True], (suffixes[:, 1:] != suffixes[:, :-1]).any(0)])[:suffixes.shape[1]])
    n = np.ones(len(order), np.int64) if n is None else n[order]
    return suffixes[:, first], np.add.reduceat(n, first) if len(first) else n


def _mixed(codes: np.ndarray) -> np.ndarray:
    """One number for each column of ``codes``, to look prefixes up and to deal them out."""
    out = np.zeros(codes.shape[1], np.uint64)
    for row in codes.view(np.uint64):
        out = (out ^ row) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def _crowded(suffixes: np.ndarray, crowded: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each length of ``crowded`` prefixes, which suffixes start with one of them."""
    for d, prefixes in enumerate(crowded, 1):
        yield np.isin(_mixed(suffixes[:d]), prefixes)


def _crowded_prefixes(texts: DataFrame, words: DataFrame, longest: int, limit: int) -> tuple[list[np.ndarray], list[DataFrame]]:
    """Prefixes that start more than ``limit`` suffixes, for each length, and the counts of those longer than a word.

    No length has more of them than one for each ``limit`` words of the corpus.
    """
    few = words.where(F.col("n") > limit).select("code").toArrow()["code"].to_numpy()
    crowded, counts = [_mixed(few[None, :])], []
    for depth in range(2, longest):
        if not len(crowded[-1]):
            break

        def count(batches, depth=depth, known=tuple(crowded)):
            for batch in batches:
                for lang, line in _languages(batch):
                    found = _suffixes(line, lang, depth)
                    found = found[:, (found[-1] != 0) & np.isin(_mixed(found[:-1]), known[-1])]
                    prefixes, n = _counted(found)
                    yield pa.RecordBatch.from_arrays([pa.array(list(prefixes.T), pa.list_(pa.int64())), pa.array(n)], names=["words", "n"])

        found = saved(texts.mapInArrow(count, "words array<long>, n long").groupBy("words").agg(F.sum("n").alias("n"))
                           .where(F.col("n") > limit), "phrase-prefixes")
        few = found.select("words").toArrow()["words"].to_pylist()
        crowded.append(_mixed(np.array(few, np.int64).reshape(-1, depth).T.copy()))
        counts.append(found)
    return crowded, counts


def phrase_counts(texts: DataFrame, words: DataFrame, longest: int, least: int, limit: int) -> DataFrame:
    """``(words, n)``: every phrase of two to ``longest`` words that occurs ``least`` times, as word numbers.

    ``texts`` has the columns ``lang`` and ``text`` (binary), ``words`` the
    counts of single words.  No part of the tree has much over ``limit``
    suffixes.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    crowded, counted = _crowded_prefixes(texts, words, longest, limit)
    # A prefix that isn't crowded falls into one part; parts are half full on average.
    parts = 2 * total // limit + 1

    def deal(batches):
        for batch in batches:
            for lang, line in _languages(batch):
                suffixes, n = _counted(_suffixes(line, lang, longest))
                prefix = suffixes.copy()
                prefix[1:] = 0
                for d, longer in enumerate(_crowded(suffixes, crowded), 1):
                    prefix[d] = np.where(longer, suffixes[d], 0)
                part = (_mixed(prefix) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                suffixes, n, part = suffixes[:, order], n[order].astype(np.uint32), part[order]
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                ends = [*starts[1:].tolist(), len(part)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[starts]), pa.array([suffixes[:, a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary()),
                    pa.array([n[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary())], names=["part", "suffixes", "n"])

    def grow(rows: pa.Table) -> pa.Table:
        blocks = [np.frombuffer(b, np.int64).reshape(longest, -1) for b in rows["suffixes"].to_pylist()]
        suffixes, n = _counted(np.concatenate(blocks, axis=1), np.frombuffer(b"".join(rows["n"].to_pylist()), np.uint32).astype(np.int64))
        elsewhere, phrases, totals = list(_crowded(suffixes, crowded)), [], []
        for d in range(2, longest + 1):
            first = np.flatnonzero(np.concatenate([[True], (suffixes[:d, 1:] != suffixes[:d, :-1]).any(0)]))
            total = np.add.reduceat(n, first)
            kept = (total >= least) & (suffixes[d - 1, first] != 0)
            if d <= len(elsewhere):  # a crowded prefix has leaves in other parts too, and is counted already
                kept &= ~elsewhere[d - 1][first]
            phrases += suffixes[:d, first[kept]].T.tolist()
            totals += total[kept].tolist()
        return pa.table({"words": pa.array(phrases, pa.list_(pa.int64())), "n": pa.array(totals, pa.int64())})

    found = (texts.mapInArrow(deal, "part long, suffixes binary, n binary").groupBy("part")
                  .applyInArrow(grow, "words array<long>, n long"))
    for more in counted:
        found = found.unionByName(more.where(F.col("n") >= least))
    return found


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000,
                 part: int = 2_000_000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of two to ``longest`` words.

    A phrase occurs ``a >= least`` times.  Cut in two, its parts occur ``l``
    and ``r`` times; the score is ``a * a / (l * r)`` in millionths, rounded
    down, for the cut that scores lowest (of equal ones that after the fewest
    words).  Phrases within a longer one that occurs at least ``inside``
    percent as often go.  ``n`` counts the language's words.  Ties in score
    go to the more frequent phrase, then to the first in byte order.

    Words are whatever stands between spaces and tabs, with A-Z in lower
    case; phrases don't run across punctuation, line ends or texts.  A null
    text is empty, a null language ``und``; repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    words = saved(texts.mapInArrow(_word_counts, "lang string, word string, code long, n long")
                       .groupBy("lang", "word", "code").agg(F.sum("n").alias("n")), "phrase-words")
    phrases = saved(phrase_counts(texts, words, longest, least, part), "phrases")
    frequent = words.where(F.col("n") >= least)

    known = phrases.unionByName(frequent.select(F.array("code").alias("words"), "n"))
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("_left"), F.slice("words", F.col("k") + 1, F.size("words")).alias("_right"))
    both = (cuts.join(known.select(F.col("words").alias("_left"), F.col("n").alias("l")), "_left")
                .join(known.select(F.col("words").alias("_right"), F.col("n").alias("r")), "_right"))
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(31,0)"), l * r)
    scored = both.withColumn("score", score).groupBy("words").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda i: F.slice("words", i, m))))
    around = (phrases.where(size > 2).select(F.explode(inner).alias("words"), "n").groupBy("words").agg(F.max("n").alias("around")))
    apart = scored.join(around, "words", "left").where(F.coalesce(100 * F.col("around") < inside * F.col("cut.a"), F.lit(True)))

    spelt = (apart.select("words", "cut", F.posexplode("words").alias("i", "code")).join(frequent.select("code", "word", "lang"), "code")
                  .groupBy("words").agg(F.first("cut").alias("cut"), F.first("lang").alias("lang"),
                                        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda x: x.word), " ").alias("phrase")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    # The best of each share of a language first, so that no task ranks a whole language.
    order = [F.desc("cut.score"), F.desc("cut.a"), F.asc("phrase")]
    shares = spelt.withColumn("_share", F.pmod(F.xxhash64("words"), F.lit(64)))
    best = shares.withColumn("_place", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*order))).where(F.col("_place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")
