"""The language of web pages, from several kinds of evidence.

A page's text, the language its markup declares, its host and the suffix of
its address each say something; Bayes' rule weighs them together.  What
declarations and addresses are worth is learnt from the pages themselves:
from what their texts say, summed over groups.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.main_text import blocks
from tendero.llm.storage import saved

BUCKETS = 1 << 16
#: So many trigrams count in full; those of longer texts are worth no more together.
ENOUGH = 60
#: Weight, in pages, of what is known of a host's suffix, and of all pages, beside a host's own pages.
SMOOTHING = 5.0
_LANG = re.compile(r"""\blang\s*=\s*["']?([a-z]+)""", re.I)


def trigrams(text: str) -> np.ndarray:
    """A bucket for each run of three bytes, ASCII white space and capitals aside."""
    raw = np.frombuffer(b" ".join([b"", *text.lower().encode().split(), b""]), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.empty(0, np.uint32)
    return ((raw[:-2] * 65599 + raw[1:-1]) * 65599 + raw[2:]) * 2654435761 >> 16 & np.uint32(BUCKETS - 1)


def train(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``texts`` (``text, lang``), and the log-probability of each trigram in each.

    All texts count; those without a language are left out.
    """
    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                found, n = np.unique(trigrams(text), return_counts=True)
                total.setdefault(lang, np.zeros(BUCKETS, np.int64))[found] += n
        for lang, own in total.items():
            used = np.nonzero(own)[0]
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": own[used]})

    known = texts.where("lang is not null and text is not null").select("text", "lang")
    rows = (known.mapInArrow(count, "lang string, bucket long, n long")
                 .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())  # BUCKETS rows for each language at most
    langs = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((len(langs), BUCKETS))
    counts[np.searchsorted(langs, rows["lang"].to_pylist()) if langs else [], rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return langs, np.log((counts + 0.5) / (counts + 0.5).sum(1, keepdims=True))


def identify(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """``(page_id, url, lang, confidence)`` for each of ``pages`` (``page_id, url, html``).

    ``texts`` has examples, ``text`` and ``lang``, and names the languages to
    tell apart.  A page's main text is compared with each language's
    trigrams.  A language that its markup declares, or that a folder of its
    address names, counts as much as pages usually keep to it.  Before its text is seen, a page is as
    likely to be in a language as other pages of its host are, with those of
    the same address suffix, and behind them all pages, filling in for hosts
    with few.  A page without any evidence gets the most common language;
    without examples ``lang`` is null.  Repeated rows each give a row.
    """
    langs, grams = train(texts)
    if not langs:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("confidence"))
    shared = pages.sparkSession.sparkContext.broadcast(grams.astype(np.float32))  # BUCKETS numbers for each language

    @F.arrow_udf("struct<text:array<double>,declared:string>")
    def page_says(html: pa.Array) -> pa.Array:
        out, declared = np.zeros((len(html), len(langs))), []
        for i, page in enumerate(html.to_pylist()):
            root: list[str] = []
            found = trigrams(" ".join(text for text, _ in blocks(page, root)))
            if len(found):
                out[i] = shared.value[:, found].mean(1, dtype=np.float64) * min(len(found), ENOUGH)
            declared.append(next((m[1].lower() for m in map(_LANG.search, root) if m), ""))
        return pa.StructArray.from_arrays([pa.array(list(out), pa.list_(pa.float64())), pa.array(declared, pa.string())], ["text", "declared"])

    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1))
    folder = F.lower(F.regexp_extract(url, r"^(?:[^/?#]*//)?[^/?#]*/([a-zA-Z]{2,3})(?:[-_/?#]|$)", 1))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    share = lambda logs: F.transform(logs, lambda x: 1 / total(F.transform(logs, lambda y: F.exp(F.least(y - x, F.lit(700.0))))))
    known = F.array(*map(F.lit, langs))
    seen = saved(pages.withColumn("_says", page_says("html")).select("page_id", "url", host.alias("host"), F.element_at(F.split(host, r"\."), -1).alias("suffix"),
                              *(F.when(F.array_contains(known, x), x).otherwise(F.lit("")).alias(name)
                                for name, x in (("declared", F.col("_says.declared")), ("addressed", folder))),
                              F.col("_says.text").alias("text")).withColumn("likely", share("text")), "page-languages")

    each = range(len(langs))
    summed = F.array(*(F.sum(F.col("likely")[i]) for i in each))
    added = F.array(*(F.sum(F.col("n")[i]) for i in each))
    hosts = saved(seen.groupBy("suffix", "host").agg(summed.alias("n")), "host-languages")
    overall = hosts.agg(added.alias("n")).select(F.transform("n", lambda x: (x + 1) / (total(F.col("n")) + len(langs))).alias("all"))
    blend = lambda own, wider: F.zip_with(own, wider, lambda n, p: (n + SMOOTHING * p) / (total(own) + SMOOTHING))
    suffixes = (hosts.groupBy("suffix").agg(added.alias("n")).join(F.broadcast(overall))  # one row
                     .select("suffix", blend(F.col("n"), F.col("all")).alias("wider")))
    priors = saved(hosts.join(suffixes, "suffix").select("host", "n", "wider"), "host-languages")

    def worth(label: str) -> DataFrame:
        """The log-probability of each value of ``label`` in each language: a row for each language and one for none."""
        of = seen.groupBy(label).agg(summed.alias("n"))
        return of.join(F.broadcast(of.agg(added.alias("all")))).select(label, F.zip_with(
            "n", "all", lambda n, a: F.log((n + 0.5) / (a + 0.5 * (len(langs) + 1)))).alias(f"{label}_says"))

    others = F.zip_with("n", "likely", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    plus = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    before = F.transform(blend(others, F.col("wider")), lambda p: F.log(p))
    evidence = plus(plus("text", before), plus("declared_says", "addressed_says"))
    chance = share(F.col("evidence"))
    return (seen.join(priors, "host").join(F.broadcast(worth("declared")), "declared").join(F.broadcast(worth("addressed")), "addressed")
                .select("page_id", "url", evidence.alias("evidence")).withColumn("chance", chance)
                .select("page_id", "url", F.element_at(known, F.array_position("chance", F.array_max("chance")).cast("int")).alias("lang"),
                        F.array_max("chance").alias("confidence")))
