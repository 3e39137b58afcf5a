"""The operators applied to whole tables of a folder: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm import byte_pairs, decontamination, language, mixing, neighbours, phrases, quality, simhash, subword_likelihood, token_files, warc


def _vocabulary(name: str, tokenizers: str | None) -> str:
    """The path of a vocabulary file in ``tokenizers``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes of every document.

    Sources weigh 3, 1, 2 and so on in code point order, share one and a half
    times all words, and are taken at most twice.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count().alias("words"))
    return mixing.mix(docs, F.col("words"), (3, 1, 2)).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal digits, and the smallest id of its near-duplicate group."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=3, max_bits=2).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, by inner product."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of the item that the document holds."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives say of every page, after all pages were written to them."""
    archives = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """What the token files of all documents hold: each one's place, number of ids and their checksum."""
    return tokens_of(_table(spark, folder, "documents"), tokenizers)


def tokens_of(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write ``docs`` to token files, and say what these hold of each document."""
    written = token_files.write_tokens(docs, _vocabulary("word_bpe_49k.json", tokenizers))
    return token_files.read_tokens(*written).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_likelihoods(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's probability under a subword model of the corpus, beside that of a plain word model."""
    return subword_likelihood.score_documents(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model", tokenizers))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's language and how sure it is, told by texts of known language, markup and address."""
    return language.identify(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How surprising every document's text is to a model of trusted text, and whether its language allows that much."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return quality.judged(_table(spark, folder, "documents"), trusted).select("doc_id", "lang", "quality.*")


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's number of byte-level BPE tokens, with checksums of its ids and of the text decoded from them."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken", tokenizers)
    ids = byte_pairs.encoded(_table(spark, folder, "documents").select("doc_id", "text"), ranks).select("doc_id", "ids")
    return byte_pairs.decoded(ids, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that most belong together."""
    return phrases.collocations(_table(spark, folder, "documents"))
