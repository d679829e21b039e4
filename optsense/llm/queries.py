"""Each operator over its whole table, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optsense.llm.archives import archived_pages
from optsense.llm.centroids import cluster_report, cluster_vectors
from optsense.llm.decontamination import contamination, find_passages
from optsense.llm.language_id import identify_language, learn_languages
from optsense.llm.line_dedup import line_report, repeated_lines
from optsense.llm.mixing import mix_sources
from optsense.llm.packing import pack_documents
from optsense.llm.sharding import shard_documents
from optsense.llm.simhash import simhash_components
from optsense.llm.texts import is_held_out
from optsense.llm.toxicity import learn_toxicity, score_toxicity
from optsense.llm.url_filter import UrlRule, judge_urls
from optsense.llm.vector_dedup import vector_components

SHARD_BYTES = 32 << 20
TOXIC_FROM = 0.7
URL_RULES = (
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at 5 : 2 : 1 takes."""
    mix = mix_sources(_table(spark, data_dir, "documents"), weights=(5, 2, 1), max_repeats=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label that are nearly equal, as components with one vector kept each."""
    found = vector_components(_table(spark, data_dir, "embeddings"), min_cosine=0.98)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of at most 32 MiB of text that each document belongs to."""
    return shard_documents(_table(spark, data_dir, "documents"), SHARD_BYTES)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back, repeated payloads stored once."""
    pages = _table(spark, data_dir, "pages")
    kind = pages.schema["page_id"].dataType
    return archived_pages(pages).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    model = learn_toxicity(docs, _table(spark, data_dir, "labels").where(~is_held_out("doc_id")))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return contamination(found).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow or block, by explicit rules and host reputation."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the ones that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    judged = identify_language(docs, learn_languages(docs.where(~is_held_out("doc_id"))))
    return judged.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "language.lang_pred", "language.score", "language.accepted"
    )


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints differ in at most three bits, as components."""
    found = simhash_components(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line, exactly or but for one word."""
    docs = _table(spark, data_dir, "documents")
    return line_report(docs, repeated_lines(docs))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings assigned to sixteen centroids in whole numbers, with the clusters' inertia."""
    return cluster_report(*cluster_vectors(_table(spark, data_dir, "embeddings"), k=16, rounds=3, size=64, scale=64))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens; the tokenizer lies in ``$TOKENIZER_DIR`` by default."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
