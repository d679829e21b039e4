"""Turn raw documents into shards of a training corpus, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet
before the next one reads it. All but the last return the columns of ``docs``, whatever their names:
a document's row travels in one struct, out of reach of the columns that operators add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optsense.llm.decontamination import contamination, find_passages
from optsense.llm.language_id import identify_language, learn_languages
from optsense.llm.mixing import mix_sources, take_mix
from optsense.llm.sharding import shard_documents
from optsense.llm.simhash import simhash_components
from optsense.llm.texts import is_held_out
from optsense.session import stored

SHARD_BYTES = 32 << 20


def _packed(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null and letterless texts go."""
    models = learn_languages(docs.where(~is_held_out("doc_id")))
    return identify_language(_packed(docs), models).where("language.accepted").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one row if it repeats.

    Rows are told apart by id and text, so different texts under one id are judged each on their
    own. A document without an id stays only if its group has none with one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    components = simhash_components(docs.select(key.alias("key"), "text"), id_col="key", shingle_words=3, max_bits=3)
    first = stored(components.where("key = component_id").select("key").distinct(), "kept")
    # with the stored key's very type, one shuffle of the texts serves both the join and the grouping
    rows = docs.select(key.cast(first.schema["key"].dataType).alias("key"), F.struct("*").alias("row"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are passages of benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination(find_passages(_packed(docs), benchmark)).where(~F.col("contaminated")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs, mix_sources(docs, weights=(5, 2, 1), max_repeats=3))


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard of each document; copies of a document are counted each."""
    return shard_documents(docs, SHARD_BYTES)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmarks", drop_contaminated),
    ("mix", mix_to_weights),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
