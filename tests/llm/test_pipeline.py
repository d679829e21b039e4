"""The corpus pipeline: what its stages keep, and a whole run over the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from optsense.llm import line_dedup


def test_one_document_of_each_group_stays(spark):
    # Made-up texts; ids repeat with equal and with different texts, and some are missing.
    a, b, c = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(3, a), (1, a), (1, a), (1, b), (None, a), (None, c), (None, c), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(1, a), (1, b), (None, c), (7, None)], key=str)
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs.limit(0), "").count() == 0


CLASHING = [
    "language", "n_words", "passages", "hits", "contaminated", "now", "n_hit", "n_items", "items_sha256", "row", "key", "before",
    "copies", "copy", "mix_copy", "mix_size", "size", "id", "removed_lines", "removed_doc", "line.no", "place", "component_id",
]


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    # Made-up documents in two invented languages, each with a value of its own in every clashing column.
    texts = [" ".join(f"{'ab'[i % 2]}{'xyz'[(i * j) % 3]}{'ab'[i % 2] * (j % 4)}o{i}" for j in range(60)) for i in range(80)]
    rows = [(i, text, "xy"[i % 2], "ab"[i % 2], *[f"{c} {i}" for c in CLASHING]) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([("i1", texts[3]), ("i2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        found = [tuple(r) for r in kept.collect()]
        assert len(found) > 20 and set(found) <= set(rows), name
    assert corpus_pipeline.cut_into_shards(spark, docs, str(tmp_path)).count() == len(rows)

    repeated = spark.createDataFrame([(5, 0)], "doc long, line_no int")
    shortened = {r["doc_id"]: tuple(r) for r in line_dedup.remove_lines(docs, repeated).collect()}
    assert shortened == {r[0]: r if r[0] != 5 else (5, "", *r[2:]) for r in rows}


def test_whole_run(spark, small_dir):
    shards = corpus_pipeline.run(spark, small_dir)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert shards.join(documents, "doc_id", "left_anti").count() == 0
    repeats = shards.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert 1 <= repeats <= 3
