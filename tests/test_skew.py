"""A hot underlying holding over a third of all rows: results stay exact, plans stay parallel."""

from __future__ import annotations

import contextlib
import io
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from optsense.plans import catalog
from optsense.plans.oracle import ORACLE_SQL

from conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def hot_dir(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="hot-")
    quotes = spark.read.parquet(f"{small_dir}/option_quotes.parquet")
    hot = quotes.groupBy("UNDERLYING_SYMBOL").count().orderBy(F.desc("count")).first()[0]
    # Re-delivered copies of one underlying's rows, made up for the test to create a hot key.
    copies = quotes.filter(F.col("UNDERLYING_SYMBOL") == hot).withColumn(
        "_c", F.explode(F.sequence(F.lit(1), F.lit(20)))
    )
    skewed = quotes.unionByName(copies.drop("_c"))
    skewed.write.parquet(f"{folder}/option_quotes.parquet")
    shutil.copy(f"{small_dir}/market_phases.parquet", f"{folder}/market_phases.parquet")
    total = skewed.count()
    assert skewed.filter(F.col("UNDERLYING_SYMBOL") == hot).count() > total / 3
    return folder


@pytest.mark.parametrize(
    "name", ["daily_sentiment", "label_high_stress", "describe_metrics", "phase_box_stats", "daily_features", "enrich_quotes"]
)
def test_hot_key_results(spark, hot_dir, name):
    actual = getattr(catalog, name)(spark, hot_dir)
    assert_same_rows(actual, duck(hot_dir, ORACLE_SQL[name]))


@pytest.mark.parametrize("name", ["daily_sentiment", "describe_metrics", "enrich_quotes", "daily_features"])
def test_no_single_partition_exchange(spark, hot_dir, name):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        getattr(catalog, name)(spark, hot_dir).explain(mode="formatted")
    assert "SinglePartition" not in buf.getvalue()
