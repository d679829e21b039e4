"""Streams give the batch answer, accept late and repeated files, and resume from a checkpoint."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from optsense.operators.cleaning import clean_quotes
from optsense.operators.sentiment import daily_sentiment
from optsense.schema import QUOTE_SCHEMA
from optsense.sources.tables import conform, scan_phases, scan_quotes
from optsense.streaming import daily as streams

from conftest import assert_same_rows


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def _split_into_files(spark, small_dir, folder):
    """Write the quotes as three files, the last one holding the oldest quote dates (late rows)."""
    quotes = spark.read.parquet(f"{small_dir}/option_quotes.parquet")
    dated = quotes.withColumn("_part", F.when(F.year("QUOTE_DATE") == 2020, 2).when(F.year("QUOTE_DATE") == 2021, 0).otherwise(1))
    for part in range(3):
        dated.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/part{part}")
    return quotes


def test_sentiment_stream_resumes_without_loss_or_doubles(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/source"
    quotes = _split_into_files(spark, small_dir, src)
    # Flatten into one folder of files, as a landing folder would hold them.
    landing = f"{base}/landing"
    for part in range(3):
        spark.read.parquet(f"{src}/part{part}").coalesce(1).write.mode("append").parquet(landing)
    phases = scan_phases(spark, f"{small_dir}/market_phases.parquet")
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    first = streams.stream_daily_sentiment(spark, landing, phases, out, ckpt, max_files_per_trigger=1, compact_every=2)
    expected = daily_sentiment(clean_quotes(scan_quotes(spark, f"{small_dir}/option_quotes.parquet")), phases)
    assert_same_rows(first, _rows(expected))

    # A re-delivered file arrives later: its rows count again, and earlier batches are not replayed.
    spark.read.parquet(f"{src}/part0").coalesce(1).write.mode("append").parquet(landing)
    second = streams.stream_daily_sentiment(spark, landing, phases, out, ckpt, max_files_per_trigger=1, compact_every=3)
    doubled = quotes.unionByName(spark.read.parquet(f"{src}/part0"))
    expected2 = daily_sentiment(clean_quotes(conform(doubled, QUOTE_SCHEMA)), phases)
    assert_same_rows(second, _rows(expected2))


def test_volume_stream_matches_batch_totals(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    got = streams.stream_daily_volumes(spark, f"{small_dir}/option_quotes.parquet", out, ckpt)
    clean = clean_quotes(scan_quotes(spark, f"{small_dir}/option_quotes.parquet"))
    expected = clean.groupBy("UNDERLYING_SYMBOL", "QUOTE_DATE").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.sum(F.col("C_VOLUME").cast("double")).alias("call_volume"),
        F.sum(F.col("P_VOLUME").cast("double")).alias("put_volume"),
    ).withColumn("Put_Call_Ratio", F.try_divide("put_volume", "call_volume"))
    assert_same_rows(got, _rows(expected))
    # Rerunning with the same checkpoint finds nothing new and keeps the same table.
    again = streams.stream_daily_volumes(spark, f"{small_dir}/option_quotes.parquet", out, ckpt)
    assert_same_rows(again, _rows(expected))
    table = streams.current_rows(spark, out, ["UNDERLYING_SYMBOL", "QUOTE_DATE"])
    assert_same_rows(table, _rows(expected.drop("Put_Call_Ratio")))


def test_upsert_log_snapshots_and_replays(spark):
    from optsense.streaming.upserts import UpsertLog

    base = tempfile.mkdtemp(prefix="log-")
    sums = UpsertLog(spark, f"{base}/sums", ["k"], "sum", every=2)
    latest = UpsertLog(spark, f"{base}/latest", ["k"], "latest", every=2)
    batches = [[("a", 1.0), ("b", 2.0)], [("a", 3.0)], [("c", 5.0), ("a", 1.0)], [("b", 4.0)], [("c", 1.0)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, v double")
        sums.write(df, i)
        latest.write(df, i)
        if i == 3:  # the same batch delivered again after a restart
            sums.write(df, i)
            latest.write(df, i)
    got_sums = {r["k"]: r["v"] for r in sums.current().collect()}
    got_latest = {r["k"]: r["v"] for r in latest.current().collect()}
    assert got_sums == {"a": 5.0, "b": 6.0, "c": 6.0}
    assert got_latest == {"a": 1.0, "b": 4.0, "c": 1.0}
    mid = {r["k"]: r["v"] for r in sums.state(2).collect()}
    assert mid == {"a": 5.0, "b": 2.0, "c": 5.0}
