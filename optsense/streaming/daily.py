"""Daily sentiment and volume totals kept current while quotes arrive as a stream.

Both streams read the quote files with Structured Streaming and commit progress to a checkpoint
folder. Late rows are accepted without a cut-off: they simply update their day.

* ``stream_daily_volumes`` keeps running totals in Spark's state store (a streaming aggregate in
  update mode). Each micro-batch upserts the changed days into the output table.
* ``stream_daily_sentiment`` needs each underlying's call-size threshold over everything read so
  far, so a new batch can change every day of an underlying. Each micro-batch appends its partial
  sums (per underlying, day and largest size) and call-size histogram to partial logs, then
  recomputes the sentiment of the underlyings the batch touched and upserts those rows.

The output tables are upsert logs (``optsense.streaming.upserts``): every micro-batch writes the
rows it changed to its own ``batch_id=N`` folder in overwrite mode, so a batch replayed after a
restart replaces its earlier attempt and nothing is lost or doubled; periodic snapshots keep the
reads of each batch bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optsense.functions.columns import as_double, relative_spread
from optsense.functions.quantiles import exact_quantile
from optsense.operators.cleaning import clean_quotes
from optsense.operators.sentiment import label_market_phase, with_sizes
from optsense.schema import BY_SYMBOL, DATE, METRICS, QUOTE_SCHEMA, SYMBOL
from optsense.sources.tables import conform
from optsense.streaming.upserts import UpsertLog


def quote_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The quote files at ``path`` as a stream in the fixed layout, files taken in arrival order."""
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = path.rstrip("/")
    files = static.inputFiles()
    name = source.rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        # A single file: stream its folder, restricted to that file name.
        source = source.rsplit("/", 1)[0]
        reader = reader.option("pathGlobFilter", name)
    return conform(reader.parquet(source), QUOTE_SCHEMA)


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an upsert log written by these streams (latest row per key)."""
    return UpsertLog(spark, path, keys, "latest").current()


def _run(query_builder, checkpoint: str, process, mode: str = "update") -> None:
    q = (
        query_builder.writeStream.outputMode(mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


VOLUME_KEYS = [SYMBOL, DATE]


def stream_daily_volumes(
    spark: SparkSession,
    quotes_path: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 16,
) -> DataFrame:
    """Run the volume stream over all available files and return the current totals.

    One row per underlying and day with clean quotes: ``n_quotes``, ``call_volume``,
    ``put_volume`` (double sums) and ``Put_Call_Ratio`` (NULL when calls sum to 0).
    """
    clean = clean_quotes(quote_stream(spark, quotes_path, max_files_per_trigger))
    totals = clean.groupBy(*VOLUME_KEYS).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.sum(as_double("C_VOLUME")).alias("call_volume"),
        F.sum(as_double("P_VOLUME")).alias("put_volume"),
    )

    table = UpsertLog(spark, out, VOLUME_KEYS, "latest", compact_every)
    _run(totals, checkpoint, lambda batch, batch_id: table.write(batch, batch_id))
    cur = table.current()
    return cur.select(
        *VOLUME_KEYS,
        F.col("n_quotes").cast("long"),
        "call_volume",
        "put_volume",
        F.try_divide(F.col("put_volume"), F.col("call_volume")).alias("Put_Call_Ratio"),
    )


def _partials(clean: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Per-batch partial sums: per (group, day, largest size) and the call-size histogram."""
    sized = with_sizes(clean)
    largest = F.greatest("C_SIZE_NUM", "P_SIZE_NUM")
    daily = sized.groupBy(*by, DATE, largest.alias("max_size")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(as_double("C_VOLUME")).alias("call_volume"),
        F.sum(as_double("P_VOLUME")).alias("put_volume"),
        F.sum(relative_spread()).alias("spread_sum"),
        F.count(relative_spread()).alias("spread_n"),
    )
    hist = sized.groupBy(*by, "C_SIZE_NUM").agg(F.count(F.lit(1)).alias("n"))
    return daily, hist


def sentiment_from_partials(
    daily_parts: DataFrame, hist_parts: DataFrame, phases: DataFrame, by: Sequence[str] = BY_SYMBOL, p: float = 0.95
) -> DataFrame:
    """Daily sentiment from accumulated partial sums.

    A quote is a large trade when its larger parsed size exceeds the group's call-size
    threshold, so per-(day, largest size) counts are enough to count flagged quotes.
    """
    thresholds = exact_quantile(hist_parts, by, "C_SIZE_NUM", p, weight="n")
    joined = daily_parts.join(F.broadcast(thresholds.select(*by, "threshold")), list(by), "left")
    flagged = F.when(F.col("threshold").isNotNull() & (F.col("max_size") > F.col("threshold")), F.col("n"))
    daily = joined.groupBy(*by, DATE).agg(
        F.try_divide(F.sum("put_volume"), F.sum("call_volume")).alias("Put_Call_Ratio"),
        F.try_divide(F.sum("spread_sum"), F.sum("spread_n").cast("double")).alias("IV_Proxy"),
        (F.coalesce(F.sum(flagged), F.lit(0)) / F.sum("n")).cast("double").alias("LTF_Ratio"),
    )
    return label_market_phase(daily, phases).select(*by, DATE, *METRICS, "Market_Phase")


def stream_daily_sentiment(
    spark: SparkSession,
    quotes_path: str,
    phases: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 16,
) -> DataFrame:
    """Run the sentiment stream over all available files and return the current daily rows."""
    clean = clean_quotes(quote_stream(spark, quotes_path, max_files_per_trigger))
    by = list(BY_SYMBOL)
    daily_log = UpsertLog(spark, f"{out}/partials_daily", [*by, DATE, "max_size"], "sum", compact_every)
    size_log = UpsertLog(spark, f"{out}/partials_sizes", [*by, "C_SIZE_NUM"], "sum", compact_every)
    rows_log = UpsertLog(spark, f"{out}/sentiment", [*by, DATE], "latest", compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        daily, hist = _partials(batch, by)
        daily_log.write(daily, batch_id)
        size_log.write(hist, batch_id)
        written = spark.read.parquet(f"{daily_log.log_path}/batch_id={batch_id}")
        # Underlyings present in this batch: bounded by the underlyings dimension.
        touched = F.broadcast(written.select(*by).distinct())
        d_all = daily_log.state(batch_id).drop("batch_id").join(touched, by, "left_semi")
        h_all = size_log.state(batch_id).drop("batch_id").join(touched, by, "left_semi")
        rows_log.write(sentiment_from_partials(d_all, h_all, phases, by), batch_id)

    # The stream only delivers rows; foreachBatch aggregates each batch into the logs.
    passthrough = clean.select(
        *by, DATE, "C_SIZE", "P_SIZE", "C_BID", "C_ASK", "C_VOLUME", "P_VOLUME"
    )
    _run(passthrough, checkpoint, process, mode="append")
    return rows_log.current().select(*by, DATE, *METRICS, "Market_Phase")
