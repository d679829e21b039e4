"""End-to-end jobs: read the raw tables, compute, write results and read them back.

Each job takes input paths and an output folder from the caller. Outputs are written in
overwrite mode, so a rerun after a failure replaces partial output with one complete copy, and
each job writes a small ``report`` table next to its output with the figures it reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optsense.operators.cleaning import clean_quote_count, clean_quotes, current_quotes, sample_quotes
from optsense.operators.closes import daily_closes, implied_vs_realized, returns_by_sentiment
from optsense.operators.evaluation import regression_metrics, roc_auc
from optsense.operators.features import daily_features, repartition_by_date
from optsense.operators.labels import (
    drop_incomplete_features,
    expand_to_quotes,
    in_years,
    label_high_stress_days,
    label_high_vol,
    label_next_day,
    model_days,
    split_random,
    train_test,
)
from optsense.operators.models import (
    forest_high_vol,
    forest_stress,
    forest_stress_daily,
    logistic_stress,
    predict_regression,
    regress_iv_proxy,
    score,
)
from optsense.operators.regimes import fit_regime_space, kmeans_regimes, kmeans_sweep, lay_out, regimes_by_phase
from optsense.operators.screening import mark_contradictions, unusual_activity
from optsense.operators.sentiment import daily_sentiment
from optsense.operators.stats import (
    describe_metrics,
    metric_correlations,
    phase_box_stats,
    phase_series,
    phase_summary,
)
from optsense.operators.volatility import atm_term_structure
from optsense.schema import (
    CONTRACT_COLUMNS,
    DATE,
    HIGH_VOL_FEATURES,
    METRICS,
    QUOTE_COLUMNS,
    QUOTE_SCHEMA,
    REGRESSION_FEATURES,
    STRESS_FOREST_FEATURES,
    SYMBOL,
    TEST_YEARS,
    TRAIN_YEARS,
    WEIGHT,
)
from optsense.session import cut_lineage, stored
from optsense.sources.sinks import (
    export_csv,
    export_predictions,
    export_single_csv,
    export_sorted_csv,
)
from optsense.sources.tables import read_csv_typed, scan_phases, scan_quotes

SENTIMENT_DDL = (
    "UNDERLYING_SYMBOL string, QUOTE_DATE date, Put_Call_Ratio double, IV_Proxy double, "
    "LTF_Ratio double, Market_Phase string"
)
ASSIGNMENT_DDL = (
    "UNDERLYING_SYMBOL string, QUOTE_DATE date, Put_Call_Ratio double, IV_Proxy double, "
    "LTF_Ratio double, prediction int"
)
QUOTE_PREDICTION_DDL = (
    "UNDERLYING_SYMBOL string, QUOTE_DATE date, EXPIRE_DATE date, STRIKE float, "
    "HighStress int, prediction double, probability double"
)
DAY_PREDICTION_DDL = (
    "UNDERLYING_SYMBOL string, QUOTE_DATE date, UNDERLYING_LAST double, HighVol int, "
    "prediction double, probability double"
)
NEXT_DAY_DDL = (
    "UNDERLYING_SYMBOL string, QUOTE_DATE date, UNDERLYING_LAST double, next_date date, HighVol int, "
    "NextHighVol int, prediction double, probability double"
)
STRESS_DAY_DDL = (
    "UNDERLYING_SYMBOL string, QUOTE_DATE date, n_quotes bigint, HighStress int, prediction double, "
    "probability double"
)
FEATURE_SET_DDL = "feature_set string, n_train bigint, n_test bigint, n_pos bigint, auc double"
REGIME_PHASE_DDL = (
    "prediction int, Market_Phase string, n_quotes bigint, n_days bigint, phase_share double, "
    "avg_Put_Call_Ratio double, avg_IV_Proxy double, avg_LTF_Ratio double"
)
DESCRIBE_DDL = (
    "UNDERLYING_SYMBOL string, metric string, n bigint, mean double, std double, min double, "
    "q25 double, median double, q75 double, max double"
)
SAMPLE_DDL = QUOTE_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " ") + ", Year int, Month int"


@dataclass
class JobResult:
    """What a job wrote (read back from its folder) and the figures it reports."""

    output: DataFrame
    report: dict = field(default_factory=dict)


def write_report(spark: SparkSession, out: str, report: dict) -> None:
    """Write reported figures as one small table, ``report``, in the folder ``out``."""
    rows = [(k, str(v)) for k, v in report.items()]
    export_single_csv(spark.createDataFrame(rows, "name string, value string"), f"{out}/report")


def _inputs(spark: SparkSession, quotes_path: str, phases_path: str | None):
    return scan_quotes(spark, quotes_path), scan_phases(spark, phases_path)


def daily_sentiment_job(
    spark: SparkSession, quotes_path: str, phases_path: str | None, out: str
) -> JobResult:
    """Raw quotes to a written daily sentiment table per underlying and day, in date order."""
    quotes, phases = _inputs(spark, quotes_path, phases_path)
    counts = clean_quote_count(quotes).first()
    report = {"raw_rows": counts["raw_rows"], "clean_rows": counts["clean_rows"]}
    daily = daily_sentiment(clean_quotes(quotes), phases)
    export_sorted_csv(daily, f"{out}/daily_sentiment", [DATE, SYMBOL])
    write_report(spark, out, report)
    return JobResult(read_csv_typed(spark, f"{out}/daily_sentiment", SENTIMENT_DDL), report)


def quote_sample_job(
    spark: SparkSession, quotes_path: str, out: str, fraction: float = 0.03, seed: int = 42
) -> JobResult:
    """Clean the raw quotes and save a seeded Bernoulli sample as one headered file."""
    quotes = scan_quotes(spark, quotes_path)
    counts = clean_quote_count(quotes).first()
    report = {"raw_rows": counts["raw_rows"], "clean_rows": counts["clean_rows"]}
    export_single_csv(sample_quotes(clean_quotes(quotes), fraction, seed), f"{out}/sample")
    write_report(spark, out, report)
    return JobResult(read_csv_typed(spark, f"{out}/sample", SAMPLE_DDL), report)


def current_quotes_job(spark: SparkSession, quotes_path: str, out: str) -> JobResult:
    """Write the current quote of every contract and day from repeated and restated deliveries."""
    current_quotes(clean_quotes(scan_quotes(spark, quotes_path))).write.mode("overwrite").parquet(f"{out}/current_quotes")
    written = spark.read.parquet(f"{out}/current_quotes")
    totals = written.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_rows"), F.lit(0))).first()
    report = {"current_rows": totals[0], "clean_rows": totals[1]}
    write_report(spark, out, report)
    return JobResult(written, report)


def _written(spark: SparkSession, table: DataFrame, out: str, name: str) -> JobResult:
    table.write.mode("overwrite").parquet(f"{out}/{name}")
    written = spark.read.schema(table.schema).parquet(f"{out}/{name}")
    report = {"rows": written.count()}
    write_report(spark, out, report)
    return JobResult(written, report)


def implied_vs_realized_job(spark: SparkSession, quotes_path: str, out: str) -> JobResult:
    """Write how well at-the-money volatility foresaw the underlying's moves until each expiry."""
    clean = clean_quotes(scan_quotes(spark, quotes_path))
    return _written(spark, implied_vs_realized(atm_term_structure(clean), daily_closes(clean)), out, "implied_vs_realized")


def sentiment_forward_returns_job(spark: SparkSession, quotes_path: str, phases_path: str | None, out: str) -> JobResult:
    """Write the returns that followed low to high readings of each sentiment metric, per market phase."""
    quotes, phases = _inputs(spark, quotes_path, phases_path)
    clean = clean_quotes(quotes)
    returns = returns_by_sentiment(daily_sentiment(clean, phases), daily_closes(clean))
    return _written(spark, returns, out, "returns_by_sentiment")


def unusual_activity_job(spark: SparkSession, quotes_path: str, out: str, top: int = 10) -> JobResult:
    """Write each day's contracts traded most heavily against what is usual for their underlying."""
    current = current_quotes(clean_quotes(scan_quotes(spark, quotes_path)))
    return _written(spark, unusual_activity(current, top), out, "unusual_activity")


def contradictory_quotes_job(spark: SparkSession, quotes_path: str, out: str) -> JobResult:
    """Part clean quotes in one pass: those whose prices contradict others of their chain, and the rest.

    ``out/quotes`` gets a folder for each, ``status=contradictory`` and ``status=consistent``.
    """
    marked = mark_contradictions(clean_quotes(scan_quotes(spark, quotes_path)).select(*QUOTE_COLUMNS))
    status = F.when(F.col("call_conflict") | F.col("put_conflict"), F.lit("contradictory")).otherwise(F.lit("consistent"))
    parted = marked.withColumn("status", status)
    parted.write.mode("overwrite").partitionBy("status").parquet(f"{out}/quotes")
    written = spark.read.schema(parted.schema).parquet(f"{out}/quotes")
    report = {f"{r['status']}_rows": r["count"] for r in written.groupBy("status").count().collect()}
    write_report(spark, out, report)
    return JobResult(written.where(F.col("status") == "contradictory").drop("status"), report)


def _model_days(spark: SparkSession, quotes_path: str, phases_path: str | None):
    quotes, phases = _inputs(spark, quotes_path, phases_path)
    clean = clean_quotes(quotes)
    counts = clean_quote_count(quotes).first()
    days = cut_lineage(model_days(daily_sentiment(clean, phases, keep_weight=True)))
    report = {"raw_rows": counts["raw_rows"], "clean_rows": counts["clean_rows"]}
    return clean, days, report


def regime_clustering_job(
    spark: SparkSession,
    quotes_path: str,
    phases_path: str | None,
    out: str,
    k: int = 10,
    ks=range(2, 11),
    seed: int = 1,
) -> JobResult:
    """Quotes to standardised, PCA-projected sentiment, a k-means sweep and written assignments.

    ``k`` picks the fit whose assignment is written (default 10, the last k of the sweep).
    """
    clean, days, report = _model_days(spark, quotes_path, phases_path)
    projected, pca = fit_regime_space(days, materialize=False)
    shares = pca.explained_variance(spark).collect()
    for r in shares:
        report[f"variance_share_{r['component']}"] = r["variance_share"]
    laid_out = lay_out(projected)
    sweep = kmeans_sweep(laid_out, ks, seed, is_laid_out=True)
    export_csv(sweep, f"{out}/sweep")
    for r in sweep.collect():
        report[f"k{r['k']}"] = f"silhouette={r['silhouette']} silhouette_pca={r['silhouette_pca']} wcss={r['wcss']}"
    assigned, _ = kmeans_regimes(laid_out, k, seed, is_laid_out=True)
    assigned = cut_lineage(assigned.select(SYMBOL, DATE, *METRICS, "prediction"))
    rows = expand_to_quotes(clean, assigned).select(SYMBOL, DATE, *METRICS, "prediction")
    export_csv(rows, f"{out}/assignments")
    write_report(spark, out, report)
    return JobResult(read_csv_typed(spark, f"{out}/assignments", ASSIGNMENT_DDL), report)


def regime_phase_job(
    spark: SparkSession, quotes_path: str, phases_path: str | None, out: str, k: int = 5, seed: int = 1
) -> JobResult:
    """Set ``k`` market regimes found by k-means against the phases of the calendar, written out."""
    _, days, report = _model_days(spark, quotes_path, phases_path)
    projected, _ = fit_regime_space(days, materialize=False)
    assigned, _ = kmeans_regimes(projected, k, seed)
    export_csv(regimes_by_phase(assigned), f"{out}/regimes_by_phase")
    write_report(spark, out, report)
    return JobResult(read_csv_typed(spark, f"{out}/regimes_by_phase", REGIME_PHASE_DDL), report)


def stress_logistic_job(
    spark: SparkSession, quotes_path: str, phases_path: str | None, out: str
) -> JobResult:
    """High-stress labels, a year-split logistic model, written test predictions and AUC."""
    clean, days, report = _model_days(spark, quotes_path, phases_path)
    labelled = label_high_stress_days(days)
    train, test = train_test(labelled)
    scored = cut_lineage(logistic_stress(train, test))
    report["test_auc"] = roc_auc(scored, "HighStress", "probability", WEIGHT).first()["auc"]
    rows = expand_to_quotes(
        in_years(clean, TEST_YEARS), scored.select(SYMBOL, DATE, "HighStress", "prediction", "probability")
    )
    export_predictions(rows, f"{out}/predictions", "HighStress", CONTRACT_COLUMNS)
    write_report(spark, out, report)
    return JobResult(read_csv_typed(spark, f"{out}/predictions", QUOTE_PREDICTION_DDL), report)


def stress_forest_rows(clean: DataFrame, days: DataFrame) -> DataFrame:
    """Quote rows of the training and test years with their day's labels and the eight forest
    features, incomplete rows dropped. Labels take all years into account."""
    labelled = label_high_stress_days(days).select(SYMBOL, DATE, *METRICS, "HighStress")
    extra = [c for c in STRESS_FOREST_FEATURES if c not in METRICS]
    rows = expand_to_quotes(in_years(clean, [*TRAIN_YEARS, *TEST_YEARS]), labelled, extra=extra)
    return drop_incomplete_features(rows, STRESS_FOREST_FEATURES)


def scored_stress_quotes(rows: DataFrame, out: str, trees: int = 300) -> tuple[DataFrame, float | None]:
    """Fit the stress forest on the training years of stored ``stress_forest_rows``.

    Writes the test year's predictions to ``out``; returns them, with the area under their ROC curve.
    """
    train, test = train_test(rows)
    scored = stored(forest_stress(train, test, trees=trees), "stress-scores")
    export_predictions(scored, f"{out}/predictions", "HighStress", CONTRACT_COLUMNS)
    return scored, roc_auc(scored, "HighStress", "probability").first()["auc"]


def stress_forest_job(
    spark: SparkSession, quotes_path: str, phases_path: str | None, out: str, trees: int = 300
) -> JobResult:
    """High-stress labels, a 300-tree forest on quote features, written test predictions and AUC."""
    clean, days, report = _model_days(spark, quotes_path, phases_path)
    _, report["test_auc"] = scored_stress_quotes(stored(stress_forest_rows(clean, days), "stress-rows"), out, trees)
    write_report(spark, out, report)
    return JobResult(read_csv_typed(spark, f"{out}/predictions", QUOTE_PREDICTION_DDL), report)


def stress_days(rows: DataFrame) -> DataFrame:
    """``stress_forest_rows`` condensed to one row per underlying and day, counted in ``n_quotes``.

    Label, put/call ratio and large-trade share are the day's own; the other features are means.
    """
    shared = ["HighStress", *[c for c in STRESS_FOREST_FEATURES if c in METRICS]]
    means = [F.avg(F.col(c).cast("double")).alias(c) for c in STRESS_FOREST_FEATURES if c not in METRICS]
    return rows.groupBy(SYMBOL, DATE).agg(*[F.max(c).alias(c) for c in shared], *means, F.count(F.lit(1)).alias(WEIGHT))


def daily_stress_forest_job(
    spark: SparkSession, quotes_path: str, phases_path: str | None, out: str, trees: int = 300
) -> JobResult:
    """A high-stress forest on weighted daily rows, set against the one on quote rows.

    Fitting on days takes a fraction of the time, as a day stands for all its quotes. Each quote of
    the test year takes its day's prediction; the report says to what share of them both forests
    give the same one, and how well each ranks them.
    """
    clean, model_rows, report = _model_days(spark, quotes_path, phases_path)
    rows = stored(stress_forest_rows(clean, model_rows), "stress-rows")
    train, test = train_test(stored(stress_days(rows), "stress-days"))
    scored = stored(score(forest_stress_daily(train, trees=trees), test), "stress-day-scores")
    export_predictions(scored, f"{out}/daily_predictions", "HighStress", [SYMBOL, DATE, WEIGHT])
    report["daily_test_auc"] = roc_auc(scored, "HighStress", "probability", WEIGHT).first()["auc"]

    by_quote, report["quote_test_auc"] = scored_stress_quotes(rows, out, trees)
    by_day = scored.select(SYMBOL, DATE, F.col("prediction").alias("_day_prediction"))
    agrees = (F.col("prediction") == F.col("_day_prediction")).cast("double")
    report["same_prediction_share"] = by_quote.join(by_day, [SYMBOL, DATE]).agg(F.avg(agrees)).first()[0]
    write_report(spark, out, report)
    return JobResult(read_csv_typed(spark, f"{out}/daily_predictions", STRESS_DAY_DDL), report)


def scored_high_vol_days(labelled: DataFrame, out: str) -> tuple[DataFrame, float | None]:
    """Fit the high-volatility forest on the training years of stored ``label_high_vol`` rows.

    Writes the test year's predictions to ``out``; returns them, with the area under their ROC curve.
    """
    train, test = train_test(labelled)
    scored = cut_lineage(forest_high_vol(train, test)[0])
    export_predictions(scored, f"{out}/predictions", "HighVol", [SYMBOL, DATE, "UNDERLYING_LAST"])
    return scored, roc_auc(scored, "HighVol", "probability").first()["auc"]


def _labelled_days(spark: SparkSession, quotes_path: str, phases_path: str | None) -> tuple[DataFrame, dict]:
    quotes, phases = _inputs(spark, quotes_path, phases_path)
    counts = clean_quote_count(quotes).first()
    labelled = cut_lineage(repartition_by_date(label_high_vol(daily_features(clean_quotes(quotes), phases))))
    return labelled, {"raw_rows": counts["raw_rows"], "clean_rows": counts["clean_rows"], "complete_days": labelled.count()}


def high_vol_forest_job(
    spark: SparkSession, quotes_path: str, phases_path: str | None, out: str
) -> JobResult:
    """Complete daily features, high-volatility labels, a 200-tree forest, predictions and AUC."""
    labelled, report = _labelled_days(spark, quotes_path, phases_path)
    _, report["test_auc"] = scored_high_vol_days(labelled, out)
    write_report(spark, out, report)
    return JobResult(read_csv_typed(spark, f"{out}/predictions", DAY_PREDICTION_DDL), report)


def feature_set_comparison_job(
    spark: SparkSession, quotes_path: str, phases_path: str | None, out: str
) -> JobResult:
    """Whether Greeks, spreads and returns tell high-volatility days better than sentiment alone.

    The same forest learns the same days twice, from the two sentiment features and from all
    fourteen; the written table holds each set's area under the ROC curve on the test year.
    """
    labelled, report = _labelled_days(spark, quotes_path, phases_path)
    train, test = train_test(labelled)
    n_train, n_test = train.count(), test.count()
    rows = []
    for name, features in (("sentiment", REGRESSION_FEATURES), ("full", HIGH_VOL_FEATURES)):
        found = roc_auc(forest_high_vol(train, test, features)[0], "HighVol", "probability").first()
        rows.append((name, n_train, n_test, found["n_pos"], found["auc"]))
    export_csv(spark.createDataFrame(rows, FEATURE_SET_DDL), f"{out}/comparison")
    write_report(spark, out, report)
    return JobResult(read_csv_typed(spark, f"{out}/comparison", FEATURE_SET_DDL), report)


def next_day_high_vol_job(
    spark: SparkSession, quotes_path: str, phases_path: str | None, out: str
) -> JobResult:
    """Forecast from a day's features whether the underlying's next day is a high-volatility day.

    A row trains or tests the forest only if both its days lie in the training or the test years,
    so that no label of the test span is learned. The report holds the test rows' AUC, and for
    comparison that of the plain guess that the next day is like today.
    """
    labelled, report = _labelled_days(spark, quotes_path, phases_path)
    days = cut_lineage(label_next_day(labelled))
    train = in_years(in_years(days, TRAIN_YEARS), TRAIN_YEARS, "next_date")
    test = in_years(in_years(days, TEST_YEARS), TEST_YEARS, "next_date")
    scored = cut_lineage(forest_high_vol(train, test, label="NextHighVol")[0])
    report["test_auc"] = roc_auc(scored, "NextHighVol", "probability").first()["auc"]
    report["same_as_today_auc"] = roc_auc(scored, "NextHighVol", "HighVol").first()["auc"]
    export_predictions(scored, f"{out}/predictions", "NextHighVol", [SYMBOL, DATE, "UNDERLYING_LAST", "next_date", "HighVol"])
    write_report(spark, out, report)
    return JobResult(read_csv_typed(spark, f"{out}/predictions", NEXT_DAY_DDL), report)


def sentiment_statistics_job(
    spark: SparkSession, quotes_path: str, phases_path: str | None, out: str
) -> JobResult:
    """Quote-weighted summaries, phase summaries, correlations and chart data, written out."""
    quotes, phases = _inputs(spark, quotes_path, phases_path)
    counts = clean_quote_count(quotes).first()
    report = {"raw_rows": counts["raw_rows"], "clean_rows": counts["clean_rows"]}
    daily = cut_lineage(daily_sentiment(clean_quotes(quotes), phases, keep_weight=True))
    export_csv(describe_metrics(daily), f"{out}/describe")
    export_csv(phase_summary(daily), f"{out}/phase_summary")
    export_csv(metric_correlations(daily), f"{out}/correlations")
    export_csv(phase_series(daily), f"{out}/phase_series")
    export_csv(phase_box_stats(daily), f"{out}/phase_box_stats")
    write_report(spark, out, report)
    return JobResult(read_csv_typed(spark, f"{out}/describe", DESCRIBE_DDL), report)


def iv_regression_job(
    spark: SparkSession,
    quotes_path: str,
    phases_path: str | None,
    out: str | None = None,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> JobResult:
    """Random 80/20 split of quote model rows, least squares of the spread proxy, R2 and RMSE.

    The split is drawn per quote row; rows are then counted per (underlying, day, part), so the
    fit runs on weighted daily rows and equals the fit over the drawn quote rows.
    """
    clean, days, report = _model_days(spark, quotes_path, phases_path)
    drawn = split_random(clean.select(*CONTRACT_COLUMNS), test_fraction, seed)
    parts = (
        expand_to_quotes(drawn, days.select(SYMBOL, DATE, *METRICS), extra=["split"])
        .groupBy(SYMBOL, DATE, *METRICS, "split")
        .agg(F.count(F.lit(1)).alias(WEIGHT))
    )
    parts = cut_lineage(parts)
    train = parts.filter(F.col("split") == "train")
    test = parts.filter(F.col("split") == "test")
    model = regress_iv_proxy(train)
    metrics = regression_metrics(predict_regression(model, test), "IV_Proxy", weight=WEIGHT)
    n_train = train.agg(F.coalesce(F.sum(WEIGHT), F.lit(0)).cast("long").alias("n_train"))
    coef = [float(c) for c in model.coefficients]
    one = F.lit(1)
    row = (
        n_train.withColumn("_k", one)
        .join(metrics.withColumn("_k", one), "_k")
        .select(
            "n_train",
            "n_test",
            F.lit(float(model.intercept)).alias("intercept"),
            F.lit(coef[0]).alias("coef_put_call"),
            F.lit(coef[1]).alias("coef_ltf"),
            "r2",
            "rmse",
        )
    )
    if out:
        export_csv(row, f"{out}/regression")
    return JobResult(row, report)
