"""Ready-made queries over a data folder holding ``option_quotes``, ``market_phases`` (and
``underlyings``) as Parquet. Each function takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write (exports, jobs, streams) put their output in a fresh folder under the shared
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optsense.operators import cleaning, evaluation, features, labels, models, regimes, sentiment, stats, volatility
from optsense.plans import jobs
from optsense.schema import (
    CONTRACT_COLUMNS,
    DATE,
    METRICS,
    QUOTE_COLUMNS,
    SYMBOL,
    TEST_YEARS,
    WEIGHT,
)
from optsense.session import cut_lineage, fresh_folder, stored
from optsense.sources import sinks, tables
from optsense.streaming import daily as streams


def quotes_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/option_quotes.parquet"


def phases_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/market_phases.parquet"


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_quotes(spark, quotes_path(data_dir))


def _phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_phases(spark, phases_path(data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_quotes(_quotes(spark, data_dir))


def _weighted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.daily_sentiment(_clean(spark, data_dir), _phases(spark, data_dir), keep_weight=True)


def _model_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.model_days(_weighted_daily(spark, data_dir))


# Sources and cleaning -----------------------------------------------------------------------


def scan_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw quote table in its fixed 34-column layout."""
    return _quotes(spark, data_dir)


def normalize_quote_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quotes with the quote date coerced to a date (NULL when unreadable)."""
    return cleaning.normalize_quote_date(_quotes(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with a date, both bids, both asks and both volumes present."""
    return cleaning.drop_incomplete(cleaning.normalize_quote_date(_quotes(spark, data_dir)))


def filter_valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes whose call and put bids and asks are all non-negative."""
    return cleaning.filter_valid_prices(cleaning.normalize_quote_date(_quotes(spark, data_dir)))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quotes with the year and month of the quote date."""
    return cleaning.calendar_parts(cleaning.normalize_quote_date(_quotes(spark, data_dir)))


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete quotes with non-negative prices, plus year and month: every analysis's input."""
    return _clean(spark, data_dir)


def clean_quote_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: stored rows and clean rows."""
    return cleaning.clean_quote_count(_quotes(spark, data_dir))


def sample_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 3% Bernoulli sample of clean quotes, for trial runs."""
    return cleaning.sample_quotes(_clean(spark, data_dir), 0.03, 42)


def quarantine_invalid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected quotes with their reason; clean and rejected rows are written in one pass."""
    out = fresh_folder(spark, "quarantine")
    quotes = _quotes(spark, data_dir)
    cleaning.write_clean_and_rejected(quotes, out)
    back = spark.read.schema(quotes.schema.add("reason", "string").add("status", "string")).parquet(out)
    return back.where("status = 'rejected'").select(*QUOTE_COLUMNS, "reason")


def underlying_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying, first and last quote day against its listing, and trading days without quotes."""
    underlyings = tables.scan_underlyings(spark, f"{data_dir}/underlyings.parquet")
    return cleaning.underlying_coverage(_quotes(spark, data_dir), underlyings)


def quote_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying: raw, clean and rejected counts, unreadable sizes and two-price days."""
    return cleaning.quote_validation_report(_quotes(spark, data_dir))


def current_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest clean quote of every contract and day, written as a table."""
    return jobs.current_quotes_job(spark, quotes_path(data_dir), fresh_folder(spark, "current-quotes")).output


def atm_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-the-money implied volatility per underlying, day and expiry."""
    return volatility.atm_term_structure(_clean(spark, data_dir))


def volatility_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying, day and expiry, the volatility of 25-delta puts above that of 25-delta calls."""
    return volatility.volatility_skew(_clean(spark, data_dir))


def iv_proxy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying, how well the spread proxy follows the quoted implied volatility."""
    return volatility.iv_proxy_check(_clean(spark, data_dir))


# Quote-level derived columns ----------------------------------------------------------------


def relative_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean quote, the call mid price and the spread relative to it."""
    s = sentiment.with_spread(_clean(spark, data_dir))
    return s.select(*CONTRACT_COLUMNS, "C_BID", "C_ASK", "MidPrice", "Rel_Spread")


def parse_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean quote, call and put trade sizes parsed from ``bid x ask`` text."""
    s = sentiment.with_sizes(_clean(spark, data_dir))
    return s.select(*CONTRACT_COLUMNS, "C_SIZE", "P_SIZE", "C_SIZE_NUM", "P_SIZE_NUM")


def call_size_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying, the exact 95th-percentile call size that defines a large trade."""
    return sentiment.call_size_threshold(_clean(spark, data_dir))


def approx_call_size_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying, the 95th-percentile call size within 1% rank error."""
    return sentiment.call_size_threshold(_clean(spark, data_dir), rel_err=0.01)


def flag_large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean quote, parsed sizes and whether either side exceeds the underlying's threshold."""
    f = sentiment.flag_large_trades(_clean(spark, data_dir))
    return f.select(*CONTRACT_COLUMNS, "C_SIZE_NUM", "P_SIZE_NUM", "IsLargeTrade")


# Daily sentiment ----------------------------------------------------------------------------


def put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying and day, total put volume over total call volume."""
    return sentiment.put_call_ratio(_clean(spark, data_dir))


def iv_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying and day, the mean relative call bid-ask spread (the volatility proxy)."""
    return sentiment.iv_proxy(_clean(spark, data_dir))


def large_trade_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying and day, the share of clean quotes flagged as large trades."""
    return sentiment.large_trade_ratio(_clean(spark, data_dir))


def label_market_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct quote date with its market phase."""
    return sentiment.quote_days(_quotes(spark, data_dir), _phases(spark, data_dir))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: per underlying and day, the three indicators and the market phase."""
    return sentiment.daily_sentiment(_clean(spark, data_dir), _phases(spark, data_dir))


def daily_sentiment_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment with each underlying's large-trade threshold taken within 1% rank error."""
    return sentiment.daily_sentiment(_clean(spark, data_dir), _phases(spark, data_dir), rel_err=0.01)


def market_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment over all underlyings pooled, with one market-wide size threshold."""
    return sentiment.daily_sentiment(_clean(spark, data_dir), _phases(spark, data_dir), by=())


def sector_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment pooled per asset class and sector of the underlyings."""
    underlyings = tables.scan_underlyings(spark, f"{data_dir.rstrip('/')}/underlyings.parquet")
    return sentiment.group_daily_sentiment(_clean(spark, data_dir), _phases(spark, data_dir), underlyings)


def enrich_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean quote with its sizes, large-trade flag and its day's sentiment."""
    e = sentiment.enrich_quotes(_clean(spark, data_dir), _phases(spark, data_dir))
    return e.select(*sentiment.ENRICHED_COLUMNS)


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment in ascending date order, then by symbol."""
    return sentiment.order_by_date(daily_sentiment(spark, data_dir))


# Daily features -----------------------------------------------------------------------------


def daily_greeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying and day, nine means of call Greeks, contract terms, spreads and call volume."""
    return features.daily_greeks(_clean(spark, data_dir))


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct underlying prices per underlying and day among clean quotes."""
    return features.daily_prices(_clean(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous observed price and simple return per underlying."""
    return features.daily_returns(features.daily_prices(_clean(spark, data_dir)))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily feature rows: sentiment, returns and Greek means."""
    return features.daily_features(_clean(spark, data_dir), _phases(spark, data_dir))


def repartition_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily features laid out in five partitions, each date in one, for repeatable fits."""
    return features.repartition_by_date(daily_features(spark, data_dir), 5)


# Labels and splits --------------------------------------------------------------------------

STRESS_COLUMNS = [*CONTRACT_COLUMNS, *METRICS, "HighStress"]


def label_high_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote model rows labelled high-stress at the underlying's quote-weighted 75th percentile."""
    days = labels.label_high_stress_days(_model_days(spark, data_dir))
    rows = labels.expand_to_quotes(_clean(spark, data_dir), days.select(SYMBOL, DATE, *METRICS, "HighStress"))
    return rows.select(*STRESS_COLUMNS)


def approx_high_stress_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-stress labels whose threshold may carry 1% rank error.

    The quote-weighted threshold is taken exactly from the daily histogram (zero rank error, so
    within the bound) rather than by sketching every quote row, which would need the quote rows
    joined to their day before the threshold is known.
    """
    return label_high_stress(spark, data_dir)


def label_high_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily rows labelled high-volatility at the underlying's 75th percentile."""
    return labels.label_high_vol(daily_features(spark, data_dir))


def approx_high_vol_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volatility labels with the threshold taken within 1% rank error."""
    out = labels.label_high_vol(daily_features(spark, data_dir), rel_err=0.01)
    return out.select(SYMBOL, DATE, "UNDERLYING_LAST", "IV_Proxy", "HighVol")


def split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled daily rows split into 2020-2021 train and 2022 test."""
    out = labels.split_by_year(label_high_vol(spark, data_dir))
    return out.select(SYMBOL, DATE, "UNDERLYING_LAST", "HighVol", "split")


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote model rows split 80/20 at random (seed 42) for the spread regression."""
    drawn = labels.split_random(_clean(spark, data_dir).select(*CONTRACT_COLUMNS), 0.2, 42)
    days = _model_days(spark, data_dir).select(SYMBOL, DATE, *METRICS)
    rows = labels.expand_to_quotes(drawn, days, extra=["split"])
    return rows.select(*CONTRACT_COLUMNS, *METRICS, "split")


# Exports ------------------------------------------------------------------------------------


def reload_exported_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sentiment as headered CSV and read it back with inferred types."""
    out = fresh_folder(spark, "daily_sentiment_csv")
    sinks.export_csv(daily_sentiment(spark, data_dir), out)
    back = tables.read_csv_inferred(spark, out)
    return tables.conform(back, tables.StructType.fromDDL(jobs.SENTIMENT_DDL))


def export_enriched_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched quotes written as headered CSV and read back."""
    out = fresh_folder(spark, "enriched_quotes")
    sinks.export_csv(enrich_quotes(spark, data_dir), out)
    ddl = (
        "UNDERLYING_SYMBOL string, QUOTE_DATE date, EXPIRE_DATE date, STRIKE float, C_SIZE_NUM bigint, "
        "P_SIZE_NUM bigint, IsLargeTrade int, Put_Call_Ratio double, IV_Proxy double, LTF_Ratio double, "
        "Market_Phase string"
    )
    return tables.read_csv_typed(spark, out, ddl)


def export_sample_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3% sample written as one headered CSV file and read back."""
    out = fresh_folder(spark, "quote_sample")
    sinks.export_single_csv(sample_quotes(spark, data_dir), out)
    return tables.read_csv_typed(spark, out, jobs.SAMPLE_DDL)


# Statistics ---------------------------------------------------------------------------------


def describe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-weighted summary statistics of the three metrics per underlying."""
    return stats.describe_metrics(_weighted_daily(spark, data_dir))


def phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-weighted mean, deviation, minimum and maximum per underlying, phase and metric."""
    return stats.phase_summary(_weighted_daily(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-weighted Pearson correlation of each metric pair per underlying."""
    return stats.metric_correlations(_weighted_daily(spark, data_dir))


def phase_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's metric values with their phase: line-chart data."""
    return stats.phase_series(daily_sentiment(spark, data_dir))


def phase_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per underlying, phase and metric: box-plot data."""
    return stats.phase_box_stats(_weighted_daily(spark, data_dir))


def phase_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying and metric, whether it really differs between market phases."""
    return stats.phase_difference_test(daily_sentiment(spark, data_dir))


# Regimes ------------------------------------------------------------------------------------


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote model rows with their three metrics packed into an ordered vector."""
    days = regimes.assemble_features(_model_days(spark, data_dir)).select(SYMBOL, DATE, "features")
    return labels.expand_to_quotes(_clean(spark, data_dir), days).select(*CONTRACT_COLUMNS, "features")


def _scaler(spark: SparkSession, data_dir: str):
    days = cut_lineage(_model_days(spark, data_dir))
    return days, regimes.Standardizer.fit(days)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote model rows with their metrics centred and scaled over all rows."""
    days, scaler = _scaler(spark, data_dir)
    scaled = scaler.transform(days).select(SYMBOL, DATE, "scaled")
    return labels.expand_to_quotes(_clean(spark, data_dir), scaled).select(*CONTRACT_COLUMNS, "scaled")


def _projected(spark: SparkSession, data_dir: str):
    return regimes.fit_regime_space(_model_days(spark, data_dir))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote model rows projected onto the three principal components of the scaled metrics."""
    projected, _ = _projected(spark, data_dir)
    days = projected.select(SYMBOL, DATE, *METRICS, *regimes.PCS)
    return labels.expand_to_quotes(_clean(spark, data_dir), days).select(*CONTRACT_COLUMNS, *METRICS, *regimes.PCS)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three principal-component loadings of the scaled metrics."""
    _, pca = _projected(spark, data_dir)
    return pca.loadings(spark)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share and running total per principal component."""
    _, pca = _projected(spark, data_dir)
    return pca.explained_variance(spark)


def _regimes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    projected, _ = _projected(spark, data_dir)
    assigned, _ = regimes.kmeans_regimes(projected, k, 1)
    return cut_lineage(assigned)


def kmeans_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote model rows clustered into three regimes in principal-component space."""
    assigned = _regimes(spark, data_dir).select(SYMBOL, DATE, *METRICS, "prediction")
    return labels.expand_to_quotes(_clean(spark, data_dir), assigned).select(SYMBOL, DATE, *METRICS, "prediction")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote model rows per k-means regime."""
    return regimes.cluster_sizes(_regimes(spark, data_dir))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouettes of the market phases taken as clusters, over the metrics and over the PCs."""
    projected, _ = _projected(spark, data_dir)
    (raw, pcs), _ = regimes.cluster_quality(projected, "Market_Phase", [METRICS, regimes.PCS])
    return spark.createDataFrame([(raw, pcs)], "silhouette double, silhouette_pca double")


def wcss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the market phases taken as clusters."""
    projected, _ = _projected(spark, data_dir)
    value = regimes.wcss(projected, "Market_Phase", regimes.PCS)
    return spark.createDataFrame([(value,)], "wcss double")


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouettes and WCSS of k-means fits for k = 2 to 10: elbow and silhouette curves."""
    projected, _ = _projected(spark, data_dir)
    return regimes.kmeans_sweep(projected, range(2, 11), 1)


# Models and evaluation ----------------------------------------------------------------------


def _regression_parts(spark: SparkSession, data_dir: str):
    days = cut_lineage(_model_days(spark, data_dir))
    return labels.train_test(days)


def regress_iv_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of the spread proxy on put/call ratio and large-trade share (2020-2021)."""
    train, _ = _regression_parts(spark, data_dir)
    return models.regression_summary(models.regress_iv_proxy(train), train)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout (2022) R-squared and RMSE of the spread-proxy regression."""
    train, test = _regression_parts(spark, data_dir)
    model = models.regress_iv_proxy(train)
    return evaluation.regression_metrics(models.predict_regression(model, test), "IV_Proxy", weight=WEIGHT)


def logistic_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic model of high stress on two scaled features; 2022 predictions."""
    days = cut_lineage(labels.label_high_stress_days(_model_days(spark, data_dir)))
    train, test = labels.train_test(days)
    scored = cut_lineage(models.logistic_stress(train, test))
    rows = labels.expand_to_quotes(
        labels.in_years(_clean(spark, data_dir), TEST_YEARS), scored.select(SYMBOL, DATE, "HighStress", "probability", "prediction")
    )
    rows = cut_lineage(rows.select(*CONTRACT_COLUMNS, "HighStress", "probability", "prediction"))
    sinks.export_predictions(rows, fresh_folder(spark, "logistic-predictions"), "HighStress", CONTRACT_COLUMNS)
    return rows


def forest_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """300-tree forest for high stress on eight quote-level features; 2022 predictions, written with their AUC."""
    out = fresh_folder(spark, "forest_stress")
    rows = jobs.stress_forest_rows(_clean(spark, data_dir), cut_lineage(_model_days(spark, data_dir)))
    scored, auc = jobs.scored_stress_quotes(stored(rows, "stress-rows"), out)
    jobs.write_report(spark, out, {"test_auc": auc})
    return scored.select(*CONTRACT_COLUMNS, "HighStress", "prediction", "probability")


def stress_forest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-stress forest on weighted daily rows, checked against the one on quote rows."""
    out = fresh_folder(spark, "stress_forest_daily")
    days = jobs.daily_stress_forest_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output
    return days.select(SYMBOL, DATE, "HighStress", WEIGHT, "prediction", "probability")


def _high_vol_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_folder(spark, "forest_high_vol")
    labelled = cut_lineage(features.repartition_by_date(label_high_vol(spark, data_dir)))
    scored, auc = jobs.scored_high_vol_days(labelled, out)
    jobs.write_report(spark, out, {"test_auc": auc})
    return scored


def forest_high_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-tree forest for high-volatility days on fourteen daily features; 2022 predictions, written with their AUC."""
    scored = _high_vol_scored(spark, data_dir)
    return scored.select(SYMBOL, DATE, "UNDERLYING_LAST", "HighVol", "prediction", "probability")


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-volatility forest's predictions written as CSV (probability as a number) and read back."""
    out = fresh_folder(spark, "predictions")
    sinks.export_predictions(_high_vol_scored(spark, data_dir), out, "HighVol")
    ddl = "UNDERLYING_SYMBOL string, QUOTE_DATE date, HighVol int, prediction double, probability double"
    return tables.read_csv_typed(spark, out, ddl)


def forest_high_vol_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve and AUC of the high-volatility forest on its 2022 holdout."""
    return evaluation.roc_with_auc(_high_vol_scored(spark, data_dir), "HighVol", "probability")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the put/call ratio as a stand-in score for the 2022 high-volatility labels."""
    scored = labels.split_by_year(label_high_vol(spark, data_dir)).filter(F.col("split") == "test")
    return evaluation.roc_auc(scored, "HighVol", "Put_Call_Ratio")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive rates of the put/call ratio as a stand-in score for high-volatility days."""
    scored = labels.split_by_year(label_high_vol(spark, data_dir)).filter(F.col("split") == "test")
    return evaluation.roc_curve(scored, "HighVol", "Put_Call_Ratio")


# Jobs ---------------------------------------------------------------------------------------


def daily_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: raw quotes to a written, date-ordered daily sentiment table."""
    out = fresh_folder(spark, "daily_sentiment_job")
    return jobs.daily_sentiment_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output


def quote_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: clean quotes to a seeded 3% sample saved as one file."""
    return jobs.quote_sample_job(spark, quotes_path(data_dir), fresh_folder(spark, "quote_sample_job")).output


def regime_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: PCA, a k-means sweep and written regime assignments."""
    out = fresh_folder(spark, "regime_clustering_job")
    return jobs.regime_clustering_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output


def stress_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: high-stress labels, a logistic model, written predictions and AUC."""
    out = fresh_folder(spark, "stress_logistic_job")
    return jobs.stress_logistic_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output


def stress_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: high-stress labels, a 300-tree forest, written predictions and AUC."""
    out = fresh_folder(spark, "stress_forest_job")
    return jobs.stress_forest_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output


def high_vol_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: daily features, high-volatility labels, a 200-tree forest and AUC."""
    out = fresh_folder(spark, "high_vol_forest_job")
    return jobs.high_vol_forest_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output


def next_day_high_vol_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: forecasts whether an underlying's next day is a high-volatility day, and AUC."""
    out = fresh_folder(spark, "next_day_high_vol_job")
    return jobs.next_day_high_vol_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output


def implied_vs_realized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: at-the-money implied volatility against the volatility realised until expiry."""
    return jobs.implied_vs_realized_job(spark, quotes_path(data_dir), fresh_folder(spark, "implied_vs_realized_job")).output


def sentiment_forward_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: later returns by quintile of each sentiment metric and by market phase."""
    out = fresh_folder(spark, "sentiment_forward_returns_job")
    return jobs.sentiment_forward_returns_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output


def unusual_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: each day's ten contracts traded most heavily against what is usual."""
    return jobs.unusual_activity_job(spark, quotes_path(data_dir), fresh_folder(spark, "unusual_activity_job")).output


def contradictory_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: clean quotes whose prices can't hold beside others of the same chain."""
    return jobs.contradictory_quotes_job(spark, quotes_path(data_dir), fresh_folder(spark, "contradictory_quotes_job")).output


def feature_set_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: AUC of the high-volatility forest with sentiment features only and with all."""
    out = fresh_folder(spark, "feature_set_comparison_job")
    return jobs.feature_set_comparison_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output


def regime_phase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: five market regimes set against the phases of the calendar."""
    out = fresh_folder(spark, "regime_phase_job")
    return jobs.regime_phase_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output


def sentiment_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: quote-weighted statistics and chart data, written out."""
    out = fresh_folder(spark, "sentiment_statistics_job")
    return jobs.sentiment_statistics_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output


def iv_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: random 80/20 split, least squares of the spread proxy, R-squared and RMSE."""
    out = fresh_folder(spark, "iv_regression_job")
    return jobs.iv_regression_job(spark, quotes_path(data_dir), phases_path(data_dir), out).output


# Streams ------------------------------------------------------------------------------------


def stream_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running call and put volume totals per underlying and day from a quote stream."""
    out = fresh_folder(spark, "stream_daily_volumes")
    return streams.stream_daily_volumes(spark, quotes_path(data_dir), f"{out}/table", f"{out}/checkpoint")


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment kept current while quotes arrive as a stream."""
    out = fresh_folder(spark, "stream_daily_sentiment")
    return streams.stream_daily_sentiment(
        spark, quotes_path(data_dir), _phases(spark, data_dir), f"{out}/table", f"{out}/checkpoint"
    )

