"""Descriptive statistics of the sentiment metrics: summaries, correlations and chart data.

The quote-weighted statistics are computed from daily rows carrying ``n_quotes``: a day's values
repeat once per clean quote, so a weighted statistic over days equals the plain statistic over
quote rows, without joining days back onto quotes. Every group (underlying, phase, metric) holds
at most one row per calendar day, so windows and exact percentiles stay bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optsense.functions.distributions import f_tail
from optsense.functions.quantiles import interpolated_quantiles
from optsense.schema import BY_SYMBOL, DATE, METRICS, OTHER_PHASE, WEIGHT


def metric_rows(
    daily: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS, weight: str | None = WEIGHT
) -> DataFrame:
    """Long form: one row per input row and metric, with ``metric``, ``value`` and weight ``w``."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    base = daily.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics], w.alias("w"))
    return base.unpivot([*keys, "w"], list(metrics), "metric", "value")


def _moments(long: DataFrame, group: Sequence[str], extra: Sequence = ()) -> DataFrame:
    """Weighted count, mean, sample deviation, min and max of ``value`` per group.

    ``extra`` adds further aggregates to the same single aggregation.
    """
    has = F.col("value").isNotNull()
    win = Window.partitionBy(*group)
    wv = F.when(has, F.col("w"))
    with_mean = long.withColumn(
        "_mean", F.sum(wv * F.col("value")).over(win) / F.sum(wv).over(win)
    )
    agg = with_mean.groupBy(*group).agg(
        F.coalesce(F.sum(wv), F.lit(0)).cast("long").alias("n"),
        F.first("_mean", ignorenulls=True).alias("mean"),
        F.sum(wv * (F.col("value") - F.col("_mean")) ** 2).alias("_ss"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *extra,
    )
    std = F.when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(
        F.sqrt(F.col("_ss") / (F.col("n") - 1))
    )
    return agg.withColumn("std", F.when(F.col("n") >= 2, std)).drop("_ss")


def describe_metrics(
    daily: DataFrame,
    by: Sequence[str] = BY_SYMBOL,
    metrics: Sequence[str] = METRICS,
    weight: str | None = WEIGHT,
) -> DataFrame:
    """Per group and metric: n, mean, std (sample), min, interpolated quartiles and max."""
    long = metric_rows(daily, by, metrics, weight)
    group = [*by, "metric"]
    quartiles = interpolated_quantiles(F.col("value"), [0.25, 0.5, 0.75], F.col("w")).alias("_q")
    out = _moments(long, group, [quartiles])
    return out.select(
        *group,
        "n",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def phase_summary(
    daily: DataFrame,
    by: Sequence[str] = BY_SYMBOL,
    metrics: Sequence[str] = METRICS,
    weight: str | None = WEIGHT,
) -> DataFrame:
    """Per group, market phase and metric: mean, std (sample), min and max."""
    long = metric_rows(daily, [*by, "Market_Phase"], metrics, weight)
    group = [*by, "Market_Phase", "metric"]
    return _moments(long, group).select(*group, "mean", "std", "min", "max")


def metric_correlations(
    daily: DataFrame,
    by: Sequence[str] = BY_SYMBOL,
    metrics: Sequence[str] = METRICS,
    weight: str | None = WEIGHT,
) -> DataFrame:
    """Per group, Pearson correlation of each metric pair over pairwise-complete rows.

    NULL with fewer than two such rows or when either metric is constant on them.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    pairs = [
        F.struct(
            F.lit(a).alias("metric_a"),
            F.lit(b).alias("metric_b"),
            F.col(a).cast("double").alias("x"),
            F.col(b).cast("double").alias("y"),
        )
        for i, a in enumerate(metrics)
        for b in metrics[i + 1 :]
    ]
    # One pass over the daily rows: each row becomes one row per metric pair.
    long = daily.select(*by, w.alias("w"), F.explode(F.array(*pairs)).alias("_p")).select(
        *by, "_p.metric_a", "_p.metric_b", "_p.x", "_p.y", "w"
    )
    group = [*by, "metric_a", "metric_b"]
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    wv = F.when(both, F.col("w"))
    win = Window.partitionBy(*group)
    centred = long.withColumn("_mx", F.sum(wv * F.col("x")).over(win) / F.sum(wv).over(win)).withColumn(
        "_my", F.sum(wv * F.col("y")).over(win) / F.sum(wv).over(win)
    )
    dx = F.col("x") - F.col("_mx")
    dy = F.col("y") - F.col("_my")
    agg = centred.groupBy(*group).agg(
        F.sum(wv).alias("_n"),
        F.sum(wv * dx * dy).alias("_sxy"),
        F.sum(wv * dx * dx).alias("_sxx"),
        F.sum(wv * dy * dy).alias("_syy"),
        F.min(F.when(both, F.col("x"))).alias("_x0"),
        F.max(F.when(both, F.col("x"))).alias("_x1"),
        F.min(F.when(both, F.col("y"))).alias("_y0"),
        F.max(F.when(both, F.col("y"))).alias("_y1"),
    )
    defined = (
        (F.col("_n") >= 2) & (F.col("_x0") != F.col("_x1")) & (F.col("_y0") != F.col("_y1"))
    )
    corr = F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))
    return agg.select(*group, F.when(defined, F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))).alias("corr"))


def phase_series(
    daily: DataFrame, by: Sequence[str] = BY_SYMBOL, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Each day's metric values with their phase (each day once), ordered for line charts."""
    long = metric_rows(daily, [*by, DATE, "Market_Phase"], metrics, weight=None)
    return long.select(*by, "metric", DATE, "Market_Phase", "value").orderBy(*by, "metric", DATE)


def phase_box_stats(
    daily: DataFrame,
    by: Sequence[str] = BY_SYMBOL,
    metrics: Sequence[str] = METRICS,
    weight: str | None = WEIGHT,
    whisker: float = 1.5,
) -> DataFrame:
    """Box-plot data per group, phase and metric with at least one value.

    Interpolated quartiles; whiskers are the furthest values within ``whisker`` IQRs of the box;
    ``n_outliers`` counts the values beyond them (repeats counted).
    """
    group = [*by, "Market_Phase", "metric"]
    long = metric_rows(daily, [*by, "Market_Phase"], metrics, weight).filter(
        F.col("value").isNotNull()
    )
    # Quartiles as a window aggregate over the group's rows (one row per day), so the fence
    # counts below need no join back.
    whole = Window.partitionBy(*group)
    q = interpolated_quantiles(F.col("value"), [0.25, 0.5, 0.75], F.col("w")).over(whole)
    ranked = long.withColumn("_q", q).select(
        "*",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - whisker * iqr
    hi = F.col("q3") + whisker * iqr
    v = F.col("value")
    fenced = ranked.groupBy(*group, "q1", "median", "q3").agg(
        F.sum("w").cast("long").alias("n"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), F.col("w"))), F.lit(0)).cast("long").alias("n_outliers"),
    )
    return fenced.select(
        *group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def phase_difference_test(
    daily: DataFrame, by: Sequence[str] = BY_SYMBOL, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Per group and metric, whether its mean differs between market phases (one-way analysis of variance).

    Each day counts once; days outside every phase are left out. ``eta_squared`` is the share of
    the variance that phases explain, and ``p_value`` the probability of an ``f_stat`` at least as
    large if all phase means were equal. They are NULL with fewer than two phases or without
    different values within any phase.
    """
    long = metric_rows(daily.filter(F.col("Market_Phase") != OTHER_PHASE), [*by, "Market_Phase"], metrics, weight=None)
    value = F.col("value")
    phases = long.groupBy(*by, "metric", "Market_Phase").agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("squares"),
        (F.min(value) < F.max(value)).alias("varies"),
    )
    group = Window.partitionBy(*by, "metric")
    grand_mean = F.sum(F.col("n") * F.col("mean")).over(group) / F.sum("n").over(group)
    sums = phases.withColumn("apart", F.col("n") * (F.col("mean") - grand_mean) ** 2).groupBy(*by, "metric").agg(
        F.sum("n").alias("n_days"), F.count_if(F.col("n") > 0).alias("n_phases"), F.sum("apart").alias("_between"),
        F.sum("squares").alias("_within"), F.coalesce(F.bool_or("varies"), F.lit(False)).alias("_varies"),
    )
    between, within = F.col("n_phases") - 1, F.col("n_days") - F.col("n_phases")
    is_defined = (F.col("n_phases") >= 2) & F.col("_varies")
    ratio = F.when(is_defined, F.try_divide(F.col("_between") / between, F.col("_within") / within))
    share = F.when(is_defined, F.try_divide("_between", F.col("_between") + F.col("_within")))
    return sums.select(
        *by, "metric", "n_days", "n_phases", ratio.alias("f_stat"), share.alias("eta_squared"),
        f_tail(ratio, between, within).alias("p_value"),
    )
