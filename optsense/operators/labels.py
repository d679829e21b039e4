"""Model inputs: quote model rows, high-stress and high-volatility labels, and holdout splits.

Quote model rows repeat each day's indicators once per clean quote. Every statistic over them is
therefore a statistic over daily rows weighted by ``n_quotes``; the thresholds below are computed
that way, on the daily table, and expanded to quote rows only for output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optsense.functions.quantiles import approx_quantile, exact_quantile, flag_at_quantile
from optsense.schema import (
    BY_SYMBOL,
    CONTRACT_COLUMNS,
    DATE,
    METRICS,
    TEST_YEARS,
    TRAIN_YEARS,
    WEIGHT,
)
from optsense.session import cut_lineage, stored


def model_days(daily: DataFrame) -> DataFrame:
    """Daily rows whose three indicators are all present: the days of the quote model rows."""
    cond = F.lit(True)
    for m in METRICS:
        cond = cond & F.col(m).isNotNull()
    return daily.filter(cond)


def expand_to_quotes(
    clean: DataFrame,
    daily: DataFrame,
    by: Sequence[str] = BY_SYMBOL,
    extra: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Attach daily rows to the clean quotes of their day: one output row per clean quote.

    The daily side is stored first, so the planner knows its true size: it broadcasts a small one
    without shuffling the quotes, and otherwise shuffles both sides, splitting skewed keys.
    """
    keys = [*by, DATE]
    quote_cols = list(dict.fromkeys([*CONTRACT_COLUMNS, *by, *extra]))
    return clean.select(*quote_cols).join(stored(daily, "daily"), keys, how)


def _threshold(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    p: float,
    rel_err: float,
    weight: str | None,
) -> DataFrame:
    if rel_err > 0:
        if weight is not None:
            raise ValueError("sketch quantiles take unweighted rows")
        return approx_quantile(df, by, value, p, rel_err, name="_t")
    return exact_quantile(df, by, value, p, weight=weight, name="_t")


def _label(
    df: DataFrame, thresholds: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    t = thresholds.select(*by, "_t")
    if by:
        joined = df.join(F.broadcast(t), list(by), "left")
    else:
        one = F.lit(1).alias("_k")
        joined = df.withColumn("_k", F.lit(1)).join(
            F.broadcast(t.select("*", one)), "_k", "left"
        ).drop("_k")
    flag = F.when(F.col(value) >= F.col("_t"), F.lit(1)).otherwise(F.lit(0))
    return joined.withColumn(name, flag).drop("_t")


def label_high_stress_days(
    days: DataFrame,
    by: Sequence[str] = BY_SYMBOL,
    p: float = 0.75,
    rel_err: float = 0.0,
    threshold: DataFrame | None = None,
) -> DataFrame:
    """``HighStress`` per model day: 1 when ``IV_Proxy`` reaches its group's p-quantile.

    The quantile is quote-weighted (each day counts ``n_quotes`` times), exactly as over the quote
    model rows, and uses all years. ``threshold`` (by-columns and ``_t``) may be supplied.
    For ``rel_err`` > 0 the sketch runs over the expanded quote rows instead (see
    ``approx_high_stress_labels``).
    """
    if threshold is None:
        return flag_at_quantile(days, by, "IV_Proxy", p, "HighStress", weight=WEIGHT)
    return _label(days, threshold, by, "IV_Proxy", "HighStress")


def label_high_vol(
    features: DataFrame, by: Sequence[str] = BY_SYMBOL, p: float = 0.75, rel_err: float = 0.0
) -> DataFrame:
    """``HighVol``: 1 when ``IV_Proxy`` reaches its group's p-quantile over complete daily rows.

    Each daily row counts once; all years, the test year included, set the threshold.
    """
    if rel_err <= 0:
        return flag_at_quantile(features, by, "IV_Proxy", p, "HighVol")
    # The sketch, its small-group fallback and the labelling all read the daily rows:
    # materialise them once (a table of underlyings x days).
    features = cut_lineage(features)
    threshold = _threshold(features, by, "IV_Proxy", p, rel_err, None)
    return _label(features, threshold, by, "IV_Proxy", "HighVol")


def label_next_day(labelled: DataFrame, label: str = "HighVol", name: str = "NextHighVol", by: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """Add ``next_date``, the group's next later date among these rows, and ``name``, its ``label``.

    All rows of a day carry the same label. Rows of a group's last day are dropped. The window
    holds one group's daily rows, latest first, so the nearest later day is the last one before a row.
    """
    later = Window.partitionBy(*by).orderBy(-F.unix_date(DATE)).rangeBetween(Window.unboundedPreceding, -1)
    following = labelled.withColumn("_next", F.last(F.struct(F.col(DATE).alias("day"), F.col(label).alias("label"))).over(later))
    return following.filter(F.col("_next").isNotNull()).select(
        *labelled.columns, F.col("_next.day").alias("next_date"), F.col("_next.label").alias(name)
    )


def in_years(df: DataFrame, years: Sequence[int], date: str = DATE) -> DataFrame:
    """Rows whose ``date`` lies in ``years``; the whole span reaches the scan as a date range."""
    first, last = f"{min(years):04d}-01-01", f"{max(years):04d}-12-31"
    spanned = df.filter(F.col(date).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return spanned.filter(F.year(date).isin(list(years)))


def split_by_year(
    df: DataFrame,
    train: Sequence[int] = TRAIN_YEARS,
    test: Sequence[int] = TEST_YEARS,
) -> DataFrame:
    """Add ``split``: 'train' or 'test' by the quote date's year; other years are dropped."""
    year = F.year(DATE)
    split = F.when(year.isin(list(train)), F.lit("train")).when(year.isin(list(test)), F.lit("test"))
    return df.withColumn("split", split).filter(F.col("split").isNotNull())


def train_test(
    df: DataFrame, train: Sequence[int] = TRAIN_YEARS, test: Sequence[int] = TEST_YEARS
) -> tuple[DataFrame, DataFrame]:
    """The chronological holdout as two frames (train years, test years)."""
    return in_years(df, train), in_years(df, test)


def split_random(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: each row (each repeat separately) is 'test' with ``test_fraction``.

    Draw it on rows read straight from the source (before any shuffle), so the same input, seed
    and layout repeat the split; the column is evaluated once per row.
    """
    return df.withColumn(
        "split", F.when(F.rand(seed) < test_fraction, F.lit("test")).otherwise(F.lit("train"))
    )


def drop_incomplete_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL or NaN among ``features`` (before assembling a vector)."""
    return df.filter(_all_present(df, features))


def _all_present(df: DataFrame, columns: Sequence[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if df.schema[c].dataType.typeName() in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    return cond
