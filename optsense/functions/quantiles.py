"""Grouped quantiles that stay distributed.

Values are first collapsed to a (group, value) -> weight histogram with a map-side partial
aggregate, so a hot group shrinks to one row per distinct value before any shuffle. That histogram
is summed by ranges of values, which many tasks share, and only the range that holds a group's
quantile is ranked value by value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optsense.functions.columns import rank_fraction


def exact_quantile(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    p: float,
    weight: str | None = None,
    name: str = "threshold",
    count_name: str = "n_values",
) -> DataFrame:
    """Per group, the smallest value v with at least ``p * n`` of the n values <= v.

    ``weight`` counts a row as that many values (a daily row standing for its quotes). NULL and
    NaN values are ignored; a group without values gets a NULL quantile and a count of 0.
    Returns one row per group of ``df``: the group columns, ``name`` and ``count_name``.
    """
    num, den = rank_fraction(p)
    by = list(by)
    v = F.col(value)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    usable = v.isNotNull() & ~F.isnan(v) if _is_fractional(df, value) else v.isNotNull()
    hist = (
        df.select(*by, F.when(usable, v).alias("_v"), w.alias("_w"))
        .groupBy(*by, "_v")
        .agg(F.sum("_w").alias("_w"))
    )
    if not by:
        return _global_exact_quantile(hist, num, den, name, count_name)
    counted = F.when(F.col("_v").isNotNull(), F.col("_w")).otherwise(F.lit(0))
    ranges = hist.groupBy(*by, _value_range("_v").alias("_range")).agg(F.sum(counted).alias("_n"))
    in_order = Window.partitionBy(*by).orderBy("_range")
    upto = F.sum("_n").over(in_order)
    total = F.sum("_n").over(Window.partitionBy(*by))
    reached = ranges.select(*by, "_range", (upto - F.col("_n")).alias("_before"), upto.alias("_upto"), total.alias("_tot"))
    holds_it = (F.col("_upto") * den >= F.col("_tot") * num) & (F.col("_before") * den < F.col("_tot") * num)
    # a group without values has one range, that of NULL
    chosen = reached.where(holds_it | (F.col("_tot") == 0)).select(*[F.col(c).alias(f"_by_{c}") for c in by], "_range", "_before", "_tot")
    same = _value_range("_v").eqNullSafe(F.col("_range"))
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    upto_value = F.sum(counted).over(Window.partitionBy(*by).orderBy("_v")) + F.col("_before")
    ranked = hist.join(chosen, same).select(*by, "_v", "_tot", upto_value.alias("_cum"))
    reaches = F.col("_v").isNotNull() & (F.col("_cum") * den >= F.col("_tot") * num)
    return ranked.groupBy(*by).agg(
        F.min(F.when(reaches, F.col("_v"))).alias(name),
        F.max("_tot").cast("long").alias(count_name),
    )


def _value_range(value: str) -> Column:
    """The number of the range a value lies in; it never falls as values rise, and is NULL for NULL.

    Ranges are a thousandth wide near zero, and a thousandth of the value further out, so a group
    has some thousands of them however many distinct values it holds.
    """
    v = F.col(value).cast("double")
    return F.signum(v) * F.floor(F.log1p(F.abs(v)) * 1024)


def flag_at_quantile(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    p: float,
    name: str,
    weight: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1 where ``value`` reaches its group's exact p-quantile, else 0.

    The quantile (smallest v with at least p*n values <= v, a row counting ``weight`` times) is
    ranked with windows over each group's rows, so the input is read once and never joined back.
    Meant for daily tables, where a group holds one row per day and price: bounded by the
    calendar, not by the number of quotes.
    """
    num, den = rank_fraction(p)
    v = F.col(value)
    usable = v.isNotNull() & ~F.isnan(v) if _is_fractional(df, value) else v.isNotNull()
    w = F.when(usable, F.col(weight).cast("long") if weight else F.lit(1).cast("long"))
    ordered = Window.partitionBy(*by).orderBy(v.asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*by)
    ranked = df.withColumn("_cum", F.sum(w).over(ordered)).withColumn("_tot", F.sum(w).over(whole))
    reaches = usable & (F.col("_cum") * den >= F.col("_tot") * num)
    marked = ranked.withColumn("_t", F.min(F.when(reaches, v)).over(whole))
    flag = F.when(v >= F.col("_t"), F.lit(1)).otherwise(F.lit(0))
    return marked.withColumn(name, flag).drop("_cum", "_tot", "_t")


def _global_exact_quantile(hist: DataFrame, num: int, den: int, name: str, count_name: str) -> DataFrame:
    """The pooled quantile: rank the histogram with range-wise running totals, not one task."""
    from optsense.functions.running import running_totals
    from optsense.session import cut_lineage

    # The pooled histogram (one row per distinct value) feeds several steps of the ranking;
    # materialise it once instead of recomputing it from the source for each.
    values = cut_lineage(hist.filter(F.col("_v").isNotNull()))
    total = values.agg(F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias(count_name))
    ranked = running_totals(values, "_v", ["_w"])
    picked = ranked.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one"
    )
    reaches = F.col("cum__w") * den >= F.col(count_name) * num
    found = picked.agg(F.min(F.when(reaches, F.col("_v"))).alias(name))
    return found.withColumn("_one", F.lit(1)).join(total.withColumn("_one", F.lit(1)), "_one").drop("_one")


def approx_quantile(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    p: float,
    rel_err: float = 0.01,
    name: str = "threshold",
    count_name: str = "n_values",
) -> DataFrame:
    """Per group, an observed value whose rank lies within ``rel_err * n`` of ``ceil(p * n)``.

    Spark's mergeable sketch is summarised map-side, so a hot group costs no more than a cold one.
    It runs at a hundredth of the error asked for, so small groups keep the bound too.
    """
    if rel_err <= 0:
        return exact_quantile(df, by, value, p, name=name, count_name=count_name)
    v = F.col(value)
    usable = v.isNotNull() & ~F.isnan(v) if _is_fractional(df, value) else v.isNotNull()
    values = F.when(usable, v)
    accuracy = int(math.ceil(100.0 / rel_err))
    return df.groupBy(*by).agg(F.percentile_approx(values, p, accuracy).alias(name), F.count(values).alias(count_name))


def interpolated_quantiles(value: Column, levels: Sequence[float], weight: Column) -> Column:
    """Exact quantiles at ``levels`` as an array, interpolating at position p*(n-1).

    ``weight`` is an integer repeat count per row. The aggregate keeps one counter per distinct
    value of the group, so feed it daily rows (a bounded calendar), not raw quote rows.
    """
    return F.percentile(value, list(levels), weight)


def _is_fractional(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("float", "double")
