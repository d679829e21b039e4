"""Daily features: Greek means, distinct prices, returns and the complete daily feature table.

The daily table is built straight from clean quotes: indicators and Greek means come from one
aggregate (one scan, map-side partial sums), and returns from a (symbol, day, price) distinct.
Windows run per underlying over days, so a window partition is bounded by the calendar, not by
the number of quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optsense.functions.columns import as_double, relative_spread
from optsense.operators.sentiment import (
    flag_large_trades,
    label_market_phase,
)
from optsense.schema import (
    BY_SYMBOL,
    DAILY_FEATURE_COLUMNS,
    DATE,
    GREEK_MEANS,
    WEIGHT,
)


def _greek_aggs() -> list:
    return [F.avg(F.expr(expr)).alias(name) for name, expr in GREEK_MEANS]


def daily_greeks(clean: DataFrame, by: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """Per group and day, nine means over clean quotes (NULLs skipped; a NaN makes the mean NaN)."""
    return clean.groupBy(*by, DATE).agg(*_greek_aggs())


def daily_prices(clean: DataFrame, by: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """Distinct (group, day, underlying price) among clean quotes, the price widened to double.

    A day normally has one price; a restated quote can add a second, which gives a second row.
    """
    return clean.select(*by, DATE, F.col("UNDERLYING_LAST").cast("double").alias("UNDERLYING_LAST")).distinct()


def daily_returns(prices: DataFrame, by: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """Previous observed price and simple return per group.

    Rows are ordered by day, then price (NULL first), so a second price on a day refers to the
    first. The return is NULL on a group's first row, with a NULL price or a zero previous price.
    """
    w = Window.partitionBy(*by).orderBy(F.col(DATE).asc(), F.col("UNDERLYING_LAST").asc_nulls_first())
    prev = F.lag("UNDERLYING_LAST").over(w)
    ret = F.try_divide(F.col("UNDERLYING_LAST") - F.col("prev_price"), F.col("prev_price"))
    return (
        prices.withColumn("prev_price", prev)
        .withColumn("daily_return", ret)
        .withColumn("abs_return", F.abs("daily_return"))
    )


def daily_price_rows(
    clean: DataFrame,
    phases: DataFrame,
    by: Sequence[str] = BY_SYMBOL,
    p: float = 0.95,
    rel_err: float = 0.0,
) -> DataFrame:
    """One row per (group, day, underlying price) carrying the day's indicators, Greek means,
    ``n_quotes`` and the price's return, from a single scan of the quotes (plus the threshold).

    A first aggregate per (group, day, price) keeps additive partial sums. Day totals are then
    window sums over the day's price rows, and ``prev_price`` a lag over the group's price rows,
    so no join is needed. Both windows hold one group's days (bounded by the calendar), never its
    quotes.
    """
    flagged = flag_large_trades(clean, by, p, rel_err)
    price = F.col("UNDERLYING_LAST").cast("double").alias("UNDERLYING_LAST")
    spread = relative_spread()
    parts = [
        F.sum(as_double("P_VOLUME")).alias("_put"),
        F.sum(as_double("C_VOLUME")).alias("_call"),
        F.sum(spread).alias("_spread"),
        F.count(spread).alias("_spread_n"),
        F.sum("IsLargeTrade").alias("_large"),
        F.count(F.lit(1)).alias("_n"),
    ]
    for name, expr in GREEK_MEANS:
        parts += [F.sum(F.expr(expr)).alias(f"_{name}"), F.count(F.expr(expr)).alias(f"_{name}_n")]
    per_price = flagged.groupBy(*by, DATE, price).agg(*parts)
    day = Window.partitionBy(*by, DATE)

    def total(c: str):
        return F.sum(c).over(day)

    order = Window.partitionBy(*by).orderBy(F.col(DATE).asc(), F.col("UNDERLYING_LAST").asc_nulls_first())
    rows = per_price.select(
        *by,
        DATE,
        F.try_divide(total("_put"), total("_call")).alias("Put_Call_Ratio"),
        F.try_divide(total("_spread"), total("_spread_n").cast("double")).alias("IV_Proxy"),
        (total("_large") / total("_n")).cast("double").alias("LTF_Ratio"),
        "UNDERLYING_LAST",
        F.lag("UNDERLYING_LAST").over(order).alias("prev_price"),
        *[
            F.try_divide(total(f"_{name}"), total(f"_{name}_n").cast("double")).alias(name)
            for name, _ in GREEK_MEANS
        ],
        total("_n").cast("long").alias(WEIGHT),
    )
    ret = F.try_divide(F.col("UNDERLYING_LAST") - F.col("prev_price"), F.col("prev_price"))
    rows = rows.withColumn("daily_return", ret).withColumn("abs_return", F.abs("daily_return"))
    return label_market_phase(rows, phases)


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column or a NaN in any floating column."""
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = cond & c.isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return df.filter(cond)


def daily_features(
    clean: DataFrame,
    phases: DataFrame,
    by: Sequence[str] = BY_SYMBOL,
    keep_weight: bool = False,
) -> DataFrame:
    """Complete daily rows: sentiment, price returns and Greek means per group and day.

    Returns are taken before incomplete rows drop, so ``prev_price`` may come from a dropped
    day; each group's first price row always drops. A day with two prices gives two rows.
    """
    joined = daily_price_rows(clean, phases, by)
    cols = [*by, *DAILY_FEATURE_COLUMNS[1:]] + ([WEIGHT] if keep_weight else [])
    return complete_rows(joined.select(*cols))


def repartition_by_date(df: DataFrame, n: int = 5) -> DataFrame:
    """Lay rows out in ``n`` partitions, all rows of a quote date together, sorted within each.

    Values are unchanged; the fixed layout makes seeded model fits repeatable.
    """
    order = [DATE, *[c for c in df.columns if c != DATE]]
    return df.repartition(n, DATE).sortWithinPartitions(*order)
