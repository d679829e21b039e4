"""Daily closes of the underlyings, and what followed a day: realised volatility and later returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optsense.functions.columns import as_double
from optsense.operators.stats import metric_rows
from optsense.schema import BY_SYMBOL, DATE, METRICS
from optsense.session import stored

#: Squared returns are summed as decimals, so that the difference of two running sums is exact.
_EXACT = "decimal(38,18)"


def daily_closes(clean: DataFrame, by: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """One positive price, ``close``, per group and day: the earliest snapshot's, the lowest if several.

    A restatement of the next morning thus never replaces a day's close.
    """
    price = as_double("UNDERLYING_LAST")
    snapshot = F.struct(F.col("QUOTE_UNIXTIME").isNull().alias("late"), F.col("QUOTE_UNIXTIME").alias("time"), price.alias("close"))
    priced = clean.where((price > 0) & ~F.isnan(price))
    return priced.groupBy(*by, DATE).agg(F.min(snapshot)["close"].alias("close"))


def implied_vs_realized(term_structure: DataFrame, closes: DataFrame, by: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """At-the-money volatility of each day and expiry against how much the price moved until then.

    ``realized_vol`` is annualised over calendar days from the squared log returns of the
    ``n_closes`` after the day, up to the expiry; NULL if there are none. Expiries beyond the
    group's last close are left out. Running sums per group, carried over days without a close,
    turn each period into the difference of two rows; windows hold one group's days.
    """
    in_order = Window.partitionBy(*by).orderBy(DATE)
    move = F.log(F.col("close") / F.lag("close").over(in_order))
    steps = closes.withColumn("_square", F.coalesce(move * move, F.lit(0.0)).cast(_EXACT)).select(
        *by, DATE, F.row_number().over(in_order).alias("_n"), F.sum("_square").over(in_order).alias("_sum"),
        F.coalesce(F.date_sub(F.lead(DATE).over(in_order), 1), F.col(DATE)).alias("_until"),
    )
    steps = stored(steps, "price-moves")
    start = steps.select(*by, DATE, F.col("_n").alias("_n0"), F.col("_sum").alias("_sum0"))
    end = steps.select(*by, F.explode(F.sequence(DATE, "_until")).alias("EXPIRE_DATE"), F.col(DATE).alias("_last"), "_n", "_sum")
    ahead = term_structure.where(F.col("EXPIRE_DATE") > F.col(DATE))
    n = F.col("_n") - F.col("_n0")
    moved = (F.col("_sum") - F.col("_sum0")).cast("double")
    return ahead.join(start, [*by, DATE]).join(end, [*by, "EXPIRE_DATE"]).select(
        *by, DATE, "EXPIRE_DATE", ((F.col("call_iv") + F.col("put_iv")) / 2).alias("implied_vol"), n.cast("long").alias("n_closes"),
        F.when(n > 0, F.sqrt(365 * moved / F.datediff("_last", DATE))).alias("realized_vol"),
    )


def returns_by_sentiment(
    daily: DataFrame, closes: DataFrame, horizons: Sequence[int] = (1, 5, 21), groups: int = 5,
    by: Sequence[str] = BY_SYMBOL, metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Returns after days of low to high sentiment, per metric, market phase, ``quintile`` and horizon.

    A metric's values are ranked within their group over all years; equal ones share a quintile. A
    return runs from the day's close to the one ``horizon`` closes later; days without either are
    left out after the ranking. Windows hold one group's days; results are pooled over groups.
    """
    in_order = Window.partitionBy(*by).orderBy(DATE)
    later = [F.struct(F.lit(h).alias("horizon"), (F.lead("close", h).over(in_order) / F.col("close") - 1).alias("change")) for h in horizons]
    moves = closes.select(*by, DATE, F.array(*later).alias("_moves"))
    values = metric_rows(daily, [*by, DATE, "Market_Phase"], metrics, weight=None).where(F.col("value").isNotNull())
    ranked = Window.partitionBy(*by, "metric")
    upto = F.count(F.lit(1)).over(ranked.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.count(F.lit(1)).over(ranked)
    placed = values.withColumn("quintile", F.ceil(groups * upto / total).cast("int"))
    followed = placed.join(moves, [*by, DATE]).select("metric", "Market_Phase", "quintile", F.explode("_moves").alias("_move"))
    change = F.col("_move.change")
    return followed.where(change.isNotNull()).groupBy("metric", "Market_Phase", "quintile", F.col("_move.horizon").alias("horizon")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg(change).alias("mean_return"), F.avg(F.abs(change)).alias("mean_abs_return"),
        F.avg((change > 0).cast("double")).alias("share_up"),
    )
