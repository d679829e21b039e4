"""Implied volatility as the vendor quotes it: its term structure, and how well the spread proxy follows it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optsense.functions.columns import as_double, present, relative_spread
from optsense.functions.quantiles import flag_at_quantile
from optsense.schema import BY_SYMBOL, DATE


def atm_term_structure(clean: DataFrame, by: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """At-the-money implied volatility per underlying, day and expiry.

    The quotes whose strike lies nearest to their own underlying price count, all of them if
    several are equally near. Quotes without a price or either volatility are left out. Quotes are
    summed per distance first, so no group of quotes is ranked or joined back.
    """
    keys = [*by, DATE, "EXPIRE_DATE"]
    priced = clean.where(present("UNDERLYING_LAST", True) & present("C_IV", True) & present("P_IV", True))
    distance = F.abs(as_double("STRIKE") - as_double("UNDERLYING_LAST"))
    per_distance = priced.groupBy(*keys, F.coalesce(distance, F.lit(float("nan"))).alias("distance")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(as_double("C_IV")).alias("call"), F.sum(as_double("P_IV")).alias("put")
    )
    nearest = per_distance.groupBy(*keys).agg(F.min_by(F.struct("n", "call", "put"), "distance").alias("atm"))
    return nearest.select(
        *keys,
        F.datediff("EXPIRE_DATE", DATE).alias("days_to_expiry"),
        F.col("atm.n").alias("n_quotes"),
        (F.col("atm.call") / F.col("atm.n")).alias("call_iv"),
        (F.col("atm.put") / F.col("atm.n")).alias("put_iv"),
    )


def volatility_skew(clean: DataFrame, by: Sequence[str] = BY_SYMBOL, delta: float = 0.25) -> DataFrame:
    """How much dearer puts are than calls equally far from the money, per underlying, day and expiry.

    Volatilities are read at a put delta of ``-delta`` and a call delta of ``delta``, on the line
    between the nearest quoted deltas around them, never beyond; quotes of one delta count as their
    mean. Groups that lack either have no row. Each quote only takes part in two grouped sums.
    """
    keys = [*by, DATE, "EXPIRE_DATE"]
    quoted = clean
    for column in ("C_DELTA", "P_DELTA", "C_IV", "P_IV"):
        quoted = quoted.where(present(column, True))
    sides = F.array(*[
        F.struct(F.lit(side).alias("side"), as_double(f"{side}_DELTA").alias("delta"), as_double(f"{side}_IV").alias("iv")) for side in ("P", "C")
    ])
    points = quoted.select(*keys, F.explode(sides).alias("_p")).groupBy(*keys, "_p.side", "_p.delta").agg(F.avg("_p.iv").alias("iv"))
    target = F.when(F.col("side") == "P", F.lit(-delta)).otherwise(F.lit(delta))
    point, at = F.struct("delta", "iv"), F.col("delta")
    around = points.groupBy(*keys, "side").agg(
        F.max(F.when(at <= target, point)).alias("lo"), F.min(F.when(at >= target, point)).alias("hi")
    )
    part = F.try_divide(target - F.col("lo.delta"), F.col("hi.delta") - F.col("lo.delta"))
    value = F.col("lo.iv") + F.coalesce(part, F.lit(0.0)) * (F.col("hi.iv") - F.col("lo.iv"))
    read = around.where("lo is not null and hi is not null").withColumn("iv", value)
    both = read.groupBy(*keys).agg(
        F.max(F.when(F.col("side") == "P", F.col("iv"))).alias("put_iv"), F.max(F.when(F.col("side") == "C", F.col("iv"))).alias("call_iv")
    )
    return both.where("put_iv is not null and call_iv is not null").withColumn("skew", F.col("put_iv") - F.col("call_iv"))


def iv_proxy_check(clean: DataFrame, by: Sequence[str] = BY_SYMBOL, p: float = 0.75) -> DataFrame:
    """Per underlying, how the daily spread proxy compares with the day's mean quoted call volatility.

    Over the days that have both: their number, their correlation (NULL if either is constant),
    and the share of days on which both or neither reach their own ``p``-quantile.
    """
    days = clean.groupBy(*by, DATE).agg(
        F.avg(relative_spread()).alias("proxy"),
        F.avg(F.when(present("C_IV", True), as_double("C_IV"))).alias("quoted"),
    )
    both = F.col("proxy").isNotNull() & F.col("quoted").isNotNull()
    days = days.select(*by, F.when(both, F.col("proxy")).alias("proxy"), F.when(both, F.col("quoted")).alias("quoted"))
    flagged = flag_at_quantile(flag_at_quantile(days, by, "proxy", p, "proxy_high"), by, "quoted", p, "quoted_high")
    corr = F.try_divide(F.covar_pop("proxy", "quoted"), F.stddev_pop("proxy") * F.stddev_pop("quoted"))
    agree = (F.col("proxy_high") == F.col("quoted_high")).cast("double")
    return flagged.groupBy(*by).agg(
        F.count("proxy").alias("n_days"),
        F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"),
        F.avg(F.when(F.col("proxy").isNotNull(), agree)).alias("label_agreement"),
    )
