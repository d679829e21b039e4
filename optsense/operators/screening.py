"""Screens over whole chains of contracts: unusually heavy trading, and prices that contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optsense.functions.columns import as_double
from optsense.schema import DATE, SYMBOL


def unusual_activity(current: DataFrame, top: int = 10, usual_days: int = 20) -> DataFrame:
    """The ``top`` contracts of each day by volume against what is usual for their underlying.

    ``current`` has one quote per contract and day; its call and put are judged each. Usual is the
    mean volume of all the underlying's calls and puts over its ``usual_days`` latest earlier days;
    without so many, or without volume on them, an underlying isn't judged. Each task ranks its own
    rows of a day first, so only its best ones are shuffled.
    """
    sides = F.array(*[F.struct(F.lit(name).alias("side"), as_double(column).alias("volume")) for name, column in (("call", "C_VOLUME"), ("put", "P_VOLUME"))])
    entries = current.select(SYMBOL, DATE, "EXPIRE_DATE", "STRIKE", F.explode(sides).alias("_e")).select(SYMBOL, DATE, "EXPIRE_DATE", "STRIKE", "_e.*")
    before = Window.partitionBy(SYMBOL).orderBy(DATE).rowsBetween(-usual_days, -1)
    days = entries.groupBy(SYMBOL, DATE).agg(F.sum("volume").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    usual = days.select(
        SYMBOL, DATE, (F.sum("_sum").over(before) / F.sum("_n").over(before)).alias("usual_volume"), F.count(F.lit(1)).over(before).alias("_days")
    ).where((F.col("_days") == usual_days) & (F.col("usual_volume") > 0))
    judged = entries.join(usual.drop("_days"), [SYMBOL, DATE]).withColumn("ratio", F.col("volume") / F.col("usual_volume"))
    ranked = Window.partitionBy(DATE).orderBy(F.desc("ratio"), SYMBOL, "EXPIRE_DATE", "STRIKE", "side")
    return judged.withColumn("activity_rank", F.row_number().over(ranked)).where(F.col("activity_rank") <= top).select(
        DATE, "activity_rank", SYMBOL, "EXPIRE_DATE", "STRIKE", "side", "volume", "usual_volume", "ratio"
    )


def mark_contradictions(clean: DataFrame) -> DataFrame:
    """Clean quotes with ``call_conflict`` and ``put_conflict``: whether their prices can't hold together.

    A chain is the quotes of one underlying, day, expiry and snapshot. A call can't be worth more at
    a higher strike, nor a put at a lower one. So a bid conflicts with any lower ask for an option
    worth at least as much. Asks of 0 are no offers. Running minima of asks and maxima of bids
    along the strikes find both sides without pairing quotes; a window holds one chain.
    """
    chain = Window.partitionBy(SYMBOL, DATE, "EXPIRE_DATE", "QUOTE_UNIXTIME")
    upwards, downwards = (chain.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow) for order in (F.asc("STRIKE"), F.desc("STRIKE")))

    def conflict(bid: str, ask: str, asks_along: Window, bids_along: Window) -> Column:
        offer = F.when(F.col(ask) > 0, F.col(ask))
        overbids = F.col(bid) > F.min(offer).over(asks_along)
        is_overbid = F.max(bid).over(bids_along) > offer
        return F.coalesce(overbids, F.lit(False)) | F.coalesce(is_overbid, F.lit(False))

    return clean.withColumns({
        "call_conflict": conflict("C_BID", "C_ASK", upwards, downwards),
        "put_conflict": conflict("P_BID", "P_ASK", downwards, upwards),
    })
