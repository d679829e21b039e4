"""Daily sentiment: put/call ratio, spread proxy, large-trade share and market phase.

Plan shape of the flagship (``daily_sentiment``):

1. Per-underlying call-size thresholds come from a (symbol, size) histogram built with a map-side
   partial aggregate; only that histogram is ranked. The result has one row per underlying, a
   size bounded by the underlyings dimension, so it is broadcast.
2. One scan of the clean quotes joins the broadcast thresholds, flags large trades and
   partially aggregates per (symbol, day) in the same codegen stage. Only one partial row per
   day and task crosses the network, so a hot underlying is no harder than a cold one.
3. The market phase comes from a date -> phase map expanded from the phase calendar (one row per
   calendar day it covers) and joined by date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optsense.functions.columns import as_double, mid_price, parsed_size, relative_spread
from optsense.functions.quantiles import approx_quantile, exact_quantile
from optsense.schema import BY_SYMBOL, CONTRACT_COLUMNS, DATE, METRICS, OTHER_PHASE, WEIGHT
from optsense.session import stored

_KEY = "_k"


def with_spread(q: DataFrame) -> DataFrame:
    """Add call ``MidPrice`` and ``Rel_Spread`` = (ask - bid) / mid, in double."""
    return q.withColumn("MidPrice", mid_price()).withColumn("Rel_Spread", relative_spread())


def with_sizes(q: DataFrame) -> DataFrame:
    """Add ``C_SIZE_NUM`` and ``P_SIZE_NUM``, the parsed call and put trade sizes."""
    return q.withColumn("C_SIZE_NUM", parsed_size("C_SIZE")).withColumn(
        "P_SIZE_NUM", parsed_size("P_SIZE")
    )


def call_size_threshold(
    q: DataFrame, by: Sequence[str] = BY_SYMBOL, p: float = 0.95, rel_err: float = 0.0
) -> DataFrame:
    """Per group, the p-quantile of parsed call size that defines a large trade.

    ``rel_err`` 0 gives the exact quantile (smallest v with at least p*n sizes <= v); a positive
    value gives a sketch-based one within that rank error. Returns by-columns, ``threshold``
    (bigint, NULL without readable sizes) and ``n_sizes``.
    """
    sized = q if "C_SIZE_NUM" in q.columns else with_sizes(q)
    sized = sized.select(*by, "C_SIZE_NUM")
    if rel_err > 0:
        t = approx_quantile(sized, by, "C_SIZE_NUM", p, rel_err, count_name="n_sizes")
    else:
        t = exact_quantile(sized, by, "C_SIZE_NUM", p, count_name="n_sizes")
    return t.withColumn("threshold", F.col("threshold").cast("long"))


def _join_small(big: DataFrame, small: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join a table with one row per group (bounded by the groups) by broadcast."""
    if by:
        return big.join(F.broadcast(small), list(by), "left")
    return big.withColumn(_KEY, F.lit(1)).join(
        F.broadcast(small.withColumn(_KEY, F.lit(1))), _KEY, "left"
    ).drop(_KEY)


def flag_large_trades(
    q: DataFrame,
    by: Sequence[str] = BY_SYMBOL,
    p: float = 0.95,
    rel_err: float = 0.0,
    thresholds: DataFrame | None = None,
    keep_threshold: bool = False,
) -> DataFrame:
    """Add parsed sizes and ``IsLargeTrade``: 1 when either side is above the group's threshold.

    The threshold is taken from call sizes only and applied to both sides. A NULL side never
    flags; without a threshold the flag is 0. ``thresholds`` may be supplied (by-columns and
    ``threshold``) to reuse one computed elsewhere.
    """
    sized = with_sizes(q)
    if thresholds is None:
        thresholds = call_size_threshold(sized, by, p, rel_err)
    joined = _join_small(sized, thresholds.select(*by, "threshold"), by)
    t = F.col("threshold")
    large = t.isNotNull() & ((F.col("C_SIZE_NUM") > t) | (F.col("P_SIZE_NUM") > t))
    out = joined.withColumn("IsLargeTrade", F.when(large, F.lit(1)).otherwise(F.lit(0)))
    return out if keep_threshold else out.drop("threshold")


def daily_indicators(
    flagged: DataFrame, by: Sequence[str] = BY_SYMBOL, extra_aggs: Sequence = ()
) -> DataFrame:
    """Per group and day: the three indicators and the clean-quote count ``n_quotes``.

    ``extra_aggs`` adds further per-day aggregates to the same single pass.
    """
    return flagged.groupBy(*by, DATE).agg(
        F.try_divide(F.sum(as_double("P_VOLUME")), F.sum(as_double("C_VOLUME"))).alias(
            "Put_Call_Ratio"
        ),
        F.avg(relative_spread()).alias("IV_Proxy"),
        F.avg("IsLargeTrade").cast("double").alias("LTF_Ratio"),
        F.count(F.lit(1)).alias(WEIGHT),
        *extra_aggs,
    )


def put_call_ratio(clean: DataFrame, by: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """Per group and day: total put volume / total call volume, NULL when calls sum to 0."""
    return clean.groupBy(*by, DATE).agg(
        F.try_divide(F.sum(as_double("P_VOLUME")), F.sum(as_double("C_VOLUME"))).alias(
            "Put_Call_Ratio"
        )
    )


def iv_proxy(clean: DataFrame, by: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """Per group and day: mean relative call spread, skipping quotes with a zero mid price."""
    return clean.groupBy(*by, DATE).agg(F.avg(relative_spread()).alias("IV_Proxy"))


def large_trade_ratio(
    clean: DataFrame, by: Sequence[str] = BY_SYMBOL, p: float = 0.95, rel_err: float = 0.0
) -> DataFrame:
    """Per group and day: flagged quotes / all clean quotes (unreadable sizes count as unflagged)."""
    flagged = flag_large_trades(clean, by, p, rel_err)
    return flagged.groupBy(*by, DATE).agg(F.avg("IsLargeTrade").cast("double").alias("LTF_Ratio"))


def phase_calendar(phases: DataFrame) -> DataFrame:
    """Date -> phase map: one row per calendar day any phase covers.

    Ranges are inclusive; where phases overlap, the one starting earliest wins (then the smaller
    name). Its size is bounded by the calendar span, not by the data, so it is broadcast.
    """
    days = phases.filter(F.col("START_DATE") <= F.col("END_DATE")).select(
        "PHASE",
        "START_DATE",
        F.explode(F.sequence("START_DATE", "END_DATE")).alias(DATE),
    )
    return days.groupBy(DATE).agg(
        F.min_by("PHASE", F.struct("START_DATE", "PHASE")).alias("Market_Phase")
    )


def label_market_phase(df: DataFrame, phases: DataFrame, default: str = OTHER_PHASE) -> DataFrame:
    """Add ``Market_Phase`` to rows carrying a ``QUOTE_DATE``; days outside every phase get ``default``."""
    labelled = df.join(F.broadcast(phase_calendar(phases)), DATE, "left")
    return labelled.withColumn("Market_Phase", F.coalesce("Market_Phase", F.lit(default)))


def quote_days(q: DataFrame, phases: DataFrame) -> DataFrame:
    """One row per distinct non-null quote date with its market phase."""
    days = q.select(DATE).filter(F.col(DATE).isNotNull()).distinct()
    return label_market_phase(days, phases).select(DATE, "Market_Phase")


def daily_sentiment(
    clean: DataFrame,
    phases: DataFrame,
    by: Sequence[str] = BY_SYMBOL,
    p: float = 0.95,
    rel_err: float = 0.0,
    keep_weight: bool = False,
) -> DataFrame:
    """Per group and day: ``Put_Call_Ratio``, ``IV_Proxy``, ``LTF_Ratio`` and ``Market_Phase``.

    Days with NULL indicators are kept. ``keep_weight`` also returns ``n_quotes``, the day's
    clean-quote count, which lets daily rows stand for quote rows in weighted statistics.
    """
    daily = daily_indicators(flag_large_trades(clean, by, p, rel_err), by)
    out = label_market_phase(daily, phases)
    cols = [*by, DATE, *METRICS, "Market_Phase"] + ([WEIGHT] if keep_weight else [])
    return out.select(*cols)


def enrich_quotes(
    clean: DataFrame,
    phases: DataFrame,
    by: Sequence[str] = BY_SYMBOL,
    p: float = 0.95,
    rel_err: float = 0.0,
    daily: DataFrame | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Every clean quote with its sizes, large-trade flag and its day's indicators and phase.

    The row count equals the clean-quote count. The daily aggregate carries each group's
    call-size threshold, so the quote side flags large trades after the join and the threshold
    is computed once. The daily side is stored first, so the planner knows its true size and shuffles
    the quotes only if it is too large to broadcast. ``extra`` keeps
    further quote columns (features of the quote-level models).
    """
    keys = [*by, DATE]
    quotes = with_sizes(clean).select(
        *dict.fromkeys([*CONTRACT_COLUMNS, *by, *extra]), "C_SIZE_NUM", "P_SIZE_NUM"
    )
    if daily is None:
        flagged = flag_large_trades(clean, by, p, rel_err, keep_threshold=True)
        carried = [F.max("threshold").alias("_threshold")]
        daily = label_market_phase(daily_indicators(flagged, by, carried), phases)
        daily = stored(daily.select(*keys, *METRICS, "Market_Phase", "_threshold"), "daily")
        joined = quotes.join(daily, keys, "left")
        t = F.col("_threshold")
        large = t.isNotNull() & ((F.col("C_SIZE_NUM") > t) | (F.col("P_SIZE_NUM") > t))
        flag = F.when(large, F.lit(1)).otherwise(F.lit(0))
        return joined.withColumn("IsLargeTrade", flag).drop("_threshold").select(
            *quotes.columns, "IsLargeTrade", *METRICS, "Market_Phase"
        )
    flagged = flag_large_trades(clean, by, p, rel_err).select(*quotes.columns, "IsLargeTrade")
    return flagged.join(stored(daily.select(*keys, *METRICS, "Market_Phase"), "daily"), keys, "left")


def group_daily_sentiment(
    clean: DataFrame,
    phases: DataFrame,
    underlyings: DataFrame,
    groups: Sequence[str] = ("ASSET_CLASS", "SECTOR"),
    p: float = 0.95,
) -> DataFrame:
    """Daily sentiment pooled over the underlyings of each group (default: asset class, sector).

    Large trades are judged against each underlying's own call-size threshold, then quotes pool
    into their group. The underlyings dimension (one row per symbol) is broadcast; quotes whose
    symbol it lacks fall in the NULL group. Adds the group's quoting underlyings and quotes.
    """
    flagged = flag_large_trades(clean, BY_SYMBOL, p)
    dims = underlyings.select(F.col("SYMBOL").alias("UNDERLYING_SYMBOL"), *groups)
    tagged = flagged.join(F.broadcast(dims), "UNDERLYING_SYMBOL", "left")
    daily = daily_indicators(
        tagged, list(groups), [F.count_distinct("UNDERLYING_SYMBOL").alias("n_underlyings")]
    )
    out = label_market_phase(daily, phases)
    return out.select(*groups, DATE, "n_underlyings", WEIGHT, *METRICS, "Market_Phase")


ENRICHED_COLUMNS = [
    *CONTRACT_COLUMNS,
    "C_SIZE_NUM",
    "P_SIZE_NUM",
    "IsLargeTrade",
    *METRICS,
    "Market_Phase",
]


def order_by_date(df: DataFrame, by: Sequence[str] = BY_SYMBOL) -> DataFrame:
    """Sort globally by ascending quote date, then by the group columns (byte order)."""
    return df.orderBy(DATE, *by)
