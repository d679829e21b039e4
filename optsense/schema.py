"""Column names, the fixed quote layout and the constants shared by every operator."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SYMBOL = "UNDERLYING_SYMBOL"
DATE = "QUOTE_DATE"

# Daily series are keyed by underlying; pass ``by=()`` to pool every underlying.
BY_SYMBOL: tuple[str, ...] = (SYMBOL,)

# The vendor's end-of-day layout, in file order, plus the underlying's symbol.
QUOTE_SCHEMA = StructType(
    [
        StructField("QUOTE_UNIXTIME", LongType()),
        StructField("QUOTE_READTIME", StringType()),
        StructField("QUOTE_DATE", DateType()),
        StructField("QUOTE_TIME_HOURS", FloatType()),
        StructField("UNDERLYING_LAST", FloatType()),
        StructField("EXPIRE_DATE", DateType()),
        StructField("EXPIRE_UNIX", StringType()),
        StructField("DTE", FloatType()),
        StructField("C_DELTA", FloatType()),
        StructField("C_GAMMA", FloatType()),
        StructField("C_VEGA", FloatType()),
        StructField("C_THETA", FloatType()),
        StructField("C_RHO", FloatType()),
        StructField("C_IV", FloatType()),
        StructField("C_VOLUME", FloatType()),
        StructField("C_LAST", FloatType()),
        StructField("C_SIZE", StringType()),
        StructField("C_BID", FloatType()),
        StructField("C_ASK", FloatType()),
        StructField("STRIKE", FloatType()),
        StructField("P_BID", FloatType()),
        StructField("P_ASK", FloatType()),
        StructField("P_SIZE", StringType()),
        StructField("P_LAST", FloatType()),
        StructField("P_DELTA", FloatType()),
        StructField("P_GAMMA", FloatType()),
        StructField("P_VEGA", FloatType()),
        StructField("P_THETA", FloatType()),
        StructField("P_RHO", FloatType()),
        StructField("P_IV", FloatType()),
        StructField("P_VOLUME", FloatType()),
        StructField("STRIKE_DISTANCE", FloatType()),
        StructField("STRIKE_DISTANCE_PCT", FloatType()),
        StructField("UNDERLYING_SYMBOL", StringType()),
    ]
)
QUOTE_COLUMNS: list[str] = [f.name for f in QUOTE_SCHEMA.fields]

PHASE_SCHEMA = StructType(
    [
        StructField("PHASE", StringType()),
        StructField("START_DATE", DateType()),
        StructField("END_DATE", DateType()),
    ]
)

# A quote is complete when these are present (and, for the floats, not NaN).
REQUIRED_COLUMNS: tuple[str, ...] = (
    "QUOTE_DATE",
    "C_BID",
    "C_ASK",
    "P_BID",
    "P_ASK",
    "C_VOLUME",
    "P_VOLUME",
)
PRICE_COLUMNS: tuple[str, ...] = ("C_BID", "C_ASK", "P_BID", "P_ASK")

# The three daily sentiment indicators, in feature-vector order.
METRICS: tuple[str, ...] = ("Put_Call_Ratio", "IV_Proxy", "LTF_Ratio")
SENTIMENT_COLUMNS: list[str] = [SYMBOL, DATE, *METRICS, "Market_Phase"]

# Default market calendar: inclusive date ranges, first match wins, else "Other".
DEFAULT_PHASES: tuple[tuple[str, str, str], ...] = (
    ("Pandemic", "2020-01-01", "2020-12-31"),
    ("Optimism", "2021-01-01", "2021-12-31"),
    ("Correction", "2022-01-01", "2022-12-31"),
)
OTHER_PHASE = "Other"

# Nine daily means: output name -> source expression (SQL over one clean quote).
GREEK_MEANS: tuple[tuple[str, str], ...] = (
    ("avg_delta", "CAST(C_DELTA AS DOUBLE)"),
    ("avg_gamma", "CAST(C_GAMMA AS DOUBLE)"),
    ("avg_vega", "CAST(C_VEGA AS DOUBLE)"),
    ("avg_theta", "CAST(C_THETA AS DOUBLE)"),
    ("avg_strike_pct", "CAST(STRIKE_DISTANCE_PCT AS DOUBLE)"),
    ("avg_DTE", "CAST(DTE AS DOUBLE)"),
    ("avg_C_bidask", "CAST(C_ASK AS DOUBLE) - CAST(C_BID AS DOUBLE)"),
    ("avg_P_bidask", "CAST(P_ASK AS DOUBLE) - CAST(P_BID AS DOUBLE)"),
    ("avg_volume", "CAST(C_VOLUME AS DOUBLE)"),
)
GREEK_COLUMNS: list[str] = [name for name, _ in GREEK_MEANS]
RETURN_COLUMNS: list[str] = ["UNDERLYING_LAST", "prev_price", "daily_return", "abs_return"]
DAILY_FEATURE_COLUMNS: list[str] = [*SENTIMENT_COLUMNS, *RETURN_COLUMNS, *GREEK_COLUMNS]

# Feature lists of the models, in vector order.
REGRESSION_FEATURES: tuple[str, ...] = ("Put_Call_Ratio", "LTF_Ratio")
STRESS_FOREST_FEATURES: tuple[str, ...] = (
    "Put_Call_Ratio",
    "LTF_Ratio",
    "DTE",
    "STRIKE_DISTANCE_PCT",
    "C_VEGA",
    "C_GAMMA",
    "C_DELTA",
    "UNDERLYING_LAST",
)
HIGH_VOL_FEATURES: tuple[str, ...] = (
    "Put_Call_Ratio",
    "LTF_Ratio",
    "UNDERLYING_LAST",
    "daily_return",
    "abs_return",
    "avg_DTE",
    "avg_strike_pct",
    "avg_delta",
    "avg_gamma",
    "avg_theta",
    "avg_vega",
    "avg_C_bidask",
    "avg_P_bidask",
    "avg_volume",
)

# Chronological holdout: train years and test years.
TRAIN_YEARS: tuple[int, ...] = (2020, 2021)
TEST_YEARS: tuple[int, ...] = (2022,)

# Quote rows identify a contract by these columns in quote-grain outputs.
CONTRACT_COLUMNS: list[str] = [SYMBOL, DATE, "EXPIRE_DATE", "STRIKE"]

# Internal: clean-quote count of a day, the weight that makes daily rows stand for quote rows.
WEIGHT = "n_quotes"
