"""Hand-built quote rows covering cases the generated tables may lack.

The rows are made up for the test: negative, NaN and zero prices, NULL volumes, every size
format, an overflowing size product and days outside the phase calendar.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from optsense.operators import cleaning, features, sentiment
from optsense.schema import QUOTE_SCHEMA
from optsense.sources.tables import conform, scan_phases

NAN = float("nan")

# (date, underlying price, call bid, call ask, call volume, put volume, call size, put size)
EDGE = [
    ("e1", "2020-12-31", 100.0, 1.0, 3.0, 10.0, 30.0, "10x5", "2 x 3"),
    ("e2", "2020-12-31", 100.0, 0.0, 0.0, 10.0, 0.0, "7", "20 x 5"),
    ("e3", "2020-12-31", 100.0, -1.0, 1.0, 10.0, 10.0, "1x1", "1x1"),
    ("e4", "2021-01-04", 110.0, 0.0, 0.5, 0.0, 5.0, "n/a", None),
    ("e5", "2021-01-04", 110.0, 1.0, 2.0, None, 5.0, "1x1", "1x1"),
    ("e6", "2022-12-30", 99.0, 3.0, 1.0, 4.0, 2.0, "2x3x4", "50000x50000"),
    ("e7", "2022-12-30", 99.0, NAN, 1.0, 4.0, 2.0, "1x1", "1x1"),
    ("e8", "2023-01-03", 99.0, 1.0, 1.0, 5.0, 5.0, "1x1", "1x1"),
]


@pytest.fixture(scope="module")
def edge_quotes(spark):
    rows = [
        (dt.date.fromisoformat(d), p, cb, ca, cv, pv, cs, ps, 1.0, 2.0, "EDGE")
        for _, d, p, cb, ca, cv, pv, cs, ps in EDGE
    ]
    df = spark.createDataFrame(
        rows,
        "QUOTE_DATE date, UNDERLYING_LAST double, C_BID double, C_ASK double, C_VOLUME double, "
        "P_VOLUME double, C_SIZE string, P_SIZE string, P_BID double, P_ASK double, UNDERLYING_SYMBOL string",
    )
    return conform(df, QUOTE_SCHEMA).withColumn("EXPIRE_DATE", F.col("QUOTE_DATE")).withColumn(
        "STRIKE", F.lit(100.0).cast("float")
    )


def test_cleaning_drops_negative_nan_and_missing(edge_quotes):
    clean = cleaning.clean_quotes(edge_quotes)
    assert clean.count() == 5
    reasons = {
        r["C_SIZE"] + str(r["C_BID"]): r["reason"]
        for r in cleaning.quarantine_invalid_quotes(edge_quotes).collect()
    }
    assert sorted(reasons.values()) == ["incomplete", "incomplete", "negative_price"]


def test_sizes_spread_and_flags(edge_quotes):
    clean = cleaning.clean_quotes(edge_quotes)
    t = sentiment.call_size_threshold(clean).first()
    # Call sizes 50, 7, NULL, 2, 1: the smallest v with at least 95% of 4 sizes <= v is 50.
    assert t["threshold"] == 50 and t["n_sizes"] == 4
    rows = {
        r["QUOTE_DATE"].isoformat() + r["C_SIZE"]: r
        for r in sentiment.with_spread(sentiment.flag_large_trades(clean)).collect()
    }
    e1 = rows["2020-12-3110x5"]
    assert (e1["C_SIZE_NUM"], e1["P_SIZE_NUM"], e1["IsLargeTrade"], e1["Rel_Spread"]) == (50, 6, 0, 1.0)
    e2 = rows["2020-12-317"]
    assert (e2["C_SIZE_NUM"], e2["P_SIZE_NUM"], e2["IsLargeTrade"], e2["Rel_Spread"]) == (7, 100, 1, None)
    e4 = rows["2021-01-04n/a"]
    assert (e4["C_SIZE_NUM"], e4["P_SIZE_NUM"], e4["IsLargeTrade"], e4["Rel_Spread"]) == (None, None, 0, 2.0)
    e6 = rows["2022-12-302x3x4"]
    assert (e6["C_SIZE_NUM"], e6["P_SIZE_NUM"], e6["IsLargeTrade"], e6["Rel_Spread"]) == (2, 2_500_000_000, 1, -1.0)


def test_daily_values(spark, edge_quotes):
    clean = cleaning.clean_quotes(edge_quotes)
    daily = sentiment.daily_sentiment(clean, scan_phases(spark))
    got = {r["QUOTE_DATE"].isoformat(): r for r in daily.collect()}
    expected = {
        "2020-12-31": (1.5, 1.0, 0.5, "Pandemic"),
        "2021-01-04": (None, 2.0, 0.0, "Optimism"),
        "2022-12-30": (0.5, -1.0, 1.0, "Correction"),
        "2023-01-03": (1.0, 0.0, 0.0, "Other"),
    }
    assert set(got) == set(expected)
    for day, values in expected.items():
        r = got[day]
        assert (r["Put_Call_Ratio"], r["IV_Proxy"], r["LTF_Ratio"], r["Market_Phase"]) == values
    returns = {
        r["QUOTE_DATE"].isoformat(): r["daily_return"]
        for r in features.daily_returns(features.daily_prices(clean)).collect()
    }
    assert returns["2020-12-31"] is None
    assert math.isclose(returns["2021-01-04"], 0.1)
    assert math.isclose(returns["2022-12-30"], -0.1)
    assert returns["2023-01-03"] == 0.0


@pytest.mark.parametrize(
    "text,value",
    [
        ("10 x 5", 50),
        ("7", 7),
        ("2x3x4", 2),
        ("12 x", None),
        ("3 X 4", None),
        ("17.5 x 2", None),
        ("", None),
        (" 12 x 40 ", 480),
        ("+3x-2", -6),
        ("9223372036854775807 x 2", None),
        (None, None),
    ],
)
def test_parse_size_cases(spark, text, value):
    from optsense.functions.columns import parsed_size

    df = spark.createDataFrame([(text,)], "C_SIZE string")
    assert df.select(parsed_size("C_SIZE").alias("v")).first()["v"] == value


def test_overlapping_phases_take_the_earliest_start(spark):
    phases = spark.createDataFrame(
        [("Late", dt.date(2021, 6, 1), dt.date(2021, 12, 31)), ("Early", dt.date(2021, 1, 1), dt.date(2021, 6, 30))],
        "PHASE string, START_DATE date, END_DATE date",
    )
    days = spark.createDataFrame(
        [(dt.date(2021, 6, 15),), (dt.date(2021, 7, 1),), (dt.date(2020, 7, 1),)], "QUOTE_DATE date"
    )
    got = {r["QUOTE_DATE"].isoformat(): r["Market_Phase"] for r in sentiment.label_market_phase(days, phases).collect()}
    assert got == {"2021-06-15": "Early", "2021-07-01": "Late", "2020-07-01": "Other"}
