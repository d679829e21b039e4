"""Phase differences, next-day labels, forecasts and the daily stress forest, against plain versions."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from optsense.functions.distributions import incomplete_beta
from optsense.operators.labels import label_next_day
from optsense.operators.stats import phase_difference_test
from optsense.plans import catalog, jobs
from optsense.schema import HIGH_VOL_FEATURES, METRICS

SYMBOL, DATE = "UNDERLYING_SYMBOL", "QUOTE_DATE"


def _auc(label, score, weight=None) -> float:
    weight = np.ones(len(label)) if weight is None else np.asarray(weight, float)
    label, score = np.asarray(label), np.asarray(score)
    pos, neg = label == 1, label == 0
    wins = (score[pos][:, None] > score[neg]) + 0.5 * (score[pos][:, None] == score[neg])
    return float((wins * weight[pos][:, None] * weight[neg]).sum() / (weight[pos].sum() * weight[neg].sum()))


def _report(spark, out: str) -> dict[str, str]:
    return {r["name"]: r["value"] for r in spark.read.option("header", True).csv(f"{out}/report").collect()}


@pytest.mark.parametrize("f", [1e-9, 0.03, 0.9, 1.7, 40.0, 5e4])
def test_tail_of_the_f_distribution(f):
    for d in (1, 2, 9, 700, 100_000):
        two = incomplete_beta(d / 2, 1.0, d / (d + 2 * f))
        assert math.isclose(two, math.exp(-d / 2 * math.log1p(2 * f / d)), abs_tol=1e-10)
    assert math.isclose(incomplete_beta(0.5, 0.5, 1 / (1 + f)), 1 - 2 / math.pi * math.atan(math.sqrt(f)), abs_tol=1e-10)
    x, t = 1 / (1 + f), np.linspace(0, 1, 2_000_001)
    for a, b in ((2.5, 4.0), (30.0, 3.5)):
        density = t ** (a - 1) * (1 - t) ** (b - 1)
        area = np.trapezoid(np.where(t <= x, density, 0), t) / np.trapezoid(density, t)
        assert math.isclose(incomplete_beta(a, b, x), area, abs_tol=2e-5)


def _plain_test(groups: list[np.ndarray]) -> tuple:
    groups = [g for g in groups if len(g)]
    n = sum(map(len, groups))
    if len(groups) < 2 or all(g.min() == g.max() for g in groups):
        return n, len(groups), None, None
    everything = np.concatenate(groups)
    within = sum(((g - g.mean()) ** 2).sum() for g in groups)
    between = ((everything - everything.mean()) ** 2).sum() - within
    return n, len(groups), between / (len(groups) - 1) / (within / (n - len(groups))), between / (between + within)


def test_phase_differences(spark, small_dir):
    daily = catalog.daily_sentiment(spark, small_dir).toPandas()
    daily = daily[daily["Market_Phase"] != "Other"]
    found = {(r[SYMBOL], r["metric"]): r for r in catalog.phase_difference_test(spark, small_dir).collect()}
    assert set(found) == {(s, m) for s in set(daily[SYMBOL]) for m in METRICS}
    for (symbol, metric), r in found.items():
        days = daily[daily[SYMBOL] == symbol]
        n, phases, f_stat, eta = _plain_test([g[metric].dropna().to_numpy(float) for _, g in days.groupby("Market_Phase")])
        assert (r["n_days"], r["n_phases"]) == (n, phases)
        if f_stat is None:
            assert r["f_stat"] is None and r["eta_squared"] is None and r["p_value"] is None
            continue
        assert math.isclose(r["f_stat"], f_stat, rel_tol=1e-6, abs_tol=1e-9) and math.isclose(r["eta_squared"], eta, rel_tol=1e-6, abs_tol=1e-9)
        if phases == 3:  # two degrees of freedom between phases have a closed form
            assert math.isclose(r["p_value"], (1 + 2 * f_stat / (n - 3)) ** (-(n - 3) / 2), abs_tol=1e-6)


def test_phase_differences_ignore_the_scale(spark):
    # Made-up days: A differs between phases, B never varies within one, C has one phase.
    rows = [("A", p, i % 5 + 3.0 * (p == "x")) for p in "xyz" for i in range(12)]
    rows += [("B", p, 1.0 + (p == "x")) for p in "xy" for _ in range(3)] + [("C", "x", float(i)) for i in range(4)]
    rows += [("A", "Other", 99.0), ("C", "x", None), ("C", "y", None)]
    days = spark.createDataFrame(rows, "g string, Market_Phase string, v double")
    plain = {r["g"]: r for r in phase_difference_test(days, ["g"], ["v"]).collect()}
    scaled = {r["g"]: r for r in phase_difference_test(days.withColumn("v", F.col("v") * 1e-7), ["g"], ["v"]).collect()}
    assert plain["A"]["n_days"] == 36 and plain["A"]["p_value"] < 1e-4
    assert all(math.isclose(plain["A"][c], scaled["A"][c], rel_tol=1e-9) for c in ("f_stat", "eta_squared", "p_value"))
    assert [(r["n_days"], r["n_phases"], r["f_stat"], r["p_value"]) for r in (plain["B"], plain["C"])] == [(6, 2, None, None), (4, 1, None, None)]


def test_next_day_is_the_next_one_with_rows(spark):
    day = lambda n: datetime.date(2021, 12, n)
    rows = [("A", day(1), 1.0, 0), ("A", day(1), 2.0, 0), ("A", day(4), 1.0, 1), ("A", day(5), 1.0, 0), ("B", day(2), 1.0, 1)]
    labelled = spark.createDataFrame(rows, f"{SYMBOL} string, {DATE} date, price double, HighVol int")
    found = sorted(tuple(r) for r in label_next_day(labelled).collect())
    assert found == [
        ("A", day(1), 1.0, 0, day(4), 1), ("A", day(1), 2.0, 0, day(4), 1), ("A", day(4), 1.0, 1, day(5), 0),
    ]


def test_next_day_forecast(spark, small_dir, tmp_path):
    paths = catalog.quotes_path(small_dir), catalog.phases_path(small_dir)
    labelled = catalog.label_high_vol(spark, small_dir)
    # The features a row is judged by are those of its own day.
    key = [SYMBOL, DATE, "UNDERLYING_LAST"]
    columns = list(dict.fromkeys([*key, *HIGH_VOL_FEATURES, "HighVol"]))
    following = label_next_day(labelled)
    assert following.select(*columns).exceptAll(labelled.select(*columns)).count() == 0
    assert not {"next_date", "NextHighVol"} & set(HIGH_VOL_FEATURES)

    first = jobs.next_day_high_vol_job(spark, *paths, str(tmp_path))
    got = first.output.toPandas()
    expected = following.filter("year(QUOTE_DATE) = 2022 and year(next_date) = 2022").select(*key, "next_date", "HighVol", "NextHighVol").toPandas()
    order = lambda df: df[[*key, "next_date", "HighVol", "NextHighVol"]].sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(order(got), order(expected), check_dtype=False)
    assert got["probability"].between(0, 1).all() and ((got["probability"] > 0.5) <= (got["prediction"] == 1)).all()
    assert math.isclose(float(_report(spark, tmp_path)["test_auc"]), _auc(got["NextHighVol"], got["probability"]), abs_tol=1e-9)
    again = jobs.next_day_high_vol_job(spark, *paths, str(tmp_path)).output.toPandas()
    assert np.allclose(got.sort_values(key)["probability"], again.sort_values(key)["probability"])


def test_daily_stress_forest_against_the_quote_forest(spark, small_dir, tmp_path):
    paths = catalog.quotes_path(small_dir), catalog.phases_path(small_dir)
    days = jobs.daily_stress_forest_job(spark, *paths, str(tmp_path), trees=15).output.toPandas()
    quotes = jobs.read_csv_typed(spark, f"{tmp_path}/predictions", jobs.QUOTE_PREDICTION_DDL).toPandas()
    assert not days.duplicated([SYMBOL, DATE]).any()
    assert days["n_quotes"].sum() == len(quotes)
    both = quotes.merge(days, on=[SYMBOL, DATE], suffixes=("", "_day"))
    assert len(both) == len(quotes) and (both["HighStress"] == both["HighStress_day"]).all()
    report = _report(spark, tmp_path)
    assert math.isclose(float(report["same_prediction_share"]), (both["prediction"] == both["prediction_day"]).mean())
    assert math.isclose(float(report["daily_test_auc"]), _auc(both["HighStress"], both["probability_day"]))
    assert math.isclose(float(report["quote_test_auc"]), _auc(both["HighStress"], both["probability"]))


def test_forest_and_logistic_jobs_report_what_they_write(spark, small_dir, tmp_path):
    paths = catalog.quotes_path(small_dir), catalog.phases_path(small_dir)
    stress = catalog.label_high_stress(spark, small_dir).filter("year(QUOTE_DATE) = 2022")
    logistic = jobs.stress_logistic_job(spark, *paths, f"{tmp_path}/logistic")
    got = logistic.output.toPandas()
    assert logistic.output.select(*stress.columns[:4], "HighStress").exceptAll(stress.select(*stress.columns[:4], "HighStress")).count() == 0
    assert len(got) == stress.count()
    assert math.isclose(logistic.report["test_auc"], _auc(got["HighStress"], got["probability"]), abs_tol=1e-9)

    forest = jobs.stress_forest_job(spark, *paths, f"{tmp_path}/forest", trees=10)
    got = forest.output.toPandas()
    assert set(pd.to_datetime(got[DATE]).dt.year) == {2022} and len(got)
    assert math.isclose(forest.report["test_auc"], _auc(got["HighStress"], got["probability"]), abs_tol=1e-9)

    high_vol = jobs.high_vol_forest_job(spark, *paths, f"{tmp_path}/high_vol")
    got = high_vol.output.toPandas()
    assert len(got) == catalog.label_high_vol(spark, small_dir).filter("year(QUOTE_DATE) = 2022").count()
    assert math.isclose(float(_report(spark, f"{tmp_path}/high_vol")["test_auc"]), _auc(got["HighVol"], got["probability"]), abs_tol=1e-9)


def test_regime_job_writes_the_sweep_and_every_row(spark, small_dir, tmp_path):
    paths = catalog.quotes_path(small_dir), catalog.phases_path(small_dir)
    result = jobs.regime_clustering_job(spark, *paths, str(tmp_path), k=3, ks=[2, 3])
    assert result.output.count() == catalog.label_high_stress(spark, small_dir).count()
    assert {r["prediction"] for r in result.output.select("prediction").distinct().collect()} == {0, 1, 2}
    sweep = spark.read.option("header", True).option("inferSchema", True).csv(f"{tmp_path}/sweep").toPandas()
    assert sorted(sweep["k"]) == [2, 3] and sweep["silhouette"].between(-1, 1).all()


def test_regimes_against_phases(spark, small_dir):
    found = catalog.regime_phase_job(spark, small_dir).toPandas()
    rows = catalog.enrich_quotes(spark, small_dir).toPandas().dropna(subset=list(METRICS))
    assert set(found["prediction"]) == set(range(5))
    by_phase = found.groupby("Market_Phase")
    assert np.allclose(by_phase["phase_share"].sum(), 1)
    assert by_phase["n_quotes"].sum().to_dict() == rows.groupby("Market_Phase").size().to_dict()
    days = rows.drop_duplicates([SYMBOL, DATE]).groupby("Market_Phase").size()
    assert by_phase["n_days"].sum().to_dict() == days.to_dict()
    for metric in METRICS:
        total = (found[f"avg_{metric}"] * found["n_quotes"]).groupby(found["Market_Phase"]).sum() / by_phase["n_quotes"].sum()
        assert np.allclose(total, rows.groupby("Market_Phase")[metric].mean())


def test_feature_sets_are_compared_on_the_same_days(spark, small_dir):
    found = {r["feature_set"]: r for r in catalog.feature_set_comparison_job(spark, small_dir).collect()}
    days = catalog.split_by_year(spark, small_dir).toPandas()
    test = days[days["split"] == "test"]
    expected = ((days["split"] == "train").sum(), len(test), test["HighVol"].sum())
    assert set(found) == {"sentiment", "full"}
    for r in found.values():
        assert (r["n_train"], r["n_test"], r["n_pos"]) == expected and 0 <= r["auc"] <= 1
    scored = catalog.forest_high_vol(spark, small_dir).toPandas()
    assert math.isclose(found["full"]["auc"], _auc(scored["HighVol"], scored["probability"]), abs_tol=1e-9)


def test_exported_predictions_are_plain_numbers(spark, small_dir):
    written = catalog.export_predictions(spark, small_dir)
    assert written.columns == [SYMBOL, DATE, "HighVol", "prediction", "probability"]
    got = written.toPandas()
    assert len(got) and got["probability"].between(0, 1).all() and set(got["prediction"]) <= {0.0, 1.0}


def test_approximate_queries_stay_within_their_error(spark, small_dir):
    exact = catalog.daily_sentiment(spark, small_dir).toPandas().sort_values([SYMBOL, DATE]).reset_index(drop=True)
    approx = catalog.daily_sentiment_approx(spark, small_dir).toPandas().sort_values([SYMBOL, DATE]).reset_index(drop=True)
    same = [SYMBOL, DATE, "Put_Call_Ratio", "IV_Proxy", "Market_Phase"]
    pd.testing.assert_frame_equal(exact[same], approx[same])
    sizes = catalog.parse_sizes(spark, small_dir).toPandas()
    thresholds = {r[SYMBOL]: r["threshold"] for r in catalog.approx_call_size_threshold(spark, small_dir).collect()}
    limit = sizes[SYMBOL].map(thresholds).astype(float)
    sizes["large"] = (sizes["C_SIZE_NUM"].astype(float) > limit) | (sizes["P_SIZE_NUM"].astype(float) > limit)
    shares = sizes.groupby([SYMBOL, DATE])["large"].mean().reset_index().sort_values([SYMBOL, DATE])
    assert np.allclose(shares["large"], approx["LTF_Ratio"])

    for found, label in ((catalog.approx_high_stress_labels(spark, small_dir), "HighStress"), (catalog.approx_high_vol_labels(spark, small_dir), "HighVol")):
        for _, rows in found.toPandas().groupby(SYMBOL):
            v, high = np.sort(rows["IV_Proxy"].to_numpy(float)), rows[rows[label] == 1]["IV_Proxy"].min()
            assert ((rows["IV_Proxy"] >= high) == (rows[label] == 1)).all()
            ranks = np.nonzero(v == high)[0] + 1
            assert np.abs(ranks - math.ceil(0.75 * len(v))).min() <= 0.01 * len(v) + 1e-9
