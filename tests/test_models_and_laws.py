"""Queries without a fixed result: checked by laws, brute force or a direct numeric fit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from optsense.operators import evaluation, labels, regimes
from optsense.plans import catalog
from optsense.schema import CONTRACT_COLUMNS, METRICS, SYMBOL


@pytest.fixture(scope="module")
def quote_model_rows(spark, small_dir):
    """Quote model rows with stress labels, collected (the small folder has a few thousand)."""
    return catalog.label_high_stress(spark, small_dir).toPandas()


def _z(frame):
    x = frame[list(METRICS)].to_numpy(float)
    sd = x.std(axis=0, ddof=1)
    return (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)


def test_pca_matches_numpy_on_quote_rows(spark, small_dir, quote_model_rows):
    z = _z(quote_model_rows)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    loadings = catalog.pca_loadings(spark, small_dir).orderBy("component").collect()
    for row, idx in zip(loadings, order):
        mine = np.array([row["w_put_call"], row["w_iv_proxy"], row["w_ltf"]])
        ref = vecs[:, idx] * np.sign(vecs[np.argmax(np.abs(vecs[:, idx])), idx])
        assert np.allclose(mine, ref, atol=1e-6)
    shares = catalog.pca_explained_variance(spark, small_dir).orderBy("component").collect()
    assert np.allclose([r["variance_share"] for r in shares], vals[order] / vals.sum(), atol=1e-9)
    assert math.isclose(shares[-1]["cumulative"], 1.0)


def test_pca_projection_preserves_norms(spark, small_dir):
    rows = catalog.pca_project(spark, small_dir).toPandas()
    z = _z(rows)
    pcs = rows[["pc1", "pc2", "pc3"]].to_numpy(float)
    assert np.allclose((pcs**2).sum(axis=1), (z**2).sum(axis=1), atol=1e-8)
    corr = np.corrcoef(pcs, rowvar=False)
    assert np.allclose(corr - np.diag(np.diag(corr)), 0.0, atol=1e-6)


def _brute_silhouette(x: np.ndarray, labels_: np.ndarray) -> float:
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    scores = []
    for i in range(len(x)):
        own = labels_ == labels_[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels_ == c].mean() for c in set(labels_) if c != labels_[i])
        m = max(a, b)
        scores.append(0.0 if m == 0 else (b - a) / m)
    return float(np.mean(scores))


def test_weighted_silhouette_and_wcss_equal_repeated_rows(spark):
    rng = np.random.default_rng(7)
    # Made-up points; repeated rows are what the weights stand for.
    pts = rng.normal(size=(12, 2)) + np.repeat(np.array([[0, 0], [3, 0], [0, 3]]), 4, axis=0)
    lab = np.repeat(np.array(["a", "b", "c"]), 4)
    weights = rng.integers(1, 4, size=12)
    rows = [(str(lab[i]), float(pts[i, 0]), float(pts[i, 1]), int(weights[i])) for i in range(12)]
    df = spark.createDataFrame(rows, "c string, x double, y double, w long")
    expanded = np.repeat(pts, weights, axis=0)
    exp_lab = np.repeat(lab, weights)
    got = regimes.silhouette(df, "c", ["x", "y"], "w")
    assert math.isclose(got, _brute_silhouette(expanded, exp_lab), rel_tol=1e-9)
    centres = {c: expanded[exp_lab == c].mean(axis=0) for c in set(exp_lab)}
    brute_wcss = sum(((expanded[i] - centres[exp_lab[i]]) ** 2).sum() for i in range(len(expanded)))
    assert math.isclose(regimes.wcss(df, "c", ["x", "y"], "w"), brute_wcss, rel_tol=1e-9)


def test_silhouette_query_equals_brute_force(spark, small_dir, quote_model_rows):
    phases = catalog.daily_sentiment(spark, small_dir).select(SYMBOL, "QUOTE_DATE", "Market_Phase")
    rows = quote_model_rows.merge(phases.toPandas(), on=[SYMBOL, "QUOTE_DATE"])
    assert len(rows) == len(quote_model_rows)
    # Brute force on a thinned copy would change the answer, so compare on the full small table.
    x = rows[list(METRICS)].to_numpy(float)
    got = catalog.silhouette(spark, small_dir).first()
    if len(x) > 6000:
        pytest.skip("too many rows for an all-pairs check")
    assert math.isclose(got["silhouette"], _brute_silhouette(x, rows["Market_Phase"].to_numpy()), rel_tol=1e-6)


def test_kmeans_laws(spark, small_dir):
    assigned = catalog.kmeans_regimes(spark, small_dir).toPandas()
    pcs = catalog.pca_project(spark, small_dir).toPandas()
    assert len(assigned) == len(pcs)
    assert set(assigned["prediction"]) <= {0, 1, 2}
    assert assigned.groupby([SYMBOL, "QUOTE_DATE"])["prediction"].nunique().max() == 1
    merged = pcs.drop_duplicates([SYMBOL, "QUOTE_DATE"]).merge(
        assigned.drop_duplicates([SYMBOL, "QUOTE_DATE"]), on=[SYMBOL, "QUOTE_DATE", *METRICS]
    )
    weights = pcs.groupby([SYMBOL, "QUOTE_DATE"]).size().rename("w").reset_index()
    merged = merged.merge(weights, on=[SYMBOL, "QUOTE_DATE"])
    v = merged[["pc1", "pc2", "pc3"]].to_numpy(float)
    w = merged["w"].to_numpy(float)
    means = {
        c: (v[merged["prediction"] == c] * w[merged["prediction"] == c, None]).sum(axis=0)
        / w[merged["prediction"] == c].sum()
        for c in sorted(set(merged["prediction"]))
    }
    # Clusters are numbered by ascending pc1 of their mean.
    assert [means[c][0] for c in sorted(means)] == sorted(means[c][0] for c in means)
    nearest = np.array(
        [min(means, key=lambda c: ((row - means[c]) ** 2).sum()) for row in v]
    )
    share = w[nearest == merged["prediction"].to_numpy()].sum() / w.sum()
    assert share >= 0.99
    sizes = {r["prediction"]: r["n_rows"] for r in catalog.cluster_sizes(spark, small_dir).collect()}
    assert sum(sizes.values()) == len(assigned)


def test_kmeans_sweep_bounds(spark, small_dir):
    sweep = catalog.kmeans_sweep(spark, small_dir).orderBy("k").collect()
    assert [r["k"] for r in sweep] == list(range(2, 11))
    pcs = catalog.pca_project(spark, small_dir).toPandas()[["pc1", "pc2", "pc3"]].to_numpy(float)
    total = ((pcs - pcs.mean(axis=0)) ** 2).sum()
    for r in sweep:
        assert -1 <= r["silhouette"] <= 1 and -1 <= r["silhouette_pca"] <= 1
        assert 0 <= r["wcss"] <= total * (1 + 1e-9)


def _newton_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (y - p)
        hess = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_logistic_matches_maximum_likelihood(spark, small_dir, quote_model_rows):
    years = quote_model_rows["QUOTE_DATE"].map(lambda d: d.year)
    train = quote_model_rows[years.isin([2020, 2021])]
    test = quote_model_rows[years == 2022]
    xs = train[["Put_Call_Ratio", "LTF_Ratio"]].to_numpy(float)
    mean, sd = xs.mean(axis=0), xs.std(axis=0, ddof=1)

    def design(frame):
        z = (frame[["Put_Call_Ratio", "LTF_Ratio"]].to_numpy(float) - mean) / sd
        return np.column_stack([np.ones(len(z)), z])

    beta = _newton_logistic(design(train), train["HighStress"].to_numpy(float))
    expected = 1 / (1 + np.exp(-design(test) @ beta))
    got = catalog.logistic_stress(spark, small_dir).toPandas()
    assert len(got) == len(test)
    merged = test.assign(expected=expected).merge(got, on=[*CONTRACT_COLUMNS, "HighStress"])
    assert np.allclose(merged["probability"], merged["expected"], atol=1e-3)
    assert ((merged["probability"] > 0.5) == (merged["prediction"] == 1.0)).all()


def test_forest_predictions_are_probabilities_and_repeat(spark, small_dir):
    first = catalog.forest_high_vol(spark, small_dir).toPandas()
    second = catalog.forest_high_vol(spark, small_dir).toPandas()
    assert first["probability"].between(0, 1).all()
    decided = first[(first["probability"] - 0.5).abs() > 1e-12]
    assert ((decided["probability"] > 0.5) == (decided["prediction"] == 1.0)).all()
    key = [SYMBOL, "QUOTE_DATE", "UNDERLYING_LAST"]
    a = first.sort_values(key).reset_index(drop=True)
    b = second.sort_values(key).reset_index(drop=True)
    assert np.allclose(a["probability"], b["probability"])


def test_roc_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    # Made-up scores with ties and a weight column standing for repeated rows.
    scores = rng.integers(0, 6, size=40).astype(float)
    labels_ = (rng.random(40) < 0.4).astype(int)
    df = spark.createDataFrame(
        [(float(s), int(l)) for s, l in zip(scores, labels_)], "score double, label int"
    )
    pos, neg = scores[labels_ == 1], scores[labels_ == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    got = evaluation.roc_auc(df, "label", "score").first()
    assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))
    assert math.isclose(got["auc"], wins / (len(pos) * len(neg)))
    curve = evaluation.roc_curve(df, "label", "score").collect()
    assert [r["threshold"] for r in curve] == sorted(set(scores), reverse=True)
    for r in curve:
        assert math.isclose(r["tpr"], (pos >= r["threshold"]).mean())
        assert math.isclose(r["fpr"], (neg >= r["threshold"]).mean())
    one_class = evaluation.roc_auc(df.filter("label = 1"), "label", "score").first()
    assert one_class["auc"] is None


def test_forest_roc_laws(spark, small_dir):
    curve = catalog.forest_high_vol_roc(spark, small_dir).collect()
    tprs = [r["tpr"] for r in curve]
    fprs = [r["fpr"] for r in curve]
    assert tprs == sorted(tprs) and fprs == sorted(fprs)
    assert tprs[-1] == 1.0 and fprs[-1] == 1.0
    assert len({r["auc"] for r in curve}) == 1


def test_regression_equals_least_squares(spark, small_dir, quote_model_rows):
    years = quote_model_rows["QUOTE_DATE"].map(lambda d: d.year)
    train = quote_model_rows[years.isin([2020, 2021])]
    x = np.column_stack([np.ones(len(train)), train[["Put_Call_Ratio", "LTF_Ratio"]].to_numpy(float)])
    coef, *_ = np.linalg.lstsq(x, train["IV_Proxy"].to_numpy(float), rcond=None)
    job = catalog.iv_regression_job(spark, small_dir).first()
    assert job["n_train"] + job["n_test"] == len(quote_model_rows)
    n = len(quote_model_rows)
    assert abs(job["n_test"] - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    got = catalog.regress_iv_proxy(spark, small_dir).first()
    assert np.allclose([got["intercept"], got["coef_put_call"], got["coef_ltf"]], coef, atol=1e-9)


def test_random_split_and_sample(spark, small_dir, quote_model_rows):
    split = catalog.split_random(spark, small_dir)
    n = len(quote_model_rows)
    assert split.count() == n
    n_test = split.filter(F.col("split") == "test").count()
    assert abs(n_test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    clean = catalog.clean_quotes(spark, small_dir)
    m = clean.count()
    sample = catalog.export_sample_single_file(spark, small_dir)
    k = sample.count()
    assert abs(k - 0.03 * m) <= 4 * math.sqrt(0.03 * 0.97 * m)
    assert sample.exceptAll(clean).count() == 0
    again = catalog.sample_quotes(spark, small_dir)
    assert again.exceptAll(catalog.sample_quotes(spark, small_dir)).count() == 0


def test_repartition_by_date_layout(spark, small_dir):
    df = catalog.repartition_by_date(spark, small_dir)
    assert df.rdd.getNumPartitions() == 5
    placed = df.select("QUOTE_DATE", F.spark_partition_id().alias("p")).distinct()
    assert placed.groupBy("QUOTE_DATE").count().filter("count > 1").count() == 0


def test_high_stress_labels_use_quote_weighted_quantile(quote_model_rows):
    for sym, grp in quote_model_rows.groupby(SYMBOL):
        v = np.sort(grp["IV_Proxy"].to_numpy(float))
        t = v[math.ceil(0.75 * len(v)) - 1]
        assert ((grp["IV_Proxy"] >= t).astype(int) == grp["HighStress"]).all(), sym


def test_approximate_thresholds_within_rank_error(spark, small_dir):
    parsed = catalog.parse_sizes(spark, small_dir).toPandas()
    for r in catalog.approx_call_size_threshold(spark, small_dir).collect():
        v = np.sort(parsed.loc[parsed[SYMBOL] == r[SYMBOL], "C_SIZE_NUM"].dropna().to_numpy())
        assert r["n_sizes"] == len(v)
        if len(v) == 0:
            assert r["threshold"] is None
            continue
        target = math.ceil(0.95 * len(v))
        positions = np.nonzero(v == r["threshold"])[0] + 1
        assert np.abs(positions - target).min() <= 0.01 * len(v) + 1e-9


def test_labels_expand_to_every_quote(spark, small_dir):
    days = labels.model_days(catalog._weighted_daily(spark, small_dir))
    n_days_quotes = days.agg(F.sum("n_quotes")).first()[0]
    assert catalog.label_high_stress(spark, small_dir).count() == n_days_quotes


def test_stress_forest_repeats(spark, small_dir):
    first = catalog.forest_stress(spark, small_dir).toPandas()
    second = catalog.forest_stress(spark, small_dir).toPandas()
    assert first["probability"].between(0, 1).all()
    key = [*CONTRACT_COLUMNS, "probability"]
    a = first.sort_values(key).reset_index(drop=True)
    b = second.sort_values(key).reset_index(drop=True)
    assert np.allclose(a["probability"], b["probability"])


@pytest.fixture(scope="module")
def odd_model_rows(spark, odd_dir):
    return catalog.label_high_stress(spark, odd_dir).toPandas()


def test_odd_rows_pca_logistic_and_least_squares(spark, odd_dir, odd_model_rows):
    """The same numeric checks on the folder of odd rows (NULLs, repeats, repeated keys)."""
    z = _z(odd_model_rows)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    loadings = catalog.pca_loadings(spark, odd_dir).orderBy("component").collect()
    for row, idx in zip(loadings, order):
        mine = np.array([row["w_put_call"], row["w_iv_proxy"], row["w_ltf"]])
        ref = vecs[:, idx] * np.sign(vecs[np.argmax(np.abs(vecs[:, idx])), idx])
        assert np.allclose(mine, ref, atol=1e-6)

    years = odd_model_rows["QUOTE_DATE"].map(lambda d: d.year)
    train = odd_model_rows[years.isin([2020, 2021])]
    x = np.column_stack([np.ones(len(train)), train[["Put_Call_Ratio", "LTF_Ratio"]].to_numpy(float)])
    coef, *_ = np.linalg.lstsq(x, train["IV_Proxy"].to_numpy(float), rcond=None)
    got = catalog.regress_iv_proxy(spark, odd_dir).first()
    assert np.allclose([got["intercept"], got["coef_put_call"], got["coef_ltf"]], coef, atol=1e-9)
    assert got["n_train"] == len(train)

    xs = train[["Put_Call_Ratio", "LTF_Ratio"]].to_numpy(float)
    mean, sd = xs.mean(axis=0), xs.std(axis=0, ddof=1)
    test = odd_model_rows[years == 2022]

    def design(frame):
        zz = (frame[["Put_Call_Ratio", "LTF_Ratio"]].to_numpy(float) - mean) / sd
        return np.column_stack([np.ones(len(zz)), zz])

    beta = _newton_logistic(design(train), train["HighStress"].to_numpy(float))
    scored = catalog.logistic_stress(spark, odd_dir).toPandas()
    expected = 1 / (1 + np.exp(-design(test) @ beta))
    assert len(scored) == len(test)
    assert np.allclose(np.sort(scored["probability"].to_numpy()), np.sort(expected), atol=1e-3)


def test_odd_rows_kmeans_laws(spark, odd_dir):
    assigned = catalog.kmeans_regimes(spark, odd_dir).toPandas()
    assert set(assigned["prediction"]) <= {0, 1, 2}
    assert assigned.groupby([SYMBOL, "QUOTE_DATE"])["prediction"].nunique().max() == 1
    sizes = catalog.cluster_sizes(spark, odd_dir).collect()
    assert sum(r["n_rows"] for r in sizes) == len(assigned)


def test_running_totals_match_direct_sums(spark):
    from optsense.functions.running import running_totals

    rng = np.random.default_rng(11)
    # Made-up distinct keys with weights.
    keys = rng.permutation(500).astype(float)
    rows = [(float(k), int(w)) for k, w in zip(keys, rng.integers(1, 5, size=500))]
    df = spark.createDataFrame(rows, "k double, w long")
    found = {r["k"]: r["cum_w"] for r in running_totals(df, "k", ["w"], descending=True).collect()}
    assert found == {k: sum(w for other, w in rows if other >= k) for k, _ in rows}
