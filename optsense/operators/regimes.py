"""Market regimes: feature vectors, standardisation, PCA, k-means and cluster quality.

All of these are pooled over every underlying and see the quote model rows, where a day's
values repeat once per clean quote. They run on model days weighted by ``n_quotes``, which gives
the same means, covariances, k-means objective, silhouettes and sums of squares as the quote rows
themselves, on a table bounded by (underlyings x trading days). Model parameters (three means,
a 3 x 3 covariance, k centres) are the only values brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optsense.schema import METRICS, WEIGHT
from optsense.session import cut_lineage, fixed_layout

PCS = ("pc1", "pc2", "pc3")

#: Rows of a partition that k-means reads: a round over them takes about as long as starting its task.
_LAYOUT_ROWS = 20_000


def _w(weight: str | None) -> Column:
    return F.col(weight).cast("double") if weight else F.lit(1.0)


def assemble_features(df: DataFrame, columns: Sequence[str] = METRICS, name: str = "features") -> DataFrame:
    """Pack ``columns`` in order into an array of doubles; rows with a NULL column are dropped first."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond).withColumn(name, F.array(*[F.col(c).cast("double") for c in columns]))


class Standardizer:
    """Means and sample deviations of columns (weighted by repeat counts), fitted by Spark."""

    def __init__(self, columns: Sequence[str], mean: Sequence[float], sd: Sequence[float], cov: np.ndarray):
        self.columns = list(columns)
        self.mean = list(mean)
        self.sd = list(sd)
        self.cov = cov

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = METRICS, weight: str | None = WEIGHT) -> "Standardizer":
        """Two passes: means, then centred cross-products (stable for near-constant columns)."""
        w = _w(weight)
        first = df.agg(
            F.sum(w).alias("_n"), *[(F.sum(w * F.col(c)) / F.sum(w)).alias(c) for c in columns]
        ).first()
        n = first["_n"] or 0.0
        mean = [first[c] if first[c] is not None else 0.0 for c in columns]
        d = [F.col(c) - F.lit(m) for c, m in zip(columns, mean)]
        prods = []
        for i in range(len(columns)):
            for j in range(i, len(columns)):
                prods.append(F.sum(w * d[i] * d[j]).alias(f"_{i}_{j}"))
        second = df.agg(*prods).first()
        cov = np.zeros((len(columns), len(columns)))
        for i in range(len(columns)):
            for j in range(i, len(columns)):
                v = (second[f"_{i}_{j}"] or 0.0) / (n - 1) if n > 1 else 0.0
                cov[i, j] = cov[j, i] = v
        sd = [float(np.sqrt(max(cov[i, i], 0.0))) for i in range(len(columns))]
        return cls(columns, mean, sd, cov)

    def z(self) -> list[Column]:
        """z = (x - mean) / sd per column; 0 for a column with zero deviation."""
        out = []
        for c, m, s in zip(self.columns, self.mean, self.sd):
            out.append((F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0))
        return out

    def transform(self, df: DataFrame, name: str = "scaled") -> DataFrame:
        return df.withColumn(name, F.array(*self.z()))

    def correlation(self) -> np.ndarray:
        """Sample covariance of the standardised columns (zero rows for constant columns)."""
        k = len(self.columns)
        out = np.zeros((k, k))
        for i in range(k):
            for j in range(k):
                if self.sd[i] > 0 and self.sd[j] > 0:
                    out[i, j] = self.cov[i, j] / (self.sd[i] * self.sd[j])
        return out


class Pca:
    """Principal components of standardised columns: unit eigenvectors by decreasing eigenvalue,
    each signed so that its largest-magnitude loading is positive."""

    def __init__(self, scaler: Standardizer, k: int = 3):
        vals, vecs = np.linalg.eigh(scaler.correlation())
        order = np.argsort(vals)[::-1][:k]
        self.eigenvalues = np.clip(vals[order], 0.0, None)
        comps = vecs[:, order].T
        for r in range(comps.shape[0]):
            if comps[r, np.argmax(np.abs(comps[r]))] < 0:
                comps[r] = -comps[r]
        self.components = comps
        self.scaler = scaler

    def scores(self) -> list[Column]:
        z = self.scaler.z()
        out = []
        for comp in self.components:
            expr = F.lit(0.0)
            for zi, wi in zip(z, comp):
                expr = expr + zi * F.lit(float(wi))
            out.append(expr)
        return out

    def transform(self, df: DataFrame, names: Sequence[str] = PCS) -> DataFrame:
        return df.select("*", *[s.alias(n) for s, n in zip(self.scores(), names)])

    def loadings(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, *map(float, comp)) for i, comp in enumerate(self.components)]
        return spark.createDataFrame(
            rows, "component int, w_put_call double, w_iv_proxy double, w_ltf double"
        )

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        total = float(self.eigenvalues.sum())
        shares = [float(v) / total if total > 0 else 0.0 for v in self.eigenvalues]
        cum = np.cumsum(shares)
        rows = [(i + 1, shares[i], float(cum[i])) for i in range(len(shares))]
        return spark.createDataFrame(rows, "component int, variance_share double, cumulative double")


def fit_regime_space(
    days: DataFrame, k: int = 3, weight: str | None = WEIGHT, materialize: bool = True
) -> tuple[DataFrame, Pca]:
    """Standardise and PCA-project model days; returns the projected days and the fit.

    The fit reads the days twice, so they are checkpointed first unless the caller passes
    ``materialize=False`` for days that already are.
    """
    if materialize:
        days = cut_lineage(days)
    scaler = Standardizer.fit(days, METRICS, weight)
    pca = Pca(scaler, k)
    return pca.transform(days), pca


def _cluster_stats(df: DataFrame, cluster: str, vectors: Sequence[Sequence[str]], weight: str | None) -> list:
    """Per cluster: weight, per-vector coordinate sums and squared-norm sums (k rows)."""
    w = _w(weight)
    aggs = [F.sum(w).alias("_n")]
    for v, vector in enumerate(vectors):
        aggs += [F.sum(w * F.col(c)).alias(f"_s{v}_{i}") for i, c in enumerate(vector)]
        sq = sum((F.col(c) * F.col(c) for c in vector), F.lit(0.0))
        aggs.append(F.sum(w * sq).alias(f"_q{v}"))
    rows = df.filter(F.col(cluster).isNotNull()).groupBy(cluster).agg(*aggs).collect()
    return rows


def _silhouette_expr(cluster: str, vector: Sequence[str], stats: list, v: int) -> Column | None:
    """Per-row silhouette from cluster sums: distances to a whole cluster in one expression.

    The k total distances are built once per row as an array; the own cluster is looked up by
    position and the nearest other cluster is the array minimum over the rest.
    """
    k = len(stats)
    if k < 2:
        return None
    sq = sum((F.col(c) * F.col(c) for c in vector), F.lit(0.0))
    totals = F.array(
        *[
            F.lit(float(r["_n"])) * sq
            - 2 * sum((F.col(c) * F.lit(float(r[f"_s{v}_{i}"])) for i, c in enumerate(vector)), F.lit(0.0))
            + F.lit(float(r[f"_q{v}"]))
            for r in stats
        ]
    )
    sizes = F.array(*[F.lit(float(r["_n"])) for r in stats])
    own = F.array_position(F.array(*[F.lit(r[cluster]) for r in stats]), F.col(cluster)).cast("int")
    own_n = F.element_at(sizes, own)
    a = F.element_at(F.col("_tot"), own) / (own_n - 1)
    b = F.array_min(
        F.transform(
            F.sequence(F.lit(1), F.lit(k)),
            lambda i: F.when(i != own, F.element_at(F.col("_tot"), i) / F.element_at(sizes, i)),
        )
    )
    denom = F.greatest(a, b)
    score = F.when(own_n <= 1, F.lit(0.0)).when(denom <= 0, F.lit(0.0)).otherwise((b - a) / denom)
    return totals, score


def _wcss_expr(cluster: str, vector: Sequence[str], stats: list, v: int) -> Column:
    dist = F.lit(0.0)
    for r in stats:
        n = float(r["_n"])
        d = sum(
            ((F.col(c) - F.lit(float(r[f"_s{v}_{i}"]) / n)) ** 2 for i, c in enumerate(vector)), F.lit(0.0)
        )
        dist = F.when(F.col(cluster) == F.lit(r[cluster]), d).otherwise(dist)
    return dist


def cluster_quality(
    df: DataFrame,
    cluster: str,
    silhouette_vectors: Sequence[Sequence[str]],
    wcss_vector: Sequence[str] | None = None,
    weight: str | None = WEIGHT,
) -> tuple[list[float | None], float | None]:
    """Mean silhouettes (one per vector list) and the WCSS of a clustering, in two passes.

    Silhouette under squared Euclidean distance: a = mean distance to the other rows of the own
    cluster, b = smallest mean distance to another cluster, s = (b - a) / max(a, b), 0 in a
    one-row cluster; NULL with fewer than two clusters. WCSS sums squared distances to the mean
    of each row's cluster. Rows count ``weight`` times. Only k rows of cluster sums reach the
    driver; every row is scored in one distributed pass.
    """
    vectors = [list(v) for v in silhouette_vectors] + ([list(wcss_vector)] if wcss_vector else [])
    stats = _cluster_stats(df, cluster, vectors, weight)
    w = _w(weight)
    rows = df.filter(F.col(cluster).isNotNull())
    aggs = []
    for v, vector in enumerate(silhouette_vectors):
        built = _silhouette_expr(cluster, vector, stats, v)
        if built is None:
            aggs.append(F.lit(None).cast("double"))
            continue
        totals, score = built
        rows = rows.withColumn("_tot", totals).withColumn(f"_sil{v}", score).drop("_tot")
        aggs.append(F.sum(w * F.col(f"_sil{v}")) / F.sum(w))
    if wcss_vector:
        aggs.append(F.sum(w * _wcss_expr(cluster, wcss_vector, stats, len(vectors) - 1)))
    row = rows.agg(*[a.alias(f"_r{i}") for i, a in enumerate(aggs)]).first()
    values = [row[f"_r{i}"] for i in range(len(aggs))]
    sil = values[: len(silhouette_vectors)]
    wc = (float(values[-1] or 0.0) if stats else 0.0) if wcss_vector else None
    return sil, wc


def silhouette(
    df: DataFrame, cluster: str, vector: Sequence[str], weight: str | None = WEIGHT
) -> float | None:
    """Mean silhouette of the clustering in ``cluster`` over the ``vector`` columns."""
    return cluster_quality(df, cluster, [vector], None, weight)[0][0]


def wcss(df: DataFrame, cluster: str, vector: Sequence[str], weight: str | None = WEIGHT) -> float:
    """Sum over rows of the squared distance to the mean of the row's cluster."""
    return cluster_quality(df, cluster, [], vector, weight)[1]


def lay_out(projected: DataFrame, vector: Sequence[str] = PCS) -> DataFrame:
    """Store rows for k-means by their values, so that fits don't depend on how rows were shuffled.

    The number of partitions follows from the number of rows, whatever the session shuffles with.
    ``projected`` is read twice, so it should have a short lineage, as ``fit_regime_space`` gives it.
    """
    return cut_lineage(fixed_layout(projected, vector, 1 + projected.count() // _LAYOUT_ROWS))


def kmeans_regimes(
    projected: DataFrame,
    k: int = 3,
    seed: int = 1,
    weight: str | None = WEIGHT,
    vector: Sequence[str] = PCS,
    max_iter: int = 10_000,
    is_laid_out: bool = False,
) -> tuple[DataFrame, object]:
    """Fit k-means on the PC vectors; add ``prediction`` numbered by ascending pc1 of cluster means.

    Returns the assigned rows and the fitted model. Rows with equal vectors share a cluster.
    The fit runs until the centres move less than Spark's default tolerance, so rows end up nearest
    the mean of their own cluster; if ``max_iter`` rounds don't get there, that is an error. Rows
    go through ``lay_out`` first, unless the caller says that they have.
    """
    data = (projected if is_laid_out else lay_out(projected, vector)).withColumn("_vec", array_to_vector(F.array(*[F.col(c) for c in vector])))
    km = KMeans(k=k, seed=seed, featuresCol="_vec", predictionCol="_raw", maxIter=max_iter)
    if weight:
        km = km.setWeightCol(weight)
    model = km.fit(data)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means with k = {k} has not converged after {max_iter} rounds")
    raw = model.transform(data).drop("_vec")
    w = _w(weight)
    means = (
        raw.groupBy("_raw")
        .agg((F.sum(w * F.col(vector[0])) / F.sum(w)).alias("_m"))
        .orderBy("_m", "_raw")
        .collect()
    )
    mapping = F.lit(None).cast("int")
    for new, r in enumerate(means):
        mapping = F.when(F.col("_raw") == F.lit(r["_raw"]), F.lit(new)).otherwise(mapping)
    return raw.withColumn("prediction", mapping).drop("_raw"), model


def kmeans_sweep(
    projected: DataFrame,
    ks: Sequence[int] = range(2, 11),
    seed: int = 1,
    weight: str | None = WEIGHT,
    parallelism: int = 4,
    is_laid_out: bool = False,
) -> DataFrame:
    """One row per k: silhouette over the unscaled metrics, over the PCs, and the fit's WCSS.

    Rows go through ``lay_out`` once, unless the caller says that they have. The fits are
    independent, so up to ``parallelism`` run at once (as Spark ML's own model selection does);
    each k keeps its seed, so the result does not depend on the order.
    """
    laid_out = projected if is_laid_out else lay_out(projected)

    def score(k: int) -> tuple:
        assigned, _ = kmeans_regimes(laid_out, k, seed, weight, is_laid_out=True)
        # Short lineage (a model transform over a checkpoint): cached, not checkpointed.
        assigned = assigned.persist()
        try:
            (sil_raw, sil_pca), total = cluster_quality(assigned, "prediction", [METRICS, PCS], PCS, weight)
        finally:
            assigned.unpersist()
        return (int(k), sil_raw, sil_pca, total)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(score, list(ks)))
    return projected.sparkSession.createDataFrame(
        rows, "k int, silhouette double, silhouette_pca double, wcss double"
    )


def cluster_sizes(assigned: DataFrame, weight: str | None = WEIGHT) -> DataFrame:
    """Rows per cluster (quote rows when ``weight`` is the daily quote count)."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    return assigned.groupBy("prediction").agg(F.sum(w).cast("long").alias("n_rows"))


def regimes_by_phase(assigned: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """Per cluster and market phase: quote rows, days, the share of the phase's quote rows, metric means.

    ``assigned`` holds daily rows with ``prediction`` and ``Market_Phase``. Means count each quote row.
    """
    w = F.col(weight)
    pairs = assigned.groupBy("prediction", "Market_Phase").agg(
        F.sum(w).alias("n_quotes"), F.count(F.lit(1)).alias("n_days"),
        *[(F.sum(w * F.col(m)) / F.sum(w)).alias(f"avg_{m}") for m in METRICS],
    )
    share = F.col("n_quotes") / F.sum("n_quotes").over(Window.partitionBy("Market_Phase"))
    return pairs.select(
        "prediction", "Market_Phase", "n_quotes", "n_days", share.alias("phase_share"), *[f"avg_{m}" for m in METRICS]
    )
