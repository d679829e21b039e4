"""Models: spread-proxy regression, high-stress classifiers and the high-volatility forest.

The regression and the logistic model use only day-level features and labels, so every quote of
a day is the same training example. They are fitted on model days with ``n_quotes`` as the
instance weight, which yields exactly the quote-level least-squares and maximum-likelihood fits.
The stress forest uses quote-level features and trains on quote rows, all of them; the
high-volatility forest trains on daily rows. Seeded fits get a fixed partition layout and row order first.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optsense.operators.regimes import Standardizer
from optsense.schema import DATE, HIGH_VOL_FEATURES, REGRESSION_FEATURES, STRESS_FOREST_FEATURES, WEIGHT
from optsense.session import fixed_layout, fresh_folder
from optsense.sources.sinks import positive_probability


def _vector(df: DataFrame, columns: Sequence[str], name: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=name, handleInvalid="error").transform(df)


def regress_iv_proxy(
    train: DataFrame,
    features: Sequence[str] = REGRESSION_FEATURES,
    label: str = "IV_Proxy",
    weight: str | None = WEIGHT,
):
    """Ordinary least squares of ``label`` on ``features`` with an intercept, no penalty.

    ``weight`` counts each row that many times (daily rows standing for their quotes).
    """
    lr = LinearRegression(
        featuresCol="features", labelCol=label, solver="normal", regParam=0.0, elasticNetParam=0.0
    )
    if weight:
        lr = lr.setWeightCol(weight)
    return lr.fit(_vector(train, features))


def regression_summary(model, train: DataFrame, weight: str | None = WEIGHT) -> DataFrame:
    """One row: intercept, coef_put_call, coef_ltf and n_train."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    coef = [float(c) for c in model.coefficients]
    return train.agg(F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("n_train")).select(
        F.lit(float(model.intercept)).alias("intercept"),
        F.lit(coef[0]).alias("coef_put_call"),
        F.lit(coef[1]).alias("coef_ltf"),
        "n_train",
    )


def predict_regression(model, df: DataFrame, features: Sequence[str] = REGRESSION_FEATURES) -> DataFrame:
    return model.transform(_vector(df, features)).drop("features")


def logistic_stress(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str] = REGRESSION_FEATURES,
    label: str = "HighStress",
    weight: str | None = WEIGHT,
) -> DataFrame:
    """Unpenalised logistic regression of ``label`` on standardised ``features``.

    Features are scaled by the train rows' mean and sample deviation. Returns the test rows with
    ``probability`` (class 1, a double) and ``prediction``.
    """
    scaler = Standardizer.fit(train, features, weight)
    scaled_cols = [f"_z{i}" for i in range(len(features))]

    def scaled(df: DataFrame) -> DataFrame:
        return df.select("*", *[z.alias(n) for z, n in zip(scaler.z(), scaled_cols)])

    lr = LogisticRegression(
        featuresCol="features", labelCol="_label", regParam=0.0, elasticNetParam=0.0,
        standardization=False, maxIter=100, tol=1e-9,
    )
    if weight:
        lr = lr.setWeightCol(weight)
    fit_rows = _vector(scaled(train), scaled_cols).withColumn("_label", F.col(label).cast("double"))
    model = lr.fit(fit_rows)
    scored = model.transform(_vector(scaled(test), scaled_cols))
    return positive_probability(scored).drop("features", "rawPrediction", *scaled_cols)


def forest_nodes(spark: SparkSession, forest: RandomForestClassificationModel) -> pd.DataFrame:
    """Every node of a forest's trees, in order of tree and node."""
    folder = fresh_folder(spark, "forest")
    forest.save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        (F.get("impurityStats", F.lit(1)) / F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b)).alias("share"),
    )
    return nodes.toPandas().sort_values(["treeID", "id"])


class Groves:
    """Random forests, given by their ``forest_nodes``, that vote as one; every tree counts the same.

    Their nodes are held as arrays: ``starts`` has each tree's root, and ``nodes`` for every node of
    all trees the ``feature`` it compares with its ``threshold``, the two ``children`` (a leaf: itself)
    and the positive class's ``share``. So a batch of rows goes down a tree one level at a time.
    """

    def __init__(self, tables: Sequence[pd.DataFrame], features: Sequence[str], depth: int):
        self.features, self.depth = features, depth
        nodes = pd.concat(tables, ignore_index=True)
        roots = np.flatnonzero(nodes["id"] == 0)
        root = np.repeat(roots, np.diff([*roots, len(nodes)]))
        inner = nodes["leftChild"].to_numpy() >= 0
        own = np.arange(len(nodes))
        children = [np.where(inner, root + nodes[c].to_numpy(), own) for c in ("leftChild", "rightChild")]
        self.starts = roots
        self.nodes = (
            np.where(inner, nodes["feature"], 0).astype(np.int64), np.where(inner, nodes["threshold"], 0.0).astype(float),
            np.column_stack(children).ravel(), nodes["share"].to_numpy(float),
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the positive class's ``probability`` (a double) and the ``prediction``."""
        trees, depth = rows.sparkSession.sparkContext.broadcast((self.starts, self.nodes)), self.depth

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            starts, (feature, threshold, children, share) = trees.value
            values = np.column_stack([c.to_numpy(float) for c in columns]).ravel()
            row = np.arange(len(columns[0])) * len(columns)
            votes = np.zeros(len(row))
            for start in starts:
                node = np.full(len(row), start)
                for _ in range(depth):
                    right = values.take(row + feature.take(node)) > threshold.take(node)
                    node = children.take(2 * node + right)
                votes += share.take(node)
            return pd.Series(votes / len(starts))

        scored = rows.withColumn("probability", probability(*[F.col(c).cast("double") for c in self.features]))
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def grow_groves(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str | None,
    trees: int,
    depth: int,
    seed: int,
    layout_keys: Sequence[str] = (),
    max_training_rows: int = 1_000_000,
    partitions: int = 12,
    max_samples: int = 60_000_000,
) -> Groves:
    """Random forest (Gini, bootstrap) that learns from every row of ``train``.

    A fit keeps a sample count per tree and row in memory and visits every row once per tree and
    level. So rows beyond ``max_training_rows`` are dealt into groves of about that many, each of
    which grows its share of the trees, ten or more, on its own rows. A grove with more than
    ``max_samples`` sample counts grows its trees in several fits, each over all its rows: the
    statistics of fewer open nodes stay in the processor's caches, and the counts in memory.

    Every task sums up statistics for all open nodes of all trees, so a fit has few ``partitions``,
    however many the session uses for shuffles, and fewer still where several fits run at once.
    """
    spark = train.sparkSession
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="_label", maxDepth=depth,
        impurity="gini", bootstrap=True, maxMemoryInMB=1024, cacheNodeIds=True,
    )
    if weight:
        rf = rf.setWeightCol(weight)

    def grow(fit: tuple[int, DataFrame, int], parts: int) -> pd.DataFrame:
        i, rows, n_trees = fit
        rows = _vector(fixed_layout(rows, layout_keys, parts), features)
        rows = rows.withColumn("_label", F.col(label).cast("double")).withMetadata("_label", {"ml_attr": {"type": "binary"}})
        return forest_nodes(spark, rf.copy({rf.numTrees: n_trees, rf.seed: seed + i}).fit(rows))

    n_rows = train.count()
    n_groves = max(1, min(-(-n_rows // max_training_rows), trees // 10))
    if n_groves == 1 and n_rows * trees <= max_samples:
        return Groves([grow((0, train, trees), partitions)], features, depth)
    # Rows are dealt by their content, so that a rerun grows the same trees.
    dealt = train.withColumn("_grove", F.pmod(F.xxhash64(*train.columns), F.lit(n_groves)))
    folder = fresh_folder(spark, "groves")
    dealt.select(*dict.fromkeys([*features, label, *([weight] if weight else []), *layout_keys]), "_grove").write.partitionBy("_grove").parquet(folder)
    dealt = spark.read.parquet(folder)
    found = sorted(r["_grove"] for r in dealt.select("_grove").distinct().collect())
    grove_rows = -(-n_rows // len(found))
    fits = []
    for i, grove in enumerate(found):
        rows, n_trees = dealt.where(F.col("_grove") == grove).drop("_grove"), _share(trees, i, len(found))
        n_fits = min(n_trees, -(-grove_rows * n_trees // max_samples))
        fits += [(len(fits) + j, rows, _share(n_trees, j, n_fits)) for j in range(n_fits)]
    parts = max(partitions // 3, -(-grove_rows // 500_000))
    with ThreadPoolExecutor(max_workers=6) as pool:
        return Groves(list(pool.map(lambda fit: grow(fit, parts), fits)), features, depth)


def _share(total: int, i: int, n: int) -> int:
    """The ``i``-th of ``n`` nearly equal whole parts of ``total``."""
    return total * (i + 1) // n - total * i // n


def forest_stress(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str] = STRESS_FOREST_FEATURES,
    label: str = "HighStress",
    trees: int = 300,
    depth: int = 10,
    seed: int = 42,
    layout_keys: Sequence[str] = (),
    max_training_rows: int = 1_000_000,
) -> DataFrame:
    """Random forest on unscaled quote-level features (Gini, bootstrap). Returns scored test rows.

    Every row of ``train`` is learned from; beyond ``max_training_rows`` each tree sees a share of them.
    """
    return grow_groves(train, features, label, None, trees, depth, seed, layout_keys, max_training_rows).transform(test)


def forest_stress_daily(
    train: DataFrame,
    features: Sequence[str] = STRESS_FOREST_FEATURES,
    label: str = "HighStress",
    weight: str = WEIGHT,
    trees: int = 300,
    depth: int = 10,
    seed: int = 42,
    partitions: int = 5,
) -> Groves:
    """A forest like ``forest_stress``, fitted on daily rows that count ``weight`` times each."""
    return grow_groves(train, features, label, weight, trees, depth, seed, [DATE], partitions=partitions)


def score(model: PipelineModel | Groves, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's ``prediction`` and positive-class ``probability``."""
    return positive_probability(model.transform(rows)).drop("features", "rawPrediction")


def forest_high_vol(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str] = HIGH_VOL_FEATURES,
    label: str = "HighVol",
    trees: int = 200,
    depth: int = 10,
    seed: int = 42,
    partitions: int = 5,
) -> tuple[DataFrame, PipelineModel]:
    """Assembler and random forest as one pipeline, on daily rows laid out by date."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="_label", numTrees=trees, maxDepth=depth, seed=seed,
        impurity="gini", maxMemoryInMB=1024, cacheNodeIds=True,
    )
    fit_rows = fixed_layout(train, [DATE], partitions).withColumn("_label", F.col(label).cast("double"))
    model = Pipeline(stages=[assembler, rf]).fit(fit_rows)
    return score(model, test), model
