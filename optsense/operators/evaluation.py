"""Holdout evaluation: ROC curve, area under it, and regression error.

Scores are first collapsed to one row per distinct score (a map-side partial aggregate), then
ranked with the range-wise running totals, so no step needs all scores in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optsense.functions.running import running_totals
from optsense.session import cut_lineage


def _score_counts(scored: DataFrame, label: str, score: str, weight: str | None) -> DataFrame:
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    rows = scored.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    return rows.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, w).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(w)).alias("neg"),
    )


def roc_points(
    scored: DataFrame, label: str, score: str, weight: str | None = None
) -> DataFrame:
    """Per distinct score s: positives and negatives scoring exactly s and scoring >= s."""
    # One row per distinct score: materialise it once, since the ranking reads it three times.
    counts = cut_lineage(_score_counts(scored, label, score, weight))
    return running_totals(counts, "threshold", ["pos", "neg"], descending=True)


def _totals(points: DataFrame) -> DataFrame:
    return points.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))


def roc_curve(
    scored: DataFrame, label: str, score: str, weight: str | None = None
) -> DataFrame:
    """True and false positive rates at every distinct score, in descending threshold.

    tpr = positives scoring >= s / positives; fpr likewise for negatives; NULL when a class is
    absent. ``weight`` counts a row that many times.
    """
    points = roc_points(scored, label, score, weight)
    tot = _totals(points)
    joined = points.withColumn("_one", F.lit(1)).join(
        F.broadcast(tot.withColumn("_one", F.lit(1))), "_one"
    )
    return joined.select(
        "threshold",
        F.try_divide(F.col("cum_neg").cast("double"), F.col("n_neg").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("n_pos").cast("double")).alias("tpr"),
    ).orderBy(F.col("threshold").desc())


def roc_auc(
    scored: DataFrame, label: str, score: str, weight: str | None = None
) -> DataFrame:
    """One row: ``n_pos``, ``n_neg`` and ``auc``, the share of (positive, negative) pairs in which
    the positive scores higher, ties counting one half; NULL when a class is absent."""
    points = roc_points(scored, label, score, weight)
    # Negatives scoring strictly below s: all negatives minus those scoring >= s.
    pairs = points.agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (0.5 * F.col("neg") - F.col("cum_neg"))).alias("_part"),
    )
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("long")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("long")
    auc = (F.col("_part") + F.col("n_pos").cast("double") * F.col("n_neg")) / (
        F.col("n_pos").cast("double") * F.col("n_neg")
    )
    return pairs.select(
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), auc).alias("auc"),
    )


def roc_with_auc(
    scored: DataFrame, label: str, score: str, weight: str | None = None
) -> DataFrame:
    """The ROC curve with the holdout AUC repeated on every row."""
    curve = roc_curve(scored, label, score, weight)
    auc = roc_auc(scored, label, score, weight).select("auc")
    return (
        curve.withColumn("_one", F.lit(1))
        .join(F.broadcast(auc.withColumn("_one", F.lit(1))), "_one")
        .drop("_one")
        .orderBy(F.col("threshold").desc())
    )


def regression_metrics(
    scored: DataFrame, label: str, prediction: str = "prediction", weight: str | None = None
) -> DataFrame:
    """One row: ``n_test``, ``r2`` = 1 - SSE/SST (NULL when SST is 0) and ``rmse``."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    y = F.col(label).cast("double")
    first = scored.agg(
        F.sum(w).alias("_n"),
        (F.sum(w * y) / F.sum(w)).alias("_mean"),
        F.sum(w * (y - F.col(prediction)) ** 2).alias("_sse"),
    )
    second = (
        scored.withColumn("_one", F.lit(1))
        .join(F.broadcast(first.withColumn("_one", F.lit(1))), "_one")
        .groupBy("_n", "_sse")
        .agg(F.sum(w * (y - F.col("_mean")) ** 2).alias("_sst"))
    )
    empty = scored.sparkSession.createDataFrame([(0.0, None, None)], "_n double, _sse double, _sst double")
    both = second.unionByName(empty).agg(
        F.max("_n").alias("_n"), F.max("_sse").alias("_sse"), F.max("_sst").alias("_sst")
    )
    has = F.col("_n") > 0
    return both.select(
        F.col("_n").cast("long").alias("n_test"),
        F.when(has & (F.col("_sst") > 0), 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
        F.when(has, F.sqrt(F.col("_sse") / F.col("_n"))).alias("rmse"),
    )
