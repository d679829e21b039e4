import random, math
import pytest
from optsense.operators import models
from optsense.sources.sinks import positive_probability
from pyspark.sql import functions as F


def _rule(spark, n):
    # Made-up rows: the label follows from the first feature.
    rng = random.Random(3)
    return spark.createDataFrame([(i, x := rng.random(), rng.random(), int(x > 0.6)) for i in range(n)], "id int, a double, b double, HighStress int")


@pytest.fixture
def fitted(monkeypatch):
    """Every forest fitted, with its number of rows and of partitions."""
    found, fit = [], models.RandomForestClassifier.fit

    def kept(self, rows, *args):
        model = fit(self, rows, *args)
        found.append((model, rows.count(), rows.rdd.getNumPartitions()))
        return model

    monkeypatch.setattr(models.RandomForestClassifier, "fit", kept)
    return found


def test_forest_learns_from_every_row(spark, fitted):
    df = _rule(spark, 2000)
    scored = models.forest_stress(df, df, ("a", "b"), trees=43, depth=4, max_training_rows=500)
    assert scored.where("prediction = HighStress").count() > 1900
    assert len(fitted) == 4 and sum(n for _, n, _ in fitted) == 2000
    assert sum(model.getNumTrees for model, _, _ in fitted) == 43


def test_forest_votes_like_its_spark_model_on_few_partitions(spark, fitted):
    df = _rule(spark, 500).withColumn("HighStress", F.expr("int(a * b > 0.2)"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        scored = models.forest_stress(df, df, ("a", "b"), trees=20, depth=5)
        (model, _, partitions), = fitted
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert partitions <= 12
    expected = positive_probability(model.transform(models._vector(df, ("a", "b")))).select("id", "probability", "prediction")
    expected = {r["id"]: r for r in expected.collect()}
    for r in scored.collect():
        assert math.isclose(r["probability"], expected[r["id"]]["probability"], abs_tol=1e-9)
        assert r["prediction"] == expected[r["id"]]["prediction"] or math.isclose(r["probability"], 0.5)


def test_weighted_days_are_all_learned_from(spark, fitted):
    days = _rule(spark, 900).withColumn("QUOTE_DATE", F.expr("date_add(date'2020-01-01', id % 50)")).withColumn("n_quotes", F.col("id") % 3 + 1)
    forest = models.grow_groves(days, ("a", "b"), "HighStress", "n_quotes", 20, 4, 42, ["QUOTE_DATE"], max_training_rows=450, partitions=5)
    assert len(fitted) == 2 and sum(n for _, n, _ in fitted) == 900
    assert models.score(forest, days).where("prediction = HighStress").count() > 850


def test_many_trees_on_many_rows_grow_in_several_fits_over_all_rows(spark, fitted):
    df = _rule(spark, 1500)
    forest = models.grow_groves(df, ("a", "b"), "HighStress", None, 43, 4, 42, max_samples=20_000)
    assert len(fitted) == 4 and all(n == 1500 and n * model.getNumTrees <= 20_000 for model, n, _ in fitted)
    assert sum(model.getNumTrees for model, _, _ in fitted) == len(forest.starts) == 43
    assert len({model.toDebugString.split("Tree 0", 1)[1] for model, _, _ in fitted}) == 4
    assert forest.transform(df).where("prediction = HighStress").count() > 1400
