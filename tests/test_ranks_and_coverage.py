"""Range-wise ranks, positional text files, clean input without rejects, layouts and coverage."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from optsense.functions import quantiles
from optsense.functions.quantiles import approx_quantile, exact_quantile
from optsense.functions.running import running_totals
from optsense.operators.cleaning import underlying_coverage
from optsense.operators.models import forest_stress
from optsense.operators.regimes import cluster_sizes, kmeans_regimes
from optsense.sources.tables import scan_quotes


def test_running_totals_over_many_ranges(spark):
    rows = [(i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "v long, w long")
    up = {r["v"]: r["cum_w"] for r in running_totals(df, "v", ["w"]).collect()}
    down = {r["v"]: r["cum_w"] for r in running_totals(df, "v", ["w"], descending=True).collect()}
    assert up == {i: sum(w for v, w in rows if v <= i) for i in range(500)}
    assert down == {i: sum(w for v, w in rows if v >= i) for i in range(500)}


def test_pooled_quantile_tells_large_neighbours_apart(spark):
    for values in ([2**53, 2**53 + 1], [2**53 + 1, 2**53]):
        df = spark.createDataFrame([(v,) for v in values], "v long")
        assert exact_quantile(df, [], "v", 0.5).first()["threshold"] == 2**53
        assert exact_quantile(df, [], "v", 0.95).first()["threshold"] == 2**53 + 1


def test_large_group_is_ranked_by_ranges(spark):
    # Made-up groups: one with a million distinct sizes, small ones with ties, signs, and no values.
    large = spark.range(1_000_000).select(F.lit("large").alias("g"), F.pmod(F.col("id") * 7919, F.lit(1_000_003)).alias("v"), F.lit(2).alias("w"))
    rows = [("ties", 1, 3), ("ties", 1, 1), ("ties", 9, 1), ("signs", -5, 1), ("signs", 0, 1), ("signs", 5, 1), ("none", None, 4), (None, 3, 1), ("half", 2, 1), ("half", None, 9)]
    values = large.unionByName(spark.createDataFrame(rows, "g string, v long, w int"))
    expected = sorted((i * 7919) % 1_000_003 for i in range(1_000_000))
    found = {r["g"]: (r["threshold"], r["n_values"]) for r in exact_quantile(values, ["g"], "v", 0.95, weight="w").collect()}
    assert found == {"large": (expected[949_999], 2_000_000), "ties": (9, 5), "signs": (5, 3), "none": (None, 0), None: (3, 1), "half": (2, 1)}
    ranges = large.groupBy(quantiles._value_range("v")).count()
    assert ranges.agg(F.max("count")).first()[0] < 2_000


@pytest.mark.parametrize("n", [1, 7, 150, 400])
def test_approximate_quantile_keeps_its_rank_error(spark, n):
    df = spark.range(1, n + 1).select(F.lit("a").alias("g"), F.col("id").alias("v"))
    found = approx_quantile(df, ["g"], "v", 0.95).first()
    assert abs(found["threshold"] - -(-95 * n // 100)) <= 0.01 * n and found["n_values"] == n


def test_text_files_bind_by_position_only_on_request(spark, small_dir, tmp_path):
    quotes = spark.read.parquet(f"{small_dir}/option_quotes.parquet").limit(50)
    renamed = quotes.toDF(*(f"h{i}" for i in range(len(quotes.columns))))
    renamed.write.csv(str(tmp_path / "q.csv"), header=True)
    found = scan_quotes(spark, str(tmp_path / "q.csv"), by_position=True)
    assert found.where("STRIKE is not null and UNDERLYING_SYMBOL is not null").count() == 50
    with pytest.raises(ValueError):
        scan_quotes(spark, str(tmp_path / "q.csv"))


def test_coverage_counts_gaps_and_delisted_days(spark):
    day = [datetime.date(2020, 1, d) for d in range(1, 9)]
    rows = [("ALL", d) for d in day] + [("GAP", day[2]), ("GAP", day[2]), ("GAP", day[5]), ("NEW", day[1]), ("GAP", None)]
    quotes = spark.createDataFrame(rows, "UNDERLYING_SYMBOL string, QUOTE_DATE date")
    listed = spark.createDataFrame(
        [("ALL", day[0], None), ("GAP", day[1], day[6]), ("NONE", day[0], None)],
        "SYMBOL string, LISTING_DATE date, DELISTING_DATE date",
    )
    found = {r[0]: tuple(r)[5:] for r in underlying_coverage(quotes, listed).collect()}
    assert found == {
        "ALL": (8, 0, 0, 0, 0), "GAP": (2, 2, 1, 1, 0), "NEW": (1, 0, None, None, None), "NONE": (0, None, None, None, None),
    }


def test_clusters_do_not_depend_on_shuffle_partitions(spark):
    rng = random.Random(1)
    rows = [(i, *(rng.gauss(c, 1.0) for _ in range(3)), rng.randint(1, 9)) for i in range(300) for c in [i % 3 * 2.0]]
    df = spark.createDataFrame(rows, "id int, pc1 double, pc2 double, pc3 double, n_quotes long")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("8", "50"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assigned, _ = kmeans_regimes(df.repartition(int(n)), weight="n_quotes")
            sizes = {r["prediction"]: r["n_rows"] for r in cluster_sizes(assigned, "n_quotes").collect()}
            counted = assigned.groupBy("prediction").agg(F.sum("n_quotes").alias("n")).collect()
            assert sizes == {r["prediction"]: r["n"] for r in counted}
            found.append({r["id"]: r["prediction"] for r in assigned.collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_forest_learns_a_rule_from_a_bounded_sample(spark):
    rng = random.Random(2)
    rows = [(x := rng.random(), rng.random(), int(x > 0.6)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "a double, b double, HighStress int")
    scored = forest_stress(df, df, ("a", "b"), trees=10, depth=4, max_training_rows=500)
    assert scored.count() == 2000
    assert scored.where("prediction = HighStress").count() > 1900
