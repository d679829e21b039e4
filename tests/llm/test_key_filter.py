from pyspark.sql import functions as F

from optsense.llm.line_dedup import _maybe_among
from optsense.session import stored


def test_key_filter_keeps_all_chosen_keys_and_few_others(spark):
    rows = spark.range(20000).withColumn("other", F.col("id") % 7)
    chosen = stored(rows.where("id % 50 = 0"), "chosen")
    for keys in (["id"], ["id", "other"]):
        found = {r["id"] for r in _maybe_among(rows, chosen, *keys).collect()}
        assert set(range(0, 20000, 50)) <= found
        assert len(found) < 400 + 0.05 * 20000
