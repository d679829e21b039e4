"""Running totals over a global order without funnelling every row through one task.

A window ordered over the whole table runs in a single partition. Instead, rows are cut into
ranges of the order column, the few range totals are turned into offsets, and each range computes
its own running sum in parallel. Ties of the order column must already be collapsed to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optsense.session import stored


def running_totals(df: DataFrame, order: str, columns: Sequence[str], descending: bool = False) -> DataFrame:
    """Add ``cum_<c>`` for each column: its sum over rows at or before this row in ``order``.

    ``df`` must hold one row per distinct ``order`` value (NULL keys are not allowed). It is cut
    into as many ranges as the session has shuffle partitions, so a task's share stays bounded, and
    stored, so that a repeated task can't move a row to another range.
    """
    key = F.col(order).desc() if descending else F.col(order).asc()
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(ranges, key).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in columns])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in columns],
    )
    within = Window.partitionBy("_range").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(offsets, "_range").select(
        *df.columns,
        *[(F.sum(c).over(within) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in columns],
    )
