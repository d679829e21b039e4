"""Batch-keyed upsert logs with periodic snapshots, the storage behind the streaming tables.

Every micro-batch writes its rows to ``<base>/log/batch_id=N`` in overwrite mode, so a batch
replayed after a restart replaces its earlier attempt. At the end of each block of ``every``
batches the state up to that batch is folded into ``<base>/snapshot/upto=N``. The state as of
batch N is then the latest snapshot before it plus at most ``every`` log folders, so reads stay
bounded as the stream runs.
Nothing is deleted; retention of old log folders is left to the owner of the folder.

``combine`` says how rows of one key merge: ``"sum"`` adds the value columns (partial sums),
``"latest"`` keeps the row of the highest batch (current values).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UpsertLog:
    def __init__(
        self,
        spark: SparkSession,
        base: str,
        keys: Sequence[str],
        combine: str = "latest",
        every: int = 16,
    ):
        if combine not in ("sum", "latest"):
            raise ValueError("combine must be 'sum' or 'latest'")
        self.spark = spark
        self.base = base.rstrip("/")
        self.keys = list(keys)
        self.combine = combine
        self.every = max(1, every)

    @property
    def log_path(self) -> str:
        return f"{self.base}/log"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, then fold a snapshot if this batch is a compaction point."""
        df.write.mode("overwrite").parquet(f"{self.log_path}/batch_id={batch_id}")
        if (batch_id + 1) % self.every == 0:
            self.state(batch_id).write.mode("overwrite").parquet(
                f"{self.base}/snapshot/upto={batch_id}"
            )

    def _snapshot_before(self, batch_id: int) -> int | None:
        """The last snapshot strictly before ``batch_id``, whatever interval it was written at."""
        try:
            snapshots = self.spark.read.parquet(f"{self.base}/snapshot")
        except AnalysisException:
            return None
        return snapshots.where(F.col("upto") < batch_id).agg(F.max("upto")).first()[0]

    def state(self, batch_id: int) -> DataFrame:
        """The merged rows of all batches up to and including ``batch_id``."""
        logs = self.spark.read.parquet(self.log_path)
        start = self._snapshot_before(batch_id)
        recent = logs.filter(F.col("batch_id") <= batch_id)
        if start is not None:
            snap = self.spark.read.parquet(f"{self.base}/snapshot/upto={start}")
            recent = recent.filter(F.col("batch_id") > start)
            rows = snap.unionByName(recent.select(*snap.columns))
        else:
            rows = recent
        return self._merge(rows)

    def _merge(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        if self.combine == "sum":
            merged = rows.groupBy(*self.keys).agg(
                *[F.sum(c).alias(c) for c in values], F.max("batch_id").alias("batch_id")
            )
            return merged.select(*self.keys, *values, "batch_id")
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in [*values, "batch_id"]])

    def last_batch(self) -> int | None:
        """The highest batch id with written rows, from the log's file listing."""
        try:
            files = self.spark.read.parquet(self.log_path).inputFiles()
        except AnalysisException:
            return None
        ids = [int(m.group(1)) for f in files if (m := re.search(r"batch_id=(\d+)", f))]
        return max(ids) if ids else None

    def current(self) -> DataFrame:
        """The merged rows as of the last written batch (without the ``batch_id`` column)."""
        last = self.last_batch()
        if last is None:
            raise ValueError(f"nothing has been written under {self.base}")
        return self.state(last).drop("batch_id")
