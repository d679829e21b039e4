"""Where jobs put the tables they write and read back.

Outputs and lineage cuts go to the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor sees them and a lost executor never takes a written table with it. Only a
local-mode session without that setting (tests, a laptop) gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``, set locally if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="optsense-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later actions reuse it.

    A reliable checkpoint survives executor loss, unlike a cached or locally checkpointed copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and return the table read back.

    Like ``cut_lineage`` it survives executor loss; besides, the planner sees the table's true
    size, so it broadcasts a small side of a join before anything is shuffled.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fixed_layout(df: DataFrame, keys: Sequence[str] = (), n: int | None = None) -> DataFrame:
    """A repeatable layout: ``n`` partitions, rows sorted within each by every column.

    With ``keys`` rows are hash-partitioned by them (all rows of a key together); without, they
    are dealt round-robin after a local sort, which keeps partitions even however many copies of
    one row or key arrive. Seeded sampling inside model fits depends on layout and order, so a
    fixed layout makes fits repeatable.
    """
    parts = int(n or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartition(parts, *keys) if keys else df.repartition(parts)
    sortable = [c for c in df.columns if df.schema[c].dataType.typeName() not in ("array", "vector", "map", "struct")]
    return out.sortWithinPartitions(*sortable)


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Session settings sized for a quote table of ``input_bytes`` on ``total_cores`` cores.

    - Scan splits of 512 MiB: Parquet column pruning reads a fraction of each split (a query
      touches about 10 of 34 columns), so larger splits keep task counts manageable.
    - Shuffle partitions sized for the widest shuffle, the quote side of quote-grain joins
      (about a quarter of the input after pruning), at about 200 MiB each and at least two per
      core; adaptive execution then coalesces the many small daily shuffles.
    - Skew-join splitting on, so a hot (underlying, day) key is cut into several tasks, and a
      64 MiB broadcast limit: daily tables and thresholds of a few million rows still broadcast.
    - Checkpoint cleaning on, so lineage cuts are removed from the shared folder once no
      DataFrame refers to them (set before the session starts).
    """
    if input_bytes <= 0 or total_cores <= 0:
        raise ValueError("input size and core count must be positive")
    mib = 1024 * 1024
    widest = input_bytes // 4
    partitions = max(2 * total_cores, -(-widest // (200 * mib)))
    return {
        "spark.sql.files.maxPartitionBytes": str(512 * mib),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * mib),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * mib),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * mib),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
