"""Cut documents into shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optsense.session import stored

#: Bits that one pass over the documents of oversized buckets can add to the directory.
_STEP = 8


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the hash, as text."""
    return F.substring(F.lpad(F.bin("hash"), 64, "0"), 1, bits)


def shard_directory(sizes: DataFrame, max_bytes: int, max_bits: int = 64) -> DataFrame:
    """The buckets of an extendible hash table: ``shard`` (hash prefix), ``bits``, ``shard_bytes``.

    ``sizes`` has columns ``hash`` (64 bits) and ``bytes``. The directory starts as one bucket.
    Only a bucket above ``max_bytes`` splits on its next bit, until every bucket fits or has a
    single hash left. Each pass sums the documents of the open buckets over several further bits
    at once, and keeps the shortest prefix that fits.
    """
    done: DataFrame | None = None
    open_rows, depth = sizes, 0
    while True:
        deepest = min(depth + _STEP, max_bits)
        cells = stored(
            open_rows.groupBy(_prefix(deepest).alias("cell"))
            .agg(F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")),
            "cells",
        )
        levels = cells.select(
            F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("bits"), "cell", "bytes", "low", "high"
        )
        buckets = levels.groupBy("bits", F.expr("substring(cell, 1, bits)").alias("shard")).agg(
            F.sum("bytes").alias("shard_bytes"), (F.min("low") == F.max("high")).alias("single")
        )
        buckets = buckets.withColumn("fits", (F.col("shard_bytes") <= max_bytes) | F.col("single") | (F.col("bits") == max_bits))
        parents = buckets.where("fits").select((F.col("bits") + 1).alias("bits"), F.col("shard").alias("parent"))
        fitting = buckets.where("fits").withColumn("parent", F.expr("substring(shard, 1, bits - 1)"))
        # a prefix of a bucket that fits never needs its own split: keep the shortest
        shortest = stored(fitting.join(parents, ["bits", "parent"], "left_anti").select("shard", "bits", "shard_bytes"), "buckets")
        done = shortest if done is None else done.unionByName(shortest)
        too_big = stored(buckets.where((F.col("bits") == deepest) & ~F.col("fits")).select(F.col("shard").alias("cell")), "oversized")
        if deepest == max_bits or too_big.isEmpty():
            return done
        open_rows = stored(
            open_rows.withColumn("cell", _prefix(deepest)).join(too_big, "cell", "left_semi").select("hash", "bytes"), "open"
        )
        depth = deepest + 1


def assign_shards(hashed: DataFrame, directory: DataFrame) -> DataFrame:
    """``hashed`` with the ``shard`` and ``shard_bytes`` of the bucket that holds its ``hash``.

    Buckets differ little in depth, because hashes are even. Those below one prefix of the least
    depth travel together, so a document meets its bucket in one equality join.
    """
    least = directory.agg(F.min("bits")).first()[0] or 0
    below = directory.groupBy(F.substring("shard", 1, least).alias("cell")).agg(
        F.collect_list(F.struct("shard", "bits", "shard_bytes")).alias("buckets")
    )
    holds = "filter(buckets, b -> startswith(lpad(bin(hash), 64, '0'), b.shard))[0]"
    return (
        hashed.withColumn("cell", _prefix(least)).join(stored(below, "buckets-by-prefix"), "cell")
        .withColumn("bucket", F.expr(holds))
        .select(*hashed.columns, "bucket.shard", "bucket.shard_bytes")
    )


def shard_documents(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard of every document: the id, ``n_bytes``, ``shard``, ``shard_bytes``, ``oversized``.

    A shard is named by the hash prefix that all its documents share; the only shard of a small
    table is the empty prefix. Documents are hashed by id and text, so rows that repeat an id are
    spread too. Null texts have 0 bytes. A shard above the limit has rows of a single hash only:
    one document longer than the limit, or exact repeats of one row. It is marked ``oversized``.
    Other columns are ignored.
    """
    hashed = stored(
        docs.select(
            F.col(id_col), F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("bytes"),
            F.xxhash64(F.col(id_col), F.col(text_col)).alias("hash"),
        ),
        "hashed",
    )
    directory = stored(shard_directory(hashed.select("hash", "bytes"), max_bytes), "directory")
    return assign_shards(hashed, directory).select(
        id_col, F.col("bytes").alias("n_bytes"), "shard", "shard_bytes", (F.col("shard_bytes") > max_bytes).alias("oversized")
    )
