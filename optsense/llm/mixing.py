"""Mix document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from optsense.session import stored

#: A word, as documents are measured: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int, budget_share: float = 1.0) -> DataFrame:
    """Words each source should give: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, get ``weights`` in turn and share ``budget_share`` of
    all words by weight. A target stops at ``max_repeats`` times its source's size; what is left
    over is shared by weight among the others until none is above its limit.

    One row per source is small, so plain windows order the sources by how soon they fill up. The
    first one that stays below its limit, when all before it are full, sets the level of the rest.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    by_limit = W.orderBy("fills_at", F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    later = by_limit.rowsBetween(W.currentRow, W.unboundedFollowing)
    earlier = by_limit.rowsBetween(W.unboundedPreceding, -1)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
        .withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(earlier), F.lit(0))) / F.sum("weight").over(later))
        .withColumn("order", F.row_number().over(by_limit))
        .withColumn(
            "open_level",
            F.min_by(F.when(F.col("level") < F.col("fills_at"), F.col("level")), F.when(F.col("level") < F.col("fills_at"), F.col("order")))
            .over(everything),
        )
        .select(
            "source", "source_size",
            F.least(F.col("open_level") * F.col("weight"), F.col("most").cast("double")).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    budget_share: float = 1.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document, one row per row of ``docs``.

    Returns the id, ``source``, ``size`` (words; a null text has none), ``source_size``,
    ``target`` and ``copies`` (0 to ``max_repeats``); the mix takes ``copies * size`` words.

    A source's documents queue in a seeded shuffled order, as often as they may repeat; those that
    would fill over a quarter of its last, partial pass queue behind the others, so that one long
    document doesn't decide what a small source gives. Each turn gets a virtual finish time: the source's words up to its end, divided by the source's target.
    In order of that time, turns are taken until the next would pass the total budget. Reruns
    agree. Rows that repeat an id, source and size tie and are taken alike. Weights are above 0.

    No source and no stretch of time meets in one task: running totals come from sums over about
    as many buckets as a bucket has rows, and an order within each bucket.
    """
    sizes = stored(
        docs.select(
            F.col(id_col), F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    bits = max(1, sizes.count().bit_length() // 2)
    targets = stored(source_targets(sizes, weights, max_repeats, budget_share), "targets").withColumnRenamed("source", "from")
    last_pass = F.col("target") - F.floor(F.try_divide("target", "source_size")) * F.col("source_size")
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col("size")), 2)
    is_late = (F.col("size") * 4 > F.coalesce(last_pass, F.lit(0))).cast("long")
    queued = stored(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["from"])).drop("from")
        .withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("place", shuffled + is_late * (1 << 62))
        .withColumn("bucket", F.shiftrightunsigned("place", 63 - bits)),
        "queued",
    )
    starts = stored(
        queued.groupBy("queue", "bucket").agg(F.sum("size").alias("n")).select(
            "queue", "bucket",
            (F.sum("n").over(W.partitionBy("queue").orderBy("bucket")) - F.col("n")).alias("start"),
        ),
        "bucket-starts",
    )
    tied = W.partitionBy("queue", "bucket").orderBy("place", id_col, "size")
    queued = stored(
        queued.join(starts, ["queue", "bucket"])
        .withColumn("end", F.col("start") + F.sum("size").over(tied)),
        "queued",
    )

    def turn(repeat: int):
        finish = F.try_divide(F.col("source_size") * repeat + F.col("end"), F.col("target"))
        return F.struct(
            finish.alias("finish"), F.col("queue").alias("queue"), F.col("place").alias("place"), F.col(id_col).alias("id"),
            F.col("size").alias("size"),
        )

    slot = F.floor(F.least(F.col("turn.finish"), F.lit(16.0)) * (1 << bits))
    turns = (
        queued.where("target > 0 and size > 0")
        .select(F.explode(F.array(*(turn(r) for r in range(max_repeats)))).alias("turn"))
        .withColumn("slot", slot)
    )
    budget = (sizes.agg(F.sum("size")).first()[0] or 0) * budget_share
    slots = turns.groupBy("slot").agg(F.sum("turn.size").alias("n")).withColumn("total", F.sum("n").over(W.orderBy("slot")))
    full = slots.where(F.col("total") > budget).orderBy("slot").select("slot", F.col("total") - F.col("n")).first()
    if full is None:
        copies = F.when(F.col("target") > 0, F.lit(max_repeats)).otherwise(0)
    else:
        in_order = turns.where(F.col("slot") == full[0]).withColumn(
            "total", F.sum("turn.size").over(W.orderBy("turn")) + full[1]
        )
        cut = in_order.where(F.col("total") > budget).agg(F.min("turn")).first()[0]
        first_left = F.struct(
            F.lit(cut["finish"]).alias("finish"), F.lit(cut["queue"]).alias("queue"), F.lit(cut["place"]).alias("place"),
            F.lit(cut["id"]).cast(docs.schema[id_col].dataType).alias("id"), F.lit(cut["size"]).alias("size"),
        )
        copies = sum((F.when(turn(r) < first_left, 1).otherwise(0) for r in range(max_repeats)), F.lit(0))
        copies = F.when((F.col("target") > 0) & (F.col("size") > 0), copies).otherwise(0)
    return queued.select(id_col, "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, with the columns of ``docs``."""
    size = F.regexp_count(F.col(text_col), F.lit(WORD)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    taken = mix.where("copies > 0").select(
        F.col(id_col).alias("mix_id"), F.col("source").alias("mix_source"), F.col("size").alias("mix_size"), "copies"
    ).distinct()
    same = F.col("id").eqNullSafe(F.col("mix_id")) & F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("size") == F.col("mix_size"))
    return rows.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
