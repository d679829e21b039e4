"""Near-duplicate embeddings: all pairs above a cosine, found by dual traversal of cover trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optsense.llm.graph import connected_components
from optsense.session import stored

#: Slack for rounding in distance bounds; the cosine itself is compared without any.
_SLACK = 1e-6


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


class CoverTree:
    """Nested covers of unit vectors: each level's balls have half the radius of the one above.

    ``members`` are the positions below a node, the first of them its centre; ``radius`` is the
    distance of the farthest one.
    """

    def __init__(self, points: np.ndarray, members: np.ndarray, level: float = 2.0, least: float = 0.02):
        self.members = members
        self.children: list[CoverTree] = []
        centre = points[members[:1]]
        self.radius = float(_distances(centre, points[members]).max()) if len(members) > 1 else 0.0
        if len(members) == 1:
            return
        while level / 2 >= self.radius and level > least:
            level /= 2
        if level <= least:  # vectors this close are told apart one by one
            self.children = [CoverTree(points, members[i:i + 1]) for i in range(len(members))]
            return
        left = members
        while len(left):
            near = _distances(points[left[:1]], points[left])[0] <= level / 2
            near[0] = True
            self.children.append(CoverTree(points, left[near], level / 2, least))
            left = left[~near]


def _spanning(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row and column numbers of links that keep all rows and columns joined that ``linked`` joins."""
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    while rows.any():
        first = int(rows.argmax())
        rows[first] = False
        waiting = [(first, True)]
        while waiting:
            at, is_row = waiting.pop()
            found = np.flatnonzero((linked[at] & columns) if is_row else (linked[:, at] & rows))
            (columns if is_row else rows)[found] = False
            for other in found:
                yield (at, int(other)) if is_row else (int(other), at)
                waiting.append((int(other), not is_row))


class _Links:
    """Counts and joins the pairs that a dual traversal finds."""

    def __init__(self, a: np.ndarray, b: np.ndarray, copies_a: np.ndarray, copies_b: np.ndarray, min_cosine: float):
        self.a, self.b, self.copies_a, self.copies_b, self.min_cosine = a, b, copies_a, copies_b, min_cosine
        self.reach = math.sqrt(2 - 2 * min_cosine) + _SLACK
        self.count_a, self.count_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        self.joins: list[tuple[int, int]] = []

    def visit(self, left: list[CoverTree], right: list[CoverTree], block: int = 1024) -> None:
        """Compare all nodes of two lists; go on below pairs whose balls are near enough."""
        centre_b = np.array([n.members[0] for n in right])
        radius_b = np.array([n.radius for n in right])
        for start in range(0, len(left), block):
            part = left[start:start + block]
            centre_a = np.array([n.members[0] for n in part])
            radius_a = np.array([n.radius for n in part])
            cosine = self.a[centre_a] @ self.b[centre_b].T
            single = (radius_a == 0)[:, None] & (radius_b == 0)[None, :]
            single &= (np.array([len(n.members) for n in part]) == 1)[:, None] & (np.array([len(n.members) for n in right]) == 1)[None, :]
            linked = single & (cosine >= self.min_cosine)
            np.add.at(self.count_a, centre_a, linked @ self.copies_b[centre_b])
            np.add.at(self.count_b, centre_b, self.copies_a[centre_a] @ linked)
            self.joins += [(int(centre_a[i]), int(centre_b[j])) for i, j in _spanning(linked)]
            distance = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))
            near = ~single & (distance <= radius_a[:, None] + radius_b[None, :] + self.reach)
            for i in np.flatnonzero(near.any(axis=1)):
                below: list[CoverTree] = []
                for j in np.flatnonzero(near[i]):
                    below += right[j].children or [right[j]]
                self.visit(part[i].children or [part[i]], below, block)


def _compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between the two blocks of a pair, or within one: ``high``, ``low``, ``links``, other end."""
    points = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    points /= np.linalg.norm(points, axis=1)[:, None]
    copies = rows["copies"].to_numpy()
    within = (rows["block_a"] == rows["block_b"]).all()
    first = np.flatnonzero(rows["block"] == rows["block_a"])
    second = first if within else np.flatnonzero(rows["block"] != rows["block_a"])
    out = {"high": [], "low": [], "links": [], "to_high": [], "to_low": []}
    if len(first) and len(second):
        found = _Links(points[first], points[second], copies[first], copies[second], min_cosine)
        tree = CoverTree(found.a, np.arange(len(first)))
        found.visit([tree], [tree if within else CoverTree(found.b, np.arange(len(second)))])
        high, low = rows["high"].to_numpy(), rows["low"].to_numpy()
        sides = [(first, found.count_a - copies[first])] if within else [(first, found.count_a), (second, found.count_b)]
        for side, count in sides:
            at = side[count > 0]
            out["high"] += high[at].tolist()
            out["low"] += low[at].tolist()
            out["links"] += count[count > 0].tolist()
            out["to_high"] += high[at].tolist()
            out["to_low"] += low[at].tolist()
        for i, j in found.joins:
            a, b = first[i], second[j]
            if a != b:
                out["high"].append(high[a])
                out["low"].append(low[a])
                out["links"].append(0)
                out["to_high"].append(high[b])
                out["to_low"].append(low[b])
    return pd.DataFrame(out, dtype="int64")


def vector_components(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    block_rows: int = 4096,
    max_pivots: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Links and component of every vector, one row per row of ``vectors``.

    Vectors are compared if their labels are equal and not null. Returns the id, ``n_links`` (other
    rows whose cosine is at least ``min_cosine``) and ``component_id``, the smallest id reachable
    over such links, itself included. Null and zero vectors, and those with null or non-finite
    components, have no links. Vectors of one label have one length, or those of another length
    are compared among themselves. Equal vectors are compared once and count as often as they occur.

    Each label is cut into blocks of about ``block_rows`` vectors around up to ``max_pivots``
    pivots. A vector meets another block only if the block's covering radius leaves room for a
    partner, so a task holds two blocks at most. Within them two cover trees are traversed
    together. Results are exact; only the number of blocks depends on the pivots.
    """
    length = F.size(vector_col)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)
    key = (F.xxhash64(label_col, vector_col), F.xxhash64(F.lit(1), label_col, vector_col))
    rows = vectors.select(
        F.col(id_col), F.coalesce(usable, F.lit(False)).alias("usable"), key[0].alias("high"), key[1].alias("low"),
        F.concat_ws("/", F.col(label_col).cast("string"), length.cast("string")).alias("group"), F.col(vector_col).alias("vector"),
    )
    distinct = stored(
        rows.where("usable").groupBy("high", "low")
        .agg(F.count("*").alias("copies"), F.min(id_col).alias("first_id"), F.first("group").alias("group"), F.first("vector").alias("vector")),
        "vectors",
    )
    sizes = {r["group"]: r["count"] for r in distinct.groupBy("group").count().collect()}
    shares = {g: min(max_pivots, math.ceil(n / block_rows)) / n for g, n in sizes.items() if n > block_rows}
    pivots: dict[str, np.ndarray] = {}
    if shares:
        share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("group")]
        chosen = distinct.where(F.pmod("low", F.lit(1 << 30)) < share * (1 << 30)).select("group", "vector").toPandas()
        for group, of_group in chosen.groupby("group"):
            points = np.stack(of_group["vector"].to_numpy()).astype(np.float64)
            pivots[group] = points / np.linalg.norm(points, axis=1)[:, None]
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def near_pivots(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        """Rows of each group with their distances to its pivots."""
        for group, part in rows.groupby("group"):
            points = np.stack(part["vector"].to_numpy()).astype(np.float64)
            points /= np.linalg.norm(points, axis=1)[:, None]
            yield part, _distances(points, shared.value[group]) if group in shared.value else np.zeros((len(part), 1))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, distance in near_pivots(batch):
                yield pd.DataFrame({"group": part["group"], "cell": distance.argmin(axis=1), "distance": distance.min(axis=1)})

    cells = (
        distinct.select("group", "vector").mapInPandas(place, "group string, cell int, distance double")
        .groupBy("group", "cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).toPandas()
    )
    layout = {g: c.sort_values("cell")[["cell", "radius", "n"]].to_numpy() for g, c in cells.groupby("group")}
    blocks = vectors.sparkSession.sparkContext.broadcast(layout)
    reach = math.sqrt(2 - 2 * min_cosine) + _SLACK

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, distance in near_pivots(batch):
                cell, radius, n = blocks.value[part["group"].iloc[0]].T
                parts = np.ceil(n / block_rows).astype(np.int64)
                first = np.r_[0, np.cumsum(parts)]
                distance = distance[:, cell.astype(np.int64)]
                home = distance.argmin(axis=1)
                block = first[home] + part["low"].to_numpy() % parts[home]
                nearest = distance.min(axis=1)[:, None]
                visits = (distance <= radius + reach) & (distance <= nearest + 2 * reach)
                visits[np.arange(len(part)), home] = True
                for other_cell in range(len(cell)):
                    guests = np.flatnonzero(visits[:, other_cell])
                    for other in range(first[other_cell], first[other_cell + 1]):
                        yield part.iloc[guests].assign(
                            block=block[guests], block_a=np.minimum(block[guests], other), block_b=np.maximum(block[guests], other)
                        )

    schema = "high long, low long, copies long, group string, vector array<double>, block long, block_a long, block_b long"
    found = stored(
        distinct.select("high", "low", "copies", "group", F.col("vector").cast("array<double>").alias("vector"))
        .mapInPandas(deal, schema).groupBy("group", "block_a", "block_b")
        .applyInPandas(lambda rows: _compare(rows, min_cosine), "high long, low long, links long, to_high long, to_low long"),
        "links",
    )
    links = found.where("links = 0").select(F.struct("high", "low").alias("a"), F.struct(F.col("to_high").alias("high"), F.col("to_low").alias("low")).alias("b"))
    components = stored(connected_components(links), "components").select("node.high", "node.low", "component")
    counts = found.groupBy("high", "low").agg(F.sum("links").alias("links"))
    nodes = stored(
        distinct.drop("vector", "group").join(counts, ["high", "low"], "left").join(components, ["high", "low"], "left")
        .withColumn("component", F.coalesce("component", F.struct("high", "low")))
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1),
        "nodes",
    )
    named = stored(nodes.groupBy("component").agg(F.min("first_id").alias("component_id")), "named")
    members = stored(nodes.join(named, "component").select("high", "low", "links", "component_id", F.lit(True).alias("usable")), "members")
    return rows.drop("vector", "group").join(members, ["high", "low", "usable"], "left").select(
        id_col, F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", id_col).alias("component_id")
    )
