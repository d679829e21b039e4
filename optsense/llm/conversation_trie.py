"""The prefix trie of conversations: what they share from their first turn on."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from optsense.llm.radix_tree import Node, insert
from optsense.session import stored

#: Bytes of a turn id: four for the length of the text, twelve of a hash of role and text.
TURN_BYTES = 16
#: Bytes of turn ids that one task holds as a tree.
_SLICE_BYTES = 4 << 20
#: Ids joined in one row before they are hashed.
_IDS_PER_ROW = 1000
_NO_ENDS = hashlib.sha256().hexdigest()


def _turn_id(role: Column, text: Column) -> Column:
    """A turn's fixed-width id as hex digits, big-endian; null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    length = F.lpad(F.hex(F.octet_length(text)), 8, "0")
    content = F.concat_ws(" ", F.octet_length(role).cast("string"), role, text)
    return F.concat(length, F.substring(F.sha2(content, 256), 1, 2 * (TURN_BYTES - 4)))


def conversation_paths(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, its turns' ids in order, one after another.

    Turns stand in order of ``turn_col``, null first; those that tie, in order of their ids. Rows
    without a conversation id are left out. ``conversations`` may list ids that have no turns.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), _turn_id(F.col(role_col), F.col(text_col)).alias("id"))
    rows = turns.select(F.col(id_col).alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).alias("conv_id")), allowMissingColumns=True)
    ids = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["id"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("path"))


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one path as one row, with their ids joined."""
    for batch in batches:
        paths, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()
        rows, start = [], 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or paths[i] != paths[start] or i - start == _IDS_PER_ROW:
                rows.append((paths[start], ids[start], i - start, ",".join(map(str, ids[start:i]))))
                start = i
        if rows:
            types = (pa.binary(), batch.schema.field("conv_id").type, pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["path", "first", "n", "ids"])


def _hashed_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path with the hash of all its ids; rows come in order of path and first id."""
    held: list = []

    def done(schema: pa.Schema, rows: list) -> pa.RecordBatch:
        columns = list(zip(*((*row[:3], row[3].hexdigest()) for row in rows)))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], names=["path", "first", "n", "ends"])

    schema = None
    for batch in batches:
        schema = batch.schema
        for path, first, n, ids in zip(*(batch.column(c).to_pylist() for c in schema.names)):
            if held and held[-1][0] == path:
                held[-1][2] += n
                held[-1][3].update(b"," + ids.encode())
            else:
                held.append([path, first, n, hashlib.sha256(ids.encode())])
        if len(held) > 1:
            yield done(schema, held[:-1])
            held = held[-1:]
    if held:
        yield done(schema, held)


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per distinct path: ``first`` conversation, their number ``n`` and the hash of their ids, ``ends``.

    A path that very many conversations share is sorted by several tasks. Only rows of many joined
    ids then meet, in order, and stream through a hash.
    """
    kind = paths.schema["conv_id"].dataType.simpleString()
    joined = stored(
        paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .mapInArrow(_joined_ids, f"path binary, first {kind}, n long, ids string"),
        "joined-ids",
    )
    return joined.repartition("path").sortWithinPartitions("path", "first").mapInArrow(
        _hashed_ids, f"path binary, first {kind}, n long, ends string"
    )


class _Below:
    """Sums over what lies below a place in the tree; ``rows`` are nodes that wait for their parent."""

    __slots__ = ("n", "first", "children", "leaves", "saved", "rows")

    def __init__(self, n=0, first=None, children=0, leaves=0, saved=0, rows=()):
        self.n, self.first, self.children, self.leaves, self.saved = n, first, children, leaves, saved
        self.rows = list(rows)

    def add(self, other: _Below) -> None:
        if other.first is not None:
            self.first = other.first if self.first is None else min(self.first, other.first)
        self.n += other.n
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.rows += other.rows


class _Visit:
    """A node of the radix tree on the way down, with the sums of the children already left."""

    __slots__ = ("node", "children", "start", "below", "is_open", "first_open", "last_open")

    def __init__(self, node: Node, start: int, on_first: bool, on_last: bool):
        self.node, self.children, self.start = node, node.items(), start
        self.below = _Below(*node.value[:5]) if node.value else _Below()
        self.is_open = on_first or on_last
        self.first_open = on_first and node.value is None
        self.last_open = max((byte for byte, _ in node.items()), default=None) if on_last else None


def _turn_nodes(root: Node, is_whole: bool) -> list[list]:
    """Rows for the places in a radix tree at which a turn ends.

    The tree holds neighbouring paths. Unless it ``is_whole``, prefixes of its first and its last
    path may go on in other trees. What hangs directly on such a prefix becomes a row with a
    ``path``, to be put into a later tree; nodes below it name their parent by ``parent_id``.
    """
    path, ids, out = bytearray(), [b""], []

    def enter(node: Node, first_bytes: bytes, on_first: bool, on_last: bool) -> _Visit:
        visit = _Visit(node, len(path) if first_bytes else -1, on_first, on_last)
        path.extend(first_bytes + node.run)
        for end in range(len(ids) * TURN_BYTES, len(path) + 1, TURN_BYTES):
            ids.append(hashlib.blake2b(ids[-1] + path[end - TURN_BYTES:end], digest_size=TURN_BYTES).digest())
        return visit

    def leave(visit: _Visit) -> _Below:
        below, ends = visit.below, visit.node.value and visit.node.value[5]
        for depth in range(len(path) // TURN_BYTES, visit.start // TURN_BYTES, -1):
            at = depth * TURN_BYTES
            if visit.is_open:
                for row in below.rows:
                    row[10] = ids[depth]
                if below.n:
                    out.append([bytes(path[:at]), below.first, depth, None, below.n, below.children, below.leaves, below.saved, ends, None, None])
                below = _Below()
            else:
                text_bytes = int.from_bytes(path[at - TURN_BYTES:at - TURN_BYTES + 4]) if depth else 0
                leaves, saved = below.leaves + (not below.children), below.saved + (below.n - 1) * text_bytes
                for row in below.rows:
                    row[3] = below.first
                row = [None, below.first, depth, None, below.n, below.children, leaves, saved, ends or _NO_ENDS, ids[depth], None]
                out.append(row)
                below = _Below(below.n, below.first, 1, leaves, saved, [row])
            ends = None
        return below

    visits = [enter(root, b"", not is_whole, not is_whole)]
    while visits:
        visit = visits[-1]
        byte, child = next(visit.children, (None, None))
        if child is not None:
            visits.append(enter(child, bytes([byte]), visit.first_open, byte == visit.last_open))
            visit.first_open = False
            continue
        below = leave(visits.pop())
        if visits:
            visits[-1].below.add(below)
            del path[visit.start:], ids[visit.start // TURN_BYTES + 1:]
    return out


def _node_rows(schema: StructType, is_whole: bool):
    """A task that puts its paths into a radix tree and returns the rows of ``_turn_nodes``."""
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = None
        for batch in batches:
            values = zip(*(batch.column(c).to_pylist() for c in ("n", "first", "children", "leaves", "saved", "ends")))
            for path, value in zip(batch.column("path").to_pylist(), values):
                root = insert(root, path, value)
        found = _turn_nodes(root, is_whole) if root else []
        for start in range(0, len(found), 10_000):
            columns = zip(*found[start:start + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return rows


def conversation_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the prefix trie of all conversations, from the rows of ``conversation_paths``.

    Each distinct sequence of first turns is a node, from the empty one (depth 0). A conversation
    belongs to every node it starts with. Returns ``conv_id`` (the smallest that belongs to the
    node), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children at or below it), ``saved_tokens`` (bytes that needn't be processed again if shared
    turns are processed once, at or below it) and ``ends_sha256`` (of the ids of the conversations
    that end there, in order, joined by commas). No conversations give no nodes.

    Neighbouring paths form a radix tree per task. Only nodes at the edges of a tree, those that
    start its first or its last path, can go on in other trees; they are few, and go into the next,
    smaller round of trees, until one tree holds the rest. One conversation's path has to fit a row.
    """
    kind = paths.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"path binary, conv_id {kind}, depth long, parent_conv_id {kind}, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, node_id binary, parent_id binary"
    )
    zero = F.lit(0).cast("long")
    rest = stored(
        _distinct_paths(paths).select("path", "n", "first", zero.alias("children"), zero.alias("leaves"), zero.alias("saved"), "ends"),
        "distinct-paths",
    )
    least_slices = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = []
    while not found or slices > 1:
        size = rest.agg(F.sum(F.octet_length("path") + TURN_BYTES)).first()[0] or 0
        slices = max(least_slices, -(-size // _SLICE_BYTES))
        rows = stored(rest.repartitionByRange(slices, "path").mapInArrow(_node_rows(schema, slices == 1), schema), "trie-nodes")
        found.append(rows.where("path is null").drop("path"))
        rest = stored(
            rows.where("path is not null").groupBy("path").agg(
                F.sum("n_convs").alias("n"), F.min("conv_id").alias("first"), F.sum("n_children").alias("children"),
                F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"), F.max("ends_sha256").alias("ends"),
            ),
            "open-paths",
        )
        least_slices = 1
    nodes = reduce(DataFrame.unionByName, found)
    later = reduce(DataFrame.unionByName, found[1:], found[0].limit(0)).select(
        F.col("node_id").alias("parent_id"), F.col("conv_id").alias("later_conv_id")
    )
    return nodes.join(later, "parent_id", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "later_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256",
    )
