"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optsense.llm.graph import connected_components
from optsense.session import stored

#: Codes that one lowest node of the index holds.
LEAF = 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A bit is 1 if
    it is set in over half the XXH64 values (seed 42) of all shingles, repeats included. A text
    with fewer words is one shingle; one without words, or null, has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) <= shingle_words:
        hashes = [digest(join(words), 42)]
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
        hashes = [digest(join(s), 42) for s in shingles]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``text_fingerprint`` as a column of type long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _block_keys(code: Column, max_bits: int) -> Column:
    """Keys of which two codes that differ in at most ``max_bits`` bits share at least one.

    The code is cut into ``max_bits + 1`` blocks, one of which must be equal; the other bits are
    cut the same way again. A key holds both equal blocks and their places.
    """
    n = max_bits + 1

    def cut(positions: list[int]) -> list[list[int]]:
        return [list(map(int, part)) for part in np.array_split(positions, n)]

    def mask(positions: list[int]) -> int:
        return int(np.array(sum(1 << p for p in positions), dtype=np.uint64).astype(np.int64))

    keys = []
    for i, block in enumerate(cut(list(range(64)))):
        rest = [p for p in range(64) if p not in set(block)]
        for j, second in enumerate(cut(rest)):
            shared = code.bitwiseAND(F.lit(mask(block + second)))
            keys.append(F.struct(F.lit(i * n + j).alias("place"), shared.alias("bits")))
    return F.array(*keys)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order of the binary-reflected Gray code."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Codes in Gray order under a tree of nodes that hold the bits their codes share.

    Neighbours in Gray order share long bit patterns, so a node's pattern is tested once for all
    codes below it. A child tests only the bits its parent doesn't share, on top of the
    differences counted so far, and a node whose count passes the limit is left with its group.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        self.free = np.ones(len(codes), dtype=bool)
        everything = np.uint64(0xFFFFFFFFFFFFFFFF)
        level = [(self.codes, np.full(len(codes), everything))]
        while len(level[-1][0]) > LEAF:
            values, masks = level[-1]
            starts = np.arange(0, len(values), LEAF)
            ones = np.bitwise_and.reduceat(values & masks, starts)
            zeros = np.bitwise_and.reduceat(~values & masks, starts)
            level.append((ones, ones | zeros))
        self.levels = level[::-1]

    def take_near(self, code: np.uint64, max_bits: int) -> np.ndarray:
        """Codes within ``max_bits`` of ``code`` that no earlier call has taken."""
        nodes = np.arange(len(self.levels[0][0]))
        differing = np.zeros(len(nodes), dtype=np.int64)
        above = np.zeros(len(nodes), dtype=np.uint64)
        for depth, (values, masks) in enumerate(self.levels):
            if depth:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                inside = nodes < len(values)
                nodes = nodes[inside]
                differing = np.repeat(differing, LEAF)[inside]
                above = np.repeat(above, LEAF)[inside]
            added = (values[nodes] ^ code) & masks[nodes] & ~above
            differing = differing + np.bitwise_count(added)
            near = differing <= max_bits
            nodes, differing, above = nodes[near], differing[near], masks[nodes[near]]
        nodes = nodes[self.free[nodes]]
        self.free[nodes] = False
        return self.codes[nodes]


def _spanning_links(codes: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all codes which chains of near codes join, fewer than there are codes."""
    if not len(codes):
        return
    index = GrayIndex(codes)
    for position in range(len(codes)):
        if not index.free[position]:
            continue
        index.free[position] = False
        waiting = [index.codes[position]]
        while waiting:
            code = waiting.pop()
            found = index.take_near(code, max_bits)
            yield from ((int(code), int(other)) for other in found)
            waiting.extend(found)


def _grouped_codes(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The codes that share their key with another one; ``keys`` come in order."""
    same = keys[1:] == keys[:-1]
    return np.unique(codes[np.r_[same, False] | np.r_[False, same]]) if len(keys) else codes


def near_codes(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all codes which chains of near codes join.

    ``codes`` has one column ``code`` of distinct 64-bit numbers. Shared blocks of bits only bring
    codes to the same task; one that shares none there has no near code. A task puts the rest of many
    groups into one Gray-order index, which finds the links. One link fewer than codes is enough to
    join a group, so none is written out as pairs.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            keys = rows["place"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ rows["bits"].to_numpy().view(np.uint64)
            grouped = _grouped_codes(keys, rows["code"].to_numpy().view(np.uint64))
            pairs = np.array(list(_spanning_links(grouped, max_bits)), dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            last = (batch["place"] == batch["place"].iloc[-1]) & (batch["bits"] == batch["bits"].iloc[-1])
            if not last.all() or (held and (held[-1][["place", "bits"]].iloc[-1] != batch[["place", "bits"]].iloc[-1]).any()):
                yield links(pd.concat([*held, batch[~last]]))
                held = []
            held.append(batch[last])
        if held:
            yield links(pd.concat(held))

    return (
        codes.select("code", F.explode(_block_keys(F.col("code"), max_bits)).alias("key"))
        .select("key.place", "key.bits", "code")
        .repartition("place", "bits")
        .sortWithinPartitions("place", "bits")
        .mapInPandas(search, "a long, b long")
    )


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Near-duplicate component of every document.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable over fingerprints that differ in at most ``max_bits`` bits, itself
    included. Null and empty texts have fingerprint 0 and are linked like any other. Rows with a
    null id belong to their component but never name it unless it has no other id. Other columns
    are ignored.

    Equal fingerprints collapse to one before the search, so copies cost one row.
    """
    prints = stored(
        docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints"
    )
    codes = stored(prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min(id_col).alias("first_id")), "codes")
    components = stored(connected_components(near_codes(codes.select("code"), max_bits)), "components")
    rooted = stored(
        codes.join(components, codes["code"] == components["node"], "left")
        .select("code", "first_id", F.coalesce("component", "code").alias("root")),
        "rooted",
    )
    named = stored(
        rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "named"
    )
    members = stored(rooted.join(named, "root").select(F.col("code").alias("fingerprint"), "component_id"), "members")
    return prints.join(members, "fingerprint").select(id_col, "fingerprint", "component_id")
