"""Find benchmark passages in documents with suffix arrays over the documents' words."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optsense.llm.texts import slices
from optsense.session import stored

#: A-Z in lower case; bytes that are no part of a word become spaces.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
_PASSAGES = "array<struct<item_id: string, start: bigint, end: bigint>>"
_BREAK = b"|"  # stands between texts and is no word


def text_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of digits, letters and all characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class BenchmarkSuffixes:
    """Every window of the benchmark's items, as a prefix to look up in a suffix array.

    A window is ``window`` consecutive words of an item; a shorter item is one window.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        self.window = window
        self.ids: list[object] = []
        self.vocabulary: dict[bytes, int] = {}
        found: dict[int, list[tuple[list[int], int]]] = {}
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in text_words(text)]
            if words:
                length = min(window, len(words))
                for start in range(len(words) - length + 1):
                    found.setdefault(length, []).append((words[start:start + length], len(self.ids)))
                self.ids.append(item_id)
        self.least = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        self.by_length = {}
        for length, windows in found.items():
            words = np.array([w for w, _ in windows], dtype=np.int64)
            np.minimum.at(self.least, words[:, 0], length)
            self.by_length[length] = words, np.array([i for _, i in windows])

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and item of every window found in ``words`` (0: not in any item).

        The suffix array holds each suffix that can start a window: enough words of the benchmark's
        vocabulary follow. Suffixes are sorted by their first ``window`` words, then every test
        suffix is found by binary search, with all places where it occurs.
        """
        breaks = np.r_[np.flatnonzero(words == 0), len(words)]
        place = np.arange(len(words))
        follow = breaks[np.searchsorted(breaks, place)] - place
        suffixes = place[follow >= self.least[words]]
        padded = np.r_[words, np.zeros(self.window, dtype=words.dtype)].astype(">u4")
        view = np.lib.stride_tricks.sliding_window_view(padded, self.window)[suffixes]
        keys = np.ascontiguousarray(view).view(f"S{4 * self.window}").ravel()
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        starts, lengths, items = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0, int)]
        for length, (windows, item) in self.by_length.items():
            first = np.zeros((len(windows), self.window), dtype=">u4")
            first[:, :length] = windows
            last = np.full((len(windows), self.window), 0xFFFFFFFF, dtype=">u4")
            last[:, :length] = windows
            low = np.searchsorted(keys, first.view(keys.dtype).ravel(), "left")
            high = np.searchsorted(keys, last.view(keys.dtype).ravel(), "right")
            n = high - low
            at = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            starts.append(suffixes[at])
            lengths.append(np.full(len(at), length))
            items.append(np.repeat(item, n))
        return np.concatenate(starts), np.concatenate(lengths), np.concatenate(items)


def _longest(starts: np.ndarray, ends: np.ndarray, items: np.ndarray) -> list[tuple[int, int, int]]:
    """Joins the overlapping windows of each item to whole passages: item, start and end."""
    out: list[tuple[int, int, int]] = []
    for i in np.lexsort((starts, items)):
        if out and out[-1][0] == items[i] and starts[i] <= out[-1][2]:
            out[-1] = out[-1][0], out[-1][1], max(out[-1][2], int(ends[i]))
        else:
            out.append((int(items[i]), int(starts[i]), int(ends[i])))
    return out


def _search(texts: list[str], suffixes: BenchmarkSuffixes) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Number of words and passages of each text."""
    joined = b" | ".join(t.encode("utf-8", "surrogatepass").translate(_WORD_BYTES) for t in texts) + b" |"
    tokens = joined.split()
    known = suffixes.vocabulary.get
    words = np.fromiter((known(t, 0) for t in tokens), dtype=np.int64, count=len(tokens))
    is_break = np.fromiter((t == _BREAK for t in tokens), dtype=bool, count=len(tokens))
    ends = np.flatnonzero(is_break)
    begins = np.r_[0, ends[:-1] + 1]
    starts, lengths, items = suffixes.matches(words)
    doc = np.searchsorted(ends, starts)
    order = np.argsort(doc, kind="stable")
    bounds = np.searchsorted(doc[order], np.arange(len(texts) + 1))
    for d in range(len(texts)):
        mine = order[bounds[d]:bounds[d + 1]]
        begin = starts[mine] - begins[d]
        yield int(ends[d] - begins[d]), _longest(begin, begin + lengths[mine], items[mine]) if len(mine) else []


def _searcher(shared: Broadcast) -> Callable[..., Column]:
    """Column function that looks up a broadcast block of the benchmark in whole texts."""

    @F.pandas_udf(f"n_words long, passages {_PASSAGES}")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        suffixes = BenchmarkSuffixes(*shared.value)
        for texts in batches:
            rows = [
                (n, [(suffixes.ids[i], start, end) for i, start, end in passages])
                for _, run in slices(texts.tolist(), 4 << 20) for n, passages in _search(run, suffixes)
            ]
            yield pd.DataFrame(rows, columns=["n_words", "passages"])

    return search


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_block_bytes: int = 16 << 20,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words`` and ``passages`` of each whole text.

    ``passages`` has a struct for each longest run of words that windows of one item cover:
    ``item_id`` (text), ``start`` and ``end`` (word positions, end excluded). A window is
    ``window`` consecutive words of an item, all words of a shorter one. Null and empty texts have
    no words; null and empty items match nothing. Rows of the benchmark may repeat.

    Columns of ``docs`` named like a result column are replaced.

    Each task sorts suffix arrays over slices of its documents and looks up every suffix of the
    benchmark. The benchmark is sent to the tasks in blocks of about ``max_block_bytes``, one pass
    over the documents each; a task holds one block at a time. What a block finds is stored by the
    hash of the text, before the next block starts.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / max_block_bytes))
    block = F.pmod(F.xxhash64(item_id_col, item_text_col), F.lit(n_blocks))
    searched = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    key = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))
    earlier = None
    for k in range(n_blocks):
        items = [
            (r[0], r[1]) for r in
            benchmark.where(block == k).select(F.col(item_id_col).cast("string"), item_text_col).distinct().toLocalIterator()
        ]
        found = searched.withColumn("now", _searcher(docs.sparkSession.sparkContext.broadcast((items, window)))("text"))
        if k < n_blocks - 1:
            hits = found.select(key.alias("key"), F.col("now.passages").alias("passages")).where(F.size("passages") > 0)
            hits = stored(hits.dropDuplicates(["key"]), "passages")
            earlier = hits if earlier is None else earlier.unionByName(hits)
    passages = F.col("now.passages")
    if earlier is not None:
        before = earlier.groupBy("key").agg(F.flatten(F.collect_list("passages")).alias("before"))
        found = found.withColumn("key", key).join(stored(before, "passages"), "key", "left")
        passages = F.concat(F.coalesce("before", F.array().cast(_PASSAGES)), passages)
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_words", "passages")]
    return found.select(*kept, F.col("now.n_words").alias("n_words"), passages.alias("passages"))


def contamination(found: DataFrame, min_share: float = 0.05) -> DataFrame:
    """The result of ``find_passages`` with what it says of each document.

    ``n_hit`` words lie in a passage, of ``n_items`` items; ``items_sha256`` identifies the set of
    items. A document is ``contaminated`` if any word is hit and at least ``min_share`` of all are.
    Other columns of those names are replaced.
    """
    per_unit = round(1 / min_share)

    @F.pandas_udf("n_hit long, n_items long, items_sha256 string")
    def summary(passages: pd.Series) -> pd.DataFrame:
        out = []
        for row in passages:
            covered = reached = 0
            for start, end in sorted((p["start"], p["end"]) for p in row):
                covered += max(0, end - max(start, reached))
                reached = max(reached, end)
            ids = sorted({p["item_id"] for p in row if p["item_id"] is not None})
            out.append((covered, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest()))
        return pd.DataFrame(out, columns=["n_hit", "n_items", "items_sha256"])

    added = ("n_hit", "n_items", "items_sha256", "contaminated")
    row = F.struct(*[F.col(f"`{c}`") for c in found.columns if c not in added])
    return found.select(row.alias("row"), summary("passages").alias("hits")).select("row.*", "hits.*").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * per_unit >= F.col("n_words"))
    )
