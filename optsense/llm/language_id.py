"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optsense.llm.texts import slices
from optsense.session import stored

ORDER = 4
UNKNOWN = "und"
_SPACE = 32
#: Odd multipliers that turn the last characters, nearest first, into one 64-bit key.
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(sys.maxunicode + 1, _SPACE, dtype=np.uint32)
    for point in range(sys.maxunicode + 1):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def _histories(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter or word gap with the characters before it, nearest first, and its text's place.

    Everything that is no letter counts as one space between words; a text begins after spaces.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    chars = _letters()[points]
    before = np.r_[np.uint32(_SPACE), chars[:-1]] if len(chars) else chars
    first = np.r_[True, doc[1:] != doc[:-1]] if len(doc) else np.empty(0, bool)
    keep = (chars != _SPACE) | ((before != _SPACE) & ~first)
    chars, doc = chars[keep], doc[keep]
    columns = np.full((ORDER, len(chars)), _SPACE, dtype=np.uint32)
    columns[0] = chars
    for back in range(1, ORDER):
        same = doc[back:] == doc[:-back]
        columns[back, back:][same] = chars[:-back][same]
    return columns, doc


def _keys(columns: np.ndarray, first: int, last: int) -> np.ndarray:
    """One key for the characters ``first`` to ``last - 1`` places back."""
    out = np.full(columns.shape[1], last - first, dtype=np.uint64)
    for back in range(first, last):
        out += (columns[back].astype(np.uint64) + np.uint64(1)) * _MULTIPLIERS[back - first]
    return out


def _gram_keys(grams: pd.Series) -> pd.Series:
    """Keys of equally long character sequences, as signed numbers."""
    if grams.empty:
        return pd.Series(dtype="int64")
    columns = np.frombuffer("".join(grams).encode("utf-32-le"), dtype="<u4").reshape(len(grams), -1).T[::-1]
    return pd.Series(_keys(columns, 0, len(columns)).view(np.int64))


@dataclass
class _Table:
    """Values per language under hashed keys, dealt by key to broadcast blocks of sorted arrays."""

    blocks: list[Broadcast]
    width: int

    @classmethod
    def of(cls, rows: DataFrame, width: int, block_values: int) -> _Table:
        """``rows`` has ``key`` and ``values``. The driver holds one block at a time."""
        n = max(1, -(-rows.count() * width // block_values))
        blocks = []
        for i in range(n):
            block = rows.where(F.pmod("key", F.lit(n)) == i).select("key", "values").toArrow()
            keys = block["key"].to_numpy().view(np.uint64)
            values = block["values"].combine_chunks().flatten().to_numpy().astype(np.float32).reshape(-1, width)
            order = np.argsort(keys)
            blocks.append(rows.sparkSession.sparkContext.broadcast((keys[order], values[order])))
        return cls(blocks, width)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values under ``keys``, and which keys are known; values of others mean nothing."""
        if len(self.blocks) == 1:
            return self._search(self.blocks[0], keys)
        values, found = np.zeros((len(keys), self.width), np.float32), np.zeros(len(keys), bool)
        block_of = keys.view(np.int64) % len(self.blocks)
        for i, block in enumerate(self.blocks):
            here = np.flatnonzero(block_of == i)
            if len(here):
                values[here], found[here] = self._search(block, keys[here])
                vars(block).pop("_value", None)  # a task holds one block at a time
        return values, found

    def _search(self, block: Broadcast, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, values = block.value
        if not len(known):
            return np.zeros((len(keys), self.width), np.float32), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return values[at], known[at] == keys


@dataclass
class LanguageModels:
    """Character models of all languages and the cross-entropy each text of its own stays under.

    ``grams[n]`` has log probabilities of n characters' last one after the others, ``backoffs[n]``
    the log weight that n - 1 characters leave to the shorter history. ``mean`` and ``spread``
    describe the training text's loss per character.
    """

    languages: list[str]
    grams: dict[int, _Table]
    backoffs: dict[int, _Table]
    floor: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, counts: DataFrame, languages: list[str], block_values: int) -> LanguageModels:
        """``counts`` has the count ``n`` of each ``lang`` and ``gram`` of ``ORDER`` characters."""
        width = len(languages)

        def each(value: Callable[[int], Column]) -> Column:
            return F.array(*(value(k).cast("double") for k in range(width)))

        def c(k: int) -> Column:
            return F.col("c")[k]

        key = F.pandas_udf(_gram_keys, "long")
        by_order = {ORDER: stored(
            counts.groupBy("gram").agg(each(lambda k: F.sum(F.when(F.col("lang") == languages[k], F.col("n")).otherwise(0))).alias("c")),
            "sequences",
        )}
        for n in range(ORDER - 1, 0, -1):  # in how many histories a shorter sequence was seen
            by_order[n] = stored(
                by_order[n + 1].groupBy(F.substring("gram", 2, n).alias("gram")).agg(each(lambda k: F.count_if(c(k) > 0)).alias("c")),
                "sequences",
            )
        floor = np.full(width, -np.log(by_order[1].count() + 1.0))
        grams, backoffs = {}, {}
        shorter = counts.sparkSession.range(1).select(F.lit("").alias("rest"), each(lambda k: F.lit(float(np.exp(floor[k])))).alias("base"))
        for n in range(1, ORDER + 1):
            seen = by_order[n].agg(
                each(lambda k: F.count_if(c(k) == 1)).alias("once"), each(lambda k: F.count_if(c(k) == 2)).alias("twice")
            ).first()
            once, twice = np.array(seen["once"]), np.array(seen["twice"])
            discount = (once / np.maximum(once + 2 * twice, 1)).clip(0.1, 0.9).tolist()
            rows = by_order[n].withColumns({"history": F.substring("gram", 1, n - 1), "rest": F.substring("gram", 2, n - 1)})
            histories = stored(
                rows.groupBy("history").agg(each(lambda k: F.sum(c(k))).alias("total"), each(lambda k: F.count_if(c(k) > 0)).alias("kinds"))
                .select("history", "total", each(
                    lambda k: F.coalesce(F.try_divide(F.col("kinds")[k] * discount[k], F.col("total")[k]), F.lit(1.0))
                ).alias("kept")),
                "histories",
            )
            shares = rows.join(histories, "history").join(shorter, "rest").select("gram", "c", each(
                lambda k: F.coalesce(F.try_divide(F.greatest(c(k) - discount[k], F.lit(0.0)), F.col("total")[k]), F.lit(0.0))
                + F.col("kept")[k] * F.col("base")[k]
            ).alias("p"))
            shares = stored(shares.select("*", key("gram").alias("key"), F.transform("p", F.ln).alias("values")), "shares")
            grams[n] = _Table.of(shares, width, block_values)
            if n > 1:
                logs = histories.select(key("history").alias("key"), F.transform("kept", F.ln).alias("values"))
                backoffs[n] = _Table.of(stored(logs, "backoffs"), width, block_values)
            else:
                floor = floor + np.log(histories.first()["kept"])
            shorter = shares.select(F.col("gram").alias("rest"), F.col("p").alias("base"))
        loss = F.col("values")
        sums = shares.agg(
            each(lambda k: F.sum(c(k))).alias("n"), each(lambda k: F.sum(-c(k) * loss[k])).alias("loss"),
            each(lambda k: F.sum(c(k) * loss[k] * loss[k])).alias("square"),
        ).first()
        mean = np.array(sums["loss"]) / np.array(sums["n"])
        spread = np.sqrt(np.maximum(np.array(sums["square"]) / np.array(sums["n"]) - mean**2, 0))
        return cls(languages, grams, backoffs, floor, mean, spread)

    def _log_p(self, columns: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Log probability of each character in each language, by the longest known history."""
        if n == 0:
            return np.tile(self.floor.astype(np.float32), (columns.shape[1], 1))
        out, found = self.grams[n].find(_keys(columns, 0, n))
        if not found.all():
            rest = columns[:, ~found]
            lower = self._log_p(rest, n - 1)
            if n > 1:
                backoff, known = self.backoffs[n].find(_keys(rest, 1, n))
                lower = lower + np.where(known[:, None], backoff, 0)
            out[~found] = lower
        return out

    def judge(self, texts: list[str], deviations: float) -> pd.DataFrame:
        """``lang_pred``, ``score``, ``cross_entropy`` and ``accepted`` of each text."""
        columns, doc = _histories(texts)
        n_texts = len(texts)
        length = np.bincount(doc, minlength=n_texts)
        has_letter = np.bincount(doc, weights=columns[0] != _SPACE, minlength=n_texts) > 0
        log_p = self._log_p(columns)
        total = np.stack([np.bincount(doc, weights=log_p[:, k], minlength=n_texts) for k in range(log_p.shape[1])], 1)
        best = total.argmax(axis=1)
        score = 1 / np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -700)).sum(axis=1)
        size = np.maximum(length, 1)
        entropy = -total[np.arange(n_texts), best] / size
        limit = self.mean[best] * 1.25 + deviations * self.spread[best] / np.sqrt(size)
        names = np.array(self.languages, dtype=object)
        return pd.DataFrame({
            "lang_pred": np.where(has_letter, names[best], UNKNOWN),
            "score": np.where(has_letter, score, 0.0),
            "cross_entropy": np.where(has_letter, entropy, np.nan),
            "accepted": has_letter & (entropy <= limit),
        })


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            for _, texts in slices(rows["text"].tolist()):
                columns, _ = _histories(texts)
                if not columns.shape[1]:
                    continue
                _, at, n = np.unique(_keys(columns, 0, ORDER), return_index=True, return_counts=True)
                points = np.ascontiguousarray(columns[::-1, at].T).astype("<u4")
                joined = points.tobytes().decode("utf-32-le", "replace")
                grams = [joined[i:i + ORDER] for i in range(0, len(joined), ORDER)]
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", block_values: int = 1 << 23
) -> LanguageModels | None:
    """Fit one model per language on all rows whose text and language are known.

    Sequences of four characters are counted in every row, and the models keep all of them. The
    driver and the tasks look them up in blocks of about ``block_values`` numbers, one at a time,
    so large alphabets and many languages take more blocks, not more memory. None if no row has a
    letter and a language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counts = stored(
        rows.mapInPandas(_count_grams, "lang string, gram string, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "character-counts",
    )
    languages = [r["lang"] for r in counts.select("lang").distinct().orderBy("lang").collect()]
    return LanguageModels.fit(counts, languages, block_values) if languages else None


def identify_language(
    docs: DataFrame,
    models: LanguageModels | None,
    text_col: str = "text",
    deviations: float = 8.0,
) -> DataFrame:
    """``docs`` with the struct column ``language`` of each whole text, in place of any other so named.

    ``lang_pred`` is the language with the lowest cross-entropy per character, the first by name
    if two are equal, and ``und`` if the text is null or has no letter. ``score`` is its
    probability among the learned languages. ``accepted`` is false for ``und`` and for texts whose
    cross-entropy lies further above that of the language's own training text than ``deviations``
    standard deviations of a text of that length and a quarter of the mean; those are in no known
    language. Without models every text is ``und``.
    """
    kind = "lang_pred string, score double, cross_entropy double, accepted boolean"
    if models is None:
        return docs.withColumn(
            "language",
            F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                     F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("accepted")),
        )

    @F.pandas_udf(kind)
    def judged(texts: pd.Series) -> pd.DataFrame:
        parts = [models.judge(run, deviations) for _, run in slices(texts.tolist())]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=[c.split()[0] for c in kind.split(", ")])

    return docs.withColumn("language", judged(F.col(text_col)))
