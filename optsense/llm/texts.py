"""Batches of whole texts for vectorised work in tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(id_col: str) -> Column:
    """Whether a row is kept from learning: a third of all ids, chosen by checksum.

    Rows with a null id are never learned from.
    """
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def in_sample(id_col: str, n_rows: int, max_rows: int) -> Column:
    """Keeps about ``max_rows`` of ``n_rows`` rows, always the same ones; all if they are fewer."""
    share = min(1.0, max_rows / max(n_rows, 1))
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 20)) < int(share * (1 << 20))


def slices(texts: Sequence[str | None], max_chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Runs of neighbouring texts of about ``max_chars`` characters, with their first position.

    A longer text makes a run of its own; null counts as empty. Every text is in one run, whole.
    """
    run: list[str] = []
    start = held = 0
    for i, text in enumerate(texts):
        text = text or ""
        if run and held + len(text) > max_chars:
            yield start, run
            run, start, held = [], i, 0
        run.append(text)
        held += len(text)
    if run:
        yield start, run
