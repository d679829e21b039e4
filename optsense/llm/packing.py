"""Pack tokenized documents into training sequences of one length, nearly without padding."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from optsense.session import stored

_ID_BYTES = 4
_SLICE_CHARS = 1 << 20
_CACHED_WORDS = 1 << 19
#: Bytes of token ids in one batch of output, and in one task that merges leftovers.
_BATCH_BYTES = 8 << 20
_MERGE_BYTES = 32 << 20


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, filled in as words turn up.

    It serves tokenizers that lower-case, drop white space and never join a letter or digit with
    the punctuation after it. So a text's ids are its words' ids in a row.
    """

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._model = self._tokenizer.model

    def __missing__(self, word: str) -> bytes:
        body, lower = word.rstrip(".,;:!?"), word.lower()
        if body != word and body[-1:].isalnum():
            ids = self[body] + self[word[len(body):]]
        elif not (word.isascii() and word.isalpha()):
            ids = _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        elif word != lower:
            ids = self[lower]
        else:
            ids = _packed([token.id for token in self._model.tokenize(word)])
        if len(word) <= 100:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text, taken in slices that end at spaces."""
        if len(self) > _CACHED_WORDS:
            self.clear()
        parts, start = [], 0
        while start < len(text):
            end = text.find(" ", start + _SLICE_CHARS)
            end = len(text) if end < 0 else end
            parts.append(b"".join(map(self.__getitem__, text[start:end].replace("\n", " ").split(" "))))
            start = end
        return b"".join(parts)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _word_ids(tokenizer_path: str) -> WordIds:
    """One table per Python worker, kept from task to task."""
    return WordIds(tokenizer_path)


class _Windows:
    """A fixed number of open windows; each is a list of pieces ``[id, start, ids, doc_tokens]``."""

    def __init__(self, most_open: int, max_tokens: int):
        self.most_open, self.room = most_open, max_tokens * _ID_BYTES
        self.open: list[tuple[int, list]] = []

    def put(self, piece: list) -> Iterator[list]:
        """Place a piece where it fits best; yields the windows that this fills.

        If it fits nowhere and no window can be opened, its head fills up the fullest one.
        """
        name, start, ids, doc_tokens = piece
        ids = memoryview(ids)
        while ids:
            size = min(len(ids), self.room)
            fitting = [(gap, i) for i, (gap, _) in enumerate(self.open) if gap >= size]
            if size < self.room and (fitting or len(self.open) == self.most_open):
                _, i = min(fitting) if fitting else min((gap, i) for i, (gap, _) in enumerate(self.open))
                gap, pieces = self.open.pop(i)
            else:
                gap, pieces = self.room, []
            pieces.append([name, start, bytes(ids[:gap]), doc_tokens])
            start, gap, ids = start + gap // _ID_BYTES, gap - len(ids), ids[gap:]
            if gap > 0:
                self.open.append((gap, pieces))
            else:
                yield pieces

    def merged(self) -> Iterator[list]:
        """The pieces of all open windows in full ones; the last is cut where its length is a power of two."""
        rest = [piece for _, pieces in self.open for piece in pieces]
        left = sum(len(piece[2]) for piece in rest)
        while left:
            size = self.room if left >= self.room else _ID_BYTES << ((left // _ID_BYTES).bit_length() - 1)
            left -= size
            window = []
            while size:
                name, start, ids, doc_tokens = rest.pop()
                window.append([name, start, ids[:size], doc_tokens])
                if len(ids) > size:
                    rest.append([name, start + size // _ID_BYTES, ids[size:], doc_tokens])
                size -= len(window[-1][2])
            yield window


def _pack(schema: StructType, read: Callable, most_open: int, max_tokens: int, level: int, is_last: bool):
    """A task that packs the pieces ``read`` from its batches into rows of ``schema``."""
    arrow = to_arrow_schema(schema)

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, bool]]:
        packed = _Windows(most_open, max_tokens)
        for batch in batches:
            for piece in read(batch):
                for pieces in packed.put(piece):
                    yield pieces, True
        left = packed.merged() if is_last else (pieces for _, pieces in packed.open)
        for pieces in left:
            yield pieces, is_last

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

        sequence = (level << 55) + (TaskContext.get().partitionId() << 33)
        held, size = [], 0
        for pieces, is_closed in windows(batches):
            offset = 0
            for name, start, ids, doc_tokens in pieces:
                held.append((name, start, ids, doc_tokens, sequence, offset, is_closed))
                offset += len(ids) // _ID_BYTES
            sequence, size = sequence + 1, size + offset * _ID_BYTES
            if size > _BATCH_BYTES:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    return rows


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 1,
    most_open: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut documents into pieces that fill sequences of ``max_tokens`` (a power of two).

    A document's tokens are those of its text and ``end_id``; a null text counts as empty. Each
    task keeps ``most_open`` windows open and puts a document where it fits best; longer ones fill
    windows of their own. If it fits nowhere, its head fills the fullest window. What stays open
    in all tasks is packed again by fewer, until one closes the rest: its last window is cut
    where the length is a power of two, so that no sequence needs padding.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` (unique, with gaps) and
    ``offset`` in that sequence. Rows that repeat an id are packed each. ``tokenizer_path`` must be
    readable on every executor; see ``WordIds`` for the tokenizers it may name.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = StructType.fromDDL(
        f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long, is_closed boolean"
    )

    def documents(batch: pa.RecordBatch) -> Iterator[list]:
        words, end = _word_ids(tokenizer_path), _packed([end_id])
        for name, text in zip(batch.column(0), batch.column(1)):
            ids = words.of_text(text.as_py() or "") + end
            yield [name.as_py(), 0, ids, len(ids) // _ID_BYTES]

    def pieces(batch: pa.RecordBatch) -> Iterator[list]:
        return map(list, zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens"))))

    packed = stored(
        docs.select(id_col, text_col).mapInArrow(_pack(schema, documents, most_open, max_tokens, 0, False), schema), "sequences"
    )
    closed, tasks = [packed.where("is_closed")], 0
    while tasks != 1:
        left = packed.where("not is_closed")
        tasks = 1 + (left.agg(F.sum(F.octet_length("ids"))).first()[0] or 0) // _MERGE_BYTES
        again = _pack(schema, pieces, most_open, max_tokens, len(closed), tasks == 1)
        in_order = left.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset")
        packed = stored(in_order.mapInArrow(again, schema), "merged-sequences")
        closed.append(packed.where("is_closed"))
    return reduce(DataFrame.unionByName, closed).drop("is_closed")
