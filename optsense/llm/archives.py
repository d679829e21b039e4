"""Web archives packed in ZIP files: written by tasks, read in place by byte ranges."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optsense.session import fresh_folder, stored

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
RECORDED_AT = "2024-01-01T00:00:00Z"

_END = struct.Struct("<4s4H2LH")
_END64_LOCATOR = struct.Struct("<4sLQL")
_END64 = struct.Struct("<4sQ2H2L4Q")
_ENTRY = struct.Struct("<4s6H3L5H2L")
_LOCAL = struct.Struct("<4s5H3L2H")
_FULL = 0xFFFFFFFF


class Member(NamedTuple):
    """A stored member of a ZIP file: where its bytes lie."""

    name: str
    offset: int
    size: int


def _read(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the archive ends before byte {offset + size}")
    return data


def zip_members(file: BinaryIO, file_size: int) -> dict[str, Member]:
    """Stored members by name, from the central directory alone, ZIP64 fields included.

    Nothing is extracted; only the directory and each member's local header are read. Compressed
    members are left out, because ranges of them can't be read.
    """
    tail_size = min(file_size, _END.size + 0xFFFF)
    tail = _read(file, file_size - tail_size, tail_size)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no end of a central directory: not a ZIP file")
    _, _, _, _, count, size, start, _ = _END.unpack_from(tail, at)
    locator_at = file_size - tail_size + at - _END64_LOCATOR.size
    if (count == 0xFFFF or size == _FULL or start == _FULL) and locator_at >= 0:
        _, _, end64_at, _ = _END64_LOCATOR.unpack(_read(file, locator_at, _END64_LOCATOR.size))
        *_, count, size, start = _END64.unpack(_read(file, end64_at, _END64.size))
    directory = _read(file, start, size)
    members, at = {}, 0
    for _ in range(count):
        fields = _ENTRY.unpack_from(directory, at)
        method, packed, unpacked = fields[4], fields[8], fields[9]
        name_size, extra_size, comment_size, header_at = fields[10], fields[11], fields[12], fields[16]
        name = directory[at + _ENTRY.size:at + _ENTRY.size + name_size].decode("utf-8", "replace")
        extra = directory[at + _ENTRY.size + name_size:at + _ENTRY.size + name_size + extra_size]
        at += _ENTRY.size + name_size + extra_size + comment_size
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                unpacked = next(wide) if unpacked == _FULL else unpacked
                packed = next(wide) if packed == _FULL else packed
                header_at = next(wide) if header_at == _FULL else header_at
            extra = extra[4 + length:]
        if method == 0:
            local = _LOCAL.unpack(_read(file, header_at, _LOCAL.size))
            members[name] = Member(name, header_at + _LOCAL.size + local[9] + local[10], unpacked)
    return members


def _record_id(page_id: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzipped WARC record; a revisit keeps the HTTP headers but not the payload."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {RECORDED_AT}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if page_id is not None:
        head.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_id(refers_to)}", f"Refers-To-Page-ID: {refers_to}",
        ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of a gzipped record."""

    def headers(head: bytes) -> dict[str, str]:
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.lower(): value.strip() for name, _, value in lines}

    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` (page_id, url, payload) with ``digest`` and, for repeats, ``refers_to``."""
    hashed = pages.withColumn("digest", F.sha2("payload", 256))
    repeated = stored(
        hashed.where(F.octet_length("payload") >= min_bytes).select("digest", "page_id").groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null").drop("n"),
        "repeated-payloads",
    )
    is_repeat = ~F.col("page_id").eqNullSafe(F.col("original"))
    return hashed.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("original").isNotNull() & is_repeat, F.col("original")).alias("refers_to")
    )


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 100,
    id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> DataFrame:
    """Write every page as a WARC record and return the table of archives: ``path``, ``bytes``, ``records``.

    Each task writes one ZIP file with stored members: gzipped records and an index of their
    ranges. Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is a response, and so is any other row with that id; the rest are revisits that
    refer to it. Null payloads are empty; null urls have no target address. ``folder`` must be
    shared and open to Arrow's file systems. A repeated task writes a new file, and only files of
    finished tasks are in the table.
    """
    rows = _with_originals(
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload")),
        min_revisit_bytes,
    ).withColumns({"page_id": F.col("page_id").cast("string"), "refers_to": F.col("refers_to").cast("string")})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        index = io.BytesIO()
        records = 0
        with store.open_output_stream(f"{base}/{name}") as out:
            with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(DATA_MEMBER, "w", force_zip64=True) as data:
                    offset = 0
                    for batch in (part for parts in ((first,), batches) for part in parts):
                        for page_id, url, payload, digest, refers_to in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                            record = warc_record(page_id, url, payload.encode("utf-8", "surrogatepass"), digest, refers_to)
                            data.write(record)
                            entry = {"filename": DATA_MEMBER, "offset": offset, "length": len(record), "url": url, "digest": f"sha256:{digest}"}
                            index.write(json.dumps(entry).encode() + b"\n")
                            offset += len(record)
                            records += 1
                archive.writestr(INDEX_MEMBER, index.getvalue())
            size = out.tell()
        yield pd.DataFrame({"path": [f"{folder.rstrip('/')}/{name}"], "bytes": [size], "records": [records]})

    return stored(rows.mapInPandas(write, "path string, bytes long, records long"), "archives")


def archive_index(archives: DataFrame) -> DataFrame:
    """Where each record lies: ``path``, ``offset`` in the file, ``length``, ``url``."""

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size in zip(batch["path"], batch["bytes"]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    members = zip_members(file, int(size))
                    index = members[INDEX_MEMBER]
                    lines = _read(file, index.offset, index.size).splitlines()
                entries = [json.loads(line) for line in lines]
                yield pd.DataFrame({
                    "path": path, "offset": [members[e["filename"]].offset + e["offset"] for e in entries],
                    "length": [e["length"] for e in entries], "url": [e["url"] for e in entries],
                })

    return archives.select("path", "bytes").repartition("path").mapInPandas(
        locate, "path string, offset long, length long, url string"
    )


def read_records(index: DataFrame, range_bytes: int = 16 << 20, with_payload: bool = True) -> DataFrame:
    """Read the records that rows of an index name, by their byte ranges.

    Returns ``page_id`` and ``refers_to`` (text), ``record_type``, ``url``, ``payload`` (binary; of
    revisits null, and left out unless ``with_payload``), ``payload_bytes`` and ``payload_digest``
    of the full payload. Neighbouring ranges of a file go to one task, at most about
    ``range_bytes`` of it. A payload that doesn't fit its recorded digest is an error.
    """
    columns = "page_id string, refers_to string, record_type string, url string, payload_bytes long, payload_digest string"
    columns += ", payload binary" * with_payload

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row.path != path:
                    if file is not None:
                        file.close()
                    store, name = fs.FileSystem.from_uri(row.path)
                    path, file = row.path, store.open_input_file(name)
                warc, http, payload = parse_record(_read(file, row.offset, row.length))
                digest = warc["warc-payload-digest"].removeprefix("sha256:")
                is_response = warc["warc-type"] == "response"
                if is_response and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{row.path}: the payload at byte {row.offset} doesn't fit its digest")
                size = len(payload) if is_response else int(http["content-length"])
                out.append((warc.get("page-id"), warc.get("refers-to-page-id"), warc["warc-type"], row.url, size, digest)
                           + ((payload if is_response else None,) if with_payload else ()))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in columns.split(", ")])
        if file is not None:
            file.close()

    part = F.floor(F.col("offset") / range_bytes)
    return (
        index.select("path", "offset", "length", "url").repartition("path", part)
        .sortWithinPartitions("path", "offset").mapInPandas(read, columns)
    )


def archived_pages(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 100) -> DataFrame:
    """Write ``pages`` to archives, by default in a new shared folder, and read all records back."""
    folder = folder or fresh_folder(pages.sparkSession, "archives")
    return read_records(archive_index(write_archives(pages, folder, min_revisit_bytes)), with_payload=False)
