"""The ready-made queries over whole tables: their columns, settings and held-out rows."""

from __future__ import annotations

import hashlib
import math
import re
import shutil
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from optsense.llm import queries


def _held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def _table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def _text(value) -> str:
    return value if isinstance(value, str) else ""


def _changed(small_dir: str, folder, name: str, column: str, change) -> str:
    """A copy of the tables in which ``column`` of held-out documents is changed."""
    for table in ("documents", "labels"):
        shutil.copyfile(f"{small_dir}/{table}.parquet", f"{folder}/{table}.parquet")
    rows = pq.read_table(f"{small_dir}/{name}.parquet")
    ids, values = rows["doc_id"].to_pylist(), rows[column].to_pylist()
    values = [change(v) if _held_out(i) else v for i, v in zip(ids, values)]
    at = rows.column_names.index(column)
    pq.write_table(rows.set_column(at, column, pa.array(values, rows.schema.field(column).type)), f"{folder}/{name}.parquet")
    return str(folder)


def test_source_mix(spark, small_dir):
    docs = _table(small_dir, "documents")
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", _text(r.text))) for r in docs.itertuples()}
    by_source: dict = defaultdict(int)
    for r in docs.itertuples():
        by_source[r.source] += sizes[r.doc_id]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(by_source, key=lambda s: (s is None, s)))}
    targets, left, open_sources = {}, float(sum(by_source.values())), set(by_source)
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > 3 * by_source[s]}
        for s in full or open_sources:
            targets[s] = 3.0 * by_source[s] if full else share * weights[s]
        left -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    source = dict(zip(docs["doc_id"], docs["source"]))
    taken: dict = defaultdict(int)
    rows = queries.source_mix(spark, small_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r["size"] == sizes[r["doc_id"]] and r["source_size"] == by_source[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(targets[source[r["doc_id"]]]) and 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    for s, words in taken.items():
        assert abs(words - targets[s]) <= max(sizes.values())


def test_near_vectors(spark, small_dir):
    rows = _table(small_dir, "embeddings")
    vectors = {r.vec_id: np.array(r[list(rows.columns).index("embedding") + 1], dtype=float) for r in rows.itertuples()}
    label = dict(zip(rows["vec_id"], rows["label"]))
    links = {a: {b for b in vectors if a != b and label[a] == label[b] and
                 vectors[a] @ vectors[b] / math.sqrt((vectors[a] @ vectors[a]) * (vectors[b] @ vectors[b])) >= 0.98} for a in vectors}
    for r in queries.near_vectors(spark, small_dir).collect():
        reached, todo = {r["vec_id"]}, [r["vec_id"]]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert (r["n_links"], r["component_id"]) == (len(links[r["vec_id"]]), min(reached))
        assert r["kept"] == (r["vec_id"] == r["component_id"])


def test_document_shards(spark, small_dir):
    size = {r.doc_id: len(_text(r.text).encode()) for r in _table(small_dir, "documents").itertuples()}
    found = queries.document_shards(spark, small_dir).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(size)
    assert sum(size.values()) > queries.SHARD_BYTES or len({r["shard"] for r in found}) == 1


def test_page_archives(spark, small_dir):
    payloads = {r.page_id: _text(r.html).encode() for r in _table(small_dir, "pages").itertuples()}
    first: dict = {}
    for page_id in sorted(payloads):
        first.setdefault(payloads[page_id], page_id)
    found = {r["page_id"]: r for r in queries.page_archives(spark, small_dir).collect()}
    assert found.keys() == payloads.keys()
    for page_id, payload in payloads.items():
        again = len(payload) >= 100 and first[payload] != page_id
        assert tuple(found[page_id]) == (
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[payload] if again else None,
        )


def test_toxic_documents_ignore_held_out_labels(spark, small_dir, tmp_path):
    found = queries.toxic_documents(spark, small_dir).orderBy("doc_id").collect()
    for r in found:
        assert r["held_out"] == _held_out(r["doc_id"]) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7)
    other = _changed(small_dir, tmp_path, "labels", "toxic", lambda v: None if v is None else 1 - v)
    assert queries.toxic_documents(spark, other).orderBy("doc_id").collect() == found


def test_document_languages_ignore_held_out_labels(spark, small_dir, tmp_path):
    found = queries.document_languages(spark, small_dir).orderBy("doc_id").collect()
    assert all(r["held_out"] == _held_out(r["doc_id"]) and 0 <= r["score"] <= 1 for r in found)
    lang = dict(_table(small_dir, "documents")[["doc_id", "lang"]].itertuples(index=False))
    judged = [r["lang_pred"] == lang[r["doc_id"]] for r in found if r["held_out"] and isinstance(lang[r["doc_id"]], str)]
    assert sum(judged) >= 0.9 * len(judged)
    other = _changed(small_dir, tmp_path, "documents", "lang", lambda v: "made-up")
    assert queries.document_languages(spark, other).orderBy("doc_id").collect() == found


def test_benchmark_overlap(spark, small_dir):
    def words(text) -> list[str]:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), _text(text))
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows: dict = defaultdict(set)
    for r in _table(small_dir, "benchmark").itertuples():
        item = words(r.text)
        for i in range(max(1, len(item) - 12) if item else 0):
            windows[tuple(item[i:i + 13])].add(str(r.item_id))
    lengths = {len(w) for w in windows}
    expected = {}
    for r in _table(small_dir, "documents").itertuples():
        text, hit, items = words(r.text), set(), set()
        for n in lengths:
            for i in range(len(text) - n + 1):
                if found := windows.get(tuple(text[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[r.doc_id] = (r.doc_id, len(text), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(text))
    assert {r["doc_id"]: tuple(r) for r in queries.benchmark_overlap(spark, small_dir).collect()} == expected


def test_judged_urls(spark, small_dir):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    urls = dict(_table(small_dir, "pages")[["page_id", "url"]].itertuples(index=False))
    for r in queries.judged_urls(spark, small_dir).collect():
        host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", _text(urls[r["page_id"]])).groups(default="")
        fits = [s for s in rules if f".{host.lower()}".endswith("." + s.partition("/")[0]) and path.startswith("/" + s.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r["host"], r["path"], r["rule"]) == (host.lower(), path, rule)
        assert r["verdict"] == rules[rule] if rule else r["verdict"] in ("allow", "block")


def test_near_documents(spark, small_dir):
    found = queries.near_documents(spark, small_dir).select("doc_id", "fingerprint", "component_id").collect()
    codes = {r["doc_id"]: int(r["fingerprint"], 16) for r in found}
    assert len(codes) == len(_table(small_dir, "documents")) and all(len(r["fingerprint"]) == 16 for r in found)
    least = {d: d for d in codes}
    changed = True
    while changed:
        near = {a: min(least[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 3) for a in codes}
        changed, least = near != least, near
    assert {r["doc_id"]: r["component_id"] for r in found} == least


def test_repeated_document_lines(spark, small_dir):
    docs = _table(small_dir, "documents").sort_values("doc_id")
    seen, repeats = set(), {}
    for r in docs.itertuples():
        for i, line in enumerate(_text(r.text).split("\n")):
            if line in seen and line.strip(" "):
                repeats.setdefault(r.doc_id, set()).add(i)
            seen.add(line)
    found = {r["doc_id"]: r for r in queries.repeated_document_lines(spark, small_dir).collect()}
    assert found.keys() == set(docs["doc_id"])
    for r in docs.itertuples():
        report = found[r.doc_id]
        assert report["n_lines"] == (_text(r.text).count("\n") + 1 if isinstance(r.text, str) else 0)
        assert report["n_removed"] == len(report["removed_lines"]) and repeats.get(r.doc_id, set()) <= set(report["removed_lines"])
