"""Conversation tries, centroid clusters and packed sequences against plain versions in Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import struct
from collections import Counter, defaultdict

import pytest
from optsense.llm import conversation_trie as trie
from optsense.llm.centroids import LARGEST, cluster_report, cluster_vectors
from optsense.llm.packing import _Windows, pack_documents
from optsense.llm.radix_tree import insert


def _keys_in_order(root) -> list[tuple[bytes, int]]:
    found, open_ = [], [(b"", root)]
    while open_:
        before, node = open_.pop()
        before += node.run
        if node.value is not None:
            found.append((before, node.value))
        open_ += reversed([(before + bytes([byte]), child) for byte, child in node.items()])
    return found


@pytest.mark.parametrize("fan_out", [3, 16, 48, 256])
def test_radix_tree_keeps_every_key_in_order(fan_out):
    draw = random.Random(fan_out)
    keys = {bytes(draw.randrange(fan_out) for _ in range(draw.randrange(6))) * draw.randrange(1, 3) for _ in range(3000)}
    root = None
    for value, key in enumerate(keys):
        root = insert(root, key, value)
    assert _keys_in_order(root) == sorted((key, value) for value, key in enumerate(keys))


def _plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, names in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(names) - 1) * len(node[-1][1].encode()) if node else 0
    return [
        (
            min(names), len(node), min(members[node[:-1]]) if node else None, len(names), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(n) for n in sorted(names) if len(conversations[n]) == len(node)).encode()).hexdigest(),
        )
        for node, names in members.items()
    ]


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: (r[1], r[0], r[7], r[3]))


def test_trie_of_conversations(spark, monkeypatch):
    # Made-up turns: many conversations repeat, start alike, miss roles or texts, or have no turns.
    monkeypatch.setattr(trie, "_IDS_PER_ROW", 3)
    draw = random.Random(5)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice("aé")) for _ in range(draw.randrange(6))] for c in range(300)}
    conversations |= {c: [("user", "hello"), ("assistant", "hello")] for c in range(400, 600)}
    conversations[700] = [("user", str(i)) for i in range(500)]
    rows = [(c, i or None, role or None, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.conversation_trie(trie.conversation_paths(turns, ids)).collect()
    assert _sorted(found) == _sorted(_plain_trie(conversations))


def test_trie_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.conversation_trie(trie.conversation_paths(turns)).count() == 0


def _plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> list[tuple]:
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"1:{v}".encode()).hexdigest())
    centroids = [vectors[v] for v in order[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for x in vectors.values():
            members[nearest(x)[1]].append(x)
        centroids = [[sum(d) // len(members[i]) for d in zip(*members[i])] if members[i] else c for i, c in enumerate(centroids)]
    found = {v: nearest(x) for v, x in vectors.items()}
    return [
        (v, i, d, sum(e for e, j in found.values() if j == i), sum(e for e, _ in found.values()),
         hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
        for v, (d, i) in found.items()
    ]


def test_clusters_are_exact(spark):
    draw = random.Random(1)
    vectors = {i: [draw.uniform(-3, 3) for _ in range(4)] for i in range(200)} | {i: [0.5] * 4 for i in range(200, 260)}
    odd = [(900, None), (901, [1.0] * 3), (902, [1.0, None, 1.0, 1.0]), (903, [math.nan] * 4), (904, [math.inf] * 4), (905, [])]
    rows = spark.createDataFrame([(i, v, 3) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster int")
    found = cluster_report(*cluster_vectors(rows, k=7, rounds=3, size=4, scale=8))
    whole = {i: [math.floor(8 * x) for x in v] for i, v in vectors.items()}
    assert sorted(map(tuple, found.collect())) == sorted(_plain_clusters(whole, 7, 3))


def test_clusters_of_few_and_of_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert cluster_report(*cluster_vectors(spark.createDataFrame([], schema), size=2)).count() == 0
    huge = spark.createDataFrame([(None, [1e300, 0.0]), (2, [-1e300, 0.0])], schema)
    assigned, centroids = cluster_vectors(huge, size=2)
    assert sorted(centroids.tolist()) == [[-LARGEST, 0], [LARGEST, 0]]
    assert {r["distance"] for r in assigned.collect()} == {0}


def _tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_packed_documents_hold_every_token_once(spark):
    # Made-up texts with odd punctuation, white space, letters and a tokenizer's own marks.
    from tokenizers import Tokenizer

    draw = random.Random(3)
    words = ["It's", "Straße.", "x'.", "...", "ΣΑΣ", "é.", "<|endoftext|>.", "a\tb", " ", "\x1c", "1,000", "今日は。", "İ", "Word,", ""]
    texts = [" ".join(draw.choices(words, k=draw.randrange(90))) for _ in range(150)] + [None, "", "long\n" * 9000, "a", "a"]
    rows = [(i // 2 if i > 150 else i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = pack_documents(docs, _tokenizer(), max_tokens=64, most_open=4)
    assert found.columns == ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    tokenizer = Tokenizer.from_file(_tokenizer())
    expected = Counter()
    for name, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((name, len(ids), i, token) for i, token in enumerate(ids))
    actual, sequences = Counter(), defaultdict(list)
    for r in found.collect():
        ids = struct.unpack(f"<{len(r['ids']) // 4}I", r["ids"])
        actual.update((r["doc_id"], r["doc_tokens"], r["start"] + i, token) for i, token in enumerate(ids))
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
    assert actual == expected
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) in {1, 2, 4, 8, 16, 32, 64}
    assert pack_documents(docs.limit(0), _tokenizer()).count() == 0


def test_pieces_go_where_they_fit_best():
    windows = _Windows(most_open=2, max_tokens=8)
    put = lambda n: [[len(ids) // 4 for _, _, ids, _ in pieces] for pieces in windows.put(["d", 0, bytes(4 * n), n])]
    assert put(5) == [] and put(6) == []
    assert put(2) == [[6, 2]]
    assert put(4) == [] and put(3) == [[5, 3]]
    assert put(5) == [] and put(6) == [[5, 3]]
    assert put(20) == [[8], [8]]
