"""An adaptive radix tree over byte strings: nodes grow with their children, single paths are packed."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class _Few:
    """Up to ``room`` children (4, later 16), next to their sorted bytes."""

    __slots__ = ("room", "keys", "nodes")

    def __init__(self, room: int = 4):
        self.room, self.keys, self.nodes = room, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.keys.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> _Few | _Indexed:
        if len(self.keys) == self.room:
            if self.room == 16:
                return _grown(_Indexed(), self).put(byte, node)
            self.room = 16
        at = bisect_left(self.keys, byte)
        self.keys.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.keys, self.nodes)


class _Indexed:
    """Up to 48 children, found through a table with one place per byte."""

    __slots__ = ("places", "nodes")

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> _Indexed | _Full:
        if len(self.nodes) == 48:
            return _grown(_Full(), self).put(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[place - 1]) for byte, place in enumerate(self.places) if place)


class _Full:
    """A place for each of the 256 bytes."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> _Full:
        self.nodes[byte] = node
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


def _grown(larger, smaller):
    for byte, node in smaller.items():
        larger.put(byte, node)
    return larger


class Node:
    """``run`` holds the bytes that all keys below share; ``value`` belongs to the key that ends after them."""

    __slots__ = ("run", "value", "children")

    def __init__(self, run: bytes = b"", value=None):
        self.run, self.value, self.children = run, value, None

    def _link(self, byte: int, node: Node) -> None:
        self.children = (self.children or _Few()).put(byte, node)

    def items(self) -> Iterator[tuple[int, Node]]:
        """Children with their first byte, in its order."""
        return iter(()) if self.children is None else self.children.items()


def _shared(a: bytes, b: bytes) -> int:
    """How many leading bytes are equal."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


def insert(root: Node | None, key: bytes, value) -> Node:
    """Put ``value`` (not None) at ``key``, which must be new to the tree; returns the tree's root."""
    if root is None:
        return Node(key, value)
    node, at = root, 0
    while True:
        if not key.startswith(node.run, at):
            same = _shared(node.run, key[at:])
            below = Node(node.run[same + 1:], node.value)
            below.children = node.children
            first = node.run[same]
            node.run, node.value, node.children = node.run[:same], None, None
            node._link(first, below)
        at += len(node.run)
        if at == len(key):
            node.value = value
            return root
        child = None if node.children is None else node.children.get(key[at])
        if child is None:
            node._link(key[at], Node(key[at + 1:], value))
            return root
        node, at = child, at + 1
