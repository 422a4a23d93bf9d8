"""An adaptive radix tree over byte strings.

A node skips the bytes that all keys below it share (path compression) and
branches on the next one. How it finds a child depends on how many it has: up to
16 are searched in a sorted string of their bytes, up to 48 are found through a
table of 256 positions, and more have a slot for each byte.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

FEW, SOME = 16, 48


class Node:
    """``stop`` is the number of bytes that the keys below have in common,
    ``sample`` the number of any of them, ``end`` that of the key that stops
    here, or -1."""

    __slots__ = ("stop", "sample", "end", "bytes", "kids")

    def __init__(self, stop: int, sample: int, end: int = -1):
        self.stop, self.sample, self.end = stop, sample, end
        self.bytes: bytearray | None = None
        self.kids: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.kids[byte] if self.kids else None
        if len(self.kids) <= FEW:
            at = self.bytes.find(byte)
            return self.kids[at] if at >= 0 else None
        at = self.bytes[byte]
        return self.kids[at - 1] if at else None

    def add(self, byte: int, kid: Node) -> None:
        """A new child; the layout grows when it is full."""
        n = len(self.kids)
        if n == 0:
            self.bytes, self.kids = bytearray([byte]), [kid]
        elif self.bytes is None:
            self.kids[byte] = kid
        elif n < FEW:
            at = bisect(self.bytes, byte)
            self.bytes.insert(at, byte)
            self.kids.insert(at, kid)
        elif n < SOME:
            if n == FEW:
                places = bytearray(256)
                for at, own in enumerate(self.bytes, start=1):
                    places[own] = at
                self.bytes = places
            self.kids.append(kid)
            self.bytes[byte] = n + 1
        else:
            slots: list[Node | None] = [None] * 256
            for own, at in enumerate(self.bytes):
                if at:
                    slots[own] = self.kids[at - 1]
            slots[byte] = kid
            self.bytes, self.kids = None, slots

    def replace(self, byte: int, kid: Node) -> None:
        if self.bytes is None:
            self.kids[byte] = kid
        elif len(self.kids) <= FEW:
            self.kids[self.bytes.find(byte)] = kid
        else:
            self.kids[self.bytes[byte] - 1] = kid


def _common(a: bytes, b: bytes, start: int, stop: int) -> int:
    """The first position from ``start`` where a and b differ, or ``stop``."""
    x, y = a[start:stop], b[start:stop]
    if x == y:
        return stop
    apart = int.from_bytes(x) ^ int.from_bytes(y)
    return start + len(x) - (apart.bit_length() + 7) // 8


class RadixTree:
    """A tree of different keys, each known by its number."""

    def __init__(self) -> None:
        self.keys: list[bytes] = []
        self.root = Node(0, 0)

    def insert(self, key: bytes) -> None:
        number = len(self.keys)
        self.keys.append(key)
        node, size = self.root, len(key)
        while size > node.stop:
            byte = key[node.stop]
            kid = node.child(byte)
            if kid is None:
                node.add(byte, Node(size, number, number))
                return
            other = self.keys[kid.sample]
            at = _common(key, other, node.stop + 1, min(kid.stop, size))
            if at < kid.stop:
                fork = Node(at, number)
                fork.add(other[at], kid)
                node.replace(byte, fork)
                kid = fork
            node = kid
        node.end = number

    def walk(self) -> Iterator[tuple[Node, int]]:
        """Every node after its parent, with the parent's place in this order."""
        todo, place = [(self.root, -1)], 0
        while todo:
            node, parent = todo.pop()
            yield node, parent
            todo += [(kid, place) for kid in node.kids if kid is not None]
            place += 1
