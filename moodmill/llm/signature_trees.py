"""Exact Jaccard similarity search over one or two bounded blocks of sets, using dual traversal of signature trees.

A leaf holds a set and a bitmap of its hashed tokens. An internal node holds the bitwise OR of its descendants' bitmaps
and the range of their sizes. The overlap of two sets is at most the number of bits their ancestors share plus the
tokens lost to bit collisions, so a pair of subtrees is pruned when this upper bound is below the required overlap.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Minimum bits per token for stored and shuffled signatures, and for task-local signatures, respectively.
STORED_BITS_PER_TOKEN = 4
BITS_PER_TOKEN = 16


class Member(NamedTuple):
    """A set of ``size`` tokens, where ``reach`` is an upper bound on its overlap with any set it is compared to.

    Members with the same ``label`` are known to be connected. Without ``tokens``, only the bitmap can be compared.
    """

    label: int
    size: int
    reach: int
    bitmap: int
    tokens: np.ndarray | None = None


def bitmap_width(n_bits: int) -> int:
    """Round ``n_bits`` up to a power of two, with a minimum of 8."""
    return max(1 << (n_bits - 1).bit_length(), 8)


def compute_signature(tokens: np.ndarray, width: int) -> bytes:
    """Build a bitmap indexed by the low bits of each 64-bit token hash."""
    bits = np.zeros(width, bool)
    bits[tokens & (width - 1)] = True
    return np.packbits(bits).tobytes()


def fold_bitmap(signature: bytes, width: int) -> int:
    """Fold a stored signature into the bitmap that the same tokens would produce at a narrower width."""
    bitmap = int.from_bytes(signature)
    current_width = 8 * len(signature)
    while current_width > width:
        current_width //= 2
        bitmap = bitmap >> current_width | bitmap & ((1 << current_width) - 1)
    return bitmap


class Node:
    """A signature tree node.

    ``member`` is the first set in the subtree, and ``united`` is true if all its sets are known to be connected.
    """

    __slots__ = (
        "bitmap",
        "smallest",
        "largest",
        "hidden",
        "reach",
        "leaves",
        "children",
        "member",
        "united",
    )

    @classmethod
    def leaf(cls, member: Member) -> "Node":
        node = cls()
        node.bitmap, node.hidden = (
            member.bitmap,
            member.size - member.bitmap.bit_count(),
        )
        node.smallest = node.largest = member.size
        node.reach, node.leaves, node.children, node.member, node.united = (
            member.reach,
            1,
            (),
            member,
            True,
        )
        return node

    @classmethod
    def above(cls, left: "Node", right: "Node") -> "Node":
        node = cls()
        node.bitmap = left.bitmap | right.bitmap
        node.smallest, node.largest = min(left.smallest, right.smallest), max(
            left.largest, right.largest
        )
        node.hidden, node.reach = max(left.hidden, right.hidden), max(
            left.reach, right.reach
        )
        node.leaves, node.children = left.leaves + right.leaves, (left, right)
        node.member = left.member
        node.united = (
            left.united and right.united and left.member.label == right.member.label
        )
        return node


def build_tree(members: Sequence[Member]) -> Node:
    """Build a tree bottom-up, ordering leaves by size bucket and then bitmap. All bitmaps must have the same width."""
    level = list(
        map(
            Node.leaf,
            sorted(
                members,
                key=lambda member: ((member.size**4).bit_length(), member.bitmap),
            ),
        )
    )
    while len(level) > 1:
        level = [
            *map(Node.above, level[::2], level[1::2]),
            *level[len(level) // 2 * 2 :],
        ]
    return level[0]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate([left, right]))
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


class Traversal:
    """Collects ``links`` (label, label, similarity) between sets whose similarity is at least ``percent``.

    If ``spanning`` is set, already connected node pairs are also skipped. The links then form a spanning forest, and
    a group of duplicates takes linear time. Members without tokens are linked unless their bitmaps rule it out.
    """

    def __init__(self, percent: int, spanning: bool) -> None:
        self._percent, self._spanning = percent, spanning
        self._parents: dict[int, int] = {}
        self.links: list[tuple[int, int, float]] = []
        self.compared = 0

    def root(self, label: int) -> int:
        """Return the union-find root: the smallest label that a spanning traversal has connected to ``label``."""
        while label in self._parents:
            parent = self._parents[label]
            self._parents[label] = self._parents.get(parent, parent)
            label = parent
        return label

    def _are_connected(self, left: Node, right: Node) -> bool:
        return (
            left.united
            and right.united
            and self.root(left.member.label) == self.root(right.member.label)
        )

    def _may_link(self, left: Node, right: Node) -> bool:
        # Jaccard similarity >= p requires overlap * (1 + p) >= p * (left size + right size).
        min_overlap = -(
            -self._percent * (left.smallest + right.smallest) // (100 + self._percent)
        )
        if min(left.largest, right.largest, left.reach, right.reach) < min_overlap:
            return False
        return (left.bitmap & right.bitmap).bit_count() + min(
            left.hidden, right.hidden
        ) >= min_overlap

    def _compare(self, left: Member, right: Member) -> None:
        self.compared += 1
        overlap = (
            min(left.size, right.size)
            if left.tokens is None
            else _intersection_size(left.tokens, right.tokens)
        )
        union = left.size + right.size - overlap
        if 100 * overlap >= self._percent * union:
            self.links.append((left.label, right.label, overlap / union))
            if self._spanning:
                smaller, larger = sorted(
                    [self.root(left.label), self.root(right.label)]
                )
                self._parents[larger] = smaller

    def between(self, left: Node, right: Node) -> None:
        """Find links between the sets of two trees."""
        if self._are_connected(left, right) or not self._may_link(left, right):
            return
        larger, smaller = (
            (left, right) if left.leaves >= right.leaves else (right, left)
        )
        if not larger.children:
            self._compare(left.member, right.member)
            return
        for child in larger.children:
            self.between(child, smaller)
        larger.united = self._are_connected(*larger.children)

    def within(self, node: Node) -> None:
        """Find links among the sets of one tree."""
        if not node.united:
            for child in node.children:
                self.within(child)
            self.between(*node.children)
            node.united = self._are_connected(*node.children)
