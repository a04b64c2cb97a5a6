"""Build the partial prefix trie for one sorted range of paths, using union-find.

Adjacent paths are connected by an edge whose depth is the length of their common prefix. Edges are processed in order
of decreasing depth, and each merges two components under a branching node at that depth. A node containing the range's
first or last path may have more members across the boundary, so it stays *open*; all other nodes are final.

Contracting a forest keeps only its open nodes, each with the aggregates of its final descendants. These are weighted
paths themselves, so the contracted forests of adjacent ranges can be merged by the same procedure.
"""

import hashlib
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import Self

# Size of one turn's fingerprint. A path is the concatenation of its turns' fingerprints.
STEP_BYTES = 16


@dataclass
class Node:
    """A trie node, possibly only partially aggregated. Paths with a different ``stem`` belong to different tries.

    ``sizes`` holds the byte size of each turn on the path. The aggregates cover the ``n_ends`` members whose paths end
    here plus the final children; ``conv_id`` is the minimum ID among those members. ``forks`` counts the children
    beyond the first of each descendant, and ``saved`` the bytes saved by prefix sharing in the descendants. ``ended``
    lists the conversations that end here.
    """

    band: int
    stem: str
    path: bytes
    sizes: list[int]
    conv_id: int | None = None
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    forks: int = 0
    saved: int = 0
    ended: list[int] = field(default_factory=list)
    was_open: bool = False
    is_open: bool = False
    children: list[dict] = field(default_factory=list)

    @property
    def depth(self) -> int:
        """The number of turns on the path."""
        return len(self.sizes)

    def ancestor(self, depth: int) -> Self:
        """Create an empty ancestor node at ``depth`` on this node's path."""
        return type(self)(
            self.band, self.stem, self.path[: depth * STEP_BYTES], self.sizes[:depth]
        )

    def take_members(self, other: Self) -> None:
        """Merge in the conversation count and minimum ID of a final child, or of another part of this node."""
        if self.conv_id is None or (
            other.conv_id is not None and other.conv_id < self.conv_id
        ):
            self.conv_id = other.conv_id
        self.n_convs += other.n_convs

    def absorb(self, other: Self) -> None:
        """Merge in another partial aggregate of the same node."""
        self.take_members(other)
        self.n_ends += other.n_ends
        self.n_children += other.n_children
        self.forks += other.forks
        self.saved += other.saved
        self.ended += other.ended
        self.children += other.children
        self.was_open |= other.was_open
        self.is_open |= other.is_open


def common_prefix_depth(left: Node, right: Node) -> int:
    """Return the length, in turns, of the longest common prefix of the two paths."""
    length = min(len(left.path), len(right.path))
    difference = int.from_bytes(left.path[:length]) ^ int.from_bytes(
        right.path[:length]
    )
    return (8 * length - difference.bit_length()) // (8 * STEP_BYTES)


class Forest:
    """The trie over ``nodes``, which are sorted by stem and path. If ``whole`` is false, they are a partial range.

    ``open`` is the contracted forest, in sorted order. ``rows`` has two kinds of records. A "branch" is a final node
    with its chain of single-child ancestors. An "ending" lists the conversations that end at a node. Both reference
    their parent by ``parent_conv_id`` or, if the parent is still open, by the ``key`` it will have as a branch.
    """

    def __init__(self, nodes: list[Node], whole: bool):
        self.open: list[Node] = []
        self.rows: list[dict] = []
        if nodes and not whole:
            first = next((node for node in nodes if node.n_ends), nodes[-1])
            first.is_open = nodes[-1].is_open = True
        neighbours = enumerate(pairwise(nodes))
        edges = [
            (common_prefix_depth(left, right), index)
            for index, (left, right) in neighbours
            if left.stem == right.stem
        ]
        self._leaders = list(range(len(nodes)))
        roots = dict(enumerate(nodes))
        for depth, index in sorted(edges, key=lambda edge: -edge[0]):
            left, right = self._find(index), self._find(index + 1)
            roots[left] = self._raised(roots[left], depth)
            roots[left].absorb(self._raised(roots.pop(right), depth))
            self._leaders[right] = left
        for root in roots.values():
            self._complete(self._raised(root, 0), None)
        self.open.sort(key=lambda node: (node.stem, node.path))

    def _find(self, index: int) -> int:
        parents = self._leaders
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    def _raised(self, root: Node, depth: int) -> Node:
        """Return a component's node at ``depth``. A deeper ``root`` is fully merged by now and becomes its child."""
        if root.depth == depth:
            return root
        parent = root.ancestor(depth)
        self._complete(root, parent)
        return parent

    def _complete(self, node: Node, parent: Node | None) -> None:
        key = None
        if node.is_open or node.was_open:
            key = hashlib.sha256(f"{node.stem}/".encode() + node.path).digest()[
                :STEP_BYTES
            ]
        child_rows = node.children
        if node.ended:
            child_rows = [
                *child_rows,
                {
                    "kind": "ending",
                    "band": node.band,
                    "depth": node.depth,
                    "ended": node.ended,
                },
            ]
        parent_ref = (
            {"parent_key": key} if node.is_open else {"parent_conv_id": node.conv_id}
        )
        self.rows += (row | parent_ref for row in child_rows)
        if node.is_open:
            node.children, node.ended, node.was_open, node.is_open = [], [], True, False
            self.open.append(node)
            if parent:
                parent.is_open = True
        else:
            self._finish(node, parent, key)

    def _finish(self, node: Node, parent: Node | None, key: bytes | None) -> None:
        """Emit a final node's branch record. ``savings`` has the subtree total of each node in its chain, bottom-up."""
        chain_sizes = node.sizes[parent.depth :] if parent else [0]
        savings = list(
            accumulate(
                ((node.n_convs - 1) * size for size in reversed(chain_sizes)),
                initial=node.saved,
            )
        )[1:]
        attrs = ("band", "depth", "conv_id", "n_convs", "n_children", "forks", "saved")
        branch = {"kind": "branch", "key": key, "savings": savings} | {
            name: getattr(node, name) for name in attrs
        }
        if parent is None:
            self.rows.append(branch)
            return
        parent.take_members(node)
        parent.n_children += 1
        parent.forks += node.forks + max(node.n_children - 1, 0)
        parent.saved += savings[-1]
        parent.children.append(branch)
