"""A Burkhard-Keller tree of 64-bit fingerprints under the Hamming distance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

_UINT64_MASK = 2**64 - 1


class BKTree:
    """A metric tree with at most one child per distance, whose subtree holds the values at that distance from the node.

    By the triangle inequality, any value within ``radius`` of a query is under an edge whose distance is within
    ``radius`` of the query's distance to the node. A search prunes all other edges.

    Attributes:
        nodes: The tree as a flat list of ``(value, parent index, distance to parent)`` tuples.
    """

    def __init__(self, nodes: Iterable[tuple[int, int, int]] = ()) -> None:
        self.nodes: list[tuple[int, int, int]] = []
        self._children: list[dict[int, int]] = []
        for node in nodes:
            self._attach(*node)

    @classmethod
    def of(cls, values: Iterable[int]) -> BKTree:
        """Build a tree from distinct values, which may be signed."""
        tree = cls()
        for value in values:
            parent = -1
            distance = 0
            node = 0 if tree.nodes else None
            while node is not None:
                parent = node
                distance = ((value ^ tree.nodes[node][0]) & _UINT64_MASK).bit_count()
                node = tree._children[parent].get(distance)
            tree._attach(value, parent, distance)
        return tree

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Yield the values that differ from ``query`` in at most ``radius`` bits."""
        return (
            value
            for value, distance in self.visits(query, radius)
            if distance <= radius
        )

    def visits(self, query: int, radius: int) -> Iterator[tuple[int, int]]:
        """Yield the value of each node that the search does not prune, with its distance to ``query``."""
        stack = [0] if self.nodes else []
        while stack:
            node = stack.pop()
            value = self.nodes[node][0]
            distance = ((query ^ value) & _UINT64_MASK).bit_count()
            yield value, distance
            for edge_distance, child in self._children[node].items():
                if -radius <= edge_distance - distance <= radius:
                    stack.append(child)

    def _attach(self, value: int, parent: int, distance: int) -> None:
        if parent >= 0:
            self._children[parent][distance] = len(self.nodes)
        self.nodes.append((value, parent, distance))
        self._children.append({})
