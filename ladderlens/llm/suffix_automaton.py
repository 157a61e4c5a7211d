"""Find all runs (maximal repetitions) using a suffix automaton that tracks each substring's last end position.

A *square* is a string repeated twice in a row. If its half is primitive (not itself a repetition), the half cannot
also occur between the two copies. A square therefore appears as a suffix whose distance to its previous occurrence
is at most its own length.

The suffixes of the current prefix correspond to the suffix-link path from its state to the root. Each state is
*coloured* with the end position of its last occurrence, and appending an item recolours that entire path. A
link-cut tree (Sleator and Tarjan, 1983) whose preferred paths are the single-colour segments does this in one
access operation, which visits an amortized O(log n) segments.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_NONE = -1


class Run(NamedTuple):
    """A repetition that cannot be extended either way and whose smallest ``period`` is at most half its ``length``."""

    start: int
    length: int
    period: int


def find_runs(items: Sequence[int]) -> Iterator[Run]:
    """Yield all runs, ordered by the end position of their first square."""
    automaton = SuffixAutomaton(items)
    paths = ColouredPaths(2 * len(items) + 1)
    lengths = automaton.lengths
    links = automaton.links
    for end in range(1, len(items) + 1):
        if (split_state := automaton.extend_to(end)) != _NONE:
            paths.insert_above(split_state, links[split_state])
        for state, prev_end in paths.access(end, links[end], colour=end):
            period = end - prev_end
            # A distance less than the state's length is also a square, but it extends a run already found.
            if period == lengths[state]:
                run_end = end
                while (
                    run_end < len(items) and items[run_end] == items[run_end - period]
                ):
                    run_end += 1
                yield Run(end - 2 * period, run_end - end + 2 * period, period)


class SuffixAutomaton:
    """A suffix automaton built incrementally over a prefix of ``items`` (Blumer et al., 1985).

    State ``i`` represents the first ``i`` items, and clones are numbered after all prefix states. Transitions between
    consecutive prefixes are read directly from ``items``, so most states need no transition table.
    """

    def __init__(self, items: Sequence[int]) -> None:
        self._items = items
        self._edges: dict[int, dict[int, int]] = defaultdict(dict)
        self.lengths = array("i", range(len(items) + 1))
        self.links = array("i", [_NONE]) * (len(items) + 1)

    def extend_to(self, end: int) -> int:
        """Append ``items[end - 1]``. Return the state whose shorter strings were split into a clone, or ``_NONE``."""
        items = self._items
        edges = self._edges
        lengths = self.lengths
        links = self.links
        item, state = items[end - 1], links[end - 1]
        while state != _NONE:
            target = (
                state + 1
                if state < end and items[state] == item
                else edges[state].setdefault(item, end)
            )
            if target != end:
                break
            state = links[state]
        else:
            links[end] = 0
            return _NONE
        if lengths[target] == lengths[state] + 1:
            links[end] = target
            return _NONE

        clone = len(lengths)
        lengths.append(lengths[state] + 1)
        links.append(links[target])
        edges[clone].update(edges.get(target, ()))
        if target < end:
            edges[clone][items[target]] = target + 1
        while state != _NONE and edges[state].get(item) == target:
            edges[state][item] = clone
            state = links[state]
        links[end] = links[target] = clone
        return target


class ColouredPaths:
    """A link-cut tree rooted at node 0 in which each preferred path has a single colour.

    Each path is a splay tree ordered by depth, with ancestors on the left. Its root stores the colour and path-parent.
    """

    def __init__(self, nodes: int) -> None:
        self._parent, self._left, self._right, self._above = (
            array("i", [_NONE]) * nodes for _ in range(4)
        )
        self._colour = array("i", [0]) * nodes

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, with the same colour as ``node``."""
        self._splay(node)
        left_subtree = self._left[new_node] = self._left[node]
        if left_subtree != _NONE:
            self._parent[left_subtree] = new_node
        self._left[node], self._parent[new_node] = new_node, node

    def access(self, leaf: int, node: int, colour: int) -> list[tuple[int, int]]:
        """Attach a new leaf to ``node`` and recolour the path from the leaf to the root.

        Returns the deepest node and previous colour of each segment on that path.
        """
        parent = self._parent
        right = self._right
        path_parent = self._above
        colours = self._colour
        segments, child = [], leaf
        while node != _NONE:
            self._splay(node)
            segments.append((node, colours[node]))
            if (detached := right[node]) != _NONE:
                parent[detached], path_parent[detached], colours[detached] = (
                    _NONE,
                    node,
                    colours[node],
                )
            right[node], parent[child] = child, node
            child, node = node, path_parent[node]
        colours[child] = colour
        return segments

    def _splay(self, node: int) -> None:
        parent = self._parent
        left = self._left
        root = node
        while (parent_node := parent[node]) != _NONE:
            root = parent[parent_node]
            if root == _NONE:
                root = parent_node
            else:
                self._rotate(
                    parent_node
                    if (left[root] == parent_node) == (left[parent_node] == node)
                    else node
                )
            self._rotate(node)
        self._above[node], self._colour[node] = self._above[root], self._colour[root]

    def _rotate(self, node: int) -> None:
        """Rotate a node above its parent in the splay tree."""
        parent = self._parent
        left = self._left
        right = self._right
        old_parent = parent[node]
        same_side, opposite_side = (
            (left, right) if left[old_parent] == node else (right, left)
        )
        inner_child = opposite_side[node]
        grandparent = parent[old_parent]
        same_side[old_parent], opposite_side[node] = inner_child, old_parent
        parent[old_parent], parent[node] = node, grandparent
        if inner_child != _NONE:
            parent[inner_child] = old_parent
        if grandparent != _NONE:
            (left if left[grandparent] == old_parent else right)[grandparent] = node
