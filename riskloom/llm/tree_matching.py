"""Yang's simple tree matching (1991) of two page layouts.

Identical subtrees are deduplicated and scored once. Siblings are aligned by divide and conquer
(Hirschberg, 1975), so the full dynamic programming table is never held in memory.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from riskloom.llm.dom import Node, build_child_lists


def match_trees(left: list[Node], right: list[Node]) -> dict[int, int]:
    """Return a maximum matching from node indices in ``left`` to node indices in ``right``.

    Matched nodes have equal labels and matched parents, and sibling order is preserved. Ties are
    broken by matching the common prefix of the siblings first, then the common suffix.
    """
    if left == right:
        return {node: node for node in range(len(left))}
    left_adj = build_child_lists(left)
    right_adj = build_child_lists(right)
    index = _SubtreeIndex()
    left_ids = index.number(left, left_adj)
    right_ids = index.number(right, right_adj)
    index.score_below(left_ids[0], right_ids[0])
    matched = [(0, 0)]
    for a, b in matched:
        alignment = index.align(
            index.children[left_ids[a]], index.children[right_ids[b]]
        )
        matched += [(left_adj[a][i], right_adj[b][j]) for i, j in alignment]
    return dict(matched)


class _SubtreeIndex:
    """An index of distinct subtrees, each with a higher id than its ``children``."""

    def __init__(self):
        self.numbers, self.label_numbers = {}, {}
        self.labels = []
        self.children = []
        self.sizes = []
        self.below = defaultdict(dict)

    def number(self, layout: list[Node], children: list[list[int]]) -> list[int]:
        """Index a layout and return the subtree id of each node."""
        subtree_ids = [0] * len(layout)
        for node in reversed(range(len(layout))):
            label = self.label_numbers.setdefault(
                layout[node].label, len(self.label_numbers)
            )
            child_ids = tuple(subtree_ids[child] for child in children[node])
            subtree_ids[node] = self.numbers.setdefault(
                (label, child_ids), len(self.numbers)
            )
            if subtree_ids[node] == len(self.labels):
                self.labels.append(label)
                self.children.append(child_ids)
                self.sizes.append(
                    1 + sum(self.sizes[child_id] for child_id in child_ids)
                )
        return subtree_ids

    def score_below(self, left_id: int, right_id: int) -> None:
        """Count the matchable descendants of every candidate pair of non-leaf subtrees."""
        self.labels, self.scratch = np.array(self.labels), np.zeros(
            len(self.labels), np.int32
        )
        pairs, queue = set(), [(left_id, right_id)]
        for pair in queue:
            xs, ys = (
                {x for x in self.children[subtree] if self.children[x]}
                for subtree in pair
            )
            new = {
                (x, y) for x, y in product(xs, ys) if self.labels[x] == self.labels[y]
            } - pairs
            pairs |= new
            queue += [(x, y) for x, y in new if x != y]
        for x, y in sorted(pairs):
            xs, ys = self.children[x], self.children[y]
            self.below[x][y] = (
                self.sizes[x] - 1 if x == y else self._prefix_scores(xs, ys)[-1]
            )

    def align(self, xs: Sequence[int], ys: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of a maximum-weight alignment of two sibling sequences."""
        stack = [(0, len(xs), 0, len(ys))]
        while stack:
            x_start, x_end, y_start, y_end = stack.pop()
            while x_start < x_end and y_start < y_end and xs[x_start] == ys[y_start]:
                yield x_start, y_start
                x_start, y_start = x_start + 1, y_start + 1
            while (
                x_start < x_end and y_start < y_end and xs[x_end - 1] == ys[y_end - 1]
            ):
                x_end, y_end = x_end - 1, y_end - 1
                yield x_end, y_end
            if x_start == x_end or y_start == y_end:
                continue
            x_mid = (x_start + x_end + 1) // 2
            forward = self._prefix_scores(xs[x_start:x_mid], ys[y_start:y_end])
            backward = self._prefix_scores(
                xs[x_mid:x_end][::-1], ys[y_start:y_end][::-1]
            )[::-1]
            y_split = y_start + int((forward + backward).argmax())
            if x_mid < x_end:
                stack += [
                    (x_start, x_mid, y_start, y_split),
                    (x_mid, x_end, y_split, y_end),
                ]
            elif y_split > y_start:
                yield x_start, y_split - 1

    def _prefix_scores(self, xs: Sequence[int], ys: Sequence[int]) -> np.ndarray:
        """Return the best alignment score of all of ``xs`` against each prefix of ``ys``."""
        ys = np.array(ys)
        best = np.zeros(len(ys) + 1, np.int32)
        labels = self.labels[ys]
        for x in xs:
            match_scores = best[:-1] + (labels == self.labels[x])
            if candidates := list(self.below.get(x, ())):
                self.scratch[candidates] = list(self.below[x].values())
                match_scores += self.scratch[ys]
                self.scratch[candidates] = 0
            best[1:] = np.maximum.accumulate(np.maximum(best[1:], match_scores))
        return best
