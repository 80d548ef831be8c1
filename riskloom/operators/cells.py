"""Spatial partitioning of a feature space, so Spark can shuffle nearby rows to the same task."""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from riskloom.functions.draws import uniform
from riskloom.runtime.blocks import apply_to_matrix, to_numpy
from riskloom.runtime.workspace import get_parallelism

# The tree is serialized with every task. Beyond this limit, cells are hash-partitioned instead.
MAX_CELLS = 1 << 16
# Minimum number of cells, unless that would make the cells too small.
MIN_CELLS = 16
SAMPLE_PER_CELL = 16
MIN_SAMPLE_SIZE = 1024
ROWS_PER_TASK = 500_000

LOW, HIGH, BLANK = range(3)


@dataclass
class KDTreePartitioner:
    """A k-d tree with median splits. The root is node 0, and the leaves are the cells.

    To support missing coordinates, a node can have a third child, ``BLANK``, for rows with no value
    on its split axis. Each cell is hash-partitioned into ``parts`` buckets, and each is a slot.
    """

    axis: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    centre: np.ndarray
    cell: np.ndarray
    parts: int = 1

    @property
    def count(self) -> int:
        return int(self.cell.max()) + 1

    @property
    def slots(self) -> int:
        return self.count * self.parts

    def slot(self, guess: bool = False) -> Column:
        bucket = pmod(xxhash64("features"), lit(self.parts)).cast("int")
        return self.column(guess=guess) * self.parts + bucket

    def column(self, features_col: str = "features", guess: bool = False) -> Column:
        """Return a Spark column with each row's cell ID, as computed by ``locate``."""
        if self.count == 1:
            return lit(0)
        return apply_to_matrix(
            lambda x: self.locate(x, guess).astype(np.int32), features_col, "int"
        )

    def locate(self, points: np.ndarray, guess: bool = False) -> np.ndarray:
        """Return each point's cell ID.

        With ``guess``, a point missing the split coordinate goes to the child with the nearest
        centroid.
        """
        node = np.zeros(len(points), np.int64)
        while len(rows := np.flatnonzero(self.cell[node] < 0)):
            current = node[rows]
            value = points[rows, self.axis[current]]
            side = np.where(
                np.isnan(value), BLANK, np.where(value > self.cut[current], HIGH, LOW)
            )
            if guess and len(missing := np.flatnonzero(side == BLANK)):
                offsets = (
                    self.centre[self.children[current[missing], :BLANK]]
                    - points[rows[missing], None]
                )
                side[missing] = np.nansum(offsets**2, axis=2).argmin(axis=1)
            node[rows] = self.children[current, side]
        return self.cell[node]

    def box(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds of a point's cell, infinite where it is unbounded."""
        bounds = np.full((2, len(point)), [[-np.inf], [np.inf]])
        node = 0
        while self.cell[node] < 0:
            side = HIGH if point[self.axis[node]] > self.cut[node] else LOW
            bounds[1 - side, self.axis[node]] = self.cut[node]
            node = self.children[node, side]
        return bounds[LOW], bounds[HIGH]

    def within(
        self, points: np.ndarray, radius: np.ndarray, norm
    ) -> tuple[np.ndarray, ...]:
        """Return paired point indices and cell IDs for all cells within each point's ``radius``.

        ``norm`` converts rows of coordinate differences to distances.
        """
        point_idx, node, offsets = (
            np.arange(len(points)),
            np.zeros(len(points), np.int64),
            points * 0,
        )
        matched_points = [point_idx[:0]]
        matched_cells = [node[:0]]
        while len(point_idx):
            is_internal = self.cell[node] < 0
            matched_points.append(point_idx[~is_internal])
            matched_cells.append(self.cell[node[~is_internal]])
            point_idx, node, offsets = (
                point_idx[is_internal],
                node[is_internal],
                offsets[is_internal],
            )
            split_offset = points[point_idx, self.axis[node]] - self.cut[node]
            side = (split_offset > 0).astype(np.int64)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axis[node]] = split_offset
            in_radius = norm(far_offsets) <= radius[point_idx] * (1 + 1e-9)
            has_missing = self.children[node, BLANK] > 0
            near, far, missing = (
                self.children[node, child] for child in (side, 1 - side, BLANK)
            )
            node = np.concatenate([near, far[in_radius], missing[has_missing]])
            point_idx = np.concatenate(
                [point_idx, point_idx[in_radius], point_idx[has_missing]]
            )
            offsets = np.concatenate(
                [offsets, far_offsets[in_radius], offsets[has_missing]]
            )
        return np.concatenate(matched_points), np.concatenate(matched_cells)


def build_kd_tree(
    points: np.ndarray, leaf_size: float, allow_missing: bool = False
) -> KDTreePartitioner:
    """Split ``points`` on the axis of greatest spread until no cell exceeds ``leaf_size`` rows."""
    queue = [(points, frozenset())]
    axes = []
    thresholds = []
    children = []
    centroids = []
    for node, (rows, observed_axes) in enumerate(queue):
        queue[node] = None
        is_observed = ~np.isnan(rows)
        counts = np.maximum(is_observed.sum(axis=0), 1)
        centroid = np.nansum(rows, axis=0) / counts
        axis, threshold, subsets = 0, None, []
        if len(rows) > leaf_size:
            has_spread = np.fmax.reduce(rows) > np.fmin.reduce(rows)
            axis = int(
                (np.nansum((rows - centroid) ** 2, axis=0) * has_spread).argmax()
            )
            threshold = _find_median_split(rows[is_observed[:, axis], axis])
        if threshold is not None:
            values = rows[:, axis]
            subsets = [
                (rows[mask], observed_axes | {axis})
                for mask in (values <= threshold, values > threshold)
            ]
            if allow_missing and axis not in observed_axes:
                subsets.append((rows[np.isnan(values)], observed_axes))
        children.append([len(queue) + i if i < len(subsets) else 0 for i in range(3)])
        queue.extend(subsets)
        axes.append(axis)
        thresholds.append(threshold or 0.0)
        centroids.append(centroid if allow_missing else centroid[:0])
    is_leaf = np.array(children)[:, LOW] == 0
    cell_ids = np.where(is_leaf, np.cumsum(is_leaf) - 1, -1)
    return KDTreePartitioner(
        np.array(axes),
        np.array(thresholds),
        np.array(children),
        np.array(centroids),
        cell_ids,
    )


def _find_median_split(values: np.ndarray) -> float | None:
    """Return the most balanced split threshold between two distinct values, if there is one."""
    sorted_values = np.sort(values)
    candidates = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
    if not len(candidates):
        return None
    split_idx = candidates[np.abs(candidates + 1 - len(sorted_values) / 2).argmin()]
    midpoint = (sorted_values[split_idx] + sorted_values[split_idx + 1]) / 2
    return float(
        midpoint
        if midpoint < sorted_values[split_idx + 1]
        else sorted_values[split_idx]
    )


def fit_partitioner(
    points: DataFrame, num_rows: int, num_cells: int, allow_missing: bool = False
) -> KDTreePartitioner:
    """Fit a partitioner with about ``num_cells`` balanced slots on the ``features`` column.

    Like a range partitioner, this learns only boundaries from a bounded sample.
    """
    if num_cells <= 1:
        return build_kd_tree(np.empty((0, 1)), 1)
    num_cells, num_buckets = min(num_cells, MAX_CELLS), math.ceil(num_cells / MAX_CELLS)
    fraction = max(MIN_SAMPLE_SIZE, SAMPLE_PER_CELL * num_cells) / num_rows
    sample_df = points.filter(uniform(*points.columns, seed="cells") < fraction).select(
        "features"
    )
    sample = to_numpy(sample_df.toArrow()["features"])
    sample = sample[np.lexsort(sample.T)]
    return replace(
        build_kd_tree(sample, math.ceil(1.2 * len(sample) / num_cells), allow_missing),
        parts=num_buckets,
    )


def choose_cell_count(num_rows: int, min_cell_rows: int, max_cell_rows: int) -> int:
    """Return the cell count for ``num_rows``, ignoring Spark cluster size for reproducibility."""
    return math.ceil(
        num_rows / np.clip(num_rows / MIN_CELLS, min_cell_rows, max_cell_rows)
    )


def group_by_slot(df: DataFrame, num_slots: int, num_rows: int):
    """Group by the integer ``slot``, spreading slots evenly across partitions to use every core."""
    num_partitions = min(
        num_slots, max(get_parallelism(df.sparkSession), num_rows // ROWS_PER_TASK)
    )
    return df.repartitionById(max(num_partitions, 1), "slot").groupBy("slot")


def group_indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct key to the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(order, starts[1:])))
