"""Isolation forests (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

Each tree is trained on a small subsample by design, so only sampling and scoring scale with the
size of the table.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskloom.operators.sampling import draw_independent_samples
from riskloom.runtime.blocks import apply_to_matrix, to_arrow, to_numpy


def mean_path_length(num_rows: int) -> float:
    """Return the expected depth at which random splits isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return max(num_rows - 1.0, 0.0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


@dataclass
class IsolationForest:
    """Forest stored as (tree, node) arrays; node ``i`` has children ``2i`` and ``2i + 1``.

    Thresholds below a leaf are infinite, so every row is traversed to the same depth.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    sample_size: int

    def score(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for features, thresholds, lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            node = np.ones(len(x), np.int64)
            for _ in range(len(features).bit_length() - 2):
                node = 2 * node + (x[rows, features[node]] > thresholds[node])
            total += lengths[node]
        expected = mean_path_length(self.sample_size)
        return (
            2 ** -(total / len(self.features) / expected)
            if expected
            else np.full(len(x), 0.5)
        )

    def column(self, features: str = "features") -> Column:
        """Return the anomaly score in (0, 1]; rows above 0.5 are easier to isolate than average."""
        return apply_to_matrix(self.score, features, "double")


def fit_isolation_forest(
    df: DataFrame, num_trees: int = 100, sample_size: int = 100
) -> IsolationForest:
    """Fit on ``features``; ``id`` must be unique. Each tree is built in the task with its sample."""
    depth = math.ceil(math.log2(sample_size))
    samples_df = draw_independent_samples(
        df.select("id", "features"), "id", num_trees, sample_size
    )
    schema = """tree int, features array<bigint>, thresholds array<double>,
                lengths array<double>, rows bigint"""
    trees_df = samples_df.groupBy("sample").applyInArrow(
        lambda sample: _grow_tree(sample, depth), schema
    )
    _, features, thresholds, lengths, row_counts = map(
        to_numpy, trees_df.toArrow().sort_by("tree").columns
    )
    return IsolationForest(
        features, thresholds, lengths, int(row_counts.max(initial=0))
    )


def _grow_tree(sample: pa.Table, depth: int) -> pa.Table:
    rng = np.random.default_rng(sample["sample"][0].as_py())
    num_nodes = 2 << depth
    features = np.zeros(num_nodes, np.int64)
    lengths = np.zeros(num_nodes)
    thresholds = np.full(num_nodes, np.inf)
    queue = [(1, to_numpy(sample["features"]))]
    for node, rows in queue:
        level = node.bit_length() - 1
        nonconstant = (
            np.flatnonzero(np.ptp(rows, axis=0))
            if level < depth and len(rows) > 1
            else []
        )
        if not len(nonconstant):
            lengths[node << (depth - level)] = level + mean_path_length(len(rows))
            continue
        features[node] = nonconstant[rng.integers(len(nonconstant))]
        values = rows[:, features[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        right_mask = values > thresholds[node]
        queue += [(2 * node, rows[~right_mask]), (2 * node + 1, rows[right_mask])]
    arrays = {"features": features, "thresholds": thresholds, "lengths": lengths}
    columns = {name: to_arrow(values[None]) for name, values in arrays.items()}
    return pa.table({"tree": sample["sample"][:1], **columns, "rows": [len(sample)]})
