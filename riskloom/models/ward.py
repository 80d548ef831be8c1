"""Exact, distributed agglomerative clustering with Ward linkage.

Reciprocal nearest neighbours are always merged in the full hierarchy, regardless of other merges
(Murtagh, 1983). Each round therefore partitions the clusters into spatial cells, and each task
merges such pairs as long as no cluster outside its cell can be closer. Cell boundaries change
between rounds. The full pairwise distance matrix is never materialized.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc

from riskloom.functions.expressions import typed_literal
from riskloom.operators.cells import group_by_slot, fit_partitioner
from riskloom.operators.distances import make_pairwise_distance
from riskloom.operators.inverted_lists import pieces
from riskloom.operators.joins import attach
from riskloom.runtime.blocks import apply_to_matrix, to_arrow, to_numpy
from riskloom.runtime.workspace import materialize

CLUSTERS_PER_CELL = 2048

# The cell size doubles if a round merges less than this fraction of the clusters, as happens with
# high-dimensional data.
MIN_PROGRESS = 0.1

# A cluster's ``id`` is the minimum ID of its rows, and its ``height`` is the cost of its last merge.
# A cluster that was merged ``into`` another stores the size and height of their union.
CLUSTERS_SCHEMA = (
    "slot int, id long, size long, mean array<double>, height double, into long"
)


@dataclass
class Hierarchy:
    """A dendrogram: distinct ``points`` (``features``, ``id``) and the merges of all ``rounds``."""

    points: DataFrame
    rounds: list[DataFrame]

    def last_merges(self, count: int) -> list:
        """Return the top ``count`` merges, starting from the root.

        Each has the source ``id``, the target ``into``, and the increase in the within-cluster sum
        of squares as ``height``.
        """
        merges = reduce(DataFrame.union, self.rounds)
        sorted_merges = merges.orderBy(desc("height"), desc("size"), "id")
        return sorted_merges.select("id", "into", "height").take(count)

    def cut(self, df: DataFrame, **cluster_counts: int) -> DataFrame:
        """Add zero-based cluster labels to the rows the hierarchy was fitted on.

        ``cluster_counts`` maps each output column name to its number of clusters.
        """
        cut_merges = self.last_merges(max(cluster_counts.values()) - 1)
        roots = None
        split_ids = [merge.id for merge in cut_merges]
        for merges in reversed(self.rounds):
            applied = merges.filter(~col("id").isin(split_ids)).select(
                "slot", "id", "into"
            )
            round_roots = applied.groupBy("slot").applyInArrow(
                _resolve_merge_roots, "id long, owner long"
            )
            if roots is not None:
                joined = attach(round_roots, roots.toDF("owner", "later"), "owner")
                round_roots = joined.selectExpr(
                    "id", "coalesce(later, owner) as owner"
                ).union(roots)
            roots = materialize(round_roots)
        point_roots = self.points.join(roots, "id", "left").selectExpr(
            "features", "coalesce(owner, id) as head"
        )
        # Cluster 0 is the root, and every other cluster splits off from one with a lower index.
        cluster_index = array_position(
            typed_literal(split_ids, "array<long>"), col("head")
        ).cast("int")
        parents = [
            0,
            *(
                split_ids.index(m.into) + 1 if m.into in split_ids else 0
                for m in cut_merges
            ),
        ]
        columns = {}
        for name, count in cluster_counts.items():
            labels = []
            for index, parent in enumerate(parents):
                labels.append(index if index < count else labels[parent])
            columns[name] = typed_literal(labels, "array<int>")[cluster_index]
        return attach(df, point_roots.withColumns(columns).drop("head"), "features")


def _resolve_merge_roots(merges: pa.Table) -> pa.Table:
    """Map each cluster merged within a cell to the root of its merge chain."""
    ids, roots = (
        to_numpy(merges.sort_by("id")[name]).copy() for name in ("id", "into")
    )
    while (unresolved := np.isin(roots, ids)).any():
        roots[unresolved] = roots[np.searchsorted(ids, roots[unresolved])]
    return pa.table({"id": ids, "owner": roots})


def fit_hierarchy(
    df: DataFrame, cell_clusters: int = CLUSTERS_PER_CELL
) -> Hierarchy | None:
    """Fit a hierarchy on rows with a unique ``id`` and ``features``; return None for empty input.

    Rows with identical features start as one cluster. ``cell_clusters`` affects only the execution
    plan and tie-breaking between merges of equal cost.
    """
    points = df.groupBy("features").agg(
        F.min("id").alias("id"), F.count("*").alias("size")
    )
    points = materialize(points)
    count, num_features = points.selectExpr("count(*)", "max(size(features))").first()
    clusters = points.selectExpr(
        "bigint(id) as id", "size", "features as mean", "0D as height"
    )
    rounds = []
    while count > bool(rounds):
        rotation = np.linalg.qr(
            np.random.default_rng(len(rounds)).normal(size=(num_features, num_features))
        ).Q
        merged = materialize(_merge_in_cells(clusters, count, cell_clusters, rotation))
        rounds.append(merged.filter("into is not null").drop("mean"))
        clusters = merged.filter("into is null").drop("slot", "into")
        count, previous_count = clusters.count(), count
        cell_clusters *= 1 + (count > previous_count * (1 - MIN_PROGRESS))
    return Hierarchy(points.drop("size"), rounds) if rounds else None


def _merge_in_cells(
    clusters: DataFrame, count: int, cell_clusters: int, rotation
) -> DataFrame:
    """Run one merge round, partitioning the feature space along the axes of ``rotation``."""
    rotated = apply_to_matrix(lambda means: means @ rotation, "mean", "array<double>")
    clusters = clusters.withColumn("features", rotated)
    partitioner = fit_partitioner(
        clusters.select("id", "features"), count, math.ceil(count / cell_clusters)
    )

    def merge_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        ids, *state = (
            to_numpy(cell[name]).copy() for name in ("id", "size", "mean", "height")
        )
        low, high = partitioner.box(to_numpy(cell["features"][:1])[0])
        targets = _merge_safe_pairs(
            *state, lambda x: np.minimum(x @ rotation - low, high - x @ rotation)
        )
        columns = [
            cell["slot"],
            ids,
            *map(to_arrow, state),
            pa.array(ids[targets], mask=targets < 0),
        ]
        return pa.table(columns, names=["slot", "id", "size", "mean", "height", "into"])

    assigned = clusters.withColumn("slot", partitioner.column())
    return group_by_slot(assigned, partitioner.count, count).applyInArrow(
        merge_cell, CLUSTERS_SCHEMA
    )


def _merge_safe_pairs(sizes, means, heights, margin_fn) -> np.ndarray:
    """Merge clusters in place and return the index of each one's merge target, or -1 if none.

    ``margin_fn`` returns the distances from centroids to the cell boundaries. Any cluster outside
    the cell has at least one row, which gives a lower bound on the cost of merging with it.
    """
    targets, nearest = np.full((2, len(sizes)), -1)
    costs = np.zeros(len(sizes))
    stale = np.arange(len(sizes))
    while len(active := np.flatnonzero(targets < 0)) > 1:
        for batch in pieces(stale, len(active)):
            pair_costs = make_pairwise_distance(np.square, np.add)(
                means[batch], means[active]
            )
            pair_costs /= 1 / sizes[batch, None] + 1 / sizes[active]
            pair_costs[np.arange(len(batch)), np.searchsorted(active, batch)] = np.inf
            nearest[batch], costs[batch] = active[
                pair_costs.argmin(axis=1)
            ], pair_costs.min(axis=1)
        is_safe = costs <= margin_fn(means).min(axis=1).clip(0) ** 2 / (1 / sizes + 1)
        neighbour = nearest[active]
        can_merge = (
            (nearest[neighbour] == active)
            & (active < neighbour)
            & is_safe[active]
            & is_safe[neighbour]
        )
        if not can_merge.any() and len(stale) == len(active):
            break
        dst, src = active[can_merge], neighbour[can_merge]
        merged_sizes = sizes[dst] + sizes[src]
        means[dst] += (means[src] - means[dst]) * (sizes[src] / merged_sizes)[:, None]
        sizes[dst] = sizes[src] = merged_sizes
        heights[dst] = heights[src] = np.max(
            [costs[dst], heights[dst], heights[src]], axis=0
        )
        targets[src] = dst
        # A merged cluster is never closer than the closer of its two parts, so the nearest
        # neighbours of unaffected clusters remain valid.
        needs_update = np.isin(neighbour, [dst, src]) | ~can_merge.any()
        stale = active[needs_update & (targets[active] < 0)]
    return targets
