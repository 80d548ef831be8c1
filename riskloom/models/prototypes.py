"""k-prototypes clustering (Huang, 1998) for mixed numeric and categorical data.

The distance from a row to a prototype is the squared Euclidean distance plus ``gamma`` per
categorical mismatch. Each iteration is one aggregation, so categorical cardinality is not limited.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    expr,
    lit,
    posexplode,
    struct,
)

from riskloom.functions.draws import uniform
from riskloom.functions.expressions import typed_literal, evaluate_once, vector
from riskloom.operators.scaling import compute_column_stats
from riskloom.runtime.workspace import materialize

PROTOTYPES_SCHEMA = (
    "array<struct<size: long, means: array<double>, modes: array<string>>>"
)


@dataclass
class KPrototypesModel:
    """Assigns rows to the nearest of ``centres``; ``clusters`` summarises the assigned rows.

    Entries in both lists hold a ``size``, numeric ``means`` and categorical ``modes``.
    """

    numbers: list[str]
    categories: list[str]
    gamma: float
    centres: list[dict]
    clusters: list[dict] | None = None
    cost: float = 0.0

    def describe(self) -> list[dict]:
        """Return the size, numeric means and categorical modes of each cluster."""
        names = ["size", *self.numbers, *self.categories]
        return [
            dict(zip(names, [c["size"], *c["means"], *c["modes"]]))
            for c in self.clusters
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cluster`` and its ``distance`` to that cluster's prototype."""
        cluster = self.nearest(typed_literal(self.centres, PROTOTYPES_SCHEMA))[
            "cluster"
        ]
        prototype = typed_literal(self.clusters, PROTOTYPES_SCHEMA)[col("cluster")]
        distance = self._to(prototype, self.gamma)
        return df.withColumn("cluster", cluster).withColumn("distance", distance)

    def nearest(self, centres: Column) -> Column:
        """Return a struct with the ``distance`` and ``cluster`` index of the nearest centre."""

        def compute_distance(centre: Column, index: Column) -> Column:
            # Gamma is 0 if all numeric columns are constant; use 1 so mismatches still count.
            distance = self._to(centre, self.gamma or 1.0)
            return struct(distance.alias("distance"), index.alias("cluster"))

        return array_min(F.transform(centres, compute_distance))

    def _to(self, centre: Column, gamma: float) -> Column:
        sq_diffs = [
            (col(name) - centre["means"][i]) ** 2 for i, name in enumerate(self.numbers)
        ]
        matches = [
            centre["modes"][i].eqNullSafe(col(n)) for i, n in enumerate(self.categories)
        ]
        return sum(sq_diffs) + gamma * sum(
            (~is_match).cast("int") for is_match in matches
        )


def fit_k_prototypes(
    df: DataFrame,
    key_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    k: int,
    iterations: int = 20,
    restarts: int = 4,
) -> KPrototypesModel | None:
    """Fit a k-prototypes model, or return None for empty input. Numeric values must be non-null.

    ``gamma`` is half the mean standard deviation of the numeric columns. All restarts share each
    pass over the data and run until they converge, would produce an empty cluster, or reach
    ``iterations``. The model with the lowest cost is returned.
    """
    random_key = uniform(F.min(key_col), seed="seeding").alias("_draw")
    points_df = materialize(
        df.groupBy(*numeric_cols, *categorical_cols).agg(
            count("*").alias("_rows"), random_key
        )
    )
    seeds = points_df.orderBy("_draw").select(
        "_rows", vector(numeric_cols), array(*categorical_cols)
    )
    seeds = [
        row.asDict() for row in seeds.toDF("size", "means", "modes").take(k * restarts)
    ]
    if not seeds:
        return None
    gamma = (
        fmean(
            stats.deviation for stats in compute_column_stats(df, numeric_cols).values()
        )
        / 2
    )
    trials = {
        trial_id: KPrototypesModel(
            list(numeric_cols), list(categorical_cols), gamma, seeds[start : start + k]
        )
        for trial_id, start in enumerate(range(0, max(len(seeds) - k, 0) + 1, k))
    }
    results = {}
    for _ in range(iterations):
        evaluated = _evaluate_trials(points_df, trials)
        results |= evaluated
        active = {i: run for i, run in evaluated.items() if run.clusters != run.centres}
        if not (
            trials := {
                i: replace(run, centres=run.clusters) for i, run in active.items()
            }
        ):
            break
    return min(results.values(), key=lambda run: round(run.cost, 6))


def _evaluate_trials(
    points_df: DataFrame, trials: dict[int, KPrototypesModel]
) -> dict[int, KPrototypesModel]:
    """Compute each trial's ``clusters`` and ``cost``, dropping trials with an empty cluster."""
    model = next(iter(trials.values()))
    centres = typed_literal(
        [run.centres for run in trials.values()], f"array<{PROTOTYPES_SCHEMA}>"
    )
    assigned_df = points_df.select("*", posexplode(centres).alias("_trial", "_centres"))
    assigned_df = assigned_df.withColumn(
        "_own", evaluate_once(model.nearest(col("_centres")))
    )
    measures = [lit(1), col("_own.distance"), *map(col, model.numbers)]
    total_cols = [f"total_{pos}" for pos in range(len(measures))]
    exploded_df = assigned_df.select(
        "_trial",
        "_own.cluster",
        posexplode(array(*model.categories)).alias("place", "value"),
        *[
            (measure * col("_rows")).alias(name)
            for measure, name in zip(measures, total_cols)
        ],
    )
    keys = ["_trial", "cluster", "place"]
    sums = [F.sum(name).alias(name) for name in total_cols]
    mode = expr("min(struct(-total_0, value)).value")
    stats_df = (
        exploded_df.groupBy(*keys, "value").agg(*sums).groupBy(*keys).agg(mode, *sums)
    )

    runs = [replace(run, clusters=[], cost=0.0) for run in trials.values()]
    for trial, cluster, pos, value, size, cost, *numeric_sums in sorted(
        stats_df.collect()
    ):
        if pos == 0:
            # Round away floating-point noise from non-deterministic summation order across tasks.
            means = [float(f"{total / size:.12g}") for total in numeric_sums]
            runs[trial].clusters.append({"size": size, "means": means, "modes": []})
            runs[trial].cost += cost
        runs[trial].clusters[-1]["modes"].append(value)
    return {
        i: run for i, run in zip(trials, runs) if len(run.clusters) == len(run.centres)
    }
