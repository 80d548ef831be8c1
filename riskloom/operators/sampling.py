"""Reproducible random samples, splits and cross-validation folds. Keys must be unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from riskloom.functions.draws import uniform
from riskloom.operators.ranking import with_random_row_numbers, top_k_per_group


def _get_oversampled_size(sample_size: int) -> float:
    """Return the row count a random filter should target to almost certainly keep ``sample_size``.

    Pre-filtering avoids shuffling ``sample_size`` rows from every partition.
    """
    return sample_size + 10 * sample_size**0.5 + 50


def sample_rows(
    df: DataFrame, key: str, sample_size: int, seed: str = "sample"
) -> DataFrame:
    """Sample ``sample_size`` rows (or all, if fewer) without replacement, in random order."""
    random_value = uniform(key, seed=seed)
    return (
        df.filter(random_value * df.count() < _get_oversampled_size(sample_size))
        .orderBy(random_value, key)
        .limit(sample_size)
    )


def draw_independent_samples(
    df: DataFrame, key: str, num_samples: int, sample_size: int
) -> DataFrame:
    """Draw ``num_samples`` samples of ``sample_size`` rows each (or all rows, if fewer).

    The ``sample`` column holds the zero-based sample index.
    """
    row_count = df.count()
    pool_size = min(_get_oversampled_size(num_samples * sample_size), row_count)
    pool_df = df.filter(uniform(key, seed="pool") * row_count < pool_size)
    replicated_df = pool_df.withColumn(
        "sample", explode(sequence(lit(0), lit(num_samples - 1)))
    )
    random_value = uniform(key, "sample", seed="samples")
    candidates_df = replicated_df.filter(
        random_value * pool_size < _get_oversampled_size(sample_size)
    )
    return top_k_per_group(
        candidates_df, ["sample"], [random_value, key], sample_size
    ).drop("position")


def stratified_split(
    df: DataFrame, key: str, label_col: str, test_fraction: float
) -> DataFrame:
    """Add ``is_test``, true for ``test_fraction`` of each class, rounded to the nearest row."""
    numbered_df = with_random_row_numbers(df, key, [label_col], seed="test")
    is_test = col("position") <= F.round(col("position_total") * test_fraction)
    return numbered_df.withColumn("is_test", is_test).drop("position", "position_total")


def stratified_folds(
    df: DataFrame, key: str, label_col: str, num_folds: int = 10, num_repeats: int = 1
) -> DataFrame:
    """Return each key with a ``folds`` array of zero-based fold IDs, one per independent repeat.

    Within a repeat, each class's row count differs by at most one across folds.
    """
    folds_expr = f"transform(places, place -> int(place % {num_folds})) as folds"
    return build_stratified_permutations(df, key, label_col, num_repeats).selectExpr(
        key, folds_expr
    )


def build_stratified_permutations(
    df: DataFrame, key: str, label_col: str, num_repeats: int
) -> DataFrame:
    """Build ``num_repeats`` independent random permutations of each class.

    Returns each key with ``places``, its zero-based position in each permutation.
    """
    replicated_df = df.selectExpr(
        key, label_col, f"explode(sequence(0, {num_repeats - 1})) as _repeat"
    )
    numbered_df = with_random_row_numbers(
        replicated_df, key, [label_col, "_repeat"], seed="folds"
    )
    positions_sql = ", ".join(
        f"max(if(_repeat = {r}, position - 1, null))" for r in range(num_repeats)
    )
    return numbered_df.groupBy(key).agg(expr(f"array({positions_sql}) as places"))
