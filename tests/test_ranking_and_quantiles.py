import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import desc, lit

from riskloom.operators import quantiles, ranking
from riskloom.operators.profile import describe


@pytest.fixture
def rows(settings) -> pd.DataFrame:
    """Return heavy-tailed values, about a third tied, in groups that span many partitions."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng, size = np.random.default_rng(0), 3000
    value = np.where(rng.random(size) < 1 / 3, 0.25, rng.standard_cauchy(size))
    group = rng.choice(np.array(["hot"] * 5 + ["a", "b", None]), size)
    return pd.DataFrame({"id": np.arange(size) - 100, "group": group, "value": value})


def collect_sorted_by_id(df) -> pd.DataFrame:
    return df.toArrow().sort_by("id").to_pandas()


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals(spark, rows, by):
    amounts = {"sum": "value", "number": lit(1)}
    actual = collect_sorted_by_id(
        ranking.running_totals(spark.createDataFrame(rows), [desc("id")], amounts, by)
    )
    groups = rows[::-1].groupby(by or np.zeros(len(rows)), dropna=False).value
    assert_allclose(actual["sum"], groups.cumsum()[::-1], atol=1e-8)
    assert list(actual.number) == list(groups.cumcount()[::-1] + 1)
    assert list(actual.number_total) == list(groups.transform("size")[::-1])


def test_tied_values_get_equal_ranks(spark, rows):
    actual = collect_sorted_by_id(
        ranking.with_ranks(spark.createDataFrame(rows), "value")
    )
    assert list(actual.below) == list(rows.value.rank(method="min") - 1)
    assert list(actual.at_most) == list(rows.value.rank(method="max"))


def test_random_row_numbers_are_independent_of_partitioning(spark, rows):
    first, second = (
        collect_sorted_by_id(
            ranking.with_random_row_numbers(
                spark.createDataFrame(rows).repartition(n), "id", ["group"]
            )
        )
        for n in (1, 13)
    )
    assert first.equals(second)
    for _, group in first.groupby("group", dropna=False):
        assert (
            sorted(group.position)
            == list(range(1, len(group) + 1))
            != list(group.position)
        )


def test_latest_and_first_per_key(spark):
    versions = [
        (1, None, "a"),
        (1, 2, "b"),
        (1, 2, "c"),
        (2, None, None),
        (None, 1, "d"),
    ]
    df = spark.createDataFrame(versions, "key int, version int, tag string")

    def collect_tags(result_df) -> set:
        return {row.tag for row in result_df.collect()}

    assert collect_tags(ranking.latest_per_key(df, ["key"], ["version"], True)) == {
        "b",
        "c",
        "d",
        None,
    }
    assert collect_tags(ranking.latest_per_key(df, ["key"], ["version", "tag"])) == {
        "c",
        "d",
        None,
    }
    assert collect_tags(ranking.first_per_key(df, ["key"], ["version"])) == {
        "a",
        "d",
        None,
    }


def test_grouped_quantiles(spark, rows):
    probabilities = {"low": 0.05, "middle": 0.5, "top": 1.0}
    result_df = quantiles.grouped_quantiles(
        spark.createDataFrame(rows), ["group"], "value", probabilities
    )
    for group, *actual in result_df.collect():
        values = rows.value[rows.group.isin([group])]
        assert_allclose(actual, np.quantile(values, list(probabilities.values())))


@pytest.mark.parametrize("buckets", [1, 30_000])
def test_column_quantiles(spark, rows, monkeypatch, buckets):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_SCAN", buckets)
    df = spark.createDataFrame(rows).selectExpr(
        "*", "7 as flat", "double(null) as empty"
    )
    probabilities = [0, 0.001, 0.3, 0.5, 0.95, 1]
    actual = quantiles.column_quantiles(
        df, ["value", "id", "flat", "empty"], probabilities
    )
    assert_allclose(actual["value"], np.quantile(rows.value, probabilities))
    assert_allclose(actual["id"], np.quantile(rows.id, probabilities))
    assert (actual["flat"], actual["empty"]) == ([7] * 6, [None] * 6)


def test_describe_handles_all_null_single_value_and_constant_columns(spark):
    df = spark.createDataFrame(
        [(None, 1.0, 0.1), (None, None, 0.1), (None, None, 0.1)],
        "none double, one double, flat double",
    )
    stats_df = describe(df, df.columns).select(
        "column_name", "filled", "std", "skewness", "median"
    )
    assert sorted(stats_df.collect()) == [
        ("flat", 3, 0, 0, 0.1),
        ("none", 0, None, None, None),
        ("one", 1, None, None, 1),
    ]
