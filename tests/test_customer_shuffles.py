"""Customer aggregations share one shuffle, and hot key handling does not change the results."""

from riskloom.operators import joins
from riskloom.operators.reshape import wide_aggregate


def test_hot_key_handling_does_not_change_aggregates(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 4 = 0, id % 7, 3) key", "nullif(id % 11, 2) x"
    )
    df = df.union(spark.sql("values (8L, null), (null, 1L), (9L, 1L), (9L, 4L)"))
    aggregations = {"x": ("count", "nunique", "sum", "quantile")}
    hot_keys = joins.find_hot_keys(joins.sample_for_hot_keys(df), ["key"])
    assert len(hot_keys) == 1
    actual, expected = (
        wide_aggregate(df, "key", aggregations, hot=keys) for keys in (hot_keys, None)
    )
    assert actual.dtypes == expected.dtypes and sorted(actual.collect()) == sorted(
        expected.collect()
    )
