"""Test that task failures and retries do not change results."""

import pytest
from numpy.testing import assert_allclose
from pyspark import TaskContext

from riskloom.models.logistic import fit_logistic
from riskloom.operators.ranking import with_row_numbers
from riskloom.operators.sampling import stratified_split
from tests.outages import simulate_shuffle_loss


@pytest.fixture
def steady(spark):
    return spark.range(0, 2000, numPartitions=4).selectExpr(
        "id",
        "int(sin(id) + cos(id * id) > 1) as label",
        "array(sin(id), id / 2000) as features",
    )


@pytest.fixture
def failing(steady):
    """Wrap ``steady`` so the first task attempt for partition 1 fails after yielding its rows."""

    def fail_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.partitionId() == 1 and context.attemptNumber() == 0:
            raise OSError("this failure is made up for the test")

    return steady.mapInArrow(fail_first_attempt, steady.schema)


@pytest.mark.parametrize(
    "step",
    [
        lambda df: stratified_split(df, "id", "label", 0.2),
        lambda df: with_row_numbers(df, ["features"]),
    ],
)
def test_row_numbering_is_stable_across_task_retries(steady, failing, step):
    assert sorted(step(failing).collect()) == sorted(step(steady).collect())


def test_row_numbering_is_stable_after_shuffle_output_loss(spark, steady):
    with simulate_shuffle_loss(spark, every=1):
        actual = with_row_numbers(steady, ["features"], ["label"]).collect()
    assert sorted(actual) == sorted(
        with_row_numbers(steady, ["features"], ["label"]).collect()
    )


def test_fit_does_not_double_count_retried_partition(steady, failing):
    assert_allclose(fit_logistic(failing, 2).weights, fit_logistic(steady, 2).weights)
