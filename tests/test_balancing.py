import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from riskloom.models.validation import Folds
from riskloom.runtime.blocks import to_numpy


@pytest.fixture
def points() -> np.ndarray:
    x = np.random.default_rng(0).normal(size=(1200, 3))
    x[::3] = 0.5
    return x


def test_synthetic_row_is_excluded_when_either_parent_is_held_out():
    block = {
        "features": np.zeros((3, 1)),
        "label": np.zeros(3),
        "folds": np.array([[0], [0], [1]]),
        "neighbour_folds": np.array([[0], [2], [1]]),
        "synthetic": np.array([False, True, False]),
    }
    folds = Folds(3)
    assert [folds.training(block, split)[1] for split in folds.splits] == [
        False,
        True,
        False,
        True,
    ]
    counts = folds.collapsed(block)
    assert counts["training"].ravel().tolist() == [1, 2, 2, 3]
    assert counts["evaluated"].ravel().tolist() == [1, 1, 0, 0]
