import numpy as np

from riskloom.models import sparse_components
from riskloom.runtime.workspace import get_parallelism
from tests.test_sparse_components import assert_principal_components, fit_components


def test_values_fetched_by_strips_do_not_exceed_nonzero_count(spark, monkeypatch):
    monkeypatch.setattr(sparse_components, "STRIP_ENTRIES", 100)
    monkeypatch.setattr(sparse_components, "ROWS_AT_ONCE", 4, raising=False)
    original_attach = sparse_components.attach
    fetch_counts = []

    def attach_spy(requests_df, *args):
        fetch_counts.append(requests_df.count())
        return original_attach(requests_df, *args)

    monkeypatch.setattr(sparse_components, "attach", attach_spy)
    x = np.random.default_rng(0).poisson(2.0, (25 * get_parallelism(spark), 20)) * 1.0
    assert_principal_components(x, *fit_components(spark, x, 10), 10)
    assert max(fetch_counts) * x.shape[1] <= np.count_nonzero(x)
