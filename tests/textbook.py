"""Brute-force NumPy reference implementations of standard algorithms for small arrays."""

import numpy as np


def standardise(x) -> np.ndarray:
    x = np.asarray(x, float)
    return (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)


def add_intercept(x) -> np.ndarray:
    return np.column_stack([np.asarray(x, float), np.ones(len(x))])


def least_squares(x, y) -> np.ndarray:
    return np.linalg.lstsq(add_intercept(x), np.asarray(y, float))[0]


def chance(x, weights) -> np.ndarray:
    return (1 + np.tanh(add_intercept(x) @ weights / 2)) / 2


def logistic(x, y, cost: float = 1.0) -> np.ndarray:
    design, y = add_intercept(x), np.asarray(y, float)
    weights = np.zeros(design.shape[1])
    ridge = np.diag([1 / cost] * (design.shape[1] - 1) + [0])
    for _ in range(30):
        p = chance(x, weights)
        hessian = design.T * (p * (1 - p)) @ design + ridge
        weights -= np.linalg.solve(hessian, design.T @ (p - y) + ridge @ weights)
    return weights


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def distances_from(
    query: np.ndarray, points: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    abs_diffs = np.abs(points - query)
    if metric == "shared_euclidean":
        num_observed = (~np.isnan(abs_diffs)).sum(axis=1)
        sq_distances = (
            np.nansum(abs_diffs**2, axis=1) * len(query) / np.maximum(num_observed, 1)
        )
        return np.where(num_observed > 0, np.sqrt(sq_distances), np.inf)
    return np.linalg.norm(
        abs_diffs, {"euclidean": 2, "manhattan": 1, "chebyshev": np.inf}[metric], axis=1
    )


def nearest(
    query, points, candidate_mask, k: int, metric: str = "euclidean"
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of the ``k`` nearest candidates, breaking ties by lowest index."""
    distances = np.where(candidate_mask, distances_from(query, points, metric), np.inf)
    candidates = np.flatnonzero(
        (distances <= np.sort(distances)[:k][-1]) & np.isfinite(distances)
    )
    indices = candidates[np.argsort(distances[candidates], kind="stable")][:k]
    return indices, distances[indices]


def vote(labels):
    values, counts = np.unique(labels, return_counts=True)
    return values[counts.argmax()]


def local_outlier_factors(x: np.ndarray, k: int = 20) -> np.ndarray:
    knn_results = [
        nearest(row, x, np.arange(len(x)) != i, k) for i, row in enumerate(x)
    ]
    neighbours, distances = map(np.array, zip(*knn_results))
    density = 1 / (
        np.maximum(distances, distances[:, -1][neighbours]).mean(axis=1) + 1e-10
    )
    return density[neighbours].mean(axis=1) / density


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (x * x).sum(axis=1)[:, None]
        - 2 * x @ centroids.T
        + (centroids * centroids).sum(axis=1)
    )


def kmeans_inertia(x: np.ndarray, k: int, num_runs: int = 3) -> float:
    rng, inertias = np.random.default_rng(1), []
    for _ in range(num_runs):
        centroids = []
        min_sq_distances = np.full(len(x), 1e9)
        for _ in range(k):
            centroids.append(
                x[rng.choice(len(x), p=min_sq_distances / min_sq_distances.sum())]
            )
            min_sq_distances = np.minimum(
                min_sq_distances, ((x - centroids[-1]) ** 2).sum(axis=1)
            )
        for _ in range(40):
            labels = squared_distances(x, np.array(centroids)).argmin(axis=1)
            centroids = [x[labels == label].mean(axis=0) for label in np.unique(labels)]
        inertias.append(within_cluster_sum_of_squares(x, labels))
    return min(inertias)


def within_cluster_sum_of_squares(x: np.ndarray, labels) -> float:
    labels = np.asarray(labels)
    return sum(
        x[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def ward_clustering(
    means: np.ndarray, sizes: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return each group's Ward cluster label using the nearest-neighbour chain algorithm."""
    means, sizes, active = means.copy(), sizes.astype(float), np.ones(len(means), bool)
    chain, merges = [], []
    while active.sum() > 1:
        chain = chain or [active.argmax()]
        a = chain[-1]
        costs = (
            sizes[a]
            * sizes
            / (sizes[a] + sizes)
            * ((means - means[a]) ** 2).sum(axis=1)
        )
        costs[~active] = costs[a] = np.inf
        if len(chain) > 1 and costs[b := chain[-2]] <= costs.min():
            merges.append((costs[b], a, b))
            means[a] = np.average(means[[a, b]], axis=0, weights=sizes[[a, b]])
            sizes[a], active[b], chain = sizes[a] + sizes[b], False, chain[:-2]
        else:
            chain.append(costs.argmin())
    labels = np.arange(len(means))
    for _, a, b in sorted(merges)[: len(means) - num_clusters]:
        labels[labels == labels[b]] = labels[a]
    return labels


def tree_predictions(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, max_depth: int
) -> np.ndarray:
    """Fit a Gini decision tree by exhaustive split search and predict labels for ``x_test``."""
    best_split = None
    if max_depth and len(set(y)) > 1:
        for feature, order in enumerate(np.argsort(x, axis=0).T):
            counts = np.cumsum(y[order, None] == np.unique(y), axis=0)
            left = counts[:-1]
            right = counts[-1] - counts[:-1]
            purity = (left**2).sum(1) / left.sum(1) + (right**2).sum(1) / right.sum(1)
            purity[np.diff(x[order, feature]) == 0] = 0
            if purity.max() > (best_split[0] if best_split else 0):
                best_split = (
                    purity.max(),
                    feature,
                    x[order[purity.argmax() :][:2], feature].mean(),
                )
    predictions = np.full(len(x_test), vote(y), y.dtype)
    if best_split:
        _, feature, threshold = best_split
        for op in (np.less_equal, np.greater):
            train_mask = op(x[:, feature], threshold)
            test_mask = op(x_test[:, feature], threshold)
            predictions[test_mask] = tree_predictions(
                x[train_mask], y[train_mask], x_test[test_mask], max_depth - 1
            )
    return predictions


def tree_leaves(
    x: np.ndarray, y: np.ndarray, impurity, max_depth: int, min_samples_leaf: int
) -> list[np.ndarray]:
    """Fit a decision tree by exhaustive split search and return each leaf's binary class counts."""
    best_split = None
    if max_depth and len(set(y)) > 1:
        for feature, order in enumerate(np.argsort(x, axis=0).T):
            counts = np.cumsum(y[order, None] == [0, 1], axis=0)
            left = counts[:-1]
            right = counts[-1] - counts[:-1]
            valid_splits = (
                (np.diff(x[order, feature]) > 0)
                & (left.sum(1) >= min_samples_leaf)
                & (right.sum(1) >= min_samples_leaf)
            )
            split_impurity = np.where(
                valid_splits, impurity(left) + impurity(right), np.inf
            )
            if split_impurity.min() < (best_split[0] if best_split else np.inf):
                best_split = split_impurity.min(), np.split(
                    order, [split_impurity.argmin() + 1]
                )
    if not best_split:
        return [np.bincount(y, minlength=2)]
    return [
        leaf
        for indices in best_split[1]
        for leaf in tree_leaves(
            x[indices], y[indices], impurity, max_depth - 1, min_samples_leaf
        )
    ]


def gini(counts: np.ndarray) -> np.ndarray:
    return counts.prod(axis=1) / counts.sum(axis=1)


def entropy(counts: np.ndarray) -> np.ndarray:
    return -(counts * np.log(counts.clip(1) / counts.sum(axis=1, keepdims=True))).sum(
        axis=1
    )


def gaussian_scores(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, shared_cov: bool
) -> np.ndarray:
    """Return unnormalised log posteriors from LDA if ``shared_cov``, else Gaussian naive Bayes."""
    groups = [x[y == label] for label in np.unique(y)]
    pooled_cov = sum(np.cov(g.T, bias=True) * len(g) for g in groups) / (
        len(x) - len(groups)
    )
    scores = []
    for group in groups:
        covariance = (
            pooled_cov
            if shared_cov
            else np.diag(group.var(axis=0) + 1e-9 * x.var(axis=0).max())
        )
        centred = x_test - group.mean(axis=0)
        sq_mahalanobis = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        scores.append(
            np.log(len(group)) - (sq_mahalanobis + np.linalg.slogdet(covariance)[1]) / 2
        )
    return np.column_stack(scores)


def support_vector_machine(
    kernel_row, y: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return signed dual weights and intercept via sequential minimal optimisation; y is -1 or 1."""
    weights = np.zeros(len(y))
    gradient = y.astype(float)
    lower = np.minimum(0, cost * y)
    upper = np.maximum(0, cost * y)
    for _ in range(200_000):
        i = np.where(weights < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(weights > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 0.02:
            break
        kernel_diff = kernel_row(i) - kernel_row(j)
        unclipped_step = (gradient[i] - gradient[j]) / max(
            kernel_diff[i] - kernel_diff[j], 1e-12
        )
        step = min(unclipped_step, upper[i] - weights[i], weights[j] - lower[j])
        weights[[i, j]] += step, -step
        gradient -= step * kernel_diff
    return weights, (gradient[i] + gradient[j]) / 2


def fit_cox(
    x: np.ndarray, durations: np.ndarray, events: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return Cox regression coefficients and their covariance, using Efron's method for ties."""
    x, beta = x - x.mean(axis=0), np.zeros(x.shape[1])
    for _ in range(8):
        gradient = x[events == 1].sum(axis=0)
        information = 0
        for duration in np.unique(durations[events == 1]):
            risk_set = x[durations >= duration]
            tied = ((durations == duration) & (events == 1))[durations >= duration]
            for tie_fraction in np.arange(tied.sum()) / tied.sum():
                risks = np.exp(risk_set @ beta) * (1 - tie_fraction * tied)
                mean = risks @ risk_set / risks.sum()
                gradient = gradient - mean
                information = (
                    information
                    + risk_set.T * risks @ risk_set / risks.sum()
                    - np.outer(mean, mean)
                )
        beta = beta + np.linalg.solve(information, gradient)
    return beta, np.linalg.inv(information)


def arma_residuals(z, ar, ma) -> np.ndarray:
    residuals = []
    for t, value in enumerate(z):
        predicted = sum(
            weight * z[t - lag] for lag, weight in enumerate(ar, 1) if t >= lag
        )
        predicted += sum(
            weight * residuals[t - lag] for lag, weight in enumerate(ma, 1) if t >= lag
        )
        residuals.append(value - predicted)
    return np.array(residuals)


def min_autoregression_mse(z: np.ndarray, lags: int) -> float:
    lagged = np.column_stack(
        [np.append(np.zeros(lag), z[: len(z) - lag]) for lag in range(lags + 1)]
    )
    return np.mean((z - lagged[:, 1:] @ np.linalg.lstsq(lagged[:, 1:], z)[0]) ** 2)
