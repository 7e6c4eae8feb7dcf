"""K-means clustering for a small number of numeric columns, using few passes over the data.

A single random initialization often converges to a poor local optimum, and each restart would need its
own passes. Instead, one pass aggregates the rows into buckets according to which columns exceed their mean.
Restarts run on those few weighted bucket means, and only the best result is refined on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit

# Up to 2 ** MAX_COLUMNS buckets are collected to the driver.
MAX_COLUMNS = 16
_NUM_RESTARTS = 30
_MAX_ITERATIONS = 50
# Refinement stops once the centres move by less than this fraction of the data's spread.
_CONVERGENCE_TOLERANCE = 1e-3


class KMeansResult(NamedTuple):
    """Cluster centres after ``n_passes`` over the data. ``settled`` is true if they converged."""

    centres: np.ndarray
    n_passes: int
    settled: bool


def fit_centres(
    df: DataFrame, columns: Sequence[str], k: int, max_passes: int = 50
) -> KMeansResult:
    """Fit up to ``k`` cluster centres on non-null ``columns``. Materialize ``df`` first, as every pass scans it."""
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"cannot cluster more than {MAX_COLUMNS} columns")
    _, global_means = _group_means(df, lit("all"), columns)
    if not len(global_means):
        return KMeansResult(np.zeros((1, len(columns))), 0, True)
    above_mean = (
        col(name) > mean
        for name, mean in zip(columns, global_means[0].tolist(), strict=True)
    )
    bucket_sizes, bucket_means = _group_means(df, array(*above_mean), columns)

    rng = np.random.default_rng(0)
    candidates = (
        _weighted_kmeans(bucket_means, bucket_sizes, k, rng)
        for _ in range(_NUM_RESTARTS)
    )
    centres = min(
        candidates,
        key=lambda candidate: bucket_sizes
        @ _squared_distances(bucket_means, candidate).min(axis=1),
    )
    variance = np.average(
        _squared_distances(bucket_means, global_means)[:, 0], weights=bucket_sizes
    )
    for n_passes in range(1, max_passes + 1):
        prev_centres, (_, centres) = centres, _group_means(
            df, nearest_centre(columns, centres), columns
        )
        if (
            len(centres) == len(prev_centres)
            and ((centres - prev_centres) ** 2).sum(axis=1).max()
            <= _CONVERGENCE_TOLERANCE**2 * variance
        ):
            return KMeansResult(centres, n_passes, True)
    return KMeansResult(centres, max_passes, False)


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the 0-based index of the centre nearest to each row."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow(`{name}` - double('{coord}'), 2)"
            for name, coord in zip(columns, centre, strict=True)
        )
        for centre in centres.tolist()
    )
    return expr(
        f"int(array_position(array({distances_sql}), array_min(array({distances_sql}))) - 1)"
    )


def _group_means(
    df: DataFrame, group_key: Column, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    grouped = df.withColumn("group", group_key).groupBy("group")
    group_stats = sorted(grouped.agg(count("*"), array(*map(avg, columns))).collect())
    return np.array([size for _, size, _ in group_stats]), np.array(
        [mean for _, _, mean in group_stats]
    )


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means from one k-means++ initialization until convergence or the iteration limit."""
    centres, sampling_weights = points[:0], weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centres).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = _squared_distances(points, centres).argmin(axis=1)
        member_weights = (np.unique(labels)[:, None] == labels) * weights
        prev_centres = centres
        centres = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(prev_centres, centres):
            break
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Clip the differences so that extreme outliers cannot overflow the sums.
    return (np.minimum(np.abs(points[:, None] - centres), 1e100) ** 2).sum(axis=2)
