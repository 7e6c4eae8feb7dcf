"""Per-group means and co-moments, the sufficient statistics for correlation and linear regression."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, sqrt, try_divide, when

from panelwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12
# Values above this magnitude could overflow a sum of squares.
_EXTREME_VALUE_THRESHOLD = 1e100


@dataclass(frozen=True)
class Moments:
    """Statistics for ``n`` rows: per-column mean, min and max, and the scatter matrix of centred cross-products."""

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows."""
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of non-constant columns. Unlike a variance check, this is unaffected by rounding error."""
        return self.low < self.high

    def least_squares(self, ridge: float = 0.0) -> tuple[float, list[float]] | None:
        """Regress the last column on the others. Return (intercept, slopes), or None if singular without ``ridge``."""
        scatter_xx = self.scatter[:-1, :-1]
        scatter_xy = self.scatter[:-1, -1]
        if not ridge:
            scale = np.sqrt(scatter_xx.diagonal())
            if not (self.varies[:-1] & (scale > 0)).all():
                return None
            if (
                np.linalg.eigvalsh(scatter_xx / np.outer(scale, scale))[0]
                < _SINGULARITY_TOLERANCE
            ):
                return None
        slopes = np.linalg.solve(
            scatter_xx + ridge * np.eye(len(scatter_xy)), scatter_xy
        )
        return float(self.mean[-1] - slopes @ self.mean[:-1]), slopes.tolist()


def grouped_moments(
    df: DataFrame, group_key: Column, columns: Sequence[str]
) -> dict[Hashable, Moments]:
    """Collect per-group moments of non-null ``columns`` to the driver. Use a low-cardinality key, e.g. date or fold."""
    upper_indices = np.triu_indices(len(columns))

    def agg_columns(func_name: str) -> Column:
        return array(*(expr(f"{func_name}({name})") for name in columns))

    covariances = array(
        *(
            expr(f"covar_pop({columns[a]}, {columns[b]})")
            for a, b in zip(*upper_indices, strict=True)
        )
    )
    stats_df = df.groupBy(group_key).agg(
        F.count("*"),
        agg_columns("avg"),
        agg_columns("min"),
        agg_columns("max"),
        covariances,
    )
    moments = {}
    for key, n, mean, low, high, upper_triangle in stats_df.collect():
        scatter = np.zeros((len(columns), len(columns)))
        scatter[upper_indices] = scatter.T[upper_indices] = np.array(upper_triangle) * n
        moments[key] = Moments(
            n, np.array(mean), np.array(low), np.array(high), scatter
        )
    return moments


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over the ``n_pairs`` rows where both are non-null.

    ``spread_a`` and ``spread_b`` are the square root of each column's sum of squared deviations. A
    constant column has a null spread and a null correlation.

    Each task reduces its rows to one partial aggregate per pair with a few matrix products, instead of
    evaluating hundreds of ``corr`` aggregates per row. The partials are centred, so merging them avoids
    the catastrophic cancellation of raw sums of squares. A row with an extreme value gets its own partial
    and is scaled before squaring, so it neither overflows nor affects pairs that exclude it.
    """
    side_fields = ", ".join(
        f"{side} struct<mean: double, squares: double, low: double, high: double>"
        for side in "ab"
    )
    schema = (
        f"metric_a string, metric_b string, n bigint, products double, {side_fields}"
    )
    partials_df = (
        df.select(*columns).mapInArrow(_summarize_pairs, schema).filter(col("n") > 0)
    )

    n = col("n")
    pair_window = Window.partitionBy("metric_a", "metric_b")
    max_abs = {
        side: F.max(greatest(-col(f"{side}.low"), f"{side}.high")).over(pair_window)
        for side in "ab"
    }
    scaled_df = partials_df.withColumns(
        {
            f"unit_{side}": when(
                magnitude > _EXTREME_VALUE_THRESHOLD, magnitude
            ).otherwise(1.0)
            for side, magnitude in max_abs.items()
        }
    )
    scales = {side: col(f"unit_{side}") for side in "ab"}
    means = {side: col(f"{side}.mean") / scale for side, scale in scales.items()}
    centred_df = scaled_df.withColumns(
        {
            f"shift_{side}": mean
            - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
            for side, mean in means.items()
        }
    )

    def spread_expr(side: str) -> Column:
        sum_squares = F.sum(
            col(f"{side}.squares") / scales[side] / scales[side]
            + n * col(f"shift_{side}") ** 2
        )
        return when(F.min(f"{side}.low") < F.max(f"{side}.high"), sqrt(sum_squares))

    sum_products = F.sum(
        col("products") / scales["a"] / scales["b"]
        + n * col("shift_a") * col("shift_b")
    )
    return centred_df.groupBy("metric_a", "metric_b").agg(
        F.sum(n).alias("n_pairs"),
        try_divide(sum_products, spread_expr("a") * spread_expr("b")).alias(
            "correlation"
        ),
        *(
            (spread_expr(side) * F.max(scale)).alias(f"spread_{side}")
            for side, scale in scales.items()
        ),
    )


def _summarize_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary = None
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_extreme = (np.abs(values) > _EXTREME_VALUE_THRESHOLD).any(axis=0)
        for row_index in np.flatnonzero(is_extreme):
            yield _PairSummary(batch.schema.names).add(values[:, [row_index]]).rows()
        summary = (summary or _PairSummary(batch.schema.names)).add(
            values[:, ~is_extreme]
        )
    if summary:
        yield summary.rows()


class _PairSummary:
    """Running pairwise statistics. Matrix entry ``[a, b]`` describes column ``a`` where ``b`` is also non-null."""

    def __init__(self, names: Sequence[str]) -> None:
        self.names = np.array(names)
        self.n = self.mean = self.squares = self.products = 0.0
        self.low, self.high = np.inf, -np.inf

    def add(self, values: np.ndarray) -> _PairSummary:
        """Update the statistics with a batch of rows, given as one array per column with NaN for null."""
        not_null = ~np.isnan(values)
        # Centre on the median, which is robust to outliers, unlike the mean.
        medians = np.array(
            [
                [np.median(column[valid]) if valid.any() else 0.0]
                for column, valid in zip(values, not_null)
            ]
        )
        centred = np.where(not_null, values - medians, 0.0)
        mask = not_null.astype(float)

        count, sums = mask @ mask.T, centred @ mask.T
        offset = sums / np.maximum(count, 1)
        delta = medians + offset - self.mean
        batch_weight = count / np.maximum(self.n + count, 1)
        weighted_delta = self.n * batch_weight * delta
        self.squares = (
            self.squares
            + (centred**2 @ mask.T - sums * offset)
            + weighted_delta * delta
        )
        self.products = (
            self.products
            + (centred @ centred.T - sums * offset.T)
            + weighted_delta * delta.T
        )
        self.n, self.mean = self.n + count, self.mean + delta * batch_weight

        valid_subsets = [values.compress(valid, axis=1) for valid in not_null]
        low = np.array(
            [np.fmin.reduce(subset, axis=1, initial=np.inf) for subset in valid_subsets]
        ).T
        high = np.array(
            [
                np.fmax.reduce(subset, axis=1, initial=-np.inf)
                for subset in valid_subsets
            ]
        ).T
        self.low, self.high = np.minimum(self.low, low), np.maximum(self.high, high)
        return self

    def rows(self) -> pa.RecordBatch:
        """Return a record batch with one row per column pair."""
        a, b = np.triu_indices(len(self.names), 1)
        stats = {
            "mean": self.mean,
            "squares": self.squares,
            "low": self.low,
            "high": self.high,
        }
        return pa.record_batch(
            {
                "metric_a": self.names[a],
                "metric_b": self.names[b],
                "n": self.n[a, b].astype("int64"),
                "products": self.products[a, b],
                "a": pa.record_batch(
                    {name: matrix[a, b] for name, matrix in stats.items()}
                ).to_struct_array(),
                "b": pa.record_batch(
                    {name: matrix[b, a] for name, matrix in stats.items()}
                ).to_struct_array(),
            }
        )
