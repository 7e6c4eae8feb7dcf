"""Style clustering, principal component analysis and rating estimation based on the eleven provider scores."""

from __future__ import annotations

import logging
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    sqrt,
    stddev_pop,
    when,
)

from panelwatch.catalog import RATING_RANGE, SCORE_RANGE, SCORE_COLUMNS
from panelwatch.functions.numbers import clamp
from panelwatch.functions.vectors import dot
from panelwatch.operators.clusters import fit_centres, nearest_centre
from panelwatch.operators.moments import grouped_moments, pairwise_correlations
from panelwatch.runtime import materialize, new_scratch_path, create_local_df
from panelwatch.sources.files import write_summary
from panelwatch.sources.history import History
from panelwatch.sources.store import save

log = logging.getLogger(__name__)

# Keeps the rating regression's solution unique and stable when few stocks are rated; negligible otherwise.
_RIDGE_PENALTY = 10.0
# Upper bound on a score's standard deviation, so the sum of all variances cannot overflow a double.
_MAX_DEVIATION = 1e153


def cluster_score_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    styles: int = 6,
    max_passes: int = 50,
) -> DataFrame:
    """Cluster the latest snapshot's stocks into styles with k-means and save each cluster's mean scores.

    The summary records the number of iterations and whether k-means converged within ``max_passes``.
    """
    out_dir = out_dir or new_scratch_path(spark, "styles")
    history = History(spark, data_dir)
    scores_df = history.values(
        *SCORE_COLUMNS, dates=history.calendar.newest(1).dates
    ).select("code", *SCORE_COLUMNS)
    stocks_df = materialize(scores_df.dropna())
    fit = fit_centres(stocks_df, SCORE_COLUMNS, styles, max_passes)
    if not fit.settled:
        log.warning("the styles had not settled after %d passes", fit.n_passes)
    write_summary(spark, out_dir, n_passes=fit.n_passes, settled=fit.settled)
    clustered_df = stocks_df.withColumn(
        "cluster_id", nearest_centre(SCORE_COLUMNS, fit.centres)
    )

    profiles_df = clustered_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        *(avg(name).alias(f"mean_{name}") for name in SCORE_COLUMNS),
    )
    centroids_df = broadcast(save(profiles_df, f"{out_dir}/style_means"))
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in SCORE_COLUMNS)
    )
    return clustered_df.join(centroids_df, "cluster_id").select(
        "code", "cluster_id", "cluster_size", distance.alias("distance")
    )


def score_components(
    spark: SparkSession, data_dir: str, components: int = 3
) -> DataFrame:
    """Compute the leading principal components of the scores from their covariance over the full history.

    Raises ``ValueError`` if a score is so extreme that its variance would overflow a double.
    """
    scores_df = (
        History(spark, data_dir)
        .values(*SCORE_COLUMNS)
        .dropna(subset=list(SCORE_COLUMNS))
    )
    covariance = _covariance(scores_df)
    rows = []
    if covariance.any():
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for component in range(1, components + 1):
            variance, eigenvector = (
                max(eigenvalues[-component], 0.0),
                eigenvectors[:, -component],
            )
            # Make the largest-magnitude loading positive. Rounding ensures that ties resolve to the first one.
            loadings = eigenvector * np.sign(
                eigenvector[np.abs(eigenvector).round(12).argmax()]
            )
            explained_share = variance / covariance.trace()
            rows += [
                (component, name, loading, variance, explained_share)
                for name, loading in zip(SCORE_COLUMNS, loadings, strict=True)
            ]
    return create_local_df(
        spark,
        rows,
        "component int, metric string, loading double, component_variance double, explained_share double",
    )


def estimate_missing_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 10
) -> DataFrame:
    """Estimate a rating for each scored stock in the latest snapshot using out-of-fold ridge regression.

    Stocks are hashed into ``folds`` by code. Each fold's model regresses mean rating on mean scores over the
    other folds, and all models are fitted in one pass. The RMSE on rated stocks is written to the summary.
    """
    out_dir = out_dir or new_scratch_path(spark, "rating_estimates")
    profiles_df = materialize(_rating_profiles(History(spark, data_dir)))
    stocks_df = profiles_df.withColumn("fold", pmod(F.hash("code"), lit(folds)))
    moments_by_fold = grouped_moments(
        stocks_df.dropna(subset="mean_rating"),
        col("fold"),
        [*SCORE_COLUMNS, "mean_rating"],
    )

    def fit_excluding_fold(holdout_fold: int) -> tuple[float, list[float]]:
        train_moments = [
            moments
            for fold, moments in sorted(moments_by_fold.items())
            if fold != holdout_fold
        ]
        return (
            reduce(add, train_moments).least_squares(_RIDGE_PENALTY)
            if train_moments
            else (sum(RATING_RANGE) / 2, [0.0] * len(SCORE_COLUMNS))
        )

    model_rows = [(fold, *fit_excluding_fold(fold)) for fold in range(folds)]
    models_df = create_local_df(
        spark, model_rows, "fold int, intercept double, slopes array<double>"
    )
    estimates_df = (
        stocks_df.filter("scored")
        .join(broadcast(models_df), "fold")
        .withColumn("fitted", col("intercept") + dot(col("slopes"), col("scores")))
        .select("code", "rating", clamp(col("fitted"), *RATING_RANGE).alias("estimate"))
    )
    evaluation_df = estimates_df.agg(
        count("rating").alias("n_rated"),
        sqrt(avg((col("estimate") - col("rating")) ** 2)).alias("rmse"),
        stddev_pop("rating").alias("rating_stddev"),
    )
    write_summary(spark, out_dir, **evaluation_df.first().asDict())
    return estimates_df


def _covariance(scores_df: DataFrame) -> np.ndarray:
    """Compute the sample covariance matrix of rows with no null scores, collecting one row per pair of scores."""
    covariance = np.zeros((len(SCORE_COLUMNS), len(SCORE_COLUMNS)))
    for pair in (
        pairwise_correlations(scores_df, SCORE_COLUMNS).filter("n_pairs > 1").collect()
    ):
        indices = [
            SCORE_COLUMNS.index(pair.metric_a),
            SCORE_COLUMNS.index(pair.metric_b),
        ]
        stddevs = np.array([pair.spread_a or 0.0, pair.spread_b or 0.0]) / np.sqrt(
            pair.n_pairs - 1
        )
        if not stddevs.max() <= _MAX_DEVIATION:
            raise ValueError(
                f"the variance of {SCORE_COLUMNS[indices[stddevs.argmax()]]} overflows; check its values"
            )
        correlations = np.where(np.eye(2), 1.0, pair.correlation or 0.0)
        covariance[np.ix_(indices, indices)] = correlations * np.outer(stddevs, stddevs)
    return covariance


def _rating_profiles(history: History) -> DataFrame:
    """Return each stock's historical mean rating and scores, along with its latest ``rating`` and ``scores``.

    Missing scores are imputed with the stock's own mean, falling back to the midpoint of the score range.
    """
    is_latest = col("ordinal") == len(history.calendar)
    scores = [clamp(col(name), *SCORE_RANGE) for name in SCORE_COLUMNS]
    mean_scores = [coalesce(avg(score), lit(sum(SCORE_RANGE) / 2)) for score in scores]
    latest_scores = (
        coalesce(F.max(when(is_latest, score)), mean)
        for score, mean in zip(scores, mean_scores, strict=True)
    )
    return (
        history.values("rating", *SCORE_COLUMNS)
        .groupBy("code")
        .agg(
            F.max(is_latest & coalesce(*SCORE_COLUMNS).isNotNull()).alias("scored"),
            F.max(when(is_latest, col("rating"))).alias("rating"),
            avg(clamp(col("rating"), *RATING_RANGE)).alias("mean_rating"),
            array(*latest_scores).alias("scores"),
            *(
                mean.alias(name)
                for mean, name in zip(mean_scores, SCORE_COLUMNS, strict=True)
            ),
        )
    )
