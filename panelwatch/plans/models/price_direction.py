"""Predict the probability that a stock's price rises by the next snapshot."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, exp, lit, signum

from panelwatch.catalog import PERCENT_METRICS, RATING_RANGE, SCORE_RANGE, SCORE_COLUMNS
from panelwatch.functions.numbers import clamp
from panelwatch.operators.series import growth_rate, lag_snapshot, lead_snapshot
from panelwatch.runtime import materialize, new_scratch_path, run_concurrently
from panelwatch.sources.files import write_summary
from panelwatch.sources.history import History

DEFAULT_CUTOFF = "20250501"
_PERCENT_NAMES = tuple(metric.name for metric in PERCENT_METRICS)
# Each feature is clamped to its range. Missing values are imputed with the range midpoint.
_FEATURE_RANGES = {
    **dict.fromkeys(SCORE_COLUMNS, SCORE_RANGE),
    **dict.fromkeys(_PERCENT_NAMES, (-1.0, 1.0)),
    "rating": RATING_RANGE,
    "price_return": (-0.1, 0.1),
    "profit_step": (-1.0, 1.0),
    "rating_step": (-1.0, 1.0),
}


def predict_price_direction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a logistic regression on outcomes known before ``cutoff`` and predict the probability of a rise from then on.

    The model is saved as ``price_direction_model`` for :func:`score_price_direction`, and its test
    ROC AUC is written to the summary. If there is no training data, every probability is 0.5.
    """
    out_dir = out_dir or new_scratch_path(spark, "price_direction")
    history = History(spark, data_dir)
    features_df = materialize(_build_features(history, history.calendar.dates))
    # Exclude the last snapshot before the cutoff to avoid leakage: its label depends on a test-period price.
    train_df = features_df.dropna(subset="went_up").filter(
        col("ordinal") < bisect_left(history.calendar.dates, cutoff)
    )
    test_df = features_df.filter(col("target_date") >= cutoff)
    if train_df.isEmpty():
        write_summary(spark, out_dir, trained=False, auc=None)
        return test_df.select("code", "target_date", lit(0.5).alias("p_up"), "went_up")

    # Most features are not predictive of next week's move; L1 regularization zeroes their coefficients.
    regression = LogisticRegression(
        family="binomial", regParam=0.01, elasticNetParam=1.0, tol=1e-4
    )
    model = regression.fit(
        _with_labels(train_df).withColumn(
            "features", array_to_vector(array(*_FEATURE_RANGES))
        )
    )
    predictions_df = _predict(model, test_df)
    _, auc = run_concurrently(
        spark,
        lambda: model.write().overwrite().save(f"{out_dir}/price_direction_model"),
        lambda: _area_under_curve(_with_labels(predictions_df)),
    )
    write_summary(spark, out_dir, trained=True, auc=auc)
    return predictions_df


def score_price_direction(
    spark: SparkSession, data_dir: str, model_dir: str, since: str
) -> DataFrame:
    """Score snapshots from ``since`` onward with a saved model, reading only those and the preceding snapshot."""
    history = History(spark, data_dir)
    dates = history.calendar.needed_for(
        date for date in history.calendar.dates if date >= since
    )
    features_df = _build_features(history, dates).filter(col("target_date") >= since)
    return _predict(LogisticRegressionModel.load(model_dir), features_df)


def _build_features(history: History, dates: Sequence[str]) -> DataFrame:
    """Build the features and outcome for each panel row. Features use only the current and previous snapshots."""

    def clamp_and_impute(name: str, low: float, high: float) -> Column:
        return coalesce(clamp(col(name), low, high), lit((low + high) / 2))

    panel_df = history.values(
        "price", "profit", "rating", *SCORE_COLUMNS, *_PERCENT_NAMES, dates=dates
    )
    lag_cols = {
        f"prev_{name}": lag_snapshot(name) for name in ("price", "profit", "rating")
    }
    direction_cols = {
        f"{name}_step": signum(col(name) - col(f"prev_{name}"))
        for name in ("profit", "rating")
    }
    windowed_df = panel_df.withColumns(
        lag_cols | {"next_price": lead_snapshot("price", 1)}
    )
    return windowed_df.withColumns(
        direction_cols | {"price_return": growth_rate(col("price"), col("prev_price"))}
    ).select(
        "code",
        "target_date",
        "ordinal",
        *(
            clamp_and_impute(name, *bounds).alias(name)
            for name, bounds in _FEATURE_RANGES.items()
        ),
        (growth_rate(col("next_price"), col("price")) > 0).alias("went_up"),
    )


def _with_labels(df: DataFrame) -> DataFrame:
    return df.dropna(subset="went_up").withColumn(
        "label", col("went_up").cast("double")
    )


def _predict(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    """Apply the coefficients as an expression; ``model.transform`` would ship the training summary to every task."""
    weights = zip(_FEATURE_RANGES, model.coefficients.toArray().tolist(), strict=True)
    margin = sum(
        (col(name) * weight for name, weight in weights if weight), lit(model.intercept)
    )
    return features_df.select(
        "code", "target_date", (1 / (1 + exp(-margin))).alias("p_up"), "went_up"
    )


def _area_under_curve(labelled_df: DataFrame) -> float | None:
    return (
        None
        if labelled_df.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol="p_up").evaluate(
            labelled_df
        )
    )
