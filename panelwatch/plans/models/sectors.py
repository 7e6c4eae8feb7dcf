"""Predict a stock's sector from its financial ratios using linear discriminant analysis (LDA).

LDA needs only the per-sector mean ratios and the within-sector covariance, so the models for all
folds come from one aggregation. An iterative classifier would need many passes per fold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    log,
    max_by,
    median,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from panelwatch.catalog import RATIOS
from panelwatch.functions.numbers import clamp
from panelwatch.functions.vectors import dot
from panelwatch.operators.moments import grouped_moments
from panelwatch.operators.skew import broadcast_if_small
from panelwatch.runtime import materialize, new_scratch_path, create_local_df
from panelwatch.sources.files import write_summary
from panelwatch.sources.history import History
from panelwatch.sources.store import save

_FEATURES = (*RATIOS.metric_names, "asset_turnover")
# Added to the diagonal to keep the covariance matrix invertible even with very few stocks.
_VARIANCE_FLOOR = 1e-5
_SECTORS_PER_BLOCK = 1_000


def infer_missing_sectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 5
) -> DataFrame:
    """Return an out-of-fold sector prediction for every stock that has ratios."""
    out_dir = out_dir or new_scratch_path(spark, "inferred_sectors")
    stocks_df = _with_folds(
        materialize(_stock_profiles(History(spark, data_dir))), folds
    )

    def score_sector(candidate: Column) -> Column:
        score = candidate.bias + dot(candidate.weights, array(*_FEATURES))
        return struct(score.alias("score"), candidate.sector.alias("sector"))

    predictions_df = (
        stocks_df.join(_fit_discriminants(stocks_df, folds), "fold", "left")
        .groupBy("code", "known_sector")
        .agg(
            F.max(array_max(transform("sectors", score_sector)))
            .getField("sector")
            .alias("predicted_sector")
        )
    )
    saved_df = save(predictions_df, f"{out_dir}/inferred_sectors")
    is_correct = (col("predicted_sector") == col("known_sector")).cast("int")
    evaluation_df = saved_df.agg(
        count("known_sector").alias("n_known"), avg(is_correct).alias("accuracy")
    )
    write_summary(spark, out_dir, **evaluation_df.first().asDict())
    return saved_df


def _stock_profiles(history: History) -> DataFrame:
    """Return each stock's latest known sector and its median ratios, which are robust to a week of bad data."""
    ratios = RATIOS.metric_names
    known_sector = max_by("sector", when(col("sector") != "", col("ordinal")))
    profiles_df = (
        history.values("sector", *ratios)
        .repartition("code")
        .groupBy("code")
        .agg(
            known_sector.alias("known_sector"),
            *(clamp(median(name), -1.0, 1.0).alias(name) for name in ratios),
        )
        .dropna(how="all", subset=list(ratios))
    )
    return profiles_df.withColumn(
        "asset_turnover", clamp(try_divide("roa", "op_margin"), 0.0, 5.0)
    )


def _with_folds(profiles_df: DataFrame, folds: int) -> DataFrame:
    """Impute missing features with their means and hash stocks into folds by code.

    One labelled stock is assigned its own extra fold, so every other stock has a non-empty training set.
    """
    first_labelled_code, *means = profiles_df.agg(
        F.min(when(isnotnull("known_sector"), col("code"))), *map(avg, _FEATURES)
    ).first()
    fold = when(col("code") == lit(first_labelled_code), folds).otherwise(
        pmod(F.hash("code"), lit(folds))
    )
    imputed_df = profiles_df.fillna(
        {name: mean or 0.0 for name, mean in zip(_FEATURES, means, strict=True)}
    )
    return imputed_df.withColumn("fold", fold)


def _fit_discriminants(stocks_df: DataFrame, folds: int) -> DataFrame:
    """Return blocks of ``sectors`` per ``fold``, with each sector's ``weights`` and ``bias`` fitted on the other folds."""
    spark = stocks_df.sparkSession
    other_folds = array_remove(sequence(lit(0), lit(folds)), col("fold"))
    train_df = stocks_df.dropna(subset="known_sector").select(
        explode(other_folds).alias("fold"),
        col("known_sector").alias("sector"),
        *_FEATURES,
    )
    sector_stats_df = materialize(
        train_df.groupBy("fold", "sector").agg(
            count("*").alias("n"), array(*map(avg, _FEATURES)).alias("mean")
        )
    )
    n_sectors = sector_stats_df.count()
    mean = col("mean")
    centred_df = train_df.join(
        broadcast_if_small(sector_stats_df, n_sectors), ["fold", "sector"]
    ).withColumns({name: col(name) - mean[i] for i, name in enumerate(_FEATURES)})
    regularization = _VARIANCE_FLOOR * np.eye(len(_FEATURES))
    precision_rows = [
        (fold, np.linalg.inv(moments.scatter / moments.n + regularization).tolist())
        for fold, moments in grouped_moments(centred_df, col("fold"), _FEATURES).items()
    ]
    precisions_df = create_local_df(
        spark, precision_rows, "fold int, precision array<array<double>>"
    )

    block_id = pmod(
        F.hash("sector"), lit(n_sectors // (folds * _SECTORS_PER_BLOCK) + 1)
    )
    blocks_df = (
        sector_stats_df.join(broadcast(precisions_df), "fold")
        .withColumn("weights", transform("precision", lambda row: dot(row, mean)))
        .withColumn("bias", log("n") - dot(col("weights"), mean) / 2)
        .groupBy("fold", block_id.alias("block"))
        .agg(collect_list(struct("sector", "weights", "bias")).alias("sectors"))
    )
    return broadcast_if_small(blocks_df, n_sectors)
