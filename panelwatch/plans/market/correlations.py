"""Correlations of the 27 metrics with each other and with forward returns."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, sqrt, try_divide

from panelwatch.catalog import METRIC_NAMES
from panelwatch.operators.moments import pairwise_correlations
from panelwatch.operators.panel import melt
from panelwatch.operators.ranks import (
    SLICE_BITS,
    centred_rank,
    running_totals,
    with_bands,
)
from panelwatch.operators.series import unbounded_window, with_forward_returns
from panelwatch.operators.skew import join_summary
from panelwatch.runtime import materialize, create_local_df
from panelwatch.sources.history import History


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each metric pair over the full history, using rows where both are non-null."""
    correlations = pairwise_correlations(
        History(spark, data_dir).values(*METRIC_NAMES), METRIC_NAMES
    )
    pairs = create_local_df(
        spark, combinations(METRIC_NAMES, 2), "metric_a string, metric_b string"
    )
    return (
        pairs.join(correlations, pairs.columns, "left")
        .fillna({"n_pairs": 0})
        .drop("spread_a", "spread_b")
    )


def metric_predictive_power(
    spark: SparkSession, data_dir: str, min_pairs: int = 3, slice_bits: int = SLICE_BITS
) -> DataFrame:
    """Compute the weekly Spearman correlation between each metric and the return to the next snapshot.

    Return ranks are pre-aggregated by metric value, so only each metric's distinct values need ranking.
    Weeks and metrics are encoded as integers until the final select, which makes grouping cheaper.
    """
    history = History(spark, data_dir)
    cells = _cells_with_return_ranks(
        with_forward_returns(history.values(*METRIC_NAMES)), slice_bits
    )
    group_keys = ["ordinal", "metric"]
    return_rank = col("move_rank")
    # Materialize so the ranking sort does not read the shuffle output twice.
    value_stats = materialize(
        cells.groupBy(*group_keys, "value").agg(
            F.count("*").alias("n"),
            F.sum(return_rank).alias("ranks"),
            F.sum(return_rank * return_rank).alias("squares"),
        )
    )

    value_rank = centred_rank()
    weekly_stats = (
        running_totals(
            value_stats.drop("squares"), group_keys, ["value"], slice_bits=slice_bits
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_pairs"),
            F.sum(value_rank * col("ranks")).alias("products"),
            F.sum(col("n") * value_rank * value_rank).alias("value_squares"),
        )
        .join(
            value_stats.groupBy(*group_keys).agg(
                F.sum("squares").alias("move_squares")
            ),
            group_keys,
        )
    )
    return weekly_stats.filter(col("n_pairs") >= min_pairs).select(
        history.calendar.date_at(col("ordinal")).alias("target_date"),
        get(lit(list(METRIC_NAMES)), "metric").alias("metric"),
        "n_pairs",
        try_divide("products", sqrt(col("value_squares") * col("move_squares"))).alias(
            "rank_correlation"
        ),
    )


def _cells_with_return_ranks(panel: DataFrame, slice_bits: int) -> DataFrame:
    """Unpivot the metric values that have a forward return, adding that return's centred rank per week and metric.

    A return's rank differs by metric, since each metric is null on different rows. It is the centred rank of its
    band plus its centred rank within the band, which is 0 in every shard of a band of equal returns. Rows are
    therefore shuffled once, without their 27 ranks, and each task gets few weeks, so it can pre-aggregate ties.
    """
    return_columns = ["ordinal", "forward_return"]
    band_keys = ["ordinal", "band"]
    shard_keys = ["ordinal", "band", "shard"]
    observations = materialize(
        panel.dropna(subset=return_columns).select(
            "code", *return_columns, *METRIC_NAMES
        )
    )
    banded = with_bands(observations, "forward_return", slice_bits)

    shard_counts = materialize(
        banded.groupBy(*shard_keys).agg(
            *(F.count(name).alias(name) for name in METRIC_NAMES)
        )
    )
    band_counts = shard_counts.groupBy(*band_keys).agg(
        *(F.sum(name).alias(name) for name in METRIC_NAMES)
    )
    band_ranks = running_totals(
        band_counts, ["ordinal"], ["band"], METRIC_NAMES
    ).select(*band_keys, array(*map(centred_rank, METRIC_NAMES)).alias("band_ranks"))
    shard_ranks = join_summary(
        shard_counts.select(*shard_keys), band_ranks.hint("merge"), band_keys
    )

    return_window = Window.partitionBy(*shard_keys).orderBy("forward_return")
    ranked = banded.withColumn(
        "inner_ranks",
        array(*(_centred_rank_over(return_window, name) for name in METRIC_NAMES)),
    )
    cells = melt(
        ranked.join(shard_ranks.hint("merge"), shard_keys),
        ["ordinal"],
        range(len(METRIC_NAMES)),
        value=array(*METRIC_NAMES),
        band_rank=col("band_ranks"),
        inner_rank=col("inner_ranks"),
    )
    return cells.dropna(subset="value").withColumn(
        "move_rank", col("band_rank") + col("inner_rank")
    )


def _centred_rank_over(window: WindowSpec, metric: str) -> Column:
    """Return a row's average rank minus the mean rank, among rows in its window where ``metric`` is non-null."""
    count = F.count(metric)
    cumulative_count = count.over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tie_count = count.over(window.rangeBetween(Window.currentRow, Window.currentRow))
    return cumulative_count - (tie_count + count.over(unbounded_window(window))) / 2
