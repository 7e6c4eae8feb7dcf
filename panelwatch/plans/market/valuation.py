"""Weekly stock valuation metrics relative to the sector and the overall market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    isnotnull,
    lit,
    log,
    try_divide,
    when,
)

from panelwatch.operators.moments import grouped_moments
from panelwatch.operators.panel import melt_values
from panelwatch.operators.ranks import (
    count_values,
    exact_quantiles,
    running_totals,
    percent_rank_from_counts,
)
from panelwatch.operators.series import lag_snapshot
from panelwatch.operators.skew import join_summary
from panelwatch.runtime import materialize, run_concurrently, create_local_df
from panelwatch.sources.history import History

# Regressors for the fair value model: profitability, growth and financial strength.
VALUE_FACTORS = ("roe_n", "sales_growth", "equity_ratio")


def sector_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quartiles of P/E, P/B and dividend yield per sector and week."""
    metrics = ("per", "pbr", "yield_rate")
    panel_df = (
        History(spark, data_dir)
        .values("sector", *metrics)
        .filter(col("sector").isNotNull())
    )
    long_df = melt_values(panel_df, ["target_date", "sector"], metrics)
    return exact_quantiles(
        long_df,
        ["target_date", "sector", "metric"],
        "value",
        {"q1": 0.25, "q2": 0.5, "q3": 0.75},
    )


def sector_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact market and sector percentile ranks for each stock's valuation and profitability metrics."""
    metrics = ("per", "pbr", "yield_rate", "roe_n")
    panel_df = materialize(History(spark, data_dir).values("sector", *metrics))
    # Ranking requires non-null group keys, so map null sectors to a sentinel that cannot collide with a real sector.
    sector_key = coalesce(concat(lit("="), "sector"), lit(""))
    long_df = melt_values(
        panel_df, ["target_date", "code", "sector"], metrics
    ).withColumn("peers", sector_key)

    def compute_percentiles(group_cols: list[str], output_col: str) -> DataFrame:
        ranked_df = running_totals(
            count_values(long_df, group_cols, "value"), group_cols, ["value"]
        )
        return ranked_df.select(
            *group_cols, "value", percent_rank_from_counts().alias(output_col)
        )

    # Compute both percentiles on distinct values so the full dataset is joined only once.
    market_keys = ["target_date", "metric"]
    sector_keys = ["target_date", "metric", "peers"]
    market_ranks_df, sector_ranks_df = run_concurrently(
        spark,
        lambda: compute_percentiles(market_keys, "market_percentile"),
        lambda: compute_percentiles(sector_keys, "among_peers"),
    )
    ranks_df = sector_ranks_df.join(market_ranks_df, [*market_keys, "value"], "left")
    sector_percentile = when(isnotnull("sector"), col("among_peers")).alias(
        "sector_percentile"
    )
    return join_summary(long_df, ranks_df, [*sector_keys, "value"], "left").select(
        "target_date",
        "code",
        "metric",
        "sector",
        "value",
        "market_percentile",
        sector_percentile,
    )


def value_screen(
    spark: SparkSession,
    data_dir: str,
    max_per: float = 15.0,
    min_yield: float = 0.02,
    min_roe: float = 0.08,
    min_rating: float = 3.0,
) -> DataFrame:
    """Screen stocks weekly on P/E, dividend yield, ROE and rating, flagging those that did not pass the previous week."""
    columns = ("name", "sector", "per", "yield_rate", "roe_s", "rating")
    passes_screen = (
        (col("per") > 0)
        & (col("per") <= max_per)
        & (col("yield_rate") >= min_yield)
        & (col("roe_s") >= min_roe)
        & (col("rating") >= min_rating)
    )
    screened_df = History(spark, data_dir).values(*columns).filter(passes_screen)
    return screened_df.select(
        "target_date",
        "code",
        *columns,
        lag_snapshot("ordinal").isNull().alias("is_new"),
    )


def fair_value_residuals(
    spark: SparkSession, data_dir: str, min_stocks: int = 10
) -> DataFrame:
    """Compare each stock's P/B with the fair value from a weekly least-squares fit of log P/B on ``VALUE_FACTORS``.

    Spark aggregates each week to means and co-moments; only these are collected to solve the fit on the driver.
    """
    is_eligible = col("pbr") > 0
    for name in VALUE_FACTORS:
        is_eligible &= col(name).between(-1, 1)
    eligible_df = materialize(
        History(spark, data_dir).values("pbr", *VALUE_FACTORS).filter(is_eligible)
    )

    moments_by_date = grouped_moments(
        eligible_df.withColumn("log_pbr", log("pbr")),
        col("target_date"),
        [*VALUE_FACTORS, "log_pbr"],
    )
    fits_by_date = {
        date: moments.least_squares()
        for date, moments in moments_by_date.items()
        if moments.n >= min_stocks
    }
    model_rows = [
        (date, moments_by_date[date].n, *fit)
        for date, fit in fits_by_date.items()
        if fit
    ]
    models_df = create_local_df(
        spark,
        model_rows,
        "target_date string, n_fitted bigint, intercept double, slopes array<double>",
    )

    fitted_log_pbr = sum(
        (col("slopes")[i] * col(name) for i, name in enumerate(VALUE_FACTORS)),
        col("intercept"),
    )
    fair_values_df = eligible_df.join(broadcast(models_df), "target_date").withColumn(
        "fair_pbr", exp(fitted_log_pbr)
    )
    relative_price = try_divide("pbr", "fair_pbr").alias("relative_price")
    return fair_values_df.select(
        "target_date", "code", "pbr", "fair_pbr", relative_price, "n_fitted"
    )
