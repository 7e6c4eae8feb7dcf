"""Plausibility checks on metric values: stale prices, inconsistent ratios and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, when

from panelwatch.operators.ranks import exact_quantiles
from panelwatch.operators.series import find_consecutive_runs, with_returns
from panelwatch.runtime import materialize
from panelwatch.sources.history import History


def stale_price_runs(
    spark: SparkSession, data_dir: str, min_snapshots: int = 4
) -> DataFrame:
    """Find runs of consecutive snapshots with an unchanged stock price, indicating a trading halt or a stale feed."""
    history = History(spark, data_dir)
    calendar = history.calendar
    # Repartition by code so that finding run boundaries and computing run lengths share one shuffle.
    price_runs = find_consecutive_runs(
        history.values("price").dropna(subset="price").repartition("code"), "price"
    )
    return price_runs.filter(col("n_snapshots") >= min_snapshots).select(
        "code",
        calendar.date_at(col("first_ordinal")).alias("first_date"),
        calendar.date_at(col("last_ordinal")).alias("last_date"),
        "n_snapshots",
        # Adding zero normalizes -0.0 to 0.0.
        (col("price") + 0.0).alias("price"),
        (col("last_ordinal") == len(calendar)).alias("ongoing"),
    )


def ratio_consistency(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Find reported ratios that differ by more than ``tolerance`` from the value implied by the row's other ratios."""

    def build_check(name: str, stated_col: str, expected: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            col(stated_col).alias("stated"),
            expected.alias("expected"),
        )

    positive_per = when(col("per") > 0, col("per"))
    checks = array(
        build_check("earning_yield_vs_per", "earning_yield", 1 / positive_per),
        build_check("roe_vs_pbr_per", "roe_n", col("pbr") / positive_per),
        build_check("roe_between_providers", "roe_n", col("roe_s")),
    )
    panel = History(spark, data_dir).values(
        "per", "pbr", "roe_n", "earning_yield", "roe_s"
    )
    comparisons = panel.select("target_date", "code", inline(checks))
    return comparisons.withColumn("gap", F.abs(col("stated") - col("expected"))).filter(
        col("gap") > tolerance
    )


def price_jump_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 10.0
) -> DataFrame:
    """Find price returns more than ``deviations`` median absolute deviations (MAD) from the exact weekly median."""
    returns = materialize(
        with_returns(History(spark, data_dir).values("price"))
        .filter(col("price_return").isNotNull())
        .select("target_date", "code", "price", "prev_price", "price_return")
    )
    excess_return = col("price_return") - col("median_return")
    with_median = _with_weekly_median(
        returns, "price_return", "median_return"
    ).withColumn("distance", F.abs(excess_return))
    with_mad = _with_weekly_median(with_median, "distance", "mad")
    outliers = with_mad.filter(
        (col("mad") > 0) & (col("distance") > deviations * col("mad"))
    )
    return outliers.withColumn("score", excess_return / col("mad")).drop("distance")


def _with_weekly_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    medians = exact_quantiles(df, ["target_date"], value_col, {output_col: 0.5}).select(
        "target_date", output_col
    )
    # Safe to broadcast: there is one row per snapshot.
    return df.join(broadcast(materialize(medians)), "target_date")
