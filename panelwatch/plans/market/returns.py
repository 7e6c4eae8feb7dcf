"""Cross-sectional return analytics: sector indices, betas, a backtest and an event study.

Market-wide aggregates have one row per snapshot, so they are broadcast when joined back to the stocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    product,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    try_element_at,
    when,
)

from panelwatch.functions.highlights import change_direction
from panelwatch.operators.ranks import running_totals
from panelwatch.operators.series import (
    PLAUSIBLE_RETURNS,
    lag_snapshot,
    cumulative_window,
    with_forward_returns,
    with_returns,
)
from panelwatch.runtime import materialize
from panelwatch.sources.history import History

INDEX_BASE = 100.0
N_PORTFOLIOS = 5


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted, chain-linked price index for every sector and snapshot."""
    history = History(spark, data_dir)
    price_return = col("price_return")
    plausible_return = when(price_return.between(*PLAUSIBLE_RETURNS), price_return)
    weekly_stats = (
        with_returns(history.values("sector", "price"))
        .filter(col("sector").isNotNull())
        .groupBy("sector", "ordinal")
        .agg(
            struct(
                count(plausible_return).alias("n_stocks"),
                avg(plausible_return).alias("mean_return"),
            ).alias("week")
        )
    )
    stats_by_ordinal = map_from_entries(collect_list(struct("ordinal", "week")))
    sectors = weekly_stats.groupBy("sector").agg(stats_by_ordinal.alias("weeks"))
    date_spine = sectors.select(
        "*", explode(sequence(lit(1), lit(len(history.calendar)))).alias("ordinal")
    )
    filled = date_spine.select(
        "sector", "ordinal", try_element_at("weeks", col("ordinal")).alias("week")
    )
    growth_factor = 1 + coalesce("week.mean_return", lit(0.0))
    sector_window = cumulative_window(Window.partitionBy("sector").orderBy("ordinal"))
    return filled.select(
        "sector",
        history.calendar.date_at(col("ordinal")).alias("target_date"),
        coalesce("week.n_stocks", lit(0)).alias("n_stocks"),
        "week.mean_return",
        (INDEX_BASE * product(growth_factor).over(sector_window)).alias("index_level"),
    )


def stock_beta(spark: SparkSession, data_dir: str, min_returns: int = 12) -> DataFrame:
    """Fit a least-squares regression of each stock's weekly returns on the mean market return."""
    stock_return = col("price_return")
    market_return = col("market_return")
    returns = with_returns(History(spark, data_dir).values("price")).filter(
        stock_return.between(*PLAUSIBLE_RETURNS)
    )
    returns = materialize(returns.select("code", "target_date", stock_return))

    def has_variance(series: Column) -> Column:
        return F.min(series) < F.max(series)

    regressions = (
        _with_market_return(returns, returns, stock_return)
        .groupBy("code")
        .agg(
            count("*").alias("n_returns"),
            when(
                has_variance(market_return), regr_slope(stock_return, market_return)
            ).alias("beta"),
            when(
                has_variance(market_return), regr_intercept(stock_return, market_return)
            ).alias("alpha"),
            when(
                has_variance(market_return) & has_variance(stock_return),
                regr_r2(stock_return, market_return),
            ).alias("r_squared"),
        )
    )
    return regressions.filter(col("n_returns") >= min_returns)


def yield_quintile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly returns and cumulative wealth for earnings-yield quintile portfolios, rebalanced weekly."""
    forward_return = col("forward_return")
    panel = with_forward_returns(
        History(spark, data_dir).values("price", "earning_yield")
    )
    holdings = panel.filter(
        col("earning_yield").isNotNull() & forward_return.between(*PLAUSIBLE_RETURNS)
    )
    stocks = holdings.select(
        "target_date", "earning_yield", "code", forward_return, lit(1).alias("n")
    )
    ranked = running_totals(stocks, ["target_date"], ["earning_yield", "code"])
    quintile = expr(f"CAST({N_PORTFOLIOS} * n_before DIV n_total + 1 AS int)")
    portfolios = (
        ranked.filter(col("n_total") >= N_PORTFOLIOS)
        .groupBy("target_date", quintile.alias("quintile"))
        .agg(count("*").alias("n_stocks"), avg(forward_return).alias("mean_return"))
    )
    quintile_window = cumulative_window(
        Window.partitionBy("quintile").orderBy("target_date")
    )
    return portfolios.withColumn(
        "wealth", product(1 + col("mean_return")).over(quintile_window)
    )


def forecast_revision_returns(
    spark: SparkSession, data_dir: str, horizon: int = 4
) -> DataFrame:
    """Return each profit forecast revision with the stock and market returns over the next ``horizon`` snapshots."""
    old_profit = col("old_profit")
    new_profit = col("new_profit")
    panel = with_forward_returns(
        History(spark, data_dir).values("price", "profit"), horizon
    )
    profit_columns = (
        lag_snapshot("profit").alias("old_profit"),
        col("profit").alias("new_profit"),
    )
    forecasts = materialize(
        panel.select("code", "target_date", *profit_columns, "forward_return")
    )
    direction = change_direction(new_profit, old_profit).alias("direction")
    revisions = _with_market_return(
        forecasts.filter(new_profit != old_profit), forecasts, col("forward_return")
    )
    return revisions.select(
        "code",
        "target_date",
        old_profit,
        new_profit,
        direction,
        "forward_return",
        "market_return",
    )


def _with_market_return(
    df: DataFrame, market_df: DataFrame, return_column: Column
) -> DataFrame:
    market_returns = market_df.groupBy("target_date").agg(
        avg(return_column).alias("market_return")
    )
    return df.join(broadcast(market_returns), "target_date")
