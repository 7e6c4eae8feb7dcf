"""Per-stock price series: forward fill, resampling, rolling statistics, drawdown and smoothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from panelwatch.catalog import KEY_COLUMNS, QUOTES
from panelwatch.functions.dates import month_key
from panelwatch.operators.panel import parse_metric_columns
from panelwatch.operators.rows import current_rows, has_valid_key
from panelwatch.operators.series import stock_window, cumulative_window, with_returns
from panelwatch.sources.history import History
from panelwatch.sources.tables import read_table


def carry_forward_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill price, return on equity and rating, with as-of dates, from each stock's first to last snapshot."""
    history = History(spark, data_dir)
    metrics = ("price", "roe_s", "rating")
    fill_window = cumulative_window(stock_window())
    filled_columns = {}
    for name in metrics:
        filled_columns[name] = last(name, ignorenulls=True).over(fill_window)
        filled_columns[f"{name}_date"] = F.max(
            when(isnotnull(name), col("target_date"))
        ).over(fill_window)
    # Each row also covers any missing snapshots before the stock's next row.
    valid_until = coalesce(lead("ordinal").over(stock_window()) - 1, "ordinal")
    filled = history.values(*metrics).withColumns(
        filled_columns | {"valid_until": valid_until}
    )
    return filled.withColumn(
        "shown", explode(sequence("ordinal", "valid_until"))
    ).select(
        "code",
        history.calendar.date_at(col("shown")).alias("target_date"),
        (col("shown") == col("ordinal")).alias("listed"),
        *filled_columns,
    )


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample weekly prices to monthly OHLC bars with month-over-month returns."""
    quotes = (
        read_table(spark, data_dir, QUOTES)
        .filter(has_valid_key())
        .select("row_id", *KEY_COLUMNS, "price")
    )
    prices = current_rows(parse_metric_columns(quotes, QUOTES.metrics)).filter(
        col("price") > 0
    )
    date_key = col("target_date").cast("int")
    # Repartition by code so the aggregation and the lag window share one shuffle.
    bars = (
        prices.repartition("code")
        .groupBy("code", month_key(col("target_date")).alias("year_month"))
        .agg(
            min_by("price", date_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", date_key).alias("close_price"),
            avg("price").alias("mean_price"),
            count("*").alias("n_prices"),
        )
    )
    year_month = col("year_month")
    month_number = year_month.substr(1, 4).cast("int") * 12 + year_month.substr(
        5, 2
    ).cast("int")
    month_window = Window.partitionBy("code").orderBy(year_month)
    is_consecutive = lag(month_number).over(month_window) == month_number - 1
    month_return = col("close_price") / lag("close_price").over(month_window) - 1
    return bars.withColumn("month_return", when(is_consecutive, month_return))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages over 4 and 13 snapshots, and the price range and volatility over 13.

    Missing snapshots count towards the window length.
    """
    month_window, quarter_window = (
        stock_window().rangeBetween(1 - length, 0) for length in (4, 13)
    )
    return with_returns(_read_positive_prices(spark, data_dir)).select(
        "code",
        "target_date",
        "price",
        avg("price").over(month_window).alias("mean_4"),
        avg("price").over(quarter_window).alias("mean_13"),
        F.max("price").over(quarter_window).alias("high_13"),
        F.min("price").over(quarter_window).alias("low_13"),
        count("price").over(quarter_window).alias("n_prices_13"),
        stddev_samp("price_return").over(quarter_window).alias("volatility_13"),
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown, with its peak, trough and recovery dates."""
    date, price = col("target_date"), col("price")
    with_peak = _read_positive_prices(spark, data_dir).withColumn(
        "peak", F.max(struct(price, date)).over(cumulative_window(stock_window()))
    )
    drawdown = struct(
        (price / col("peak.price") - 1).alias("change"),
        date.alias("trough_date"),
        col("peak.target_date").alias("peak_date"),
        col("peak.price").alias("peak_price"),
    )
    with_max_drawdown = with_peak.select(
        "code",
        date,
        price,
        F.min(drawdown).over(Window.partitionBy("code")).alias("worst"),
    )
    has_recovered = (date > col("trough_date")) & (price >= col("peak_price"))
    stock_drawdowns = (
        with_max_drawdown.select("code", date, price, "worst.*")
        .groupBy("code", "change", "peak_date", "trough_date")
        .agg(F.min(when(has_recovered, date)).alias("recovery_date"))
    )
    has_drawdown = col("change") < 0
    date_columns = (
        when(has_drawdown, col(name)).alias(name)
        for name in ("peak_date", "trough_date", "recovery_date")
    )
    return stock_drawdowns.select(
        "code", F.abs("change").alias("drawdown"), *date_columns
    )


def smoothed_price_trend(
    spark: SparkSession,
    data_dir: str,
    level_weight: float = 0.4,
    slope_weight: float = 0.1,
) -> DataFrame:
    """Apply Holt's linear smoothing to each stock's price, returning a level and one-step forecast per snapshot.

    Each step depends on the previous one, so a stock's prices (at most one per snapshot) are folded as an array.
    """

    def build_state(quote: Column, level: Column, slope: Column) -> Column:
        return array(
            struct(quote.alias("quote"), level.alias("level"), slope.alias("slope"))
        )

    def append_next_state(states: Column, quote: Column) -> Column:
        previous = element_at(states, -1)
        level = level_weight * quote.price + (1 - level_weight) * (
            previous.level + previous.slope
        )
        slope = (
            slope_weight * (level - previous.level)
            + (1 - slope_weight) * previous.slope
        )
        return concat(states, build_state(quote, level, slope))

    quotes = col("quotes")
    series = (
        _read_positive_prices(spark, data_dir)
        .repartition("code")
        .groupBy("code")
        .agg(sort_array(collect_list(struct("target_date", "price"))).alias("quotes"))
    )
    states = aggregate(
        F.slice(quotes, 2, size(quotes)),
        build_state(quotes[0], quotes[0].price, lit(0.0)),
        append_next_state,
    )
    return series.select("code", inline(states)).select(
        "code", "quote.*", "level", (col("level") + col("slope")).alias("forecast")
    )


def _read_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return History(spark, data_dir).values("price").filter(col("price") > 0)
