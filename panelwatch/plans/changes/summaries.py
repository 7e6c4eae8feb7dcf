"""Aggregate metric changes across the market, per stock and per rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    grouping,
    max_by,
    when,
)

from panelwatch.catalog import LISTINGS, METRIC_NAMES
from panelwatch.functions.highlights import change_direction
from panelwatch.operators.changes import with_previous_values
from panelwatch.operators.panel import melt
from panelwatch.operators.rows import top_per_group
from panelwatch.operators.series import (
    CELLS_PER_TASK,
    lag_snapshot,
    find_consecutive_runs,
    lead_snapshot,
    repartition_by_stock,
    with_returns,
)
from panelwatch.operators.skew import join_summary
from panelwatch.runtime import materialize, create_local_df
from panelwatch.sources.history import History


def change_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count increased, decreased and unchanged values by metric, week and sector, with weekly and overall totals."""
    panel = History(spark, data_dir).values("name", "sector", *METRIC_NAMES)
    value = col("value")
    prev_value = col("prev_value")
    conditions = {
        "n_up": value > prev_value,
        "n_down": value < prev_value,
        "n_flat": value == prev_value,
    }
    keys = ["metric", "target_date", "sector"]
    sector_counts = (
        with_previous_values(panel, METRIC_NAMES, same=("name", "sector"))
        .groupBy(*keys)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    # Roll up the totals from the sector counts so each cell is counted once rather than three times.
    level = (
        when(grouping("target_date") == 1, "all")
        .when(grouping("sector") == 1, "date")
        .otherwise("sector")
    )
    rollup = sector_counts.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in conditions)
    )
    n_up, n_down, n_flat = map(col, conditions)
    return rollup.select(
        "level",
        *keys,
        *conditions,
        ((n_up - n_down) / (n_up + n_down + n_flat)).alias("net_share"),
    )


def top_weekly_movers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` price gainers and losers."""
    change = col("price_return")
    returns = with_returns(
        History(spark, data_dir).values("name", "sector", "price")
    ).filter(change != 0)
    movers = returns.withColumn("side", when(change > 0, "gainer").otherwise("loser"))
    return top_per_group(
        movers, ["target_date", "side"], [F.abs(change).desc(), "code"], top_n
    ).select(
        "target_date",
        "side",
        "place",
        "code",
        "name",
        "sector",
        "price",
        "prev_price",
        "price_return",
    )


def change_streaks(
    spark: SparkSession, data_dir: str, cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """Return the longest streak (most recent on ties) and the current streak per stock, metric and direction."""
    history = History(spark, data_dir)
    calendar = history.calendar
    max_cells = history.table(LISTINGS).count() * len(METRIC_NAMES)
    panel = repartition_by_stock(
        history.values(*METRIC_NAMES), max_cells, cells_per_task
    )
    changes = with_previous_values(panel, METRIC_NAMES).select(
        "code",
        "metric",
        "ordinal",
        change_direction(col("value"), col("prev_value")).alias("direction"),
    )
    run_length = col("n_snapshots")
    run_end = col("last_ordinal")
    sort_key = run_length * (len(calendar) + 1) + run_end
    return (
        find_consecutive_runs(
            changes.filter(col("direction").isNotNull()), "metric", "direction"
        )
        .groupBy("code", "metric", "direction")
        .agg(
            F.max(run_length).alias("longest"),
            calendar.date_at(max_by("first_ordinal", sort_key)).alias("first_date"),
            calendar.date_at(max_by(run_end, sort_key)).alias("last_date"),
            F.max(when(run_end == len(calendar), run_length).otherwise(0)).alias(
                "running"
            ),
        )
    )


def rise_fall_scoreboard(
    spark: SparkSession, data_dir: str, weeks: int = 4
) -> DataFrame:
    """Rank stocks by their count of metric increases minus decreases over the latest ``weeks``. Ties share a rank."""
    history = History(spark, data_dir)
    panel = history.values(*METRIC_NAMES, dates=history.calendar.newest(weeks).dates)
    metric_values = array(*METRIC_NAMES)
    cells = melt(
        panel,
        ["code"],
        METRIC_NAMES,
        value=metric_values,
        prev_value=lag_snapshot(metric_values),
    )
    value = col("value")
    prev_value = col("prev_value")
    counts = cells.groupBy("code").agg(
        count(value == prev_value).alias("n_compared"),
        count_if(value > prev_value).alias("n_up"),
        count_if(value < prev_value).alias("n_down"),
    )
    scores = materialize(counts.withColumn("net", col("n_up") - col("n_down")))

    # The net count is bounded by +/-27 per week, so derive ranks from a small histogram to avoid a global sort.
    ranks, n_ranked = [], 0
    for net, n_stocks in sorted(scores.groupBy("net").count().collect(), reverse=True):
        ranks.append((net, n_ranked + 1))
        n_ranked += n_stocks
    ranked = scores.join(
        broadcast(create_local_df(spark, ranks, "net bigint, place bigint")), "net"
    )
    return ranked.select(*scores.columns, "place")


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating transition counts and shares between consecutive snapshots, including transitions to null."""
    history = History(spark, data_dir)
    ratings = history.values("rating").filter(col("rating").isNotNull())
    transitions = ratings.withColumns(
        {"from_rating": col("rating"), "to_rating": lead_snapshot("rating", 1)}
    )
    counts = materialize(
        transitions.filter(col("ordinal") < len(history.calendar))
        .groupBy("from_rating", "to_rating")
        .agg(count("*").alias("n_transitions"))
    )
    totals = counts.groupBy("from_rating").agg(F.sum("n_transitions").alias("n_from"))
    share = col("n_transitions") / col("n_from")
    return join_summary(counts, totals, ["from_rating"]).select(
        *counts.columns, share.alias("share")
    )
