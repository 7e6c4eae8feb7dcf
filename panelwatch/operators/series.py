"""Per-stock time series operations over the snapshot calendar.

These expressions expect one row per ``code`` and snapshot ``ordinal``. Each window partition then
has at most one row per snapshot, regardless of how many versions were stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, when

# A weekly return outside this range is more likely a stock split or a misparsed price than a real move.
PLAUSIBLE_RETURNS = (-0.4, 0.6)

# Sorting this many cells takes a few hundred megabytes per task.
CELLS_PER_TASK = 4_000_000


def repartition_by_stock(
    panel: DataFrame, n_cells: int, cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """Repartition by ``code``, with enough partitions for the ``n_cells`` that the rows will explode into.

    Adaptive query execution sizes tasks by their compressed input, not their exploded output.
    Subsequent per-stock windows and aggregations need no further shuffle.
    """
    n_partitions = max(
        -(-n_cells // cells_per_task),
        panel.sparkSession.sparkContext.defaultParallelism,
    )
    return panel.repartition(n_partitions, "code")


def stock_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by snapshot, oldest first."""
    return Window.partitionBy("code").orderBy("ordinal")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the whole partition. Spark evaluates frames that share an ordering together."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_snapshot(column: str | Column) -> Column:
    """Return ``column`` from the previous snapshot, or null if the stock has no row there."""
    is_consecutive = lag("ordinal").over(stock_window()) == col("ordinal") - 1
    return when(is_consecutive, lag(column).over(stock_window()))


def lead_snapshot(column: str | Column, offset: int) -> Column:
    """Return ``column`` from exactly ``offset`` snapshots later, or null if the stock has no row there."""
    return F.max(column).over(stock_window().rangeBetween(offset, offset))


def growth_rate(new: Column, old: Column) -> Column:
    """Return ``new / old - 1`` if both values are positive, otherwise null."""
    return when((new > 0) & (old > 0), new / old - 1)


def with_returns(panel: DataFrame) -> DataFrame:
    """Add ``prev_price`` and the ``price_return`` since the previous snapshot."""
    prices = panel.withColumn("prev_price", lag_snapshot("price"))
    return prices.withColumn(
        "price_return", growth_rate(col("price"), col("prev_price"))
    )


def with_forward_returns(panel: DataFrame, horizon: int = 1) -> DataFrame:
    """Add the ``forward_return`` over the next ``horizon`` snapshots."""
    prices = panel.withColumn("later_price", lead_snapshot("price", horizon))
    return prices.withColumn(
        "forward_return", growth_rate(col("later_price"), col("price"))
    ).drop("later_price")


def find_consecutive_runs(df: DataFrame, *group_cols: str) -> DataFrame:
    """Find each stock's maximal runs of consecutive snapshots with equal ``group_cols`` (gaps and islands).

    Returns one row per run: ``code``, ``group_cols``, ``first_ordinal``, ``last_ordinal`` and ``n_snapshots``.
    Runs are detected with window functions over the sorted rows. There may be nearly as many runs as
    rows, so grouping by run would hold all of a task's rows in memory again.
    """
    window = Window.partitionBy("code", *group_cols).orderBy("ordinal")
    ordinal = col("ordinal")
    is_run_start = ~lag(ordinal).over(window).eqNullSafe(ordinal - 1)
    is_run_end = ~lead(ordinal).over(window).eqNullSafe(ordinal + 1)
    return (
        df.select(
            "code",
            *group_cols,
            ordinal,
            is_run_start.alias("begins"),
            is_run_end.alias("ends"),
        )
        .withColumn(
            "first_ordinal",
            F.max(when(col("begins"), ordinal)).over(cumulative_window(window)),
        )
        .filter(col("ends"))
        .select(
            "code",
            *group_cols,
            "first_ordinal",
            ordinal.alias("last_ordinal"),
            (ordinal - col("first_ordinal") + 1).cast("bigint").alias("n_snapshots"),
        )
    )
