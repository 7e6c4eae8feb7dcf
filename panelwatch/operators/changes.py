"""Change detection between consecutive snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct, when

from panelwatch.functions.highlights import change_color, change_direction
from panelwatch.functions.numbers import display_number
from panelwatch.functions.text import null_if_empty
from panelwatch.operators.panel import melt
from panelwatch.operators.series import lag_snapshot


def with_previous_values(
    panel_df: DataFrame,
    metrics: Sequence[str],
    same: Sequence[str] = (),
    by_date: bool = False,
) -> DataFrame:
    """Unpivot metrics, keeping rows where both ``value`` and the previous snapshot's ``prev_value`` are non-null.

    Values are never compared across a missing snapshot, and both rows must match on the ``same``
    columns (null-safe). The lag runs before the unpivot, so only wide panel rows are shuffled and
    sorted. With ``by_date``, they are also rebalanced by date for writing.
    """
    id_cols = [name for name in panel_df.columns if name not in metrics]
    prev_values = lag_snapshot("now")
    if same:
        prev_values = when(lag_snapshot(struct(*same)) == struct(*same), prev_values)
    lagged_df = panel_df.select(*id_cols, array(*metrics).alias("now")).withColumn(
        "before", prev_values
    )
    if by_date:
        lagged_df = lagged_df.hint("rebalance", "target_date").sortWithinPartitions(
            "target_date"
        )
    cells_df = melt(
        lagged_df, id_cols, metrics, prev_value=col("before"), value=col("now")
    )
    return cells_df.filter(col("value").isNotNull() & col("prev_value").isNotNull())


def flag_changes(
    df: DataFrame, value_col: str = "value", prev_value_col: str = "prev_value"
) -> DataFrame:
    """Add ``direction`` and ``color``. Both are null unless the two values are non-null and differ."""
    flagged_df = df.withColumn(
        "direction", change_direction(col(value_col), col(prev_value_col))
    )
    return flagged_df.withColumn("color", change_color(col("direction")))


def panel_changes(
    panel_df: DataFrame, metrics: Sequence[str], by_date: bool = False
) -> DataFrame:
    """Return the changed cells a report would highlight. Only rows with the same name and sector are compared."""
    changed_df = with_previous_values(
        panel_df, metrics, ("name", "sector"), by_date
    ).filter(col("value") != col("prev_value"))
    return flag_changes(
        changed_df.select(
            "code",
            "name",
            "sector",
            "metric",
            "target_date",
            "prev_date",
            "value",
            "prev_value",
        )
    )


def highlight_cells(cells_df: DataFrame) -> DataFrame:
    """Add ``direction``, ``color`` and ``display``, derived from ``raw``, ``value`` and ``prev_value``."""
    flagged_df = flag_changes(cells_df.withColumn("raw", null_if_empty(col("raw"))))
    return flagged_df.withColumn(
        "display", coalesce(display_number(col("value")), "raw")
    )
