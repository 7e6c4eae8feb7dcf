"""Exact ranks and quantiles within groups of any size.

Each date holds a fixed fraction of the full history, so neither a window partitioned by date nor Spark's
exact ``percentile`` fits in one task. Instead, rows are split into ordered *slices* of bounded size,
regardless of the value distribution. Each slice is ranked independently, then offset by the total size
of the preceding slices. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    shiftright,
    size,
    try_divide,
    when,
)

from panelwatch.operators.series import preceding_window, unbounded_window
from panelwatch.runtime import materialize

SLICE_BITS = 15
MAX_SPLIT_POINTS = 1_024


def count_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences (``n``) of each non-null value per group. Ties are combined before the shuffle."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("n"))
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    count_cols: Sequence[str] = ("n",),
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Add each count column's exclusive prefix sum (``<count>_before``) and total (``<count>_total``) per group.

    A slice holds up to ``2 ** slice_bits`` consecutive rows of a distributed sort. The sort's partition
    boundaries are non-deterministic, so the sliced rows are materialized before they are used for both
    counting and ranking.
    """
    sliced_df, offsets_df = _assign_slices(
        df, group_cols, order_cols, count_cols, slice_bits
    )
    return _with_prefix_sums(
        sliced_df.join(offsets_df.hint("merge"), ["slice", *group_cols]),
        group_cols,
        order_cols,
        count_cols,
    ).select(
        *df.columns,
        *(f"{name}_{suffix}" for suffix in ("before", "total") for name in count_cols),
    )


def _assign_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    count_cols: Sequence[str],
    slice_bits: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``slice`` ID, and each count's ``_size``, ``_offset`` and ``_total`` per slice and group."""
    slice_id = shiftright(monotonically_increasing_id(), slice_bits)
    sliced_df = materialize(
        df.orderBy(*group_cols, *order_cols).withColumn("slice", slice_id)
    )
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    sizes_df = sliced_df.groupBy("slice", *group_cols).agg(
        *(F.sum(name).alias(f"{name}_size") for name in count_cols)
    )
    windows = {
        "offset": preceding_window(group_window),
        "total": unbounded_window(group_window),
    }
    sums = {
        f"{name}_{suffix}": F.sum(f"{name}_size").over(windows[suffix])
        for suffix in windows
        for name in count_cols
    }
    return sliced_df, sizes_df.withColumns(sums).fillna(
        0, [f"{name}_offset" for name in count_cols]
    )


def _with_prefix_sums(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    slice_window = preceding_window(
        Window.partitionBy("slice", *group_cols).orderBy(*order_cols)
    )
    return sliced_df.withColumns(
        {
            f"{name}_before": col(f"{name}_offset")
            + coalesce(F.sum(name).over(slice_window), lit(0))
            for name in count_cols
        }
    )


def with_bands(
    panel_df: DataFrame, value_col: str, slice_bits: int = SLICE_BITS
) -> DataFrame:
    """Bucket each snapshot's non-null ``value_col`` into an ordered ``band`` and a ``shard``, without shuffling rows.

    Bands are split at quantiles about ``2 ** slice_bits`` rows apart. The split points only balance the load, so
    they can be approximate, but are materialized to stay consistent across evaluations. A value equal to a split
    point gets its own band, salted across more shards the more split points it matches. All other bands have one
    shard. At most ``MAX_SPLIT_POINTS`` values per snapshot are broadcast. ``panel_df`` is scanned several times,
    so materialize it first.
    """
    (max_snapshot_rows,) = (
        panel_df.groupBy("ordinal").count().agg(F.max("count")).first()
    )
    n_splits = min(((max_snapshot_rows or 0) >> slice_bits) + 1, MAX_SPLIT_POINTS)
    quantiles = percentile_approx(
        value_col, [i / n_splits for i in range(n_splits)], 10 * n_splits
    )
    splits_df = materialize(panel_df.groupBy("ordinal").agg(quantiles.alias("cuts")))

    n_below = size(F.filter("cuts", lambda split_point: split_point < col(value_col)))
    n_equal = size(F.filter("cuts", lambda split_point: split_point == col(value_col)))
    joined_df = panel_df.join(broadcast(splits_df), "ordinal").withColumn(
        "n_equal", n_equal
    )
    band = 2 * n_below + col("n_equal")
    shard = pmod(F.hash("code"), col("n_equal") + 1)
    return joined_df.select(*panel_df.columns, band.alias("band"), shard.alias("shard"))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Compute ``n_values``, ``mean_value`` and a linearly interpolated quantile for each named probability, per group.

    Only the slices that contain a requested quantile position are ranked.
    """
    n_values = col("n_total")
    offset = col("n_offset")

    def value_at(position: Column) -> Column:
        contains_position = (col("n_before") <= position) & (
            position < col("n_before") + col("n")
        )
        return F.max(when(contains_position, col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        position = (n_values - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        weight = F.max(position) % 1
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    counts_df = count_values(df, group_cols, value_col).withColumn(
        "sum", col(value_col) * col("n")
    )
    sliced_df, offsets_df = _assign_slices(
        counts_df, group_cols, [value_col], ("n", "sum"), slice_bits
    )
    relative_positions = array(
        *(
            (n_values - 1) * probability - offset
            for probability in probabilities.values()
        )
    )
    contains_quantile = exists(
        relative_positions, lambda position: position.between(-1, col("n_size"))
    )
    quantile_slices_df = sliced_df.join(
        offsets_df.filter(contains_quantile), ["slice", *group_cols]
    )
    return (
        _with_prefix_sums(quantile_slices_df, group_cols, [value_col], ["n"])
        .groupBy(*group_cols)
        .agg(
            F.max(n_values).alias("n_values"),
            F.max(col("sum_total") / n_values).alias("mean_value"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )


def percent_rank_from_counts() -> Column:
    """Compute the percent rank from running totals of value counts. Returns 0 for a single-row group."""
    return coalesce(try_divide("n_before", col("n_total") - 1), lit(0.0))


def centred_rank(count: str = "n") -> Column:
    """Compute a value's average rank minus its group's mean rank, from running totals of value counts."""
    return expr(f"{count}_before + ({count} - {count}_total) / 2")
