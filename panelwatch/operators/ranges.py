"""A range join whose cost scales with its output size, regardless of key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from panelwatch.operators.ranks import running_totals
from panelwatch.operators.rows import union_all

_BLOCK_BITS = 6
# At equal positions, a range's start sorts before the rows and its end after them, so both bounds are inclusive.
_OPENS, _ROW, _CLOSES = range(3)


def range_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    left_position: Column,
    right_position: Column,
    tolerance: int,
) -> DataFrame:
    """Left-join on ``join_keys`` where positions differ by at most ``tolerance``. Keys and positions must be non-null.

    For each key, the right rows are sorted together with both bounds of every left row's range and indexed.
    This gives each left row the index range of its matches, so it only joins the small blocks that contain
    them. The left rows must be distinct.
    """
    left_struct, right_struct = (
        struct(*df.drop(*join_keys).columns) for df in (left_df, right_df)
    )
    bounds_df = left_df.select(
        *join_keys,
        left_struct.alias("left"),
        left_position.alias("at"),
        lit(0).alias("n"),
    )
    bounds_df = bounds_df.withColumn("kind", explode(lit([_OPENS, _CLOSES])))
    bounds_df = bounds_df.withColumn(
        "at", col("at") + when(col("kind") == _OPENS, -tolerance).otherwise(tolerance)
    )
    points_df = right_df.select(
        *join_keys,
        right_struct.alias("right"),
        right_position.alias("at"),
        lit(1).alias("n"),
    )
    points_df = points_df.withColumn("kind", lit(_ROW))
    indexed_df = running_totals(
        union_all([bounds_df, points_df]), join_keys, ["at", "kind", "right"]
    )

    index = col("n_before")
    start = col("first")
    end = col("end")
    right_blocks_df = indexed_df.filter(col("kind") == _ROW).select(
        *join_keys, "right", index, _block_id(index).alias("block")
    )
    grouped_bounds = indexed_df.filter(col("kind") != _ROW).groupBy(*join_keys, "left")
    block_ids = when(start < end, sequence(_block_id(start), _block_id(end - 1)))
    # Salt unmatched left rows with a negative, hashed block ID so that they match nothing and do not cause skew.
    unmatched_block = array(xxhash64("left").bitwiseOR(-(1 << 63)))
    left_blocks_df = grouped_bounds.agg(
        F.min(index).alias("first"), F.max(index).alias("end")
    )
    left_blocks_df = left_blocks_df.withColumn(
        "block", explode(coalesce(block_ids, unmatched_block))
    )
    joined_df = left_blocks_df.join(
        right_blocks_df.hint("merge"), [*join_keys, "block"], "left"
    )
    return joined_df.filter(index.isNull() | (start <= index) & (index < end)).select(
        *join_keys, "left.*", "right.*"
    )


def _block_id(index: Column) -> Column:
    return shiftright(index, _BLOCK_BITS)
