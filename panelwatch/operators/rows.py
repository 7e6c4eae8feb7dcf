"""Row selection: key validation, deduplication and top-N per group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, shiftleft, when

from panelwatch.catalog import KEY_COLUMNS
from panelwatch.functions.dates import is_valid_date


def has_key() -> Column:
    """Return whether ``code`` and ``target_date`` are both non-null."""
    return col("code").isNotNull() & col("target_date").isNotNull()


def has_valid_key() -> Column:
    """Return whether a row has a non-null code and a valid date. The result is never null."""
    return col("code").isNotNull() & is_valid_date(col("target_date"))


def invalid_key_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that fail :func:`has_valid_key`, with a ``reason`` column."""
    reason = when(col("code").isNull(), "missing_code").otherwise("bad_date")
    return rows.filter(~has_valid_key()).withColumn("reason", reason)


def stored_id(source_id_col: str, collected: bool) -> Column:
    """Build a ``row_id`` that is unique across history rows and ``collected`` lines or pages in one table.

    The result is twice the source ID, plus one for a collected line or page.
    """
    return shiftleft(source_id_col, 1) + int(collected)


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows per group, with the 1-based row number in ``place``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so even a heavily
    skewed group shuffles only ``n`` rows per input task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row by ``order_cols``. Nulls are not filled from older rows."""
    return top_per_group(rows, key_cols, [desc(name) for name in order_cols], 1).drop(
        "place"
    )


def current_rows(rows: DataFrame) -> DataFrame:
    """Return the most recently stored row for each date and code."""
    return latest_per_key(rows.filter(has_key()), KEY_COLUMNS, ["row_id"])


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for expensive conditions or columns.

    A plain ``where`` is pushed towards the scan, where it runs before any ``distinct`` and inlines a
    column's full expression at every reference. A generator emitting zero or one row is not pushed down.
    """
    return rows.withColumn("kept", explode(when(condition, array(lit(True))))).drop(
        "kept"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
