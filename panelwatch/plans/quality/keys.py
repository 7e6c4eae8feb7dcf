"""Uniqueness and coverage checks on each table's (date, code) keys."""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    getbit,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelwatch.catalog import KEY_COLUMNS, TABLES, Table
from panelwatch.operators.rows import has_key, has_valid_key, union_all
from panelwatch.sources.tables import read_table

# Names of the audit's row count columns, in the same order as TABLES.
_COUNTS = ("n_spine", "n_nikkei", "n_sbi", "n_moneyworld")


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (date, code) keys with per-table row counts, a conflict flag and the resulting join fan-out.

    Rows are compared by a 64-bit hash of their content, so only keys and counts are shuffled.
    """
    hashed_rows = union_all(
        read_table(spark, data_dir, table).select(
            *KEY_COLUMNS, lit(index).alias("side"), _content_hash(table)
        )
        for index, table in enumerate(TABLES)
    )
    hash_cols = [
        when(col("side") == index, col("content")) for index in range(len(TABLES))
    ]
    key_stats = (
        hashed_rows.filter(has_key())
        .groupBy("target_date", "code")
        .agg(
            *(
                count(hash_col).alias(name)
                for hash_col, name in zip(hash_cols, _COUNTS, strict=True)
            ),
            greatest(
                *(F.min(hash_col) != F.max(hash_col) for hash_col in hash_cols)
            ).alias("conflicting"),
        )
    )
    listing_count_col, *provider_count_cols = _COUNTS
    merged_row_count = col(listing_count_col) * prod(
        greatest(name, lit(1)) for name in provider_count_cols
    )
    return key_stats.filter(greatest(*_COUNTS) > 1).withColumn(
        "merged_rows", merged_row_count
    )


def provider_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock list coverage per provider and date, with counts of matched, missing and unlisted stocks."""
    keys = union_all(
        read_table(spark, data_dir, table)
        .filter(has_valid_key())
        .select(*KEY_COLUMNS, lit(1 << index).alias("sides"))
        for index, table in enumerate(TABLES)
    )
    presence_masks = keys.groupBy(*KEY_COLUMNS).agg(bit_or("sides").alias("sides"))
    is_listed, *provider_flags = (
        getbit("sides", lit(index)) == 1 for index in range(len(TABLES))
    )
    provider_counts = (
        struct(
            lit(table.name).alias("provider"),
            "target_date",
            count_if(is_listed).alias("n_listed"),
            count_if(is_listed & has_row).alias("n_matched"),
            count_if(is_listed & ~has_row).alias("n_missing"),
            count_if(~is_listed & has_row).alias("n_unlisted"),
        )
        for table, has_row in zip(TABLES[1:], provider_flags, strict=True)
    )
    by_date = presence_masks.groupBy("target_date").agg(
        array(*provider_counts).alias("providers")
    )
    return by_date.select(inline("providers")).withColumn(
        "coverage", try_divide("n_matched", "n_listed")
    )


def _content_hash(table: Table) -> Column:
    # xxhash64 skips nulls, so each value is preceded by a null indicator.
    return xxhash64(
        *(part for name in table.fields for part in (isnull(name), col(name)))
    ).alias("content")
