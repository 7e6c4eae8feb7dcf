"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import contextmanager
from typing import Iterator, Tuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    left,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelwatch.llm.arrays import chunk_slices
from panelwatch.runtime import ScratchSpace

WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_digest() -> Column:
    """Return a 128-bit digest of ``text``. Collisions are negligible even across trillions of texts."""
    return unhex(left(sha2(text_or_empty(), 256), lit(32)))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    """Convert a DDL type to Arrow. Requires a SparkSession, so call it on the driver and pass the result to tasks."""
    return to_arrow_type(DataType.fromDDL(ddl))


def map_chunks(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF, in chunks bounded by the byte size of the first column."""

    # Spark infers the UDF type from these type hints and only recognises the ``typing`` aliases.
    @arrow_udf(result_type)
    def apply_in_chunks(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for rows in chunk_slices(arrays[0]):
                yield func(*(array[rows] for array in arrays))

    return apply_in_chunks(*columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    name = unique_column_name(df, "_record")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def join_lookup(
    df: DataFrame, join_key: Column, lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a materialized key-value table with unique keys. Return the result and its value column name.

    Both sides are shuffled only for this join, so adaptive query execution can split skewed partitions.
    """
    key_name = unique_column_name(df, "_key")
    value_name = unique_column_name(df, "_found")
    joined = df.withColumn(key_name, join_key).join(
        lookup.toDF(key_name, value_name).hint("merge"), key_name, "left"
    )
    return joined.drop(key_name), value_name


def compute_num_groups(spark: SparkSession, n_items: int, items_per_group: int) -> int:
    """Return the number of groups needed for ``items_per_group``, with a minimum of one per shuffle partition."""
    return max(
        -(-n_items // items_per_group),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch space for a multi-step operator, deleting each step's shuffle files once it is materialized.

    Shuffle disk usage is then bounded by the largest step, and losing an executor recomputes at most one step.

    Within the block, automatic broadcast joins rely only on runtime statistics. Spark's static estimates
    use file sizes, and gigabytes of duplicate text can compress to a few kilobytes of Parquet.
    """
    threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_CONF, None) or spark.conf.get(
        _BROADCAST_THRESHOLD_CONF
    )
    settings = {
        _SHUFFLE_CLEANUP_CONF: "true",
        _BROADCAST_THRESHOLD_CONF: "-1",
        _AQE_BROADCAST_THRESHOLD_CONF: threshold,
    }
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    _apply_spark_conf(spark, settings)
    try:
        with ScratchSpace() as scratch:
            yield scratch
    finally:
        _apply_spark_conf(spark, original_settings)


def _apply_spark_conf(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
