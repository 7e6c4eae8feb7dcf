"""Join operators for skewed keys.

Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly
from a shuffle and the next step does not rely on the partitioning. It also misses keys with small
inputs but a large join fan-out. These operators handle both cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from panelwatch.operators.panel import merge_sources
from panelwatch.operators.rows import union_all
from panelwatch.runtime import materialize

ROWS_PER_SHARD = 200_000
MAX_SHARDS = 4_096
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame within the row limit, otherwise a sort-merge join."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` with one row per key, so that AQE can always split skewed partitions.

    A summary just aggregated by key would reuse its partitioning, leaving all rows of a hot key in
    one task. Adding the key's hash to the join keys forces a shuffle on each side and speeds up sorting.
    """
    left, right = (
        side.withColumn("key_hash", xxhash64(*keys)) for side in (df, summary)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def salt_skewed_keys(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    row_id: str,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> list[DataFrame]:
    """Add a ``shard`` salt column to each DataFrame, for use as a join key alongside ``keys``.

    A key is skewed if its join produces more than ``rows_per_shard`` rows. The side with the most rows
    for that key is salted by ``row_id``, and the other sides are replicated to every shard, so each
    combination of rows is joined exactly once. ``dealer`` is the index of the salted side, or null
    for non-skewed keys. The salt is hash-based, so it is deterministic across task retries.
    """
    skewed_keys = materialize(_find_skewed_keys(dfs, keys, rows_per_shard))
    n_skewed = skewed_keys.count()
    if not n_skewed:
        return [
            df.withColumns({"dealer": lit(None).cast("int"), "shard": lit(0)})
            for df in dfs
        ]
    skewed_keys = broadcast_if_small(skewed_keys, n_skewed)
    return [
        df.join(skewed_keys, list(keys), "left")
        .withColumn("shard", explode(_shard_ids(i, row_id)))
        .drop("n_shards")
        for i, df in enumerate(dfs)
    ]


def merge_skewed_sources(
    spine: DataFrame,
    providers: Sequence[DataFrame],
    keys: Sequence[str],
    row_id: str = "row_id",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Run :func:`merge_sources` with salting, for raw tables whose keys may be skewed."""
    spine, *providers = salt_skewed_keys(
        [spine, *providers], keys, row_id, rows_per_shard
    )
    id_cols = [f"{row_id}_{side}" for side in range(1, len(providers) + 1)]
    providers = [
        df.drop("dealer").withColumnRenamed(row_id, name)
        for df, name in zip(providers, id_cols)
    ]
    # Drop spurious unmatched rows from shards with no rows of the salted provider; the matches are in other shards.
    is_valid = (
        col("dealer").isNull() | get(array(row_id, *id_cols), "dealer").isNotNull()
    )
    return (
        merge_sources(spine, providers, [*keys, "shard"])
        .filter(is_valid)
        .drop("shard", "dealer", row_id, *id_cols)
    )


def _find_skewed_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], rows_per_shard: int
) -> DataFrame:
    all_keys = union_all(
        df.select(*keys, lit(side).alias("side")) for side, df in enumerate(dfs)
    )
    count_cols = [f"n_{side}" for side in range(len(dfs))]
    key_counts = (
        all_keys.dropna()
        .groupBy(*keys)
        .agg(
            *(
                count_if(col("side") == side).alias(name)
                for side, name in enumerate(count_cols)
            )
        )
    )
    n_output_rows = prod(greatest(name, lit(1.0)) for name in count_cols)
    max_count = greatest(*count_cols)
    return key_counts.filter(n_output_rows > rows_per_shard).select(
        *keys,
        (array_position(array(*count_cols), max_count) - 1).cast("int").alias("dealer"),
        ceil(least(n_output_rows / rows_per_shard, max_count, lit(MAX_SHARDS)))
        .cast("int")
        .alias("n_shards"),
    )


def _shard_ids(side: int, row_id: str) -> Column:
    return (
        when(col("dealer").isNull(), array(lit(0)))
        .when(col("dealer") == side, array(pmod(F.hash(row_id), "n_shards")))
        .otherwise(sequence(lit(0), col("n_shards") - 1))
    )
