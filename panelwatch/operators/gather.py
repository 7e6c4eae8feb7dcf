"""Deduplicate rows and partition them by date in a single shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from panelwatch.operators.skew import MAX_BROADCAST_ROWS, ROWS_PER_SHARD
from panelwatch.runtime import create_local_df

# There are few distinct dates, so a stock with more rows than this has mostly duplicates.
SKEW_THRESHOLD_ROWS = 10_000


def repartition_and_apply_by_date(
    df: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    counts_df: DataFrame,
    rows_per_task: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return ``deduplicate(df)``, partitioned so that it can be written by date without another shuffle.

    ``deduplicate`` may only combine rows with the same ``target_date`` and ``code``. Range partitioning
    on these keys satisfies its aggregations and windows as well as the writer, and splits large dates
    across tasks. ``df`` is scanned several times, so materialize it first.

    Range partitioning cannot split a single key, so skewed codes are deduplicated first, which combines
    their duplicates map-side, and rebalanced afterwards. They are identified from ``counts_df``, the row
    ``count`` per ``code``, which may exclude rows that have no duplicates. The skew threshold scales with
    the table size, so at most ``MAX_BROADCAST_ROWS`` codes exceed it.
    """
    spark, n_rows = df.sparkSession, df.count()
    skew_threshold = max(SKEW_THRESHOLD_ROWS, n_rows // MAX_BROADCAST_ROWS)
    skewed_codes = (
        counts_df.filter(col("count") > skew_threshold).select("code").collect()
    )
    # A task may sort twice, once to deduplicate and once to write, so use at least two partitions per core.
    n_partitions = max(
        -(-n_rows // rows_per_task), 2 * spark.sparkContext.defaultParallelism
    )

    def repartition_and_deduplicate(input_df: DataFrame) -> DataFrame:
        return deduplicate(
            input_df.repartitionByRange(n_partitions, "target_date", "code")
        )

    if not skewed_codes:
        return repartition_and_deduplicate(df)
    skewed_codes_df = broadcast(create_local_df(spark, skewed_codes, "code string"))
    deduped_skewed_df = deduplicate(df.join(skewed_codes_df, "code", "semi")).hint(
        "rebalance", "target_date"
    )
    return repartition_and_deduplicate(
        df.join(skewed_codes_df, "code", "anti").select(*df.columns)
    ).unionByName(deduped_skewed_df)
