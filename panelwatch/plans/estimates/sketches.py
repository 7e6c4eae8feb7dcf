"""Approximate statistics computed in a single pass with mergeable sketches.

Aggregations with few groups merge the per-task sketches in two stages, first by salt bucket (``lane``),
so that no single task has to merge them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from panelwatch.catalog import KEY_COLUMNS, METRIC_NAMES, PROVIDERS, TABLES
from panelwatch.functions.dates import month_key, parse_date_key
from panelwatch.functions.numbers import parse_metric_value
from panelwatch.operators.calendar import filter_date_range
from panelwatch.operators.panel import melt, melt_raw_text
from panelwatch.operators.rows import has_valid_key, union_all, where_computed
from panelwatch.operators.series import cumulative_window
from panelwatch.runtime import new_scratch_path
from panelwatch.sources.history import History
from panelwatch.sources.store import save
from panelwatch.sources.tables import read_table

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
_SALT_BUCKETS = 512
# A KLL sketch of this size has a rank error below 0.1%.
_KLL_SIZE = 4_096
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# Tracking this many items bounds each item's count error at 0.05% of all cells.
_MAX_TRACKED_ITEMS = 10_000
# Halfway between the 1% that must be reported and the 0.5% that must not, leaving a margin well above that error.
_FREQUENT_ITEM_THRESHOLD = 0.0075


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each metric, per month and overall (``all``). Each is an observed value."""
    panel = History(spark, data_dir).values(*METRIC_NAMES)
    # One sketch per column keeps the group count low, so Spark aggregates in memory without sorting cells.
    sketches = array(*(kll_sketch_agg_double(name, _KLL_SIZE) for name in METRIC_NAMES))
    month = month_key(col("target_date")).alias("month")
    monthly_sketches = (
        _with_salt(panel).groupBy(month, "lane").agg(sketches.alias("sketches"))
    )
    sketch = col("sketch")
    period_sketches = (
        melt(monthly_sketches, ["month"], METRIC_NAMES, sketch=col("sketches"))
        .filter(kll_sketch_get_n_double(sketch) > 0)
        .withColumn("period", explode(array("month", lit("all"))))
        .groupBy("metric", "period")
        .agg(kll_merge_agg_double(sketch, _KLL_SIZE).alias("sketch"))
    )
    quantiles = (
        kll_sketch_get_quantile_double(sketch, lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    )
    return period_sketches.select(
        "metric",
        "period",
        kll_sketch_get_n_double(sketch).alias("n_values"),
        *quantiles,
    )


def approx_distinct_stocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each table's distinct code count per date, over a rolling 28 days and cumulatively.

    The sketches are saved as ``code_sketches``, which :func:`estimate_distinct_stocks` can query for any date range.
    """
    out_dir = out_dir or new_scratch_path(spark, "code_sketches")
    keys = union_all(
        read_table(spark, data_dir, table)
        .filter(has_valid_key())
        .select(lit(table.name).alias("table_name"), *KEY_COLUMNS)
        for table in TABLES
    )
    # Hash the codes first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("code"), _HLL_BITS).alias("sketch")
    daily_sketches = save(
        keys.groupBy("table_name", "target_date").agg(
            count("*").alias("n_rows"), sketch
        ),
        f"{out_dir}/code_sketches",
    )
    date_window = Window.partitionBy("table_name").orderBy(
        unix_date(parse_date_key(col("target_date")))
    )
    return daily_sketches.select(
        "table_name",
        "target_date",
        "n_rows",
        hll_sketch_estimate("sketch").alias("codes_on_date"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(-27, 0))
        ).alias("codes_28_days"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(cumulative_window(date_window))
        ).alias("codes_so_far"),
    )


def estimate_distinct_stocks(sketches: DataFrame, date_spec: str) -> DataFrame:
    """Estimate each table's ``n_codes`` within ``date_spec``, using only the stored ``code_sketches``."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        filter_date_range(sketches, date_spec)
        .groupBy("table_name")
        .agg(estimate.alias("n_codes"))
    )


def approx_frequent_unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw values that account for about 1% or more of each provider's numeric parse failures."""
    cells = union_all(
        melt_raw_text(read_table(spark, data_dir, table), [], table).withColumn(
            "provider", lit(table.name)
        )
        for table in PROVIDERS
    )
    parsed = cells.filter(col("raw").isNotNull()).withColumn(
        "value", parse_metric_value(col("raw"), col("percent"))
    )
    # Set k to twice the maximum number of items that can reach the threshold.
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {int(2 / _FREQUENT_ITEM_THRESHOLD)})"
    )
    provider_stats = (
        _with_salt(where_computed(parsed, col("value").isNull()))
        .groupBy("provider", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(raw, {_MAX_TRACKED_ITEMS})").alias("sketch"),
            count("*").alias("n"),
        )
        .groupBy("provider")
        .agg(top_k.alias("frequent"), F.sum("n").alias("n_unreadable"))
    )
    item_counts = provider_stats.select(
        "provider", inline("frequent").alias("raw", "est_count"), "n_unreadable"
    )
    return item_counts.filter(
        col("est_count") >= _FREQUENT_ITEM_THRESHOLD * col("n_unreadable")
    )


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _SALT_BUCKETS)
