"""Build the panel: one row per listed stock and snapshot, with the metrics from every provider."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode

from panelwatch.catalog import KEY_COLUMNS, Metric, Table
from panelwatch.functions.numbers import parse_metric_value


def project_source(df: DataFrame, table: Table) -> DataFrame:
    """Rename a table's metric columns to their catalog names, which are unique across providers."""
    return df.withColumnsRenamed(
        {metric.column: metric.name for metric in table.metrics if metric.stored_as}
    )


def parse_metric_columns(df: DataFrame, metrics: Iterable[Metric]) -> DataFrame:
    """Parse metric columns from strings to numbers, skipping any ``metrics`` that are not in ``df``."""
    present_metrics = [metric for metric in metrics if metric.name in df.columns]
    return df.withColumns(
        {
            metric.name: _metric_value_expr(metric, df.sparkSession)
            for metric in present_metrics
        }
    )


def merge_sources(
    spine_df: DataFrame,
    provider_dfs: Iterable[DataFrame],
    join_keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Left-join each provider to the spine. Null keys never match, and duplicate keys fan out.

    Provider tables grow with the spine but compress so well that Spark underestimates their size,
    so a sort-merge join is hinted. Current rows are already partitioned and sorted by key, so they
    join without another shuffle.
    """
    for provider_df in provider_dfs:
        spine_df = spine_df.join(provider_df.hint("merge"), list(join_keys), "left")
    return spine_df


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str | int],
    **arrays: Column,
) -> DataFrame:
    """Unpivot to one row per input row and metric, with ``metric`` and the matching element of each named array.

    Unlike ``DataFrame.unpivot``, this supports multiple values per metric, and the generated code does
    not grow with the number of metrics.
    """
    first_col, *other_cols = arrays
    packed_df = df.select(
        *id_cols, *(array.alias(f"all_{name}") for name, array in arrays.items())
    )
    exploded_df = packed_df.select(
        "*", posexplode(f"all_{first_col}").alias("slot", first_col)
    )
    return exploded_df.select(
        *id_cols,
        get(lit(list(metrics)), "slot").alias("metric"),
        first_col,
        *(get(f"all_{name}", "slot").alias(name) for name in other_cols),
    )


def melt_values(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot numeric metric columns into ``metric`` and ``value``, dropping null values."""
    return melt(df, id_cols, metrics, value=F.array(*metrics)).filter(
        col("value").isNotNull()
    )


def melt_raw_text(df: DataFrame, id_cols: Sequence[str], table: Table) -> DataFrame:
    """Unpivot a stored table's metric columns into ``metric``, its ``raw`` text and a ``percent`` flag."""
    return melt(
        df,
        id_cols,
        table.metric_names,
        raw=F.array(*(metric.column for metric in table.metrics)),
        percent=lit([metric.percent for metric in table.metrics]),
    )


@lru_cache(maxsize=256)
def _metric_value_expr(metric: Metric, _session: SparkSession) -> Column:
    """Build the parsing expression. Cached per metric and session because each expression node costs a JVM call."""
    return parse_metric_value(col(metric.name), metric.percent)
