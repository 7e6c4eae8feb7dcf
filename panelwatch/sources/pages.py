"""Extract metric values from stored provider HTML pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, when

from panelwatch.catalog import RATIOS, Metric
from panelwatch.functions.markup import (
    extract_heading_values,
    extract_headings,
    strip_comments,
)
from panelwatch.functions.text import null_if_empty

HTTP_OK = 200
HTTP_THROTTLED = 429


def extract_figures(
    pages: DataFrame, metrics: Sequence[Metric] = RATIOS.metrics, html: str = "html"
) -> DataFrame:
    """Replace the ``html`` column with one string column per metric, and count the non-null values in ``n_found``.

    Each value is the text of the ``td`` immediately after the first ``th`` that exactly matches the metric's
    label. It is null if either tag is missing or unclosed, or the text is empty. Call this before any
    shuffle to avoid sending raw HTML over the network.
    """
    other_cols = [name for name in pages.columns if name != html]
    cleaned = pages.withColumn(html, strip_comments(col(html)))
    parsed = cleaned.select(
        *other_cols,
        extract_headings(col(html)).alias("labels"),
        extract_heading_values(col(html)).alias("cells"),
    )

    def extract_metric(metric: Metric) -> Column:
        return null_if_empty(
            get("cells", array_position("labels", metric.label).cast("int") - 1)
        )

    metrics_df = parsed.select(
        *other_cols,
        *(extract_metric(metric).alias(metric.column) for metric in metrics),
    )
    return metrics_df.withColumn("n_found", count_non_null_metrics(metrics))


def count_non_null_metrics(metrics: Sequence[Metric] = RATIOS.metrics) -> Column:
    """Count the non-null metric values in each row."""
    return sum(col(metric.column).isNotNull().cast("int") for metric in metrics)


def fetch_outcome() -> Column:
    """Classify each fetch as ``usable``, ``no_figures``, ``throttled``, ``timeout`` or ``other_error``.

    Requires the ``n_found`` column from :func:`extract_figures`.
    """
    status = col("http_status")
    return (
        when(
            status == HTTP_OK,
            when(col("n_found") > 0, "usable").otherwise("no_figures"),
        )
        .when(status == HTTP_THROTTLED, "throttled")
        .when(status.isNull(), "timeout")
        .otherwise("other_error")
    )
