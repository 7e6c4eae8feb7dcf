"""Build the wide report, with one column per metric and snapshot date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    assert_true,
    col,
    concat,
    count,
    first,
    last,
    lit,
    size,
    struct,
    to_json,
    when,
)

from panelwatch.catalog import (
    COLUMN_HEADERS,
    IDENTITY_COLUMNS,
    LINK_COLUMNS,
    METRIC_NAMES,
    METRICS,
    Metric,
)
from panelwatch.operators.calendar import filter_dates
from panelwatch.operators.series import unbounded_window


def build_report(
    panel: DataFrame,
    dates: Sequence[str],
    metrics: Sequence[str] = METRIC_NAMES,
    one_row_per_code: bool = False,
) -> DataFrame:
    """Pivot the panel into a wide report for ``dates``, newest first, with each stock's latest links.

    Rows are keyed by code, name and sector, so a renamed stock has two rows. With
    ``one_row_per_code`` it has one, using its latest non-null name and sector. The link window and
    the pivot share a single shuffle by code, regardless of the number of dates.
    """
    dates = sorted(dates, reverse=True)
    df = attach_latest(filter_dates(panel, dates), LINK_COLUMNS)
    if one_row_per_code:
        df = attach_latest(df, ("name", "sector"), skip_nulls=True)
    wide_df = pivot_snapshots(
        df, (*IDENTITY_COLUMNS, *LINK_COLUMNS), metrics, {date: date for date in dates}
    )
    return with_report_dates(order_report_columns(wide_df, metrics, dates), dates)


def attach_latest(
    panel: DataFrame,
    columns: Sequence[str],
    key: str = "code",
    skip_nulls: bool = False,
) -> DataFrame:
    """Overwrite ``columns`` in every row with the latest values for that row's key."""
    window = unbounded_window(Window.partitionBy(key).orderBy("target_date"))
    return panel.withColumns(
        {name: last(name, skip_nulls).over(window) for name in columns}
    )


def pivot_snapshots(
    panel: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str],
    suffixes: Mapping[str, str],
    max_columns: int | None = None,
) -> DataFrame:
    """Pivot to one row per ``id_cols`` key, with a ``<metric>_<suffix>`` column for each date in ``suffixes``.

    Key matching is null-safe. Duplicate rows for a key and date fail the job to avoid a
    nondeterministic result. Uses one aggregate per date rather than one per cell.
    """
    n_columns = len(id_cols) + len(metrics) * len(suffixes)
    if max_columns and n_columns > max_columns:
        raise ValueError(
            f"{len(suffixes)} dates need {n_columns} columns, more than the limit of {max_columns}"
        )
    date = col("target_date")
    filtered = filter_dates(panel, suffixes)
    grouped = filtered.groupBy(*id_cols).agg(
        count("*").alias("n_rows"),
        *(
            first(when(date == key, struct(*metrics)), ignorenulls=True).alias(
                f"on_{key}"
            )
            for key in suffixes
        ),
    )
    n_dates = size(array_compact(array(*(f"on_{key}" for key in suffixes))))
    error_msg = concat(
        lit("more than one row per date for "), to_json(struct(*id_cols))
    )
    exprs = [
        f"on_{key}.`{metric}` AS `{metric}_{suffix}`"
        for key, suffix in suffixes.items()
        for metric in metrics
    ]
    return grouped.filter(
        assert_true(col("n_rows") == n_dates, error_msg).isNull()
    ).selectExpr(*id_cols, *exprs)


def align_snapshots(
    dfs: Sequence[DataFrame], id_cols: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Combine snapshots with a null-safe full outer join, retaining newly listed and delisted stocks."""
    keyed_dfs = [
        df.withColumn("identity", struct(*id_cols)).drop(*id_cols) for df in dfs
    ]
    aligned = reduce(
        lambda left, right: left.join(right, "identity", "full"), keyed_dfs
    )
    return aligned.select("identity.*", "*").drop("identity")


def suffix_metrics(df: DataFrame, metrics: Sequence[str], suffix: str) -> DataFrame:
    """Rename each metric column to ``<metric>_<suffix>``."""
    return df.withColumnsRenamed({metric: f"{metric}_{suffix}" for metric in metrics})


def order_report_columns(
    wide_df: DataFrame, metrics: Sequence[str], dates: Sequence[str]
) -> DataFrame:
    """Select the identity columns, then the metrics grouped by date, then the link columns."""
    return wide_df.select(
        *IDENTITY_COLUMNS,
        *(f"{metric}_{key}" for key in dates for metric in metrics),
        *LINK_COLUMNS,
    )


def with_report_dates(wide_df: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Prepend a ``report_dates`` column containing the comma-separated dates."""
    return wide_df.select(lit(",".join(dates)).alias("report_dates"), "*")


def sort_report(
    report: DataFrame, id_cols: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Sort the report by ``id_cols``, nulls last."""
    return report.orderBy(*(asc_nulls_last(name) for name in id_cols))


def label_report(report: DataFrame, catalog: Sequence[Metric] = METRICS) -> DataFrame:
    """Rename columns to their display labels. Columns without a label keep their names."""
    labels = {metric.name: metric.label for metric in catalog}

    def get_label(column: str) -> str:
        metric, _, key = column.rpartition("_")
        return (
            f"{labels[metric]}_{key}"
            if metric in labels and key.isdigit()
            else COLUMN_HEADERS.get(column, column)
        )

    return report.toDF(*map(get_label, report.columns))


def sanitize_for_export(report: DataFrame) -> DataFrame:
    """Cast every column to string, replacing null and NaN with an empty string."""
    exprs = {
        name: (
            f"nanvl(`{name}`, CAST(NULL AS {dtype}))"
            if dtype in ("float", "double")
            else f"`{name}`"
        )
        for name, dtype in report.dtypes
    }
    return report.selectExpr(
        *(
            f"coalesce(CAST({expr} AS string), '') AS `{name}`"
            for name, expr in exprs.items()
        )
    )


def report_width(n_dates: int) -> int:
    """Return the number of columns in a full report."""
    return len(COLUMN_HEADERS) + len(METRICS) * n_dates + len(LINK_COLUMNS)
