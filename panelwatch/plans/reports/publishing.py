"""Jobs that publish the wide-format report and highlight changes between snapshots."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from panelwatch.catalog import IDENTITY_COLUMNS, LISTINGS, METRICS
from panelwatch.operators.calendar import DateSpan, available_dates, filter_date_range
from panelwatch.operators.report import (
    build_report,
    label_report,
    report_width,
    sanitize_for_export,
    sort_report,
)
from panelwatch.operators.sheets import (
    RULES_PER_PAIR,
    detect_changes,
    report_rule_count,
)
from panelwatch.runtime import new_scratch_path, run_concurrently, create_local_df
from panelwatch.sources.files import write_summary
from panelwatch.sources.history import History
from panelwatch.sources.reports import read_report, write_report
from panelwatch.sources.store import save

log = logging.getLogger(__name__)

# Example date specs, used when the caller does not provide one.
DEFAULT_DAY = "20250728"
DEFAULT_RANGE = "20250701-0731"
# Covers each kind of spec: single days, ranges, empty ranges and malformed input.
DEFAULT_REQUESTS = (
    "20250728",
    "20250721",
    "20250701-0731",
    "20241220-20250110",
    "20251220-0110",
    "20240101-20251231",
    "2025-07-28",
    "20250230",
    "20250701-",
)


def range_report(
    spark: SparkSession, data_dir: str, spec: str = DEFAULT_RANGE
) -> DataFrame:
    """Return a wide report of all 27 metrics per stock for the snapshots in a date spec, with display labels."""
    history = History(spark, data_dir)
    return label_report(_build_sorted_report(history, _select_dates(history, spec)))


def latest_weeks_report(
    spark: SparkSession, data_dir: str, weeks: int = 4
) -> DataFrame:
    """Return a wide report of the latest snapshots, keyed by code so that a renamed stock stays on one row."""
    history = History(spark, data_dir)
    return _build_sorted_report(
        history, history.calendar.newest(weeks).dates, one_row_per_code=True
    )


def publish_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: str = DEFAULT_RANGE,
    file_format: str = "csv",
    max_columns: int | None = None,
) -> DataFrame:
    """Publish the report for a date spec, without highlights, and return the published rows.

    If the spec matches no snapshot, nothing is written and the existing report is kept. The file header uses
    display labels, while the returned columns use catalog names. Reports wider than ``max_columns`` are
    rejected; by default only CSV has a limit, the 20,480 columns that Spark's reader accepts.
    """
    history = History(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "report")
    return publish_dates(
        history, _select_dates(history, spec), out_dir, file_format, max_columns
    )


def publish_single_day_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: str = DEFAULT_DAY,
    file_format: str = "csv",
) -> DataFrame:
    """Run ``publish_report``, by default for one day. A day with no snapshot does not fall back to an earlier one."""
    published = publish_report(spark, data_dir, out_dir, spec, file_format)
    if len(published.columns) > report_width(0):
        return published
    return _build_sorted_report(
        History(spark, data_dir), [DateSpan.of(spec).start]
    ).limit(0)


def report_and_highlight(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: str = DEFAULT_RANGE,
    file_format: str = "csv",
    max_columns: int | None = None,
) -> DataFrame:
    """Publish the report for a date spec, read it back, and return each cell with its direction of change."""
    history = History(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "report")
    return publish_with_highlights(
        history, _select_dates(history, spec), out_dir, file_format, False, max_columns
    )


def highlight_report(
    spark: SparkSession,
    out_dir: str,
    file_format: str = "csv",
    changes_only: bool = False,
    max_columns: int | None = None,
) -> DataFrame:
    """Highlight changes in the report published in ``out_dir``, inferring its layout from the header alone.

    Overwrites ``highlights`` with all cells, or only those that increased or decreased if ``changes_only`` is set.
    """
    published = read_report(spark, f"{out_dir}/report", file_format, max_columns)
    cells = detect_changes(published, changes_only=changes_only)
    highlights, n_rows = run_concurrently(
        spark, lambda: save(cells, f"{out_dir}/highlights"), published.count
    )
    write_summary(
        spark, out_dir, n_rows=n_rows, n_rules=report_rule_count(published.columns)
    )
    return highlights


def publish_dates(
    history: History,
    dates: Sequence[str],
    out_dir: str,
    file_format: str = "csv",
    max_columns: int | None = None,
) -> DataFrame:
    """Overwrite ``report`` in ``out_dir`` and return the rows read back. Skip the write if ``dates`` is empty."""
    report = _build_sorted_report(history, dates)
    if not dates:
        log.warning("no snapshot was selected; nothing was published")
        return report.limit(0)
    write_report(label_report(report), f"{out_dir}/report", file_format, max_columns)
    published = read_report(
        history.spark, f"{out_dir}/report", file_format, max_columns
    )
    write_summary(history.spark, out_dir, n_rows=published.count())
    return sanitize_for_export(published.toDF(*report.columns))


def publish_with_highlights(
    history: History,
    dates: Sequence[str],
    out_dir: str,
    file_format: str = "csv",
    changes_only: bool = False,
    max_columns: int | None = None,
) -> DataFrame:
    """Overwrite ``report`` and ``highlights`` in ``out_dir``. Skip both writes if ``dates`` is empty."""
    report = label_report(_build_sorted_report(history, dates))
    if not dates:
        log.warning("no snapshot was selected; nothing was published")
        return detect_changes(report.limit(0))
    write_report(report, f"{out_dir}/report", file_format, max_columns)
    return highlight_report(
        history.spark, out_dir, file_format, changes_only, max_columns
    )


def report_dry_run(
    spark: SparkSession, data_dir: str, specs: Sequence[str] = DEFAULT_REQUESTS
) -> DataFrame:
    """Validate date specs and return the report size for each, without publishing anything.

    A spec is ``rejected`` if it is malformed, ``empty`` if it matches no snapshot, and ``ready`` otherwise.
    Row counts for all reports are computed in a single pass.
    """
    history = History(spark, data_dir)
    spans = {spec: _try_parse_span(spec) for spec in specs}
    dates_by_span = {
        span: history.calendar.within(span).dates for span in spans.values() if span
    }
    row_counts = _count_report_rows(
        history, {span: dates for span, dates in dates_by_span.items() if dates}
    )

    def summarize_span(span: DateSpan | None) -> tuple:
        if span is None:
            return ("rejected", None, None, None, None, None, None)
        n_dates = len(dates_by_span[span])
        if not n_dates:
            return ("empty", span.start, span.end, 0, 0, 0, 0)
        n_rules = RULES_PER_PAIR * len(METRICS) * (n_dates - 1)
        return (
            "ready",
            span.start,
            span.end,
            n_dates,
            row_counts[span],
            report_width(n_dates),
            n_rules,
        )

    return create_local_df(
        spark,
        ((spec, *summarize_span(span)) for spec, span in spans.items()),
        "spec string, status string, start_date string, end_date string,"
        " n_snapshots bigint, n_rows bigint, n_columns bigint, n_rules bigint",
    )


def _select_dates(history: History, spec: str) -> tuple[str, ...]:
    return available_dates(filter_date_range(history.table(LISTINGS), spec)).dates


def _build_sorted_report(
    history: History, dates: Sequence[str], one_row_per_code: bool = False
) -> DataFrame:
    return sort_report(
        build_report(
            history.text_panel(dates), dates, one_row_per_code=one_row_per_code
        )
    )


def _try_parse_span(spec: str) -> DateSpan | None:
    try:
        return DateSpan.of(spec)
    except ValueError as error:
        log.info("%s", error)
        return None


def _count_report_rows(
    history: History, dates_by_span: dict[DateSpan, Sequence[str]]
) -> dict[DateSpan, int]:
    if not dates_by_span:
        return {}
    panel = history.text_panel(
        sorted(set().union(*dates_by_span.values())), ("name", "sector")
    )
    flags = {
        f"in_{index}": span.covers(col("target_date"))
        for index, span in enumerate(dates_by_span)
    }
    identities = panel.groupBy(*IDENTITY_COLUMNS).agg(
        *(F.max(flag).alias(name) for name, flag in flags.items())
    )
    return dict(
        zip(dates_by_span, identities.agg(*map(count_if, flags)).first(), strict=True)
    )
