"""Report jobs: publishing, change highlighting, history views and saved sheet processing."""

from panelwatch.plans.reports.publishing import (
    highlight_report,
    latest_weeks_report,
    publish_report,
    publish_single_day_report,
    range_report,
    report_and_highlight,
    report_dry_run,
)
from panelwatch.plans.reports.saved_sheets import (
    highlight_saved_sheets,
    normalize_sheet_percents,
    recover_history_from_sheets,
    sheet_rule_stats,
)
from panelwatch.plans.reports.views import (
    align_two_snapshots,
    latest_links,
    merge_provider_rows,
    month_end_report,
    snapshot_calendar,
    typed_panel,
)

__all__ = [
    "align_two_snapshots",
    "highlight_report",
    "highlight_saved_sheets",
    "latest_links",
    "latest_weeks_report",
    "merge_provider_rows",
    "month_end_report",
    "normalize_sheet_percents",
    "publish_report",
    "publish_single_day_report",
    "range_report",
    "recover_history_from_sheets",
    "report_and_highlight",
    "report_dry_run",
    "sheet_rule_stats",
    "snapshot_calendar",
    "typed_panel",
]
