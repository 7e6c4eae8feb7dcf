"""Ingestion jobs for weekly files, scraped pages, archives and databases, plus the end-to-end weekly refresh."""

from panelwatch.plans.ingest.backfill import backfill_archive_files, import_sqlite_files
from panelwatch.plans.ingest.key_repair import repair_history_keys
from panelwatch.plans.ingest.refresh import report_from_csv_folder, weekly_refresh
from panelwatch.plans.ingest.scraped_pages import (
    extract_page_metrics,
    upsert_scraped_reports,
)
from panelwatch.plans.ingest.weekly_files import (
    load_csv_files,
    load_weekly_csv,
    merge_weekly_deliveries,
    store_weekly_snapshots,
)

__all__ = [
    "backfill_archive_files",
    "extract_page_metrics",
    "import_sqlite_files",
    "load_csv_files",
    "load_weekly_csv",
    "merge_weekly_deliveries",
    "repair_history_keys",
    "report_from_csv_folder",
    "store_weekly_snapshots",
    "upsert_scraped_reports",
    "weekly_refresh",
]
