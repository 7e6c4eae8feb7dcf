"""Structured Streaming jobs. Each processes the data that has arrived since its last checkpoint, then stops.

Rerun a job with the same ``out_dir`` to resume. Use a separate output directory for each job.
"""

from panelwatch.streaming.deliveries import (
    ingest_csv_files,
    stream_ingest_weekly_files,
    stream_merge_providers,
    stream_publish_snapshots,
)
from panelwatch.streaming.fetches import stream_fetch_bursts, stream_scrape_health
from panelwatch.streaming.quotes import (
    read_latest_quotes,
    stream_latest_quotes,
    stream_price_changes,
)

__all__ = [
    "ingest_csv_files",
    "read_latest_quotes",
    "stream_fetch_bursts",
    "stream_ingest_weekly_files",
    "stream_latest_quotes",
    "stream_merge_providers",
    "stream_price_changes",
    "stream_publish_snapshots",
    "stream_scrape_health",
]
