"""Change tracking over the full history: cell-level changes, summaries and stock identity."""

from panelwatch.plans.changes.highlights import (
    change_history,
    hidden_changes,
    refresh_changes_after_reload,
)
from panelwatch.plans.changes.identity import (
    company_lineage,
    identity_history,
    listing_spells,
)
from panelwatch.plans.changes.summaries import (
    change_breadth,
    change_streaks,
    rating_transitions,
    rise_fall_scoreboard,
    top_weekly_movers,
)

__all__ = [
    "change_breadth",
    "change_history",
    "change_streaks",
    "company_lineage",
    "hidden_changes",
    "identity_history",
    "listing_spells",
    "rating_transitions",
    "refresh_changes_after_reload",
    "rise_fall_scoreboard",
    "top_weekly_movers",
]
