"""Market analytics: price series, valuation, returns and correlations."""

from panelwatch.plans.market.correlations import (
    metric_correlations,
    metric_predictive_power,
)
from panelwatch.plans.market.prices import (
    carry_forward_panel,
    max_drawdown,
    monthly_price_bars,
    rolling_price_stats,
    smoothed_price_trend,
)
from panelwatch.plans.market.returns import (
    forecast_revision_returns,
    sector_index,
    stock_beta,
    yield_quintile_backtest,
)
from panelwatch.plans.market.valuation import (
    fair_value_residuals,
    sector_percentile_ranks,
    sector_valuation,
    value_screen,
)

__all__ = [
    "carry_forward_panel",
    "fair_value_residuals",
    "forecast_revision_returns",
    "max_drawdown",
    "metric_correlations",
    "metric_predictive_power",
    "monthly_price_bars",
    "rolling_price_stats",
    "sector_index",
    "sector_percentile_ranks",
    "sector_valuation",
    "smoothed_price_trend",
    "stock_beta",
    "value_screen",
    "yield_quintile_backtest",
]
