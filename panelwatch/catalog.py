"""Definitions of the four snapshot history tables and the 27 metrics shown in reports."""

from __future__ import annotations

from dataclasses import dataclass

# ``code`` comes first because its higher cardinality makes sorting by key cheaper.
KEY_COLUMNS = ("code", "target_date")
IDENTITY_COLUMNS = ("code", "name", "sector")
LINK_COLUMNS = ("nikkeiurl", "quickurl", "sbiurl")


@dataclass(frozen=True)
class Metric:
    """A report metric. ``stored_as`` is the provider's column name when it differs from ``name``."""

    name: str
    label: str
    percent: bool = False
    stored_as: str | None = None

    @property
    def column(self) -> str:
        """The metric's column name in the provider table."""
        return self.stored_as or self.name


@dataclass(frozen=True)
class Table:
    """A snapshot table with ``row_id``, ``target_date`` and ``code``, followed by string columns."""

    name: str
    attributes: tuple[str, ...] = ()
    metrics: tuple[Metric, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """The stored names of the attribute and metric columns."""
        return (*self.attributes, *(metric.column for metric in self.metrics))

    @property
    def metric_names(self) -> tuple[str, ...]:
        """The catalog names of the table's metrics."""
        return tuple(metric.name for metric in self.metrics)

    @property
    def merged_fields(self) -> tuple[str, ...]:
        """The names of ``fields`` after the tables are merged."""
        return (*self.attributes, *self.metric_names)

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        string_columns = ("target_date", "code", *self.fields)
        return "row_id bigint, " + ", ".join(
            f"{name} string" for name in string_columns
        )


# Table definitions. Each provider's metrics are listed in report order with their display labels.
LISTINGS = Table("consensus_url", attributes=("name", *LINK_COLUMNS))
QUOTES = Table(
    "nikkei_reports",
    attributes=("sector",),
    metrics=(
        Metric("price", "株価"),
        Metric("per", "予想PER"),
        Metric("yield_rate", "予想配当利回り", percent=True),
        Metric("pbr", "PBR（実績）"),
        Metric("roe_n", "ROE（予想）", percent=True, stored_as="roe"),
        Metric("earning_yield", "株式益回り（予想）", percent=True),
    ),
)
RATIOS = Table(
    "sbi_reports",
    metrics=(
        Metric("sales_growth", "増収率", percent=True),
        Metric("op_profit_growth", "経常増益率", percent=True),
        Metric("op_margin", "売上高経常利益率", percent=True),
        Metric("roe_s", "ROE", percent=True, stored_as="roe"),
        Metric("roa", "ROA", percent=True),
        Metric("equity_ratio", "株主資本比率", percent=True),
        Metric("dividend_payout", "配当性向", percent=True),
    ),
)
FORECASTS = Table(
    "moneyworld_reports",
    metrics=(
        Metric("rating", "レーティング"),
        Metric("sales", "売上高予想"),
        Metric("profit", "経常利益予想"),
        Metric("scale", "規模"),
        Metric("cheap", "割安度"),
        Metric("growth", "成長"),
        Metric("profitab", "収益性"),
        Metric("safety", "安全性"),
        Metric("risk", "リスク"),
        Metric("return_rate", "リターン"),
        Metric("liquidity", "流動性"),
        Metric("trend", "トレンド"),
        Metric("forex", "為替"),
        Metric("technical", "テクニカル"),
    ),
)

# Display labels for a report's leading columns.
COLUMN_HEADERS = {
    "report_dates": "日付",
    "code": "コード",
    "name": "企業名",
    "sector": "セクター",
}

PROVIDERS = (QUOTES, RATIOS, FORECASTS)
TABLES = (LISTINGS, *PROVIDERS)
# Tables ingested from weekly CSV files; ratios are parsed from stored pages instead.
FEEDS = (LISTINGS, QUOTES, FORECASTS)

METRICS = tuple(metric for table in PROVIDERS for metric in table.metrics)
METRIC_NAMES = tuple(metric.name for metric in METRICS)
PERCENT_METRICS = tuple(metric for metric in METRICS if metric.percent)
# The eleven score columns after the rating and the two forecasts, and the expected value ranges.
SCORE_COLUMNS = FORECASTS.metric_names[3:]
SCORE_RANGE = (1.0, 10.0)
RATING_RANGE = (1.0, 5.0)
# The non-key columns of a merged row.
MERGED_FIELDS = ("name", "sector", *METRIC_NAMES, *LINK_COLUMNS)
