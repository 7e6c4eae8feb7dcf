"""Tests for per-stock jobs, using time series short enough to verify by hand."""

import pytest
from support import add_prices, add_rows, make_records, collect_sorted_tuples

from panelwatch.plans import changes, market, quality


def test_drawdown_uses_latest_peak_and_earliest_trough(spark, data_dir):
    add_prices(
        data_dir,
        {
            "back": [10, 10, 5, None, 5, 10],
            "down": [8, "-", 2],
            "up": [1, 2],
            "unpriced": [0, "-"],
        },
    )
    assert collect_sorted_tuples(market.max_drawdown(spark, data_dir)) == [
        ("back", 0.5, "20250702", "20250703", "20250706"),
        ("down", 0.75, "20250701", "20250703", None),
        ("up", 0.0, None, None, None),
    ]


def test_streaks_end_on_ties_and_gaps_and_latest_longest_is_selected(spark, data_dir):
    add_prices(data_dir, {"A": [1, 2, 3, 3, 4, 5, None, 6, 7], "calendar": ["-"] * 9})
    assert collect_sorted_tuples(changes.change_streaks(spark, data_dir)) == [
        ("A", "price", "up", 2, "20250705", "20250706", 1)
    ]


def test_stale_price_detection_ignores_number_formatting(spark, data_dir):
    add_prices(
        data_dir,
        {"frozen": [5, "1,200", "1200", "+1.2e3", 1200], "paused": [7, 7, None, 7, 7]},
    )
    assert collect_sorted_tuples(quality.stale_price_runs(spark, data_dir)) == [
        ("frozen", "20250702", "20250705", 4, 1200.0, True)
    ]


def test_stale_price_detection_normalizes_negative_zero(spark, data_dir):
    add_prices(data_dir, {"A": ["-0", "0", "0.0", "-0.0"]})
    [(run_length, price)] = collect_sorted_tuples(
        quality.stale_price_runs(spark, data_dir), "n_snapshots price"
    )
    assert (run_length, str(price)) == (4, "0.0")


def test_smoothing_skips_missing_prices(spark, data_dir):
    add_prices(data_dir, {"A": [100, "-", 110]})
    assert collect_sorted_tuples(
        market.smoothed_price_trend(spark, data_dir), "level forecast"
    ) == [(100, 100), (104, 104.4)]


def test_zero_variance_returns_yield_null_regression_stats(spark, tmp_path):
    single_stock_dir = add_prices(
        tmp_path / "alone", {"steady": [1.5**n for n in range(13)]}
    )
    assert collect_sorted_tuples(market.stock_beta(spark, single_stock_dir)) == [
        ("steady", 12, None, None, None)
    ]
    two_stock_dir = add_prices(
        tmp_path / "together", {"flat": [5] * 13, "moving": [10, 11] * 6 + [10]}
    )
    assert collect_sorted_tuples(
        market.stock_beta(spark, two_stock_dir), "code beta r_squared"
    ) == [
        ("flat", 0.0, None),
        ("moving", pytest.approx(2.0), pytest.approx(1.0)),
    ]


def test_lineage_resolves_renames_and_code_changes_to_one_company(spark, data_dir):
    listings = make_records(
        "target_date code name",
        ("20250701", "3", "Old"),
        ("20250702", "2", " Old\N{IDEOGRAPHIC SPACE}"),
        ("20250703", "2", "New"),
        ("20250704", "4", "New"),
        ("20250704", "5", "New"),
        ("20250704", "5", " "),
        ("20250704", "6", " "),
        ("20250230", "1", "Old"),
    )
    assert collect_sorted_tuples(
        changes.company_lineage(spark, add_rows(data_dir, consensus_url=listings))
    ) == [
        *((code, "2", 3, "4") for code in "234"),
        *((code, code, 1, code) for code in "56"),
    ]
