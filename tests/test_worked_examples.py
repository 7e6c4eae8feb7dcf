"""Hand-computed expected results for jobs otherwise checked only against their reference SQL. All input is synthetic."""

from datetime import date
from math import sqrt

import pytest
from support import (
    add_prices,
    add_rows,
    make_delivery,
    make_page,
    make_records,
    make_sheet,
    collect_sorted_tuples,
)

from panelwatch.plans import changes, market, quality, reports

W1 = "20250623"
W2 = "20250630"
W3 = "20250707"
W4 = "20250714"
W5 = "20250728"


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


@pytest.fixture(scope="module")
def weeks(tmp_path_factory):
    """Create five weekly snapshots: A is renamed in W3, B is unlisted in W3, and C is listed only in W2 and W3."""
    listings = make_records(
        "code target_date name sbiurl",
        *(
            ("A", week, name, "old link")
            for week, name in zip((W1, W2, W3, W4), ("Old", "Old", "New", "New"))
        ),
        ("A", W5, "New", None),
        *(("B", week, "Bee", f"link {week}") for week in (W5, W4, W2, W1)),
        *(("C", week, None, None) for week in (W2, W3)),
    )
    quotes = make_records(
        "code target_date sector price per yield_rate",
        *(("A", W1, "food", "100", "10", "2%"), ("A", W2, "food", "999", "1", "9%")),
        *(("A", W2, "food", "110", "15", "3%"), ("A", W3, "food", "121", "16", "3%")),
        *(("A", W4, "food", "121", "12", "3%"), ("A", W5, "food", "242", "-", None)),
        *(("B", W1, "bank", "1,000", None, None), ("B", W2, "bank", "800", "20", None)),
        *(("B", W3, "bank", "1", None, None), ("B", W4, "bank", "900", None, None)),
        *(("B", W5, "bank", "450", None, None), ("C", W2, "food", "50", "20", None)),
        ("C", W3, "food", "65", None, None),
    )
    ratios = make_records(
        "code target_date roe", ("A", W1, "8%"), ("A", W2, "9%"), ("A", W4, "0.1")
    )
    forecasts = make_records(
        "code target_date rating profit",
        *(
            ("A", W1, "3", "5"),
            ("A", W2, "+3", "-5"),
            ("A", W3, "4", "-5"),
            ("A", W4, "4", None),
        ),
    )
    tables = {
        "consensus_url": listings,
        "nikkei_reports": quotes,
        "sbi_reports": ratios,
        "moneyworld_reports": forecasts,
    }
    return add_rows(tmp_path_factory.mktemp("weeks"), **tables)


class TestReports:
    def test_dry_run(self, spark, weeks):
        assert collect_sorted_tuples(
            reports.report_dry_run(
                spark, weeks, ["20250630-0707", "20250721", "20251220-0110", "July"]
            )
        ) == [
            ("20250630-0707", "ready", W2, W3, 2, 4, 61, 54),
            ("20250721", "empty", "20250721", "20250721", 0, 0, 0, 0),
            ("20251220-0110", "empty", "20251220", "20250110", 0, 0, 0, 0),
            ("July", "rejected", *[None] * 6),
        ]

    def test_align_two_snapshots(self, spark, weeks):
        assert collect_sorted_tuples(
            reports.align_two_snapshots(spark, weeks),
            "code name presence price_new price_old",
        ) == [
            ("A", "New", "new_only", "242", None),
            ("A", "Old", "old_only", None, "100"),
            ("B", "Bee", "both", "450", "1,000"),
        ]

    def test_latest_links(self, spark, weeks):
        actual = collect_sorted_tuples(
            reports.latest_links(spark, weeks), "code target_date name sbiurl"
        )
        assert actual == [
            ("A", W5, "New", None),
            ("B", W5, "Bee", f"link {W5}"),
            ("C", W3, None, None),
        ]

    def test_typed_panel(self, spark, weeks):
        first_week_df = reports.typed_panel(spark, weeks).filter(
            f"target_date = '{W1}'"
        )
        assert collect_sorted_tuples(
            first_week_df, "code snapshot_day price yield_rate roe_s rating"
        ) == [
            ("A", date(2025, 6, 23), 100, 0.02, 0.08, 3),
            ("B", date(2025, 6, 23), 1_000, None, None, None),
        ]

    def test_sheet_rule_stats(self, spark, data_dir):
        header = [
            "コード",
            "株価_20240708",
            "株価_20240701",
            "株価_20240701",
            "ROE_20240624",
            "roe_20240701",
            None,
        ]
        add_rows(
            data_dir,
            sheet_rows=make_sheet(1, "2024-07-09", header, [], [])
            + make_sheet(2, "2024-07-09", None, ["A"]),
        )
        actual = collect_sorted_tuples(reports.sheet_rule_stats(spark, data_dir))
        assert actual == [(1, True, 2, 4, 1, 3, 3, 4), (2, False, 1, 0, 0, 0, 0, 0)]


class TestAudits:
    def test_percent_grouping(self, spark, data_dir):
        rows = make_records(
            "target_date code roe roa op_margin",
            ("any", "A", "1,234.5%", "12%", "1,200"),
        )
        actual = collect_sorted_tuples(
            quality.percent_grouping_audit(spark, add_rows(data_dir, sbi_reports=rows))
        )
        assert actual == approx_rows(("any", "A", "roe_s", "1,234.5%", 0.01, 12.345))

    def test_duplicate_keys(self, spark, data_dir):
        row_a, row_b = make_records("target_date code", (W1, "A"), (W1, "B"))
        add_rows(
            data_dir,
            consensus_url=[row_a] * 2,
            nikkei_reports=[row_a] * 3,
            sbi_reports=[row_b, row_b | {"roe": ""}],
        )
        actual = collect_sorted_tuples(quality.repeated_key_audit(spark, data_dir))
        assert actual == [
            (W1, "A", 2, 3, 0, 0, False, 6),
            (W1, "B", 0, 0, 2, 0, True, 0),
        ]

    def test_coverage(self, spark, weeks):
        assert collect_sorted_tuples(
            quality.provider_coverage(spark, weeks).filter(f"target_date = '{W3}'")
        ) == [
            ("moneyworld_reports", W3, 2, 1, 1, 0, 0.5),
            ("nikkei_reports", W3, 2, 2, 0, 1, 1.0),
            ("sbi_reports", W3, 2, 0, 2, 0, 0.0),
        ]

    def test_parse_profile_and_recoverable_cells(self, spark, data_dir):
        raw_values = [None, "", "\N{IDEOGRAPHIC SPACE}", "5%", "3", "▲3.2%", "--%"]
        add_rows(
            data_dir,
            sbi_reports=[
                {"target_date": W1, "code": str(n), "roe": roe}
                for n, roe in enumerate(raw_values)
            ],
        )
        profile_df = quality.cell_parse_profile(spark, data_dir).filter(
            "metric = 'roe_s'"
        )
        assert collect_sorted_tuples(profile_df) == [
            ("roe_s", W1, 7, 1, 2, 1, 1, 2, 0.05, 3.0)
        ]
        assert collect_sorted_tuples(
            quality.recoverable_cells(spark, data_dir), "code repaired value"
        ) == approx_rows(("5", "-3.2%", -0.032))

    def test_delivery_audit_and_restatement_diff(self, spark, data_dir):
        path = f"nikkei_reports/{W1}.csv"
        lines = make_delivery(
            path, "2025-06-22T23:59", "code,sector", "A,,5,,,,,", "A,,6,,,,,", "cut"
        )
        lines += make_delivery(path, "2025-06-24", 'A,,"1,200",8,,,,', "C,,3,,,,,")
        lines += make_delivery(path, "2025-06-25", "<html>") + make_delivery(
            "latest.csv", "2025-06-25", "A,,5,,,,,"
        )
        stored = make_records(
            "target_date code price per", (W1, "A", "1200", "7"), (W1, "B", "2", None)
        )
        add_rows(data_dir, csv_lines=lines, nikkei_reports=stored)
        assert [
            row[2:]
            for row in collect_sorted_tuples(quality.delivery_audit(spark, data_dir))
        ] == [
            (1, 0, 0, 1, 0, None, "bad_path"),
            (4, 2, 1, 1, 1, -1, "superseded"),
            (2, 2, 0, 0, 2, 1, "in_use"),
            (1, 0, 0, 1, 0, 2, "unusable"),
        ]
        assert collect_sorted_tuples(quality.restatement_diff(spark, data_dir)) == [
            (W1, "A", "per", "changed", "7", "8", 7, 8),
            (W1, "B", "price", "removed", "2", None, 2, None),
            (W1, "C", "price", "added", None, "3", None, 3),
        ]

    def test_layout_drift_and_pages_to_refetch(self, spark, data_dir):
        format_cell = "<th>ROE</th><td>{}</td>".format
        fetches = [
            (W1, "A", format_cell("1%")),
            (W2, "A", format_cell("--%")),
            (W2, "B", "<dt>ROE</dt>"),
        ]
        pages = [
            make_page(week, code, "2025-07-01", html) for week, code, html in fetches
        ]
        listings = [{"target_date": W2, "code": code} for code in "ABCD"]
        pages.append(make_page(W2, "B", "2025-07-02", None, 429))
        add_rows(
            data_dir, sbi_pages=pages, consensus_url=listings, sbi_reports=listings[3:]
        )
        drift_df = quality.page_layout_drift(spark, data_dir).filter("metric = 'roe_s'")
        assert collect_sorted_tuples(drift_df) == [
            (W1, "roe_s", 1, 1, 1, 1.0, None, False),
            (W2, "roe_s", 2, 1, 0, 0.5, 1.0, True),
        ]
        refetch_rows = collect_sorted_tuples(
            quality.pages_to_refetch(spark, data_dir), "code n_fetches last_outcome"
        )
        assert refetch_rows == [("B", 2, "throttled"), ("C", 0, "never_fetched")]

    def test_ratio_consistency(self, spark, data_dir):
        keys = make_records("target_date code", (W1, "A"), (W1, "B"))
        metrics = {"pbr": "2", "roe": "21%", "earning_yield": "16%"}
        quotes = [key | metrics | {"per": per} for key, per in zip(keys, ("10", "-10"))]
        add_rows(
            data_dir,
            consensus_url=keys,
            nikkei_reports=quotes,
            sbi_reports=[keys[1] | {"roe": "10%"}],
        )
        assert collect_sorted_tuples(
            quality.ratio_consistency(spark, data_dir)
        ) == approx_rows(
            (W1, "A", "earning_yield_vs_per", 0.16, 0.1, 0.06),
            (W1, "B", "roe_between_providers", 0.21, 0.1, 0.11),
        )

    def test_price_jumps(self, spark, data_dir):
        add_prices(
            data_dir,
            {
                code: [100, price]
                for code, price in zip("ABCDEF", (99, 100, 101, 103, 104, 200))
            },
        )
        actual = collect_sorted_tuples(quality.price_jump_outliers(spark, data_dir))
        assert actual == approx_rows(("20250702", "F", 200, 100, 1.0, 0.02, 0.02, 49))


class TestChanges:
    def test_hidden_changes(self, spark, weeks):
        assert collect_sorted_tuples(changes.hidden_changes(spark, weeks)) == [
            ("A", "per", W3, W2, 16, 15, "up", "identity"),
            ("A", "price", W3, W2, 121, 110, "up", "identity"),
            ("A", "rating", W3, W2, 4, 3, "up", "identity"),
            ("A", "roe_s", W4, W2, 0.1, 0.09, "up", "gap"),
            ("B", "price", W4, W2, 900, 800, "up", "gap"),
        ]

    def test_identity_history(self, spark, weeks):
        assert collect_sorted_tuples(changes.identity_history(spark, weeks)) == [
            ("A", 1, "Old", "food", W1, W3, 2),
            ("A", 2, "New", "food", W3, None, 3),
            ("B", 1, "Bee", "bank", W1, None, 4),
            ("C", 1, None, "food", W2, None, 2),
        ]

    def test_listing_spells(self, spark, weeks):
        assert collect_sorted_tuples(changes.listing_spells(spark, weeks)) == [
            ("A", 1, W1, W5, 5, "initial", "open", None),
            ("B", 1, W1, W2, 2, "initial", "pause", None),
            ("B", 2, W4, W5, 2, "back", "open", 1),
            ("C", 1, W2, W3, 2, "new", "gone", None),
        ]

    def test_breadth(self, spark, weeks):
        breadth_df = changes.change_breadth(spark, weeks).filter(
            f"metric = 'price' AND coalesce(target_date = '{W2}', true)"
        )
        assert collect_sorted_tuples(breadth_df) == approx_rows(
            ("all", "price", None, None, 3, 2, 1, 1 / 6),
            ("date", "price", W2, None, 1, 1, 0, 0),
            ("sector", "price", W2, "bank", 0, 1, 0, -1),
            ("sector", "price", W2, "food", 1, 0, 0, 1),
        )

    def test_top_movers(self, spark, weeks):
        assert collect_sorted_tuples(
            changes.top_weekly_movers(spark, weeks),
            "target_date side place code price_return",
        ) == approx_rows(
            *((W2, "gainer", 1, "A", 0.1), (W2, "loser", 1, "B", -0.2)),
            *((W3, "gainer", 1, "C", 0.3), (W3, "gainer", 2, "A", 0.1)),
            *((W5, "gainer", 1, "A", 1.0), (W5, "loser", 1, "B", -0.5)),
        )

    def test_scoreboard(self, spark, weeks):
        actual = collect_sorted_tuples(changes.rise_fall_scoreboard(spark, weeks))
        assert actual == [
            ("A", 10, 4, 1, 3, 1),
            ("B", 1, 0, 1, -1, 3),
            ("C", 1, 1, 0, 1, 2),
        ]

    def test_rating_transitions(self, spark, weeks):
        actual = collect_sorted_tuples(changes.rating_transitions(spark, weeks))
        assert actual == [
            (3, 3, 1, 0.5),
            (3, 4, 1, 0.5),
            (4, None, 1, 0.5),
            (4, 4, 1, 0.5),
        ]


class TestMarket:
    def test_forecast_revisions(self, spark, data_dir):
        add_prices(
            data_dir, {"A": [1, 100, None, 1, 1, 150], "B": [1, 100, 1, 1, 1, 90]}
        )
        profits = make_records(
            "code target_date profit",
            *(("A", f"2025070{day}", p) for day, p in zip("1256", "5337")),
        )
        assert collect_sorted_tuples(
            market.forecast_revision_returns(
                spark, add_rows(data_dir, moneyworld_reports=profits)
            )
        ) == approx_rows(
            ("A", "20250702", 5, 3, "down", 0.5, 0.2),
            ("A", "20250706", 3, 7, "up", None, None),
        )

    def test_carry_forward(self, spark, weeks):
        assert collect_sorted_tuples(
            market.carry_forward_panel(spark, weeks).filter(f"target_date = '{W3}'")
        ) == [
            ("A", W3, True, 121, W3, 0.09, W2, 4, W3),
            ("B", W3, False, 800, W2, None, None, None, None),
            ("C", W3, True, 65, W3, None, None, None, None),
        ]

    def test_monthly_bars_include_unlisted_rows(self, spark, weeks):
        assert collect_sorted_tuples(
            market.monthly_price_bars(spark, weeks).filter("code = 'B'")
        ) == approx_rows(
            ("B", "202506", 1_000, 1_000, 800, 800, 900, 2, None),
            ("B", "202507", 1, 900, 1, 450, 1_351 / 3, 3, -0.4375),
        )

    def test_percentile_ranks(self, spark, weeks):
        ranks_df = market.sector_percentile_ranks(spark, weeks).filter(
            f"metric = 'per' AND target_date = '{W2}'"
        )
        assert collect_sorted_tuples(
            ranks_df, "code market_percentile sector_percentile"
        ) == [("A", 0, 0), ("B", 0.5, 0), ("C", 0.5, 1)]

    def test_value_screen(self, spark, weeks):
        actual = collect_sorted_tuples(
            market.value_screen(spark, weeks), "target_date code is_new"
        )
        assert actual == [(W1, "A", True), (W2, "A", False), (W4, "A", True)]

    def test_rolling_stats(self, spark, weeks):
        last_week_df = market.rolling_price_stats(spark, weeks).filter(
            f"code = 'B' AND target_date = '{W5}'"
        )
        assert collect_sorted_tuples(last_week_df) == approx_rows(
            ("B", W5, 450, 2_150 / 3, 787.5, 1_000, 450, 4, 0.3 / sqrt(2))
        )

    def test_sector_index(self, spark, weeks):
        assert [
            row[2:]
            for row in collect_sorted_tuples(
                market.sector_index(spark, weeks).filter("sector = 'food'")
            )
        ] == approx_rows(
            (0, None, 100), (1, 0.1, 110), (2, 0.2, 132), (1, 0, 132), (0, None, 132)
        )

    def test_quintiles_and_predictive_power(self, spark, data_dir):
        stocks = {
            "A": (1, 110),
            "B": (2, 130),
            "C": (2, 90),
            "D": (3, 100),
            "E": (4, 140),
            "F": (5, 150),
        }
        quotes = [
            {
                "target_date": week,
                "code": code,
                "price": str(price),
                "earning_yield": f"{earning_yield}%",
            }
            for code, (earning_yield, next_price) in stocks.items()
            for week, price in ((W1, 100), (W2, next_price), (W3, next_price * 1.5))
        ]
        listings = [
            {"target_date": quote["target_date"], "code": quote["code"]}
            for quote in quotes
        ]
        add_rows(data_dir, consensus_url=listings, nikkei_reports=quotes)
        assert collect_sorted_tuples(
            market.yield_quintile_backtest(spark, data_dir).filter("quintile <= 2")
        ) == approx_rows(
            (W1, 1, 2, 0.2, 1.2),
            (W1, 2, 1, -0.1, 0.9),
            (W2, 1, 2, 0.5, 1.8),
            (W2, 2, 1, 0.5, 1.35),
        )
        # Centred ranks are -2.5 -1 -1 0.5 1.5 2.5 for the yields, and -0.5 0.5 -2.5 -1.5 1.5 2.5 for the returns.
        assert collect_sorted_tuples(
            market.metric_predictive_power(spark, data_dir).filter(
                "metric = 'earning_yield'"
            )
        ) == approx_rows(
            (W1, "earning_yield", 6, 11 / sqrt(17 * 17.5)),
            (W2, "earning_yield", 6, None),
        )
