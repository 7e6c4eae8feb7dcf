"""The published report and its highlights, on a history small enough to work out by hand."""

import csv
import json
import sqlite3
from collections import Counter
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from support import (
    add_rows,
    run_sql_with_ctes,
    list_data_files,
    make_records,
    make_sheet,
    collect_sorted_tuples,
)

from panelwatch.catalog import (
    IDENTITY_COLUMNS,
    LINK_COLUMNS,
    METRIC_NAMES,
    METRICS,
    TABLES,
)
from panelwatch.operators.calendar import snapshot_at
from panelwatch.operators.gather import SKEW_THRESHOLD_ROWS
from panelwatch.operators.report import (
    align_snapshots,
    label_report,
    pivot_snapshots,
    suffix_metrics,
)
from panelwatch.operators.sheets import report_layout, sheet_headers
from panelwatch.plans import changes, ingest, reports
from panelwatch.runtime import create_local_df
from panelwatch.sources.history import History
from panelwatch.sources.reports import read_report, write_report
from panelwatch.sources.tables import SHEET_ROWS, read_table

JULY_DATES = ("20250728", "20250714", "20250707")


@pytest.fixture(scope="module")
def july(tmp_path_factory):
    return add_rows(
        tmp_path_factory.mktemp("july"),
        consensus_url=make_records(
            "target_date code name nikkeiurl",
            ("20250707", "0005", "Eps", "n/0005/a"),
            ("20250714", "0005", "Eps", "n/0005/b"),
            ("20250707", "1001", "Alpha", "n/1001/a"),
            ("20250714", "1001", "Alpha", "n/1001/b"),
            ("20250728", "1001", "Alpha", "n/1001/c"),
            ("20250804", "1001", "Alpha", "n/1001/d"),
            ("20250707", "1002", "Beta", "n/1002/a"),
            ("20250728", "1002", "Beta", "n/1002/c"),
            ("20250707", "1003", "Gamma", "n/1003/a"),
            ("20250714", "1003", "Gamma", "n/1003/b"),
            ("20250728", "1003", "Gamma", "n/1003/c"),
            ("20250707", "130A", "Delta", "n/130A/a"),
            ("20250714", "130A", "Delta", "n/130A/b"),
            ("20250728", "130A", "DeltaHD", None),
        ),
        nikkei_reports=make_records(
            "target_date code sector price yield_rate",
            ("20250707", "1001", "食品", "100", "2.5%"),
            ("20250714", "1001", "食品", "110", "2.5%"),
            ("20250728", "1001", "食品", "105", "2.54%"),
            ("20250804", "1001", "食品", "999", "9%"),
            ("20250707", "1002", "銀行", "50", "1%"),
            ("20250728", "1002", "銀行", "60", "2%"),
            ("20250707", "1003", "鉄鋼", "9", "-"),
            ("20250728", "1003", "鉄鋼", "10", "3%"),
            ("20250707", "130A", "通信", "9", "-"),
            ("20250714", "130A", "通信", "10", "1%"),
            ("20250728", "130A", "通信", "11", "2%"),
            ("20250728", "9999", "商社", "1", "1%"),
        ),
        sbi_reports=make_records(
            "target_date code roe",
            ("20250707", "0005", "-1%"),
            ("20250714", "0005", "1%"),
            ("20250707", "1001", "8%"),
            ("20250714", "1001", "7%"),
            ("20250707", "1003", "5%"),
            ("20250714", "1003", "6%"),
            ("20250728", "1003", "7%"),
        ),
        moneyworld_reports=make_records(
            "target_date code rating",
            ("20250714", "1001", "3"),
            ("20250728", "1001", "4"),
        ),
    )


def read_summary(out_dir):
    return json.loads(Path(out_dir, "summary.json").read_text())


def test_report_pivots_dates_to_columns_and_sorts_by_identity(spark, july):
    report_df = reports.range_report(spark, july, "20250701-0731")
    metric_columns = [
        f"{metric.label}_{date}" for date in JULY_DATES for metric in METRICS
    ]
    assert report_df.columns == [
        "日付",
        "コード",
        "企業名",
        "セクター",
        *metric_columns,
        *LINK_COLUMNS,
    ]
    rows = report_df.collect()
    selected_columns = [
        "コード",
        "企業名",
        "セクター",
        *(f"株価_{date}" for date in JULY_DATES),
        "nikkeiurl",
    ]
    assert {row["日付"] for row in rows} == {",".join(JULY_DATES)}
    assert [tuple(row[name] for name in selected_columns) for row in rows] == [
        ("0005", "Eps", None, None, None, None, "n/0005/b"),
        ("1001", "Alpha", "食品", "105", "110", "100", "n/1001/c"),
        ("1002", "Beta", "銀行", "60", None, "50", "n/1002/c"),
        ("1003", "Gamma", "鉄鋼", "10", None, "9", "n/1003/c"),
        ("1003", "Gamma", None, None, None, None, "n/1003/c"),
        ("130A", "Delta", "通信", None, "10", "9", None),
        ("130A", "DeltaHD", "通信", "11", None, None, None),
    ]


def test_history_imported_from_sqlite_produces_same_report(
    spark, july, tmp_path, data_dir
):
    db_path = str(tmp_path / "history.db")
    with closing(sqlite3.connect(db_path)) as connection:
        for table in TABLES:
            table_pdf = run_sql_with_ctes(
                f"SELECT * EXCLUDE (row_id) FROM {table.name}", july
            ).to_pandas()
            table_pdf.to_sql(table.name, connection, index=False)
    ingest.import_sqlite_files(spark, [db_path], data_dir, id_column="rowid")
    assert (
        reports.range_report(spark, data_dir).collect()
        == reports.range_report(spark, july).collect()
    )


def test_latest_weeks_report_keeps_renamed_stock_in_one_row(spark, july):
    report_df = reports.latest_weeks_report(spark, july, weeks=3)
    assert collect_sorted_tuples(
        report_df,
        "code name sector price_20250804 price_20250728 price_20250714 nikkeiurl",
    ) == [
        ("0005", "Eps", None, None, None, None, "n/0005/b"),
        ("1001", "Alpha", "食品", "999", "105", "110", "n/1001/d"),
        ("1002", "Beta", "銀行", None, "60", None, "n/1002/c"),
        ("1003", "Gamma", "鉄鋼", None, "10", None, "n/1003/c"),
        ("130A", "DeltaHD", "通信", None, "11", "10", None),
    ]
    assert len(report_df.columns) == 7 + 27 * 3


@pytest.mark.parametrize("one_row_per_code", [False, True])
def test_wide_report_matches_brute_force_pivot(spark, awkward, one_row_per_code):
    report_df = (
        reports.latest_weeks_report(spark, awkward)
        if one_row_per_code
        else reports.range_report(spark, awkward)
    )
    dates = report_df.first()[0].split(",")
    panel_rows = run_sql_with_ctes(
        f"FROM panel WHERE target_date IN {tuple(dates)} ORDER BY target_date DESC",
        awkward,
    ).to_pylist()
    grouped_rows = {}
    for row in panel_rows:
        stock_rows = [other for other in panel_rows if other["code"] == row["code"]]
        identity_rows = stock_rows if one_row_per_code else [row]
        identity = (
            next(
                (other[name] for other in identity_rows if other[name] is not None),
                None,
            )
            for name in IDENTITY_COLUMNS
        )
        grouped_rows.setdefault(
            (tuple(identity), tuple(stock_rows[0][name] for name in LINK_COLUMNS)), {}
        )[row["target_date"]] = row

    def iter_metric_values(rows_by_date):
        return (
            rows_by_date.get(date, {}).get(name)
            for date in dates
            for name in METRIC_NAMES
        )

    expected = [
        (",".join(dates), *identity, *iter_metric_values(rows), *links)
        for (identity, links), rows in grouped_rows.items()
    ]
    assert Counter(collect_sorted_tuples(report_df)) == Counter(expected)


def test_snapshot_without_stocks_publishes_header_only(spark, awkward, out_dir):
    assert reports.report_and_highlight(spark, awkward, out_dir, "20241230").isEmpty()
    assert (
        len(read_report(spark, f"{out_dir}/report").columns) == 34
        and read_summary(out_dir)["n_rows"] == 0
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_highlights_do_not_compare_across_blanks_gaps_or_renames(
    spark, july, out_dir, file_format
):
    cells_df = reports.report_and_highlight(
        spark, july, out_dir, file_format=file_format
    )
    assert cells_df.count() == 7 * 27 * 3
    assert collect_sorted_tuples(
        cells_df.dropna(subset="direction"),
        "code name metric target_date direction color display",
    ) == [
        ("0005", "Eps", "roe_s", "20250714", "up", "#f4cccc", "0.01"),
        ("1001", "Alpha", "price", "20250714", "up", "#f4cccc", "110"),
        ("1001", "Alpha", "price", "20250728", "down", "#cfe2f3", "105"),
        ("1001", "Alpha", "rating", "20250728", "up", "#f4cccc", "4"),
        ("1001", "Alpha", "roe_s", "20250714", "down", "#cfe2f3", "0.07"),
        ("1001", "Alpha", "yield_rate", "20250728", "up", "#f4cccc", "0.03"),
        ("130A", "Delta", "price", "20250714", "up", "#f4cccc", "10"),
    ]
    assert read_summary(out_dir) == {"n_rows": 7, "n_rules": 108}


def test_full_history_highlights_match_change_history(spark, awkward):
    cells_df = reports.report_and_highlight(
        spark, awkward, spec="20240101-20251231"
    ).dropna(subset="direction")
    columns = "code metric target_date prev_date direction value prev_value"
    assert collect_sorted_tuples(
        cells_df.fillna({"code": ""}), columns
    ) == collect_sorted_tuples(changes.change_history(spark, awkward), columns)


def test_publishing_overwrites_report_unless_selection_is_empty(spark, july, out_dir):
    reports.report_and_highlight(spark, july, out_dir, "20250701-0831")
    assert (
        reports.publish_single_day_report(spark, july, out_dir, "20250728").count() == 4
    )
    published_files = list_data_files(out_dir)
    assert reports.publish_single_day_report(spark, july, out_dir, "20250729").isEmpty()
    assert reports.report_and_highlight(spark, july, out_dir, "20251220-0110").isEmpty()
    assert list_data_files(out_dir) == published_files

    (part_file,) = Path(out_dir, "report").glob("part-*")
    header, *rows = csv.reader(part_file.read_text(encoding="utf-8").splitlines())
    assert (
        header[:5] == ["日付", "コード", "企業名", "セクター", "株価_20250728"]
        and len(header) == 34
    )
    assert [row[1] for row in rows] == ["1001", "1002", "1003", "130A"]
    assert read_summary(out_dir)["n_rows"] == 4

    highlights_df = reports.highlight_report(spark, out_dir)
    assert set(collect_sorted_tuples(highlights_df, "target_date direction")) == {
        ("20250728", None)
    }


def test_range_is_published_without_highlights(spark, july, out_dir):
    published_df = reports.publish_report(spark, july, out_dir, "20250701-0731")
    assert collect_sorted_tuples(published_df) == collect_sorted_tuples(
        reports.range_report(spark, july, "20250701-0731").fillna("")
    )
    assert {path.name for path in Path(out_dir).glob("[!.]*")} == {
        "report",
        "summary.json",
    }
    assert read_summary(out_dir)["n_rows"] == published_df.count()


def test_invalid_requests_fail_before_writing_output(spark, july, out_dir):
    for spec in ("2025-07-28", "20250701-0732"):
        with pytest.raises(ValueError, match="date spec"):
            reports.publish_single_day_report(spark, july, out_dir, spec)
    with pytest.raises(ValueError, match="more than the limit of 50"):
        reports.publish_report(
            spark, july, out_dir, "20250701-0731", "parquet", max_columns=50
        )
    with pytest.raises(FileNotFoundError, match="published report"):
        reports.highlight_report(spark, out_dir)
    with pytest.raises(FileNotFoundError, match="sheet_rows"):
        reports.highlight_saved_sheets(spark, out_dir)
    assert not Path(out_dir).exists()


def test_report_round_trip_preserves_text(spark, out_dir):
    texts = [
        " padded ",
        'say "hi", ok',
        "a\nb",
        "a\r\nb",
        "cr\r",
        "\\",
        '\\"',
        "#x",
        '""',
        "\t",
        "x" * 300_000,
        "a\0b",
    ]
    rows = [(text, 1.5) for text in texts] + [("", float("nan")), (None, None)]
    write_report(create_local_df(spark, rows, "text string, number double"), out_dir)
    assert collect_sorted_tuples(read_report(spark, out_dir)) == [(None, None)] * 2 + [
        (text, "1.5") for text in sorted(texts)
    ]


def test_pivot_matches_aligning_individual_snapshots(spark, july):
    panel_df = History(spark, july).text_panel(
        JULY_DATES, ("name", "sector", *METRIC_NAMES)
    )
    pivoted_df = pivot_snapshots(
        panel_df, IDENTITY_COLUMNS, METRIC_NAMES, {date: date for date in JULY_DATES}
    )
    aligned_df = align_snapshots(
        [
            suffix_metrics(snapshot_at(panel_df, date), METRIC_NAMES, date)
            for date in JULY_DATES
        ]
    )
    assert pivoted_df.columns == aligned_df.columns and collect_sorted_tuples(
        pivoted_df
    ) == collect_sorted_tuples(aligned_df)


def test_pivot_rejects_duplicate_keys_and_too_many_columns(spark):
    df = create_local_df(
        spark,
        [("a", "20250707", "1")] * 2,
        "code string, target_date string, price string",
    )
    with pytest.raises(PySparkException, match="more than one row per date"):
        pivot_snapshots(df, ["code"], ["price"], {"20250707": "x"}).collect()
    with pytest.raises(ValueError, match="limit of 2"):
        pivot_snapshots(
            df, ["code"], ["price"], {"20250707": "x", "20250714": "y"}, max_columns=2
        )


def test_metric_without_a_label_keeps_its_name(spark):
    wide_df = create_local_df(
        spark, [], "code string, yield_rate_20250707 string, beta_20250707 string"
    )
    assert label_report(wide_df).columns == [
        "コード",
        "予想配当利回り_20250707",
        "beta_20250707",
    ]


def test_report_and_sheet_headers_parse_to_same_layout(spark, awkward):
    sheets_df = read_table(spark, awkward, SHEET_ROWS)
    for row in (
        sheet_headers(sheets_df)
        .join(sheets_df.where("row_no = 1"), "sheet_id")
        .collect()
    ):
        spark_layout = [
            {key: v for key, v in entry.asDict().items() if v is not None}
            for entry in row.layout
        ]
        driver_layout = report_layout([cell or "" for cell in row.cells])
        assert {entry["col_no"]: entry for entry in spark_layout} == {
            entry["col_no"]: entry for entry in driver_layout
        }


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_month_end_report_uses_last_snapshot_of_each_month(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    month_ends_sql = (
        "SELECT max(target_date) AS target_date FROM snapshots GROUP BY target_date[:6]"
    )
    months = sorted(
        (
            date[:6]
            for date in run_sql_with_ctes(month_ends_sql, data_dir)[
                "target_date"
            ].to_pylist()
        ),
        reverse=True,
    )
    expected = {}
    for row in run_sql_with_ctes(
        f"FROM numbers SEMI JOIN ({month_ends_sql}) USING (target_date)", data_dir
    ).to_pylist():
        metric_values = {
            f"{name}_{row['target_date'][:6]}": row[name]
            for name in ("price", "per", "rating")
        }
        expected.setdefault(row["code"], {"code": row["code"]}).update(metric_values)

    report_df = reports.month_end_report(spark, data_dir)
    assert report_df.columns == [
        "code",
        *(f"{name}_{month}" for month in months for name in ("price", "per", "rating")),
    ]
    assert collect_sorted_tuples(report_df) == [
        tuple(map(expected[code].get, report_df.columns)) for code in sorted(expected)
    ]


class TestSavedSheets:
    HEADER = ("コード", "ROE_20240701", "株価_20240708", "メモ5%", "ROE_20240708")

    @pytest.fixture
    def sheets(self, data_dir):
        rows = make_sheet(
            1,
            "2024-07-09",
            list(self.HEADER),
            ["1%", "5%", "6%", "7%", "0.001%"],
            [None, "--%"],
            [],
        )
        return add_rows(
            data_dir,
            sheet_rows=rows + make_sheet(2, "2024-07-09", None, ["1001", "5%"]),
        )

    def test_normalization_changes_only_percent_columns_and_is_idempotent(
        self, spark, sheets, tmp_path
    ):
        first_dir = str(tmp_path / "first")
        second_dir = str(tmp_path / "second")
        reports.normalize_sheet_percents(spark, sheets, first_dir)
        reports.normalize_sheet_percents(spark, first_dir, second_dir)
        assert collect_sorted_tuples(
            read_table(spark, first_dir, SHEET_ROWS), "sheet_id row_no cells"
        ) == [
            (1, 1, list(self.HEADER)),
            (1, 2, ["1%", "0.05", "6%", "7%", "1.0E-5"]),
            (1, 3, [None, "--%"]),
            (1, 4, []),
            (2, 2, ["1001", "5%"]),
        ]
        assert collect_sorted_tuples(
            read_table(spark, second_dir, SHEET_ROWS)
        ) == collect_sorted_tuples(read_table(spark, first_dir, SHEET_ROWS))

    def test_input_sheets_are_never_overwritten(self, spark, sheets):
        with pytest.raises(ValueError, match="must differ"):
            reports.normalize_sheet_percents(spark, sheets, f"file:{sheets}/")

    @pytest.mark.parametrize(
        "job", [reports.highlight_saved_sheets, reports.recover_history_from_sheets]
    )
    def test_headerless_sheets_are_skipped_and_reported(
        self, spark, sheets, out_dir, job
    ):
        assert job(spark, sheets, out_dir).where(col("sheet_id") == 2).isEmpty()
        assert collect_sorted_tuples(
            spark.read.parquet(f"{out_dir}/headerless_sheets")
        ) == [(2, 1)]

    def test_summary_counts_highlight_rules(self, spark, sheets, out_dir):
        reports.highlight_saved_sheets(spark, sheets, out_dir)
        assert read_summary(out_dir) == {"n_rules": 2}


@pytest.mark.parametrize("n_repeats", [1, SKEW_THRESHOLD_ROWS + 1])
def test_recovery_handles_malformed_and_duplicate_cells(
    spark, data_dir, out_dir, n_repeats
):
    # The sheets and their data quality issues are synthetic.
    header = ["コード", "ROE_20240506", "ROE_20240506", "株価_20240599"]
    edge_case_rows = [
        [None, "1"],
        ["", "1"],
        [],
        ["B", "0", "-0.000000001", "5%"],
        ["B ", "", None, "7"],
    ]
    newer_sheet = make_sheet(
        1, "2024-06-02", header, ["A", "2.5%", "0.025"], *edge_case_rows
    )
    older_sheet = make_sheet(
        2,
        "2024-06-01",
        header,
        ["A", "3%", "-", "1,200"],
        *[["C", None, None, "9"]] * n_repeats,
    )
    undated_sheet = [
        row | {"saved_at": None}
        for row in make_sheet(3, "2024-06-03", header, ["A", None, None, "1"])
    ]
    add_rows(
        data_dir,
        sheet_rows=[*newer_sheet, newer_sheet[1], *older_sheet, *undated_sheet],
    )
    assert collect_sorted_tuples(
        reports.recover_history_from_sheets(spark, data_dir, out_dir)
    ) == [
        ("A", "20240506", "roe_s", "0.025", 0.025, 1, 6, 2),
        ("A", "20240599", "price", "1,200", 1200.0, 2, 2, 2),
        ("B", "20240506", "roe_s", "-0.000000001", -1e-9, 1, 2, 1),
        ("B", "20240599", "price", "5%", None, 1, 1, 0),
        ("B ", "20240599", "price", "7", 7.0, 1, 1, 1),
        ("C", "20240599", "price", "9", 9.0, 2, n_repeats, 1),
    ]
    partition_dirs = {
        str(Path(name).parent)
        for name in list_data_files(f"{out_dir}/recovered_history")
    }
    assert partition_dirs == {"target_date=20240506", "target_date=20240599"}
