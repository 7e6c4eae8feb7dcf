"""Reruns ingest all new data, process nothing else, and produce the same result as a fresh run.

The malformed lines and files in these tests are synthetic.
"""

import csv
import shutil
from pathlib import Path

import pytest
from support import (
    add_rows,
    make_delivery,
    list_data_files,
    make_page,
    make_records,
    rewritten_folders,
    collect_sorted_tuples,
)

from panelwatch.catalog import FEEDS, TABLES
from panelwatch.operators.gather import SKEW_THRESHOLD_ROWS
from panelwatch.plans import changes, ingest
from panelwatch.plans.ingest import scraped_pages, weekly_files
from panelwatch.sources import csv_folder
from panelwatch.sources.tables import read_table


@pytest.fixture
def growing(awkward, data_dir):
    """Return a copy of the edge-case dataset that a test can append to."""
    return shutil.copytree(awkward, data_dir)


def read_stored_tables(spark, directory, tables=TABLES):
    stored = [
        collect_sorted_tuples(read_table(spark, directory, table)) for table in tables
    ]
    assert all(
        len({row[0] for row in rows}) == len(rows) for rows in stored
    ), "row ids repeat"
    return stored


def rewritten_dates(files_before, directory):
    return {
        name
        for name in rewritten_folders(files_before, list_data_files(directory))
        if ".parquet/" in name
    }


def test_weekly_rerun_ingests_late_rows_and_rewrites_only_affected_partitions(
    spark, growing, out_dir, tmp_path, monkeypatch
):
    def track_row_counts(parse):
        return lambda df: parsed_counts.append(df.count()) or parse(df)

    def run_and_collect(directory):
        cells = collect_sorted_tuples(ingest.weekly_refresh(spark, growing, directory))
        quarantined = [
            collect_sorted_tuples(spark.read.parquet(str(path)))
            for path in sorted(Path(directory, "quarantine").iterdir())
        ]
        return cells, read_stored_tables(spark, directory), quarantined

    ingest.weekly_refresh(spark, growing, out_dir)
    files_before = list_data_files(out_dir)
    parsed_counts = []
    with monkeypatch.context() as patch:
        patch.setattr(
            scraped_pages,
            "extract_figures",
            track_row_counts(scraped_pages.extract_figures),
        )
        patch.setattr(
            weekly_files, "with_reasons", track_row_counts(weekly_files.with_reasons)
        )
        ingest.weekly_refresh(spark, growing, out_dir)
    assert parsed_counts == [0, 0] and not rewritten_dates(files_before, out_dir)

    add_rows(
        growing,
        consensus_url=make_records(
            "target_date code", ("20250825", "N"), ("20250901", "N"), ("2025", "N")
        ),
        nikkei_reports=make_records(
            "target_date code price",
            *(("20250825", "N", "4"), ("20250901", "N", "9")),
            *(
                ("20250714", "0001", "0.5"),
                ("20250812", "0001", "a delivery owns this date"),
            ),
        ),
        sbi_reports=make_records("target_date code roe", ("20250714", "0001", "1%")),
        sbi_pages=[make_page("20250825", "N", "2025-08-26", "<th>ROE</th><td>2%</td>")],
        csv_lines=make_delivery(
            "moneyworld_reports/20250707.csv", "2025-08-27", "0001" + ",5" * 14, "cut"
        ),
    )
    rerun_result = run_and_collect(out_dir)
    assert rerun_result == run_and_collect(str(tmp_path / "fresh"))
    assert (
        "N",
        None,
        None,
        "price",
        "20250901",
        "20250825",
        9.0,
        4.0,
        "up",
        "#f4cccc",
    ) in rerun_result[0]
    assert {
        name.replace(".parquet/target_date=", " ")
        for name in rewritten_dates(files_before, out_dir)
    } == {
        *(
            "consensus_url 20250825",
            "consensus_url 20250901",
            "moneyworld_reports 20250707",
        ),
        *(
            "nikkei_reports 20250714",
            "nikkei_reports 20250825",
            "nikkei_reports 20250901",
        ),
        *("sbi_reports 20250714", "sbi_reports 20250825"),
    }


@pytest.mark.parametrize(
    "job", [ingest.store_weekly_snapshots, ingest.upsert_scraped_reports]
)
def test_rerun_ingests_correction_and_new_week(spark, data_dir, out_dir, job):
    def add_history(*rows, **other_tables):
        history = make_records("target_date code roe", *rows)
        return add_rows(
            data_dir, nikkei_reports=history, sbi_reports=history, **other_tables
        )

    pages = [make_page("20250707", "B", "2025-07-08", "<th>ROE</th><td>9%</td>")]
    job(spark, add_history(("20250707", "A", "1%"), sbi_pages=pages), out_dir)
    rerun_df = job(
        spark,
        add_history(
            ("20250707", "A", "2%"), ("20250707", "B", "9%"), ("20250714", "A", "3%")
        ),
        out_dir,
    )
    assert collect_sorted_tuples(rerun_df, "code roe") == [
        ("A", "2%"),
        ("A", "3%"),
        ("B", "9%"),
    ]
    assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(
        job(spark, data_dir)
    )


def test_highlight_refresh_includes_late_quotes_and_listings(spark, data_dir, out_dir):
    weeks = ["20250630", "20250707", "20250714", "20250722", "20250728"]
    quotes = make_records(
        "code target_date price",
        *(("A", week, price) for week, price in zip(weeks, "12345")),
    )
    add_rows(
        data_dir,
        consensus_url=[{"code": "A", "target_date": week} for week in weeks],
        nikkei_reports=quotes,
    )
    changes.refresh_changes_after_reload(spark, data_dir, out_dir)
    files_before = list_data_files(out_dir)
    changes.refresh_changes_after_reload(spark, data_dir, out_dir)
    assert list_data_files(out_dir) == files_before

    renamed_listing = {"code": "A", "target_date": "20250728", "name": "New"}
    add_rows(
        data_dir,
        consensus_url=[renamed_listing],
        nikkei_reports=[quotes[1] | {"price": "0.5"}],
    )
    changes.refresh_changes_after_reload(spark, data_dir, out_dir)
    rebuilt_df = changes.change_history(spark, data_dir)
    refreshed_df = (
        spark.read.schema(rebuilt_df.schema)
        .parquet(f"{out_dir}/quote_highlights")
        .select(*rebuilt_df.columns)
    )
    assert collect_sorted_tuples(refreshed_df) == collect_sorted_tuples(rebuilt_df)
    assert collect_sorted_tuples(refreshed_df, "target_date direction") == [
        ("20250707", "down"),
        ("20250714", "up"),
        ("20250722", "up"),
    ]


class TestCsvFolder:
    @staticmethod
    def write(root, name, *lines):
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            b"".join(
                (line if isinstance(line, bytes) else line.encode()) + b"\r\n"
                for line in lines
            )
        )

    def test_publishes_report_from_csv_files(self, spark, tmp_path, remote, out_dir):
        root = tmp_path / "in box"
        listing_lines = [
            "code,name",
            'A,"cut',
            "B,b,,,",
            'C,"two\r\n\nlines",,,',
            "D,食品,,,".encode("cp932"),
            'E,"e,,,',
        ]
        self.write(root, "20250812T0600Z/consensus_url/20250812.csv", *listing_lines)
        self.write(
            root,
            "20250812T0600Z/nikkei_reports/20250812.csv",
            "B,,1,,,,,",
            "B,,2,,,,,",
            "C,,3,,,,,",
        )
        self.write(root, "notes.txt", "B,b,,,")
        initial_df = ingest.report_from_csv_folder(spark, f"{remote}/in box", out_dir)
        assert collect_sorted_tuples(initial_df, "code name price rating") == [
            ("B", "b", "2", ""),
            ("C", "two\r\n\nlines", "3", ""),
        ]
        assert collect_sorted_tuples(
            spark.read.parquet(f"{out_dir}/quarantine/csv_lines"),
            "file_path reason raw_line undecoded",
        ) == [
            ("consensus_url/20250812.csv", "broken_quoting", 'A,"cut', None),
            ("consensus_url/20250812.csv", "broken_quoting", 'E,"e,,,', None),
            (
                "consensus_url/20250812.csv",
                "undecodable",
                None,
                listing_lines[4] + b"\r",
            ),
            ("notes.txt", "bad_path", "B,b,,,", None),
        ]

        files_before = list_data_files(out_dir)
        self.write(root, "20250819T0600Z/consensus_url/20250818.csv", "B,b,,,link")
        self.write(root, "20250819T0600Z/nikkei_reports/20250812.csv", "B,,7,,,,,")
        output_dirs = [out_dir, str(tmp_path / "fresh")]
        rerun_df, fresh_df = (
            ingest.report_from_csv_folder(spark, f"{remote}/in box", directory)
            for directory in output_dirs
        )
        assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(fresh_df)
        assert collect_sorted_tuples(
            rerun_df.filter("code = 'B'"), "target_date price sbiurl"
        ) == [
            ("20250812", "7", "link"),
            ("20250818", "", "link"),
        ]
        assert read_stored_tables(spark, out_dir, FEEDS) == read_stored_tables(
            spark, output_dirs[1], FEEDS
        )
        assert len(rewritten_dates(files_before, out_dir)) == 2
        with next(Path(out_dir, "report").glob("part-*")).open(
            encoding="utf-8"
        ) as report:
            assert next(csv.reader(report))[:5] == [
                "日付",
                "コード",
                "企業名",
                "セクター",
                "株価_20250818",
            ]

    def test_weekly_refresh_merges_csv_folder_into_history(
        self, spark, tmp_path, data_dir, out_dir
    ):
        existing_key = {"target_date": "20250804", "code": "A"}
        add_rows(
            data_dir,
            consensus_url=[existing_key],
            nikkei_reports=[existing_key | {"price": "1"}],
        )
        self.write(tmp_path / "in", "consensus_url/20250812.csv", "A,,,,")
        self.write(tmp_path / "in", "nikkei_reports/20250812.csv", "A,,2,,,,,")
        cells_df = ingest.weekly_refresh(
            spark, data_dir, out_dir, csv_dir=str(tmp_path / "in")
        )
        assert collect_sorted_tuples(cells_df, "target_date metric direction") == [
            ("20250812", "price", "up")
        ]

        files_before = list_data_files(out_dir)
        self.write(tmp_path / "in", "consensus_url/20250812.csv", "A,Renamed,,,")
        assert ingest.weekly_refresh(
            spark, data_dir, out_dir, csv_dir=str(tmp_path / "in")
        ).isEmpty()
        assert rewritten_dates(files_before, out_dir) == {
            "consensus_url.parquet/target_date=20250812"
        }

    def test_records_are_numbered_and_reassembled_across_splits_and_segments(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(csv_folder, "_SEGMENT_LINES", 64)
        lines = [
            f'{n},"a\n""b""\nc",,"d\ne",' if n % 3 else f"{n},plain,,,"
            for n in range(600)
        ]
        for week in ("20250812", "20250818"):
            self.write(tmp_path, f"20250819T0600Z/consensus_url/{week}.csv", *lines)
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
        actual = collect_sorted_tuples(
            csv_folder.CsvFolder(session, str(tmp_path)).lines(), "line_id raw_line"
        )
        assert [text for _, text in actual] == lines * 2 and len(dict(actual)) == 1_200

    def test_long_records_are_reassembled_and_unmatched_quotes_do_not_merge_lines(
        self, spark, tmp_path
    ):
        long_records = [
            f'{n},"' + "\r\n".join(['a ""b""'] * n) + '",,,' for n in (100, 101, 10_000)
        ]
        malformed_lines = ['A,"cut', *["note"] * 200, "B,b,,,", 'end",,,']
        lines = [
            'C,"cut',
            *long_records,
            *malformed_lines,
            'D,"never closed',
            *["note"] * 200,
        ]
        self.write(tmp_path, "consensus_url/20250812.csv", *lines)
        self.write(tmp_path, "consensus_url/20250818.csv", 'end",,,')
        actual = collect_sorted_tuples(
            csv_folder.CsvFolder(spark, str(tmp_path)).lines(), "line_id raw_line"
        )
        assert len(actual) == len(lines) + 1
        assert [text for _, text in actual] == [*lines, 'end",,,']


def test_repair_stores_fixed_keys_and_reports_outcomes(spark, data_dir, out_dir):
    keys = [
        ("20250707", "130A"),
        ("2025-07-07", " １３０ａ"),
        ("250707", "0007.0"),
        ("20250707", "0007"),
    ]
    keys += [("20250714", "7.0.0"), ("20250230", "A"), ("20250707", ".0")]
    add_rows(data_dir, nikkei_reports=make_records("target_date code", *keys))
    assert collect_sorted_tuples(
        ingest.repair_history_keys(spark, data_dir, out_dir),
        "row_id fixed_date fixed_code outcome",
    ) == [
        (2, "20250707", "130A", "replaces"),
        (3, "20250707", "0007", "superseded"),
        (5, "20250714", "7.0", "restored"),
        (6, None, "A", "unusable"),
        (7, "20250707", None, "unusable"),
    ]
    assert collect_sorted_tuples(
        read_table(spark, out_dir, TABLES[1]), "row_id code"
    ) == [(2, "130A"), (4, "0007"), (5, "7.0")]
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/nikkei_reports")
    assert collect_sorted_tuples(quarantined_df, "row_id reason") == [
        (6, "bad_date"),
        (7, "missing_code"),
    ]


@pytest.mark.parametrize("n_repeats", [1, SKEW_THRESHOLD_ROWS + 1])
def test_repair_deduplicates_keys_and_ids_without_merging_rows(
    spark, data_dir, out_dir, n_repeats
):
    # The malformed keys are synthetic.
    malformed_rows = [
        (1, "250707", "hot", "1"),
        (2, None, "HOT", "2"),
        (3, "20250707", None, "3"),
        (4, "250714", "a", "4"),
    ]
    duplicate_rows = [(10 + n, "20250707", "HOT", "5") for n in range(n_repeats)]
    last_row_id = 10 + n_repeats
    quotes = make_records(
        "row_id target_date code price",
        (last_row_id, "2025-07-07", "HOT", None),
        *malformed_rows,
        *malformed_rows[2:],
        *duplicate_rows,
    )
    add_rows(data_dir, nikkei_reports=quotes)
    assert collect_sorted_tuples(
        ingest.repair_history_keys(spark, data_dir, out_dir), "row_id outcome"
    ) == [
        (1, "superseded"),
        (2, "unusable"),
        *[(3, "unusable")] * 2,
        *[(4, "restored")] * 2,
        (last_row_id, "replaces"),
    ]
    stored = collect_sorted_tuples(
        read_table(spark, out_dir, TABLES[1]), "row_id target_date code price"
    )
    assert stored == [(4, "20250714", "A", "4"), (last_row_id, "20250707", "HOT", None)]
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/nikkei_reports")
    assert collect_sorted_tuples(quarantined_df, "row_id reason") == [
        (2, "bad_date"),
        (3, "missing_code"),
    ]
