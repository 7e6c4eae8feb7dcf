"""Tests for ingestion: stored output, quarantined records and idempotent reruns.

The malformed lines, pages and files in these tests are synthetic.
"""

import csv
import io
import re
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from support import (
    add_rows,
    run_sql_with_ctes,
    make_delivery,
    list_data_files,
    make_page,
    make_records,
    rewritten_folders,
    collect_sorted_tuples,
)

from panelwatch.catalog import LISTINGS, QUOTES, RATIOS, TABLES
from panelwatch.plans import changes, ingest, reports
from panelwatch.runtime import create_local_df
from panelwatch.sources import store
from panelwatch.sources.csv_folder import CsvFolder
from panelwatch.sources.pages import extract_figures
from panelwatch.sources.sqlite import open_sqlite
from panelwatch.sources.tables import read_table


def make_quote_line(code, price):
    return f"{code},食品,{price},,,,,"


def make_roe_page(text):
    return f"<table><tr><th>ROE</th><td>{text}</td></tr></table>"


class TestWeeklyFiles:
    def test_quarantines_invalid_lines_with_reason(self, spark, data_dir, out_dir):
        lines = [
            make_quote_line("0001", '"1,200"'),
            "code,sector",
            "",
            None,
            '0002,"食品,1',
            "0003,食品",
            make_quote_line("", 5),
        ]
        rows = make_delivery("nikkei_reports/20250812.csv", "2025-08-12", *lines)
        add_rows(
            data_dir,
            csv_lines=rows
            + make_delivery(
                "nikkei_reports/20250832.csv",
                "2025-08-12",
                make_quote_line("0004", 1),
                "",
            ),
        )
        assert collect_sorted_tuples(
            ingest.load_weekly_csv(spark, data_dir, out_dir), "code price per"
        ) == [("0001", "1,200", None)]
        assert collect_sorted_tuples(
            spark.read.parquet(f"{out_dir}/quarantine/csv_lines"),
            "line_id reason raw_line",
        ) == [
            (5, "broken_quoting", lines[4]),
            (6, "wrong_field_count", lines[5]),
            (7, "missing_code", lines[6]),
            (8, "bad_path", make_quote_line("0004", 1)),
        ]

    def test_reload_overwrites_only_its_partition_and_keeps_latest_valid_delivery(
        self, spark, tmp_path, out_dir
    ):
        rows = [("20250707", "A", "1"), ("20250714", "A", "2"), ("20250230", "A", "3")]
        existing_records = make_records("target_date code price", *rows)
        ingest.store_weekly_snapshots(
            spark,
            add_rows(tmp_path / "start", nikkei_reports=existing_records),
            out_dir,
        )
        assert collect_sorted_tuples(
            spark.read.parquet(f"{out_dir}/quarantine/nikkei_reports"), "price reason"
        ) == [("3", "bad_date")]
        files_before = list_data_files(f"{out_dir}/nikkei_reports.parquet")

        for name, day, line in [
            ("new", 20, make_quote_line("B", 5)),
            ("old", 15, make_quote_line("C", 4)),
            ("broken", 25, "<html>"),
        ]:
            lines = make_delivery("nikkei_reports/20250714.csv", f"2025-07-{day}", line)
            result_df = ingest.store_weekly_snapshots(
                spark, add_rows(tmp_path / name, csv_lines=lines), out_dir
            )
            assert collect_sorted_tuples(
                result_df, "target_date code price origin"
            ) == [
                ("20250707", "A", "1", "stored"),
                ("20250714", "B", "5", "delivered"),
            ]
        assert rewritten_folders(
            files_before, list_data_files(f"{out_dir}/nikkei_reports.parquet")
        ) == {"target_date=20250714"}

    def test_merge_preserves_previously_merged_weeks(self, spark, tmp_path, out_dir):
        for run, (week, code) in enumerate(
            [("20250812", "A"), ("20250818", "B"), ("20250818", "C")]
        ):
            lines = make_delivery(
                f"consensus_url/{week}.csv", "2025-08-20", f"{code},Name,,,"
            )
            merged_df = ingest.merge_weekly_deliveries(
                spark, add_rows(tmp_path / str(run), csv_lines=lines), out_dir
            )
        assert collect_sorted_tuples(merged_df, "target_date code") == [
            ("20250812", "A"),
            ("20250818", "C"),
        ]

    @pytest.mark.parametrize(
        ("encoding", "codec"), [("utf-8", "utf-8-sig"), ("windows-31j", "cp932")]
    )
    def test_derives_target_date_from_file_name(self, spark, tmp_path, encoding, codec):
        (tmp_path / QUOTES.name).mkdir()
        text = "\r\n".join(["code,sector", make_quote_line("0001", '"1,200"'), "cut"])
        (tmp_path / QUOTES.name / "20250812.csv").write_bytes(text.encode(codec))
        loaded_df = ingest.load_csv_files(spark, str(tmp_path), encoding=encoding)
        assert collect_sorted_tuples(loaded_df, "target_date code sector price") == [
            ("20250812", "0001", "食品", "1,200")
        ]

    def test_quarantines_undecodable_lines_with_file_path(
        self, spark, tmp_path, out_dir
    ):
        (table_dir := tmp_path / "in" / QUOTES.name).mkdir(parents=True)
        (table_dir / "20250812.csv").write_bytes(
            make_quote_line("0001", 1).encode("cp932")
        )
        assert ingest.load_csv_files(spark, str(table_dir.parent), out_dir).isEmpty()
        quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/csv_lines")
        assert collect_sorted_tuples(quarantined_df, "file_path reason") == [
            ("nikkei_reports/20250812.csv", "undecodable")
        ]

    def test_line_ids_increase_monotonically_across_file_splits(self, spark, tmp_path):
        (tmp_path / QUOTES.name).mkdir()
        (tmp_path / QUOTES.name / "20250812.csv").write_text(
            "\n".join(map(str, range(3_000)))
        )
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
        lines = collect_sorted_tuples(
            CsvFolder(session, str(tmp_path)).lines(), "line_id raw_line"
        )
        assert [int(text) for _, text in lines] == list(range(3_000)) and len(
            dict(lines)
        ) == 3_000


class TestPages:
    def test_extracts_closed_cell_immediately_after_first_matching_header(self, spark):
        cases = {
            '<TH class="k"> <b>R</b>OE&nbsp;</TH >\n<TD title="a>b"><i>8.1%</i>&nbsp;<br></TD>': "8.1%",
            "<th>ROE（予想）</th><td>1%</td><th>ROE</th><td>2%</td><th>ROE</th><td>3%</td>": "2%",
            "<!-- <th>ROE</th><td>1%</td> --><thead><th>ROE</th><!-- x --><td>&lt;2%</td>": "&lt;2%",
            "<th>unclosed<th>ROE</th><td><0.1%</td>": "<0.1%",
            "<th>ROE</th><td> </td><th>ROE</th><td>3%</td>": None,
            "<th>ROE</th><td>1%<tr><th>ROA</th><td>2%</td>": None,
            "<th>ROE</th><th>ROA</th><td>2%</td>": None,
            "<th>ROE</th>note<td>2%</td>": None,
            "<!-- <th>ROE</th><td>1%</td>": None,
            "<th>roe</th><td>1%</td>": None,
            "<th>ROE</th><td>1%</t": None,
            '<th title="PBR<1">ROE</th><td>5%</td>': "5%",
            '<th>ROE</th><td title = "a>b">5%</td>': "5%",
            "<th>ROE</th><td><span title=\"x<y\" alt='<td>'>5%</span></td>": "5%",
            '<p class="lost>x</p><th>ROE</th><td class="b">5%</td>': "5%",
            "<th" + ' a=" <th"' * 20_000 + make_roe_page("4%"): "4%",
            "<th <" * 100_000 + make_roe_page("4%"): "4%",
            None: None,
        }
        pages_df = create_local_df(spark, enumerate(cases), "n int, html string")
        assert collect_sorted_tuples(extract_figures(pages_df), "n roe") == list(
            enumerate(cases.values())
        )

    def test_upsert_applies_newer_fetch_and_preserves_other_rows(
        self, spark, tmp_path, out_dir
    ):
        rows = [
            ("20250728", "A", "1%"),
            ("20250804", "A", "2%"),
            ("20250804", "B", "3%"),
        ]
        existing_records = make_records("target_date code roe", *rows)
        first_batch = [
            make_page("20250804", "C", "2025-08-05", make_roe_page("4%")),
            make_page("20250804", "B", "2025-08-05", None, None),
        ]
        ingest.upsert_scraped_reports(
            spark,
            add_rows(
                tmp_path / "1", sbi_reports=existing_records, sbi_pages=first_batch
            ),
            out_dir,
        )
        assert collect_sorted_tuples(
            spark.read.parquet(f"{out_dir}/quarantine/sbi_pages"), "code reason"
        ) == [("B", "timeout")]
        files_before = list_data_files(f"{out_dir}/sbi_reports.parquet")

        second_batch = [
            make_page("20250804", "A", "2025-08-06", make_roe_page("5%")),
            make_page("20250804", "C", "2025-08-04", make_roe_page("0%")),
        ]
        second_batch_dir = add_rows(tmp_path / "2", sbi_pages=second_batch)
        for _ in range(2):
            assert collect_sorted_tuples(
                ingest.upsert_scraped_reports(spark, second_batch_dir, out_dir),
                "target_date code roe action",
            ) == [
                ("20250728", "A", "1%", "kept"),
                ("20250804", "A", "5%", "updated"),
                ("20250804", "B", "3%", "kept"),
                ("20250804", "C", "4%", "inserted"),
            ]
        assert rewritten_folders(
            files_before, list_data_files(f"{out_dir}/sbi_reports.parquet")
        ) == {"target_date=20250804"}


def test_next_run_completes_interrupted_partition_swap(spark, out_dir, monkeypatch):
    df = create_local_df(
        spark, [("20250707", "A"), ("20250707", "B")], "target_date string, code string"
    )
    store.overwrite_partitioned_table(df, out_dir)

    def delete_partition_and_fail(*_):
        store.overwrite_date_partitions(df.limit(0), out_dir, ["20250707"])
        raise OSError("stopped midway")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="midway"):
        patch.setattr(store, "replace_partitions", delete_partition_and_fail)
        store.rewrite_partitions(
            spark, out_dir, df.schema, lambda existing_df: existing_df
        )
    assert collect_sorted_tuples(
        store.rewrite_partitions(
            spark, out_dir, df.schema, lambda existing_df: existing_df
        )
    ) == collect_sorted_tuples(df)


def test_weekly_refresh_after_failure_matches_clean_run(
    spark, awkward, tmp_path, remote, monkeypatch
):
    def refresh_and_collect(output_dir):
        changed_rows = collect_sorted_tuples(
            ingest.weekly_refresh(spark, awkward, output_dir)
        )
        return changed_rows, [
            collect_sorted_tuples(read_table(spark, output_dir, table))
            for table in TABLES
        ]

    def simulate_failure(*_):
        raise OSError("stopped")

    restart_dir = str(tmp_path / "restarted")
    for stage in (
        "ingest.scraped_pages.rewrite_partitions",
        "reports.publishing.read_report",
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(f"panelwatch.plans.{stage}", simulate_failure)
            ingest.weekly_refresh(spark, awkward, restart_dir)
    assert refresh_and_collect(restart_dir) == refresh_and_collect(f"{remote}/clean")
    assert max(
        collect_sorted_tuples(
            reports.snapshot_calendar(spark, restart_dir), "target_date"
        )
    ) == ("20250818",)


def test_highlight_refresh_matches_full_rebuild_and_rewrites_two_partitions(
    spark, tmp_path, out_dir
):
    weeks = ["20250630", "20250707", "20250714", "20250722", "20250728"]

    def write_price_history(name, prices):
        quotes = [
            {"target_date": week, "code": "A", "sector": "食品", "price": p}
            for week, p in zip(weeks, prices)
        ]
        listings = [{"target_date": week, "code": "A"} for week in weeks]
        return add_rows(tmp_path / name, consensus_url=listings, nikkei_reports=quotes)

    data_dir = write_price_history("stored", "12345")
    assert changes.refresh_changes_after_reload(spark, data_dir, out_dir).isEmpty()
    files_before = list_data_files(f"{out_dir}/quote_highlights")

    add_rows(
        data_dir,
        csv_lines=make_delivery(
            "nikkei_reports/20250714.csv", "2025-08-01", make_quote_line("A", 4)
        ),
    )
    revised_df = changes.refresh_changes_after_reload(spark, data_dir, out_dir)
    assert collect_sorted_tuples(revised_df) == [("A", "price", "20250722", "up", None)]
    rebuilt_df = changes.change_history(spark, write_price_history("restated", "12445"))
    refreshed_df = (
        spark.read.schema(rebuilt_df.schema)
        .parquet(f"{out_dir}/quote_highlights")
        .select(*rebuilt_df.columns)
    )
    assert collect_sorted_tuples(refreshed_df) == collect_sorted_tuples(rebuilt_df)
    rewritten_partitions = rewritten_folders(
        files_before, list_data_files(f"{out_dir}/quote_highlights")
    )
    assert rewritten_partitions == {"target_date=20250714", "target_date=20250722"}

    next_week = {"target_date": "20250804", "code": "A"}
    add_rows(
        data_dir,
        consensus_url=[next_week],
        nikkei_reports=[next_week | {"sector": "食品", "price": "1"}],
    )
    changes.refresh_changes_after_reload(spark, data_dir, out_dir)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/quote_highlights/target_date=20250804"),
        "direction",
    ) == [("down",)]


class TestArchives:
    def test_backfill_matches_sequential_csv_parsing(self, spark, sample):
        expected = {}
        for file in run_sql_with_ctes(
            "FROM archive_files ORDER BY file_id", sample
        ).to_pylist():
            if date_match := re.search(r"/(202408[0-2]\d)\.csv$", file["file_path"]):
                text = file["content"].decode(
                    file["text_encoding"].replace("windows-31j", "cp932")
                )
                for fields in list(
                    csv.reader(io.StringIO(text, newline=""), strict=True)
                )[1:]:
                    if len(fields) == 9 and fields[0]:
                        values = (field or None for field in fields)
                        expected[date_match[1], fields[0]] = (
                            date_match[1],
                            *values,
                            file["file_id"],
                        )
        assert collect_sorted_tuples(ingest.backfill_archive_files(spark, sample)) == [
            expected[key] for key in sorted(expected)
        ]

    def test_quarantines_invalid_files_and_records(self, spark, data_dir, out_dir):
        csv_text = 'code\r\nA,"㈱one\r\ntwo",,1,,,,,\r\n\r\nB,b,,1,,,,,\nB,b,,2,,,,,\n,x,,,,,,,\nC,short'
        files = make_records(
            "file_path text_encoding content",
            (
                "a/20240805.csv",
                "utf-8",
                '"code"\nB,old,,0,,,,,\nD,d,,4,,,,,'.encode("utf-8-sig"),
            ),
            ("b/20240805.csv", "windows-31j", csv_text.encode("cp932")),
            ("c/20240805.csv", "utf-8", csv_text.encode("cp932")),
            ("d/20240805.csv", None, b"code\nA,a,,9,,,,,"),
            ("e/20240805.csv", "utf-8", b'code\nA,a,,9,,,,,\nB,"b'),
            ("f/x20240805.csv", "utf-8", b"code\nA,a,,9,,,,,"),
            ("g/20240805.csv", "utf-8", b""),
        )
        add_rows(data_dir, archive_files=files)
        for _ in range(2):
            stored_rows = collect_sorted_tuples(
                ingest.backfill_archive_files(spark, data_dir, out_dir),
                "code name price file_id",
            )
            assert stored_rows == [
                ("A", "㈱one\r\ntwo", "1", 2),
                ("B", "b", "2", 2),
                ("D", "d", "4", 1),
            ]
        assert collect_sorted_tuples(
            spark.read.parquet(f"{out_dir}/quarantine/archive_files"), "file_id reason"
        ) == [
            (2, "missing_code"),
            (2, "wrong_field_count"),
            (3, "undecodable"),
            (4, "unknown_encoding"),
            (5, "broken_quoting"),
            (6, "bad_file_name"),
        ]


class TestSqlite:
    @staticmethod
    def database(path, prices=(), change=""):
        """Create a database with no ID columns or column types, and insert quotes at the given (possibly sparse) rowids."""
        with closing(sqlite3.connect(path)) as conn, conn:
            for table in TABLES:
                conn.execute(
                    f"CREATE TABLE {table.name} (target_date, code, {', '.join(table.fields)})"
                )
            insert_sql = "INSERT INTO nikkei_reports (rowid, target_date, code, price) VALUES (?, 20250707, '0001', ?)"
            conn.executemany(insert_sql, prices)
            conn.execute(change)
        return str(path)

    @pytest.mark.parametrize("mounted", [True, False])
    def test_every_row_is_read_once_as_text(self, spark, tmp_path, remote, mounted):
        prices = [
            (-5, None),
            (1, ""),
            (2, " 1,200 "),
            (3, 7),
            (10**15, 2.5),
            (10**15 + 1, "算出\0不可"),
        ]
        paths = [
            self.database(tmp_path / "a #1 株%.db", prices[:5]),
            self.database(tmp_path / "b.db", prices[5:]),
        ]
        original_bytes = [Path(path).read_bytes() for path in paths]
        source = open_sqlite(
            spark,
            paths if mounted else [remote],
            [QUOTES, LISTINGS],
            "rowid",
            rows_per_range=2,
        )
        expected = [
            (row_id, "20250707", "0001", price if price is None else str(price))
            for row_id, price in prices
        ]
        assert (
            collect_sorted_tuples(source.read(QUOTES), "row_id target_date code price")
            == expected
        )
        assert source.read(LISTINGS).isEmpty()
        assert source.row_counts == {QUOTES.name: 6, LISTINGS.name: 0}
        assert [Path(path).read_bytes() for path in paths] == original_bytes

    def test_remote_file_is_copied_in_blocks_and_read_in_ranges(
        self, spark, tmp_path, remote
    ):
        original_path = Path(
            self.database(tmp_path / "a,[1].db", [(n, "9" * 50) for n in range(5_000)])
        )
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_conf.set("mapreduce.input.fileinputformat.split.maxsize", "100000")
        try:
            source = open_sqlite(
                spark,
                [remote],
                [QUOTES],
                "rowid",
                1_000,
                mount_dir=str(tmp_path / "mount"),
            )
        finally:
            hadoop_conf.unset("mapreduce.input.fileinputformat.split.maxsize")
        (copy_path,) = (tmp_path / "mount").rglob("*.db")
        assert copy_path.read_bytes() == original_path.read_bytes()
        assert (
            source.range_counts == {QUOTES.name: 5}
            and source.read(QUOTES).count() == 5_000
        )
        with pytest.raises(ValueError, match="mount_dir"):
            open_sqlite(spark, [remote], [QUOTES], mount_dir=remote)

    def test_import_creates_readable_data_directory(self, spark, tmp_path, out_dir):
        ingest.import_sqlite_files(
            spark, [self.database(tmp_path / "a.db", [(1, "10")])], out_dir, "rowid"
        )
        assert collect_sorted_tuples(
            read_table(spark, out_dir, QUOTES), "code price"
        ) == [("0001", "10")]
        assert read_table(spark, out_dir, RATIOS).isEmpty()

    @pytest.mark.parametrize(
        ("change", "message"),
        [
            ("DROP TABLE sbi_reports", "no such table: sbi_reports"),
            ("ALTER TABLE sbi_reports DROP roa", "no such column: roa"),
        ],
    )
    def test_missing_table_or_column_fails_before_writing(
        self, spark, tmp_path, out_dir, change, message
    ):
        paths = [
            self.database(tmp_path / "good.db"),
            self.database(tmp_path / "bad.db", change=change),
        ]
        with pytest.raises(ValueError, match=f"bad.db: {message}"):
            ingest.import_sqlite_files(spark, paths, out_dir, "rowid")
        assert not Path(out_dir).exists()

    def test_missing_file_error_includes_file_name(self, spark, tmp_path):
        with pytest.raises(AnalysisException, match="absent.db"):
            ingest.import_sqlite_files(spark, [str(tmp_path / "absent.db")])
