"""Generators for small synthetic test tables with a high rate of edge cases and malformed data."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta

from support import at

from panelwatch.catalog import (
    FEEDS,
    COLUMN_HEADERS,
    LINK_COLUMNS,
    METRICS,
    RATIOS,
    TABLES,
    Metric,
    Table,
)

STORED_WEEKS = [
    f"{date(2024, 12, 16) + timedelta(weeks=n):%Y%m%d}"
    for n in range(34)
    if n not in (2, 20, 31)
]
NEW_WEEKS = ["20250812", "20250818"]
INVALID_DATES = [
    None,
    "",
    "20250230",
    "2025-07-14",
    "250714",
    "２０２５０７１４",
    "20250714 ",
    "20250714\n",
    "2025071x",
]
CODES = [f"{number:04d}" for number in range(1, 15)] + [
    "130A",
    "130a",
    "0001 ",
    "",
    "１３０",
    "\U0002000b",
    "a,b",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    '"Q" Co., Ltd.',
    "back\\",
    "#1",
    "two\nlines",
    "cr\r\nlf\r",
]
EDGE_CASE_NAMES += ["共通", "\N{IDEOGRAPHIC SPACE}共通"]
SECTORS = ["食品", "食品", "食品", "銀行", "銀行 ", "", None]
EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        "\N{NO-BREAK SPACE}",
        "-",
        "--%",
        "%",
        "NaN",
        "Infinity",
        "1e999",
        "1e999%",
        "1d",
        "1_0",
        "0x1F",
    ),
    *(
        "0",
        "-0",
        "-0.00%",
        "+4",
        "5.",
        ".5",
        "1E1",
        "\t3\n",
        "3\N{IDEOGRAPHIC SPACE}",
        "3\N{LINE SEPARATOR}",
    ),
    *(
        "1,23",
        "1,200",
        "1200",
        "1234,567",
        "1,234.5%",
        "12abc%",
        "1%2%",
        "%5%",
        "5%%",
        "5％",
        "▲3.2%",
        "１２",
        "12.5倍",
    ),
    *(
        "\N{NO-BREAK SPACE}7%\N{IDEOGRAPHIC SPACE}",
        "0.025",
        "2.5%",
        "1.005",
        "-0.001",
        "-3",
        "error " * 400,
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {table.name: _generate_history(rng, table) for table in TABLES}
    return tables | {
        "csv_lines": _generate_lines(rng),
        "sbi_pages": _generate_pages(rng),
        "sheet_rows": _generate_sheets(rng),
    }


def _generate_cell(
    rng: random.Random, metric: Metric, code: str | None = None
) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_CELLS)
    # One stock and one metric stay constant, and the low cardinality makes ties common.
    number = (
        8
        if code == "0002" or metric.name == "forex"
        else rng.choice([7, 8, 8, 8.5, 9, 10])
    )
    return f"{number}%" if metric.percent else str(number)


def _generate_fields(rng: random.Random, table: Table, code: str | None) -> dict:
    defaults = {
        "name": f"会社{code}",
        "sector": SECTORS[sum(map(ord, code or "")) % len(SECTORS)],
    }
    edge_cases = {"name": rng.choice(EDGE_CASE_NAMES), "sector": rng.choice(SECTORS)}
    links = {
        name: rng.choice([None, "", f"https://links.example/{rng.randrange(99)}"])
        for name in LINK_COLUMNS
    }
    attributes = (edge_cases if rng.random() < 0.08 else defaults) | links
    cells = {
        metric.column: _generate_cell(rng, metric, code) for metric in table.metrics
    }
    return {name: attributes[name] for name in table.attributes} | cells


def _generate_history(rng: random.Random, table: Table) -> list[dict]:
    keys = [
        (week, code) for week in STORED_WEEKS for code in CODES if rng.random() < 0.96
    ]
    keys += rng.sample(keys, 60) + [("20250714", "0001")] * 12
    keys += [
        (invalid_date, code)
        for invalid_date in INVALID_DATES
        for code in ("0001", "0001", None)
    ] + [("20250106", None)]
    # Add a date found only in provider tables, and a snapshot with no listed codes.
    keys += (
        [("20250505", "0003"), ("20241202", None)]
        if table.metrics
        else [("20241230", None)]
    )
    rng.shuffle(keys)
    return [
        {"target_date": week, "code": code} | _generate_fields(rng, table, code)
        for week, code in keys
    ]


def _generate_lines(rng: random.Random) -> list[dict]:
    rows = []
    for table in FEEDS:
        names = [
            f"{week}.csv"
            for week in (
                *NEW_WEEKS,
                "20241216",
                "20250505",
                "20250728",
                "20250804",
                "20250231",
            )
        ]
        for name in [*names, "latest.csv", "old/20250812.csv", "20250812.csv.bak"]:
            for hours in rng.sample([0, 1, 48, 49, 96], rng.randint(1, 3)):
                header = ",".join(("code", *table.fields))
                lines = [
                    _generate_line(rng, table, code)
                    for code in rng.choices(CODES, k=rng.choice([0, 30, 30, 30]))
                ]
                lines += [
                    header,
                    f"\N{ZERO WIDTH NO-BREAK SPACE}{header}",
                    "",
                    None,
                    " ",
                    "<html>busy</html>",
                ]
                delivered_at = at("2025-08-11T20:00") + timedelta(hours=hours)
                rows += [
                    {
                        "file_path": f"{table.name}/{name}",
                        "delivered_at": delivered_at,
                        "raw_line": x,
                    }
                    for x in lines
                ]
    return _with_ids_and_duplicates(rng, rows, "line_id")


def _generate_line(rng: random.Random, table: Table, code: str) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting).writerow(
        [code, *_generate_fields(rng, table, code).values()]
    )
    line = buffer.getvalue().removesuffix("\r\n")
    return rng.choice(
        [line] * 16 + [line[: len(line) // 2], f"{line},", f'{line}"', f'x"{line}']
    )


def _generate_pages(rng: random.Random) -> list[dict]:
    templates = [
        "<tr><th>{}</th><td>{}</td></tr>",
        '<TR><TH scope="row"> <b>{}</b>&nbsp;</TH >\n<TD ALIGN=right><FONT>{}</FONT>&nbsp;<BR></TD>',
    ] * 4 + [
        "<tr><th>{}</th><td>{}",
        "<!-- <th>{}</th><td>{}</td> -->",
        "<th>{}</th>x<td>{}</td>",
        "<dt>{}<dd>{}",
    ]
    rows = []
    for _ in range(500):
        cells = (
            rng.choice(templates).format(m.label, _generate_cell(rng, m) or "")
            for m in rng.choices(METRICS[4:13], k=12)
        )
        html = f"<html><table><thead></thead>{''.join(cells)}</table></html>"
        truncated_html = html[: rng.randrange(len(html))]
        rows.append(
            {
                "target_date": rng.choice(
                    [*NEW_WEEKS, "20250804"] * 4 + ["", "20250230", "a/b=c"]
                ),
                "code": rng.choice(["0001"] * 10 + CODES),
                "url": "https://pages.example/",
                "fetched_at": at("2025-08-11T21:00")
                + timedelta(minutes=15 * rng.randrange(40)),
                "http_status": rng.choice([200] * 8 + [None, 404, 429]),
                "html": rng.choice(
                    [html] * 6
                    + [
                        truncated_html,
                        f"<!--{html}",
                        None,
                        "",
                        f"<p>{RATIOS.metrics[0].label}",
                    ]
                ),
            }
        )
    return _with_ids_and_duplicates(rng, rows, "page_id")


def _generate_sheets(rng: random.Random) -> list[dict]:
    invalid_headers = [
        None,
        "",
        "メモ",
        "ROE目標_20240701",
        "roe_20240701",
        "ROE_2024070",
        "ROE_20240701 ",
        "ROE_x_20240701",
    ]
    rows = []
    for sheet_id in range(1, 25):
        dates = ["20240701", "20240708", "20240715", "99999999", "00000000"]
        header = [
            f"{metric.label}_{rng.choice(dates)}"
            for metric in rng.choices(METRICS[:11], k=rng.randrange(30))
        ]
        header += [COLUMN_HEADERS["code"]] * rng.choice([0, 1, 1, 1, 2]) + rng.sample(
            invalid_headers, 3
        )
        rng.shuffle(header)
        body = [
            [
                (
                    rng.choice(CODES[:2] + ["", None])
                    if h == "コード"
                    else _generate_cell(rng, rng.choice(METRICS))
                )
                for h in header
            ]
            for _ in range(rng.randrange(8))
        ]
        body = [
            rng.choice([cells, cells, cells, cells[:5], [], [*cells, "1%"]])
            for cells in body
        ]
        saved_at = at("2024-07-20") + timedelta(days=rng.randrange(3))
        numbered_rows = list(enumerate([header if sheet_id != 3 else [], *body], 1))[
            sheet_id % 8 == 0 :
        ]
        rows += [
            {"sheet_id": sheet_id, "row_no": n, "saved_at": saved_at, "cells": cells}
            for n, cells in numbered_rows
        ]
    return rows


def _with_ids_and_duplicates(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    """Assign sequential IDs, duplicate a sample of the rows and shuffle the result."""
    rows = [row | {id_column: row_id} for row_id, row in enumerate(rows, 1)]
    rows += rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return rows
