"""Parsing of archived quotes: many small CSV files, each stored as one binary row with a declared encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode_outer, regexp_extract, when

from panelwatch.catalog import QUOTES
from panelwatch.functions.dates import is_valid_date
from panelwatch.functions.encodings import CODECS, decode_text
from panelwatch.functions.records import (
    has_sound_quoting,
    is_valid_record,
    named_fields,
    record_error_reason,
    split_fields,
    split_records,
)

ARCHIVE_FIELDS = ("code", "name", *QUOTES.fields)


def parse_archive_records(files: DataFrame) -> DataFrame:
    """Return one row per CSV record, excluding headers, plus one row with a null record per unreadable file.

    Columns: ``file_id``, ``file_path``, ``target_date``, ``record_no``, ``record`` and an error ``reason``
    that is null for valid records.
    """
    encoding = col("text_encoding")
    record = col("record")
    decoded = files.withColumns(
        {
            "target_date": regexp_extract("file_path", r"(?:\A|/)(\d{8})\.csv\z", 1),
            "text": decode_text(col("content"), encoding),
        }
    )
    validated = decoded.withColumn(
        "file_fault",
        when(~is_valid_date(col("target_date")), "bad_file_name")
        .when(encoding.isNull() | ~encoding.isin(*CODECS), "unknown_encoding")
        .when(col("text").isNull(), "undecodable")
        .when(~has_sound_quoting(col("text")), "broken_quoting"),
    )
    is_readable = col("file_fault").isNull()
    records = validated.select(
        "*",
        posexplode_outer(when(is_readable, split_records(col("text")))).alias(
            "record_no", "record"
        ),
    )
    reason = coalesce(
        "file_fault",
        when(
            ~is_valid_record(record, len(ARCHIVE_FIELDS)), record_error_reason(record)
        ),
    )
    return records.filter(~is_readable | (col("record_no") > 0)).select(
        "file_id",
        "file_path",
        "target_date",
        "record_no",
        "record",
        reason.alias("reason"),
    )


def archive_rows(records: DataFrame) -> DataFrame:
    """Split valid records into the nine string columns, keeping ``target_date``, ``file_id`` and ``record_no``."""
    parsed = records.withColumn("fields", split_fields(col("record")))
    return parsed.select(
        "target_date",
        *named_fields(col("fields"), ARCHIVE_FIELDS),
        "file_id",
        "record_no",
    )
