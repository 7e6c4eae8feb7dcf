"""Strict RFC 4180 CSV validation and splitting.

Spark's CSV parser silently repairs malformed quoting, which shifts values into the wrong columns.
These expressions distinguish valid records from malformed ones. They use possessive quantifiers,
so they run in linear time on input of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\n]*+)'
_FIELD_CONTENT = rf'"?((?<="){_QUOTED_TEXT}|[^",]*+)"?'
_NO_FIRST_FIELD = r'(?:"")?(?:,|\z)'


def is_valid_record(record: Column, n_fields: int) -> Column:
    """Check that a record has valid quoting, exactly ``n_fields`` fields and a non-empty first field."""
    return record.rlike(
        rf"\A(?!{_NO_FIRST_FIELD}){_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}\z"
    )


def record_error_reason(record: Column) -> Column:
    """Return the reason a record failed :func:`is_valid_record`."""
    return (
        when(~has_sound_quoting(record), "broken_quoting")
        .when(record.rlike(rf"\A{_NO_FIRST_FIELD}"), "missing_code")
        .otherwise("wrong_field_count")
    )


def has_sound_quoting(text: Column) -> Column:
    """Check that every quote in a record or file opens a field, closes it or is escaped by doubling."""
    return text.rlike(rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z")


def split_records(text: Column) -> Column:
    """Split a correctly quoted file into records, dropping line terminators and blank lines."""
    return regexp_extract_all(text, lit(r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'), 0)


def split_fields(record: Column) -> Column:
    """Split a valid record into fields, stripping enclosing quotes. Read them with :func:`named_fields`."""
    return regexp_extract_all(concat(lit(","), record), lit(f",{_FIELD_CONTENT}"), 1)


def first_field(record: Column) -> Column:
    """Return the first element of :func:`split_fields` without parsing the rest of the record."""
    return regexp_extract(record, rf"\A{_FIELD_CONTENT}", 1)


def named_fields(fields: Column, names: Sequence[str]) -> list[Column]:
    """Return one string column per name, unescaping doubled quotes and converting empty fields to null."""
    field_values = (get(fields, position) for position in range(len(names)))
    return [
        when(text != "", replace(text, lit('""'), lit('"'))).alias(name)
        for text, name in zip(field_values, names, strict=True)
    ]
