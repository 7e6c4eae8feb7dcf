"""Parse provider strings as numbers and format numbers for display.

Strings are validated with a regex before casting, because a cast alone also accepts ``NaN``,
``Infinity`` and ``1d``, and incurs the cost of an exception for every unparseable value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    left,
    length,
    lit,
    nanvl,
    octet_length,
    regexp_replace,
    regexp_substr,
    replace,
    rpad,
    substring_index,
    translate,
    when,
)

from panelwatch.functions.text import SPACE, trim_space

_EXPONENT = r"(?:[eE][+-]?\d++)?"
_PLAIN_NUMBER = rf"\A\s*+[+-]?(?:(?:\d{{1,3}}+(?:,\d{{3}})++|\d++)(?:\.\d*+)?|\.\d++){_EXPONENT}\s*+\z"
_LEADING_NUMBER = rf"\A[+-]?(?:\d++\.?\d*+|\.\d++){_EXPONENT}"
_PLAIN_PERCENT = r"\A-?\d++\.?\d*+%\z"
_ENDS_IN_PERCENT = rf"%{SPACE}*+\z"
_UP_TO_FIRST_PERCENT = rf"\A{SPACE}*+(?:%{SPACE}*+|([^%]*+)%)"

# Full-width characters and minus sign variants, with their ASCII equivalents.
_TYPESET_CHARACTERS = "０１２３４５６７８９．，％＋－−▲△"
_PLAIN_CHARACTERS = "0123456789.,%+----"
# Matches the multiplier suffix ("times") and the footnote mark after a number.
_TRAILING_MARKS = rf"(?<=[\d%])[倍※]++(?=%?{SPACE}*+\z)"

# Every double of this magnitude or greater is an integer.
_LARGE_NUMBER_THRESHOLD = 1e16


def as_number(text: Column) -> Column:
    """Parse the entire string as a finite number, such as ``-1,234.5`` or ``1e3``; return null otherwise."""
    return _null_if_infinite(_plain(text))


def percent_to_fraction(text: Column, thousands: bool = False) -> Column:
    """Convert a string ending in ``%`` to a fraction: ``3.5%`` becomes 0.035. Return null for other strings.

    The first ``%`` is dropped and the leading number is parsed, ignoring trailing text. Parsing stops
    at a comma, so ``1,234.5%`` gives 0.01; with ``thousands``, commas are removed and it gives 12.345.
    """
    return _null_if_infinite(
        _parse_percent(replace(text, lit(",")) if thousands else text)
    )


def parse_metric_value(text: Column, is_percent: bool | Column) -> Column:
    """Parse a metric value as a double, converting percentage strings to fractions for percent metrics."""
    if is_percent is False:
        return as_number(text)
    return _null_if_infinite(
        coalesce(when(lit(is_percent), _parse_percent(text)), _plain(text))
    )


def standard_spelling(text: Column) -> Column:
    """Normalize Japanese financial notation: ``▲３．２％`` becomes ``-3.2%`` and ``12.5倍`` becomes ``12.5``."""
    normalized = translate(text, _TYPESET_CHARACTERS, _PLAIN_CHARACTERS)
    return trim_space(regexp_replace(normalized, _TRAILING_MARKS, ""))


def display_number(value: Column) -> Column:
    """Format a number with at most two decimals, rounding half away from zero, without grouping or an exponent."""
    text = (
        when(F.abs(value) < _LARGE_NUMBER_THRESHOLD, value)
        .cast("decimal(19,2)")
        .cast("string")
    )
    trim_length = when(text.endswith(".00"), 3).when(text.endswith("0"), 1).otherwise(0)
    return coalesce(
        left(text, length(text) - trim_length),
        when(value.isNotNull(), _format_large_number(value)),
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def _plain(text: Column) -> Column:
    # Fast path: most values are single-digit scores, which can skip the regex.
    is_single_digit = (octet_length(text) == 1) & text.between("0", "9")
    return when(is_single_digit, text.cast("int").cast("double")).when(
        text.rlike(_PLAIN_NUMBER), replace(text, lit(",")).cast("double")
    )


def _parse_percent(text: Column) -> Column:
    leading_number = regexp_substr(
        regexp_replace(text, _UP_TO_FIRST_PERCENT, "$1"), lit(_LEADING_NUMBER)
    )
    number_text = when(text.rlike(_PLAIN_PERCENT), replace(text, lit("%"))).when(
        text.rlike(_ENDS_IN_PERCENT), leading_number
    )
    return number_text.cast("double") / 100


def _null_if_infinite(number: Column) -> Column:
    """Replace infinities with null, relying on infinity times zero being NaN.

    Referencing ``number`` twice outside any conditional triggers Spark's subexpression elimination, which
    evaluates it once in a separate method. If inlined, a projection of many such expressions exceeds
    the JIT compiler's method size limit and runs several times slower.
    """
    return nanvl(number + number * 0, lit(None))


def _format_large_number(value: Column) -> Column:
    """Format a large number without an exponent, using the fewest digits that round-trip, padded with zeros."""
    candidates = [format_string(f"%.{decimals}e", value) for decimals in (14, 15, 16)]
    shortest = coalesce(
        *(when(text.cast("double") == value, text) for text in candidates)
    )
    digits = translate(substring_index(shortest, "e", 1), "-.", "")
    width = substring_index(shortest, "e", -1).cast("int") + 1
    return concat(when(value < 0, "-").otherwise(""), rpad(digits, width, "0"))
