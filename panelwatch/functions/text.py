"""Column expressions for handling whitespace and empty strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace

# Tabs, line breaks, the byte order mark and every Unicode separator, such as U+00A0 and U+3000.
SPACE = r"[\s\p{Z}\x{FEFF}]"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing whitespace; Spark's built-in ``trim`` removes only U+0020."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return text.rlike(rf"\A{SPACE}*+\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
