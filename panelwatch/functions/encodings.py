"""Decode bytes in the character encodings used by providers.

This is the only scalar function implemented as a Python UDF: Spark's ``decode`` rejects windows-31j
unless a session-wide legacy flag is set, and it cannot return null on failure.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from panelwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The supported encodings and their Python codecs. A UTF-8 byte order mark is dropped.
CODECS = {"utf-8": "utf-8-sig", "windows-31j": "cp932"}


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode bytes to a string; return null if the encoding is not in ``CODECS`` or decoding fails."""
    return arrow_udf(_decode_batch, "string")(content, encoding)


def _decode_batch(contents: pa.Array, encodings: pa.Array) -> pa.Array:
    return pa.array(
        map(_decode, contents.to_pylist(), encodings.to_pylist()), pa.string()
    )


def _decode(content: bytes | None, encoding: str | None) -> str | None:
    if content is None or encoding not in CODECS:
        return None
    try:
        return content.decode(CODECS[encoding])
    except UnicodeDecodeError:
        return None
