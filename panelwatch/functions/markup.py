"""Extract text from possibly malformed HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from panelwatch.functions.text import SPACE, trim_space

# Allow "<" in a quoted value only if it is properly terminated, so an unclosed quote cannot consume the next tag.
_QUOTED_ATTR_VALUE = r"""\s*+(?:"[^"<]*+"|'[^'<]*+'|(?:"[^"]*+"|'[^']*+')(?=[\s/>]))"""
# Each "<" in a value starts a new match attempt, so the attribute count is capped to keep matching linear.
_TAG_CONTENT = rf"[^<>=]*+(?:=(?:{_QUOTED_ATTR_VALUE})?+[^<>=]*+){{0,500}}+"
_TAG = rf"<{_TAG_CONTENT}>"
# Cell content ends at the next cell or row tag, so an unclosed cell cannot consume the next one.
_CELL_CONTENT = rf"(?:[^<]++|<(?!/?t[hdr][\s>])(?:{_TAG_CONTENT}>)?+)*+"


def _cell_pattern(tag: str) -> str:
    return rf"<{tag}(?:\s{_TAG_CONTENT})?>({_CELL_CONTENT})</{tag}\s*+>"


_HEADING_AND_CELL = rf"(?i){_cell_pattern('th')}(?:{SPACE}*+{_cell_pattern('td')})?"


def strip_comments(html: Column) -> Column:
    """Remove HTML comments. An unclosed comment extends to the end of the page."""
    stripped = regexp_replace(html, r"(?s)<!--.*?(?:-->|\z)", "")
    return when(html.contains("<!--"), stripped).otherwise(html)


def element_text(content: Column) -> Column:
    """Strip tags from an element's content, replace ``&nbsp;`` with a space and trim whitespace."""
    return trim_space(
        replace(regexp_replace(content, _TAG, ""), lit("&nbsp;"), lit(" "))
    )


def extract_headings(html: Column) -> Column:
    """Extract the text of every closed ``th``, in document order."""
    return transform(regexp_extract_all(html, lit(_HEADING_AND_CELL), 1), element_text)


def extract_heading_values(html: Column) -> Column:
    """Extract the text of the closed ``td`` right after each heading from :func:`extract_headings` (empty if absent)."""
    return transform(regexp_extract_all(html, lit(_HEADING_AND_CELL), 2), element_text)


def extract_text_nodes(html: Column) -> Column:
    """Extract text nodes in document order, as structs of ``text`` and the ``markup`` since the previous node."""
    markup_pattern = rf"(?:{_TAG}|{SPACE}++|&nbsp;)*+"
    node_pattern = lit(rf"\G({markup_pattern})((?:[^<]++|(?!{_TAG})<)++)(?=<)")
    return zip_with(
        regexp_extract_all(html, node_pattern, 1),
        regexp_extract_all(html, node_pattern, 2),
        lambda tags, text: struct(
            tags.alias("markup"), element_text(text).alias("text")
        ),
    )


def extract_table_cells(html: Column) -> Column:
    """Extract each closed ``td`` as a struct of ``row`` (opening tag and headings), 1-based cell ``number`` and ``text``."""

    def extract_row_cells(row: Column) -> Column:
        def build_cell_struct(content: Column, index: Column) -> Column:
            return struct(
                row["name"].alias("row"),
                (index + 1).alias("number"),
                element_text(content).alias("text"),
            )

        return transform(row["contents"], build_cell_struct)

    def parse_row(row: Column) -> Column:
        name = concat_ws(" ", regexp_substr(row, lit(_TAG)), extract_headings(row))
        return struct(
            name.alias("name"),
            regexp_extract_all(row, lit(f"(?i){_cell_pattern('td')}"), 1).alias(
                "contents"
            ),
        )

    rows = regexp_extract_all(
        html, lit(r"(?i)<tr[\s>](?:[^<]++|<(?!/?(?:tr|table)[\s>]))*+"), 0
    )
    return flatten(transform(transform(rows, parse_row), extract_row_cells))


def normalize_tags(markup: Column) -> Column:
    """Reduce a sequence of tags to their lowercase names: ``</DT> <DD class=x>`` becomes ``</dt<dd``."""
    return lower(array_join(regexp_extract_all(markup, lit(r"</?\w++"), 0), ""))


def extract_last_tag(markup: Column) -> Column:
    """Extract the last tag in the markup, including its attributes."""
    return try_element_at(regexp_extract_all(markup, lit(_TAG), 0), lit(-1))
