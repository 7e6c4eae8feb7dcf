"""Deduplicate blocks of lines across documents using pairwise alignment.

Shared line hashes identify which documents overlap, and where. Each pair's overlapping range is aligned
with patience diff, and the common blocks are removed from the later document. Only hashes, not text,
are shuffled until that final step.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    inline,
    inline_outer,
    struct,
    when,
)

from panelwatch.llm.frames import ddl_to_arrow_type, map_chunks, workspace
from panelwatch.llm.patience import common_blocks
from panelwatch.llm.spans import remove_spans, merge_spans, select_keyed_texts
from panelwatch.operators.skew import join_summary
from panelwatch.runtime import ScratchSpace, materialize

MIN_BLOCK_CHARS = 40
MIN_BLOCK_WORDS = 3
MAX_RARE_DOC_FREQ = 8

_WHITESPACE = " \t\n\x0b\x0c\r"
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese have no spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uff66-\uff9f\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED_SCRIPT_RANGES}]|[^\s{_UNSPACED_SCRIPT_RANGES}]+")
_LINE_INDEX_SCHEMA = """struct<hashes: array<long>, numbers: array<int>, widths: array<int>, words: array<int>,
    clues: array<struct<clue: long, first: int, last: int, slight: boolean>>>"""
_BLOCKS_SCHEMA = "array<struct<start: long, end: long>>"


class _MinBlockSize(NamedTuple):
    """Size thresholds that rule out coincidental matches. A run of lines that meets neither is flagged ``slight``."""

    chars: int
    words: int

    def is_reached(self, char_counts: list[int], word_counts: list[int]) -> bool:
        return sum(char_counts) >= self.chars or sum(word_counts) >= self.words


def remove_common_blocks(
    docs: DataFrame,
    min_chars: int = MIN_BLOCK_CHARS,
    max_rare_doc_freq: int = MAX_RARE_DOC_FREQ,
    min_words: int = MIN_BLOCK_WORDS,
) -> DataFrame:
    """Remove the spans found by :func:`find_common_blocks` from ``text``, and add ``removed`` and ``n_removed``.

    All rows are preserved. Null and empty texts are unchanged, and long texts are processed in full. Rows
    with a null id have no ordering, so they are neither modified nor used as a source. Rows with the same
    ``doc_id``, including duplicates, are not compared with each other. Empty input returns an empty DataFrame.
    """
    return remove_spans(
        docs,
        find_common_blocks(docs, min_chars, max_rare_doc_freq, min_words),
        _remove_line_spans,
    )


def find_common_blocks(
    docs: DataFrame,
    min_chars: int = MIN_BLOCK_CHARS,
    max_rare_doc_freq: int = MAX_RARE_DOC_FREQ,
    min_words: int = MIN_BLOCK_WORDS,
) -> DataFrame:
    """Return the 0-based line spans that also occur in a document with a smaller id, ignoring coincidental matches.

    A line match is coincidental only if at most ``max_rare_doc_freq`` rows contain the line and no shared run
    of lines around it reaches ``min_words`` or ``min_chars``. With ``min_words=1`` every duplicate line counts.

    Lines are trimmed before comparison, and blank lines are skipped. Each line's hash is a fingerprint used
    to detect overlaps. A line below both thresholds is also fingerprinted together with the lines after it,
    and with those before it, until the run reaches either threshold. A fingerprint is rare if at most
    ``max_rare_doc_freq`` rows contain it, and each of those rows is then aligned with every earlier one. For
    frequent fingerprints, rows are aligned only with the earliest, which contains the same block, so
    boilerplate and duplicates cost one pair per row.
    """
    size = _MinBlockSize(min_chars, min_words)
    with workspace(docs.sparkSession) as scratch:
        line_index = map_chunks(
            partial(_build_line_indexes, size, ddl_to_arrow_type(_LINE_INDEX_SCHEMA)),
            _LINE_INDEX_SCHEMA,
            col("text"),
        )
        indexed_docs = select_keyed_texts(docs).withColumn("outline", line_index)
        line_indexes = scratch.materialize(
            indexed_docs.select("holder", "doc_id", "outline.*")
        )
        lines = line_indexes.drop("clues").dropDuplicates(["holder", "doc_id"])

        pairs = join_summary(
            _find_candidate_overlaps(line_indexes, max_rare_doc_freq, scratch),
            lines,
            ["holder", "doc_id"],
        )
        target_cols = {
            f"our_{name}": _slice_lines(name, "first", "last")
            for name in ("hashes", "numbers", "widths", "words")
        }
        pairs = pairs.withColumns(target_cols).select(
            "holder",
            "doc_id",
            "source",
            "source_id",
            "source_first",
            "source_last",
            "boilerplate",
            *target_cols,
        )
        sources = lines.select(
            col("holder").alias("source"), col("doc_id").alias("source_id"), "hashes"
        )
        source_hashes = _slice_lines("hashes", "source_first", "source_last")
        blocks = _aligned_blocks(
            size, *map(col, target_cols), source_hashes, col("boilerplate")
        )
        aligned_pairs = join_summary(
            pairs, sources, ["source", "source_id"]
        ).withColumn("blocks", blocks)
        # With a non-outer generator, Spark would run the alignment UDF again just to filter out empty arrays.
        spans = aligned_pairs.select(
            "holder", "doc_id", inline_outer("blocks"), "source_id"
        ).dropna()
        return materialize(merge_spans(spans))


def _find_candidate_overlaps(
    line_indexes: DataFrame, max_rare_doc_freq: int, scratch: ScratchSpace
) -> DataFrame:
    """Return document-source pairs, with the first and last line covered by shared fingerprints on each side.

    ``boilerplate`` holds the hashes of frequent lines below the size thresholds that first occur in this source.
    """
    fingerprints = line_indexes.select("holder", "doc_id", inline("clues"))
    occurrence = struct("doc_id", "holder", "first", "last")
    freq_threshold = when(col("slight"), max_rare_doc_freq).otherwise(1)
    doc_freqs = fingerprints.groupBy("clue", "slight").agg(
        count("*").alias("n_holders"), F.min(occurrence).alias("earlier")
    )
    significant_df = doc_freqs.filter(col("n_holders") > freq_threshold).drop("slight")
    shared_df = scratch.materialize(
        join_summary(fingerprints, significant_df, ["clue"])
    )
    is_later = col("doc_id") > col("earlier.doc_id")

    rare_df = shared_df.filter(is_later & (col("n_holders") <= max_rare_doc_freq)).drop(
        "earlier"
    )
    rare_pairs = rare_df.join(
        rare_df.select("clue", occurrence.alias("earlier")), "clue"
    )
    pairs = shared_df.unionByName(rare_pairs).filter(is_later)
    source_cols = col("earlier.holder").alias("source"), col("earlier.doc_id").alias(
        "source_id"
    )
    return pairs.groupBy("holder", "doc_id", *source_cols).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("earlier.first").alias("source_first"),
        F.max("earlier.last").alias("source_last"),
        collect_set(when(col("slight"), col("clue"))).alias("boilerplate"),
    )


def _slice_lines(lines_col: str, first_col: str, last_col: str) -> Column:
    """Slice a per-line array to the overlapping range, so each pair carries only that part of a long document."""
    return F.slice(lines_col, col(first_col) + 1, col(last_col) - col(first_col) + 1)


def _build_line_indexes(
    size: _MinBlockSize, kind: pa.DataType, texts: pa.Array
) -> pa.Array:
    return pa.array([_build_line_index(text, size) for text in texts.to_pylist()], kind)


def _build_line_index(text: str, size: _MinBlockSize) -> tuple:
    """Return each non-blank line's hash, number, length and word count, and each fingerprint's first and last line."""
    lines = {
        number: trimmed
        for number, line in enumerate(text.split("\n"))
        if (trimmed := line.strip(_WHITESPACE))
    }
    hashes = array("q", (_hash(line.encode()) for line in lines.values()))
    char_counts = list(map(len, lines.values()))
    # Skip counting words for lines that already meet the character threshold.
    word_counts = [
        len(_WORD.findall(line)) if len(line) < size.chars else size.words
        for line in lines.values()
    ]
    runs = _find_minimal_runs(char_counts, word_counts, size)
    fingerprints: dict[int, tuple[int, int, int, bool]] = {}
    for start, end in sorted(runs.union((i, i + 1) for i in range(len(hashes)))):
        key = hashes[start] if end - start == 1 else _hash(hashes[start:end])
        fingerprints[key] = (
            key,
            fingerprints[key][1] if key in fingerprints else start,
            end - 1,
            (start, end) not in runs,
        )
    return (
        hashes.tolist(),
        list(lines),
        char_counts,
        word_counts,
        list(fingerprints.values()),
    )


def _find_minimal_runs(
    char_counts: list[int], word_counts: list[int], size: _MinBlockSize
) -> set[tuple[int, int]]:
    """Return ``(start, end)`` of the shortest runs reaching ``size`` that start or end at each line."""
    cum_chars = list(accumulate(char_counts, initial=0))
    cum_words = list(accumulate(word_counts, initial=0))
    runs = set()
    for i, (n_chars, n_words) in enumerate(zip(cum_chars, cum_words)):
        end = min(
            bisect_left(cum_chars, n_chars + size.chars),
            bisect_left(cum_words, n_words + size.words),
        )
        start = (
            max(
                bisect_right(cum_chars, n_chars - size.chars),
                bisect_right(cum_words, n_words - size.words),
            )
            - 1
        )
        runs.update([(i, end), (start, i)])
    return {(start, end) for start, end in runs if 0 <= start < end <= len(char_counts)}


def _hash(data: bytes | array) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _aligned_blocks(size: _MinBlockSize, *line_cols: Column) -> Column:
    arrow_type = ddl_to_arrow_type(_BLOCKS_SCHEMA)

    @arrow_udf(_BLOCKS_SCHEMA)
    def align_pairs(*columns: pa.Array) -> pa.Array:
        pairs = zip(*(column.to_numpy(False) for column in columns))
        return pa.array(
            [
                _find_repeated_blocks(size, *(values.tolist() for values in pair))
                for pair in pairs
            ],
            arrow_type,
        )

    return align_pairs(*line_cols)


def _find_repeated_blocks(
    size: _MinBlockSize,
    target_hashes: list[int],
    line_numbers: list[int],
    char_counts: list[int],
    word_counts: list[int],
    source_hashes: list[int],
    boilerplate: list[int],
) -> list[tuple[int, int]]:
    """Return the target's line spans that also occur in the source, ignoring coincidental matches."""
    matches = common_blocks(target_hashes, source_hashes)
    blocks = [
        (start, end)
        for start, end in matches
        if size.is_reached(char_counts[start:end], word_counts[start:end])
    ]
    if len(blocks) < len(matches):
        frequent_hashes = set(boilerplate)
        blocks += [
            (i, i + 1)
            for i, line_hash in enumerate(target_hashes)
            if line_hash in frequent_hashes
        ]
        # A short line that occurs twice in the source may have been aligned with the copy outside the shared run.
        runs = [
            (start, end)
            for start, end in _find_minimal_runs(char_counts, word_counts, size)
            if end - start > 1
        ]
        lengths = {end - start for start, end in runs}
        source_runs = {
            tuple(source_hashes[start : start + n])
            for n in lengths
            for start in range(len(source_hashes))
        }
        blocks += [
            (start, end)
            for start, end in runs
            if tuple(target_hashes[start:end]) in source_runs
        ]
    return [(line_numbers[start], line_numbers[end - 1] + 1) for start, end in blocks]


def _remove_line_spans(text: str, spans: list[tuple[int, int]]) -> str:
    lines = text.split("\n")
    bounds = [0, *(bound for span in spans for bound in span), len(lines)]
    return "\n".join(
        line
        for start, end in zip(bounds[::2], bounds[1::2])
        for line in lines[start:end]
    )
