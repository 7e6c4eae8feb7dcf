"""Exact substring deduplication: remove passages that occur in an earlier document, using seed and extend.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum-hash n-gram in every window of
   ``min_words`` words as its anchor. Identical windows select the same anchor, so no repeat is missed.
2. Document frequencies identify anchors shared by different texts. Each occurrence becomes a seed, which
   carries the words of the windows that selected it. Later exact duplicates of a text need no seeds.
3. Seeds are joined on their anchor and extended word by word in both directions against the earliest seed.
4. Matches of at least ``min_words`` words are merged into maximal repeats.

Hashes are only used to group candidate seeds. Match lengths are determined by comparing the actual words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from panelwatch.llm.arrays import (
    Words,
    to_binary_array,
    chunk_slices,
    flat_bytes,
    ngram_hashes,
    mix_hashes,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    run_offsets,
)
from panelwatch.llm.census import lookup_doc_frequencies, compute_token_frequencies
from panelwatch.llm.frames import (
    WORD,
    ddl_to_arrow_type,
    compute_num_groups,
    text_digest,
    workspace,
)
from panelwatch.llm.spans import (
    remove_spans,
    merge_spans,
    select_keyed_texts,
    build_span_table,
)
from panelwatch.operators.skew import join_summary
from panelwatch.runtime import materialize

MIN_WORDS = 13
HOT_ANCHOR_THRESHOLD = 256
SEEDS_PER_GROUP = 50_000

# Each row is either a seed or a span that needs no extension; the other row type's columns are null.
_SEED_OUTPUT_SCHEMA = """struct<holder: long, doc_id: long, start: long, end: long, source_id: long,
    route: long, starts: array<long>, anchor_at: long, context: string>"""


class _Anchors(NamedTuple):
    """Each anchor's text row, hash and word position, plus the start and count of the windows that selected it."""

    rows: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    first_windows: np.ndarray
    n_windows: np.ndarray


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove the :func:`find_repeats` spans from ``text``, adding them as ``removed`` with word count ``n_removed``.

    Whitespace between the remaining words is preserved, as is a line break next to a removed span.

    Every input row is returned. Null, empty and short texts are unchanged, and long texts are searched in full.
    Rows with a null id cannot be ordered, so they are neither modified nor used as a source. Rows with the same
    ``doc_id``, including duplicate rows, are not matched against each other. Empty input produces empty output.
    """
    return remove_spans(docs, find_repeats(docs, min_words, crowd), _remove_word_spans)


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Find the maximal spans covered by ``min_words``-word windows that also occur in a document with a lower id.

    Words are delimited by ASCII whitespace and indexed from 0. ``source_id`` is an earlier document that
    contains part of the span. A hot anchor, one found in more than ``crowd`` texts, gets one seed per window.
    This reduces skew by spreading it over many tasks and does not affect the resulting spans.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs).withColumn("digest", text_digest())
    with workspace(spark) as scratch:
        keyed_by_text = texts.withColumn("holder", xxhash64("text"))
        frequencies = compute_token_frequencies(
            keyed_by_text, partial(_anchor_hashes, min_words), scratch
        )
        copies = frequencies.sizes.groupBy("holder", "digest")
        copies = copies.agg(F.min("doc_id").alias("first_id"), count("*").alias("n"))
        candidates = copies.join(frequencies.shared, "holder", "left").filter(
            (col("n") > 1) | col("tally").isNotNull()
        )
        candidate_texts = join_summary(
            texts, candidates.select("digest", "first_id", "tally"), ["digest"]
        )
        generate_seeds = partial(
            _generate_seeds,
            min_words,
            crowd,
            frequencies.n_buckets,
            pa.schema(ddl_to_arrow_type(_SEED_OUTPUT_SCHEMA)),
        )
        seeds_and_spans = scratch.materialize(
            candidate_texts.mapInArrow(generate_seeds, _SEED_OUTPUT_SCHEMA)
        )

        resolved_spans = seeds_and_spans.filter(col("route").isNull()).select(
            "holder", "doc_id", "start", "end", "source_id"
        )
        seeds = seeds_and_spans.filter(col("route").isNotNull()).drop(
            "start", "end", "source_id"
        )
        n_groups = compute_num_groups(spark, seeds.count(), SEEDS_PER_GROUP)
        groups = seeds.withColumn("route", pmod("route", lit(n_groups))).groupBy(
            "route"
        )
        extended_spans = groups.applyInArrow(
            lambda group: _match_group(min_words, group), resolved_spans.schema
        )
        return materialize(merge_spans(resolved_spans.union(extended_spans)))


def _anchor_length(min_words: int) -> int:
    """Return the anchor length in words. Longer anchors give fewer chance matches; shorter ones give fewer anchors."""
    return min_words // 2 + 1


def _winnow(words: Words, hashes: np.ndarray, min_words: int) -> _Anchors:
    ngrams = ngram_hashes(hashes, _anchor_length(min_words))
    ngrams_per_window = min_words - _anchor_length(min_words) + 1
    # The low bits store the offset within the window, so the minimum key is the leftmost minimum hash.
    offset_mask = np.uint64((1 << ngrams_per_window.bit_length()) - 1)
    keys = ngrams & ~offset_mask
    min_keys = keys.copy()
    for offset in range(1, min(ngrams_per_window, len(keys))):
        np.minimum(
            min_keys[:-offset],
            keys[offset:] | np.uint64(offset),
            out=min_keys[:-offset],
        )
    rows, windows = words.windows(min_words)
    positions = windows + (min_keys[windows] & offset_mask).view(np.int64)
    runs = run_offsets(positions)
    first = runs[:-1]
    return _Anchors(
        rows[first],
        mix_hashes(ngrams[positions[first]]),
        positions[first],
        windows[first],
        np.diff(runs),
    )


def _anchor_hashes(min_words: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(*flat_bytes(texts))
    anchors = _winnow(words, words.hashes(), min_words)
    return anchors.hashes, np.searchsorted(anchors.rows, np.arange(len(texts) + 1))


def _generate_seeds(
    min_words: int,
    crowd: int,
    n_buckets: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        words = Words(*flat_bytes(chunk["text"]))
        seeds_and_spans = _build_chunk_seeds(
            chunk,
            words,
            _find_shared_anchors(chunk, words, min_words, crowd, n_buckets),
            min_words,
        )
        tables = [
            schema.empty_table(),
            *seeds_and_spans,
            _exact_duplicate_spans(chunk, words, min_words),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _exact_duplicate_spans(
    chunk: pa.RecordBatch, words: Words, min_words: int
) -> pa.Table:
    """Return a whole-text span for each later duplicate of a text with at least ``min_words`` words."""
    doc_keys, doc_ids, first_ids = (
        chunk[name].to_numpy() for name in ("holder", "doc_id", "first_id")
    )
    n_words = np.diff(words.offsets)
    is_repeat = (doc_ids > first_ids) & (n_words >= min_words)
    return build_span_table(
        *(
            column[is_repeat]
            for column in (doc_keys, doc_ids, 0 * n_words, n_words, first_ids)
        )
    )


def _find_shared_anchors(
    chunk: pa.RecordBatch, words: Words, min_words: int, crowd: int, n_buckets: int
) -> _Anchors:
    """Return the anchors shared with other texts. Hot anchors appear once per window, keyed by the window hash."""
    hashes = words.hashes()
    anchors = _winnow(words, hashes, min_words)
    bounds = np.searchsorted(anchors.rows, np.arange(len(chunk) + 1))
    doc_freqs = np.zeros(len(anchors.rows), np.int64)
    # Seed only the first copy of each text, and only once if its row is duplicated.
    seed_rows = np.flatnonzero(
        pc.and_(pc.equal(chunk["doc_id"], chunk["first_id"]), chunk["tally"].is_valid())
    )
    for row in seed_rows[run_start_mask(chunk["holder"].to_numpy()[seed_rows])]:
        row_slice = slice(bounds[row], bounds[row + 1])
        doc_freqs[row_slice] = lookup_doc_frequencies(
            anchors.hashes[row_slice], chunk["tally"][row].as_py(), n_buckets
        )

    regular = _Anchors(
        *(column[(doc_freqs > 1) & (doc_freqs <= crowd)] for column in anchors)
    )
    hot = _Anchors(*(column[doc_freqs > crowd] for column in anchors))
    windows = ranges(hot.first_windows, hot.n_windows)
    rows, positions = (
        np.repeat(column, hot.n_windows) for column in (hot.rows, hot.places)
    )
    per_window = _Anchors(
        rows,
        ngram_hashes(hashes, min_words)[windows],
        positions,
        windows,
        np.ones_like(windows),
    )
    return _Anchors(*map(np.concatenate, zip(regular, per_window)))


def _build_chunk_seeds(
    chunk: pa.RecordBatch, words: Words, anchors: _Anchors, min_words: int
) -> tuple[pa.Table, pa.Table]:
    """Build a seed for each context's earliest document in the chunk, and spans for its later documents.

    This deduplicates seeds within the chunk: a passage is seeded once, regardless of where or how often it occurs.
    """
    starts = anchors.first_windows - words.offsets[anchors.rows]
    lengths = anchors.n_windows + min_words - 1
    byte_starts = words.starts[anchors.first_windows]
    byte_ends = words.ends[anchors.first_windows + lengths - 1]
    data = words.data.tobytes()
    contexts = pa.array(
        [data[a:b] for a, b in zip(byte_starts.tolist(), byte_ends.tolist())],
        pa.binary(),
    ).dictionary_encode()
    context_ids = contexts.indices.to_numpy()
    doc_keys, doc_ids = (
        chunk[name].to_numpy()[anchors.rows] for name in ("holder", "doc_id")
    )

    order = np.lexsort((anchors.rows, doc_ids, context_ids))
    earliest_ids = doc_ids[order[_group_start_indices(context_ids[order])]]
    is_duplicate = earliest_ids < doc_ids[order]
    duplicates = order[is_duplicate]
    order = order[~is_duplicate]
    runs = run_offsets(context_ids[order], anchors.rows[order])
    first = order[runs[:-1]]
    seeds = {
        "holder": doc_keys[first],
        "doc_id": doc_ids[first],
        "route": anchors.hashes[first].view(np.int64),
        "starts": pa.ListArray.from_arrays(runs, starts[order]),
        "anchor_at": (anchors.places - anchors.first_windows)[first],
        "context": contexts.dictionary.view(pa.string()).take(context_ids[first]),
    }
    spans = (
        column[duplicates] for column in (doc_keys, doc_ids, starts, starts + lengths)
    )
    return pa.table(seeds), build_span_table(*spans, earliest_ids[is_duplicate])


def _match_group(min_words: int, seeds: pa.Table) -> pa.Table:
    """Align seeds on their anchors, extend them, and return the matched spans for every occurrence of each seed."""
    flank = min_words - _anchor_length(min_words)
    context_words = pc.ascii_split_whitespace(seeds["context"].combine_chunks())
    lengths = pc.list_value_length(context_words).to_numpy()
    low = flank - seeds["anchor_at"].to_numpy()
    word_ids = np.full((len(low), min_words + flank), -1, np.int32)
    word_ids.put(
        ranges(np.arange(len(low)) * word_ids.shape[1] + low, lengths),
        context_words.values.dictionary_encode().indices,
    )
    doc_keys = seeds["holder"].to_numpy()
    doc_ids = seeds["doc_id"].to_numpy()
    matches = [
        np.concatenate(column)
        for column in zip(
            *_extend_seeds(word_ids, doc_ids, low, low + lengths, min_words)
        )
    ]

    starts = seeds["starts"].combine_chunks().take(matches[0])
    seed, source, start, end = (
        np.repeat(column, starts.value_lengths()) for column in matches
    )
    origin = starts.flatten().to_numpy() - low[seed]
    return build_span_table(
        doc_keys[seed], doc_ids[seed], origin + start, origin + end, doc_ids[source]
    )


def _extend_seeds(
    word_ids: np.ndarray,
    doc_ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    min_words: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield matches as (seed, earlier seed, start column, end column) arrays, avoiding an all-pairs comparison.

    Each seed is compared only with the earliest seed in its group. Any window left unmatched contains the
    mismatching word, so only seeds with the same mismatch can share it. Those seeds form a group in the
    next pass. Each new group agrees on one more word, so few passes are needed.
    """
    flank = word_ids.shape[1] - min_words
    anchors = np.ascontiguousarray(word_ids[:, flank:min_words])
    anchor_keys = to_binary_array(
        anchors.ravel(), lengths_to_offsets(np.full(len(word_ids), anchors.shape[1]))
    )
    seeds, groups = (
        np.arange(len(word_ids)),
        anchor_keys.dictionary_encode().indices.to_numpy(),
    )
    while len(seeds):
        order = np.lexsort((doc_ids[seeds], groups))
        sources = seeds[order[_group_start_indices(groups[order])]]
        is_candidate = sources != seeds[order]
        sources, (seeds, low, high) = sources[is_candidate], (
            column[order[is_candidate]] for column in (seeds, low, high)
        )

        is_match = (word_ids[seeds] == word_ids[sources]) & (word_ids[seeds] >= 0)
        start = flank - np.logical_and.accumulate(
            is_match[:, :flank][:, ::-1], axis=1
        ).sum(axis=1)
        end = min_words + np.logical_and.accumulate(
            is_match[:, min_words:], axis=1
        ).sum(axis=1)
        is_repeat = (end - start >= min_words) & (doc_ids[sources] < doc_ids[seeds])
        yield seeds[is_repeat], sources[is_repeat], start[is_repeat], end[is_repeat]

        # Split the unmatched windows into those that start before the match and the rest, which end after it.
        mismatch_pos = np.concatenate([start - 1, end])
        low = np.concatenate(
            [low, np.maximum.reduce([low, start, end + 1 - min_words])]
        )
        high = np.concatenate([np.minimum(high, start - 1 + min_words), high])
        is_pending = high - low >= min_words
        seeds, sources = (np.tile(column, 2)[is_pending] for column in (seeds, sources))
        low, high, mismatch_pos = (
            low[is_pending],
            high[is_pending],
            mismatch_pos[is_pending],
        )
        groups = (sources * word_ids.shape[1] + mismatch_pos) << 32 | word_ids[
            seeds, mismatch_pos
        ]


def _group_start_indices(groups: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row in its group. ``groups`` must be sorted."""
    runs = run_offsets(groups)
    return np.repeat(runs[:-1], np.diff(runs))


def _remove_word_spans(text: str, spans: list[tuple[int, int]]) -> str:
    parts = re.split(f"({WORD})", text)
    n_words = len(parts) // 2
    bounds = [0, *(pos for span in spans for pos in span), n_words]
    kept_ranges = [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]
    separator_pairs = (
        (parts[2 * end], parts[2 * start])
        for (_, end), (start, _) in pairwise(kept_ranges)
    )
    separators = [
        max(pair, key=lambda sep: sep.count("\n")) for pair in separator_pairs
    ]
    segments = ("".join(parts[2 * start + 1 : 2 * end]) for start, end in kept_ranges)
    return "".join(
        sep + segment for sep, segment in zip([parts[0], *separators], segments)
    ) + (parts[-1] if kept_ranges else "")
