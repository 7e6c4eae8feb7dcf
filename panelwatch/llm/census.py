"""Compute document frequencies for the hashed n-grams that occur in more than one document.

A corpus has about as many n-grams as words, and nearly all are unique, so one Spark row per n-gram would
be several times the corpus size. Instead, postings (a 32-bit hash and a document key) are shuffled in
packed batches, and only the shared n-grams are then regrouped by document.

A first pass counts the n-grams that repeat within chunks. The most frequent are broadcast with these
counts and salted across all buckets, so that hot keys do not skew any one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, log2

from panelwatch.llm.arrays import (
    to_binary_array,
    chunk_slices,
    mix_hashes,
    run_start_mask,
    run_offsets,
    stable_argsort,
)
from panelwatch.llm.frames import compute_num_groups, map_chunks
from panelwatch.llm.parcels import BucketedRecords
from panelwatch.runtime import ScratchSpace

TOKENS_PER_BUCKET = 1_500_000
HOT_HOLDERS = 256
MAX_HOT_TOKENS = 500_000

_HALF_BITS = np.uint64(32)

# Maps a batch of texts to a flat array of 64-bit tokens and each text's offset into it.
Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class TokenFrequencies(NamedTuple):
    """Token counts per document and document frequencies of the shared tokens.

    ``sizes`` holds the input rows with ``text`` replaced by ``n_tokens``, the distinct token count.
    ``shared`` has one row per ``holder`` (document key) that shares tokens with other documents:
    ``n_shared`` counts those tokens, and ``tally`` is the lookup table for :func:`lookup_doc_frequencies`.
    """

    sizes: DataFrame
    shared: DataFrame
    n_buckets: int


def compute_token_frequencies(
    texts: DataFrame, tokenize: Tokenize, scratch: ScratchSpace
) -> TokenFrequencies:
    """Compute each token's document frequency from rows of ``holder`` (64-bit document key) and non-null ``text``.

    Tokens are identified by a fingerprint: their bucket plus 32 hash bits. Colliding tokens are counted as
    one, which can only overestimate a frequency. All documents containing a token get the same count.
    """
    spark = texts.sparkSession

    def compute_chunk_stats(chunk: pa.Array, holders: pa.Array) -> pa.Array:
        tokens, _, n_tokens = _build_postings(tokenize, chunk, holders.to_numpy())
        tokens.sort()
        runs = run_offsets(tokens)
        recurring = np.flatnonzero(np.diff(runs) > 1)
        count_columns = tokens[runs[recurring]].view(np.int64), np.diff(runs)[recurring]
        token_counts = pa.StructArray.from_arrays(count_columns, ["token", "n"])
        first_row_counts = pa.ListArray.from_arrays(
            [0] + [len(token_counts)] * len(chunk), token_counts
        )
        return pa.StructArray.from_arrays(
            [pa.array(n_tokens), first_row_counts], ["n_tokens", "recurring"]
        )

    stats_schema = "n_tokens long, recurring array<struct<token: long, n: long>>"
    stats = texts.withColumn(
        "text",
        map_chunks(compute_chunk_stats, stats_schema, col("text"), col("holder")),
    )
    sizes = scratch.materialize(stats.select("*", "text.*").drop("text"))
    n_buckets = compute_num_groups(
        spark, sizes.agg(F.sum("n_tokens")).first()[0] or 0, TOKENS_PER_BUCKET
    )
    hot_tokens = spark.sparkContext.broadcast(
        _collect_hot_fingerprints(sizes, n_buckets)
    )
    postings = BucketedRecords(
        2 * n_buckets, {"hashes": np.uint32, "holders": np.int64}
    )
    frequencies = BucketedRecords(
        n_buckets, {"holders": np.int64, "marks": np.uint64, "counts": np.uint32}
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                tokens, holders, _ = _build_postings(
                    tokenize, batch["text"][rows], batch["holder"][rows].to_numpy()
                )
                fingerprints = _token_fingerprints(tokens, n_buckets)
                # Salt hot tokens by document into a second bucket range, keyed by their index in ``hot_tokens``.
                salted, hot_indices = _search_sorted(hot_tokens.value[0], fingerprints)
                salts = mix_hashes(
                    holders[salted].view(np.uint64) ^ tokens[salted]
                ) % np.uint64(n_buckets)
                fingerprints[salted] = salts + np.uint64(
                    n_buckets
                ) << _HALF_BITS | hot_indices.astype(np.uint64)
                yield postings.pack(fingerprints >> _HALF_BITS, fingerprints, holders)

    def count_frequencies(packed: pa.Table) -> pa.Table:
        bucket = packed["bucket"][0].as_py()
        hashes, holders = postings.unpack(packed)
        if bucket >= n_buckets:
            hashes, holders = _deduplicate_postings(hashes, holders)
            fingerprints, counts = (column[hashes] for column in hot_tokens.value)
        else:
            hashes, holders, counts = _filter_shared_postings(hashes, holders)
            fingerprints = np.uint64(bucket) << _HALF_BITS | hashes
        return pa.table(
            frequencies.pack(holders % n_buckets, holders, fingerprints, counts)
        )

    packed_postings = texts.select("holder", "text").mapInArrow(
        emit_postings, postings.schema
    )
    packed_counts = postings.deliver(packed_postings).applyInArrow(
        count_frequencies, frequencies.schema
    )
    shared_schema = (
        "holder long, n_shared long, tally struct<marks: binary, counts: binary>"
    )
    shared = frequencies.deliver(packed_counts).applyInArrow(
        lambda packed: _build_frequency_table(*frequencies.unpack(packed)),
        shared_schema,
    )
    return TokenFrequencies(
        sizes.drop("recurring"), scratch.materialize(shared), n_buckets
    )


def lookup_doc_frequencies(
    tokens: np.ndarray, tally: dict[str, bytes], n_buckets: int
) -> np.ndarray:
    """Return the document frequency of each token in one document, counting that document too."""
    shared, positions = _search_sorted(
        np.frombuffer(tally["marks"], np.uint64), _token_fingerprints(tokens, n_buckets)
    )
    counts = np.ones(len(tokens), np.int64)
    counts[shared] = np.frombuffer(tally["counts"], np.uint32)[positions]
    return counts


def _build_postings(
    tokenize: Tokenize, texts: pa.Array, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's distinct (token, document key) pairs and each text's distinct token count."""
    tokens, offsets = tokenize(texts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    is_distinct = run_start_mask(rows, tokens)
    is_first = np.zeros(len(texts), bool)
    is_first[np.unique(holders, return_index=True)[1]] = True
    mask = is_distinct & is_first[rows]
    return (
        tokens[mask],
        holders[rows[mask]],
        np.diff(offsets) - np.bincount(rows[~is_distinct], minlength=len(texts)),
    )


def _collect_hot_fingerprints(
    sizes: DataFrame, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted fingerprints and counts of the most frequent tokens, up to ``MAX_HOT_TOKENS``."""
    totals = (
        sizes.select(inline("recurring")).groupBy("token").agg(F.sum("n").alias("n"))
    )
    frequent = totals.filter(col("n") >= HOT_HOLDERS).withColumn(
        "magnitude", floor(log2("n"))
    )
    histogram = sorted(frequent.groupBy("magnitude").count().collect(), reverse=True)
    cumulative_counts = accumulate(n for _, n in histogram)
    top_magnitudes = [
        magnitude
        for (magnitude, _), n in zip(histogram, cumulative_counts)
        if n <= MAX_HOT_TOKENS
    ]
    top = frequent.filter(col("magnitude").isin(top_magnitudes)).toArrow()
    fingerprints, indices = np.unique(
        _token_fingerprints(top["token"].to_numpy().view(np.uint64), n_buckets),
        return_index=True,
    )
    return fingerprints, np.minimum(
        top["n"].to_numpy()[indices], np.iinfo(np.uint32).max
    )


def _filter_shared_postings(
    hashes: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's postings whose hash occurs in multiple documents, with their document frequencies."""
    order = stable_argsort(hashes)
    repeated = order[_run_lengths(hashes[order]) > 1]
    hashes, holders = _deduplicate_postings(hashes[repeated], holders[repeated])
    counts = _run_lengths(hashes)
    return hashes[counts > 1], holders[counts > 1], counts[counts > 1]


def _build_frequency_table(
    holders: np.ndarray, marks: np.ndarray, counts: np.ndarray
) -> pa.Table:
    order = np.lexsort((marks, holders))
    runs = run_offsets(holders[order])
    packed_columns = [
        to_binary_array(column[order], runs) for column in (marks, counts)
    ]
    frequencies = pa.StructArray.from_arrays(packed_columns, ["marks", "counts"])
    return pa.table(
        {
            "holder": holders[order[runs[:-1]]],
            "n_shared": np.diff(runs),
            "tally": frequencies,
        }
    )


def _token_fingerprints(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    return (tokens >> _HALF_BITS) * np.uint64(
        n_buckets
    ) >> _HALF_BITS << _HALF_BITS | tokens.astype(np.uint32)


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``sorted_keys`` and their positions in that array."""
    positions = np.searchsorted(sorted_keys, values)
    matches = np.flatnonzero(
        sorted_keys.take(positions, mode="clip") == values if len(sorted_keys) else []
    )
    return matches, positions[matches]


def _deduplicate_postings(
    hashes: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((holders, hashes))
    order = order[run_start_mask(hashes[order], holders[order])]
    return hashes[order], holders[order]


def _run_lengths(values: np.ndarray) -> np.ndarray:
    lengths = np.diff(run_offsets(values))
    return np.repeat(lengths, lengths)
