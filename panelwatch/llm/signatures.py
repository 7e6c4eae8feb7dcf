"""Shingle sets and prefix-filter signatures for finding candidate pairs in a set similarity join.

With shingles ordered by document frequency, two sets with a large overlap must share a shingle in their
prefixes. A rare shingle is selective enough to be a signature on its own. For frequent shingles, the
prefix is extended and combinations of two or three are used as signatures instead (Wang et al., "Local
Similarity Search for Unstructured Text", 2016).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa

from panelwatch.llm.arrays import (
    Words,
    flat_bytes,
    ngram_hashes,
    lower_ascii,
    lengths_to_offsets,
    ranges,
)


def shingle_hashes(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word shingle, and each text's offset into the hashes.

    A text with at least one but fewer than ``shingle_words`` words forms a single shingle.
    """
    data, text_offsets = flat_bytes(texts)
    words = Words(lower_ascii(data), text_offsets)
    hashes = words.hashes()
    starts = words.offsets[:-1]
    word_counts = np.diff(words.offsets)
    ngrams = ngram_hashes(hashes, shingle_words)
    for n in range(1, shingle_words):
        short_starts = starts[word_counts == n]
        ngrams[short_starts] = ngram_hashes(
            hashes[ranges(short_starts, np.full(len(short_starts), n))], n
        )[::n]
    n_shingles = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return ngrams[ranges(starts, n_shingles)], lengths_to_offsets(n_shingles)


def prefix_signatures(
    shared_shingles: Sequence[int],
    classes: Sequence[int],
    size: int,
    threshold_pct: int,
) -> dict[int, int]:
    """Map each signature of a set of ``size`` shingles to the largest candidate set size it is needed for.

    ``shared_shingles`` lists the shingles that also occur in other texts, rarest first. ``classes`` gives each
    one's class: the number of shingles combined per signature. Sets that are at least ``threshold_pct`` percent
    similar share a signature for which each set's size is within the other's maximum candidate size.

    Combinations are formed within hash buckets of a class, so a long text has only a few per shingle.
    The bucket count depends on the smaller set of a pair, so each set needs one or two bucket layouts.
    """
    min_overlap = -(-size * threshold_pct // 100)
    signatures: dict[int, int] = {}
    for log2_size in range(min_overlap.bit_length() - 1, size.bit_length()):
        # Limit the bucket count so that shingles completing no combination are at most half of any overlap.
        n_buckets = (threshold_pct << log2_size) // (100 * 6)
        buckets: defaultdict[tuple[int, int], list[int]] = defaultdict(list)
        # Upper bound on the overlap with any set that shares none of the signatures generated so far.
        max_overlap = len(shared_shingles)
        for shingle, k in zip(shared_shingles, classes):
            if max_overlap < min_overlap:
                break
            new_signatures = [shingle]
            if k > 1 and n_buckets:
                bucket = buckets[k, shingle % n_buckets]
                new_signatures = [
                    (shingle + sum(others)) >> 2
                    for others in combinations(bucket, k - 1)
                ]
                bucket.append(shingle)
            max_candidate_size = (
                max_overlap * (100 + threshold_pct) // threshold_pct - size
            )
            for signature in new_signatures:
                signatures[signature] = max(
                    max_candidate_size, signatures.get(signature, 0)
                )
            max_overlap -= bool(new_signatures)
    return signatures
