"""Quality selection by importance resampling.

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams, one to the target text and one to the
whole corpus. Their likelihood ratio is each document's weight, and the Gumbel top-k trick samples by these
weights without replacement (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from panelwatch.llm.arrays import (
    Words,
    chunk_slices,
    flat_bytes,
    ngram_hashes,
    is_space,
    lengths_to_offsets,
)
from panelwatch.llm.frames import map_chunks, text_or_empty, workspace
from panelwatch.operators.skew import join_summary
from panelwatch.runtime import ScratchSpace

N_BUCKETS = 1 << 16
PASSAGE_FEATURES = 256

_PRIOR_COUNT = 5
_REPEAT_BUCKET = 0
# Log ratios are summed in fixed point with this unit, so weights are deterministic across task retries.
_RATIO_UNIT = 2.0**-20
_SELECTION_BINS = 4096


def select_quality(
    docs: DataFrame, labels: DataFrame, max_target_docs: int = 100_000, seed: int = 0
) -> DataFrame:
    """Add ``log_weight``, ``sample_key`` and ``kept``, which flags a sample resembling the high-quality documents.

    ``labels`` assigns a ``quality`` of 1 or 0 to some ``doc_id`` values. The target model is fitted to at
    most ``max_target_docs`` positives, selected by hash; the raw model is fitted to all documents. The
    sample size is the number of documents above the weight threshold that best separates the labels, so a
    clean corpus is kept in full. Texts are scanned three times and never shuffled.

    Label rows containing nulls are ignored, and an id with conflicting labels counts as negative. Unless both
    classes are present, every document is kept. Null or empty text has weight 1, as does text that favours
    neither model. Rows with a null id are sampled normally. Duplicate rows tie and are kept or dropped together.
    Empty input produces empty output.
    """
    doc_labels = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.min("good").alias("good"))
    target_ids = (
        doc_labels.filter("good")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_target_docs)
    )
    weighted_docs = with_importance(
        docs, fit_log_ratios(docs, broadcast(target_ids)), seed
    )
    with workspace(docs.sparkSession) as scratch:
        scores = scratch.materialize(
            weighted_docs.select("doc_id", "log_weight", "sample_key")
        )
        sample_size = scores.filter(
            col("log_weight")
            >= _find_weight_threshold(join_summary(scores, doc_labels, ["doc_id"]))
        ).count()
        return weighted_docs.withColumn(
            "kept", col("sample_key") >= kth_largest(scores, "sample_key", sample_size)
        )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Draw a weighted sample of ``k`` documents without replacement, including any duplicates of the k-th row."""
    weighted_docs = with_importance(docs, log_ratios, seed)
    with ScratchSpace() as scratch:
        threshold = kth_largest(
            scratch.materialize(weighted_docs.select("sample_key")), "sample_key", k
        )
    return weighted_docs.filter(col("sample_key") >= threshold)


def fit_log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Return each hash bucket's log probability ratio of the target documents to the whole corpus.

    ``target_ids`` must have distinct ``doc_id`` values. Both models use the same smoothing, so rare buckets
    favour neither. Counts are pre-aggregated per partition, and one row per bucket is collected.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, N_BUCKETS), np.int64)
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                buckets, offsets = hashed_features(batch["text"][rows])
                in_target = np.repeat(
                    batch["in_target"][rows].to_numpy(False), np.diff(offsets)
                )
                raw_counts += np.bincount(buckets, minlength=N_BUCKETS)
                target_counts += np.bincount(buckets[in_target], minlength=N_BUCKETS)
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "wanted": target_counts[nonzero],
            }
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    flagged_texts = texts.join(
        target_ids.select("doc_id", lit(True).alias("listed")), "doc_id", "left"
    )
    flagged_texts = flagged_texts.select(
        "text", col("listed").isNotNull().alias("in_target")
    )
    partial_counts = flagged_texts.mapInArrow(
        count_features, "bucket long, raw long, wanted long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted"))
        .toArrow()
    )
    raw_counts, target_counts = (
        np.bincount(totals["bucket"].to_numpy(), totals[name], N_BUCKETS)
        for name in ("raw", "wanted")
    )
    return np.log(
        (target_counts + _PRIOR_COUNT)
        / (raw_counts * target_counts.sum() / max(raw_counts.sum(), 1) + _PRIOR_COUNT)
    )


def with_importance(
    docs: DataFrame, log_ratios: np.ndarray, seed: int = 0
) -> DataFrame:
    """Add ``log_weight`` and ``sample_key``, the log weight plus Gumbel noise derived from the row's id and text.

    All n-grams contribute, but texts with more than ``PASSAGE_FEATURES`` features are normalised to that
    length. Otherwise document length would dominate the ranking.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        np.rint(log_ratios / _RATIO_UNIT).astype(np.int64)
    )

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        buckets, offsets = hashed_features(texts)
        sums = np.diff(lengths_to_offsets(broadcast_ratios.value[buckets])[offsets])
        return pa.array(
            sums * _RATIO_UNIT / np.maximum(np.diff(offsets) / PASSAGE_FEATURES, 1)
        )

    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    weighted_docs = docs.withColumn(
        "log_weight", map_chunks(compute_log_weights, "double", text_or_empty())
    )
    return weighted_docs.withColumn(
        "sample_key", col("log_weight") - log(-log(uniform))
    )


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of unigram and bigram hash buckets, and each text's offset into it.

    A token is a run of letters and digits, or of ASCII punctuation. All bigrams of two identical tokens
    share one bucket, so consecutive repetition is detected regardless of the word.
    """
    data, text_offsets = flat_bytes(texts)
    byte_classes = np.array(
        [1 if byte >= 128 or chr(byte).isalnum() else 2 for byte in range(256)],
        np.uint8,
    )
    byte_classes[is_space(np.arange(256, dtype=np.uint8))] = 0
    words = Words(
        data,
        text_offsets,
        np.frombuffer(data.tobytes().translate(byte_classes.tobytes()), np.uint8),
    )
    hashes = words.hashes()
    buckets = (
        np.stack([hashes, ngram_hashes(hashes, 2)], axis=1) & np.uint64(N_BUCKETS - 1)
    ).view(np.int64)
    buckets[:-1, 1][hashes[:-1] == hashes[1:]] = _REPEAT_BUCKET
    counts = np.diff(words.offsets)
    cross_text_bigrams = 2 * words.offsets[1:][counts > 0] - 1
    return np.delete(buckets, cross_text_bigrams), lengths_to_offsets(
        np.maximum(2 * counts - 1, 0)
    )


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact k-th largest value in a column of finite values.

    Iteratively refines a histogram to avoid a global sort or moving ``k`` rows to a single node.
    Returns infinity if ``k`` is 0, and negative infinity if there are fewer than ``k`` values.
    """
    value = col(column)
    agg_exprs = count(value), F.min(value), F.max(value)
    n, low, high = df.agg(*agg_exprs).first()
    if not 0 < k <= n:
        return -math.inf if k > 0 else math.inf
    while low < high:
        bins = df.filter(value.between(low, high)).groupBy(
            floor((high - value) / (high - low) * _SELECTION_BINS)
        )
        for _, n, low, high in sorted(bins.agg(*agg_exprs).collect()):
            if k <= n:
                break
            k -= n
    return low


def _find_weight_threshold(labelled_scores: DataFrame) -> float:
    """Return the log-weight threshold with the fewest misclassifications, using the widest gap's midpoint on ties.

    Length normalisation bounds the weights, so the collected histogram has at most a few thousand rows.
    """
    is_positive = col("good")
    histogram = labelled_scores.groupBy(F.round("log_weight")).agg(
        count_if(is_positive), count_if(~is_positive)
    )
    weights, n_positive, n_negative = (
        np.array(sorted(histogram.collect())).reshape(-1, 3).T
    )
    if not n_positive.any() or len(weights) < 2:
        return -math.inf
    gains = np.cumsum(n_negative - n_positive)[:-1]
    best_split = np.lexsort((np.diff(weights), gains))[-1]
    return (
        float(weights[best_split] + weights[best_split + 1]) / 2
        if gains[best_split] > 0
        else -math.inf
    )
