"""Jobs that run each corpus operator on the full ``documents`` or ``embeddings`` table in a data directory.

Some jobs return only counts and digests, which are small enough to store and compare between runs. Call
the operators directly to get the texts and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from panelwatch.llm import (
    bpe,
    importance,
    jaccard,
    kd_search,
    licenses,
    line_alignment,
    packing,
    quality_rules,
    substrings,
    token_counts,
)
from panelwatch.llm.frames import text_or_empty, split_words
from panelwatch.sources.tables import RawTable, read_table

DOCUMENTS = RawTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
EMBEDDINGS = RawTable("embeddings", "vec_id bigint, embedding array<double>")
LABELS = RawTable("labels", "doc_id bigint, quality bigint")

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of a tokenizer, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol, stop-word and line counts, and whether it passes the quality rules."""
    results = quality_rules.apply_rules(_read_texts(spark, data_dir)).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram model over a SentencePiece vocabulary."""
    scores = token_counts.load_piece_scores(tokenizer or tokenizer_file(PIECE_FILE))
    return token_counts.count_tokens(_read_texts(spark, data_dir), scores).drop("text")


def quality_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute importance weights against the documents labelled high quality, and flag the sampled documents."""
    labels = read_table(spark, data_dir, LABELS)
    return importance.select_quality(
        _read_texts(spark, data_dir), labels, seed=seed
    ).drop("text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in earlier documents, and return word counts and a digest of the remaining words."""
    deduplicated = substrings.remove_repeats(_read_texts(spark, data_dir)).withColumn(
        "kept", split_words(text_or_empty())
    )
    return deduplicated.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines found in an earlier document, and report which lines were removed."""
    return line_alignment.remove_common_blocks(_read_texts(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return jaccard.near_duplicate_groups(_read_texts(spark, data_dir)).drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with match locations and any deviations from the standard wording."""
    return licenses.scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id", "licenses", "license_matches"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_step``."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    vectors = embeddings.select(
        "vec_id", kd_search.quantize(col("embedding")).alias("vector")
    )
    return kd_search.top_inner_products(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, and return each piece's position and token id checksum."""
    vocabulary = bpe.load_vocabulary(tokenizer or tokenizer_file(BPE_FILE))
    pieces = packing.split_into_pieces(
        bpe.encode(_read_texts(spark, data_dir), vocabulary, packed=True)
    )
    return packing.pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(tokenizer or tokenizer_file(BPE_FILE))
    return bpe.decode(
        bpe.encode(_read_texts(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


JOBS = (
    rule_verdicts,
    unigram_token_counts,
    quality_sample,
    substring_dedup,
    line_dedup,
    near_duplicates,
    license_scan,
    nearest_embeddings,
    packing_plan,
    bpe_round_trip,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
