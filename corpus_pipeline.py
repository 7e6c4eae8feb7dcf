"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages but
the last preserve the input columns. See each stage's operator for how it handles nulls, ties,
duplicate rows and extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, explode, length, struct, when

from panelwatch.llm import bpe, importance, jaccard, line_alignment, packing, substrings
from panelwatch.llm.frames import WORD
from panelwatch.llm.jobs import BPE_FILE, DOCUMENTS, LABELS, tokenizer_file
from panelwatch.runtime import ScratchSpace
from panelwatch.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, with highly rated documents as the target distribution."""
    return _restore_columns(
        importance.select_quality(
            _packed(docs), read_table(spark, sf_dir, LABELS)
        ).filter("kept"),
        docs,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks that appear in an earlier document, dropping documents this leaves with no words."""
    return _drop_emptied_docs(line_alignment.remove_common_blocks(_packed(docs)), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document in each group."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, dropping documents this leaves with no words."""
    return _drop_emptied_docs(substrings.remove_repeats(_packed(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its packed ``ids``, sequence ID and offset."""
    vocabulary = bpe.load_vocabulary(tokenizer_file(BPE_FILE))
    pieces = packing.split_into_pieces(
        bpe.encode(docs.select("doc_id", "text"), vocabulary, packed=True)
    )
    pieces = pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )
    return packing.pack_pieces(pieces).select(
        *pieces.columns[:-1], "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each intermediate result is materialized as Parquet in the shared directory and deleted once the next stage finishes.
    """
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, DOCUMENTS)
    with ScratchSpace() as scratch:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, scratch.materialize(stage(spark, docs, sf_dir))
            scratch.discard(previous_docs)
        # Packing materializes its pieces, so the result does not depend on the scratch table.
        return packing_stage(spark, docs, sf_dir)


def _packed(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct to avoid name collisions with operator output columns."""
    passthrough_columns = [
        docs[_quote_identifier(name)] for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", struct(*passthrough_columns).alias("others"))


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select("text", "others.*").select(
        *map(_quote_identifier, docs.columns)
    )


def _drop_emptied_docs(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop documents that deduplication left with no words, and update ``n_chars`` if present."""
    was_modified = col("n_removed") > 0
    if "n_chars" in docs.columns:
        n_chars = when(was_modified, length("text")).otherwise(col("others.n_chars"))
        result_df = result_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    # Use explode instead of a filter on the text: predicate pushdown would evaluate the removal twice.
    remaining_text = when(~was_modified | col("text").rlike(WORD), array("text"))
    return _restore_columns(result_df.withColumn("text", explode(remaining_text)), docs)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
