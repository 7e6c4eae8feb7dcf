"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from panelwatch.llm import jobs
from panelwatch.runtime import materialize, create_local_df
from panelwatch.sources.tables import read_table, table_path

from . import test_jaccard, test_line_alignment, test_substrings
from .corpora import (
    assert_extra_columns_preserved,
    row_multiset,
    collect_dicts,
    make_documents_df,
    generate_text,
    read_sample_rows,
    words,
)
from .test_packing import validate_sequences, expected_pieces


def test_each_stage_produces_expected_output_on_sample(
    spark, sample, library_tokenizer
):
    docs_df = read_table(spark, sample, jobs.DOCUMENTS)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, sample))
        assert (
            docs_df.dtypes == previous_df.dtypes
            and docs_df.filter(col("n_chars") != length("text")).isEmpty()
        )
        stage_outputs.append(
            sorted(map(tuple, docs_df.select("doc_id", "text").collect()))
        )
    filtered, line_deduped, doc_deduped, final = stage_outputs

    labels = read_sample_rows(sample, "labels", "doc_id quality")
    assert set(filtered) < set(read_sample_rows(sample))
    assert sum(
        (doc_id in dict(filtered)) == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)
    assert line_deduped == [
        (doc_id, text)
        for doc_id, text, _ in test_line_alignment.brute_force(filtered)
        if words(text)
    ]
    canonical_ids = {
        canonical_id for _, _, canonical_id in test_jaccard.brute_force(line_deduped)
    }
    assert (
        doc_deduped
        == [row for row in line_deduped if row[0] in canonical_ids]
        != line_deduped
    )
    expected = [
        (doc_id, remaining)
        for doc_id, _, remaining in test_substrings.brute_force(doc_deduped)
        if remaining
    ]
    assert [
        (doc_id, tuple(words(text))) for doc_id, text in final
    ] == expected and final != doc_deduped

    pieces = collect_dicts(corpus_pipeline.run(spark, sample))
    assert row_multiset(pieces, "doc_id piece start length ids") == Counter(
        expected_pieces(final, library_tokenizer)
    )
    assert (
        len(validate_sequences(pieces))
        <= sum(piece["length"] for piece in pieces) / 2048 + 2
    )


def test_stages_handle_edge_cases_and_preserve_columns(spark, sample, odd_docs):
    clashing_columns = [
        "kept",
        "log_weight",
        "n_removed",
        "removed",
        "component_id",
        "others",
        "ids",
    ]
    docs_df = odd_docs.withColumns(
        {name: lit("mine") for name in clashing_columns}
        | {"n_chars": lit(None).cast("long")}
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, sample)
        rows = collect_dicts(result_df)
        assert result_df.dtypes == docs_df.dtypes and {
            row[name] for row in rows for name in clashing_columns
        } == {"mine"}
        assert {(1, None), (2, ""), (4, "one")} <= row_multiset(
            rows, "doc_id text"
        ).keys()
        assert_extra_columns_preserved(rows)
    assert (
        corpus_pipeline.pack_sequences(spark, docs_df, sample)
        .filter("piece = 0")
        .count()
        == docs_df.count()
    )


def test_stages_handle_empty_input(spark, sample, no_docs):
    assert all(
        collect_dicts(stage(spark, no_docs, sample)) == []
        for _, stage in corpus_pipeline.STAGES
    )


def test_line_removal_udf_is_evaluated_once(spark, sample):
    cleaned_df = corpus_pipeline.remove_repeated_lines(
        spark, make_documents_df(spark, enumerate([generate_text(1, 20)] * 2)), sample
    )
    assert (
        cleaned_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert [row["doc_id"] for row in collect_dicts(cleaned_df)] == [0]


def test_all_jobs_handle_empty_tables(spark, data_dir):
    for table in (jobs.DOCUMENTS, jobs.LABELS, jobs.EMBEDDINGS):
        create_local_df(spark, [], table.schema).write.parquet(
            table_path(data_dir, table)
        )
    assert all(
        collect_dicts(job(spark, data_dir)) == []
        for job in (*jobs.JOBS, corpus_pipeline.run)
    )
