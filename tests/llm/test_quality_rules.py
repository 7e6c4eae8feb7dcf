"""Tests for the quality rules against Python and SQL reference implementations and the sample labels."""

import random
from collections import Counter

from support import assert_same_rows

from panelwatch.llm import definitions, jobs
from panelwatch.llm.quality_rules import Rule, apply_rules

from .corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_multiset,
    run_corpus_sql,
    collect_dicts,
    make_documents_df,
    generate_text,
    read_sample_rows,
    words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)


def brute_force(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "a\n", "b\t", "#é ", "\n", " "]
    rows = [
        (n, "".join(rng.choices(parts[: rng.randint(1, 7)], k=n % 70)))
        for n in range(400)
    ]
    assert row_multiset(
        collect_dicts(apply_rules(make_documents_df(spark, rows))), BASE_COLUMNS
    ) == Counter(brute_force(*row) for row in rows)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    results = collect_dicts(apply_rules(odd_docs.withColumn("kept", odd_docs.text)))
    assert row_multiset(results, BASE_COLUMNS) == Counter(
        brute_force(*row) for row in EDGE_CASE_ROWS
    )
    assert all(row["kept"] is False for row in results if row["base_failed"])
    assert_extra_columns_preserved(results)
    assert apply_rules(no_docs).isEmpty()


def test_reports_each_failed_rule_by_name(spark):
    lines = [generate_text(line, 9) for line in range(8)]
    texts = {
        "too_short": generate_text(1, 19),
        "repetitive": f"{generate_text(2, 10)} " * 3,
        "word_length": generate_text(3, 30) + "x" * 400,
        "symbols": generate_text(4, 30) + "####",
        "stop_words": " ".join(f"word{n}" for n in range(30)),
        "capitals": generate_text(5, 30).upper(),
        "stutter": " ".join(f"{word} {word}" for word in words(generate_text(8, 20))),
        "repeated_lines": generate_text(6, 30) + "\nagain" * 5,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    results = collect_dicts(
        apply_rules(
            make_documents_df(spark, enumerate([*texts.values(), generate_text(7, 20)]))
        ).orderBy("doc_id")
    )
    assert [(row["kept"], row["failed_rules"]) for row in results] == [
        *((False, [name]) for name in texts),
        (True, []),
    ]


def test_ratio_at_threshold_passes(spark):
    boundary_text = (
        f"{generate_text(1, 9)} {generate_text(2, 41)} apart {generate_text(1, 9)}"
    )
    (row,) = collect_dicts(
        apply_rules(
            make_documents_df(spark, [(1, boundary_text)]),
            [Rule("size", "n_words", least=60, most=60)],
        )
    )
    assert (row["n_repeat_words"], row["kept"]) == (18, True)


def test_job_matches_reference_sql_without_python_udf_or_shuffle(spark, sample):
    result_df = jobs.rule_verdicts(spark, sample)
    assert_same_rows(
        result_df.select(*BASE_COLUMNS.split()).toArrow(),
        run_corpus_sql(definitions.BASE_MEASURES_SQL, sample),
    )
    plan = result_df.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, large_sample):
    results = {
        row["doc_id"]: row
        for row in collect_dicts(jobs.rule_verdicts(spark, large_sample))
    }
    labels = read_sample_rows(large_sample, "labels", "doc_id quality")
    high_quality_kept = [
        results[doc_id]["kept"]
        for doc_id, quality in labels
        if quality and not results[doc_id]["base_failed"]
    ]
    low_quality_kept = [
        results[doc_id]["kept"] for doc_id, quality in labels if not quality
    ]
    assert sum(high_quality_kept) >= 0.995 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.01 * len(low_quality_kept)
