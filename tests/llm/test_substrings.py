"""Tests for seed-and-extend substring deduplication against a brute-force n-gram index."""

import random
from collections import Counter

import pytest
from support import assert_same_rows

from panelwatch.llm import census, definitions, jobs
from panelwatch.llm.substrings import remove_repeats

from .corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    run_corpus_sql,
    collect_dicts,
    make_documents_df,
    generate_text,
    words,
)


def brute_force(rows, n=13):
    def enumerate_ngrams(text):
        return enumerate(zip(*(words(text)[offset:] for offset in range(n))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids |= {ngram: doc_id for _, ngram in enumerate_ngrams(text)}
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate_ngrams(text)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(n)}
        yield doc_id, len(removed), tuple(
            word for pos, word in enumerate(words(text)) if pos not in removed
        )


def count_outcomes(rows):
    return Counter(
        (row["doc_id"], row["n_removed"], tuple(words(row["text"]))) for row in rows
    )


@pytest.mark.parametrize(
    ("alphabet", "min_words", "crowd"),
    [("ab", 13, 10**6), ("ab", 13, 20), ("abcde", 6, 3)],
)
def test_small_vocabulary_texts_match_brute_force(
    spark, monkeypatch, alphabet, min_words, crowd
):
    monkeypatch.setattr(census, "HOT_HOLDERS", 30)
    rng = random.Random(crowd)
    texts = [
        "".join(rng.choice(alphabet) + rng.choice("  \n\t") for _ in range(n % 60))
        for n in range(400)
    ]
    rows = list(zip(rng.sample(range(1_000), 400), texts))
    cleaned = collect_dicts(
        remove_repeats(make_documents_df(spark, rows), min_words, crowd)
    )
    assert count_outcomes(cleaned) == Counter(brute_force(rows, min_words))


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_text("passage", 60)
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {passage if n % 3 == 0 else ''} {generate_text(n % 700, 9)}",
        )
        for n in range(1, 2_400)
    ]
    cleaned = collect_dicts(remove_repeats(make_documents_df(spark, rows, 8)))
    assert count_outcomes(cleaned) == Counter(brute_force(rows))
    assert [row["doc_id"] for row in cleaned if passage in row["text"]] == [3]


def test_removal_preserves_whitespace_and_reports_source_id(spark):
    passage = generate_text("passage", 13)
    short_passage = generate_text("passage", 12)
    texts = [
        f"{passage} and again {passage}",
        f" A  b {passage}\n\nC\td {passage} e\n",
        f"{short_passage} F",
        passage,
    ]
    cleaned = collect_dicts(
        remove_repeats(make_documents_df(spark, enumerate(texts), 1)).orderBy("doc_id")
    )
    assert [row["text"] for row in cleaned] == [
        texts[0],
        " A  b\n\nC\td e\n",
        texts[2],
        "",
    ]
    assert [tuple(span.values()) for span in cleaned[1]["removed"]] == [
        (2, 15, 0),
        (17, 30, 0),
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    cleaned = collect_dicts(
        remove_repeats(odd_docs.withColumn("removed", odd_docs.text))
    )
    assert count_outcomes(cleaned) == Counter(brute_force(EDGE_CASE_ROWS))
    assert all(
        (row["doc_id"], row["text"]) in EDGE_CASE_ROWS
        for row in cleaned
        if not row["n_removed"]
    )
    assert_extra_columns_preserved(cleaned)
    assert collect_dicts(remove_repeats(no_docs)) == []


def test_job_matches_reference_sql(spark, sample):
    expected = run_corpus_sql(definitions.SUBSTRING_DEDUP_SQL, sample)
    assert_same_rows(jobs.substring_dedup(spark, sample).toArrow(), expected)
