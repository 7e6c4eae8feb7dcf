"""Tests for patience diff, and for line deduplication against a brute-force reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import takewhile

from hypothesis import given
from hypothesis import strategies as st

from panelwatch.llm import jobs
from panelwatch.llm.line_alignment import remove_common_blocks
from panelwatch.llm.patience import align, common_blocks

from .corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_multiset,
    collect_dicts,
    make_documents_df,
    generate_text,
    read_sample_rows,
)

SEQUENCES = st.lists(st.integers(0, 8), max_size=20)


def count_words(line):
    return len(re.sub("([\u3040-\u30ff\u3400-\u9fff])", r" \1 ", line).split())


def brute_force(rows):
    """Remove duplicates of earlier documents: blocks of at least 40 characters or 3 words, and lines in over 8 rows."""
    doc_lines = [
        [
            (n, line.strip())
            for n, line in enumerate((text or "").split("\n"))
            if line.strip()
        ]
        for _, text in rows
    ]
    occurrences = defaultdict(list)
    doc_freq = Counter()
    for (doc_id, _), lines in zip(rows, doc_lines):
        for pos, (_, line) in enumerate(lines if doc_id is not None else []):
            occurrences[line].append((doc_id, lines, pos))
        doc_freq.update({line for _, line in lines if doc_id is not None})
    for (doc_id, text), current_lines in zip(rows, doc_lines):
        removed = set()
        for start, (_, line) in enumerate(current_lines if doc_id is not None else []):
            for suffix in (
                lines[pos:]
                for other_id, lines, pos in occurrences[line]
                if other_id < doc_id
            ):
                block = [
                    entry
                    for entry, _ in takewhile(
                        lambda pair: pair[0][1] == pair[1][1],
                        zip(current_lines[start:], suffix),
                    )
                ]
                if (
                    sum(len(line) for _, line in block) >= 40
                    or sum(count_words(line) for _, line in block) >= 3
                ):
                    removed.update(range(block[0][0], block[-1][0] + 1))
                elif doc_freq[line] > 8:
                    removed.add(block[0][0])
        yield doc_id, text and "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed
        ), len(removed)


@given(SEQUENCES, SEQUENCES)
def test_alignment_is_a_common_subsequence_and_blocks_are_shared(left, right):
    index_pairs = sorted(align(left, right).items())
    assert all(left[a] == right[b] for a, b in index_pairs) and [
        b for _, b in index_pairs
    ] == sorted({b for _, b in index_pairs})
    assert all(
        bytes(left[start:end]) in bytes(right)
        for start, end in common_blocks(left, right)
    )
    assert len(align(left, left)) == len(left)


def test_diff_anchors_on_unique_lines_and_detects_moved_blocks():
    assert align("xxxA", "Axxx") == {3: 0}
    assert align("A}}B}", "A}B}}") == {0: 0, 1: 1, 3: 2, 4: 3}
    assert common_blocks("CDE-AB", "ABCDE") == [(0, 3), (4, 6)]
    assert common_blocks("AB-AB", "AB") == [(0, 2), (3, 5)]


def test_removes_blocks_from_later_document_only(spark):
    shared_line = generate_text(1, 10)
    unique_line = generate_text(2, 10)
    menu = "Home\nProducts and prices\nAbout us\nContact and imprint"
    later_text = f"Mine\n  {shared_line}\r\n\nYes.\nMine\nNo.\n{generate_text(3, 10)}"
    texts = [
        f"{shared_line}\nYes.\n{unique_line}\nNo.\n{menu}",
        later_text,
        f"{menu}\nEnd",
    ]
    cleaned = collect_dicts(
        remove_common_blocks(make_documents_df(spark, enumerate(texts))).orderBy(
            "doc_id"
        )
    )
    assert [row["text"] for row in cleaned] == [
        texts[0],
        f"Mine\nMine\nNo.\n{generate_text(3, 10)}",
        "End",
    ]
    assert cleaned[1]["removed"] == [{"start": 1, "end": 4, "source_id": 0}]


def test_removes_short_duplicate_lines_regardless_of_context(spark):
    # The footers are synthetic test data.
    doc_freq = {
        "Thanks for reading our page.": 30,
        "See you soon": 2,
        "ご覧いただき感謝します": 2,
        "Share this": 9,
        "Oh no": 8,
    }
    footers = [footer for footer, n_docs in doc_freq.items() for _ in range(n_docs)]
    rows = [
        (n, f"{generate_text(n, 9)}\n{footer}\n{generate_text((n, 1), 9)}\n{footer}")
        for n, footer in enumerate(footers)
    ]
    for options, retained_footer in (({}, "Oh no"), ({"min_words": 1}, None)):
        cleaned = collect_dicts(
            remove_common_blocks(make_documents_df(spark, rows), **options).orderBy(
                "doc_id"
            )
        )
        assert [row["text"] for row in cleaned] == [
            (
                text
                if footer == retained_footer or n == footers.index(footer)
                else text.replace(f"\n{footer}", "")
            )
            for (n, text), footer in zip(rows, footers)
        ]


def test_short_line_blocks_repeated_in_source_match_brute_force(spark):
    rng = random.Random(7)
    rows = [
        (n, "\n".join(f"{rng.choice('abcd')}{n // 3}" for _ in range(15)))
        for n in range(90)
    ]
    cleaned = collect_dicts(remove_common_blocks(make_documents_df(spark, rows)))
    assert row_multiset(cleaned, "doc_id text n_removed") == Counter(brute_force(rows))


def test_overlapping_documents_with_boilerplate_and_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        "\n".join(generate_text((n, line), 9) for line in range(8)) for n in range(40)
    ]
    for n in range(300):
        copied_lines = [
            line
            for text in rng.sample(texts, 2)
            for line in text.split("\n")[rng.randrange(4) :][:4]
        ]
        lines = [
            *dict.fromkeys(
                [*copied_lines, generate_text(n, 2), generate_text("footer", 12)]
            )
        ]
        texts.append(texts[0] if n % 3 == 0 else "\n".join(lines))
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    cleaned = collect_dicts(remove_common_blocks(make_documents_df(spark, rows)))
    assert row_multiset(cleaned, "doc_id text n_removed") == Counter(brute_force(rows))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    cleaned = collect_dicts(
        remove_common_blocks(odd_docs.withColumn("n_removed", odd_docs.text))
    )
    assert row_multiset(cleaned, "doc_id text n_removed") == Counter(
        brute_force(EDGE_CASE_ROWS)
    )
    assert_extra_columns_preserved(cleaned)
    assert collect_dicts(remove_common_blocks(no_docs)) == []


def test_job_matches_brute_force(spark, sample):
    cleaned = collect_dicts(jobs.line_dedup(spark, sample))
    assert row_multiset(cleaned, "doc_id text n_removed") == Counter(
        brute_force(read_sample_rows(sample))
    )
