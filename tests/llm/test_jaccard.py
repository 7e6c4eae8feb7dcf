"""Check the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from support import assert_same_rows

from panelwatch.llm import census, definitions, jobs
from panelwatch.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from panelwatch.llm.signatures import prefix_signatures

from .corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_multiset,
    run_corpus_sql,
    collect_dicts,
    make_documents_df,
    generate_text,
    words,
)

COMPONENT_COLUMNS = "doc_id n_shingles component_id"


def shingles(text, n=5):
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def find_similar_pairs(rows, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        ):
            yield a, b, overlap, len(left) + len(right) - overlap


def brute_force(rows, similarity=SimilarityConfig()):
    components = [{i} for i in range(len(rows))]
    for a, b, _, _ in find_similar_pairs(rows, similarity):
        if components[a] is not components[b]:
            components[a] |= components[b]
            for i in components[b]:
                components[i] = components[a]
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingles(row[1], similarity.shingle_words)), min_id)
        for row, min_id in zip(rows, min_ids)
    )


def generate_near_duplicates(seed):
    """Generate near-duplicates by repeatedly editing a few base texts.

    One base text accounts for a third of the rows, and many pairs are close to the similarity threshold.
    """
    rng = random.Random(seed)
    texts = [
        words(generate_text(n, size))
        for n, size in enumerate([120, 1, 4, 5, 9, 20, 33, 64, 70, 130, 260])
    ]
    for n in range(450):
        edited = list(texts[0] if n % 3 == 0 else rng.choice(texts))
        for _ in range(rng.randint(0, 1 + len(edited) // 25)):
            position = rng.randint(0, len(edited))
            inserted = rng.choices(["x", "X", "y", f"z{n}"], k=rng.randint(0, 2))
            edited[position : position + rng.randint(0, 2)] = inserted
        texts.append(edited)
    return list(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))


def test_similar_sets_share_a_signature_within_size_bounds():
    rng = random.Random(1)
    for _ in range(3_000):
        percent, n_common = rng.choice([50, 75, 90, 100]), rng.randint(1, 90)
        n_exclusive = n_common * 100 // percent - n_common
        sides = [rng.randint(0, rng.randint(0, 1)) for _ in range(n_exclusive)] + [
            2
        ] * n_common
        if rng.random() < 0.5:
            rng.shuffle(sides)
        classes = sorted(
            rng.choices([1, 2, 3], [rng.random() ** 3 for _ in range(3)], k=len(sides))
        )
        universe = [(rng.getrandbits(63), k, side) for k, side in zip(classes, sides)]
        sets = [
            [(token, k) for token, k, side in universe if side in (set_index, 2)]
            for set_index in (0, 1)
        ]
        left, right = (
            prefix_signatures(*zip(*token_set), len(token_set), percent)
            for token_set in sets
        )
        assert any(
            left[key] >= len(sets[1]) and right[key] >= len(sets[0])
            for key in left.keys() & right.keys()
        )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(85, 3, class_limits=(2, 8), slice_shingles=3_000),
    ],
)
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(census, "HOT_HOLDERS", 40)
    rows = generate_near_duplicates(similarity.percent)
    grouped = collect_dicts(
        near_duplicate_groups(make_documents_df(spark, rows), similarity)
    )
    assert row_multiset(grouped, COMPONENT_COLUMNS) == brute_force(rows, similarity)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = generate_near_duplicates(3)
    similarity = SimilarityConfig(class_limits=(4, 30), slice_shingles=5_000)
    distinct_rows = sorted(
        (doc_id, text)
        for text, doc_id in {text: n for n, text in sorted(rows, reverse=True)}.items()
    )
    expected = [
        (distinct_rows[a][0], distinct_rows[b][0], *sizes)
        for a, b, *sizes in find_similar_pairs(distinct_rows, similarity)
    ]
    assert (
        sorted(similar_pairs(make_documents_df(spark, rows), similarity).collect())
        == expected
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = ["a b c d e f g h", "A B\nC d e f g", "a b c d e f", "É b", "é b", "É  B"]
    grouped = collect_dicts(
        near_duplicate_groups(make_documents_df(spark, enumerate(texts))).orderBy(
            "doc_id"
        )
    )
    assert [row["n_shingles"] for row in grouped] == [4, 3, 2, 1, 1, 1]
    assert [row["component_id"] for row in grouped] == [0, 0, 2, 3, 4, 3]


def test_handles_edge_case_rows(odd_docs, no_docs):
    grouped = collect_dicts(
        near_duplicate_groups(odd_docs.withColumn("component_id", odd_docs.text))
    )
    assert row_multiset(grouped, COMPONENT_COLUMNS) == brute_force(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(grouped)
    deduplicated = collect_dicts(drop_near_duplicates(odd_docs))
    assert row_multiset(deduplicated, "doc_id text") == Counter(
        set(EDGE_CASE_ROWS)
        - {(6, generate_text("twice", 40)), (None, generate_text("twice", 40))}
    )
    assert list(deduplicated[0]) == odd_docs.columns
    assert collect_dicts(near_duplicate_groups(no_docs)) == []


def test_job_matches_reference_sql(spark, sample):
    expected = run_corpus_sql(definitions.SHINGLE_COMPONENTS_SQL, sample)
    assert_same_rows(jobs.near_duplicates(spark, sample).toArrow(), expected)
