"""Tests for BPE encoding and unigram token counts against the tokenizers library."""

import hashlib
import random
import re
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers.models import Unigram

from panelwatch.llm import bpe, jobs, token_counts
from panelwatch.runtime import create_local_df

from .corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_dicts,
    make_documents_df,
    read_sample_rows,
)

FRAGMENTS = [
    *"'s 't 're 'll 'd ' s l r e a the é 日本 1 23 . ! 😀 <|endoftext|> <| ▁ \x00 ՘ \U00011de0".split(
        " "
    ),
    *(" ", "  ", "\n", "\t", "\x1c", "\u0085", " ", "　", " " * 140, "ab" * 150),
]


def generate_random_texts(n):
    rng = random.Random(n)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(n)]


def test_token_ids_match_library_on_random_text(vocabulary, library_tokenizer):
    texts = generate_random_texts(10_000)
    ids, offsets = bpe.encode_texts(pa.array(texts), vocabulary)
    for i, expected in enumerate(
        library_tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == expected.ids, texts[i]


def test_round_trip_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, vocabulary, library_tokenizer
):
    round_trip_df = bpe.decode(
        bpe.encode(odd_docs.withColumn("ids", lit(1)), vocabulary), vocabulary
    )
    rows = collect_dicts(round_trip_df)
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            row["ids"]
            == library_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert (row["decoded"], row["n_tokens"]) == (row["text"] or "", len(row["ids"]))
    assert_extra_columns_preserved(rows)
    assert collect_dicts(bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary)) == []


def test_special_tokens_can_be_encoded_as_plain_text(spark, vocabulary):
    docs_df = make_documents_df(spark, [(1, "<|endoftext|>")])
    assert [
        bpe.encode(docs_df, vocabulary, match_special).first().n_tokens
        for match_special in (True, False)
    ] == [1, 7]


def test_decode_matches_library_on_arbitrary_ids(spark, vocabulary, library_tokenizer):
    rng = random.Random(3)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(n % 9)]
        for n in range(500)
    ]
    binary_df = create_local_df(
        spark,
        [*((struct.pack(f"<{len(ids)}I", *ids),) for ids in id_lists), (None,)],
        "ids binary",
    )
    expected = [
        *library_tokenizer.decode_batch(id_lists, skip_special_tokens=False),
        "",
    ]
    array_df = create_local_df(
        spark,
        [*(([None, *ids, 2**40],) for ids in id_lists), (None,)],
        "ids array<long>",
    )
    for encoded_df in (binary_df, array_df):
        assert [
            row["decoded"] for row in collect_dicts(bpe.decode(encoded_df, vocabulary))
        ] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(jobs.tokenizer_file("word_bpe_49k.json"))


def test_round_trip_job_digests_match_library(spark, sample, library_tokenizer):
    def compute_digests(text):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in read_sample_rows(sample)
    ]
    assert sorted(jobs.bpe_round_trip(spark, sample).collect()) == sorted(expected)


@pytest.fixture(scope="module")
def library_count(piece_scores):
    min_score = min(piece_scores.values())
    fallbacks = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    model = Unigram([*fallbacks, *piece_scores.items()], unk_id=0, byte_fallback=True)

    def count_tokens(text):
        pre_tokens = (
            re.findall("\n|▁+[^▁\n]*|[^▁\n]+", f" {text}".replace(" ", "▁"))
            if text
            else []
        )
        return len(pre_tokens), sum(len(model.tokenize(word)) for word in pre_tokens)

    return count_tokens


def test_unigram_counts_match_library(spark, piece_scores, library_count):
    for row in collect_dicts(
        token_counts.count_tokens(
            make_documents_df(spark, enumerate(generate_random_texts(3_000))),
            piece_scores,
        )
    ):
        assert (row["n_pre_tokens"], row["n_tokens"]) == library_count(
            row["text"]
        ), row["text"]


def test_unigram_counts_handle_edge_cases_and_empty_input(
    odd_docs, no_docs, piece_scores, library_count
):
    rows = collect_dicts(
        token_counts.count_tokens(
            odd_docs.withColumn("n_tokens", lit("old")), piece_scores
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        (row["n_pre_tokens"], row["n_tokens"]) == library_count(row["text"])
        for row in rows
    )
    assert_extra_columns_preserved(rows)
    assert collect_dicts(token_counts.count_tokens(no_docs, piece_scores)) == []


def test_segmentation_maximizes_score_and_breaks_ties_by_longer_piece():
    model = token_counts.build_unigram_model(
        {"a": -1, "b": -1, "c": -1, "ab": -2, "bc": -5, "abc": -9}
    )
    counts = token_counts.terminal_counts(
        pa.array(["a", "ab", "abc", "bc", "aé", ""]), model
    )
    assert counts.tolist() == [1, 1, 2, 2, 3, 0]


def test_token_count_job_matches_library_on_sample(spark, sample, library_count):
    expected = [
        (doc_id, *library_count(text)) for doc_id, text in read_sample_rows(sample)
    ]
    assert sorted(jobs.unigram_token_counts(spark, sample).collect()) == sorted(
        expected
    )
