"""Tests for sequence packing: document splitting, contiguous offsets, and swaps that improve on best fit."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from panelwatch.llm import bpe, jobs
from panelwatch.llm.packing import (
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_lengths,
    pack_pieces,
)
from panelwatch.runtime import create_local_df

from .corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_multiset,
    collect_dicts,
    read_sample_rows,
)


def expected_pieces(rows, tokenizer, capacity=2048):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, struct.pack(
                f"<{end - start}I", *ids[start:end]
            )


def validate_sequences(rows, capacity=2048):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece["length"] for piece in pieces), initial=0
        )
        assert [
            piece["offset"] for piece in pieces
        ] == offsets and total_length <= capacity
    return sequences


@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_is_no_worse_than_best_fit(lengths):
    def sum_squared_loads(bins):
        return sum(sum(lengths[item] for item in items) ** 2 for items in bins)

    bins = pack_lengths(lengths, 30)
    baseline_bins = best_fit(lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < sum(lengths[item] for item in items) <= 30 for items in bins)
    assert len(bins) <= len(baseline_bins) and sum_squared_loads(
        bins
    ) >= sum_squared_loads(baseline_bins)


def test_swaps_reduce_bin_count():
    assert (
        len(best_fit([4, 4, 3, 3, 3, 3], 10)),
        len(pack_lengths([4, 4, 3, 3, 3, 3], 10)),
    ) == (3, 2)
    rng = random.Random(1)
    lengths = [rng.randint(300, 800) for _ in range(3_000)]
    assert (
        len(pack_lengths(lengths, 2048))
        <= 1.02 * sum(lengths) / 2048
        < len(best_fit(lengths, 2048))
    )


def test_job_packs_every_piece_in_sample(spark, sample, library_tokenizer):
    rows = collect_dicts(jobs.packing_plan(spark, sample))
    pieces = expected_pieces(read_sample_rows(sample), library_tokenizer)
    expected = Counter((*piece, zlib.crc32(ids)) for *piece, ids in pieces)
    assert (
        list(rows[0])
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert row_multiset(rows, "doc_id piece start length ids_crc32") == expected
    assert (
        len(validate_sequences(rows)) <= sum(row["length"] for row in rows) / 2048 + 2
    )


def test_packing_and_assembly_handle_edge_cases_and_empty_input(
    odd_docs, no_docs, vocabulary, library_tokenizer
):
    encoded_df = bpe.encode(odd_docs, vocabulary, packed=True).drop("text")
    packed_df = pack_pieces(split_into_pieces(encoded_df, 100), 100, shard_pieces=5)
    rows = collect_dicts(packed_df)
    assert row_multiset(rows, "doc_id piece start length ids") == Counter(
        expected_pieces(EDGE_CASE_ROWS, library_tokenizer, 100)
    )
    assert_extra_columns_preserved(rows)
    expected = {
        key: b"".join(piece["ids"] for piece in pieces)
        for key, pieces in validate_sequences(rows, 100).items()
    }
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    } == expected
    assert (
        collect_dicts(
            pack_pieces(split_into_pieces(bpe.encode(no_docs, vocabulary, packed=True)))
        )
        == []
    )


def test_invalid_lengths_get_null_offset(spark):
    rows = collect_dicts(
        pack_pieces(
            create_local_df(spark, [(None,), (0,), (11,), (10,), (9,)], "length int"),
            10,
        )
    )
    assert {row["length"]: row["offset"] for row in rows} == {
        None: None,
        0: None,
        11: None,
        10: 0,
        9: 0,
    }
