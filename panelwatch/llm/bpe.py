"""Byte-level BPE encoding and decoding, with merges applied on contiguous rank arrays.

There is no shuffle, and only the vocabulary is broadcast. Each task splits a chunk of texts into
words, encodes each distinct word once, and copies its token IDs to every occurrence.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, size

from panelwatch.llm.arrays import (
    MISSING,
    to_binary_array,
    byte_offsets,
    lookup_pairs,
    flat_bytes,
    lengths_to_offsets,
    build_pair_table,
    ranges,
    run_offsets,
)
from panelwatch.llm.frames import map_chunks, text_or_empty
from panelwatch.llm.pretokens import character_classes, word_boundaries

ID_TYPE = np.dtype("<u4")
SHORT_WORD_BYTES = 128


class Vocabulary(NamedTuple):
    """A byte-level BPE model stored as flat arrays."""

    byte_ids: np.ndarray
    merges: tuple[np.ndarray, np.ndarray]
    merged_ids: np.ndarray
    token_bytes: np.ndarray
    token_offsets: np.ndarray
    special_ids: dict[bytes, int]
    classes: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token ID pair, or ``MISSING`` if the pair has no merge rule."""
        return lookup_pairs(self.merges, left, right)


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format. Raise ``ValueError`` for other tokenizer types."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = spec["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    special_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }

    # The file stores visible Latin-1 bytes as is and maps all other bytes to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 256))
    id_to_token = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token, token_id in ids.items()
    }
    token_to_id = {token: token_id for token_id, token in id_to_token.items()}
    id_to_token |= {token_id: token for token, token_id in special_ids.items()}
    tokens = [
        id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)
    ]

    left, right, merged = (
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], ID_TYPE)
        .reshape(-1, 3)
        .T
    )
    return Vocabulary(
        np.array([token_to_id[bytes([byte])] for byte in range(256)], ID_TYPE),
        build_pair_table(left, right),
        merged.copy(),
        np.frombuffer(b"".join(tokens), np.uint8),
        lengths_to_offsets(np.array([len(token) for token in tokens])),
        special_ids,
        character_classes(),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    match_special: bool = True,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text, adding ``ids`` and ``n_tokens``. If ``packed``, ``ids`` is binary (little-endian uint32).

    The IDs match the ``tokenizers`` library's output with ``add_special_tokens=False``. As in that library,
    a special token that appears in the text is encoded as that token, unless ``match_special`` is false.

    Null text is treated as empty and has no tokens. Rows are encoded independently and without truncation,
    so document IDs, duplicate rows and text length do not matter. Merge ties are broken left to right.
    Empty input produces empty output.
    """
    model = vocabulary if match_special else vocabulary._replace(special_ids={})
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = encode_texts(texts, Vocabulary(*broadcast_model.value))
        return (
            to_binary_array(ids, offsets)
            if packed
            else pa.ListArray.from_arrays(offsets, ids.view(np.int32))
        )

    encoded_df = docs.withColumn(
        "ids",
        map_chunks(encode_chunk, "binary" if packed else "array<int>", text_or_empty()),
    )
    n_tokens = length("ids") / ID_TYPE.itemsize if packed else size("ids")
    return encoded_df.withColumn("n_tokens", n_tokens.cast("long"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or unpacked ``ids`` into a ``decoded`` column, including special tokens.

    A null ``ids`` value decodes to an empty string, and null or unknown token IDs are skipped. Invalid
    UTF-8, such as a character split at a sequence boundary, is replaced with U+FFFD.
    """
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(
        (vocabulary.token_bytes, vocabulary.token_offsets)
    )

    def decode_chunk(chunk: pa.Array) -> pa.Array:
        if pa.types.is_list(chunk.type):
            ids = chunk.flatten().fill_null(-1).to_numpy().view(ID_TYPE)
            offsets = byte_offsets(chunk)
        else:
            data, offsets = flat_bytes(chunk.fill_null(b""))
            ids = data.view(ID_TYPE)
        # All unknown IDs map to the empty sentinel token at the end of the vocabulary.
        tokens = to_binary_array(*broadcast_tokens.value)
        text, token_starts = flat_bytes(tokens.take(np.minimum(ids, len(tokens) - 1)))
        bounds = token_starts[offsets // ID_TYPE.itemsize].tolist()
        return pa.array(
            [
                str(text[start:end], "utf-8", "replace")
                for start, end in pairwise(bounds)
            ],
            pa.string(),
        )

    ids = (
        col("ids")
        if dict(encoded_df.dtypes)["ids"] == "binary"
        else col("ids").try_cast("array<int>")
    )
    return encoded_df.withColumn("decoded", map_chunks(decode_chunk, "string", ids))


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch of texts, returning the flattened token IDs and each text's offset into them."""
    data, text_offsets = flat_bytes(texts)
    special_spans = np.array(
        list(_find_special_token_spans(data, text_offsets, vocabulary)), np.int64
    ).reshape(-1, 2)
    is_boundary = word_boundaries(
        data, np.append(text_offsets, special_spans), vocabulary.classes
    )
    is_boundary[
        ranges(special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1)
    ] = False
    word_offsets = np.flatnonzero(is_boundary)

    words = to_binary_array(data, word_offsets).dictionary_encode()
    ids, id_offsets = flat_bytes(
        _encode_words(words.dictionary, vocabulary).take(words.indices)
    )
    return (
        ids.view(ID_TYPE),
        id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
    )


def _find_special_token_spans(
    data: np.ndarray, text_offsets: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[int, int]]:
    if vocabulary.special_ids:
        pattern = re.compile(
            b"|".join(
                map(re.escape, sorted(vocabulary.special_ids, key=len, reverse=True))
            )
        )
        for start, end in pairwise(text_offsets.tolist()):
            yield from (match.span() for match in pattern.finditer(data, start, end))


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return each word's packed token IDs. Merges run in place, since a word never has more tokens than bytes."""
    data, offsets = flat_bytes(words)
    starts, counts = offsets[:-1], np.diff(offsets)
    ids = vocabulary.byte_ids[data]
    for special_token, special_id in vocabulary.special_ids.items():
        if (word_index := words.index(special_token).as_py()) >= 0:
            ids[starts[word_index]], counts[word_index] = special_id, 1
    long_indices = np.flatnonzero(counts > SHORT_WORD_BYTES)
    _merge_short_words(ids, starts, counts, vocabulary)
    for word_index in long_indices:
        merged = _merge_long_word(
            ids[starts[word_index] : offsets[word_index + 1]], vocabulary
        )
        (
            ids[starts[word_index] : starts[word_index] + len(merged)],
            counts[word_index],
        ) = merged, len(merged)
    return to_binary_array(ids[ranges(starts, counts)], lengths_to_offsets(counts))


def _merge_short_words(
    ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Apply BPE merges in place. Each word has a row in ``tokens`` and a row of adjacent-pair ranks in ``ranks``.

    Each iteration merges the lowest-ranked pair in every row and recomputes the two neighbouring ranks.
    Rows of equal width are processed as a batch, and shorter words are added once it shrinks to their width.
    """
    short_indices = np.flatnonzero((counts > 1) & (counts <= SHORT_WORD_BYTES))
    short_indices = short_indices[
        np.argsort(counts[short_indices].astype(np.uint8), kind="stable")
    ]
    indices_by_width = {
        counts[short_indices[a]]: short_indices[a:b]
        for a, b in pairwise(run_offsets(counts[short_indices]))
    }
    max_width = max(indices_by_width, default=1)
    active_indices, tokens, ranks = (
        short_indices[:0],
        np.empty((0, max_width), ID_TYPE),
        np.empty((0, max_width - 1), np.int32),
    )
    for width in range(max_width, 1, -1):
        if width in indices_by_width:
            new_tokens = ids[starts[indices_by_width[width], None] + np.arange(width)]
            active_indices, tokens = np.concatenate(
                [active_indices, indices_by_width[width]]
            ), np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, vocabulary.ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

        merge_positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(active_indices)), merge_positions]
        can_merge = min_ranks != MISSING
        finished_indices = active_indices[~can_merge]
        (
            ids[starts[finished_indices, None] + np.arange(width)],
            counts[finished_indices],
        ) = (tokens[~can_merge], width)

        tokens, ranks = (
            _delete_cells(table, can_merge, merge_positions)
            for table in (tokens, ranks)
        )
        active_indices, merge_positions = (
            active_indices[can_merge],
            merge_positions[can_merge],
        )
        tokens[np.arange(len(active_indices)), merge_positions] = vocabulary.merged_ids[
            min_ranks[can_merge]
        ]
        for adjacent_positions in (merge_positions - 1, merge_positions):
            rows = np.flatnonzero(
                (adjacent_positions >= 0) & (adjacent_positions < width - 2)
            )
            left = rows * (width - 1) + adjacent_positions[rows]
            ranks.put(
                left - rows, vocabulary.ranks(tokens.take(left), tokens.take(left + 1))
            )
    ids[starts[active_indices]], counts[active_indices] = tokens[:, 0], 1


def _delete_cells(
    table: np.ndarray, row_mask: np.ndarray, column_indices: np.ndarray
) -> np.ndarray:
    """Select the rows in ``row_mask`` and delete from each the element given by ``column_indices``."""
    width = table.shape[1]
    keep_mask = np.repeat(row_mask, width)
    keep_mask[np.arange(0, table.size, width) + column_indices] = False
    return table.ravel()[keep_mask].reshape(np.count_nonzero(row_mask), width - 1)


def _merge_long_word(byte_ids: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges using a heap and a doubly linked list, since scanning is quadratic in word length."""
    tokens: list[int | None] = [*byte_ids.tolist(), None]
    prev_index = list(range(-1, len(tokens) - 1))
    next_index = list(range(1, len(tokens) + 1))
    ranks = vocabulary.ranks(byte_ids[:-1], byte_ids[1:]).tolist()
    rank_cache = dict(zip(pairwise(tokens), ranks))

    def get_rank(left: int) -> int:
        pair = (
            (None, None)
            if tokens[left] is None
            else (tokens[left], tokens[next_index[left]])
        )
        if pair not in rank_cache:
            rank_cache[pair] = (
                MISSING
                if None in pair
                else vocabulary.ranks(*np.array(pair)[:, None]).item()
            )
        return rank_cache[pair]

    heap = sorted((rank, left) for left, rank in enumerate(ranks) if rank != MISSING)
    while heap:
        rank, left = heapq.heappop(heap)
        if rank == get_rank(left):
            right = next_index[left]
            tokens[left], tokens[right] = int(vocabulary.merged_ids[rank]), None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for position in (prev_index[left], left):
                if (new_rank := get_rank(position)) != MISSING:
                    heapq.heappush(heap, (new_rank, position))
    return [token for token in tokens if token is not None]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [model.get("ignore_merges")]
    unsupported_options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
