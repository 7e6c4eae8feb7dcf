"""Count tokens under a unigram model without materializing them.

A unigram tokenizer selects the segmentation with the highest sum of piece scores (Kudo, "Subword
Regularization", 2018). The forward score of a prefix does not depend on what follows it, so a task puts the
distinct pre-tokens of each chunk of texts into a trie and scores every shared prefix once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, replace, when

from panelwatch.llm.arrays import (
    MISSING,
    to_binary_array,
    lookup_pairs,
    flat_bytes,
    lengths_to_offsets,
    build_pair_table,
    ranges,
    run_start_mask,
)
from panelwatch.llm.frames import map_chunks, text_or_empty, with_struct_fields

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
TRIE_DEPTH = 256


class UnigramModel(NamedTuple):
    """An automaton with one state per piece prefix. Complete pieces have their score; other states have -inf."""

    states: dict[str, int]
    steps: tuple[np.ndarray, np.ndarray]
    scores: np.ndarray
    unknown_score: float


class _TrieLevel(NamedTuple):
    """Trie nodes at one depth, with their partial piece matches (longest first) and the score and count before each."""

    scores: np.ndarray
    counts: np.ndarray
    open_offsets: np.ndarray
    open_states: np.ndarray
    scores_before: np.ndarray
    counts_before: np.ndarray


def load_piece_scores(path: str) -> dict[str, float]:
    """Load the normal pieces and their log probabilities from a SentencePiece model file.

    Unigram models store log probabilities directly. BPE models store only integer ranks, so their pieces
    are assigned probabilities by Zipf's law, based on their order in the file.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in normal_ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(normal_ids) + 1)
        harmonic = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic) for rank in ranks]
    return dict(zip(model.id_to_piece(normal_ids), scores))


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens``, the number of pieces in each text's best segmentation.

    As in SentencePiece, a text gets a leading space, spaces are encoded as ``▁``, and an out-of-vocabulary
    character falls back to one token per UTF-8 byte. A pre-token is a word with its leading spaces, or a line
    break; pieces never cross pre-token boundaries. There is no shuffle, and only the model is broadcast.

    Null and empty texts have 0 tokens. Each row is counted independently and in full, regardless of ids,
    duplicate rows or text length. Ties go to the segmentation with the longer last piece. Empty input
    produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        tuple(build_unigram_model(piece_scores))
    )

    def count_chunk(texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = _pre_tokenize(texts)
        counts = terminal_counts(
            pre_tokens.dictionary, UnigramModel(*broadcast_model.value)
        )
        cumulative_counts = lengths_to_offsets(counts[pre_tokens.indices.to_numpy()])[
            offsets
        ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), np.diff(cumulative_counts)], ["n_pre_tokens", "n_tokens"]
        )

    text = text_or_empty()
    normalized = when(text == "", text).otherwise(
        concat(lit(" "), replace(text, lit(SPACE_MARK), lit(" ")))
    )
    return with_struct_fields(
        docs, map_chunks(count_chunk, "n_pre_tokens long, n_tokens long", normalized)
    )


def build_unigram_model(piece_scores: Mapping[str, float]) -> UnigramModel:
    """Index the pieces in a transition table that maps a state and a character to the next state."""
    pieces = {
        piece.replace(SPACE_MARK, " "): score for piece, score in piece_scores.items()
    }
    prefixes = sorted(
        {piece[: end + 1] for piece in pieces for end in range(len(piece))}
    )
    states = {prefix: state for state, prefix in enumerate(prefixes)}
    transitions = np.array(
        [(states.get(prefix[:-1], MISSING), ord(prefix[-1])) for prefix in prefixes]
    )
    scores = np.array([pieces.get(prefix, -math.inf) for prefix in prefixes])
    return UnigramModel(
        states,
        build_pair_table(*transitions.T),
        scores,
        min(pieces.values()) - UNKNOWN_PENALTY,
    )


def terminal_counts(words: pa.Array, model: UnigramModel) -> np.ndarray:
    """Return the token count at each word's terminal node, building and scoring the trie one level at a time."""
    lengths = pc.utf8_length(words).to_numpy()
    starts = lengths_to_offsets(lengths)
    characters = np.frombuffer(
        str(flat_bytes(words)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    counts = np.zeros(len(words), np.int64)
    for word_index in np.flatnonzero(lengths > TRIE_DEPTH):
        counts[word_index] = _count_long_pre_token(words[word_index].as_py(), model)

    active_words = np.flatnonzero((lengths > 0) & (lengths <= TRIE_DEPTH))
    nodes = np.zeros(len(active_words), np.int64)
    empty = np.zeros(0, np.int64)
    level = _TrieLevel(
        np.zeros(1),
        np.zeros(1, np.int64),
        np.zeros(2, np.int64),
        empty,
        np.zeros(0),
        empty,
    )
    depth = 0
    while len(active_words):
        edges, nodes = np.unique(
            nodes << 32 | characters[starts[active_words] + depth], return_inverse=True
        )
        level = _expand_level(level, edges >> 32, edges.astype(np.uint32), model)
        depth = depth + 1
        is_terminal = lengths[active_words] == depth
        counts[active_words[is_terminal]] = level.counts[nodes[is_terminal]]
        active_words = active_words[~is_terminal]
        nodes = nodes[~is_terminal]
    return counts


def _expand_level(
    level: _TrieLevel, parents: np.ndarray, characters: np.ndarray, model: UnigramModel
) -> _TrieLevel:
    """Run one Viterbi step. A child's last piece is either its own character or extends a parent's partial match."""
    char_states = lookup_pairs(model.steps, np.full(len(parents), MISSING), characters)
    new_matches = np.flatnonzero(char_states != MISSING)
    char_scores = np.full(len(parents), -math.inf)
    char_scores[new_matches] = model.scores[char_states[new_matches]]
    in_vocab = char_scores > -math.inf
    n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], characters, side="right")
    scores = level.scores[parents] + np.where(
        in_vocab, char_scores, model.unknown_score
    )
    counts = level.counts[parents] + np.where(in_vocab, 1, n_bytes)

    n_open = np.diff(level.open_offsets)[parents]
    child = np.repeat(np.arange(len(parents)), n_open)
    piece = ranges(level.open_offsets[parents], n_open)
    states = lookup_pairs(model.steps, level.open_states[piece], characters[child])
    extended_matches = np.flatnonzero(states != MISSING)
    child = child[extended_matches]
    piece = piece[extended_matches]
    states = states[extended_matches]
    candidate_scores = level.scores_before[piece] + model.scores[states]
    np.maximum.at(scores, child, candidate_scores)
    best = np.flatnonzero(candidate_scores == scores[child])
    best = best[run_start_mask(child[best])]
    counts[child[best]] = level.counts_before[piece[best]] + 1

    match_nodes = np.concatenate([child, new_matches])
    order = np.argsort(match_nodes, kind="stable")
    return _TrieLevel(
        scores,
        counts,
        lengths_to_offsets(np.bincount(match_nodes, minlength=len(parents))),
        np.concatenate([states, char_states[new_matches]])[order],
        np.concatenate(
            [level.scores_before[piece], level.scores[parents[new_matches]]]
        )[order],
        np.concatenate(
            [level.counts_before[piece], level.counts[parents[new_matches]]]
        )[order],
    )


def _count_long_pre_token(word: str, model: UnigramModel) -> int:
    """Count the tokens in a long pre-token with a scalar Viterbi pass, as its trie levels would have one node each."""
    scores = [0.0] + [-math.inf] * len(word)
    counts = [0] * (len(word) + 1)
    for start, character in enumerate(word):
        end, candidates = start + 1, []
        while (
            end <= len(word)
            and (state := model.states.get(word[start:end])) is not None
        ):
            candidates.append((end, model.scores.item(state), 1))
            end += 1
        if not candidates or candidates[0][1] == -math.inf:
            candidates.append((start + 1, model.unknown_score, len(character.encode())))
        for end, score, n_tokens in candidates:
            if scores[start] + score > scores[end]:
                scores[end], counts[end] = (
                    scores[start] + score,
                    counts[start] + n_tokens,
                )
    return counts[-1]


def _pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the pre-tokens of all texts as one flat array, and each text's offset into it."""
    data, text_offsets = flat_bytes(texts)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_newline[1:] | is_newline[:-1]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, offsets).view(
        pa.string()
    ).dictionary_encode(), np.searchsorted(offsets, text_offsets)
