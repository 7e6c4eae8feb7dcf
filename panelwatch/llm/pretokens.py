r"""Vectorized pre-tokenization for byte-level BPE, applied to a whole chunk of texts at once.

Boundaries are derived from the character classes of adjacent bytes and match the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import sys

import numpy as np

from panelwatch.llm.arrays import run_start_mask

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Unicode has no letters, numbers or spaces beyond its fourth plane.
_CLASSED_CODE_POINTS = 0x40000


def character_classes() -> np.ndarray:
    """Classify every code point using the tokenizers library, whose Unicode version differs from Python's."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    alphabet = "".join(
        "?" if 0xD800 <= code_point < 0xE000 else chr(code_point)
        for code_point in range(_CLASSED_CODE_POINTS)
    )
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        for _, (start, end) in Split(Regex(pattern), "removed").pre_tokenize_str(
            alphabet
        ):
            classes[start:end] = char_class
    return classes


def word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a word, plus a trailing True. Words never cross ``text_offsets``."""
    byte_classes = _byte_classes(data, classes)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_word_boundary = np.append(run_start_mask(byte_classes), True) | is_text_boundary

    # Split the last whitespace character before a word from its run. A plain space becomes the word's prefix.
    is_whitespace = byte_classes == _SPACE
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_prefix_space = is_last_whitespace & (data[:-1] == ord(" "))
    is_word_boundary[1:-1] &= ~is_prefix_space
    is_word_boundary[:-2] |= is_prefix_space
    standalone_starts = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
    for _ in range(2):
        standalone_starts -= data[standalone_starts] >> 6 == 0b10
    is_word_boundary[standalone_starts] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_boundary[matches + 1] = False
        is_word_boundary[matches + len(contraction)] = True
    return is_word_boundary


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to. ``data`` must be valid UTF-8."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = (
        2 + (data[lead_indices] >= 0xE0).astype(np.int8) + (data[lead_indices] >= 0xF0)
    )
    for width in (2, 3, 4):
        starts = lead_indices[widths == width]
        code_points = (data[starts] & 0x7F >> width).astype(np.int32)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        for offset in range(width):
            byte_classes[starts + offset] = classes[code_points]
    return byte_classes
