"""NumPy views of Arrow batches and vectorized word hashing, for use inside Spark tasks.

Variable-length lists are stored flattened, with ``offsets`` holding each list's start and the end of the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 4 << 20
MISSING = np.iinfo(np.int32).max

_LONG_SPAN = 64
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Odd multipliers with well-distributed bits: 2^64 divided by the golden ratio, and the two SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offset of each value."""
    has_large_offsets = pa.types.is_large_string(
        values.type
    ) or pa.types.is_large_binary(values.type)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if has_large_offsets else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, which Spark transfers much faster than an array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_offsets(values: pa.Array) -> np.ndarray:
    """Return the zero-based byte offsets of a string, binary or numeric list array, including the end offset."""
    if pa.types.is_list(values.type):
        return (
            lengths_to_offsets(values.value_lengths().fill_null(0).to_numpy())
            * values.type.value_type.byte_width
        )
    return flat_bytes(values)[1]


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole values, about ``chunk_bytes`` each, so working memory is independent of Spark's batch size."""
    bounds = run_offsets(byte_offsets(values)[:-1] // chunk_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of unsigned 32-bit keys at the speed of a plain sort."""
    indexed_keys = _pair_keys(keys, np.arange(len(keys)))
    indexed_keys.sort()
    return indexed_keys.astype(np.uint32).astype(np.intp)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values, so each input bit affects every output bit."""
    hashes = (hashes ^ hashes >> np.uint64(30)) * _MIX_1
    hashes ^= hashes >> np.uint64(27)
    hashes *= _MIX_2
    hashes ^= hashes >> np.uint64(31)
    return hashes


def build_pair_table(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a linear-probing hash table that maps pairs of unsigned 32-bit integers to their input indices."""
    keys = _pair_keys(left, right)
    n_slots = 8 << len(keys).bit_length()
    slot_keys = [0] * n_slots
    slot_values = [MISSING] * n_slots
    for index, (key, slot) in enumerate(
        zip(keys.tolist(), _initial_slots(keys, n_slots).tolist())
    ):
        while slot_values[slot] != MISSING and slot_keys[slot] != key:
            slot = (slot + 1) % n_slots
        slot_keys[slot], slot_values[slot] = key, index
    return np.array(slot_keys, np.uint64), np.array(slot_values, np.int32)


def lookup_pairs(
    table: tuple[np.ndarray, np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's index from a :func:`build_pair_table` table, or ``MISSING``, which exceeds any index."""
    slot_keys, slot_values = table
    keys = _pair_keys(left, right).ravel()
    slots = _initial_slots(keys, len(slot_keys))
    indices = slot_values[slots]
    unresolved = np.flatnonzero((slot_keys[slots] != keys) & (indices != MISSING))
    while len(unresolved):
        slots[unresolved] = probed_slots = (slots[unresolved] + 1) % len(slot_keys)
        indices[unresolved] = probed_values = slot_values[probed_slots]
        unresolved = unresolved[
            (slot_keys[probed_slots] != keys[unresolved]) & (probed_values != MISSING)
        ]
    return indices.reshape(left.shape)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)


def _initial_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return (keys * _GOLDEN >> np.uint64(65 - n_slots.bit_length())).view(np.int64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, or tab through carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in UTF-8 bytes."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the word n-gram starting at each position. The last ``n - 1`` hashes cover fewer than ``n`` words."""
    ngrams = hashes.copy()
    for step in range(1, min(n, len(hashes))):
        ngrams[:-step] *= _GOLDEN
        ngrams[:-step] += hashes[step:]
    return mix_hashes(ngrams)


class Words:
    """The byte ranges of the words in a batch of texts. ``offsets`` delimits each text's words.

    A word is a run of bytes with the same nonzero class. By default, words are split on ASCII whitespace.
    """

    def __init__(
        self,
        data: np.ndarray,
        text_offsets: np.ndarray,
        byte_classes: np.ndarray | None = None,
    ) -> None:
        byte_classes = ~is_space(data) if byte_classes is None else byte_classes
        is_boundary = np.append(run_start_mask(byte_classes), True)
        is_boundary[text_offsets] = True
        is_word_byte = byte_classes.astype(bool, copy=False)
        self.data = data
        self.starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        self.ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash per word, vectorized across words in eight-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_hashes(
            lengths.view(np.uint64) * _GOLDEN
            ^ blocks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN, 8):
            n_remaining = lengths[pending] - offset
            hashes[pending] = mix_hashes(
                hashes[pending]
                ^ blocks[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(n_remaining, 8)]
            )
            pending = pending[n_remaining > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``n``-word sliding window within a text."""
        counts = np.maximum(np.diff(self.offsets) - n + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), ranges(
            self.offsets[:-1], counts
        )
