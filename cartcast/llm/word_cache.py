"""Encode texts word by word, using a bounded cache to avoid re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartcast.llm.arrays import from_binary, span_hashes, to_binary
from cartcast.llm.words import between, is_space

# Larger slices have a lower proportion of distinct words.
ENCODING_SLICE_BYTES = 2**21

# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_IS_UNICODE_SPACE_SUFFIX = np.zeros((256, 256), bool)
_IS_UNICODE_SPACE_SUFFIX[
    tuple(zip(*(chr(space).encode()[-2:] for space in _UNICODE_SPACES)))
] = True


class WordCache:
    """Token ID cache that splits texts at word ends and calls ``encode_fn`` on cache misses.

    ``encode_fn`` maps UTF-8 binary values to binary values of little-endian 32-bit token IDs. The
    cache allocates 72 bytes per entry of ``capacity`` and is cleared when full.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.Array], capacity: int = 2**20
    ) -> None:
        self._encode_new = encode_fn
        self._entry_of_slot = np.zeros(4 * capacity, np.int32)
        self._pieces = _BinaryPool(capacity, 16 * capacity)
        self._ids = _BinaryPool(capacity, 24 * capacity)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = from_binary(texts)
        is_boundary = _find_word_ends(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary(data, boundaries).dictionary_encode()
        encoded = self._look_up(pieces.dictionary).take(pieces.indices)
        token_ids, piece_offsets = from_binary(encoded, "<u4")
        return token_ids, piece_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs of each piece, encoding and caching any misses.

        Entries are located by hash, then compared byte for byte to rule out collisions.
        """
        data, offsets = from_binary(pieces)
        slots = span_hashes(data, offsets[:-1], offsets[1:]) % len(self._entry_of_slot)
        entries = self._entry_of_slot[slots]
        miss_indices = np.flatnonzero(pc.not_equal(self._pieces.take(entries), pieces))
        cached_ids = self._ids.take(entries)
        if not len(miss_indices):
            return cached_ids
        new_pieces = pieces.take(miss_indices)
        new_ids = self._encode_new(new_pieces)
        self._remember(slots[miss_indices], new_pieces, new_ids)
        take_indices = np.arange(len(pieces))
        take_indices[miss_indices] = len(pieces) + np.arange(len(miss_indices))
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)

    def _remember(
        self, slots: np.ndarray, pieces: pa.Array, token_ids: pa.Array
    ) -> None:
        if self._pieces.has_room_for(pieces) and self._ids.has_room_for(token_ids):
            self._entry_of_slot[slots] = self._pieces.count + np.arange(len(slots))
            self._pieces.append(pieces)
            self._ids.append(token_ids)
        else:
            self._entry_of_slot[:] = 0
            self._pieces.count = self._ids.count = 1


class _BinaryPool:
    """Fixed-size storage for binary values.

    Entry 0 is an empty sentinel. Text pieces are never empty, so it cannot match one.
    """

    def __init__(self, entries: int, size: int) -> None:
        self._data = np.empty(size, np.uint8)
        self._bounds = np.zeros(entries + 2, np.int64)
        self.count = 1

    def has_room_for(self, values: pa.Array) -> bool:
        free_bytes = len(self._data) - self._bounds[self.count]
        free_entries = len(self._bounds) - 1 - self.count
        return len(values) <= free_entries and len(from_binary(values)[0]) <= free_bytes

    def append(self, values: pa.Array) -> None:
        data, offsets = from_binary(values)
        end = self._bounds[self.count]
        self._data[end : end + len(data)] = data
        self._bounds[self.count : self.count + len(offsets)] = end + offsets
        self.count += len(values)

    def take(self, entries: np.ndarray) -> pa.Array:
        return to_binary(self._data, self._bounds[: self.count + 1]).take(entries)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of word ends over every byte offset, including the end of the data.

    A word ends where ASCII whitespace follows a character that is not ASCII or Unicode whitespace,
    or where a period or comma follows a lowercase ASCII letter.
    """
    space_mask = is_space(data)
    punctuation_mask = (data == ord(".")) | (data == ord(","))
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1 : len(data)] = (space_mask[1:] & ~space_mask[:-1]) | (
        punctuation_mask[1:] & between(data[:-1], "a", "z")
    )
    multibyte_ends = np.flatnonzero(is_word_end[1:] & (data >= 0x80)) + 1
    is_word_end[multibyte_ends] = ~_IS_UNICODE_SPACE_SUFFIX[
        data[multibyte_ends - 2], data[multibyte_ends - 1]
    ]
    return is_word_end
