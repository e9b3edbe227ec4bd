"""Split batches of text into words directly on UTF-8 bytes, without allocating per-word strings."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartcast.llm.arrays import from_binary, span_hashes


def between(data: np.ndarray, lower: str, upper: str) -> np.ndarray:
    """Return a mask of the bytes between ``lower`` and ``upper``, inclusive."""
    return data - np.uint8(ord(lower)) <= ord(upper) - ord(lower)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def translate_texts(texts: pa.Array, table: bytes) -> tuple[bytes, np.ndarray]:
    """Append a newline to each text and map the bytes through the translation ``table``.

    Returns the concatenated bytes and per-text offsets. Nulls are treated as empty.
    """
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    data, offsets = from_binary(terminated_texts)
    return data.tobytes().translate(table), offsets


class Words:
    """The words in a batch of texts, split on ASCII whitespace. A null text has no words.

    ``data`` holds the newline-terminated texts, with byte offsets in ``text_bounds``. Word ``n``
    is ``data[starts[n]:ends[n]]``, and ``bounds`` holds each text's offsets into the word arrays.
    """

    def __init__(self, texts: pa.Array) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.text_bounds = from_binary(terminated_texts)
        self.spaces = is_space(self.data)
        boundaries = np.flatnonzero(np.diff(self.spaces, prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)
