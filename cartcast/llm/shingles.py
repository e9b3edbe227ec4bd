"""Shingling: representing a text as a set of hashed word n-grams."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa

from cartcast.llm.arrays import run_start_mask, sequence_hashes, split, window_hashes
from cartcast.llm.words import Words


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Hashes are sensitive to case and punctuation. A text with fewer than ``shingle_size`` words,
    including an empty one, produces a single shingle of all its words.
    """
    words = Words(texts)
    hashes, starts = window_hashes(words.hashes, words.bounds, shingle_size)
    hashes_per_text = split(hashes, np.searchsorted(starts, words.bounds))
    shingle_sets = []
    for shingle_hashes, word_hashes in zip(
        hashes_per_text, split(words.hashes, words.bounds)
    ):
        if len(shingle_hashes):
            sorted_hashes = np.sort(shingle_hashes)
            shingle_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        else:
            shingle_sets.append(
                sequence_hashes(word_hashes, np.array([0, len(word_hashes)]))
            )
    return shingle_sets


def shingle_set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest that identifies a shingle set."""
    return blake2b(shingles, digest_size=16).digest()
