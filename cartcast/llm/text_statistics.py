"""Per-document text statistics, computed in one pass over the text's bytes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartcast.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_ids,
    run_start_mask,
    span_hashes,
    segment_sums,
    window_hashes,
)
from cartcast.llm.tasks import Columns, with_computed_columns
from cartcast.llm.words import Words, between

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_exclamations",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace these counts, computed over the full text. All are 0 for null or blank text.

    ``n_words``         words, delimited by ASCII whitespace
    ``word_chars``      code points in words
    ``n_symbols``       characters in ``SYMBOLS``
    ``n_capitals``, ``n_digits``, ``n_exclamations``  ASCII capitals, digits and exclamation marks
    ``n_lines``         non-blank lines, split on line feeds
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words in any window of ``REPEAT_WINDOW`` words that occurs more than once
    ``n_echo_words``    words equal to the previous word

    Lines, windows and words are compared by 64-bit hashes.
    """
    return with_computed_columns(
        docs,
        "text",
        _compute_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


def _compute_counts(texts: pa.Array) -> Columns:
    words = Words(texts)
    data = words.data

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.text_bounds, np.int32)

    return (
        np.diff(words.bounds),
        count_bytes(~words.spaces & ~between(data, "\x80", "\xbf")),
        count_bytes(np.logical_or.reduce([data == symbol for symbol in SYMBOLS])),
        count_bytes(between(data, "A", "Z")),
        count_bytes(between(data, "0", "9")),
        count_bytes(data == ord("!")),
        *_count_lines(words),
        _count_repeat_words(words),
        _count_echo_words(words),
    )


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    bounds = np.searchsorted(starts, words.text_bounds)
    keys = (
        span_hashes(words.data, starts, ends)
        + segment_ids(bounds, np.uint64) * GOLDEN_RATIO_64
    )
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return np.diff(bounds), segment_sums(is_duplicate, bounds)


def _count_repeat_words(words: Words) -> np.ndarray:
    hashes, starts = window_hashes(words.hashes, words.bounds, REPEAT_WINDOW)
    keys = hashes + segment_ids(words.bounds, np.uint64)[starts] * GOLDEN_RATIO_64
    order = np.argsort(keys)
    is_duplicate = ~run_start_mask(keys[order])
    repeated_starts = starts[order[is_duplicate | np.roll(is_duplicate, -1)]]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return segment_sums(is_covered, words.bounds)


def _count_echo_words(words: Words) -> np.ndarray:
    is_run_start = run_start_mask(words.hashes) | run_start_mask(
        segment_ids(words.bounds, np.int32)
    )
    return segment_sums(~is_run_start, words.bounds)
