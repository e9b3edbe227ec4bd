"""Document fingerprints based on locally consistent parsing.

A text's bytes are grouped into short phrases, which are grouped recursively up to a single root.
Each phrase is identified by a hash of its children. Phrase boundaries are chosen by deterministic
coin tossing (Cole and Vishkin, 1986) and depend only on a few neighbouring symbols. A substring is
therefore parsed the same way wherever it occurs, except for a few phrases per level at either end
(Sahinalp and Vishkin, 1994), so texts that share passages share phrase hashes.
"""

from collections.abc import Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import ColumnOrName
from cartcast.llm import arrays
from cartcast.llm.tasks import (
    Columns,
    map_partitions,
    iter_slices,
    with_computed_columns,
)

# Number of hashes in the bottom-k sketch. Similarity estimates have an error of about 0.06.
SKETCH_SIZE = 64

# Level 1 phrases are about three bytes long, so any two texts in the same language share them.
_MIN_SKETCH_LEVEL = 2

# Four rounds reduce 64-bit hashes to six colours, so a phrase has at most ten runs of equal symbols.
_COIN_TOSSING_ROUNDS = 4

# Window size in bytes. Longer texts are parsed one window at a time.
WINDOW = 2**19


class PhraseLevel(NamedTuple):
    """The phrases of one level, in order, with each phrase's text index, byte range and hash."""

    level: int
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray


def with_fingerprint(
    docs: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of the full text: the root hash, a colon, and the smallest phrase hashes.

    The fingerprint depends only on the text, so equal texts and duplicate rows get the same value,
    and different texts get different root hashes. Null is treated as empty text, whose hashes are
    zero. Fingerprint size is bounded, and very long texts are parsed in windows without truncation.
    An existing column called ``name`` is replaced. Empty input produces empty output.
    """
    return with_computed_columns(
        docs, text, lambda texts: [compute_fingerprints(texts)], f"`{name}` string"
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two fingerprints' phrase hashes.

    The result is exact if the two texts have at most ``SKETCH_SIZE`` hashes combined, and null if
    either fingerprint is null.
    """
    left_sketch, right_sketch = (
        F.split(F.substring_index(side, ":", -1), "-") for side in (left, right)
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union(left_sketch, right_sketch)), 1, SKETCH_SIZE
    )
    intersection = F.array_intersect(
        F.array_intersect(left_sketch, right_sketch), union_sketch
    )
    return F.array_size(intersection) / F.array_size(union_sketch)


def phrase_spans(docs: DataFrame, min_level: int = 4) -> DataFrame:
    """Return one row per phrase at ``min_level`` or above: ``doc_id``, ``level``, ``name`` (its hash)
    and the UTF-8 byte offsets ``start`` and ``end``. Rows with the same hash mark a shared passage.

    Phrase length roughly triples with each level. Null and empty texts produce no rows.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for text_slice in iter_slices(batch["text"]):
                data, bounds = arrays.from_binary(text_slice)
                for level, text_ids, starts, ends, hashes in parse(data, bounds):
                    if level >= min_level:
                        offsets = starts - bounds[text_ids], ends - bounds[text_ids]
                        levels = np.full(len(text_ids), level)
                        yield doc_ids.take(text_ids), levels, hashes.view(
                            np.int64
                        ), *offsets
                doc_ids = doc_ids[len(text_slice) :]

    schema = "doc_id long, level int, name long, start long, end long"
    return map_partitions(docs.select("doc_id", "text"), extract_spans, schema)


def compute_fingerprints(texts: pa.Array) -> list[str]:
    """Return the fingerprint of each text."""
    data, bounds = arrays.from_binary(texts)
    if np.diff(bounds).max(initial=0) > WINDOW:
        return list(map(_fingerprint_in_windows, arrays.split(data, bounds)))
    roots, keys = np.zeros(len(texts), np.uint64), []
    for phrases in parse(data, bounds):
        text_starts = np.flatnonzero(arrays.run_start_mask(phrases.texts))
        roots[phrases.texts[text_starts]] = phrases.names[text_starts]
        if phrases.level >= _MIN_SKETCH_LEVEL:
            keys.append(phrases.texts.astype(np.uint64) << 32 | phrases.names >> 32)
    keys.append(np.arange(len(texts), dtype=np.uint64) << 32 | roots >> 32)
    hash_counts = arrays.SparseRows.counting(np.concatenate(keys), 32, len(texts))
    return [
        _format_fingerprint(root, hashes)
        for root, (hashes, _) in zip(roots.tolist(), hash_counts.rows())
    ]


def parse(data: np.ndarray, bounds: np.ndarray) -> Iterator[PhraseLevel]:
    """Yield the phrases of a batch of texts by level. A text's last level contains only its root."""
    phrase_starts = np.flatnonzero(
        _phrase_start_mask(data, bounds[:-1][np.diff(bounds) > 0])
    )
    text_ids = arrays.segment_ids(np.searchsorted(phrase_starts, bounds), np.int32)
    starts, ends = phrase_starts, np.append(phrase_starts, len(data))[1:]
    hashes = arrays.span_hashes(data, starts, ends)
    for level in count(1):
        yield PhraseLevel(level, text_ids, starts, ends, hashes)
        is_text_start = arrays.run_start_mask(text_ids)
        is_root = is_text_start & np.roll(is_text_start, -1)
        if is_root.all():
            return
        if is_root.any():
            text_ids, starts, ends, hashes, is_text_start = (
                values[~is_root]
                for values in (text_ids, starts, ends, hashes, is_text_start)
            )
        phrase_starts = np.flatnonzero(
            _phrase_start_mask(hashes, np.flatnonzero(is_text_start))
        )
        phrase_bounds = np.append(phrase_starts, len(hashes))
        text_ids, starts, ends = (
            text_ids[phrase_starts],
            starts[phrase_starts],
            ends[phrase_bounds[1:] - 1],
        )
        hashes = arrays.sequence_hashes(hashes, phrase_bounds)


def _format_fingerprint(root: int, sorted_hashes: np.ndarray) -> str:
    return (
        f"{root:016x}:{sorted_hashes[:SKETCH_SIZE].astype('>u4').tobytes().hex('-', 4)}"
    )


def _fingerprint_in_windows(text: np.ndarray) -> str:
    """Fingerprint one text by streaming hashes between levels, buffering about one window per level."""
    if not len(text):
        return _format_fingerprint(0, np.zeros(1))
    sketch = np.zeros(0, np.uint64)

    def update_sketch(hashes: np.ndarray) -> np.ndarray:
        nonlocal sketch
        merged = np.sort(np.concatenate([sketch, hashes >> 32]))
        sketch = merged[arrays.run_start_mask(merged)][:SKETCH_SIZE]
        return hashes

    windows = (text[start : start + WINDOW] for start in range(0, len(text), WINDOW))
    for level in count(1):
        windows = _hash_phrases_in_windows(windows)
        if level >= _MIN_SKETCH_LEVEL:
            windows = map(update_sketch, windows)
        if len(lookahead := np.concatenate(list(islice(windows, 2)))) == 1:
            return _format_fingerprint(update_sketch(lookahead).item(), sketch)
        windows = chain([lookahead], windows)


def _hash_phrases_in_windows(windows: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the hashes of the phrases formed from one text's bytes or from its hashes at one level.

    A window's last phrase may be incomplete. It is carried over to the next window along with a few
    preceding runs, which is all the lookback that coin tossing needs.
    """
    carryover, offset = [], 0
    for window in windows:
        symbols = np.concatenate([*carryover, window])
        starts = np.flatnonzero(_phrase_start_mask(symbols, np.zeros(1, int)))
        if starts[-1] > offset:
            yield _hash_phrases(
                symbols[offset : starts[-1]],
                np.append(offset, starts[starts > offset]) - offset,
            )
            offset = starts[-1]
        carry_start = np.flatnonzero(arrays.run_start_mask(symbols[: offset + 1]))[
            -2 * _COIN_TOSSING_ROUNDS :
        ][0]
        carryover = [symbols[carry_start:]]
        offset = offset - carry_start
    last_phrase = carryover[0][offset:]
    yield _hash_phrases(last_phrase, np.array([0, len(last_phrase)]))


def _hash_phrases(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    if symbols.dtype == np.uint8:
        return arrays.span_hashes(symbols, bounds[:-1], bounds[1:])
    return arrays.sequence_hashes(symbols, bounds)


def _phrase_start_mask(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Flag symbols that start a text or a run of equal symbols whose colour is a local maximum.

    Each coin-tossing round recolours a run with the index and value of the lowest bit that differs
    from the previous run. Adjacent runs keep distinct colours while the number of colours shrinks
    logarithmically.
    """
    is_start = arrays.run_start_mask(symbols)
    is_start[text_starts] = True
    is_text_start = np.zeros(len(symbols), bool)
    is_text_start[text_starts] = True
    colours = symbols[is_start]
    first_runs = np.flatnonzero(is_text_start[is_start])
    for _ in range(_COIN_TOSSING_ROUNDS):
        diff_bits = colours ^ np.roll(colours, 1)
        diff_bits[first_runs] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)
    is_local_max = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    is_local_max[first_runs - 1] = False
    is_local_max[first_runs] = True
    is_start[is_start.copy()] = is_local_max
    return is_start
