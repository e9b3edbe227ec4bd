"""Prefix-free parsing of a corpus into overlapping chunks of words (Boucher et al., 2019).

A trigger is a window of words whose hash is a multiple of the period. A chunk spans from the start
of one trigger to the end of the next, so adjacent chunks overlap by one window. Chunk boundaries
are content-defined: a passage produces the same chunks wherever it occurs, and the dictionary
stores each distinct chunk once, along with its frequency.

A chunk owns all of its words except the trailing window, which belongs to the next chunk. Every
phrase of up to ``window + 1`` words is therefore fully contained in the chunk that owns its first
word.

Texts are split into segments on ``.,;:!?`` and line breaks, and segments into words on spaces and
tabs. Within a chunk, ASCII letters are lower-cased and each word is followed by one delimiter byte:
``BREAK`` at the end of a segment, otherwise ``SPACE``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    run_start_mask,
    span_hashes,
    window_hashes,
)
from cartcast.llm.tasks import SLICE_BYTES, Columns, map_partitions
from cartcast.llm.words import translate_texts

SPACE, BREAK = b" \n"

# Average number of words owned by a chunk. Shorter chunks deduplicate better but overlap more.
CHUNK_PERIOD = 32

# Periodic text may contain no trigger, so force one this many words after the previous trigger.
_MAX_STRIDE = 1024

_NORMALISATION_TABLE = bytes.maketrans(b"\t.,;:!?\v\f\r", b" " + 9 * b"\n").lower()


class ChunkBatch(NamedTuple):
    """A batch of chunks, with each chunk's source text index, bytes and overlap in words."""

    texts: np.ndarray
    contents: list[bytes]
    overlaps: np.ndarray


def build_chunk_dictionary(
    docs: DataFrame, window: int, period: int = CHUNK_PERIOD
) -> DataFrame:
    """Return the distinct chunks per ``lang`` as ``lang, chunk, overlap, frequency``.

    Counts are pre-aggregated map-side, so even a passage shared by a third of all texts is
    shuffled only once per task.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunks in parse(batch["text"], window, period):
                yield batch["lang"].take(chunks.texts), chunks.contents, chunks.overlaps

    schema = "lang string, chunk binary, overlap int"
    chunks_df = map_partitions(docs.select("lang", "text"), parse_partition, schema)
    return chunks_df.groupBy(chunks_df.columns).agg(F.count("*").alias("frequency"))


def parse(
    texts: pa.Array, window: int, period: int, slice_bytes: int = SLICE_BYTES
) -> Iterator[ChunkBatch]:
    """Yield the chunks of ``texts`` in order. ``slice_bytes`` affects batching, not the chunks."""
    normalised, text_bounds = translate_texts(texts, _NORMALISATION_TABLE)
    data = np.frombuffer(normalised, np.uint8)
    start = 0
    size = slice_bytes
    while start + size < len(data):
        chunks, offsets = _split_into_chunks(
            data[start : start + size], text_bounds - start, window, period
        )
        # The slice may end mid-word, which can invalidate the last trigger and the last two chunks.
        if len(offsets) > 2:
            yield ChunkBatch(*(column[:-2] for column in chunks))
            start, size = start + offsets[-2], slice_bytes
        else:
            size *= 2
    yield _split_into_chunks(data[start:], text_bounds - start, window, period)[0]


def _split_into_chunks(
    data: np.ndarray, text_bounds: np.ndarray, window: int, period: int
) -> tuple[ChunkBatch, np.ndarray]:
    """Return the chunks and their byte offsets for a slice that starts on a chunk boundary."""
    data = np.append(data, np.uint8(BREAK))
    keep_mask = (data != SPACE) & (data != BREAK)
    starts, ends = (
        np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    word_bounds = np.searchsorted(starts, text_bounds)
    text_ids = segment_ids(word_bounds)
    word_indices = np.arange(len(starts))

    hashes, window_starts = window_hashes(
        span_hashes(data, starts, ends), word_bounds, window
    )
    is_chunk_start = run_start_mask(text_ids)
    is_chunk_start[window_starts[hashes % period == 0]] = True
    strides = word_indices - np.maximum.accumulate(word_indices * is_chunk_start)
    is_chunk_start[window_starts[strides[window_starts] % _MAX_STRIDE == 0]] = True
    chunk_starts = np.flatnonzero(is_chunk_start)
    overlaps = window * (np.diff(text_ids[chunk_starts], append=-1) == 0)
    chunk_ends = chunk_starts + np.diff(chunk_starts, append=len(starts)) + overlaps

    before_break = np.searchsorted(starts, np.flatnonzero(data == BREAK)) - 1
    data[ends[before_break[before_break >= 0]]] = BREAK
    keep_mask[ends] = True
    packed = data[keep_mask].tobytes()
    offsets = lengths_to_bounds(ends - starts + 1)
    contents = [
        packed[a:b]
        for a, b in zip(offsets[chunk_starts].tolist(), offsets[chunk_ends].tolist())
    ]
    return ChunkBatch(text_ids[chunk_starts], contents, overlaps), starts[chunk_starts]
