"""Exact counts of a corpus's frequent phrases, computed from its prefix-free parse dictionary.

Each phrase occurrence is weighted by the frequency of the chunk that owns it. Nearly all phrases
are rare, and shuffling their text would take many times the size of the corpus. They are therefore
prefiltered with a single-row count-min sketch: each phrase adds its count to a cell chosen by its
hash, which costs a byte or two. If a cell stays below the threshold, all of its phrases are rare.
Only phrases in the remaining (heavy) cells are materialized and counted, so hash collisions add
work but never change a count.

The sketch grows in proportion to the dictionary. It is split into fixed-size shards, and each
block of the dictionary receives results only for its own cells; nothing is broadcast.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    segment_ids,
    run_start_mask,
    span_hashes,
    split,
    to_binary,
)
from cartcast.llm.prefix_free import BREAK, SPACE
from cartcast.llm.tasks import (
    BLOCK_TABLE_OPTIONS,
    Columns,
    map_groups,
    map_partitions,
    rebatch,
)
from cartcast.scratch import materialize

# Total size of the chunks processed at a time. Their phrases take about 30 times as much memory.
BLOCK_BYTES = 4 * 2**20

# Dictionary bytes per shard. A shard has two million cells, or about four phrases per cell.
SHARD_BYTES = 16 * 2**20
_CELL_BITS = 21

# A block stores each cell count in one byte, so counts saturate at this value.
_MAX_CELL_COUNT = 255


def count_frequent_phrases(
    dictionary: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Return ``lang, phrase, n_words, count`` for phrases occurring at least ``min_count`` times.

    The result includes the empty phrase, whose count is the total word count of its language.
    ``dictionary`` must have been parsed with a window of at least ``max_words - 1``.
    """
    serialized = map_partitions(
        dictionary, partial(_serialize_blocks, BLOCK_BYTES), "size long, chunks binary"
    )
    blocks = materialize(
        serialized.withColumn("block", F.monotonically_increasing_id()),
        **BLOCK_TABLE_OPTIONS,
    )
    shards = (blocks.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES + 1

    cell_schema = "block long, shard long, entries int, cells binary"
    sketches = map_partitions(
        blocks, partial(_build_block_sketches, max_words, shards), cell_schema
    )
    heavy_cells = map_groups(
        sketches,
        "shard",
        partial(_find_heavy_cells, min(min_count, _MAX_CELL_COUNT)),
        cell_schema,
    )
    heavy_by_block = heavy_cells.groupBy("block").agg(
        F.collect_list(F.struct("shard", "entries", "cells")).alias("heavy")
    )
    partial_counts = map_partitions(
        blocks.join(heavy_by_block, "block"),
        partial(_count, max_words, shards),
        "lang string, phrase binary, n_words int, count long",
    )
    return (
        partial_counts.groupBy("lang", "phrase", "n_words")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
        .withColumn("phrase", F.rtrim(F.col("phrase").cast("string")))
    )


class _BlockPhrases:
    """The phrases owned by a block. All start empty and are extended together, one word at a time.

    Per phrase, ``hashes`` holds its hash, ``weights`` the frequency of its chunk, and ``codes`` a
    value that callers may overwrite, initially the index of its language.
    """

    def __init__(self, serialized: pa.Buffer) -> None:
        block = pa.ipc.open_stream(serialized).read_next_batch()
        data, chunk_bounds = from_binary(block["chunk"])
        word_ends = np.flatnonzero((data == SPACE) | (data == BREAK))
        normalized = data.copy()
        normalized[word_ends] = SPACE
        self.words, self._word_ids, self._word_hashes = _dictionary_encode(
            to_binary(normalized, np.append(0, word_ends + 1))
        )
        self._goes_on = data[word_ends] == SPACE
        self._length = 0

        word_bounds = np.searchsorted(word_ends, chunk_bounds)
        chunk_ids = segment_ids(word_bounds)
        owned_ends = word_bounds[1:] - block["overlap"].to_numpy()
        self._next = np.flatnonzero(np.arange(len(word_ends)) < owned_ends[chunk_ids])
        chunk_ids = chunk_ids[self._next]
        self.languages, lang_codes, lang_hashes = _dictionary_encode(block["lang"])
        self.codes = lang_codes[chunk_ids]
        self.hashes = lang_hashes[chunk_ids]
        self.weights = block["frequency"].to_numpy()[chunk_ids]

    def extend(self) -> None:
        """Append the next word to each phrase, dropping phrases that have reached a ``BREAK``."""
        if self._length:
            self.keep(self._goes_on[self._next - 1])
        self.hashes = mix64(
            self.hashes * GOLDEN_RATIO_64 + self._word_hashes[self._next]
        )
        self._next += 1
        self._length += 1

    def keep(self, mask: np.ndarray) -> None:
        """Keep only the phrases selected by ``mask``."""
        indices = np.flatnonzero(mask)
        self._next, self.codes = self._next[indices], self.codes[indices]
        self.hashes, self.weights = self.hashes[indices], self.weights[indices]

    def last_words(self) -> np.ndarray:
        """Return the index into ``words`` of each phrase's last word."""
        return self._word_ids[self._next - 1]

    def cells(self, shards: int) -> np.ndarray:
        """Return each phrase's sketch cell, with its shard in the upper bits."""
        shard = (self.hashes >> 32) * np.uint64(shards) >> 32
        return (shard << _CELL_BITS | self.hashes & (2**_CELL_BITS - 1)).view(np.int64)


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct values, plus the dictionary index and hash of every input value."""
    encoded = values.dictionary_encode()
    (data, bounds), codes = from_binary(
        encoded.dictionary
    ), encoded.indices.to_numpy().astype(np.int64)
    return encoded.dictionary, codes, span_hashes(data, bounds[:-1], bounds[1:])[codes]


def _serialize_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block in rebatch(batches, "chunk", size):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield [block["chunk"].nbytes], [sink.getvalue().to_pybytes()]


def _build_block_sketches(
    max_words: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit delta-encoded cells per block and shard, with each cell's count in the low byte."""
    for batch in batches:
        for block_id, serialized in zip(batch["block"].to_pylist(), batch["chunks"]):
            cells, counts = _count_cells(
                _BlockPhrases(serialized.as_buffer()), max_words, shards
            )
            bounds = np.append(
                np.flatnonzero(run_start_mask(cells >> _CELL_BITS)), len(cells)
            )
            encoded = [
                _compress_ints(
                    np.diff(shard_cells % 2**_CELL_BITS, prepend=0) << 8 | shard_counts
                )
                for shard_cells, shard_counts in zip(
                    split(cells, bounds), split(counts, bounds)
                )
            ]
            yield [block_id] * len(encoded), cells[bounds[:-1]] >> _CELL_BITS, np.diff(
                bounds
            ), encoded


def _count_cells(
    phrases: _BlockPhrases, max_words: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    entries = []
    for _ in range(max_words):
        phrases.extend()
        entries.append(
            phrases.cells(shards) << 8 | phrases.weights.clip(max=_MAX_CELL_COUNT)
        )
    entries = np.concatenate(entries)
    entries.sort()
    run_starts = np.flatnonzero(run_start_mask(entries >> 8))
    return entries[run_starts] >> 8, np.add.reduceat(
        entries & _MAX_CELL_COUNT, run_starts
    ).clip(max=_MAX_CELL_COUNT)


def _find_heavy_cells(threshold: int, tallies: pa.Table) -> Columns:
    """Merge one shard's sketches and return each block's heavy cells, delta-encoded."""

    def decode_sketches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for num_entries, compressed in zip(
            tallies["entries"].to_pylist(), tallies["cells"]
        ):
            entries = _decompress_ints(compressed.as_buffer(), num_entries)
            yield (entries >> 8).cumsum(), entries & _MAX_CELL_COUNT

    totals = np.zeros(2**_CELL_BITS, np.int64)
    for cells, counts in decode_sketches():
        totals[cells] += counts
    is_heavy = totals >= threshold
    deltas = [
        np.diff(cells[is_heavy[cells]], prepend=0) for cells, _ in decode_sketches()
    ]
    key_columns = (tallies[name].combine_chunks() for name in ("block", "shard"))
    return *key_columns, list(map(len, deltas)), list(map(_compress_ints, deltas))


def _count(
    max_words: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for serialized, shard_results in zip(batch["chunks"], batch["heavy"]):
            heavy_cells = [
                (shard << _CELL_BITS)
                + _decompress_ints(compressed, num_entries).cumsum()
                for shard, num_entries, compressed in map(
                    dict.values, shard_results.as_py()
                )
            ]
            phrases = _BlockPhrases(serialized.as_buffer())
            yield from _count_candidate_phrases(
                phrases, pa.array(np.concatenate(heavy_cells)), max_words, shards
            )


def _count_candidate_phrases(
    phrases: _BlockPhrases, heavy_cells: pa.Array, max_words: int, shards: int
) -> Iterator[Columns]:
    """Count the phrases whose prefixes all hash to heavy cells, which includes every frequent one.

    Identical phrases share a code, derived from the code of their prefix and their last word.
    """
    empty_text = pa.scalar(b"", phrases.words.type)
    languages = phrases.languages
    phrase_texts = pa.repeat(empty_text, len(languages))
    for length in range(max_words + 1):
        if length:
            phrases.extend()
            phrases.keep(
                pc.is_in(phrases.cells(shards), heavy_cells).to_numpy(
                    zero_copy_only=False
                )
            )
            encoded = pa.array(
                phrases.codes << 32 | phrases.last_words()
            ).dictionary_encode()
            phrases.codes = encoded.indices.to_numpy().astype(np.int64)
            prefix_codes, last_word_ids = np.divmod(
                encoded.dictionary.to_numpy(), 2**32
            )
            parts = phrase_texts.take(prefix_codes), phrases.words.take(last_word_ids)
            languages = languages.take(prefix_codes)
            phrase_texts = pc.binary_join_element_wise(*parts, empty_text)
        counts = np.zeros(len(phrase_texts), np.int64)
        np.add.at(counts, phrases.codes, phrases.weights)
        yield languages, phrase_texts, np.full(len(counts), length), counts


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress integers below 2**32 with a byte shuffle and zstd, which suits small values."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_ints(compressed: pa.Buffer | bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(compressed, 4 * count, "zstd", asbytes=True), np.uint8
    )
    return (
        np.stack(planes.reshape(4, count), axis=1).view("<u4").ravel().astype(np.int64)
    )
