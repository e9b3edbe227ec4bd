"""Store a corpus as entropy-coded token ids, in blocks that support random access and parallel reads.

A token directory contains ``manifest.json`` and ``blocks/``. The manifest is written last and holds
the format version, the token count and the frequency table shared by all blocks. ``blocks/`` is
uncompressed Parquet with one row per block, sorted by ``doc_id`` within and across files. Parquet
is only the container: it provides atomic task commits on any file system, and its ``first_token``
and ``end_token`` columns let a reader seek. The block layout is (little-endian):

    u32    CRC-32 of the rest of the block
    u32    CRC-32 of the decoded ids as 32-bit integers
    u64    number of tokens in all preceding blocks
    u32    number of documents, D
    u32    number of rANS lanes, L
    L u64  checkpoint: each lane's state at the block's first token
    D      index entries: i64 doc_id, u8 null flag for doc_id, u32 token count
    u32    encoded words, until the end of the block
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.llm.arrays import lengths_to_bounds, from_binary, to_binary
from cartcast.llm.ordering import sample_id_boundaries, with_id_range
from cartcast.llm.rans import FrequencyTable
from cartcast.llm.tasks import (
    BLOCK_TABLE_OPTIONS,
    Columns,
    compute_histogram,
    map_partitions,
    iter_slices,
)
from cartcast.llm.tokenization import TokenizerFile, with_token_ids
from cartcast.scratch import materialize, scratch_scope
from cartcast.sources import files

FORMAT_VERSION = 1

_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<IQII")
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)


class Block(NamedTuple):
    """A run of complete documents: its token offset in the corpus, index entries and token ids."""

    first_token: int
    entries: np.ndarray
    ids: np.ndarray

    def encode(self, table: FrequencyTable) -> bytes:
        """Serialize the block to its storage format."""
        states, words = table.encode(self.ids)
        checksum = zlib.crc32(self.ids.astype("<u4"))
        header = _HEADER.pack(
            checksum, self.first_token, len(self.entries), len(states)
        )
        body = b"".join(
            [header, states.astype("<u8"), self.entries.tobytes(), words.astype("<u4")]
        )
        return _CHECKSUM.pack(zlib.crc32(body)) + body

    @classmethod
    def decode(cls, data: bytes, table: FrequencyTable) -> "Block":
        """Deserialize a block. Raises ``InputError`` if its bytes or decoded ids are corrupt."""
        body = memoryview(data)[_CHECKSUM.size :]
        if len(body) < _HEADER.size or _CHECKSUM.unpack_from(data) != (
            zlib.crc32(body),
        ):
            raise InputError("A token block fails its checksum")
        checksum, first_token, n_docs, n_lanes = _HEADER.unpack_from(body)
        states = np.frombuffer(body, "<u8", n_lanes, _HEADER.size)
        entries = np.frombuffer(
            body, _INDEX_ENTRY_DTYPE, n_docs, _HEADER.size + states.nbytes
        )
        words = np.frombuffer(
            body[_HEADER.size + states.nbytes + entries.nbytes :], "<u4"
        )
        ids = table.decode(states, words.copy(), int(entries["n_tokens"].sum()))
        if zlib.crc32(ids.astype("<u4", copy=False)) != checksum:
            raise InputError(
                f"The block at token {first_token} decodes to other ids than it held"
            )
        return cls(first_token, entries, ids)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    block_tokens: int = 2**20,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new token directory.

    The frequency table is built from every token in the corpus. A block ends with the document that
    brings it to about ``block_tokens``, so a very long text produces a large block. A null or empty
    text yields only the end id. Null ``doc_id`` values sort first, and rows with a duplicate
    ``doc_id`` are all written, ordered by the bytes of their token ids. Other columns are ignored.
    Empty input produces a directory that reads back as empty. Texts are tokenized once and never
    shuffled; their token ids are shuffled once.
    """
    spark = docs.sparkSession
    id_count = max(tokenizer.id_count, end_id + 1)
    id_dtype = np.dtype("<u2" if id_count <= 2**16 else "<u4")
    with scratch_scope(spark):
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        encoded = with_token_ids(texts, tokenizer, end_id, id_dtype.itemsize).drop(
            "text"
        )
        tokens = materialize(encoded, compression="zstd")
        counts = compute_histogram(
            tokens.select("ids"), lambda ids: from_binary(ids, id_dtype)[0], id_count
        )
        table = FrequencyTable.from_counts(counts)
        blocks = _encode_blocks(tokens, table, id_dtype, block_tokens)
        blocks.write.options(**BLOCK_TABLE_OPTIONS).parquet(f"{path}/blocks")
    manifest = {
        "version": FORMAT_VERSION,
        "n_tokens": int(counts.sum()),
        "frequencies": table.frequencies.tolist(),
    }
    if not files.create_json_atomically(spark, f"{path}/manifest.json", manifest):
        raise InputError(f"{path} already has a manifest")


def read_token_files(
    spark: SparkSession, path: str, token_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and
    ``ids``, a binary column of little-endian unsigned 32-bit integers.

    If ``token_range``, a half-open range of token offsets, is given, only overlapping blocks are
    decoded and only overlapping documents are returned. Fails if the directory is incomplete or a
    block is corrupt.
    """
    if not files.exists(spark, f"{path}/manifest.json"):
        raise InputError(f"There is no finished token folder at {path}")
    manifest = files.read_json(spark, f"{path}/manifest.json")
    if manifest["version"] != FORMAT_VERSION:
        raise InputError(
            f"Cannot read version {manifest['version']} of the token format"
        )
    table_bc = spark.sparkContext.broadcast(FrequencyTable(manifest["frequencies"]))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_bytes in (
            value.as_py() for batch in batches for value in batch["block"]
        ):
            first_token, entries, ids = Block.decode(block_bytes, table_bc.value)
            bounds = lengths_to_bounds(entries["n_tokens"])
            doc_ids = pa.array(
                entries["doc_id"].copy(), mask=entries["id_is_null"].copy()
            )
            yield doc_ids, first_token + bounds[:-1], np.diff(bounds), to_binary(
                ids, bounds
            )

    low, high = token_range or (0, manifest["n_tokens"])
    blocks = spark.read.parquet(f"{path}/blocks")
    overlapping = blocks.filter(
        (F.col("first_token") < high) & (F.col("end_token") > low)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    documents = map_partitions(overlapping.select("block"), decode_partition, schema)
    return documents.filter(
        (F.col("start") < high) & (F.col("start") + F.col("n_tokens") > low)
    )


def _encode_blocks(
    tokens: DataFrame, table: FrequencyTable, id_dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Range-partition the documents by ``doc_id`` and encode each partition into blocks.

    A partition's starting token offset is the total token count of the preceding ranges.
    """
    boundaries = sample_id_boundaries(tokens)
    with_ranges = with_id_range(tokens, boundaries, "part")
    part_sizes = dict(with_ranges.groupBy("part").sum("n_tokens").collect())
    part_offsets = list(
        accumulate(
            (part_sizes.get(part, 0) for part in range(len(boundaries))), initial=0
        )
    )
    table_bc = tokens.sparkSession.sparkContext.broadcast(table)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for documents in iter_slices(
                batch["ids"], block_tokens * id_dtype.itemsize
            ):
                block_doc_ids = doc_ids[: len(documents)]
                doc_ids = doc_ids[len(documents) :]
                ids, bounds = from_binary(documents, id_dtype)
                entries = np.empty(len(documents), _INDEX_ENTRY_DTYPE)
                entries["doc_id"] = block_doc_ids.fill_null(0)
                entries["id_is_null"] = block_doc_ids.is_null()
                entries["n_tokens"] = np.diff(bounds)
                offset = part_offsets[batch["part"][0].as_py()] + tokens_written
                tokens_written += len(ids)
                yield [offset], [offset + len(ids)], [
                    Block(offset, entries, ids).encode(table_bc.value)
                ]

    sorted_tokens = (
        with_ranges.select("part", "doc_id", "ids")
        .repartitionById(len(boundaries) + 1, "part")
        .sortWithinPartitions("doc_id", "ids")
    )
    return map_partitions(
        sorted_tokens,
        encode_partition,
        "first_token long, end_token long, block binary",
    )
