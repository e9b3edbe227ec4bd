"""Parse, read and write WARC (Web ARChive, ISO 28500) records and files."""

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.llm.tasks import Columns, batch_rows, map_partitions
from cartcast.operators.skew import Lookup, with_file_lookup
from cartcast.scratch import materialize

# Records that declare a larger size are not buffered, so a bad Content-Length cannot exhaust memory.
MAX_RECORD_BYTES = 2**28

_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_LENGTH_FIELD = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class CorruptRecordError(InputError):
    """Raised when a record or its HTTP response cannot be parsed. The message is a short reason."""


class Headers:
    """Header fields, preserving order, case and duplicates."""

    def __init__(self, fields: Iterable[tuple[str, str]]) -> None:
        self.fields = list(fields)
        self._first = {name.lower(): value for name, value in reversed(self.fields)}

    @classmethod
    def parse(cls, header_bytes: bytes) -> tuple[str, "Headers"]:
        """Parse a WARC or HTTP header section into its first line and its header fields."""
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", header_bytes.decode(errors="replace")
        ).split("\n")
        parts = (line.partition(":") for line in lines)
        return first_line.strip(), cls(
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        )

    def get(self, name: str) -> str | None:
        """Return the first value for ``name`` (case-insensitive), or None if it is missing."""
        return self._first.get(name.lower())


class Record(NamedTuple):
    """A WARC record's headers and content block."""

    headers: Headers
    block: bytes

    @classmethod
    def parse(cls, raw: bytes) -> "Record":
        """Parse a record. If ``raw`` is truncated, the block is shorter than its Content-Length."""
        start, end = _block_span(raw)
        if not start:
            raise CorruptRecordError("not_a_record")
        return cls(Headers.parse(raw[:start])[1], raw[start:end])


def serialize_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, adding Content-Length. Null fields are omitted and line breaks escaped."""
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    escaped = (
        line if line.isprintable() else line.translate(_LINE_BREAK_ESCAPES)
        for line in lines
    )
    header = "\r\n".join(["WARC/1.1", *escaped, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def compute_digest(content: bytes) -> str:
    """Return the conventional WARC digest of ``content``: ``sha1:`` plus its base32 SHA-1 hash."""
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def is_digest_mismatch(declared: str | None, content: bytes) -> bool:
    """Return whether a base32 or hex digest uses a known algorithm and does not match ``content``."""
    label, _, value = (declared or "").lower().partition(":")
    if (algorithm := label.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") not in (
        actual.hex(),
        b32encode(actual).decode().lower().rstrip("="),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the uncompressed or gzipped WARC files at ``path`` into a binary ``record`` column.

    Files are streamed, and uncompressed files are split across tasks. Corrupt sections are returned
    as is, and reading resumes at the next record. A record that contains nested records stays
    intact at any split size: an uncompressed file with such a record is handled by a single task,
    like a gzipped file.
    """

    def reassemble_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pieces = (piece.as_py() for batch in batches for piece in batch[0])
        return batch_rows((record,) for record in _reassemble_records(pieces))

    lines = spark.read.text(path, lineSep=f"\n{_MAGIC.decode()}")
    pieces = lines.selectExpr(
        "binary(value) AS piece",
        "_metadata.file_path AS file",
        "_metadata.file_block_start",
    )
    uncompressed = pieces.filter("file NOT LIKE '%.gz'")
    overrun_files = materialize(
        map_partitions(
            uncompressed, _find_files_with_overruns, "file string"
        ).distinct()
    )
    if not overrun_files.isEmpty():
        numbered = pieces.withColumn("n", F.monotonically_increasing_id())
        overrun_pieces = with_file_lookup(
            numbered, Lookup(overrun_files, ("file",), "left_semi")
        )
        sorted_pieces = overrun_pieces.repartition("file").sortWithinPartitions(
            "file", "file_block_start", "n"
        )
        other_pieces = with_file_lookup(
            pieces, Lookup(overrun_files, ("file",), "left_anti")
        )
        pieces = sorted_pieces.drop("n").unionByName(other_pieces)
    return map_partitions(pieces.select("piece"), reassemble_partition, "record binary")


def write_records(records: DataFrame, path: str, gzip: bool = True) -> None:
    """Write the binary ``record`` column to a new directory, as one WARC file per task.

    Compression is per file rather than per record, so readers can stream a file but cannot seek to
    a record.
    """
    without_line_feed = F.expr("substring(record, 1, length(record) - 1)").cast(
        "string"
    )
    lines = records.filter(F.length("record") > 0).select(without_line_feed)
    lines.write.text(path, compression="gzip" if gzip else "none", lineSep="\n")


def _block_span(raw: bytes) -> tuple[int, int]:
    """Return the block's declared start and end offsets, or ``(0, 0)`` if there is no valid header."""
    header_end = raw.find(_BLANK_LINE) if raw.startswith(_MAGIC) else -1
    if not (length_match := _LENGTH_FIELD.search(raw, 0, header_end + 2)):
        return 0, 0
    start = header_end + len(_BLANK_LINE)
    return start, start + int(length_match[1])


def _ensure_magic_prefix(piece: bytes) -> bytes:
    return piece if piece.startswith(_MAGIC) else _MAGIC + piece


def _find_files_with_overruns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the files in which a record's Content-Length extends past the next WARC version line."""
    for batch in batches:
        pieces = map(_ensure_magic_prefix, batch["piece"].to_pylist())
        overruns = [_block_span(piece)[1] > len(piece) + 1 for piece in pieces]
        yield [batch["file"].filter(overruns).unique()]


def _reassemble_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Rejoin pieces split at WARC version lines when a record's Content-Length spans them exactly."""
    buffer: list[bytes] = []
    for piece in pieces:
        buffer.append(_ensure_magic_prefix(piece))
        if len(buffer) == 1:
            end, size = _block_span(buffer[0])[1], -1
        size += len(buffer[-1]) + 1
        if size >= end or end > MAX_RECORD_BYTES:
            joined = b"\n".join(buffer)
            length_matches = size >= end and not joined[end:].strip(b"\r\n")
            yield from [joined[:end] + _BLANK_LINE] if length_matches else buffer
            buffer = []
    yield from buffer
