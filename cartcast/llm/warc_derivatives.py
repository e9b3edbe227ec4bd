"""Derive linked metadata and plain-text conversion records from WARC response records."""

import json
from collections.abc import Iterator
from typing import Any
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import warc
from cartcast.llm.tasks import Columns, batch_rows, map_partitions
from cartcast.llm.warc import CorruptRecordError, Headers, Record
from cartcast.llm.web_pages import Page, Response
from cartcast.scratch import materialize, scratch_scope

# Content type of each derived record type.
CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}

_SCHEMA = (
    "record_type string, record_id string, refers_to string, linked_id string, target_uri string, "
    "date string, source_digest string, block_digest string, content_length long, error string, "
    "record binary"
)


def derive_records(records: DataFrame) -> DataFrame:
    """Derive WARC records from each response in the binary ``record`` column.

    Every response produces a ``metadata`` record. HTML and plain-text responses also produce a
    ``conversion`` record containing all visible text. Both reference the response, carry its URI,
    date and digests, and point to each other through ``linked_id``. The metadata JSON preserves
    all source WARC and HTTP headers in order, along with the page title and links. In the output,
    ``record`` is the serialized record and ``source_digest`` is the response's payload digest.

    IDs are derived from the source bytes, so reruns and duplicate rows produce identical records.
    A null or corrupt record, or one that fails either digest check, produces only metadata, with
    the reason in ``error``. An empty page produces an empty conversion, and long pages are not
    truncated. Only a body that decompresses beyond ``warc.MAX_RECORD_BYTES``, such as a
    decompression bomb, is rejected as ``too_large``. Other record types and empty input produce no
    rows, and other columns are ignored. No shuffle is required.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        raw_records = (raw.as_py() or b"" for batch in batches for raw in batch[0])
        return batch_rows(
            row for raw in raw_records for row in _build_derived_records(raw)
        )

    return map_partitions(
        records.select(F.col("record").cast("binary")), derive_partition, _SCHEMA
    )


def build_derivatives(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read the archives once and write new ``metadata`` and ``conversion`` directories."""
    with scratch_scope(spark):
        derived_df = derive_records(warc.read_records(spark, input_path))
        materialized_df = materialize(derived_df.select("record_type", "record"))
        for record_type in CONTENT_TYPES:
            warc.write_records(
                materialized_df.filter(F.col("record_type") == record_type),
                f"{output_path}/{record_type}",
            )


def _build_derived_records(raw: bytes) -> Iterator[tuple]:
    source_headers = Headers([])
    metadata = {}
    page = None
    try:
        source_headers, block = Record.parse(raw)
        if (source_headers.get("WARC-Type") or "").lower() != "response":
            return
        metadata["warc_headers"] = source_headers.fields
        page = _parse_response(Record(source_headers, block), metadata)
    except CorruptRecordError as error:
        metadata["error"] = str(error)

    blocks = {"metadata": json.dumps(metadata, separators=(",", ":")).encode()}
    if page:
        blocks["conversion"] = page.text.encode(errors="replace")
    raw_digest = warc.compute_digest(raw)
    record_ids = {
        record_type: f"<{uuid5(NAMESPACE_URL, f'{record_type}:{raw_digest}').urn}>"
        for record_type in blocks
    }
    refers_to, uri, date = map(
        source_headers.get, ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    payload_digest = source_headers.get("WARC-Payload-Digest") or metadata.get(
        "payload_digest"
    )
    for record_type, block in blocks.items():
        linked_id = record_ids.get(
            "conversion" if record_type == "metadata" else "metadata"
        )
        block_digest = warc.compute_digest(block)
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_ids[record_type],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": refers_to,
            # The WARC standard does not allow this field on a conversion record.
            "WARC-Concurrent-To": linked_id if record_type == "metadata" else None,
            "Source-Block-Digest": source_headers.get("WARC-Block-Digest"),
            "Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": block_digest,
            "Content-Type": CONTENT_TYPES[record_type],
        }
        lineage = record_ids[record_type], refers_to, linked_id, uri, date
        record = warc.serialize_record(fields.items(), block)
        yield record_type, *lineage, payload_digest, block_digest, len(
            block
        ), metadata.get("error"), record


def _parse_response(record: Record, metadata: dict[str, Any]) -> Page | None:
    """Validate a response and return its page, or None if it is not HTML or plain text.

    ``metadata`` is updated in place, so it retains any fields extracted before a failure.
    """
    if str(len(record.block)) != (
        record.headers.get("Content-Length").lstrip("0") or "0"
    ):
        raise CorruptRecordError("truncated")
    if warc.is_digest_mismatch(record.headers.get("WARC-Block-Digest"), record.block):
        raise CorruptRecordError("digest_mismatch")
    response = Response.parse(record.block)
    metadata.update(
        http_status=response.status,
        http_headers=response.headers.fields,
        payload_length=len(response.payload),
        payload_digest=warc.compute_digest(response.payload),
    )
    # Crawlers differ on whether they hash a chunked payload before or after dechunking.
    declared_digest = record.headers.get("WARC-Payload-Digest")
    candidates = (
        ()
        if declared_digest == metadata["payload_digest"]
        else (response.payload, response.body)
    )
    if candidates and all(
        warc.is_digest_mismatch(declared_digest, content) for content in candidates
    ):
        raise CorruptRecordError("digest_mismatch")
    if response.media_type == "text/plain":
        return Page(response.text())
    if response.media_type not in ("text/html", "application/xhtml+xml"):
        return None
    page = Page.parse(response.text())
    metadata.update(title=page.title, links=page.links)
    return page
