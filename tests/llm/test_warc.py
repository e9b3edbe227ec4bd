"""Tests for WARC files and derived records. All pages, URLs and corruption are synthetic."""

import gzip
import hashlib
import json
import zlib
from base64 import b32encode
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from cartcast.llm import warc
from cartcast.llm.warc import Record
from cartcast.llm.warc_derivatives import build_derivatives, derive_records
from cartcast.llm.web_pages import Page
from cartcast.sources.dataset import table_path
from tests.builders import make_df, collect_rows
from tests.llm.corpus import with_conflicting_columns

PAGE_HTML = (
    """<!DOCTYPE html><title>A &amp; B</title><style>p {}</style><h1>Caf&eacute;</h1>
<!-- <p>unseen --><p>One <a class='x>y' href="/next?a=1&amp;b=2">two</a>  three<br>1 < 2
<script>if (a<b) write("<p>")</script>""".encode()
)
EXPECTED_TEXT = "Café\nOne two three\n1 < 2"


def sha1(content):
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def response(name, body=PAGE_HTML, *headers, **fields):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    defaults = {
        "Type": "response",
        "Record-ID": f"<urn:test:{name}>",
        "Date": "2024-01-01T00:00:00Z",
        "Target-URI": f"https://example.org/{name}",
        "Block-Digest": sha1(block),
    }
    return warc.serialize_record(
        [(f"WARC-{k}", v) for k, v in (defaults | fields).items()], block
    )


def collect_derived_records(spark, records):
    df = with_conflicting_columns(
        make_df(spark, [(x,) for x in records], "record binary"), "error record_id"
    )
    return derive_records(df).toArrow().to_pylist()


def test_derived_records_link_to_response_and_preserve_headers_and_digests(spark):
    source = response("a", PAGE_HTML, "Content-Type: text/html", "Vary: a", "Vary: b")
    metadata, conversion = (
        Record.parse(row["record"]) for row in collect_derived_records(spark, [source])
    )
    for record in metadata, conversion:
        assert record.headers.get("WARC-Refers-To") == "<urn:test:a>"
        assert record.headers.get("WARC-Target-URI") == "https://example.org/a"
        assert record.headers.get("WARC-Block-Digest") == sha1(record.block)
        assert record.headers.get("Source-Payload-Digest") == sha1(PAGE_HTML)
        assert record.headers.get("Source-Block-Digest") == sha1(
            Record.parse(source).block
        )
    assert metadata.headers.get("WARC-Concurrent-To") == conversion.headers.get(
        "WARC-Record-ID"
    )
    assert conversion.block.decode() == EXPECTED_TEXT
    payload = json.loads(metadata.block)
    assert payload["http_headers"] == [
        ["Content-Type", "text/html"],
        ["Vary", "a"],
        ["Vary", "b"],
    ]
    assert payload["warc_headers"] == list(
        map(list, Record.parse(source).headers.fields)
    )
    assert (payload["title"], payload["links"]) == ("A & B", ["/next?a=1&b=2"])


def test_decodes_payloads_and_reports_error_codes(spark):
    chunked_header = "Transfer-Encoding: chunked"
    gzip_header = "Content-Encoding: gzip"
    chunked_body = b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    expected_texts = {
        response("chunks", chunked_body, chunked_header): "abc",
        response("gzip", gzip.compress(PAGE_HTML), gzip_header): EXPECTED_TEXT,
        response("latin", b"<meta charset=latin-1>\xe9"): "é",
        response(
            "plain", b"<p>\xff", "Content-Type: text/plain; charset=nonsense"
        ): "<p>\ufffd",
        response(
            "members", gzip.compress(b"a") + gzip.compress(b"b") + b"\0", gzip_header
        ): "ab",
        response(
            "bare", zlib.compress(PAGE_HTML, wbits=-15), "Content-Encoding: deflate"
        ): EXPECTED_TEXT,
        response(
            "as sent",
            chunked_body,
            chunked_header,
            **{"Payload-Digest": sha1(chunked_body)},
        ): "abc",
        response(
            "joined", chunked_body, chunked_header, **{"Payload-Digest": sha1(b"abc")}
        ): "abc",
        response("xhtml", b'<script src="a.js"/><svg><title/></svg><p>seen'): "seen",
        response(
            "huge reference", b"<a href='&#%s'>&#%s;" % (2 * (b"7" * 5_000,))
        ): "\ufffd",
        response("empty", b""): "",
        response("long", b"<p>word" * 100_000): "\n".join(["word"] * 100_000),
    }
    expected_errors = {
        response("image", b"\x89PNG", "Content-Type: image/png"): None,
        response("cut")[:-20]: "truncated",
        response("altered", **{"Block-Digest": sha1(b"")}): "digest_mismatch",
        response("forged", **{"Payload-Digest": sha1(b"")}): "digest_mismatch",
        response(
            "cut gzip", gzip.compress(PAGE_HTML)[:-9], gzip_header
        ): "bad_compression",
        response("bomb", 300 * gzip.compress(bytes(2**20)), gzip_header): "too_large",
        response("bad gzip", b"plain", gzip_header): "bad_compression",
        response("bad chunks", b"9\r\nab", chunked_header): "bad_chunking",
        warc.serialize_record([("WARC-Type", "response")], b"hello"): "not_http",
        b"noise": "not_a_record",
        None: "not_a_record",
    }
    rows = collect_derived_records(
        spark, [*expected_texts, *expected_errors, response("skipped", Type="request")]
    )
    converted = [
        Record.parse(x["record"]).block
        for x in rows
        if x["record_type"] == "conversion"
    ]
    assert [block.decode() for block in converted] == list(expected_texts.values())
    actual_errors = [row["error"] for row in rows if row["record_type"] == "metadata"]
    assert actual_errors == [None] * len(expected_texts) + list(
        expected_errors.values()
    )


def test_derive_records_is_deterministic_and_handles_empty_input(spark):
    rows = collect_derived_records(spark, [response("a")] * 2)
    assert rows[:2] == rows[2:] and collect_derived_records(spark, []) == []


@pytest.mark.parametrize("gzipped", [False, True])
def test_archive_round_trip_is_lossless_across_input_splits(
    spark, tmp_path, configure, gzipped
):
    records = [response(n, bytes(range(256)) + b"\r\n\n" * (n % 3)) for n in range(60)]
    path = str(tmp_path / "archive")
    df = make_df(spark, [(record,) for record in [*records, None]], "record binary")
    warc.write_records(df, path, gzipped)
    configure("spark.sql.files.maxPartitionBytes", 3_000)
    assert sorted(x for (x,) in collect_rows(warc.read_records(spark, path))) == sorted(
        records
    )


@pytest.mark.parametrize("split", [10**6, 500])
def test_reader_keeps_nested_archive_intact_and_resumes_after_truncated_record(
    spark, tmp_path, configure, split
):
    configure("spark.sql.files.maxPartitionBytes", split)
    nested = response("outer", response("inner") * 6, "Content-Type: application/warc")
    (tmp_path / "crawl.warc").write_bytes(
        nested + response("cut")[:-90] + b"\n" + response("last")
    )
    build_derivatives(spark, str(tmp_path / "crawl.warc"), str(tmp_path / "derived"))

    def read_source_ids(record_type):
        records = collect_rows(
            warc.read_records(spark, str(tmp_path / "derived" / record_type))
        )
        return sorted(
            Record.parse(raw).headers.get("WARC-Refers-To") for (raw,) in records
        )

    assert read_source_ids("metadata") == [
        "<urn:test:cut>",
        "<urn:test:last>",
        "<urn:test:outer>",
    ]
    assert read_source_ids("conversion") == ["<urn:test:last>"]


def test_serialize_record_prevents_crlf_header_injection():
    record = Record.parse(
        warc.serialize_record([("WARC-Target-URI", "x\r\nEvil: 1")], b"")
    )
    assert record.headers.get("Evil") is None


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<script>", "<a href='", "<a = "])
def test_unclosed_markup_parses_in_linear_time(opening):
    assert Page.parse("seen" + opening * 100_000).text == "seen"


class VisibleTextParser(HTMLParser):
    """Collect a page's visible text lines, treating only <a> and <b> as inline elements."""

    def __init__(self, html):
        super().__init__()
        self.lines, self._is_hidden = [""], False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.handle_endtag(tag)
        self._is_hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.lines += [""] * (tag not in ("a", "b"))
        self._is_hidden = False

    def handle_data(self, text):
        self.lines[-1] += "" if self._is_hidden else text


def test_extracted_text_matches_stdlib_html_parser_on_full_crawl(spark, medium_data):
    pages = (
        pq.read_table(table_path(medium_data, "pages"))["html"]
        .fill_null("")
        .to_pylist()
    )
    rows = collect_derived_records(
        spark, [response(index, page.encode()) for index, page in enumerate(pages)]
    )
    converted = [
        Record.parse(x["record"]).block
        for x in rows
        if x["record_type"] == "conversion"
    ]
    for block, page in zip(converted, pages, strict=True):
        lines = (" ".join(line.split()) for line in VisibleTextParser(page).lines)
        assert block.decode() == "\n".join(filter(None, lines))
