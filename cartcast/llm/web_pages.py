"""Parse archived HTTP responses and extract visible text from HTML pages."""

import codecs
import re
import zlib
from typing import NamedTuple

from cartcast.llm.html_text import unescape_html
from cartcast.llm.warc import MAX_RECORD_BYTES, CorruptRecordError, Headers

# HTML elements that start a new line of text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)

# Every alternative can also terminate at end of input, so unclosed markup is scanned only once.
# Self-closing elements (allowed in XHTML and SVG) have no content to hide and match as plain tags.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|template|title)(?![\w-])[^>]*+(?<!/)>?(.*?)(?:</\1\s*+>|\Z)
           | [/!?]?([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HREF = re.compile(r"""\shref\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))""", re.IGNORECASE)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_STATUS_LINE = re.compile(r"HTTP/\S+ +(\d{3})\b", re.ASCII)
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})(?:;[^\n]*)?\r?\n")

# Number of leading bytes that browsers scan for a charset declaration.
_CHARSET_PRESCAN_BYTES = 1024

# Deflate's maximum compression ratio is about 1000:1, so a chunk expands to at most about 16 MB.
_DECOMPRESS_CHUNK_BYTES = 2**14
_GZIP_MAGIC = b"\x1f\x8b"


class Response(NamedTuple):
    """An HTTP response. ``payload`` is the dechunked body, which may still be compressed."""

    status: int
    headers: Headers
    body: bytes
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        """Parse an HTTP response from a WARC record block."""
        head, *rest = _HEADER_END.split(block, maxsplit=1)
        status_line, headers = Headers.parse(head)
        if not (status_match := _STATUS_LINE.match(status_line)):
            raise CorruptRecordError("not_http")
        payload = body = b"".join(rest)
        if "chunked" in (headers.get("Transfer-Encoding") or "").lower():
            payload = _decode_chunked(payload)
        return cls(int(status_match[1]), headers, body, payload)

    @property
    def media_type(self) -> str:
        """The Content-Type without parameters, defaulting to ``text/html``."""
        return (
            (self.headers.get("Content-Type") or "text/html")
            .partition(";")[0]
            .strip()
            .lower()
        )

    def text(self) -> str:
        """Decode the payload using the header charset, falling back to the markup's, then UTF-8."""
        content = self._content()
        prescan = content[:_CHARSET_PRESCAN_BYTES].decode("latin-1")
        charset_match = _CHARSET.search(f"{self.headers.get('Content-Type')} {prescan}")
        if charset_match and not content.startswith(codecs.BOM_UTF8):
            try:
                return content.decode(charset_match[1], "replace")
            except (LookupError, UnicodeError):
                pass
        return content.decode("utf-8-sig", "replace")

    def _content(self) -> bytes:
        content_encoding = (self.headers.get("Content-Encoding") or "identity").lower()
        if content_encoding == "identity" or not self.payload:
            return self.payload
        if content_encoding not in ("gzip", "x-gzip", "deflate"):
            raise CorruptRecordError("unknown_content_encoding")
        try:
            return _decompress(self.payload, zlib.MAX_WBITS | 32)
        except zlib.error:
            pass
        # Many servers send a raw deflate stream without the zlib wrapper the standard requires.
        try:
            return _decompress(self.payload, -zlib.MAX_WBITS)
        except zlib.error as error:
            raise CorruptRecordError("bad_compression") from error


class Page(NamedTuple):
    """A page's visible text (one line per block element), title and unresolved links."""

    text: str
    title: str | None = None
    links: tuple[str, ...] = ()

    @classmethod
    def parse(cls, html: str) -> "Page":
        """Parse HTML in linear time, tolerating malformed markup."""
        parts = _MARKUP.split(html)
        blocks, title, links = [[parts[0]]], None, []
        for hidden_tag, content, tag, attributes, text in zip(
            *(parts[n::5] for n in range(1, 6))
        ):
            tag_name = (tag or hidden_tag or "").lower()
            if tag_name in _BLOCK_ELEMENTS:
                blocks.append([])
            elif tag_name == "a" and (href := _HREF.search(attributes)):
                links.append(unescape_html(href[href.lastindex]))
            elif tag_name == "title" and hidden_tag and title is None:
                title = _normalize_whitespace(content)
            if text:
                blocks[-1].append(text)
        lines = (_normalize_whitespace("".join(block)) for block in blocks if block)
        return cls("\n".join(filter(None, lines)), title, tuple(links))


def _normalize_whitespace(text: str) -> str:
    line = unescape_html(text).strip()
    return line if line.isprintable() and "  " not in line else " ".join(line.split())


def _decompress(payload: bytes, window_bits: int) -> bytes:
    """Decompress and concatenate all members of a payload, ignoring trailing padding."""
    content, position = bytearray(), 0
    while not position or payload.startswith(_GZIP_MAGIC, position):
        decompressor = zlib.decompressobj(window_bits)
        while not decompressor.eof:
            if not (chunk := payload[position : position + _DECOMPRESS_CHUNK_BYTES]):
                raise zlib.error("The stream is cut off")
            content += decompressor.decompress(chunk)
            position += len(chunk) - len(decompressor.unused_data)
            if len(content) > MAX_RECORD_BYTES:
                raise CorruptRecordError("too_large")
    return bytes(content)


def _decode_chunked(body: bytes) -> bytes:
    """Decode a body that uses chunked transfer encoding.

    Some crawlers dechunk the body but keep the header; such a body is returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
    if chunks:
        raise CorruptRecordError("bad_chunking")
    return body
