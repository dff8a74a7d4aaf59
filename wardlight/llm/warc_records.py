"""Serialize and parse individual WARC 1.1 HTTP response and revisit records."""

import zlib
from collections.abc import Mapping

GZIP_WBITS = 16 + zlib.MAX_WBITS

# Values defined by the WARC 1.1 standard.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def format_record(
    headers: Mapping[str, object], payload: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting null headers and revisit payloads."""
    body = b"" if headers["WARC-Type"] == "revisit" else payload
    block = _HTTP_HEAD % len(payload) + _BLANK_LINE + body
    fields = {**headers, "Content-Type": HTTP_RESPONSE, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        GZIP_WBITS,
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its headers, keyed by lowercase name, and its payload.

    For HTTP messages the payload is the body as captured; otherwise it is the whole content block.
    """
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WBITS)
    header_bytes, _, rest = data.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    content_length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= content_length <= len(rest):
        raise ValueError("the index does not point at a whole WARC record")
    if headers.get("content-type", "").startswith("application/http"):
        return headers, rest[:content_length].partition(_BLANK_LINE)[2]
    return headers, rest[:content_length]
