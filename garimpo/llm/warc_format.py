"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting header fields that are None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return zlib.compress(b"".join([header.encode(), block, b"\r\n\r\n"]), 1, wbits=31)


def iter_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's fields (keyed by lowercase name) and block from a plain or gzipped WARC.

    A corrupt section is yielded as a record whose block is None. Parsing resumes at the next
    record, unless the gzip stream itself is corrupt.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    in_sync = True
    try:
        for line in stream:
            if line.strip() in _VERSIONS:
                fields = _fields(stream)
                length_match = re.fullmatch(
                    "[0-9]{1,18}", fields.get("content-length", "")
                )
                block = (
                    _read_exactly(stream, int(length_match[0]))
                    if length_match
                    else None
                )
                in_sync = block is not None
                yield fields, block
            elif in_sync and line.strip():
                in_sync = False
                yield {}, None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTTP response, chunked above ``chunk_bytes``. A None payload gives headers only."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if payload is None:
        return header + b"\r\n"
    if len(payload) <= chunk_bytes:
        return header + b"Content-Length: %d\r\n\r\n%b" % (len(payload), payload)
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    encoded_chunks = [b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]]
    return b"".join([header, b"Transfer-Encoding: chunked\r\n\r\n", *encoded_chunks])


def extract_http_payload(response: bytes) -> bytes | None:
    """Return the response body with chunked encoding removed, or None if the framing is invalid."""
    if not (header_end := _HEADER_END_PATTERN.search(response)):
        return None
    position = header_end.end()
    if not _CHUNKED_ENCODING_PATTERN.search(response, 0, position):
        return response[position:]
    chunks = []
    while size_match := _CHUNK_SIZE_PATTERN.match(response, position):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        position = size_match.end() + size + 2
        if response[position - 2 : position] != b"\r\n":
            break
        chunks.append(response[size_match.end() : position - 2])
    return None


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _read_exactly(stream: io.BufferedIOBase, length: int) -> bytes | None:
    """Read ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return None if length else b"".join(chunks)
