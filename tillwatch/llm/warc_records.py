"""Serialize and parse WARC 1.1 response and revisit records, one gzip member per record."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_HEADER_TERMINATOR = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_READ_CHUNK_BYTES = 1 << 14


def format_record(page: Mapping) -> bytes:
    """Serialize a page as a gzipped record: a revisit with no payload if it has an ``original``."""
    original = page["original"]
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode() + (b"" if original else page["payload"])
    digest = _encode_base32(page["sha1"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from the current position. Raise ``ValueError`` if corrupt."""
    for offset, length, record in _iter_gzip_members(stream):
        header_bytes, _, body = record.partition(_HEADER_TERMINATOR)
        headers = _parse_headers(header_bytes)
        content_length = int(headers.get("content-length", -1))
        if (
            not header_bytes.startswith(b"WARC/")
            or body[content_length:] != _HEADER_TERMINATOR
        ):
            raise ValueError(f"no whole WARC record at byte {offset}")
        if headers["warc-type"] in ("response", "revisit"):
            yield {
                **_parse_capture(headers, body[:content_length]),
                "offset": offset,
                "length": length,
            }


def _parse_capture(headers: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_HEADER_TERMINATOR)
    declared_digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(_parse_headers(http_headers).get("content-length"))
        digest = declared_digest
    else:
        size = len(payload)
        digest = _encode_base32(hashlib.sha1(payload).digest())
        if declared_digest not in ("", digest):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} fails its digest"
            )
    url = headers["warc-target-uri"]
    return {
        "page_id": _parse_optional_int(headers.get("warc-page-id")),
        "url": None if url == _PLACEHOLDER_URL else url,
        "date": headers["warc-date"],
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    offset, pending = stream.tell(), b""
    while pending := pending or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_CHUNK_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            try:
                parts.append(decompressor.decompress(pending))
            except zlib.error as error:
                raise ValueError(f"the record at byte {offset} is damaged") from error
            pending = decompressor.unused_data
        end = stream.tell() - len(pending)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _make_record_id(page: Mapping, digest: str) -> str:
    name = f"{page['page_id']} {_format_target_uri(page)} {page['date']} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _format_target_uri(page: Mapping) -> str:
    return _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or _PLACEHOLDER_URL
    )


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
