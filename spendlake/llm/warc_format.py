"""Encode and parse WARC 1.1 (ISO 28500) records for HTML pages, with deterministic headers."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31


def format_digest(sha1: bytes) -> str:
    return f"sha1:{b32encode(sha1).decode()}"


def _compute_digest(data: bytes) -> str:
    return format_digest(hashlib.sha1(data).digest())


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ascii(key_parts))}>"


def _target_uri(url: str | None) -> str:
    """Percent-encode URL characters that are not allowed in a header, such as line breaks."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a separate gzip member so that readers can seek to any record."""
    headers = {
        **headers,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    record = b"".join([_VERSION, head.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return compressor.compress(record) + compressor.flush()


def encode_warcinfo_record(shard: int, file_index: int, date: str) -> bytes:
    """Encode the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, shard, file_index),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        headers, b"software: spendlake\r\nformat: WARC File Format 1.1\r\n"
    )


def encode_page_record(
    page: Mapping, dup_index: int, original: Mapping | None, date: str
) -> bytes:
    """Encode a response, or a revisit of `original`. `dup_index` distinguishes identical rows."""
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['size']}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            date, page["page_id"], page["url"], page["sha1"], dup_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": format_digest(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _encode_record(headers, http_headers + page["payload"])
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], page["sha1"], 0
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _encode_record(headers, http_headers)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) per record of a decompressed stream. Raises ValueError if corrupt."""
    while version_line := stream.readline():
        if version_line != _VERSION:
            raise ValueError("A WARC record should begin here.")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _compute_digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"The record {headers['WARC-Record-ID']} is damaged.")
        yield headers, block


def parse_page_record(headers: Mapping[str, str], block: bytes) -> dict:
    """Parse a response or revisit record, validating the payload size and digest of responses."""
    head, _, payload = block.partition(_BLANK_LINE)
    size = int(head.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"]
    is_response = headers["WARC-Type"] == "response"
    if is_response and (len(payload), _compute_digest(payload)) != (size, digest):
        raise ValueError(f"The payload of {headers['WARC-Record-ID']} is damaged.")

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return {
        "page_id": get_int_header("WARC-Page-ID"),
        "url": headers["WARC-Target-URI"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest.removeprefix("sha1:"),
        "refers_to": get_int_header("WARC-Refers-To-Page-ID"),
        "payload": payload if is_response else None,
    }
