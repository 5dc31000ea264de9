"""Build and parse WARC 1.1 response and revisit records. Headers derive from the input, so output is deterministic."""

from __future__ import annotations

import string
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Makes zlib write a gzip member with no file name or timestamp in its header.
GZIP_WBITS = 16 + zlib.MAX_WBITS


class Page(NamedTuple):
    page_id: int | None
    url: str

    def uri(self) -> str:
        """Percent-encode whitespace, control and non-ASCII characters in the URL. Return ``about:blank`` if empty."""
        return quote(self.url, safe=string.punctuation) or "about:blank"

    def record_id(self, payload_digest: str, occurrence: int = 0) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{self.page_id} {occurrence} {payload_digest} {self.url}').urn}>"


def build_record(
    page: Page, payload: bytes, date: str, original: Page | None, occurrence: int
) -> bytes:
    """One gzip member: a response, or a revisit of ``original``. ``repeat`` tells identical rows apart."""
    payload_digest = _compute_digest(payload)
    block = HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(payload_digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri(),
        "Page-ID": page.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(payload_digest),
            "WARC-Refers-To-Target-URI": original.uri(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([VERSION, header_text.encode(), BLANK_LINE, block, BLANK_LINE]),
        wbits=GZIP_WBITS,
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse records written by ``build_record`` from a decompressed stream. Raise ``ValueError`` on a corrupt one."""
    while version := stream.readline():
        if version != VERSION:
            raise ValueError(f"a record begins with {version[:20]!r}")
        headers = dict(
            line.decode().rstrip().split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        block = stream.read(int(headers["Content-Length"]))
        http_header, _, payload = block.partition(BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        is_valid = (
            stream.read(len(BLANK_LINE)) == BLANK_LINE
            and _compute_digest(block) == headers["WARC-Block-Digest"]
        )
        if not is_valid or (
            is_response and _compute_digest(payload) != headers["WARC-Payload-Digest"]
        ):
            raise ValueError(
                f"record {headers['WARC-Record-ID']} does not match its digests"
            )
        page_ids = {
            name: int(value)
            for name, value in headers.items()
            if name.endswith("Page-ID")
        }
        yield {
            "page_id": page_ids.get("Page-ID"),
            "url": headers["WARC-Target-URI"],
            "record_id": headers["WARC-Record-ID"],
            "record_type": headers["WARC-Type"],
            "refers_to": page_ids.get("Refers-To-Page-ID"),
            "payload_bytes": int(http_header.rpartition(b" ")[2]),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if is_response else None,
        }


def _compute_digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()
