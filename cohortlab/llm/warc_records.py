"""Serialise and parse individual WARC 1.1 records (ISO 28500) and their chunked HTTP messages (RFC 9112)."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from uuid import NAMESPACE_URL, uuid5

_CRLF = b"\r\n"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A WARC record's header fields and content block. Field names are lowercased on read."""

    fields: Mapping[str, object]
    block: bytes

    def gzipped(self, level: int) -> bytes:
        """Serialise the record as a standalone gzip member so it can be read by offset. Null fields are omitted."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        return zlib.compress(
            f"WARC/1.1\r\n{header}\r\n".encode() + self.block + 2 * _CRLF,
            level,
            _GZIP_WBITS,
        )

    def segments(self, segment_bytes: int) -> Iterator["Record"]:
        """Yield this record if its block fits in ``segment_bytes``, or else a first segment and its continuations."""
        fields, block = self
        if len(block) <= segment_bytes:
            yield self
            return
        origin_id = fields["WARC-Record-ID"]
        yield Record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
        for segment_number, start in enumerate(
            range(segment_bytes, len(block), segment_bytes), 2
        ):
            continuation_fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": record_id(f"{origin_id}/{segment_number}"),
                "WARC-Date": fields["WARC-Date"],
                "WARC-Target-URI": fields["WARC-Target-URI"],
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if start + segment_bytes >= len(block) else None
                ),
            }
            yield Record(continuation_fields, block[start : start + segment_bytes])


def record_id(name: str) -> str:
    """Return a deterministic record id that is stable across task retries."""
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises ``ValueError`` on non-WARC data or a truncated record."""
    while line := stream.readline(2**10):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected the start of a WARC record, not {line[:40]!r}.")
        fields, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut short.")
        yield Record(fields, block)


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body without chunked framing, extensions or trailers, or None if the framing is malformed."""
    header_end = _END_OF_HTTP_HEAD.search(message)
    if not header_end:
        return None
    position, chunks = header_end.end(), []
    if not _IS_CHUNKED.search(message, 0, position):
        return message[position:]
    while size_line := _CHUNK_SIZE.match(message, position):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        position = start + size + len(_CRLF)
        if message[start + size : position] != _CRLF:
            break
        chunks.append(message[start : start + size])
    return None
