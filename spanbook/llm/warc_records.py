"""Encode and decode WARC archives (ISO 28500) with one gzip member per record."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when an archive is truncated, malformed or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A WARC record: its file ``offset``, header fields keyed by lowercase name, and payload."""

    offset: int
    fields: Mapping[str, str]
    payload: bytes


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a single gzip member, adding its content length and block digest."""
    block_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**fields, **block_fields}.items()),
    ]
    record = b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read and verify records from the start of an archive, keeping one in memory at a time."""
    reader = _GzipMemberReader(stream)
    while reader.advance():
        try:
            fields = _parse_header_fields(reader.read_until(_HEADER_TERMINATOR))
            if not fields.get("content-length", "").isdecimal():
                raise WarcError("it has no Content-Length")
            block = reader.read(int(fields["content-length"]))
            if (
                reader.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR
                or not reader.at_end()
            ):
                raise WarcError(
                    "its gzip member does not end where Content-Length says"
                )
            is_http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
            _verify_digest(fields.get("warc-block-digest"), block)
            if fields.get("warc-type") != "revisit" and "warc-truncated" not in fields:
                _verify_digest(fields.get("warc-payload-digest"), payload)
        except (WarcError, zlib.error) as error:
            raise WarcError(
                f"the record at byte {reader.offset} is damaged: {error}"
            ) from error
        yield Record(reader.offset, fields, payload)


class _GzipMemberReader:
    """Lazily decompresses the gzip members of a stream, one at a time."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream = stream
        self._n_read = 0
        self._compressed = b""
        self._inflated = bytearray()
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def advance(self) -> bool:
        """Advance to the next member; return False at the end of the stream."""
        self.offset = self._n_read - len(self._compressed)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._has_input()

    def read_until(self, delimiter: bytes) -> bytes:
        """Read the current member up to ``delimiter``, which is consumed but not returned."""
        while (end := self._inflated.find(delimiter)) < 0:
            if len(self._inflated) > _MAX_HEADER_BYTES or not self._inflate():
                raise WarcError("its header does not end")
        return self.read(end + len(delimiter))[:end]

    def read(self, size: int) -> bytes:
        """Read exactly ``size`` bytes from the current member."""
        while len(self._inflated) < size:
            if not self._inflate():
                raise WarcError("it is shorter than Content-Length says")
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def at_end(self) -> bool:
        """Return whether the current member has been fully read. This also checks its CRC."""
        while not self._inflated and self._inflate():
            pass
        return not self._inflated

    def _has_input(self) -> bool:
        if not self._compressed:
            self._compressed = self._stream.read(_CHUNK_BYTES)
            self._n_read += len(self._compressed)
        return bool(self._compressed)

    def _inflate(self) -> bool:
        inflater = self._inflater
        if inflater.eof:
            return False
        if not self._has_input():
            raise WarcError("the file ends inside it")
        self._inflated += inflater.decompress(self._compressed, 16 * _CHUNK_BYTES)
        self._compressed = (
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )
        return True


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        raise WarcError("it does not begin with a WARC version")
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def _verify_digest(labelled_digest: str | None, data: bytes) -> None:
    """Verify ``data`` against a digest such as ``sha1:...``; writers use either hex or Base32."""
    if labelled_digest is None:
        return
    algorithm, _, expected = labelled_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"the digest {labelled_digest} is of an unknown kind")
    digest = hashlib.new(algorithm, data).digest()
    if expected == digest.hex():
        return
    if expected.rstrip("=") != b32encode(digest).decode().lower().rstrip("="):
        raise WarcError(f"its content does not have the digest {labelled_digest}")
