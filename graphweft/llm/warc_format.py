"""Parsing and serialization of WARC 1.1 records (ISO 28500), one record per gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from graphweft.errors import MalformedInputError

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class WarcRecord:
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def parse(cls, member: bytes) -> WarcRecord:
        """Read the one record of a member, whose ``Content-Length`` must account for all of it."""
        header, _, body = member.partition(_BLANK_LINE)
        if not header.startswith(b"WARC/"):
            raise MalformedInputError("a gzip member holds no WARC record")
        fields = parse_header_fields(header)
        length = fields.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
            raise MalformedInputError(
                "a record does not end where its Content-Length says"
            )
        return cls(fields, body[: int(length)])

    def parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. For a non-HTTP record, the payload is the full block."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return parse_header_fields(header), payload

    def digests_agree(self, payload: bytes) -> bool:
        """Verify the declared digests, skipping a revisit's payload digest (it is another record's)."""
        contents = {"warc-block-digest": self.block}
        if self.fields.get("warc-type") != "revisit":
            contents["warc-payload-digest"] = payload
        digest_fields = contents.keys() & self.fields
        declared = (
            (parse_digest(self.fields[name]), contents[name]) for name in digest_fields
        )
        return all(
            digest is not None
            and hashlib.new(digest[0], content).hexdigest() == digest[1]
            for digest, content in declared
        )


def serialize_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, adding its length and block digest and omitting nulls."""
    digest = format_sha1_digest(hashlib.sha1(block).hexdigest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (
        f"{name}: {_escape_control_chars(value)}"
        for name, value in fields.items()
        if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS)


def iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """Decompress a stream incrementally, yielding each member's offset, compressed size and content."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    start = 0
    position = 0
    for chunk in chunks:
        while chunk:
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise MalformedInputError(
                    f"the gzip member at byte {start} is damaged"
                ) from error
            position += len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield start, position - start, b"".join(parts)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
                start = position
    if position > start:
        raise MalformedInputError(f"the gzip member at byte {start} is cut short")


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, joining folded lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def format_sha1_digest(hex_digest: str) -> str:
    """Format a hexadecimal SHA-1 digest as a WARC header value, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def parse_digest(labelled_digest: str) -> tuple[str, str] | None:
    """Parse a base32 or base16 digest into its algorithm and hex value, or return None if invalid."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    try:
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, value
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except ValueError:
        return None


def _escape_control_chars(value: object) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", str(value))
