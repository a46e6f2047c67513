"""Read and write WARC (ISO 28500) records, each stored as a separate gzip member."""

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_FRAMING = 31
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 2**15
# A Spark row holds at most 2 GiB. Oversized records are reported as corrupt instead of buffered.
MAX_RECORD_BYTES = 2**30
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A WARC record's byte range, header fields (keyed in lowercase), payload and any error."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes | None
    problem: str | None


class CorruptRecordError(ValueError):
    """Raised when a record fails framing or digest validation."""


def pack_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a single gzip member, omitting fields that are ``None``."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    all_fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join((header, BLANK_LINE, block, BLANK_LINE)), level, GZIP_FRAMING
    )


def _inflate_member(stream: BinaryIO, chunk: bytes) -> tuple[bytes, bytes]:
    """Decompress the gzip member starting with ``chunk``. Return its content and unused bytes."""
    decompressor = zlib.decompressobj(GZIP_FRAMING)
    parts = []
    size = 0
    while chunk:
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if (size := size + len(parts[-1])) > MAX_RECORD_BYTES:
            raise CorruptRecordError("record too large")
        if decompressor.eof:
            return b"".join(parts), decompressor.unused_data
        chunk = stream.read(CHUNK_BYTES)
    raise CorruptRecordError("truncated gzip member")


def _find_next_member(stream: BinaryIO, offset: int) -> int:
    """Return the position of the first valid gzip member at or after ``offset``, or of EOF."""
    while True:
        stream.seek(offset)
        chunk = stream.read(CHUNK_BYTES)
        if len(chunk) < len(GZIP_MAGIC):
            return offset + len(chunk)
        if (magic_index := chunk.find(GZIP_MAGIC)) < 0:
            offset += len(chunk) - len(GZIP_MAGIC) + 1
            continue
        try:
            _inflate_member(stream, chunk[magic_index:])
        except CorruptRecordError:
            offset += magic_index + 1
        else:
            return offset + magic_index


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into header fields and block. Only Content-Length delimits the block."""
    header, _, body = content.partition(BLANK_LINE)
    version, *lines = FOLDED_LINE.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if not version.startswith("WARC/"):
        raise CorruptRecordError("not a WARC record")
    pairs = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    declared_len = fields.get("content-length", "")
    actual_len = str(len(body) - len(BLANK_LINE))
    if declared_len != actual_len.zfill(len(declared_len)) or not body.endswith(
        BLANK_LINE
    ):
        raise CorruptRecordError("wrong content length")
    return fields, body[: -len(BLANK_LINE)]


def _verify_digest(
    content: bytes, expected_digest: str | None, digest_type: str
) -> None:
    """Verify an ``algorithm:value`` digest, where the value is hex or Base32 encoded."""
    if expected_digest is None:
        return
    label, _, value = expected_digest.lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in DIGEST_ALGORITHMS:
        raise CorruptRecordError(f"unknown {digest_type} digest algorithm")
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = b32encode(digest).decode().lower().rstrip("=")
    if value.rstrip("=") not in (digest.hex(), base32_digest):
        raise CorruptRecordError(f"wrong {digest_type} digest")


def _extract_payload(fields: dict[str, str], block: bytes) -> bytes | None:
    """Verify the digests and return the payload.

    Revisit records return ``None``, since their payload digest refers to another record.
    """
    _verify_digest(block, fields.get("warc-block-digest"), "block")
    if fields.get("warc-type") == "revisit":
        return None
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _verify_digest(payload, fields.get("warc-payload-digest"), "payload")
    return payload


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    Corrupt data yields a record with ``problem`` set and no payload. Reading resumes at the next
    valid gzip member, so every byte of the archive belongs to exactly one record.
    """
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(CHUNK_BYTES):
        end = None
        fields = {}
        payload = None
        error_message = None
        try:
            content, buffer = _inflate_member(stream, buffer)
            end = stream.tell() - len(buffer)
            fields, block = _parse_record(content)
            payload = _extract_payload(fields, block)
        except CorruptRecordError as error:
            error_message = str(error)
        if end is None:
            end = _find_next_member(stream, offset + 1)
            buffer = b""
            stream.seek(end)
        yield Record(offset, end - offset, fields, payload, error_message)
        offset = end
