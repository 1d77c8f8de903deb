"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
from collections.abc import Mapping
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from varve.llm.shared_files import CorruptFileError

RECORD_END = b"\r\n\r\n"
# The standard profile URI for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MAX_HEADER_BYTES = 2**24


class RecordHeader(NamedTuple):
    """A record's raw header bytes and its parsed ``fields``, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]

    @property
    def block_bytes(self) -> int:
        """The length in bytes of the content block that follows the header."""
        return int(self.fields["content-length"])


class Capture(NamedTuple):
    """A parsed WARC record. For a revisit, the size and digest describe the omitted payload."""

    record_id: str | None
    record_type: str | None
    url: str | None
    refers_to: str | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def serialize_record(
    record_id: str, url: str | None, date: str, payload: bytes, refers_to: str | None
) -> bytes:
    """Serialize an HTTP response record, or a revisit record without the payload if ``refers_to`` is set."""
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if refers_to else http_header + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        **(
            {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": f"<{refers_to}>",
            }
            if refers_to
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + RECORD_END


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record's header, skipping leading blank lines. Return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptFileError(f"a record starts with {line[:40]!r}")
    raw = bytearray(line)
    while line.strip(b"\r\n"):
        line = stream.readline(_MAX_HEADER_BYTES - len(raw))
        if not line.endswith(b"\n"):
            raise CorruptFileError("a record's header doesn't end")
        raw += line
    fields = _fields(raw)
    if not fields.get("content-length", "").isdecimal():
        raise CorruptFileError("a record has no length")
    return RecordHeader(bytes(raw), fields)


def read_capture(stream: BinaryIO) -> Capture:
    """Read one record. Raise ``CorruptFileError`` if the payload doesn't match its declared SHA-1 digest."""
    header = read_header(stream)
    fields = header.fields
    payload = stream.read(header.block_bytes)
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(RECORD_END)
        http_fields = _fields(http_header)
    raw_metadata = (
        fields.get(f"warc-{name}")
        for name in ("record-id", "type", "target-uri", "refers-to")
    )
    metadata = [
        value and value.removeprefix("<").removesuffix(">") for value in raw_metadata
    ]
    declared_digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    if fields.get("warc-type") == "revisit":
        content_length = http_fields.get("content-length", "")
        return Capture(
            *metadata,
            int(content_length) if content_length.isdecimal() else None,
            declared_digest,
            None,
        )
    digest = hashlib.sha1(payload).hexdigest()
    # Skip validation for transfer-encoded or truncated payloads, where crawlers differ on what the digest covers.
    if (
        declared_digest not in (None, digest)
        and "transfer-encoding" not in http_fields
        and "warc-truncated" not in fields
    ):
        raise CorruptFileError(f"the payload of {metadata[0]} doesn't have its digest")
    return Capture(*metadata, len(payload), digest, payload)


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + RECORD_END
    )


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    algorithm, _, digest = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex()
        if len(digest) == 32
        else digest.lower()
    )
