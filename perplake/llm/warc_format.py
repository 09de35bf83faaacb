"""Record parsing, serialization and file I/O for the WARC 1.1 format (ISO 28500)."""

from base64 import b32encode
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from hashlib import sha1
from posixpath import dirname
from typing import BinaryIO, NamedTuple
from uuid import uuid4

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

BLANK_LINE = b"\r\n\r\n"
BUFFER_BYTES = 2**20


class Record(NamedTuple):
    """A WARC record: its raw header, header fields keyed by lower-cased name, and content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block

    def __bytes__(self) -> bytes:
        return self.header + self.block + BLANK_LINE


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def _read_block(stream: BinaryIO, size: int) -> bytes:
    # Read in chunks so that a corrupt Content-Length is detected before that much memory is allocated.
    chunks = []
    while size:
        if not (chunk := stream.read(min(size, BUFFER_BYTES))):
            raise EOFError("the file ends inside a record")
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records one at a time from an uncompressed stream. Raises ValueError if malformed, EOFError if truncated."""
    while line := stream.readline(BUFFER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:20]!r}")
        lines, fields, name = [line], {}, ""
        while (line := stream.readline(BUFFER_BYTES)) not in (b"\r\n", b"\n"):
            if not line:
                raise EOFError("the file ends inside a header")
            lines.append(line)
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                fields[name] = f"{fields[name]} {text.strip()}".strip()
            else:
                name, _, value = text.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        yield Record(
            b"".join([*lines, line]),
            fields,
            _read_block(stream, int(fields["content-length"])),
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that failed or duplicate task attempts are safe."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(dirname(path))
    temp_path = f"{dirname(path)}/.draft-{uuid4().hex}"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
        file_system.move(temp_path, path)
    except BaseException:
        file_system.delete_file(temp_path)
        raise
