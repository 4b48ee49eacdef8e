"""Stream WARC archives to and from chunk rows, so a task never has to buffer a whole record."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import sys
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext

from tamis.llm.arrays import Batches, batch_by_size
from tamis.sources.folders import Locator, locate

# Far longer than "WARC/1.1". The limit avoids loading an entire non-WARC file that has no line breaks.
_VERSION_LINE_BYTES = 1 << 10
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FRAMING_FIELDS_PATTERN = re.compile(
    rb"\n(content-length|content-type|warc-record-id):[ \t]*(\S*)", re.IGNORECASE
)
_PAYLOAD_SHA1_PATTERN = re.compile(
    r"\n(?i:warc-payload-digest:[ \t]*sha1:)([A-Z2-7]{32})\s"
)


class Chunk(NamedTuple):
    """One chunk of a WARC record. The payload size and digest are cumulative through the end of ``data``."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    warc_header: str
    http_header: bytes
    data: bytes
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


WRITTEN_COLUMNS = Chunk._fields[:6]
CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "warc_header": pa.string(),
        "http_header": pa.binary(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_partition(
    batches: Batches, folder: str, level: int, locator: Locator = locate
) -> Batches:
    """Write a partition's chunks to one archive, renaming it to its final name only once it is complete.

    Each task attempt writes its own hidden temporary file, and the first to finish commits it. Retries are therefore
    idempotent, and a failed attempt leaves no partial output visible to readers.
    """
    chunks = (
        Chunk(*row)
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    filesystem, output_dir = locator(folder)
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{output_dir}/_{filename}.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        n_records = write_records(chain([first_chunk], chunks), sink, level)
    if filesystem.get_file_info(f"{output_dir}/{filename}").is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch({"archive": [filename], "n_records": [n_records]})


def write_records(chunks: Iterable[Chunk], sink: BinaryIO, level: int) -> int:
    """Write each record as a gzip member and return the record count. Raise if a record does not match its header."""
    chunks, n_records = iter(chunks), 0
    for n_records, first_chunk in enumerate(chunks, 1):
        header = first_chunk.warc_header.encode()
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        sink.write(compressor.compress(header + first_chunk.http_header))
        digest = hashlib.sha1()
        n_bytes = len(first_chunk.http_header)
        for chunk_no, chunk in enumerate(chain([first_chunk], chunks)):
            if (chunk.record_id, chunk.chunk_no) != (first_chunk.record_id, chunk_no):
                raise ValueError(
                    f"Chunk {chunk_no} of record {first_chunk.record_id} is missing or out of place."
                )
            digest.update(chunk.data)
            n_bytes += len(chunk.data)
            sink.write(compressor.compress(chunk.data))
            if chunk.is_last:
                break
        # Skip the digest check for empty payloads: a revisit record declares the digest of the record it refers to.
        declared_digest = (
            _PAYLOAD_SHA1_PATTERN.search(first_chunk.warc_header)
            if first_chunk.data
            else None
        )
        if n_bytes != int(_parse_framing_fields(header)[b"content-length"]) or (
            declared_digest and declared_digest[1] != _base32_digest(digest)
        ):
            raise ValueError(
                f"Record {first_chunk.record_id} does not have the length or the digest that it declares."
            )
        sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
    return n_records


def read_partition(
    batches: Batches, chunk_bytes: int, locator: Locator = locate
) -> Batches:
    """Yield batches of chunks from the gzipped or uncompressed archives listed in the ``path`` column."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, resolved_path = locator(path)
        with filesystem.open_input_stream(resolved_path, compression=None) as source:
            buffered = io.BufferedReader(source, _BUFFER_BYTES)
            stream = (
                gzip.GzipFile(fileobj=buffered)
                if buffered.peek(2).startswith(b"\x1f\x8b")
                else buffered
            )
            for chunks in batch_by_size(
                read_records(stream, chunk_bytes), _chunk_size, _BATCH_BYTES
            ):
                yield pa.record_batch(
                    [[path] * len(chunks), *zip(*chunks)], schema=CHUNK_SCHEMA
                )


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record. On corrupt input, yield an empty chunk with ``error`` set and stop."""
    record_id = None
    try:
        while line := stream.readline(_VERSION_LINE_BYTES):
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not start with a WARC version")
            header = line + _read_header(stream)
            fields = _parse_framing_fields(header)
            record_id = fields.get(b"warc-record-id", b"").decode(errors="replace")
            yield from _read_block(
                stream, record_id, header.decode(errors="replace"), fields, chunk_bytes
            )
            record_id = None
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield Chunk(record_id, 0, True, "", b"", b"", error=str(exc))


def _read_block(
    stream: BinaryIO,
    record_id: str,
    header: str,
    fields: dict[bytes, bytes],
    chunk_bytes: int,
) -> Iterator[Chunk]:
    if not fields.get(b"content-length", b"").isdigit():
        raise ValueError("a record has no Content-Length")
    block_size = int(fields[b"content-length"])
    is_http = fields.get(b"content-type", b"").startswith(b"application/http")
    http_header = _read_header(stream, block_size) if is_http else b""
    payload_size = block_size - len(http_header)
    bytes_read = 0
    digest = hashlib.sha1()
    for chunk_no in count():
        data = stream.read(read_size := min(chunk_bytes, payload_size - bytes_read))
        if len(data) < read_size:
            raise EOFError("the archive ends inside a record")
        digest.update(data)
        bytes_read += len(data)
        yield Chunk(
            record_id,
            chunk_no,
            bytes_read == payload_size,
            header,
            http_header,
            data,
            bytes_read,
            _base32_digest(digest),
        )
        if bytes_read == payload_size:
            return


def _read_header(stream: BinaryIO, limit: int = sys.maxsize) -> bytes:
    """Read header lines of any length through the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_framing_fields(header: bytes) -> dict[bytes, bytes]:
    return {
        name.lower(): value for name, value in _FRAMING_FIELDS_PATTERN.findall(header)
    }


def _base32_digest(digest) -> str:
    return b32encode(digest.digest()).decode()


def _chunk_size(chunk: Chunk) -> int:
    return len(chunk.warc_header) + len(chunk.http_header) + len(chunk.data)
