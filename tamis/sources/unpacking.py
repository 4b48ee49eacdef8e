"""Decompress and strictly decode an input text file as a stream, in bounded memory."""

from __future__ import annotations

import bz2
import codecs
import gzip
import lzma
import re
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from types import SimpleNamespace
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from tamis.runtime import register_pickle_by_value
from tamis.sources.folders import BAD_ENCODING, DAMAGED, UnusableFileError

register_pickle_by_value(__name__)

_CHUNK_BYTES = 1 << 20
# In these encodings a byte below 128 is always an ASCII character, so a task can start decoding at any line.
_SPLITTABLE_ENCODINGS = re.compile(
    r"utf-8|ascii|iso8859-\d+|cp(125\d|437|850)|mac-roman|koi8-[ru]"
)
# Metadata entries that macOS adds to an archive alongside the actual files.
_MACOS_METADATA_ENTRY = re.compile(r"\A__MACOSX/|(\A|/)\._[^/]*\Z")
_FORMAT_ERRORS = (
    gzip.BadGzipFile,
    lzma.LZMAError,
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
)
# The bzip2 and Zstandard readers report corrupt data as a plain ``OSError`` with one of these messages.
_CORRUPTION_MESSAGE = re.compile(r"Invalid data|ZSTD|Truncated compressed stream")


class _Compression(NamedTuple):
    extensions: tuple[str, ...]
    signature: bytes
    open: Callable[[BinaryIO], BinaryIO]


def _open_single_zip_member(file: BinaryIO) -> BinaryIO:
    archive = zipfile.ZipFile(file)
    members = [
        entry
        for entry in archive.infolist()
        if not entry.is_dir() and not _MACOS_METADATA_ENTRY.search(entry.filename)
    ]
    if len(members) != 1:
        raise zipfile.BadZipFile(
            f"the archive holds {len(members)} files instead of one"
        )
    return archive.open(members[0])


# Each format's usual file extensions, and a pattern matching its magic bytes.
_COMPRESSIONS = {
    "gzip": _Compression((".gz", ".tgz"), rb"\x1f\x8b", gzip.open),
    "bzip2": _Compression((".bz2",), rb"BZh[1-9](1AY&SY|\x17rE8P\x90)", bz2.open),
    "xz": _Compression((".xz",), rb"\xfd7zXZ\x00", lzma.open),
    "zstd": _Compression(
        (".zst",),
        rb"\(\xb5/\xfd|[P-_]\*M\x18",
        lambda file: pa.CompressedInputStream(file, "zstd"),
    ),
    "zip": _Compression((".zip",), rb"PK(\x03\x04|\x05\x06)", _open_single_zip_member),
    "tar": _Compression(
        (".tar",), rb"(?s).{257}ustar(\x0000|  \x00)|\x00{10240}\Z", lambda file: file
    ),
}


def detect_compression(file: BinaryIO, filename: str) -> str | None:
    """Detect the compression format from the magic bytes, then the file extension. Return ``None`` if neither matches."""
    file.seek(0)
    header = file.read(tarfile.BLOCKSIZE)
    by_signature = [
        name for name, spec in _COMPRESSIONS.items() if re.match(spec.signature, header)
    ]
    by_extension = [
        name
        for name, spec in _COMPRESSIONS.items()
        if filename.lower().endswith(spec.extensions)
    ]
    return next(iter(by_signature + by_extension), None)


def is_splittable(encoding: str) -> bool:
    """Return whether lines in this encoding can be located and decoded without reading the preceding bytes."""
    return bool(_SPLITTABLE_ENCODINGS.fullmatch(codec_name(encoding)))


def codec_name(encoding: str) -> str:
    """Return Python's canonical codec name for a text encoding."""
    try:
        "a".encode(encoding)
    except (LookupError, ValueError):
        raise UnusableFileError(
            BAD_ENCODING, f"the encoding {encoding} is unknown"
        ) from None
    return codecs.lookup(encoding).name


def decoded(data: bytes, encoding: str, offset: int = 0) -> str:
    """Decode ``data``, which starts at ``offset`` in its file. Invalid bytes raise and are never replaced or dropped."""
    try:
        return data.decode(codec_name(encoding))
    except UnicodeError as error:
        raise _make_encoding_error(error, encoding, offset + len(data)) from None


def iter_utf8_chunks(
    file: BinaryIO, compression: str | None, encoding: str
) -> Iterator[bytes]:
    """Yield the whole file as UTF-8 chunks.

    If the file is both corrupt and badly encoded, the corruption error is raised, since it is the likely root cause.
    """
    decoder = codecs.getincrementaldecoder(codec_name(encoding))()
    chunks = _iter_decompressed_chunks(file, compression)
    bytes_read = 0
    try:
        for chunk in chunks:
            bytes_read += len(chunk)
            yield decoder.decode(chunk).encode()
        yield decoder.decode(b"", final=True).encode()
    except UnicodeError as error:
        for _ in chunks:
            pass
        raise _make_encoding_error(error, encoding, bytes_read) from None


def _iter_decompressed_chunks(
    file: BinaryIO, compression: str | None
) -> Iterator[bytes]:
    try:
        if compression and not file.seek(0, 2):
            raise EOFError("the file is empty")
        file.seek(0)
        stream = _COMPRESSIONS[compression].open(file) if compression else file
        first_chunk = stream.read(_CHUNK_BYTES)
        chunks = chain([first_chunk], iter(partial(stream.read, _CHUNK_BYTES), b""))
        is_tar = compression == "tar" or re.match(
            _COMPRESSIONS["tar"].signature, first_chunk
        )
        yield from _read_single_tar_member(chunks) if is_tar else chunks
    except (EOFError, OSError, RuntimeError, ValueError, *_FORMAT_ERRORS) as error:
        # A storage I/O error does not mean the file is corrupt. Re-raise it so that the task fails and is retried.
        is_format_error = isinstance(
            error, _FORMAT_ERRORS
        ) or _CORRUPTION_MESSAGE.search(str(error))
        if isinstance(error, OSError) and not is_format_error:
            raise
        raise UnusableFileError(
            DAMAGED, f"cannot be unpacked as {compression}: {error}"
        ) from None


class _StrictTarInfo(tarfile.TarInfo):
    """Raise on a corrupt or missing header. ``tarfile`` treats it as the end of the archive, which could hide files."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except (
            tarfile.EmptyHeaderError,
            tarfile.InvalidHeaderError,
            tarfile.TruncatedHeaderError,
        ) as error:
            raise tarfile.ReadError(error) from None


def _read_single_tar_member(chunks: Iterator[bytes]) -> Iterator[bytes]:
    source = SimpleNamespace(read=lambda size: next(chunks, b""))
    n_files = 0
    with tarfile.open(
        fileobj=source, mode="r|", bufsize=_CHUNK_BYTES, tarinfo=_StrictTarInfo
    ) as archive:
        for member in (
            entry
            for entry in archive
            if entry.isfile() and not _MACOS_METADATA_ENTRY.search(entry.name)
        ):
            n_files += 1
            if n_files == 1:
                yield from iter(
                    partial(archive.extractfile(member).read, _CHUNK_BYTES), b""
                )
    # Drain the stream to verify the outer compression's checksum, which comes after the end of the archive.
    for _ in chunks:
        pass
    if n_files != 1:
        raise tarfile.ReadError(f"the archive holds {n_files} files instead of one")


def _make_encoding_error(
    error: UnicodeError, encoding: str, end_offset: int
) -> UnusableFileError:
    """Convert ``error`` to an ``UnusableFileError``. ``end_offset`` is where the input being decoded ends in the file."""
    if not isinstance(error, UnicodeDecodeError):
        return UnusableFileError(BAD_ENCODING, f"not valid {encoding}: {error}")
    offset = end_offset - len(error.object) + error.start
    byte = error.object[error.start]
    return UnusableFileError(
        BAD_ENCODING, f"byte 0x{byte:02X} at offset {offset} is not valid {encoding}"
    )
