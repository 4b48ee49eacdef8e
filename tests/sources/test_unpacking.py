"""Tests for reading Zstandard files and tar archives. All data is synthetic, much of it deliberately corrupted."""

import bz2
import gzip
import io
import lzma
import tarfile

import pytest
import zstandard

from tamis.sources import unpacking
from tamis.sources.csv_files import read_csv
from tamis.sources.folders import UnusableFileError
from tests.support import assert_same_rows

EXPECTED_ROWS = [("Citroën", f"cœur\n{number} €") for number in range(60)]
CSV_BYTES = (
    "brand,note\n" + "".join(f'{brand},"{note}"\n' for brand, note in EXPECTED_ROWS)
).encode()


def zstd(content):
    return zstandard.ZstdCompressor(write_checksum=True).compress(content)


def build_tar(members, tar_format=tarfile.PAX_FORMAT):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w", format=tar_format) as archive:
        for name, content in members.items():
            entry = tarfile.TarInfo(name)
            entry.size, entry.type = len(content), (
                tarfile.DIRTYPE if name.endswith("/") else tarfile.REGTYPE
            )
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


def read_utf8_chunks(content, name="unnamed"):
    file = io.BytesIO(content)
    return unpacking.iter_utf8_chunks(
        file, unpacking.detect_compression(file, name), "utf-8"
    )


def outcome(content, name="unnamed"):
    try:
        return b"".join(read_utf8_chunks(content, name))
    except UnusableFileError as error:
        return error.status


def test_zstd_corruption_at_any_byte_is_detected_or_harmless():
    compressed = zstd(CSV_BYTES)
    corrupted = (
        compressed[:i] + bytes([compressed[i] ^ 0x55]) + compressed[i + 1 :]
        for i in range(len(compressed))
    )

    assert outcome(compressed) == CSV_BYTES
    assert {outcome(compressed[:size], "a.zst") for size in range(len(compressed))} == {
        "damaged"
    }
    assert {outcome(content, "a.zst") for content in corrupted} <= {
        "damaged",
        CSV_BYTES,
    }


def test_reads_all_zstd_frames():
    skippable_frame = b"P*M\x18\x02\x00\x00\x00no"

    assert (
        outcome(
            skippable_frame
            + zstd(CSV_BYTES[:17])
            + skippable_frame
            + zstd(CSV_BYTES[17:])
        )
        == CSV_BYTES
    )


@pytest.mark.parametrize(
    "layout", [tarfile.USTAR_FORMAT, tarfile.GNU_FORMAT, tarfile.PAX_FORMAT]
)
@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, bz2.compress, lzma.compress, zstd]
)
def test_extracts_single_file_from_tar_with_any_compression(pack, layout):
    folder = "é" * 60
    members = {
        f"{folder}/": b"",
        f"{folder}/._a.csv": b"\xff",
        f"{folder}/a.csv": CSV_BYTES,
    }

    assert outcome(pack(build_tar(members, layout))) == CSV_BYTES


def test_truncated_empty_or_multi_file_tar_is_reported_as_damaged():
    one_file_tar = build_tar({"a": CSV_BYTES})
    two_file_tar = build_tar({"a": CSV_BYTES, "b": CSV_BYTES})
    second_header_offset = (
        two_file_tar.rindex(b"ustar") // tarfile.BLOCKSIZE * tarfile.BLOCKSIZE
    )
    invalid = {
        "none.tar": build_tar({}),
        "none.tar.gz": gzip.compress(build_tar({})),
        "two.tgz": gzip.compress(two_file_tar),
        "hidden_second.tar": two_file_tar[:second_header_offset]
        + b"?"
        + two_file_tar[second_header_offset + 1 :],
        "no_checksum.tgz": gzip.compress(one_file_tar + bytes(3 << 20))[:-8],
    }

    assert {
        name: outcome(content, name) for name, content in invalid.items()
    } == dict.fromkeys(invalid, "damaged")
    assert {
        outcome(one_file_tar[:size], "a.tar")
        for size in range(second_header_offset + tarfile.BLOCKSIZE)
    } == {"damaged"}


def test_large_member_is_streamed_and_text_containing_ustar_is_not_detected_as_tar():
    chunk_sizes = list(
        map(len, read_utf8_chunks(zstd(build_tar({"a": b"1,2\n" * (2 << 20)}))))
    )

    assert sum(chunk_sizes) == 8 << 20 and max(chunk_sizes) <= 1 << 20
    assert outcome(text := b"m" * 257 + b"ustard\n") == text


@pytest.mark.parametrize("compression", ["zstd", "tar"])
def test_storage_error_is_propagated(compression):
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise OSError("connection reset")

    with pytest.raises(OSError, match="connection reset"):
        list(unpacking.iter_utf8_chunks(FailingStream(CSV_BYTES), compression, "utf-8"))


def test_read_csv_combines_zstd_and_tar_files(spark, tmp_path):
    archive = build_tar({"a.csv": CSV_BYTES})
    for name, content in {
        "a.csv.zst": zstd(CSV_BYTES),
        "b.tar": archive,
        "c.tar.gz": gzip.compress(archive),
    }.items():
        (tmp_path / name).write_bytes(content)

    df = read_csv(spark, str(tmp_path))

    assert df.columns == ["brand", "note"]
    assert_same_rows(df, 3 * EXPECTED_ROWS)
