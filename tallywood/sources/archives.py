"""Streaming decompression with corruption detection.

Spark's built-in readers support only some of these formats. On a corrupt file, they either fail
the job or silently return the data read before the corruption.
"""

import bz2
import gzip
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO

import pyarrow as pa

from tallywood.functions.sql import Sql

UNCOMPRESSED = "none"
COMPRESSIONS = {
    ".gz": "gzip",
    ".bz2": "bzip2",
    ".xz": "xz",
    ".zip": "zip",
    ".zst": "zstd",
}

DAMAGED_ARCHIVE = "damaged_archive"
INVALID_MEMBER_COUNT = "archive_members"
ARCHIVE_TOO_LARGE = "archive_too_large"

# Errors raised on corrupt input, encrypted ZIP files or unsupported ZIP compression methods.
_DECOMPRESSION_ERRORS = (
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)


class BadArchiveError(Exception):
    """Raised when a file cannot be fully decompressed. The message is the rejection reason."""


def infer_compression(file_name: Sql) -> Sql:
    """Build a SQL expression that infers the codec from the file extension, ignoring case."""
    cases = (
        f"WHEN endswith(lower({file_name}), '{extension}') THEN '{compression}'"
        for extension, compression in COMPRESSIONS.items()
    )
    return f"CASE {' '.join(cases)} ELSE '{UNCOMPRESSED}' END"


def decompress_blocks(
    content: bytes, compression: str, block_bytes: int
) -> Iterator[bytes]:
    """Yield decompressed blocks. Checksum errors may only surface after the last block."""
    try:
        with _open_archive(io.BytesIO(content), compression) as stream:
            while block := stream.read(block_bytes):
                yield block
    except _DECOMPRESSION_ERRORS as error:
        raise BadArchiveError(DAMAGED_ARCHIVE) from error


def _open_archive(raw_stream: io.BytesIO, compression: str) -> IO[bytes]:
    match compression:
        case "gzip":
            return gzip.open(raw_stream)
        case "bzip2":
            return bz2.open(raw_stream)
        case "xz":
            return lzma.open(raw_stream)
        case "zstd":
            return pa.CompressedInputStream(raw_stream, "zstd")
        case "zip":
            archive = zipfile.ZipFile(raw_stream)
            if len(members := archive.infolist()) != 1:
                raise BadArchiveError(INVALID_MEMBER_COUNT)
            return archive.open(members[0])
    return raw_stream
