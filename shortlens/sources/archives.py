"""ZIP archive extraction. An archive is readable only if every member decompresses with a valid checksum."""

import contextlib
import hashlib
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame

from shortlens import storage
from shortlens.sources.files import (
    BUFFER_BYTES,
    MAX_NAME_LENGTH,
    escape_name,
    open_file,
    read_parts,
    write_file,
)

_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class CorruptFileError(Exception):
    """Raised for corrupt file content. Storage errors instead fail the task so that Spark retries it."""


@contextlib.contextmanager
def open_archive(path: str) -> Iterator[zipfile.ZipFile]:
    """Open an archive, raising :class:`CorruptFileError` for any corruption detected while it is open."""
    with open_file(path) as stream:
        try:
            with zipfile.ZipFile(stream) as archive:
                yield archive
        except _CORRUPTION_ERRORS as error:
            raise CorruptFileError(f"unreadable archive: {error}") from error
        except OSError as error:
            # The bzip2 codec reports corrupt data as an I/O error.
            if error.args == ("Invalid data stream",):
                raise CorruptFileError(f"unreadable archive: {error}") from error
            raise


def get_file_members(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """Return the archive's members by name, excluding directories. For duplicate names, keep the last entry."""
    return {
        member.filename: member for member in archive.infolist() if not member.is_dir()
    }


def iter_member_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    """Yield a member's decompressed bytes in blocks. The checksum is verified when the last block is read."""
    with archive.open(member) as stream:
        while block := stream.read(BUFFER_BYTES):
            yield block


def compute_size_and_checksum(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> tuple[int, str]:
    """Verify a member by decompressing it, and return its uncompressed size and SHA-256 digest."""
    size, digest = 0, hashlib.sha256()
    for block in iter_member_blocks(archive, member):
        size += len(block)
        digest.update(block)
    return size, digest.hexdigest()


def _stored_name(name: str) -> str:
    escaped = escape_name(name)
    return (
        escaped
        if len(escaped) <= MAX_NAME_LENGTH
        else hashlib.sha256(escaped.encode()).hexdigest()
    )


def extract_archives(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Extract archives to ``<output_dir>/<archive>/<member>``, returning one row per member or corrupt archive.

    Names are escaped to prevent path traversal. Each archive is fully verified before any member is written.
    Extraction is lazy: it runs when the returned DataFrame is written.
    """
    output_dir = storage.qualify_path(files_df.sparkSession, output_dir)

    def extract(file_name: str, path: str) -> Iterator[tuple]:
        try:
            with open_archive(path) as archive:
                member_stats = {
                    member.filename: compute_size_and_checksum(archive, member)
                    for member in archive.infolist()
                }
        except CorruptFileError as error:
            yield file_name, None, "unreadable", None, None, None, str(error)
            return
        with open_archive(path) as archive:
            for name, member in get_file_members(archive).items():
                target_path = (
                    f"{output_dir}/{_stored_name(file_name)}/{_stored_name(name)}"
                )
                write_file(target_path, iter_member_blocks(archive, member))
                yield file_name, name, "extracted", *member_stats[
                    name
                ], target_path, None

    return read_parts(
        files_df.select("file_name", "path"),
        extract,
        "file_name string, member_name string, status string, size_bytes long, sha256 string, path string, "
        "problem string",
    )
