"""Direct file I/O from tasks, for the few operations Spark's readers and writers do not support.

Files must be accessible to pyarrow from every executor: on a shared mount, HDFS, S3, GCS or
Azure storage.
"""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

from spanbook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_BUFFER_BYTES = 1 << 20


def open_file(file: str, buffer_bytes: int = _BUFFER_BYTES) -> pa.NativeFile:
    """Open a binary input stream for ``file``, an absolute path as listed by Spark."""
    fs, path = _resolve_filesystem(file)
    return fs.open_input_stream(path, compression=None, buffer_size=buffer_bytes)


def open_seekable(file: str) -> io.BufferedReader:
    """Open ``file`` like :func:`open_file`, but for random access."""
    fs, path = _resolve_filesystem(file)
    return io.BufferedReader(fs.open_input_file(path))


@contextmanager
def new_file(file: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, renamed to ``file`` only on success."""
    fs, path = _resolve_filesystem(file)
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f"_draft-{uuid.uuid4().hex}")
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def is_reachable(path: str) -> bool:
    """Return whether ``path`` exists and is accessible from this process without Spark."""
    try:
        return _exists(*_resolve_filesystem(path))
    except (OSError, pa.ArrowException):
        return False


def move_file(file: str, target: str) -> None:
    """Move ``file`` to ``target`` without overwriting. Idempotent, so it is safe to retry."""
    (fs, source_path), (_, target_path) = _resolve_filesystem(
        file
    ), _resolve_filesystem(target)
    if not _exists(fs, target_path):
        fs.create_dir(posixpath.dirname(target_path))
        fs.move(source_path, target_path)
    elif _exists(fs, source_path):
        raise FileExistsError(target)
    # Move the checksum too, or Hadoop would verify the next file of the same name against it.
    if _exists(fs, _checksum_path(source_path)):
        fs.move(_checksum_path(source_path), _checksum_path(target_path))


def _exists(fs: FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != FileType.NotFound


def _checksum_path(path: str) -> str:
    parent_dir, name = posixpath.split(path)
    return posixpath.join(parent_dir, f".{name}.crc")


def _resolve_filesystem(file: str) -> tuple[FileSystem, str]:
    """Convert a Spark path (Hadoop scheme, not URI-encoded) to a pyarrow filesystem and path."""
    uri = file if file.startswith("/") else quote(re.sub("^s3a:", "s3:", file), "/:@")
    return FileSystem.from_uri(uri)
