"""Directory listing and small-file I/O through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or folder in a directory listing."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        """The base name of the path."""
        return posixpath.basename(self.path)

    @property
    def is_data(self) -> bool:
        """Whether Spark reads this entry as data. It skips names starting with ``_`` or ``.``."""
        return not self.name.startswith(("_", "."))


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and host so that it resolves the same outside Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _list_statuses(spark: SparkSession, path: str, pattern: str) -> Sequence[Any]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def list_entries(spark: SparkSession, path: str, pattern: str = "*") -> list[Entry]:
    """List a folder's entries sorted by name, or a single file. Return ``[]`` if it is missing."""
    return sorted(
        Entry(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in _list_statuses(spark, path, pattern)
    )


def count_entries(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the entries in a folder that match a glob, without fetching them from the JVM."""
    return len(_list_statuses(spark, folder, pattern))


class _HadoopStreamReader(io.RawIOBase):
    """Adapter that exposes a Hadoop input stream as a raw Python stream."""

    def __init__(self, stream: Any) -> None:
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)


@contextmanager
def open_bytes(spark: SparkSession, path: str) -> Iterator[io.BufferedReader]:
    """Open a file for streaming binary reads, decompressing it based on its extension.

    Raises:
        OSError: If the file can't be opened, read or decompressed.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    try:
        with closing(fs.open(hadoop_path)) as raw_stream:
            with closing(
                codec.createInputStream(raw_stream) if codec else raw_stream
            ) as stream:
                yield io.BufferedReader(_HadoopStreamReader(stream))
    except Py4JJavaError as error:
        raise OSError(
            f"{path} can't be read: {error.java_exception.getMessage()}"
        ) from error


def read_text(spark: SparkSession, file: Entry) -> str:
    """Read a small UTF-8 file into a string."""
    with open_bytes(spark, file.path) as stream:
        return stream.read().decode("utf-8-sig")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, failing if the destination already exists."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, new_path)
    if fs.exists(target_path):
        raise FileExistsError(new_path)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {path} to {new_path}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit."""
    path = posixpath.join(parent, f"temporary-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
