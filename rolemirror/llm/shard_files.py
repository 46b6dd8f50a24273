"""File format for a tokenized corpus: fixed-stride shards and a manifest that describes them.

A shard contains only token ids, with sequences stored contiguously. The offset of any sequence can
be computed from its slot, so a training run can resume from a single index.
"""

from __future__ import annotations

import json
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

MANIFEST_FILE = "manifest.json"
INDEX_FOLDER = "index"


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. It is written last and marks the corpus as complete."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    key: str
    vocabulary_sha256: str

    @property
    def n_sequences(self) -> int:
        """The number of sequences. Only the last in the stream is padded, with ``end_of_text``."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. All but the last are full."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        """The size of one token id in bytes."""
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes


def shard_name(shard: int) -> str:
    """Return a shard's file name within the corpus folder."""
    return f"shard-{shard:08d}.bin"


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    uri = urlsplit(folder)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(uri.path)
    return fs.FileSystem.from_uri(folder)


@contextmanager
def shard_writer(folder: str, shard: int) -> Iterator[pa.NativeFile]:
    """Write a shard atomically. Task retries are idempotent because they write the same bytes."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = posixpath.join(path, f"_{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, posixpath.join(path, shard_name(shard)))


def read_manifest(folder: str) -> Manifest:
    """Read the manifest of a fully written corpus."""
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_stream(posixpath.join(path, MANIFEST_FILE)) as stream:
        return Manifest(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Requires no Spark session."""
    manifest, (filesystem, path) = read_manifest(folder), _resolve_filesystem(folder)
    first_shard, n_skipped = divmod(first_slot, manifest.sequences_per_shard)
    for shard in range(first_shard, manifest.n_shards):
        with filesystem.open_input_file(
            posixpath.join(path, shard_name(shard))
        ) as file:
            file.seek(
                min(n_skipped * manifest.stride, file.size())
                if shard == first_shard
                else 0
            )
            while sequence := file.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.dtype)
