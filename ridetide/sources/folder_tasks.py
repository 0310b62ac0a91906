"""Executor-side file I/O for cases that Spark's built-in readers and writers do not support.

The built-ins skip files that are empty or whose names begin with ``_`` or ``.``, cannot stop after
a file's first line and offer no control over file names. These helpers use Arrow, which supports
local and mounted folders, HDFS, S3, GCS and Azure.
"""

import codecs
import io
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so the executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_CHUNK_BYTES = 4 * 2**20


def write_files(root: str, batches: Batches) -> Batches:
    """Write each row's ``content`` to its ``folder`` and ``name``; yield a file count per batch.

    Each file is written to a temporary path and renamed, so failed or retried tasks never publish
    a partial file.
    """
    filesystem, base_path = open_folder(root)
    for batch in batches:
        for row in batch.to_pylist():
            folder = posixpath.join(base_path, row["folder"])
            filesystem.create_dir(folder)
            temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(row["content"])
            filesystem.move(temp_path, f"{folder}/{row['name']}")
        yield pa.record_batch({"files": pa.array([batch.num_rows], pa.int64())})


def list_folders(root: str, batches: Batches) -> Batches:
    """Yield one row per direct child of each row's ``folder``, adding ``name`` and ``is_file``."""
    filesystem, base_path = open_folder(root)
    for batch in batches:
        for index, folder in enumerate(batch["folder"].to_pylist()):
            entries = filesystem.get_file_info(
                fs.FileSelector(posixpath.join(base_path, folder))
            )
            yield (
                batch.take(pa.array([index] * len(entries), pa.int64()))
                .append_column(
                    "name", pa.array([e.base_name for e in entries], pa.string())
                )
                .append_column(
                    "is_file", pa.array([e.is_file for e in entries], pa.bool_())
                )
            )


def read_first_lines(root: str, batches: Batches) -> Batches:
    """Add ``first_line``, the first non-blank line of the file at each ``folder`` and ``name``.

    Also add ``start`` and ``end``, the byte range of the rest of the file.
    """
    filesystem, base_path = open_folder(root)

    def read_header(folder: str, name: str) -> tuple[str, int, int]:
        with filesystem.open_input_file(
            posixpath.join(base_path, folder, name)
        ) as file:
            stream = io.BufferedReader(file)
            if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
                stream.seek(0)
            line = next((line for line in stream if line.strip(b" \t\r\n")), b"")
            return line.decode(errors="replace"), stream.tell(), file.size()

    for batch in filter(len, batches):
        headers = map(
            read_header, batch["folder"].to_pylist(), batch["name"].to_pylist()
        )
        for name, column in zip(("first_line", "start", "end"), zip(*headers)):
            batch = batch.append_column(name, pa.array(column))
        yield batch


def read_lines(root: str, batches: Batches) -> Batches:
    """Yield each ``line`` that begins in a row's byte range ``[start, end)``, with its ``tag``.

    Lines end with LF or CRLF. ``start`` is never 0 because the header comes first.
    """
    filesystem, base_path = open_folder(root)
    for batch in batches:
        for index, row in enumerate(batch.to_pylist()):
            with filesystem.open_input_file(
                posixpath.join(base_path, row["folder"], row["name"])
            ) as file:
                stream = io.BufferedReader(file)
                stream.seek(row["start"] - 1)
                stream.readline()
                while (remaining_bytes := row["end"] - stream.tell()) > 0:
                    chunk = (
                        stream.read(min(remaining_bytes, _CHUNK_BYTES) - 1)
                        + stream.readline()
                    )
                    if not chunk:
                        raise OSError(f"{row['name']} has shrunk since it was listed")
                    lines = chunk.replace(b"\r\n", b"\n").split(b"\n")
                    tags = pa.repeat(batch["tag"][index], len(lines))
                    yield pa.record_batch(
                        {"tag": tags, "line": pa.array(lines, pa.binary())}
                    )


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark folder URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
