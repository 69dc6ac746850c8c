"""Read and write individual files inside tasks, since Spark's writers don't support custom file names."""

import posixpath
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop directory URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def encode_file_name(object_key: str) -> str:
    """Percent-encode leading dots and underscores and special characters, which Spark's listing skips or misreads."""
    escaped = quote(object_key, safe="/ ()+,=@")
    return re.sub(r"(?<![^/])[._]", lambda match: f"%{ord(match[0]):X}", escaped)


def write_objects(
    uri: str, replace: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive (object_key, body) chunks to one file per key. Each file is written atomically."""
    filesystem, root = resolve_filesystem(uri)
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(*batch.to_pydict().values(), strict=True)
    )
    created_dirs, written_count = set(), 0
    for object_key, object_chunks in groupby(chunks, key=itemgetter(0)):
        path = f"{root}/{encode_file_name(object_key)}"
        if not replace and filesystem.get_file_info(path).is_file:
            continue
        parent_dir = posixpath.dirname(path)
        if parent_dir not in created_dirs:
            filesystem.create_dir(parent_dir)
            created_dirs.add(parent_dir)
        temp_path = f"{parent_dir}/.{uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for _, body in object_chunks:
                stream.write(body)
        filesystem.move(temp_path, path)
        written_count += 1
    yield pa.record_batch({"objects": pa.array([written_count], pa.int64())})


def read_files(uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file_path with its contents, reading one file at a time."""
    filesystem, root = resolve_filesystem(uri)
    for batch in batches:
        for file_path in batch["file_path"].to_pylist():
            with filesystem.open_input_stream(
                f"{root}/{file_path}", compression=None
            ) as stream:
                yield pa.record_batch(
                    {
                        "file_path": [file_path],
                        "body": pa.array([stream.read()], pa.binary()),
                    }
                )
