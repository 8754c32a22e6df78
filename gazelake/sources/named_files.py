"""I/O for binary formats that Spark has no writer for. Tasks write these files through PyArrow file systems."""

import re
import uuid
from collections.abc import Iterable
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from gazelake.scratch import hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def read_file(path: str) -> bytes:
    fs, fs_path = _resolve_file_system(path)
    with fs.open_input_stream(fs_path, compression=None) as stream:
        return stream.read()


def write_file(path: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, so that a task can safely fail or run twice."""
    fs, fs_path = _resolve_file_system(path)
    temp_path = f"{fs_path}.{uuid.uuid4().hex}.unfinished"
    fs.create_dir(fs_path.rpartition("/")[0])
    with fs.open_output_stream(temp_path, buffer_size=2**20) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, fs_path)


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    scheme = re.match(r"(\w+):/", path)
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@") if scheme else path
    )
