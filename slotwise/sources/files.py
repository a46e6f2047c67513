"""Small-file utilities for any file system Spark supports (local, HDFS or an object store)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a slash-separated path."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists, or raise ``FileNotFoundError`` with ``what`` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {what} at {path}")
    return str(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def make_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


class ScratchDirectory:
    """A temporary directory under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = join_path(parent, f"scratch-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write or overwrite a file, creating parent directories as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write one JSON document."""
    write_bytes(spark, path, json.dumps(document, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read one JSON document."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
