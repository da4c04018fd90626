"""Hadoop FileSystem helpers for file operations that PySpark does not expose."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in `folder`, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return `location` as an escaped, fully qualified URI, matching the paths Spark reports."""
    file_system, path = _get_fs_and_path(spark, location)
    qualified_path = _hadoop_path(spark, file_system.makeQualified(path).toString())
    return qualified_path.toUri().toString()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    file_system, path = _get_fs_and_path(spark, location)
    temp_path = _hadoop_path(spark, f"{location}.{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


class TemporaryFolder:
    """A new, uniquely named folder in `parent`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent.rstrip('/')}/probewatch-{uuid4().hex}"
        self._file_system, self._path = _get_fs_and_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def _hadoop_path(spark: SparkSession, location: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _hadoop_path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
