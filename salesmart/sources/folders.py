"""Helpers for listing, inspecting and managing folders on any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, folder: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a folder."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def absolute_path(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified path, including the file system scheme."""
    fs, path = get_filesystem_and_path(spark, folder)
    return fs.makeQualified(path).toString()


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it is missing and return its absolute path."""
    fs, path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    return absolute_path(spark, folder)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, target_path = get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def read_first_bytes(
    spark: SparkSession, paths: Sequence[str], size: int
) -> list[bytes]:
    """Read the first ``size`` decompressed bytes of each file. For a folder, read its first non-empty file."""
    if not paths:
        return []
    fs = get_filesystem_and_path(spark, paths[0])[0]
    hadoop = spark._jvm.org.apache.hadoop
    codec_factory = hadoop.io.compress.CompressionCodecFactory(fs.getConf())
    path_class = hadoop.fs.Path

    def read_path_head(path: JavaObject) -> bytes:
        for status in fs.listStatus(path):
            entry = status.getPath()
            if not _is_hidden(entry.getName()) and (
                head := (
                    read_path_head(entry)
                    if status.isDirectory()
                    else read_file_head(entry)
                )
            ):
                return head
        return b""

    def read_file_head(file_path: JavaObject) -> bytes:
        codec = codec_factory.getCodec(file_path)
        raw_stream = fs.open(file_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(size))

    return [read_path_head(path_class(path)) for path in paths]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's immediate entries by name, excluding the marker and hidden files that Spark also ignores."""
    return sorted(_list_file_statuses(spark, folder))


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, datetime]:
    """Return the modification time of each ``list_names`` entry as a naive UTC datetime."""
    return {
        name: datetime.fromtimestamp(status.getModificationTime() / 1000, UTC).replace(
            tzinfo=None
        )
        for name, status in _list_file_statuses(spark, folder).items()
    }


def _list_file_statuses(spark: SparkSession, folder: str) -> dict[str, JavaObject]:
    fs, path = get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        raise FileNotFoundError(f"no such folder: {folder}")
    statuses = {status.getPath().getName(): status for status in fs.listStatus(path)}
    return {name: status for name, status in statuses.items() if not _is_hidden(name)}


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
