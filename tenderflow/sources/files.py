"""Hadoop FileSystem helpers for operations that the DataFrame API lacks."""

import re
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(directory: str, *parts: str) -> str:
    """Append path components to a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, independent of the working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file, or a directory with a `_SUCCESS` marker."""
    return is_file(spark, path) or exists(spark, join(path, SUCCESS_MARKER))


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under `directory` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, join(escape_glob(directory), pattern)
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers see either the old or the new content."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, target = _resolve_hadoop_path(spark, path)
    target = file_system.makeQualified(target)
    temp_path = hadoop.Path(
        target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, target, options)


def create_temp_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], object]]:
    """Create a uniquely named directory; return its path and a callback that deletes it."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path, lambda: file_system.delete(hadoop_path, True)
