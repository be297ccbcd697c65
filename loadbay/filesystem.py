"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API with the session's configuration, so they work on any path
that Spark can read, including local disks, HDFS and object stores.
"""

import re
import uuid

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters such as ``*`` and ``[`` so that Spark reads the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether the path exists or, as in Spark's readers, matches anything as a glob."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing every path that does not exist."""
    missing = [str(path) for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"input not found: {', '.join(missing)}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries in a folder. This is much faster than fetching their names."""
    fs, hadoop_path = resolve(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file, a folder tree, or all matches of a glob."""
    fs, hadoop_path = resolve(spark, path)
    if fs.exists(hadoop_path):
        return fs.getContentSummary(hadoop_path).getLength()
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    fs, hadoop_path = resolve(spark, path)
    fs.create(hadoop_path, False).close()


def claim(spark: SparkSession, path: str) -> bool:
    """Create a marker file if it does not exist, and return whether this call created it."""
    try:
        create_marker(spark, path)
    except Py4JJavaError:
        if exists(spark, path):
            return False
        raise
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to a hidden temporary path, then rename it into place."""
    temp_path = join(path.rpartition("/")[0], f".{uuid.uuid4().hex}")
    fs, hadoop_path = resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder within the same file system."""
    fs, hadoop_path = resolve(spark, source)
    if not fs.rename(hadoop_path, resolve(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")
