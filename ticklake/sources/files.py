"""File system operations that Spark's readers and writers do not provide, for any Hadoop URI."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or directory exists at the path."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return True if the path is on a local or mounted disk, not HDFS or an object store."""
    hadoop_fs, _ = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to avoid several Py4J round trips per path.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        hadoop_fs.listStatus(hadoop_path)
    )
    joined_paths = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def escape_glob(name: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from `qualify_path`.

    Python tasks need this because they cannot use the Hadoop file system API.
    """
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.open(hadoop_path)) as stream:
        return _get_jvm_class(spark, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file via a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(hadoop_fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))
    rename(spark, temp_path, path)


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not hadoop_fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    hadoop_fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        hadoop_fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
