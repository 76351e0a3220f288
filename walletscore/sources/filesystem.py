"""Small-file operations using the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local filesystem path, or ``None`` if the path is not local."""
    uri = _resolve_path(spark, path)[1].toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def is_same_filesystem(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths share a filesystem, so files can be moved between them without copying."""
    return (
        _resolve_path(spark, path)[0]
        .getUri()
        .equals(_resolve_path(spark, other_path)[0].getUri())
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def list_folders_containing(
    spark: SparkSession, root: str, entry_name: str
) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``root`` that contain ``entry_name``."""
    fs, pattern = _resolve_path(spark, f"{root}/*/{entry_name}")
    return sorted(
        match.getPath().getParent().getName() for match in fs.globStatus(pattern) or ()
    )


def walk(spark: SparkSession, pattern: str) -> Iterator[tuple[tuple[str, ...], int]]:
    """Recursively list a path or glob, yielding each file's path components (relative to the match) and size."""
    fs, hadoop_path = _resolve_path(spark, pattern)

    def visit(
        status: JavaObject, path_parts: tuple[str, ...]
    ) -> Iterator[tuple[tuple[str, ...], int]]:
        if status.isFile():
            yield path_parts or (status.getPath().getName(),), status.getLen()
        else:
            for child in fs.listStatus(status.getPath()):
                yield from visit(child, (*path_parts, child.getPath().getName()))

    for match in fs.globStatus(hadoop_path) or ():
        yield from visit(match, ())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 file; fails if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move_file(
    spark: SparkSession, source: str, target: str, overwrite: bool = False
) -> None:
    """Atomically rename a fully written file. Fails if the target exists, unless ``overwrite`` is set."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if overwrite else hadoop.Options.Rename.NONE
    )
    fs.mkdirs(target_path.getParent())
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source_path, target_path, options
    )


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller named and created in this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
