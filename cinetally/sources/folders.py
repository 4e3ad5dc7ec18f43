"""Utilities for output folders on any Hadoop-compatible file system.

A folder is complete when it contains a ``_SUCCESS`` marker. Restartable jobs rely only on this
marker, so they also work on object stores, where renaming a folder is not atomic.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

logger = logging.getLogger(__name__)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"Output path already exists: {path}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or below ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_complete_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the complete, non-hidden folders directly under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    visible_names = [name for name in names if not name.startswith(("_", "."))]
    return sorted(
        name for name in visible_names if is_complete(spark, f"{path}/{name}")
    )


def pin_setting(spark: SparkSession, path: str, name: str, value: object) -> None:
    """Record a setting in a marker file, raising ``ValueError`` if another value is recorded."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    for file_name in (status.getPath().getName() for status in statuses):
        if file_name.startswith(f"_{name}.") and file_name != f"_{name}.{value}":
            pinned_value = file_name.removeprefix(f"_{name}.")
            raise ValueError(
                f"{path} was begun with the {name} {pinned_value}, not {value}"
            )
    fs.createNewFile(hadoop_path.suffix(f"/_{name}.{value}"))


def archive_folder(spark: SparkSession, path: str, reason: str) -> None:
    """Rename a folder to ``_<reason>-<uuid>`` so that readers skip it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    archive_path = posixpath.join(
        posixpath.dirname(path), f"_{reason}-{uuid.uuid4().hex}"
    )
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, archive_path)[1]):
        raise OSError(f"Could not set the {reason} folder {path} aside")
    logger.warning("The %s folder %s is kept as %s", reason, path, archive_path)


class WrittenFolder:
    """A handle to a folder written by this process. Only these folders can be deleted."""

    def __init__(self, fs: JavaObject, hadoop_path: JavaObject) -> None:
        self._file_system = fs
        self._location = hadoop_path

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)


def write_once(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> WrittenFolder | None:
    """Call ``write(path)`` and return a folder handle, or None if the folder is already complete.

    Partial output from an earlier attempt is moved to a sibling folder prefixed with
    ``_unfinished``, which Spark's readers skip.
    """
    if is_complete(spark, path):
        logger.info("Keeping %s, which is already complete", path)
        return None
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        archive_folder(spark, path, "unfinished")
    write(path)
    # Create the marker explicitly, since a cluster's config can stop Spark from writing it.
    fs.createNewFile(hadoop_path.suffix(f"/{SUCCESS_MARKER}"))
    logger.info("Wrote %s", path)
    return WrittenFolder(fs, hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for ``path``, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
