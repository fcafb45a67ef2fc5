"""Path and file utilities for any Hadoop file system available to the Spark session."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import SparkSession

from clickloom.errors import InputError

# Sibling directory where an output's previous versions are archived. Spark readers ignore it.
SUPERSEDED = ".superseded"

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    A session in local mode that lacks the setting gets a temporary folder, which goes when it ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_root is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise InputError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_root = tempfile.mkdtemp(prefix="clickloom-")
            file_system, location = _resolve(spark, checkpoint_root)
            file_system.deleteOnExit(location)
        sc.setCheckpointDir(checkpoint_root)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return posixpath.join(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


class ScratchFolder:
    """A uniquely named temporary directory, created on instantiation.

    It is deleted when its ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.path = new_work_path(spark, "scratch")
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, location = _resolve(spark, path)
    return file_system.exists(location)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, location = _resolve(spark, path)
    return file_system.isFile(location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it is unambiguous across nodes."""
    file_system, location = _resolve(spark, path)
    return file_system.makeQualified(location).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    file_system, location = _resolve(spark, path)
    return file_system.makeQualified(location).depth()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a Hadoop glob pattern."""
    file_system, location = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(location) or ()
    )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a Hadoop glob pattern."""
    file_system, location = _resolve(spark, pattern)
    return len(file_system.globStatus(location) or ())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, location = _resolve(spark, path)
    stream = file_system.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a staging path and renaming it."""
    file_system, location = _resolve(spark, path)
    staging_path = location.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(staging_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _rename(file_system, staging_path, location)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` on success, or ``path`` if it does not exist yet.

    Existing output stays readable until the new write completes, and is then archived by
    :func:`archive_path`. A failed write leaves the existing output in place.
    """
    file_system, location = _resolve(spark, qualify_path(spark, path))
    if not file_system.exists(location):
        yield path
        return
    staging_path = _sibling_path(spark, location, f".draft-{uuid.uuid4().hex}")
    try:
        yield staging_path.toString()
    except BaseException:
        file_system.delete(staging_path, True)
        raise
    archive_path(spark, path)
    _rename(file_system, staging_path, location)
    spark.catalog.refreshByPath(path)


def archive_path(spark: SparkSession, path: str) -> None:
    """Move ``path``, if it exists, into :data:`SUPERSEDED` with a unique timestamped suffix."""
    file_system, location = _resolve(spark, qualify_path(spark, path))
    if file_system.exists(location):
        archive_dir = _sibling_path(spark, location, SUPERSEDED)
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        file_system.mkdirs(archive_dir)
        _rename(
            file_system,
            location,
            archive_dir.suffix(f"/{location.getName()}.{version}"),
        )


def require_replaceable(spark: SparkSession, path: str, file_format: str) -> None:
    """Raise ``InputError`` if ``path`` holds anything but previous Spark output in this format.

    This prevents a mistyped path from replacing an unrelated directory.
    """
    file_system, location = _resolve(spark, path)
    if not file_system.exists(location):
        return
    escaped_path = escape_glob(path)
    n_spark_entries = count_glob_matches(
        spark, f"{escaped_path}/{{part-*.{file_format},_SUCCESS,_temporary}}"
    )
    if (
        file_system.isFile(location)
        or count_glob_matches(spark, f"{escaped_path}/*") > n_spark_entries
    ):
        raise InputError(
            f"will not replace {path}: it is not the output of an earlier run"
        )


def _sibling_path(spark: SparkSession, location, name: str):
    return spark._jvm.org.apache.hadoop.fs.Path(location.getParent(), name)


def _rename(file_system, source, target) -> None:
    if not file_system.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def _resolve(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location
