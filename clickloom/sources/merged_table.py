"""A versioned Parquet table that merges each named batch exactly once."""

import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.storage import escape_glob, glob, archive_path
from clickloom.sources.tables import create_local_dataframe

Merge = Callable[[DataFrame], DataFrame]

_WHOLE, _CHANGES = "whole", "changes"


class _Version(NamedTuple):
    number: int
    kind: str
    batch: str
    path: str


class MergedTable:
    """A table stored as numbered version directories, such as ``00000007_whole_2024-04-14``.

    Each merge writes a new directory without modifying the others. A version is committed once
    Spark writes its ``_SUCCESS`` marker, so an interrupted merge leaves the table unchanged. Only a
    single writer is supported.

    ``merge`` reduces rows to one per key and must give the same result regardless of batching.
    With ``max_changes=0``, every version is a full snapshot, which suits aggregates. For tables
    that grow with traffic, up to ``max_changes`` delta versions can be written between snapshots
    and merged on read. Versions older than the latest snapshot may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Merge = lambda df: df,
        max_changes: int = 0,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._max_changes = max_changes

    def batches(self) -> set[str]:
        """Return the names of all committed batches."""
        return {version.batch for version in self._versions()}

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version."""
        active_versions = _active_versions(self._versions())
        if not active_versions:
            return create_local_dataframe(self._spark, [], self._schema)
        df = self._rows(active_versions)
        return df if len(active_versions) == 1 else self._merge(df)

    def merge(self, batch: str, df: DataFrame) -> None:
        """Merge ``df`` into the table, unless a batch with this name is already committed."""
        versions = self._versions()
        if any(version.batch == batch for version in versions):
            return
        active_versions = _active_versions(versions)
        kind = _CHANGES if 0 < len(active_versions) <= self._max_changes else _WHOLE
        if active_versions and kind == _WHOLE:
            df = df.unionByName(self._rows(active_versions), allowMissingColumns=True)
        self._write(self._merge(df), versions, kind, batch)

    def replace(self, batch: str, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot, for callers that have merged the batch themselves."""
        self._write(df, self._versions(), _WHOLE, batch)

    def _write(
        self, df: DataFrame, versions: list[_Version], kind: str, batch: str
    ) -> None:
        version_number = versions[-1].number + 1 if versions else 0
        version_path = posixpath.join(
            self._path, f"{version_number:08d}_{kind}_{batch}"
        )
        archive_path(self._spark, version_path)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(version_path)

    def _versions(self) -> list[_Version]:
        versions = []
        for success_marker in glob(
            self._spark, f"{escape_glob(self._path)}/[0-9]*_*_*/_SUCCESS"
        ):
            version_path = posixpath.dirname(success_marker)
            version_number, kind, batch = posixpath.basename(version_path).split("_", 2)
            versions.append(_Version(int(version_number), kind, batch, version_path))
        return versions

    def _rows(self, versions: Sequence[_Version]) -> DataFrame:
        paths = [escape_glob(version.path) for version in versions]
        return self._spark.read.schema(self._schema).parquet(*paths)


def _active_versions(versions: list[_Version]) -> list[_Version]:
    """Return the latest full snapshot and all subsequent delta versions."""
    snapshot_indexes = [
        i for i, version in enumerate(versions) if version.kind == _WHOLE
    ]
    return versions[snapshot_indexes[-1] :] if snapshot_indexes else []
