"""Merge-on-read upserts on Parquet: append each change set as a numbered version and read the latest row per key."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.arrow import create_local_df
from fitloom.sources.hadoop import HadoopFolder

VERSIONS_PER_FOLDER = 100
_COMMIT_MARKER = "_COMMITTED"


class VersionedTable:
    """A single-writer table that supports upserts by key.

    A version is visible only once its commit marker exists, so readers never see a failed write and commits are
    idempotent per version. Files are never renamed or deleted, which also suits object stores. Filters and
    semi-joins on ``keys`` are pushed down below the merge.

    A snapshot lets readers skip all earlier versions. The table is compacted into one whenever a changes folder
    fills up. Set ``grows`` for a table that grows with every version: it is compacted only when the version count
    has doubled, so each row is rewritten at most twice on average.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        grows: bool = False,
    ):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._grows = grows

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return version in self._committed(_changes_folder(version))

    def is_empty(self, before: int | None = None) -> bool:
        """Return whether there are no committed versions, considering only those below ``before`` if given."""
        return not self._current(before)

    def commit(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows`` as ``version``, which defaults to the next version. Keys must be unique within ``rows``."""
        version = max(self._current(), default=-1) + 1 if version is None else version
        if not self.has(version):
            self._write(rows, _changes_folder(version), version)
            n_full_folders, remainder = divmod(version + 1, VERSIONS_PER_FOLDER)
            if not remainder and (not self._grows or n_full_folders.bit_count() == 1):
                self.compact()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, considering only versions below ``before`` if given."""
        return self._merged(list(self._current(before).values()))

    def read_changes(self, version: int) -> DataFrame:
        """Return the rows written by one committed version."""
        return self._merged([self._committed(_changes_folder(version))[version]])

    def compact(self) -> None:
        """Write the current rows as a snapshot."""
        if len(current_versions := self._current()) > 1:
            self._write(self.read(), "snapshots", max(current_versions))

    def _merged(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        df = self._spark.read.schema(f"{self._schema}, _version bigint").parquet(*paths)
        if len(paths) > 1:
            values = F.struct(
                *(column for column in self._columns if column not in self._keys)
            )
            df = (
                df.groupBy(*self._keys)
                .agg(F.max_by(values, "_version").alias("_new"))
                .select("*", "_new.*")
            )
        return df.select(*self._columns)

    def _write(self, rows: DataFrame, folder: str, version: int) -> None:
        version_dir = f"{folder}/{version}-{uuid.uuid4().hex}"
        versioned_df = rows.to(StructType.fromDDL(self._schema)).withColumn(
            "_version", F.lit(version).cast("long")
        )
        versioned_df.write.parquet(f"{self._folder.uri}/{version_dir}")
        self._folder.touch(f"{version_dir}/{_COMMIT_MARKER}")

    def _current(self, before: int | None = None) -> dict[int, str]:
        """Return paths by version for the latest snapshot and later commits, without listing older changes folders."""
        snapshots = self._committed("snapshots", before)
        base = max(snapshots, default=-1)
        paths = {base: snapshots[base]} if snapshots else {}
        for folder in self._folder.glob("changes-*"):
            if folder >= _changes_folder(base + 1):
                paths |= {
                    version: path
                    for version, path in self._committed(folder, before).items()
                    if version > base
                }
        return paths

    def _committed(self, folder: str, before: int | None = None) -> dict[int, str]:
        dir_names = (
            marker.split("/")[1]
            for marker in self._folder.glob(f"{folder}/*/{_COMMIT_MARKER}")
        )
        paths = {
            int(name.partition("-")[0]): f"{self._folder.uri}/{folder}/{name}"
            for name in dir_names
        }
        return {
            version: path
            for version, path in paths.items()
            if before is None or version < before
        }


def _changes_folder(version: int) -> str:
    return f"changes-{version - version % VERSIONS_PER_FOLDER:012d}"
