"""Parquet tables with atomic commits.

A plain overwrite deletes the old rows before the new ones exist, and can't read from the table it
replaces. Here each write goes to an inactive slot directory and is committed by adding a marker
file. A job that fails mid-write leaves the table unchanged. Slots are reused round-robin, so
storage stays bounded. Concurrent writers to the same table are not supported.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lagline.operators.grouping import get_latest_rows, null_safe_join, union_by_name
from lagline.sinks.filesystem import Folder

TOMBSTONE_COLUMN = "is_deleted"
_COMMIT_MARKER = "_commit"


class Commit(NamedTuple):
    """A committed write. `mark` records how much of the writer's input has been applied."""

    version: int
    mark: str


def list_commit_markers(folder: Folder) -> list[str]:
    """List the commit markers in a table's slot directory; empty for any other directory."""
    return folder.names(f"{_COMMIT_MARKER}-*")


class _Table:
    """Base class that tracks a table's slot directories and its latest commit."""

    folders: int

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        markers = (
            name.split("-", 2)
            for name in Folder(spark, path).names(f"*/{_COMMIT_MARKER}-*")
        )
        commits = (Commit(int(version), mark) for _, version, mark in markers)
        self.last_commit = max(commits, default=Commit(-1, ""))

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.last_commit.version >= 0

    def has_applied(self, mark: object) -> bool:
        """Return whether the latest commit has this mark, as when a committed batch is replayed."""
        return self.exists and self.last_commit.mark == str(mark)

    def _folder_of(self, version: int) -> str:
        if version < 0:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return f"{self.path}/slot-{version % self.folders}"

    def _read(self, version: int) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(self._folder_of(version))
        self._schema = df.schema
        return df

    def _write(self, df: DataFrame, mark: object) -> None:
        commit = Commit(self.last_commit.version + 1, str(mark))
        folder = Folder(self.spark, self._folder_of(commit.version))
        df.write.mode("overwrite").parquet(folder.path)
        folder.touch(f"{_COMMIT_MARKER}-{commit.version}-{commit.mark}")
        self.last_commit, self._schema = commit, df.schema


class OverwriteTable(_Table):
    """A table that is fully overwritten on each write."""

    folders = 2

    @property
    def location(self) -> str:
        """The plain Parquet directory that holds the current version."""
        return self._folder_of(self.last_commit.version)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self.last_commit.version)

    def with_rows(self, df: DataFrame) -> DataFrame:
        """Return the union of the current rows and `df`, or just `df` if the table is missing."""
        return union_by_name(self.read(), df) if self.exists else df

    def replace(self, df: DataFrame, mark: object = "") -> DataFrame:
        """Overwrite the table with `df`, which may derive from it, and return the stored rows."""
        self._write(df, mark)
        return self.read()


class UpsertTable(_Table):
    """A keyed merge-on-read table whose upserts write only the changed rows.

    Every `rewrite_every`-th merge compacts the table into a full snapshot, which bounds the
    number of deltas a reader has to apply.
    """

    rewrite_every = 8
    folders = 2 * rewrite_every

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Read the latest full snapshot and apply any subsequent deltas."""
        latest_version = self.last_commit.version
        base_version = latest_version - latest_version % self.rewrite_every
        df = self._read(base_version)
        if latest_version > base_version:
            df = self._apply(
                df,
                [
                    self._read(version)
                    for version in range(base_version + 1, latest_version + 1)
                ],
            )
        return df.drop(TOMBSTONE_COLUMN)

    def merge(self, changes_df: DataFrame, mark: object = "") -> None:
        """Upsert each row, replacing all rows with its key; if `is_deleted`, delete them instead.

        The first merge creates the table. Later merges must not contain duplicate keys.
        """
        if TOMBSTONE_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(TOMBSTONE_COLUMN, lit(False))
        if not self.exists:
            changes_df = changes_df.filter(~col(TOMBSTONE_COLUMN))
        elif (self.last_commit.version + 1) % self.rewrite_every == 0:
            changes_df = self._apply(
                self.read().withColumn(TOMBSTONE_COLUMN, lit(False)), [changes_df]
            )
        self._write(changes_df, mark)

    def _apply(self, base_df: DataFrame, deltas: Sequence[DataFrame]) -> DataFrame:
        """Apply `deltas` in order. `base_df` is not shuffled as long as the deltas are small."""
        changes_df = union_by_name(
            *(df.withColumn("_turn", lit(i)) for i, df in enumerate(deltas))
        )
        latest_df = (
            changes_df
            if len(deltas) == 1
            else get_latest_rows(changes_df, self.keys, ["_turn"])
        )
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            latest_df.filter(~col(TOMBSTONE_COLUMN)).drop("_turn")
        )
