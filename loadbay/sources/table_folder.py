"""A Parquet-backed table with atomic writes.

Spark's built-in overwrite deletes the old files first, so a job that fails midway loses the table.
Here every write goes to a new subfolder, a *version*, which becomes visible to readers only once
an empty commit marker references it::

    <table>/<version>/...parquet
    <table>/_commits/<number>.<overwrite, append or replace>.<version>.<label>

This needs no atomic rename, so it also works on object stores. Files are never modified or deleted,
so a job can overwrite a table with a result derived from that table. Writes should be serialized.
A conflicting writer fails instead of causing a lost update, because it must first reserve its
commit number by creating ``<table>/_claims/<number>``, which only one writer can do.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, substring_index
from pyspark.sql.types import StructType

from loadbay import filesystem
from loadbay.functions.columns import is_in_set, named
from loadbay.operators.frames import create_literal_df
from loadbay.operators.schema_gate import require_same_schema
from loadbay.session import (
    run_concurrently,
    temporary_settings,
    concurrent_writer_settings,
)

Mode = Literal["overwrite", "append", "replace"]
# Data files written in the same pass as quarantined rows contain this column. It is always null
# in those files and is not part of the table schema.
QUARANTINE_COL = "_set_aside"
# Name of the manifest listing the files or versions that a "replace" commit supersedes.
_REPLACED_COL = "_replaced"
_ACCEPTED_COL = "_accepted"


class Commit(NamedTuple):
    """A committed write. Its label serves as an idempotency key for restarted jobs."""

    number: int
    mode: Mode
    version: str
    label: str


class Snapshot(NamedTuple):
    """The commits visible when a write began, and the commit number that write must use."""

    commits: tuple[Commit, ...]
    next_number: int


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is aborted because it could overwrite a concurrent commit."""


def new_version() -> str:
    """Generate a unique version ID for a write attempt."""
    return uuid.uuid4().hex


def source_file_name(df: DataFrame) -> Column:
    """Return each row's source file as ``<folder>/<file>``. Filtering on it prunes whole files."""
    return substring_index(df.metadataColumn("_metadata").file_path, "/", -2)


class TableFolder:
    """A table stored at ``path``. Given a ``schema``, it reads as empty until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._declared_schema = self._schema = schema
        self._commit_folder = filesystem.join(self.path, "_commits")
        self._commits: tuple[Commit, ...] = ()
        self._replaced_by: dict[str, list[str]] = {}

    @property
    def schema(self) -> StructType:
        self._refresh()
        return self._schema or self.read().schema

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot or the given commits. Later writes do not affect the result."""
        versions, replaced_files = self._contents(
            self.commits() if commits is None else commits
        )
        if not versions:
            if self._schema is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return create_literal_df(self.spark, [], self._schema)
        folders = list(map(self.folder_of, versions))
        df = self.spark.read.load(
            folders, "parquet", self._schema, recursiveFileLookup=True
        )
        if replaced_files:
            df = df.filter(~is_in_set(source_file_name(df), replaced_files))
        return df.drop(QUARANTINE_COL)

    def overwrite(
        self, rows: DataFrame, label: str = "", seen: Snapshot | None = None
    ) -> None:
        """Overwrite the data and schema. Fails if the table changes mid-write or after ``seen``."""
        seen = seen or self.snapshot()
        version = new_version()
        self.stage(rows, version)
        self.publish(version, "overwrite", label, seen)
        self._schema = rows.schema

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows. Column names and types must match the table's, but order may differ."""
        rows, version = self.aligned(rows), new_version()
        self.stage(rows, version)
        self.publish(version, "append", label)
        self._schema = rows.schema

    def replace(
        self, replaced: Sequence[str], version: str, seen: Snapshot, label: str = ""
    ) -> None:
        """Replace files (see :func:`source_file_name`) or versions with a staged version."""
        manifest_path = filesystem.join(self.folder_of(version), _REPLACED_COL)
        filesystem.write_text(self.spark, manifest_path, "\n".join(replaced))
        self.publish(version, "replace", label, seen)

    def adopt(
        self, subfolder: str, schema: StructType, mode: Mode, label: str = ""
    ) -> None:
        """Commit existing files under the table path, with ``schema``, as an overwrite or append."""
        if mode == "append":
            schema = self.aligned(create_literal_df(self.spark, [], schema)).schema
        self.publish(subfolder, mode, label)
        self._schema = schema

    def compact(self) -> None:
        """Compact the small files left by repeated appends and merges into a single version."""
        snapshot = self.snapshot()
        self.overwrite(self.read(snapshot.commits), seen=snapshot)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Reorder columns to match the table schema. Raises if column names or types differ."""
        if self._schema is None and not self.commits():
            return df
        schema = self.schema
        require_same_schema(df.schema, schema)
        return df.select(*map(named, schema.names))

    def stage(
        self, df: DataFrame, version: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Write rows to an uncommitted version and return the output folder."""
        folder = filesystem.join(self.folder_of(version), uuid.uuid4().hex[:8])
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def snapshot(self) -> Snapshot:
        """Capture the current table state for optimistic concurrency control."""
        commits = self.commits()
        next_number = commits[-1].number + 1 if commits else 1
        # Skip numbers claimed by writers that failed before creating their commit marker.
        while filesystem.exists(self.spark, self._claim(next_number)):
            next_number += 1
        return Snapshot(commits, next_number)

    def publish(
        self, version: str, mode: Mode, label: str = "", seen: Snapshot | None = None
    ) -> None:
        """Commit a staged version, or one of its subfolders, to the table.

        Raises :class:`ConcurrentWriteError` if another writer claims the commit number first or
        has committed since the ``seen`` snapshot.
        """
        base_commits, number = seen or self.snapshot()
        if self.commits() != base_commits or not filesystem.claim(
            self.spark, self._claim(number)
        ):
            raise ConcurrentWriteError(
                f"another job has written to {self.path} in the meantime"
            )
        marker = quote(f"{number:010d}.{mode}.{version}.{label}", safe="=")
        filesystem.create_marker(
            self.spark, filesystem.join(self._commit_folder, marker)
        )
        self._commits = (*base_commits, Commit(number, mode, version, label))

    def commits(self) -> tuple[Commit, ...]:
        """Return all commits, oldest first."""
        self._refresh()
        return self._commits

    def has_label(self, label: str) -> bool:
        """Check whether any commit has this label."""
        return any(commit.label == label for commit in self.commits())

    def folder_of(self, version: str) -> str:
        """Return the path of a version's folder."""
        return filesystem.join(self.path, version)

    def live_versions(self, commits: Sequence[Commit]) -> list[str]:
        """Return the live versions as of the given commits, oldest first."""
        return self._contents(commits)[0]

    def live_folders(self) -> list[str]:
        """Return the folders in the current snapshot."""
        return list(map(self.folder_of, self.live_versions(self.commits())))

    def superseded_folders(self) -> list[str]:
        """Return folders fully superseded by later commits, which a retention policy can expire."""
        commits = self.commits()
        live = set(self.live_versions(commits))
        superseded = (
            commit.version for commit in commits if commit.version not in live
        )
        return [self.folder_of(version.partition("/")[0]) for version in superseded]

    def _claim(self, commit_number: int) -> str:
        return filesystem.join(self.path, "_claims", str(commit_number))

    def _refresh(self) -> None:
        """Reload the commit log and reset the cached schema if another writer has committed."""
        if filesystem.count_entries(self.spark, self._commit_folder) != len(
            self._commits
        ):
            markers = map(
                unquote, filesystem.list_names(self.spark, self._commit_folder)
            )
            marker_fields = (marker.split(".", 3) for marker in markers)
            self._commits = tuple(
                Commit(int(number), *rest) for number, *rest in marker_fields
            )
            self._schema = self._declared_schema

    def _contents(self, commits: Sequence[Commit]) -> tuple[list[str], set[str]]:
        """Return the live versions as of the given commits, and the replaced files within them."""
        overwrite_indices = (
            i for i, commit in enumerate(commits) if commit.mode == "overwrite"
        )
        versions, replaced = [], set()
        for _, mode, version, _ in commits[max(overwrite_indices, default=0) :]:
            versions.append(version)
            if mode == "replace" and version not in self._replaced_by:
                manifest_path = filesystem.join(self.folder_of(version), _REPLACED_COL)
                self._replaced_by[version] = filesystem.read_text(
                    self.spark, manifest_path
                ).splitlines()
            replaced.update(self._replaced_by.get(version, ()))
        return [v for v in versions if v not in replaced], replaced.difference(versions)


class FolderGroup:
    """A group of tables overwritten atomically. One marker commits a subfolder for each table."""

    def __init__(self, table_folder: TableFolder):
        self._versions = table_folder

    def stage(
        self, name: str, marked_df: DataFrame, version: str
    ) -> tuple[DataFrame, DataFrame]:
        """Stage a table in an uncommitted version and return its accepted and quarantined rows.

        Both are written in a single pass. Only accepted rows remain in the table's subfolder.
        """
        spark = self._versions.spark
        flagged_df = marked_df.withColumn(_ACCEPTED_COL, isnull(QUARANTINE_COL))
        with temporary_settings(spark, concurrent_writer_settings(spark)):
            folder = self._versions.stage(
                flagged_df, f"{version}/{name}", [_ACCEPTED_COL]
            )
        accepted_path = filesystem.join(folder, f"{_ACCEPTED_COL}=true")
        rejected_path = filesystem.join(folder, f"{_ACCEPTED_COL}=false")
        # Spark creates no folder for an empty partition, but an empty table still needs a schema.
        if not filesystem.exists(spark, accepted_path):
            create_literal_df(spark, [], marked_df.schema).write.parquet(accepted_path)
        filesystem.make_folder(spark, rejected_path)
        quarantine_path = self._versions.folder_of(f"{version}/{name}.set_aside")
        filesystem.move(spark, rejected_path, quarantine_path)
        load = spark.read.schema(marked_df.schema).parquet
        return load(accepted_path).drop(QUARANTINE_COL), load(quarantine_path).select(
            f"{QUARANTINE_COL}.*"
        )

    def overwrite(
        self, tables: Mapping[str, DataFrame], version: str | None = None
    ) -> None:
        """Overwrite all tables atomically. Some may already be staged in ``version``."""
        folder, version = self._versions, version or new_version()
        snapshot = folder.snapshot()
        writes = (
            partial(folder.stage, df, f"{version}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(folder.spark, writes)
        folder.publish(version, "overwrite", seen=snapshot)

    def read(self, names: Sequence[str]) -> list[DataFrame]:
        """Read the named tables from the same commit."""
        folders = self._versions.live_folders()
        if not folders:
            raise FileNotFoundError(
                f"no tables have been written to {self._versions.path}"
            )
        load = partial(self._versions.spark.read.parquet, recursiveFileLookup=True)
        return [
            load(filesystem.join(folders[0], name)).drop(QUARANTINE_COL)
            for name in names
        ]
