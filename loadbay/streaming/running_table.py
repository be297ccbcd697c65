"""A persisted aggregate with one row per key, updated incrementally from micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from loadbay import filesystem
from loadbay.functions.columns import named
from loadbay.operators.sizing import broadcast_if_small
from loadbay.sources.table_folder import TableFolder, new_version


@dataclass(frozen=True)
class RunningAggregateTable:
    """A merge-on-read table that uses ``combine`` to reduce its rows to one per key.

    ``combine`` must be commutative and associative, like sum or max. Late data then needs no
    watermark, and state is kept in files rather than in executor memory.

    Each batch is aggregated and appended as a delta. The full table is rewritten only when the
    pending deltas exceed both ``small_bytes`` and ``pending_share`` of the base version's size,
    which bounds write amplification by a constant factor. Until then, the deltas are compacted
    into one whenever their number would exceed ``max_pending``.
    """

    table: TableFolder
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    small_bytes: int = 32 * 1024 * 1024
    pending_share: float = 0.5
    max_pending: int = 64
    _sizes: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def merge(self, batch_df: DataFrame, label: str) -> int:
        """Merge a batch unless its label is already committed, and return its number of keys."""
        if not self.table.has_label(label):
            self._tidy_up()
            self.table.append(self.combine(batch_df), label)
        return self.table.read(
            [c for c in self.table.commits() if c.label == label]
        ).count()

    def read(self) -> DataFrame:
        """Return the current result. Large tables re-aggregate only keys with pending deltas."""
        commits = self.table.commits()
        live_versions = self.table.live_versions(commits)
        if len(live_versions) <= 1:
            return self.table.read(commits)
        if self._size(live_versions[0]) <= self.small_bytes:
            return self.combine(self.table.read(commits))
        base_df = self.table.read(
            [commit for commit in commits if commit.version == live_versions[0]]
        )
        pending_df = self.table.read(
            [commit for commit in commits if commit.version in live_versions[1:]]
        )
        # Wrap the join key in a struct to make the comparison null-safe.
        join_key = struct(*map(named, self.keys))
        join_args = broadcast_if_small(
            pending_df.select(join_key.alias("_key"))
        ), join_key == col("_key")
        updated_df = self.combine(
            base_df.join(*join_args, "left_semi").unionByName(pending_df)
        )
        return base_df.join(*join_args, "left_anti").unionByName(updated_df)

    def _tidy_up(self) -> None:
        snapshot = self.table.snapshot()
        live_versions = self.table.live_versions(snapshot.commits)
        pending_versions = live_versions[1:]
        pending_bytes = sum(map(self._size, live_versions[1:]))
        if not pending_versions:
            return
        if pending_bytes > max(
            self.small_bytes, self._size(live_versions[0]) * self.pending_share
        ):
            self.table.overwrite(
                self.combine(self.table.read(snapshot.commits)), seen=snapshot
            )
        elif len(pending_versions) >= self.max_pending:
            commits = [c for c in snapshot.commits if c.version in pending_versions]
            version = new_version()
            self.table.stage(self.combine(self.table.read(commits)), version)
            self.table.replace(pending_versions, version, snapshot)

    def _size(self, version: str) -> int:
        if version not in self._sizes:
            version_dir = self.table.folder_of(version)
            self._sizes[version] = filesystem.size_in_bytes(
                self.table.spark, version_dir
            )
        return self._sizes[version]
