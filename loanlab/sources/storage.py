"""Versioned output storage with atomic commits.

Spark's ``overwrite`` mode deletes a folder before writing the new one, so a failure in between loses the data. Here
each write goes to a new version folder and becomes visible only once its commit marker exists. Readers see either the
old result or the new one, never a partial or mixed one. Output from earlier runs is never deleted;
:meth:`StoredTable.superseded` lists what can be expired.

Concurrent writers to the same folder are not supported.
"""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlab.frames import create_small_dataframe
from loanlab.sources.filesystem import SharedPath
from loanlab.sources.scratch import scratch_folder, scratch_scope

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
BuildFn = Callable[[], DataFrame]

_PARTITION_COLUMN = "table_part"


def _next_version(version: str) -> str:
    return f"v{int(version[1:]) + 1:06d}"


class VersionedFolder:
    """A folder of immutable versions ``v000001``, ``v000002``, ... where the latest committed version is current.

    A writer caches its last commit, so subsequent writes avoid listing a potentially long version history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._own_versions: list[str] = []
        self.path = path.rstrip("/")

    def versions(self) -> list[str]:
        """Return all versions, including uncommitted ones, oldest first."""
        names = [
            name
            for name in SharedPath(self._spark, self.path).children()
            if re.fullmatch("v[0-9]+", name)
        ]
        return sorted(names, key=lambda name: int(name[1:]))

    def current(self) -> str | None:
        return next(
            (
                version
                for version in reversed(self._last_versions())
                if self._marker(version).exists()
            ),
            None,
        )

    def next_version(self) -> str:
        return _next_version(["v0", *self._last_versions()][-1])

    def folder(self, version: str) -> str:
        return f"{self.path}/{version}"

    def commit(self, version: str, note: str = "") -> None:
        """Commit a version, making it current. The caller must have finished writing it."""
        self._marker(version).publish_text(note)
        self._own_versions.append(version)

    def retire_own(self, retained_versions: Iterable[str]) -> None:
        """Delete the versions committed by this instance, except the latest and ``retained_versions``."""
        for version in set(self._own_versions[:-1]).difference(retained_versions):
            SharedPath(self._spark, self.folder(version)).remove()
            self._own_versions.remove(version)

    def note(self, version: str) -> str:
        return self._marker(version).read_text()

    def _last_versions(self) -> list[str]:
        last_commit = self._own_versions[-1:]
        is_latest = (
            last_commit
            and not SharedPath(
                self._spark, self.folder(_next_version(*last_commit))
            ).exists()
        )
        return last_commit if is_latest else self.versions()

    def _marker(self, version: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.folder(version)}/_COMMITTED")


@dataclass(frozen=True)
class _Manifest:
    """The versions that make up a table and the input batches committed to it.

    A snapshot is either a single version or partitioned. ``parts`` maps each partition to the version that last
    rewrote it.
    """

    snapshot: str | None = None
    snapshot_schema: str | None = None
    parts: dict[str, str] | None = None
    changes: list[str] = field(default_factory=list)
    changes_schema: str | None = None
    batches: list[str] = field(default_factory=list)
    position: int = -1

    def needed(self) -> set[str]:
        return {self.snapshot, *(self.parts or {}).values(), *self.changes} - {None}


class StoredTable:
    """A merge-on-read Parquet table consisting of a snapshot and the changes appended since.

    ``merge(snapshot, changes)`` defines how changes are applied. An append writes only the change itself, and
    :meth:`compact` merges all pending changes into the snapshot in one pass. ``initial()`` serves as the snapshot
    until one is written, which avoids copying a large base table only to rewrite it.

    ``part`` is the partition key: a non-null integer expression of bounded cardinality that has the same value for a
    change and every row that it affects. If it is set, the snapshot is partitioned and only the affected partitions
    are merged or rewritten. A table must always be opened with the same ``part``, or with none.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFn | None = None,
        initial: BuildFn | None = None,
        part: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._merge = merge
        self._initial = initial
        self._part = part

    @property
    def path(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        """Return whether a table has been committed at this path. A saved model does not count."""
        version = self._folder.current()
        return version is not None and self._folder.note(version).startswith("{")

    def batches(self) -> set[str]:
        """Return the names of the committed batches."""
        return set(self._contents().batches)

    def position(self) -> int:
        """Return the ID of the last appended micro-batch, or -1 if there is none."""
        return self._contents().position

    def pending_changes(self) -> int:
        """Return the number of changes not yet compacted into the snapshot."""
        return len(self._contents().changes)

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        manifest = self._contents()
        if not manifest.changes:
            return self._snapshot(manifest)
        merged, unaffected = self._merged(manifest)
        return (
            self._snapshot(replace(manifest, parts=unaffected)).unionByName(merged)
            if unaffected
            else merged
        )

    def folders(self) -> list[str]:
        """Return the plain Parquet folders that hold the table, for external readers."""
        manifest = self._contents()
        if manifest.changes or not manifest.snapshot:
            raise ValueError(
                f"{self.path} is unfinished or has unmerged changes; finish its job, or compact it"
            )
        return self._snapshot_folders(manifest)

    def overwrite(
        self, df: DataFrame, partition_by: Sequence[str] = (), batch: str | None = None
    ) -> None:
        """Replace the entire contents of the table."""
        version = self._write(df, partition_by)
        self._commit(
            version,
            _Manifest(version, df.schema.json(), batches=[batch] if batch else []),
        )

    def append(
        self, changes: DataFrame, batch: str | None = None, position: int | None = None
    ) -> None:
        """Append changes, unless their ``batch`` name or micro-batch ID (``position``) is already committed."""
        manifest = self._contents()
        if batch in manifest.batches or (
            position is not None and position <= manifest.position
        ):
            return
        version = self._write(changes)
        new_manifest = replace(
            manifest,
            changes=[*manifest.changes, version],
            changes_schema=changes.schema.json(),
            batches=[*manifest.batches, batch] if batch else manifest.batches,
            position=manifest.position if position is None else position,
        )
        self._commit(version, new_manifest)

    def merge_in(self, changes: DataFrame) -> None:
        """Merge changes by rewriting the whole table. Intended for small tables."""
        self.overwrite(self._merge(self.read(), changes) if self.exists() else changes)

    def compact(self) -> None:
        """Merge pending changes into the snapshot, so that they need not be merged on read."""
        manifest = self._contents()
        if not manifest.changes and (manifest.snapshot or not self._initial):
            return
        df, unaffected = (
            self._merged(manifest) if manifest.changes else (self._initial(), {})
        )
        if self._part is None:
            version, partitions = self._write(df), None
        else:
            version = self._write(
                df.withColumn(_PARTITION_COLUMN, self._part), [_PARTITION_COLUMN]
            )
            entries = SharedPath(self._spark, self._folder.folder(version)).children()
            partitions = unaffected | {
                name: version
                for name in entries
                if name.startswith(f"{_PARTITION_COLUMN}=")
            }
        compacted = replace(
            manifest,
            snapshot=version,
            snapshot_schema=df.schema.json(),
            parts=partitions,
            changes=[],
        )
        self._commit(version, compacted)

    def current_versions(self) -> list[str]:
        """Return the version folders referenced by the current manifest."""
        return sorted(map(self._folder.folder, self._contents().needed()))

    def superseded(self) -> list[str]:
        """Return the older version folders that are no longer referenced, including those of incomplete writes."""
        referenced = self._contents().needed()
        current = self._folder.current()
        versions = self._folder.versions()
        older_versions = versions[: versions.index(current)] if current else []
        return [
            self._folder.folder(name)
            for name in older_versions
            if name not in referenced
        ]

    def retire_own(self) -> None:
        """Delete the :meth:`superseded` folders that were committed by this instance."""
        self._folder.retire_own(self._contents().needed())

    def _contents(self) -> _Manifest:
        version = self._folder.current()
        return (
            _Manifest(**json.loads(self._folder.note(version)))
            if version
            else _Manifest()
        )

    def _merged(self, manifest: _Manifest) -> tuple[DataFrame, dict[str, str]]:
        """Merge changes into the affected partitions. Return the merged rows and the unaffected partitions."""
        if self._merge is None:
            raise ValueError(
                f"{self.path} has unmerged changes; open it with its merge, or finish its job"
            )
        changes = self._load(
            map(self._folder.folder, manifest.changes), manifest.changes_schema
        )
        if not (manifest.snapshot or self._initial):
            return self._merge(changes.limit(0), changes), {}
        if not manifest.parts or self._part is None:
            return self._merge(self._snapshot(manifest), changes), {}
        affected_names = {
            f"{_PARTITION_COLUMN}={value}"
            for (value,) in changes.select(self._part).distinct().collect()
        }
        affected = {
            name: version
            for name, version in manifest.parts.items()
            if name in affected_names
        }
        unaffected = {
            name: version
            for name, version in manifest.parts.items()
            if name not in affected_names
        }
        return (
            self._merge(self._snapshot(replace(manifest, parts=affected)), changes),
            unaffected,
        )

    def _snapshot(self, manifest: _Manifest) -> DataFrame:
        if manifest.snapshot:
            return self._load(
                self._snapshot_folders(manifest), manifest.snapshot_schema
            )
        if self._initial is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._initial()

    def _snapshot_folders(self, manifest: _Manifest) -> list[str]:
        if manifest.parts is None:
            return [self._folder.folder(manifest.snapshot)]
        return [
            f"{self._folder.folder(version)}/{name}"
            for name, version in manifest.parts.items()
        ]

    def _load(self, folders: Iterable[str], schema_json: str) -> DataFrame:
        folders = list(folders)
        schema = StructType.fromJson(json.loads(schema_json))
        return (
            self._spark.read.schema(schema).parquet(*folders)
            if folders
            else create_small_dataframe(self._spark, [], schema)
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        version = self._folder.next_version()
        # Without rebalancing, every task would write a small file into every partition. Spark splits large partitions.
        writer = (
            df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
            if partition_by
            else df.write
        )
        writer.parquet(self._folder.folder(version))
        return version

    def _commit(self, version: str, manifest: _Manifest) -> None:
        self._folder.commit(version, json.dumps(asdict(manifest)))


class Outputs:
    """The output folder for a job's tables and models. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self._spark = spark
        self.root = (output_dir or scratch_folder(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_path(self, name: str) -> str:
        """Like :meth:`path`, but raises ``FileExistsError`` if the path already exists."""
        if SharedPath(self._spark, self.path(name)).exists():
            raise FileExistsError(f"{self.path(name)} already exists")
        return self.path(name)

    def table(
        self,
        name: str,
        merge: MergeFn | None = None,
        initial: BuildFn | None = None,
        part: Column | None = None,
    ) -> StoredTable:
        return StoredTable(self._spark, self.path(name), merge, initial, part)

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(name)
        table.overwrite(df, partition_by)
        return table.read().select(*df.columns)

    def store_once(
        self, name: str, build: BuildFn, input_fingerprint: str
    ) -> DataFrame:
        """Read a table, building and writing it first unless it was committed with the same ``input_fingerprint``."""
        table = self.table(name)
        if input_fingerprint not in table.batches():
            with scratch_scope():
                table.overwrite(build(), batch=input_fingerprint)
        return table.read()
