"""Atomic commits across multiple Parquet tables.

Parquet files are immutable, and overwriting a directory loses data if the job fails. Jobs therefore only
write new directories, then commit by adding a small versioned manifest that lists the directories of
each table. Readers use the latest manifest, so they see either all of a job's writes or none of them.

    store/manifests/0000000007.json
    store/tables/<table>/<one directory per write>/

Small writes are compacted together as they accumulate. They are compacted into a table's base only once they
reach a set fraction of its size, and then only the files that contain a changed key are rewritten.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    collect_set,
    explode,
    lit,
    regexp_replace,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.keyed import semi_join, anti_join
from tillhouse.workspace import Files, parquet_writer

REASON = "reason"
DELETED = "_deleted"
_PATCH_NO = "_patch_no"
_FILE = "_file"
_REVISION_MARKER = "r"

# A table with this many patches or appended directories is compacted before the next write, to keep reads cheap.
MAX_PATCHES = 16
MAX_APPENDS = 256
# Patches are compacted into the base once they reach this fraction of its size in bytes.
FOLDING_SHARE = 1 / 8


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`. If `quarantine` is set, rows with a `reason` overwrite that table instead.

    Each file is sorted by `sort_by`, so that Parquet statistics allow data skipping on those columns.
    """

    rows: DataFrame
    quarantine: str | None = None
    sort_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table. If `quarantine` is set, rows with a `reason` are appended to that table instead."""

    rows: DataFrame
    quarantine: str | None = None


@dataclass(frozen=True)
class Patch:
    """Upsert `rows`, replacing all rows with the same `key` without rewriting the rest of the table.

    A row whose optional `_deleted` column is true is a tombstone that deletes its key. `long_rows` tells
    readers that it is cheaper to compare only the keys than to shuffle whole rows.
    """

    rows: DataFrame
    key: Sequence[str]
    long_rows: bool = False

    @classmethod
    def deleting(cls, df: DataFrame, key: Sequence[str]) -> Patch:
        return cls(df.select(*key, lit(True).alias(DELETED)), key)


WriteOperation = Replace | Append | Patch


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's entry in the manifest. Later patches override earlier ones, and all override `base`.

    Directories owned by the store use relative paths, so that the store can be moved. `dropped` lists
    the files of `base` that are obsolete because their rows were rewritten. `sources` is a digest of
    the source tables' entries at the time this table was last marked as in sync with them.
    """

    columns: Mapping[str, str]
    base: Sequence[str]
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    dropped: Sequence[str] = ()
    sources: str = ""
    long_rows: bool = False

    def adding(
        self, directory: str, df: DataFrame, patch_key: Sequence[str] = ()
    ) -> _ManifestEntry:
        """Return a copy with `directory` added and the schema of `df` merged in.

        Columns that are missing from a file are read as null.
        """
        columns = {**self.columns, **dict(df.dtypes)}
        if patch_key:
            return replace(
                self,
                columns=columns,
                patches=[*self.patches, directory],
                key=list(patch_key),
                sources="",
            )
        return replace(self, columns=columns, base=[*self.base, directory], sources="")


@dataclass(frozen=True)
class Snapshot:
    """An immutable, consistent view of a store's tables. Methods that make changes return a new snapshot.

    `progress` holds counters that are published with the tables, such as each stream's last batch.
    """

    spark: SparkSession
    store: str
    version: int = 0
    tables: Mapping[str, _ManifestEntry] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, store: str) -> Snapshot:
        """Load the latest snapshot of `store`, or an empty one at version 0 if nothing has been published."""
        manifest_path = Files(spark).last_match(f"{store}/manifests/*.json")
        return (
            cls._from_manifest(spark, store, manifest_path)
            if manifest_path
            else cls(spark, store)
        )

    @classmethod
    def newest(
        cls, spark: SparkSession, store: str, how_many: int = 0
    ) -> list[Snapshot]:
        """Load the last `how_many` published snapshots (all by default), oldest first."""
        paths = list(_list_manifests(Files(spark), store).values())[-how_many:]
        return [cls._from_manifest(spark, store, path) for path in paths]

    @classmethod
    def _from_manifest(cls, spark: SparkSession, store: str, path: str) -> Snapshot:
        manifest = json.loads(Files(spark).read_text(path))
        tables = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return cls(spark, store, manifest["version"], tables, manifest["progress"])

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def tables_with(self, column: str) -> list[str]:
        return [name for name, entry in self.tables.items() if column in entry.columns]

    def folders_in_use(self) -> set[str]:
        """Return every directory that this snapshot references."""
        return {
            self._path(directory)
            for entry in self.tables.values()
            for directory in (*entry.base, *entry.patches)
        }

    def table(self, name: str) -> DataFrame:
        entry = self.tables[name]
        return self._patched(entry, self._base(entry))

    def in_any_file(self, name: str) -> DataFrame:
        """Read all of a table's files in the store, referenced or not, adding each row's directory as `folder`."""
        paths = (
            [f"tables/{name}"]
            if Files(self.spark).exists(self._path(f"tables/{name}"))
            else []
        )
        df = self._read(self.tables[name].columns, paths, recursiveFileLookup=True)
        return df.withColumn(
            "folder", regexp_replace("_metadata.file_path", "[^/]*$", "")
        )

    def last_written(self, name: str) -> DataFrame:
        """Read back only the rows from the latest write to a table."""
        entry = self.tables[name]
        return self._read(entry.columns, [*entry.base, *entry.patches][-1:])

    def flagging_last_patch(self, name: str, flag_column: str) -> DataFrame:
        """Read a table, adding a boolean `flag_column` that is true for rows from its latest patch."""
        entry = self.tables[name]
        previous = self._patched(
            replace(entry, patches=entry.patches[:-1]), self._base(entry)
        )
        previous = previous.withColumn(flag_column, lit(False))
        if not entry.patches:
            return previous
        patch, keys = self._read_patches(entry, entry.patches[-1:])
        upserts = patch.filter(~col(DELETED).eqNullSafe(True)).select(
            *entry.columns, lit(True).alias(flag_column)
        )
        return anti_join(previous, keys, entry.key).unionByName(upserts)

    def pointing_to(self, name: str, path: str, columns: Mapping[str, str]) -> Snapshot:
        """Register existing Parquet files as an external table, without copying them."""
        return replace(
            self,
            tables={
                **self.tables,
                name: _ManifestEntry(columns, [Files(self.spark).absolute(path)]),
            },
        )

    def emptied(self) -> Snapshot:
        """Drop all tables and counters ahead of a full reload. Earlier versions keep their files."""
        return replace(self, tables={}, progress={})

    def having_reached(self, counter: str, value: int) -> Snapshot:
        return replace(self, progress={**self.progress, counter: value})

    def in_step(self, name: str, sources: Sequence[str]) -> Snapshot:
        """Mark a table as in sync with its `sources`. Any later write to the table or a source invalidates this."""
        return replace(
            self,
            tables={
                **self.tables,
                name: replace(self.tables[name], sources=self._digest(sources)),
            },
        )

    def is_in_step(self, name: str, sources: Sequence[str]) -> bool:
        return name in self and self.tables[name].sources == self._digest(sources)

    def _digest(self, names: Sequence[str]) -> str:
        entries = {name: asdict(self.tables[name]) for name in names if name in self}
        return hashlib.sha256(json.dumps(entries, sort_keys=True).encode()).hexdigest()

    def stage(
        self, writes: Mapping[str, WriteOperation | Callable[[], WriteOperation]]
    ) -> Snapshot:
        """Run `writes` concurrently. They are visible only to the returned snapshot until it is published.

        A write that needs Spark jobs to prepare can be passed as a callable, so those jobs also run concurrently.
        """

        def execute_write(name: str) -> dict[str, _ManifestEntry]:
            write = writes[name]
            return self._write(name, write() if callable(write) else write)

        tables = dict(self.tables)
        for entries in run_concurrently(self.spark, execute_write, writes):
            tables.update(entries)
        return replace(self, tables=tables)

    def stage_together(self, *steps: Callable[[Snapshot], Snapshot]) -> Snapshot:
        """Run independent steps concurrently against this snapshot and merge their staged changes."""
        tables = dict(self.tables)
        progress = dict(self.progress)
        for staged in run_concurrently(self.spark, lambda step: step(self), steps):
            tables |= {
                name: entry
                for name, entry in staged.tables.items()
                if entry != self.tables.get(name)
            }
            progress |= staged.progress.items() - self.progress.items()
        return replace(self, tables=tables, progress=progress)

    def publish(self) -> Snapshot:
        """Commit this snapshot as the next version. Raises FileExistsError if another job published first."""
        published = replace(self, version=self.version + 1)
        Files(self.spark).require_absent(published._manifest_path(_REVISION_MARKER))
        return published._write_manifest(published._manifest_path())

    def without_patches(self) -> Snapshot:
        """Compact all patches and republish under the same version, using files that contain only live rows."""
        patched_tables = [name for name, entry in self.tables.items() if entry.patches]
        if not patched_tables:
            return self
        compacted = run_concurrently(
            self.spark, replace(self, version=self.version - 1)._folded, patched_tables
        )
        revised = replace(
            self, tables={**self.tables, **dict(zip(patched_tables, compacted))}
        )
        return revised._write_manifest(self._manifest_path(_REVISION_MARKER))

    def _manifest_path(self, revision: str = "") -> str:
        return f"{self.store}/manifests/{self.version:010d}{revision}.json"

    def _write_manifest(self, target: str) -> Snapshot:
        manifest = {
            "version": self.version,
            "tables": {name: asdict(entry) for name, entry in self.tables.items()},
            "progress": dict(self.progress),
        }
        fs = Files(self.spark)
        with fs.staging_beside(target) as staging_dir:
            fs.write_text(
                f"{staging_dir}/manifest.json", json.dumps(manifest, indent=1)
            )
            fs.move(f"{staging_dir}/manifest.json", target)
        fs.note_as_own(target)
        return self

    def _path(self, directory: str) -> str:
        return (
            f"{self.store}/{directory}"
            if directory.startswith("tables/")
            else directory
        )

    def _new_folder(self, name: str) -> str:
        return f"tables/{name}/{self.version + 1:010d}-{uuid.uuid4().hex}"

    def _read(
        self, columns: Mapping[str, str], dirs: Sequence[str], **options: bool
    ) -> DataFrame:
        ddl = ", ".join(f"{column} {sql_type}" for column, sql_type in columns.items())
        return self.spark.read.schema(ddl).parquet(*map(self._path, dirs), **options)

    def _base(self, entry: _ManifestEntry) -> DataFrame:
        df = self._read(entry.columns, entry.base)
        return (
            df.filter(~col("_metadata.file_name").isin(entry.dropped))
            if entry.dropped
            else df
        )

    def _read_patches(
        self, entry: _ManifestEntry, patches: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the latest rows for each key in `patches`, including tombstones, and all patched keys."""
        df = self._read(
            {**entry.columns, DELETED: "boolean", _PATCH_NO: "int"}, patches
        )
        latest_per_key = df.groupBy(*entry.key).agg(F.max(_PATCH_NO).alias(_PATCH_NO))
        if len(patches) < 2:
            return df, latest_per_key
        if not entry.long_rows:
            return semi_join(df, latest_per_key, latest_per_key.columns), latest_per_key
        patch_numbers = df.groupBy(*entry.key).agg(
            collect_set(_PATCH_NO).alias(_PATCH_NO)
        )
        superseded = patch_numbers.withColumn(
            _PATCH_NO, explode(array_remove(_PATCH_NO, array_max(_PATCH_NO)))
        )
        return (
            anti_join(
                df.dropna(subset=list(entry.key)), superseded, latest_per_key.columns
            ),
            latest_per_key,
        )

    def _patched(self, entry: _ManifestEntry, base: DataFrame) -> DataFrame:
        if not entry.patches:
            return base
        patches, keys = self._read_patches(entry, entry.patches)
        upserts = patches.filter(~col(DELETED).eqNullSafe(True)).select(*entry.columns)
        if not entry.base:
            return upserts
        return anti_join(base.select(*entry.columns), keys, entry.key).unionByName(
            upserts
        )

    def _write(self, name: str, write: WriteOperation) -> dict[str, _ManifestEntry]:
        """Write one new directory and return the updated manifest entries of the affected tables."""
        entry = self._to_build_on(name, write)
        df = write.rows
        if isinstance(write, Patch):
            entry = replace(entry, long_rows=entry.long_rows or write.long_rows)
        directory = self._new_folder(name)
        # Rows appended after a patch must not be overridden by it, so they are written as a patch too.
        key = write.key if isinstance(write, Patch) else entry.key
        output_df = df.withColumn(_PATCH_NO, lit(len(entry.patches))) if key else df
        sort_by = write.sort_by if isinstance(write, Replace) else ()
        if isinstance(write, Patch) or not write.quarantine:
            self._save(output_df, directory, [], sort_by)
            return {name: entry.adding(directory, df.drop(DELETED), key)}

        # Partition by `rejected` to write the target and quarantine tables in a single pass.
        self._save(
            output_df.withColumn("rejected", col(REASON).isNotNull()),
            directory,
            ["rejected"],
            sort_by,
        )
        accepted_dir = f"{directory}/rejected=false"
        rejected_dir = f"{directory}/rejected=true"
        for partition_dir in (accepted_dir, rejected_dir):
            Files(self.spark).make_folder(self._path(partition_dir))
        return {
            name: entry.adding(accepted_dir, df.drop(REASON), key),
            write.quarantine: self._to_build_on(write.quarantine, write).adding(
                rejected_dir, df
            ),
        }

    def _save(
        self,
        df: DataFrame,
        directory: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
    ) -> None:
        output_df = df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df
        parquet_writer(output_df).partitionBy(*partition_by).parquet(
            self._path(directory)
        )
        Files(self.spark).note_as_own(self._path(directory))

    def _to_build_on(self, name: str, write: WriteOperation) -> _ManifestEntry:
        if isinstance(write, Replace) or name not in self:
            return _ManifestEntry({}, [])
        entry = self.tables[name]
        if len(entry.patches) >= MAX_PATCHES:
            if sum(self._bytes(entry, entry.patches)) >= FOLDING_SHARE * sum(
                self._bytes(entry, entry.base)
            ):
                return self._folded(name)
            older_dirs, recent_dirs = self._split_off_small(entry, entry.patches)
            df = self._read_patches(entry, recent_dirs)[0].withColumn(
                _PATCH_NO, lit(len(older_dirs))
            )
            return replace(
                entry, patches=[*older_dirs, self._save_merged(name, df, entry.key)]
            )
        if len(entry.base) >= MAX_APPENDS:
            older_dirs, recent_dirs = self._split_off_small(entry, entry.base)
            df = self._base(replace(entry, base=recent_dirs))
            return replace(
                entry, base=[*older_dirs, self._save_merged(name, df, entry.key)]
            )
        return entry

    def _folded(self, name: str) -> _ManifestEntry:
        """Compact a table's patches into its base, rewriting only the files that contain a patched key."""
        entry = self.tables[name]
        base = self._base(entry).withColumn(_FILE, col("_metadata.file_name"))
        matched = semi_join(
            base, self._read_patches(entry, entry.patches)[1], entry.key
        )
        # Safe to collect: at most one name per file, and Spark has already listed these files on the driver.
        to_rewrite = [row[_FILE] for row in matched.select(_FILE).distinct().collect()]
        new_dir = self._save_merged(
            name,
            self._patched(entry, base.filter(col(_FILE).isin(to_rewrite))),
            entry.key,
        )

        obsolete_files = {*entry.dropped, *to_rewrite}
        fs = Files(self.spark)
        files_by_dir = {path: fs.sizes(self._path(path)).keys() for path in entry.base}
        live_dirs = [
            path for path, names in files_by_dir.items() if names - obsolete_files
        ]
        dropped = obsolete_files.difference(
            *(names for path, names in files_by_dir.items() if path not in live_dirs)
        )
        return _ManifestEntry(
            entry.columns, [*live_dirs, new_dir], dropped=sorted(dropped)
        )

    def _save_merged(self, name: str, df: DataFrame, key: Sequence[str]) -> str:
        """Write `df` range-partitioned by `key`, so that later changes affect few files."""
        directory = self._new_folder(name)
        self._save(df.repartitionByRange(*key) if key else df, directory, [], key)
        return directory

    def _bytes(self, entry: _ManifestEntry, dirs: Sequence[str]) -> list[int]:
        """Estimate each directory's size in bytes.

        Every value counts as at least four bytes, because increasing ids compress to almost nothing.
        """
        if not dirs:
            return []
        fs = Files(self.spark)
        dropped = set(entry.dropped)
        row_counts = dict(
            self._read(entry.columns, dirs)
            .groupBy("_metadata.file_name")
            .count()
            .collect()
        )

        def estimate_file_size(file_name: str, size: int) -> int:
            return (
                0
                if file_name in dropped
                else max(size, 4 * len(entry.columns) * row_counts.get(file_name, 0))
            )

        listings = (fs.sizes(self._path(directory)) for directory in dirs)
        return [
            sum(map(estimate_file_size, sizes, sizes.values())) for sizes in listings
        ]

    def _split_off_small(
        self, entry: _ManifestEntry, dirs: Sequence[str]
    ) -> tuple[Sequence[str], Sequence[str]]:
        """Split `dirs` into older directories to keep and recent ones to compact.

        The recent group extends backwards until the preceding directory is larger than the whole group.
        A large directory is therefore not rewritten until about as much data has been written after it.
        """
        sizes = self._bytes(entry, dirs)
        split_index = max(len(dirs) - 3, 0)
        while split_index and sizes[split_index - 1] <= sum(sizes[split_index:]):
            split_index -= 1
        return dirs[:split_index], dirs[split_index:]


def find_unreferenced_paths(retained: Sequence[Snapshot]) -> list[str]:
    """List the manifests, then the directories and files, that no `retained` snapshot references.

    `retained` holds the store's most recent snapshots.
    """
    if not retained:
        return []
    fs = Files(retained[0].spark)
    store = retained[0].store
    by_version = _list_manifests(fs, store)
    manifests = fs.sizes(f"{store}/manifests")
    unused = sorted(
        {f"{store}/manifests/{name}" for name in manifests}
        - {by_version[s.version] for s in retained}
    )

    dropped_by_all: dict[str, set[str]] = {}
    for entry in (entry for snapshot in retained for entry in snapshot.tables.values()):
        for directory in (*entry.base, *entry.patches):
            dropped_by_all.setdefault(
                directory, set(entry.dropped)
            ).intersection_update(entry.dropped)
    pending_dirs = ["tables"]
    while pending_dirs:
        directory = pending_dirs.pop()
        if directory in dropped_by_all:
            listing = fs.sizes(f"{store}/{directory}")
            unused += [
                f"{store}/{directory}/{name}"
                for name in listing
                if name in dropped_by_all[directory]
            ]
        elif directory.count("/") < 2 or any(
            live_dir.startswith(f"{directory}/") for live_dir in dropped_by_all
        ):
            pending_dirs += [
                f"{directory}/{name}" for name in fs.sizes(f"{store}/{directory}")
            ]
        else:
            unused.append(f"{store}/{directory}")
    return unused


def _list_manifests(fs: Files, store: str) -> dict[int, str]:
    """Map each version to its manifest path, in order. A revision sorts after the manifest that it replaces."""
    return {
        int(name[:10]): f"{store}/manifests/{name}"
        for name in sorted(fs.sizes(f"{store}/manifests"))
    }
