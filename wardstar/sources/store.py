"""A versioned store of plain Spark tables with atomic multi-table commits.

Every write goes to a new folder, ``<root>/<table>/write=<id>/``. A run commits by adding a small
JSON manifest to ``<root>/published/`` that lists each table's folders. A run that aborts or fails
validation is therefore invisible to readers, and no job overwrites files that it is reading.
"""

import dataclasses
import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import count
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.operators.joins import anti_join_keys
from wardstar.operators.rows import empty_dataframe, union_all
from wardstar.schemas.table import Table, conform_schema
from wardstar.session import run_concurrently
from wardstar.sources.files import SharedPath
from wardstar.sources.scratch import ZSTD_OPTIONS, new_scratch_path


@dataclasses.dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its read and write options."""

    name: str
    write_options: Mapping[str, str] = dataclasses.field(default_factory=dict)
    read_options: Mapping[str, str] = dataclasses.field(default_factory=dict)


PARQUET = FileFormat("parquet", write_options=ZSTD_OPTIONS)

# Maximum number of upserts or appends a table can accumulate before it is due for compaction.
MOST_PENDING_WRITES = 100

# Compaction pays off once patches reach this fraction of the size of the affected partitions.
_COMPACTION_RATIO = 0.1

# Patches larger than both this threshold and half their table's size use a sort-merge join.
_SMALL_SIZE_BYTES = 2**18

_TOMBSTONE_COLUMN = "_removed"


@dataclasses.dataclass(frozen=True, eq=False)
class TableFiles:
    """A table's manifest entry, with paths relative to the table's folder.

    Attributes:
        folders: Base data folders, one per write and partition.
        patches: Folders of upserted rows, which supersede earlier rows with the same ``key``.
        cluster_by: The column used to range-cluster the files within each partition.
    """

    schema: dict
    partition_by: Sequence[str]
    folders: Sequence[str]
    patches: Sequence[str] = ()
    key: str | None = None
    cluster_by: str | None = None

    @property
    def pending_upserts(self) -> int:
        """The number of uncompacted upserts that must be merged on read."""
        return len({_get_write_id(folder) for folder in self.patches})

    @property
    def patched_folders(self) -> list[str]:
        """The base folders of the partitions that have patches."""
        patched_partitions = {_get_partition_path(folder) for folder in self.patches}
        return [
            folder
            for folder in self.folders
            if _get_partition_path(folder) in patched_partitions
        ]


@dataclasses.dataclass(frozen=True)
class Store:
    """The published versions of a set of tables. Assumes a single writer at a time."""

    spark: SparkSession
    root: str
    file_format: FileFormat = PARQUET

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Return an empty store in the session's scratch space."""
        return cls(spark, new_scratch_path(spark, "store"))

    def versions(self) -> list[int]:
        """List the published versions, oldest first."""
        names = SharedPath(self.spark, f"{self.root}/published").names()
        return [int(name.removesuffix(".json")) for name in names]

    def read(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of a version (default: latest), empty if nothing is published."""
        version = version or max(self.versions(), default=0)
        if not version:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.manifest(version).read_text())
        files = {
            name: TableFiles(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, version, files, manifest["properties"])

    def begin(self) -> "Draft":
        """Start a draft based on the latest version."""
        return self.read().edit()

    def manifest(self, version: int) -> SharedPath:
        """Return the path of a version's manifest."""
        return SharedPath(self.spark, f"{self.root}/published/{version:010d}.json")


class Snapshot(Mapping[str, DataFrame]):
    """One version's tables by name, with string ``properties`` such as the high-water mark."""

    def __init__(
        self,
        store: Store,
        version: int,
        files: Mapping[str, TableFiles],
        properties: Mapping[str, str],
    ):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.files = dict(files)
        self.properties = dict(properties)
        self._opened: dict[TableFiles, DataFrame] = {}
        self._added: dict[str, list[str]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        files = self.files[name]
        if files not in self._opened:
            self._opened[files] = self._read(name, files)
        return self._opened[files]

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def edit(self) -> "Draft":
        """Start a draft of the next version based on this snapshot."""
        return Draft(self)

    def paths(self, name: str) -> list[str]:
        """List a table's data folders for direct use by any Parquet or CSV reader.

        Raises:
            ValueError: If upserts are pending, since the folders would contain stale rows.
        """
        if self.files[name].patches:
            raise ValueError(
                f"{name} has pending upserts; compact it before reading its files"
            )
        return [
            f"{self.store.root}/{name}/{folder}" for folder in self.files[name].folders
        ]

    def only_appends_to(self, previous: "Snapshot", name: str) -> bool:
        """Return whether the manifests prove a table has been append-only since ``previous``."""
        old_files = previous.files[name]
        new_files = self.files[name]
        return not new_files.patches and {
            *old_files.folders,
            *old_files.patches,
        } <= set(new_files.folders)

    def written_since(self, previous: "Snapshot", name: str) -> DataFrame:
        """Return rows that cover at least every key written since ``previous``.

        Only the run that created this version tracks its appends and upserts. Other callers get
        the full table.
        """
        is_next_version = (previous.store, previous.version) == (
            self.store,
            self.version - 1,
        )
        if not is_next_version or name not in self._added:
            return self[name]
        schema = StructType.fromJson(self.files[name].schema)
        return self._scan(name, schema, self._added[name]).select(*schema.names)

    def _read(self, name: str, files: TableFiles) -> DataFrame:
        return union_all(self._layers(name, files))

    def _layers(self, name: str, files: TableFiles) -> list[DataFrame]:
        """Return the base rows that are still current, then the latest patch rows, if any."""
        schema = StructType.fromJson(files.schema)
        base_df = self._scan(name, schema, files.folders)
        if not files.patches:
            return [base_df.select(*schema.names)]
        patch_schema = StructType(list(schema)).add(_TOMBSTONE_COLUMN, "boolean")
        latest_df = patches_df = self._scan(name, patch_schema, files.patches)
        if files.pending_upserts > 1:
            key_window = Window.partitionBy(*files.partition_by, files.key)
            rank = F.rank().over(key_window.orderBy(F.desc("write")))
            latest_df = patches_df.withColumn("_rank", rank).filter("_rank = 1")
        patch_bytes = self._size(name, files.patches)
        if patch_bytes > _SMALL_SIZE_BYTES and 2 * patch_bytes > self._size(
            name, files.folders
        ):
            base_df = base_df.join(patches_df.hint("merge"), files.key, "left_anti")
        else:
            base_df = anti_join_keys(base_df, patches_df, files.key)
        return [
            layer.select(*schema.names)
            for layer in (base_df, latest_df.filter(F.isnull(_TOMBSTONE_COLUMN)))
        ]

    def _size(self, name: str, folders: Sequence[str]) -> int:
        table_path = f"{self.store.root}/{name}"
        return sum(
            SharedPath(self.spark, f"{table_path}/{folder}").size()
            for folder in folders
        )

    def _scan(self, name: str, schema: StructType, folders: Sequence[str]) -> DataFrame:
        schema = StructType(list(schema)).add("write", "string")
        if not folders:
            return empty_dataframe(self.spark, schema)
        table_path = f"{self.store.root}/{name}"
        file_format = self.store.file_format
        reader = self.spark.read.options(
            basePath=table_path, **file_format.read_options
        )
        return reader.load(
            [f"{table_path}/{folder}" for folder in folders], file_format.name, schema
        )


class Draft(Snapshot):
    """An uncommitted version whose writes are visible only to itself until it is published.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.store, base.version + 1, base.files, base.properties)
        self._write_numbers = count(1)
        self._added = {name: [] for name in base}

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite a table with ``df``.

        Args:
            arranged: Whether ``df`` is already range-partitioned by ``cluster_by``, so the shuffle
                can be skipped.
        """
        folders = self._write(name, df, partition_by, cluster_by, arranged)
        self._added.pop(name, None)
        schema = df.schema.jsonValue()
        self.files[name] = TableFiles(
            schema, partition_by, folders, cluster_by=cluster_by
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows with new keys, creating the table if needed, and return the written rows."""
        if name not in self:
            self.replace(name, df)
            return self[name]
        # If written to the base folders, a row would be hidden by a pending tombstone for its key.
        return self._add(name, df, "patches" if self.files[name].patches else "folders")

    def upsert(
        self, name: str, df: DataFrame, key: str, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same non-null key.

        Only the given rows are written. They must not move an existing row to another partition.

        Args:
            removed: Existing rows to delete.

        Returns:
            The written rows, including any extra columns, which are not added to the table schema.
        """
        if name not in self:
            self.replace(name, df)
            return self[name]
        if self.files[name].key != key:
            self.compact(name)
            self.files[name] = dataclasses.replace(self.files[name], key=key)
        if removed is None:
            return self._add(name, df, "patches")
        patch_df = union_all([df, removed.withColumn(_TOMBSTONE_COLUMN, F.lit(True))])
        return (
            self._add(name, patch_df, "patches")
            .filter(F.isnull(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )

    def compact(self, name: str) -> None:
        """Merge pending upserts into their partitions, and combine appends if over the limit."""
        files = self.files[name]
        write_ids = sorted({_get_write_id(folder) for folder in files.folders})
        appends_to_merge = write_ids[1:] if len(write_ids) > MOST_PENDING_WRITES else []
        stale_folders = {
            *files.patched_folders,
            *(f for f in files.folders if _get_write_id(f) in appends_to_merge),
        }
        if not stale_folders and not files.patches:
            return
        layers = self._layers(
            name, dataclasses.replace(files, folders=sorted(stale_folders))
        )
        arranged = bool(files.cluster_by) and not appends_to_merge
        if arranged:
            # The base rows are already range-clustered, so only the upserted rows need a shuffle.
            sort_cols = [*files.partition_by, files.cluster_by]
            layers[1:] = [
                patches_df.repartitionByRange(*sort_cols) for patches_df in layers[1:]
            ]
        new_folders = self._write(
            name, union_all(layers), files.partition_by, files.cluster_by, arranged
        )
        unchanged_folders = [
            folder for folder in files.folders if folder not in stale_folders
        ]
        self.files[name] = dataclasses.replace(
            files, folders=[*unchanged_folders, *new_folders], patches=()
        )

    def compact_all(self, after_upserts: int | None = 1) -> None:
        """Concurrently compact all tables that have reached a compaction threshold.

        Args:
            after_upserts: The number of pending upserts that triggers compaction. If ``None``,
                patch size triggers it instead, which bounds write amplification.
        """

        def needs_compaction(name: str) -> bool:
            files = self.files[name]
            if (
                len({*map(_get_write_id, (*files.folders, *files.patches))})
                > MOST_PENDING_WRITES
            ):
                return True
            if after_upserts or not files.patches:
                return files.pending_upserts >= (after_upserts or 1)
            base_bytes = self._size(name, files.patched_folders)
            return self._size(name, files.patches) >= _COMPACTION_RATIO * base_bytes

        run_concurrently(
            self.spark,
            [partial(self.compact, name) for name in filter(needs_compaction, self)],
        )

    def publish(self) -> Snapshot:
        """Atomically commit all tables and properties, making them visible to readers.

        Raises:
            FileExistsError: If another run has published since this one began.
        """
        tables = {
            name: dataclasses.asdict(files)
            for name, files in sorted(self.files.items())
        }
        manifest = json.dumps({"properties": self.properties, "tables": tables})
        self.store.manifest(self.version).create_text(manifest)
        published = Snapshot(self.store, self.version, self.files, self.properties)
        published._added = dict(self._added)
        return published

    def _check_types(self, name: str, df: DataFrame) -> None:
        actual_types = dict(df.dtypes)
        for field in StructType.fromJson(self.files[name].schema):
            if actual_types.get(field.name) != field.dataType.simpleString():
                raise ValueError(
                    f"Rows for {name} need the column {field.simpleString()}"
                )

    def _add(
        self, name: str, df: DataFrame, kind: Literal["folders", "patches"]
    ) -> DataFrame:
        """Write rows as new base or patch folders. Empty input leaves the table unchanged."""
        files = self.files[name]
        self._check_types(name, df)
        new_folders = self._write(name, df, files.partition_by, files.cluster_by)
        written_df = self._scan(name, df.schema, new_folders).select(*df.columns)
        if new_folders and (files.partition_by or not written_df.isEmpty()):
            self.files[name] = dataclasses.replace(
                files, **{kind: [*getattr(files, kind), *new_folders]}
            )
            if name in self._added:
                self._added[name] = [*self._added[name], *new_folders]
        return written_df

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        cluster_by: str | None = None,
        arranged: bool = False,
    ) -> list[str]:
        # With either shuffle, a partition's file count scales with its size. Input that is already
        # range-partitioned produces one file per range and table partition.
        if cluster_by:
            sort_cols = [*partition_by, cluster_by]
            clustered_df = df if arranged else df.repartitionByRange(*sort_cols)
            df = clustered_df.sortWithinPartitions(*sort_cols)
        elif partition_by:
            df = df.hint("rebalance", *partition_by)
        table_path = f"{self.store.root}/{name}"
        folder = f"write={self.version:010d}-{next(self._write_numbers):04d}-{uuid4().hex[:12]}"
        file_format = self.store.file_format
        writer = df.write.options(**file_format.write_options).partitionBy(
            *partition_by
        )
        writer.save(f"{table_path}/{folder}", file_format.name)
        folders = [folder]
        for _ in partition_by:
            folders = [
                f"{parent}/{child}"
                for parent in folders
                for child in SharedPath(self.spark, f"{table_path}/{parent}").names()
            ]
        return folders


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def publish_table(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one table, publish the new version and return the published table."""
    draft = store.begin()
    draft.replace(name, df)
    return draft.publish()[name]


def full_refresh(df: DataFrame, table: Table, store: Store) -> DataFrame:
    """Conform ``df`` to the table's schema, overwrite the table and return it."""
    return publish_table(store, table.name, conform_schema(df, table))


def insert_select(df: DataFrame, table: Table, store: Store) -> DataFrame:
    """Conform a batch to the table's schema, append it and return the full table."""
    draft = store.begin()
    draft.append(table.name, conform_schema(df, table))
    draft.compact(table.name)
    return draft.publish()[table.name]


def list_superseded_folders(store: Store, keep_versions: int = 1) -> list[str]:
    """List write folders that no retained version references, for a retention job to delete.

    Folders of a run that may still be in progress are excluded.
    """
    snapshots = [store.read(version) for version in store.versions()[-keep_versions:]]
    if not snapshots:
        return []
    referenced_writes = {
        (name, _get_write_id(folder))
        for snapshot in snapshots
        for name, files in snapshot.files.items()
        for folder in (*files.folders, *files.patches)
    }
    next_version_prefix = f"write={snapshots[-1].version + 1:010d}"
    return [
        f"{store.root}/{name}/{folder}"
        for name in sorted(snapshots[-1])
        for folder in SharedPath(store.spark, f"{store.root}/{name}").names()
        if folder < next_version_prefix and (name, folder) not in referenced_writes
    ]
