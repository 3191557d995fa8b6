"""The warehouse: a directory of Parquet tables supporting read, replace, append and upsert."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewatch.operators.frames import (
    filter_by_keys,
    get_latest_per_key,
    create_empty_df,
)
from lapsewatch.schemas import BOOLEAN, LONG, Table
from lapsewatch.sources.files import Location
from lapsewatch.sources.scratch import new_scratch_dir
from lapsewatch.sources.versions import (
    APPEND,
    COMPACT,
    REPLACE,
    TRUNCATE,
    UPSERT,
    Version,
    VersionedFolder,
)

log = logging.getLogger(__name__)

# Tombstone flag: an upserted row with this column set to true deletes its key from the table.
DELETED_COL = "_deleted"
# Upserts are stored as separate deltas and compacted into the table once this many accumulate.
MAX_PENDING_UPSERTS = 32


class Warehouse:
    """A collection of tables stored under one directory.

    A table is either externally written Parquet at ``<root_dir>/<name>.parquet``, or the versions
    that this class writes to ``<root_dir>/<name>/``. If ``base`` is given, it serves as a
    read-only fallback for tables missing from this directory.

    A ``tag`` identifies a write's input and makes appends and upserts idempotent: the write is
    skipped if the table already has one with the same tag.
    """

    def __init__(
        self, spark: SparkSession, root_dir: str, base: Warehouse | None = None
    ):
        self.spark = spark
        self.location = Location(spark, root_dir)
        self.base = base

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> Warehouse:
        """Read tables from ``data_dir`` and write to ``out_dir``, by default a new directory."""
        out_dir = out_dir or new_scratch_dir(spark, "warehouse").path
        log.info("writing to %s", out_dir)
        is_same_dir = Location(spark, out_dir).uri() == Location(spark, data_dir).uri()
        return cls(spark, out_dir, None if is_same_dir else cls(spark, data_dir))

    @property
    def models(self) -> Location:
        """The default directory for models trained on these tables."""
        return self.location / "models"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in this warehouse or its base."""
        return bool(self._current(table))

    def is_blank(self, table: Table) -> bool:
        """Return whether the table has had no writes since it was created or truncated."""
        return all(version.kind == TRUNCATE for version in self._current(table))

    def is_managed(self, table: Table) -> bool:
        """Return whether this class wrote the entire table, with no external Parquet data."""
        return all(version.number > 0 for version in self._current(table))

    def versions(self, table: Table) -> list[Version]:
        """Return the table's current versions, oldest first. Raise if the table doesn't exist."""
        if versions := self._current(table):
            return versions
        raise FileNotFoundError(
            f"no table {table.name} in {(self.base or self).location.path}"
        )

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows, optionally only those whose key is in ``keys``.

        Unlike a downstream join, passing ``keys`` filters pending upserts before they are merged.
        """
        return self._rows(table, self.versions(table), keys)

    def read_around(self, table: Table, tag: str) -> tuple[DataFrame, DataFrame]:
        """Return snapshots just before and after a tagged append; both are current if not found."""
        versions = self.versions(table)
        writes = [(version.kind, version.tag) for version in versions]
        index = writes.index((APPEND, tag)) if (APPEND, tag) in writes else len(writes)
        return self._rows(table, versions[:index]), self._rows(
            table, versions[: index + 1]
        )

    def replace(self, table: Table, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(table, df, REPLACE, tag)

    def append(self, table: Table, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df`` without modifying existing rows."""
        if not self.has_written(table, tag):
            self._write(table, df, APPEND, tag)

    def upsert(self, table: Table, df: DataFrame, tag: str | None = None) -> None:
        """Insert, update or delete by primary key. Keys must be unique within ``df``.

        Only the changed rows are written, regardless of table size.
        """
        if self.has_written(table, tag):
            return
        pending = [
            version.number for version in self._current(table) if version.kind == UPSERT
        ]
        if len(pending) >= MAX_PENDING_UPSERTS:
            self.compact(table)
        is_deleted = col(DELETED_COL) if DELETED_COL in df.columns else lit(False)
        with self._folder(table).writing(
            UPSERT, tag, after=max(pending, default=0)
        ) as version:
            version_col = lit(version.number).cast(LONG).alias("_version")
            changes_df = df.select(
                *table.columns, is_deleted.alias(DELETED_COL), version_col
            )
            changes_df.write.parquet(version.location.path)

    def compact(self, table: Table) -> None:
        """Rewrite the table with pending upserts merged in, so readers avoid a join."""
        self._write(table, self.read(table), COMPACT, self.last_tag(table))

    def truncate(self, table: Table) -> None:
        """Truncate the table, creating it if it doesn't exist."""
        with self._folder(table).writing(TRUNCATE):
            pass

    def has_written(self, table: Table, tag: str | None) -> bool:
        """Return whether the table contains a committed write with this tag."""
        return tag is not None and self._folder(table).holds(tag)

    def last_tag(self, table: Table) -> str | None:
        """Return the tag of the table's latest write."""
        versions = self._current(table)
        return versions[-1].tag if versions else None

    def size(self, table: Table) -> int:
        """Return the table's size on disk in bytes."""
        return sum(version.location.size() for version in self._current(table))

    def fingerprint(self, *tables: Table) -> str:
        """Return a short hash that changes whenever any of the tables changes."""
        state = [
            version.location.state()
            for table in tables
            for version in self._current(table)
        ]
        return hashlib.sha256(repr(state).encode()).hexdigest()[:20]

    def generation(self, *tables: Table) -> int:
        """Return a number that increases whenever any of the tables is truncated or replaced."""
        return sum(self._folder(table).generation() for table in tables)

    def superseded(self) -> list[str]:
        """Return the obsolete version directories that a retention policy can delete."""
        names = (
            name for name in self.location.names() if not name.endswith(".parquet")
        )
        folders = (VersionedFolder(self.location / name) for name in names)
        return [
            version.location.path
            for folder in folders
            for version in folder.superseded()
        ]

    def _folder(self, table: Table) -> VersionedFolder:
        return VersionedFolder(self.location / table.name)

    def _current(self, table: Table) -> list[Version]:
        managed_versions = self._folder(table).current()
        if managed_versions and managed_versions[0].is_whole:
            return managed_versions
        external_location = self.location / f"{table.name}.parquet"
        if external_location.exists():
            return [Version(0, REPLACE, None, external_location), *managed_versions]
        return (
            self.base._current(table) + managed_versions
            if self.base
            else managed_versions
        )

    def _rows(
        self, table: Table, versions: list[Version], keys: DataFrame | None = None
    ) -> DataFrame:
        def read_versions(
            stored_table: Table, selected_versions: list[Version]
        ) -> DataFrame:
            if not selected_versions:
                return create_empty_df(self.spark, stored_table.schema)
            df = self.spark.read.schema(stored_table.schema).parquet(
                *(v.location.path for v in selected_versions)
            )
            return (
                df if keys is None else filter_by_keys(df, keys, table.key, "left_semi")
            )

        data_versions = [
            version for version in versions if version.kind not in (TRUNCATE, UPSERT)
        ]
        upsert_versions = [version for version in versions if version.kind == UPSERT]
        if not upsert_versions:
            return read_versions(table, data_versions)

        changes_df = read_versions(
            table.with_columns(**{DELETED_COL: BOOLEAN}, _version=LONG), upsert_versions
        )
        latest_df = (
            get_latest_per_key(changes_df, table.key, ["_version"])
            if len(upsert_versions) > 1
            else changes_df
        )
        upserted_df = latest_df.filter(~col(DELETED_COL)).select(table.columns)
        if not data_versions:
            return upserted_df
        unchanged_df = filter_by_keys(
            read_versions(table, data_versions), changes_df, table.key, "left_anti"
        )
        return unchanged_df.unionByName(upserted_df)

    def _write(
        self, table: Table, df: DataFrame, kind: str, tag: str | None = None
    ) -> None:
        with self._folder(table).writing(kind, tag) as version:
            df.select(table.columns).write.parquet(version.location.path)
