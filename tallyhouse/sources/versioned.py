"""A versioned Parquet table with atomic, copy-on-write partition replacement.

Spark's overwrite clears a directory before the new files are complete, so a job that rewrites its
own input loses rows if interrupted. Here, each write goes to a new directory and then commits a
numbered JSON manifest mapping partitions to directories. Readers never see uncommitted writes.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.literals import create_empty_df
from tallyhouse.sources.parquet import rebalanced, write_folders, write_table

# Retention period for superseded directories, so that in-flight reads can finish.
GRACE_PERIOD = dt.timedelta(hours=6)

_VERSIONS_FOLDER = "_versions"


class VersionedTable:
    """The latest version of the table at ``path``, which is empty until the first commit.

    Supports a single writer and concurrent readers. A writer deletes directories it created once
    they have been unreferenced for the grace period, so a stream can run for months. It never
    deletes directories from earlier runs; ``unused_folders`` lists those for manual cleanup.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: list[files.ManagedFolder] = []
        self._unused_since: dict[str, float] = {}
        self.version = self._latest_version()
        self._folders: dict[str, str] = {}
        self.properties: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._version_file(self.version))
            )
            self._folders = manifest["folders"]
            self.properties = manifest["properties"]

    @property
    def parts(self) -> set[str]:
        """The names of the table's partitions."""
        return set(self._folders)

    def current_folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the directories of the given partitions (default: all)."""
        selected = (
            self.parts if partitions is None else self.parts.intersection(partitions)
        )
        return [
            files.join(self._path, self._folders[partition])
            for partition in sorted(selected)
        ]

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories left by superseded versions and interrupted writes."""
        names = set(files.list_folder(self._spark, self._path)) - self._folders_in_use()
        return [
            files.join(self._path, name)
            for name in sorted(names)
            if not files.is_hidden(name)
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all)."""
        folders = self.current_folders(partitions)
        if not folders:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def replace_all(self, rows: DataFrame, **properties: Any) -> None:
        """Overwrite the table with ``rows`` as one partition, committed with ``properties``."""
        folder = self._new_folder()
        write_table(rows.select(*self._schema.names), files.join(self._path, folder))
        self._commit({"all": folder}, properties)

    def replace_parts(
        self,
        partitions: Iterable[str],
        rows: DataFrame,
        partition_expr: Column,
        repartition_fn: Callable[[DataFrame, list[str]], DataFrame] = rebalanced,
        **properties: Any,
    ) -> None:
        """Overwrite the given partitions with ``rows``, which may also create new partitions."""
        folder = self._new_folder()
        target_path = files.join(self._path, folder)
        output_df = rows.select(*self._schema.names, partition_expr.alias("part"))
        write_folders(repartition_fn(output_df, ["part"]), target_path, ["part"])
        written = {
            name.removeprefix("part="): files.join(folder, name)
            for name in files.list_folder(self._spark, target_path)
            if not files.is_hidden(name)
        }
        retained = {
            name: self._folders[name] for name in self.parts.difference(partitions)
        }
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"rows belong to parts that are not being replaced: {conflicts}"
            )
        self._commit(retained | written, properties)

    def _new_folder(self) -> str:
        self._written.append(
            files.ManagedFolder(self._spark, self._path, f"v{self.version + 1}")
        )
        return self._written[-1].name

    def _version_file(self, version: int) -> str:
        return files.join(self._path, _VERSIONS_FOLDER, f"{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a full directory listing.

        Relies on version numbers being contiguous.
        """
        step = 1
        while files.exists(self._spark, self._version_file(step)):
            step *= 2
        version = step = step // 2
        while step := step // 2:
            if files.exists(self._spark, self._version_file(version + step)):
                version += step
        return version

    def _folders_in_use(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self._folders.values()}

    def _commit(
        self, folders: dict[str, str], property_updates: Mapping[str, Any]
    ) -> None:
        properties = {**self.properties, **property_updates}
        manifest_json = json.dumps(
            {"folders": folders, "properties": properties}, sort_keys=True
        )
        files.create_text(
            self._spark, self._version_file(self.version + 1), manifest_json
        )
        self.version, self._folders, self.properties = (
            self.version + 1,
            folders,
            properties,
        )
        self._expire_own_folders()

    def _expire_own_folders(self) -> None:
        in_use = self._folders_in_use()
        now = time.monotonic()
        for folder in [
            candidate for candidate in self._written if candidate.name not in in_use
        ]:
            unused_seconds = now - self._unused_since.setdefault(folder.name, now)
            if unused_seconds >= GRACE_PERIOD.total_seconds():
                folder.discard()
                self._written.remove(folder)
                del self._unused_since[folder.name]
