"""Crash-safe in-place table rewrites that neither lose nor duplicate rows.

Spark's overwrite clears a directory before the new files are complete. New rows are therefore
written to a staging copy and recorded in a journal before the original is overwritten from that
copy. If the overwrite is interrupted, the next attempt finds the pending entry and replays it.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tallyhouse.sources import files

log = logging.getLogger(__name__)

_BEGUN, _DONE = ".begun", ".done"


class RewriteEntry(NamedTuple):
    """The path of a complete staging copy and its caller-supplied metadata."""

    copy: str
    details: Any


class RewriteJournal:
    """A write-ahead journal of one table's rewrites, stored at ``path``. Single writer only.

    ``apply_fn`` overwrites the table from a staging copy and must be idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, apply_fn: Callable[[RewriteEntry], None]
    ):
        self._spark = spark
        self._folder = path
        self._install = apply_fn

    def unfinished(self) -> RewriteEntry | None:
        """Return the in-progress or interrupted rewrite, if any."""
        names = set(files.list_folder(self._spark, self._folder))
        for name in names:
            if name.endswith(_BEGUN) and name.removesuffix(_BEGUN) + _DONE not in names:
                entry_path = files.join(self._folder, name)
                details = json.loads(files.read_text(self._spark, entry_path))
                return RewriteEntry(entry_path.removesuffix(_BEGUN), details)
        return None

    def resume(self) -> RewriteEntry | None:
        """Complete and return any interrupted rewrite. Orphaned copies are logged, not deleted."""
        if pending := self.unfinished():
            self._finish(pending)
        for name in files.list_folder(self._spark, self._folder):
            if not name.endswith((_BEGUN, _DONE)):
                log.warning(
                    "a stopped run left a copy to delete: %s/%s", self._folder, name
                )
        return pending

    def rewrite(self, write_staging: Callable[[str], None], details: Any) -> None:
        """Stage the new rows, apply them to the table, and delete the staging copy."""
        staging_dir = files.ManagedFolder(self._spark, self._folder, "copy")
        write_staging(staging_dir.path)
        files.create_text(self._spark, staging_dir.path + _BEGUN, json.dumps(details))
        self._finish(RewriteEntry(staging_dir.path, details))
        staging_dir.discard()

    def _finish(self, rewrite: RewriteEntry) -> None:
        self._install(rewrite)
        files.create_text(self._spark, rewrite.copy + _DONE, "")
