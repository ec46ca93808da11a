"""Fault injection helpers that simulate crashes."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from tallyhouse.sources import files


class Crash(Exception):
    pass


@contextmanager
def crash_before_commit(skip: int = 0) -> Iterator[None]:
    """Allow ``skip`` commits, then fail after data is written but before it is committed."""
    commit_counter = itertools.count()
    create_text = files.create_text

    def create_or_crash(*args):
        if next(commit_counter) >= skip:
            raise Crash
        create_text(*args)

    with mock.patch.object(files, "create_text", create_or_crash):
        yield


@contextmanager
def crash_after_commit() -> Iterator[None]:
    """Fail immediately after the first commit, before the caller can record its success."""
    create_text = files.create_text

    def create_and_crash(*args):
        create_text(*args)
        raise Crash

    with mock.patch.object(files, "create_text", create_and_crash):
        yield


def delete_checkpoint_commits(checkpoint_dir: Path) -> None:
    """Clear a single-batch stream's commit log to simulate a crash just before the batch commit."""
    for commit_file in (checkpoint_dir / "commits").iterdir():
        commit_file.unlink()
