"""Atomic commits across tables that share a parent directory.

New files are written once, under ``_staging``. A transaction commits by renaming its directory into ``_pending``.
The commit is then applied using only renames: replaced files move out of their tables and new files move in. If
this is interrupted, the next writer to any of the affected tables completes it.

Nothing is deleted. Replaced files are archived by date under ``_replaced`` so a bad load can be rolled back manually.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from fleetlake.sources.folders import Folder

# Readers skip names that start with an underscore.
_METADATA_FILE = "_notes.json"
_PLAN_FILE = "plan.json"

# Prevents a thread from treating another thread's in-progress commit as interrupted.
_commit_lock = threading.Lock()


def read_table_metadata(table_dir: Folder) -> dict:
    """Return the metadata stored with a table, or an empty dict if there is none."""
    metadata_file = table_dir / _METADATA_FILE
    return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}


class TableTransaction:
    """A transaction on the tables in ``layer_dir``. As a context manager, it commits if the block succeeds."""

    def __init__(self, layer_dir: Folder) -> None:
        self._layer = layer_dir
        self._work = (
            layer_dir
            / "_staging"
            / f"{datetime.now(UTC):%Y-%m-%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        self._tables: set[str] = set()
        self._plan: dict = {"out": [], "in": [], "notes": {}}

    def __enter__(self) -> TableTransaction:
        return self

    def __exit__(self, exc_type: type | None, *_exc_info: object) -> None:
        if exc_type is None and self._tables:
            (self._work / _PLAN_FILE).write_text(json.dumps(self._plan))
            commit_dir = (self._layer / "_pending").create() / "+".join(
                [self._work.name, *sorted(self._tables)]
            )
            with _commit_lock:
                self._work.move_to(commit_dir)
                _apply_commit(commit_dir, self._layer, self._plan)

    def staging(self, table_dir: Folder) -> Folder:
        """Add the table to this transaction and return the staging directory for its new files."""
        if table_dir.name not in self._tables:
            recover_pending_commits(table_dir)
            self._tables.add(table_dir.name)
        return self._work / "new" / table_dir.name

    def exchange(
        self, table_dir: Folder, old_paths: Sequence[str], new_paths: Sequence[str]
    ) -> None:
        """Replace ``old_paths`` with the staged ``new_paths`` on commit. Paths are relative to ``table_dir``."""
        self._plan["out"] += [f"{table_dir.name}/{path}" for path in old_paths]
        if new_paths:
            self._plan["in"] += (
                [f"{table_dir.name}/{path}" for path in new_paths]
                if table_dir.exists()
                else [table_dir.name]
            )

    def note(self, table_dir: Folder, **metadata: object) -> None:
        """Merge ``metadata`` into the table's existing metadata on commit."""
        self.staging(table_dir)
        self._plan["notes"].setdefault(
            table_dir.name, read_table_metadata(table_dir)
        ).update(metadata)


def _move_all(paths: Sequence[str], source_dir: Folder, target_dir: Folder) -> None:
    for parent in {path.rpartition("/")[0] for path in paths}:
        (target_dir / parent).create()
    for path in paths:
        (source_dir / path).move_to(target_dir / path)


def _apply_commit(commit_dir: Folder, layer_dir: Folder, plan: dict) -> None:
    _move_all(plan["out"], layer_dir, commit_dir / "old")
    _move_all(plan["in"], commit_dir / "new", layer_dir)
    for table_name, metadata in plan["notes"].items():
        (layer_dir / table_name / _METADATA_FILE).write_text(json.dumps(metadata))
    commit_date = commit_dir.name.partition("T")[0]
    commit_dir.move_to(
        (layer_dir / "_replaced" / commit_date).create() / commit_dir.name
    )


def recover_pending_commits(table_dir: Folder) -> None:
    """Apply the table's commits left pending by an interrupted writer. Only the table's writer may call this."""
    layer_dir = table_dir.parent
    with _commit_lock:
        for commit_name in (layer_dir / "_pending").names():
            if table_dir.name in commit_name.split("+"):
                commit_dir = layer_dir / "_pending" / commit_name
                plan = json.loads((commit_dir / _PLAN_FILE).read_text())
                plan["out"] = [
                    path
                    for path in plan["out"]
                    if not (commit_dir / "old" / path).exists()
                ]
                plan["in"] = [
                    path for path in plan["in"] if (commit_dir / "new" / path).exists()
                ]
                _apply_commit(commit_dir, layer_dir, plan)
