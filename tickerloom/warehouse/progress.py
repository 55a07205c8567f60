"""Checkpoints that track a table's processed input and are valid only while its data exists."""

from __future__ import annotations

import json
from typing import Any

from tickerloom.folders import Folder
from tickerloom.warehouse.table import INCREMENTAL_BATCH_KINDS, SNAPSHOT, Table

# A table's batch names at a point in time, mapped to their modification times.
Position = dict[str, int]


def position(table: Table) -> Position:
    """Return the table's current batches and their modification times."""
    return {name: (table.folder / name).modified() for name in table.batches()}


def get_batches_since(table: Table, baseline: Position) -> list[str] | None:
    """Return the incremental batches written since ``baseline``.

    Return None if the table has since been replaced, truncated or corrupted.
    """
    batch_names = table.folder.names()
    if any(
        name not in batch_names or (table.folder / name).modified() != baseline[name]
        for name in baseline
    ):
        return None
    new_batches = [name for name in batch_names if name > max(baseline, default="")]
    if any(name.endswith(SNAPSHOT) for name in new_batches):
        return None
    return [name for name in new_batches if name.endswith(INCREMENTAL_BATCH_KINDS)]


class JobCheckpoint:
    """A job's saved state for one table. Only an optimization: without it, the job starts over.

    The checkpoint is stored in the table's folder, and is valid only while the batches that it
    references still exist.
    """

    def __init__(self, table: Table, job: str, staging: Folder) -> None:
        self._table, self._staging = table, staging
        self._folder = table.folder / f"_progress/{job}"

    def load(self) -> dict[str, Any]:
        """Return the last saved state, or an empty dict if the checkpoint is missing or invalid."""
        checkpoint = self._last()
        is_valid = (
            checkpoint
            and get_batches_since(self._table, checkpoint["table"]) is not None
        )
        return checkpoint["note"] if is_valid else {}

    def save(self, state: dict[str, Any]) -> None:
        """Save ``state``, which describes the processed input, with the current table position."""
        checkpoint = {"note": state, "table": position(self._table)}
        if checkpoint != self._last():
            version = max(map(int, self._folder.names()), default=0) + 1
            with self._staging.draft() as staging_dir:
                staging_dir.write_text("note.json", json.dumps(checkpoint))
                staging_dir.move_to(self._folder / f"{version:08d}")

    def _last(self) -> dict[str, Any] | None:
        versions = self._folder.names()
        return (
            json.loads(self._folder.read_text(f"{versions[-1]}/note.json"))
            if versions
            else None
        )
