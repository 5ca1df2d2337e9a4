"""Simulate streaming job crashes to test checkpoint recovery."""

from __future__ import annotations

from pathlib import Path

from foliowatch.workspace import Workspace


def delete_last_commits(workspace: Workspace) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    _delete_last_log_entries(workspace, "commits")


def delete_last_batches(workspace: Workspace) -> None:
    """Delete each checkpoint's last commit and offset entry to simulate a crash before that batch is planned."""
    _delete_last_log_entries(workspace, "commits")
    _delete_last_log_entries(workspace, "offsets")


def _delete_last_log_entries(workspace: Workspace, log_name: str) -> None:
    for log_dir in Path(workspace.root).glob(f"progress/*/{log_name}"):
        last_batch_id = max(
            int(entry.name) for entry in log_dir.glob("*") if entry.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (log_dir / name).unlink(missing_ok=True)
