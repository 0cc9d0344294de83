"""A durable record of which run completed each stage, used to resume interrupted runs."""

from __future__ import annotations

from gapscout.folders import Folder


class RunJournal:
    """Track run starts and stage completions as empty marker files named ``<run_id>.<event>``.

    A fresh run invalidates all stages completed by earlier runs. A request to resume starts a
    fresh run instead if the settings or sources have changed since the interrupted run.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def start(self, fingerprint: str, resume: bool) -> int:
        """Record the start of a run and return its sequential ID, starting at 1."""
        run_id = self._last("*") + 1
        last_fresh_run_id = self._last("started-*")
        can_resume = (
            resume
            and last_fresh_run_id > 0
            and last_fresh_run_id == self._last(f"started-{fingerprint}")
        )
        self.folder.mark(
            f"{run_id}.resumed" if can_resume else f"{run_id}.started-{fingerprint}"
        )
        return run_id

    def finish(self, run_id: int, stage: str) -> None:
        """Record that a stage's table has been fully written."""
        self.folder.mark(f"{run_id}.finished-{stage}")

    def finished_in(self, stage: str) -> int | None:
        """Return the ID of the latest run to complete a stage, or None if none has since the last fresh start."""
        run_id = self._last(f"finished-{stage}")
        return run_id if run_id and run_id >= self._last("started-*") else None

    def _last(self, event_pattern: str) -> int:
        return max(
            (
                int(name.split(".")[0])
                for name in self.folder.find(f"[0-9]*.{event_pattern}")
            ),
            default=0,
        )
