"""Progress checkpoints and a write-ahead journal, so jobs can restart without losing or duplicating rows."""

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

from pyspark.sql import SparkSession

from bidweave.sources.files import Files


def iter_pending_steps(
    spark: SparkSession, progress_dir: str | None, sizes: dict[str, int], step_size: int
) -> Iterator[list[str]]:
    """Yield the unprocessed hours or days in ``sizes``, grouped into steps whose total size reaches ``step_size``.

    Large periods get their own step, while small ones share the overhead of a run. A step is checkpointed
    in ``progress_dir`` only when the caller requests the next one, so a step that raises remains
    pending. If the directory is new or ``None``, processing starts from the beginning.
    """
    files = Files(spark, progress_dir) if progress_dir else None
    finished = (
        {
            period
            for name in files.glob("*.json")
            for period in files.read_note(name)["finished"]
        }
        if files
        else set()
    )
    pending = [period for period in sizes if period not in finished]
    step, size = [], 0
    for period in pending:
        step.append(period)
        size += sizes[period]
        if size >= step_size or period == pending[-1]:
            yield step
            if files:
                files.write_note(
                    f"{step[0]}-{uuid.uuid4().hex}.json", {"finished": step}
                )
            step, size = [], 0


class Journal:
    """Write-ahead journal for crash-safe updates to files that a job both reads and writes.

    The caller overwrites the ``staged`` folder with its output and then calls :meth:`commit`.
    The ``publish`` callback applies the change. It reads only the staged folder, so it can be
    retried until it succeeds. Assumes a single writer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, publish: Callable[[str, dict], None]
    ):
        self.staged = f"{folder}/staged"
        self._files = Files(spark, folder)
        self._publish = publish

    def applied(self, change_id: str) -> bool:
        """Return whether the change has been fully published."""
        return self._files.exists(_commit_marker_path(change_id))

    def commit(self, change_ids: list[str], details: dict) -> None:
        """Record that the staged folder contains ``change_ids``, then publish it with ``details``."""
        self._files.write_note(
            "staged/_change.json", {"changes": change_ids, "details": details}
        )
        self.recover()

    def recover(self) -> None:
        """Complete the last commit if it was interrupted. Call this before staging anything new."""
        manifest = self._files.read_note("staged/_change.json") or {"changes": []}
        pending_ids = [
            change_id
            for change_id in manifest["changes"]
            if not self.applied(change_id)
        ]
        if pending_ids:
            self._publish(self.staged, manifest["details"])
        for change_id in pending_ids:
            self._files.write_note(_commit_marker_path(change_id), {})


def _commit_marker_path(change_id: str) -> str:
    return f"applied/{quote(change_id, safe='')}.json"
