"""Loads by day folder: a single day, or a resumable date range with incremental commits."""

from collections.abc import Iterator
from dataclasses import replace

from quayhouse.functions.file_names import is_day_folder
from quayhouse.plans.load import prepare
from quayhouse.sources.inbox import Inbox, Selection
from quayhouse.warehouse.store import Run, Warehouse


def require_folder(inbox: Inbox, day: str) -> None:
    """Raise if `day` has no files. Range loads allow gaps, but in a daily load this means the delivery failed."""
    if inbox.names(Selection(day, day)).isEmpty():
        raise FileNotFoundError(f"The inbox has no files in a folder {day}")


class ResumableLoad:
    """A checkpointed load of many day folders across several commits.

    Each commit records its last folder as a checkpoint, in the same file that publishes its tables. A
    new instance with the same selection resumes from that checkpoint, wherever the previous one stopped.
    """

    def __init__(
        self, warehouse: Warehouse, inbox: Inbox, selection: Selection = Selection()
    ):
        self.warehouse = warehouse
        self.inbox = inbox
        self.selection = selection
        self._note = f"progress of {selection.first_day}..{selection.last_day} {selection.family} {selection.limit}"

    def pending_folders(self) -> list[str]:
        """Return the uncommitted day folders in order. There is at most one per day."""
        checkpoint = self.warehouse.snapshot().notes.get(self._note, "")
        folders = (
            self.inbox.names(self.selection)
            .select("folder")
            .distinct()
            .where(is_day_folder("folder"))
        )
        return sorted(
            row.folder for row in folders.collect() if row.folder > checkpoint
        )

    def prepare(self, folders: list[str]) -> Run:
        """Prepare a run for the next pending folders. The checkpoint advances only when the run is committed."""
        batch_selection = replace(
            self.selection, first_day=folders[0], last_day=folders[-1]
        )
        run = prepare(self.warehouse, self.inbox.files(batch_selection))
        run.notes[self._note] = folders[-1]
        return run

    def steps(self, folders_per_commit: int) -> Iterator[Run]:
        """Yield prepared runs that cover the pending folders. Commit each before requesting the next."""
        if folders_per_commit < 1:
            raise ValueError("A commit covers at least one day")
        pending = self.pending_folders()
        for start in range(0, len(pending), folders_per_commit):
            yield self.prepare(pending[start : start + folders_per_commit])

    def finish(self) -> None:
        """Load all pending folders in one commit."""
        if pending := self.pending_folders():
            self.prepare(pending).commit()
