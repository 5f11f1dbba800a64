"""Track the input files discovered by each job run, so later runs process only new files."""

from collections.abc import Sequence
from dataclasses import dataclass

from airtally.folders import Folder


@dataclass(frozen=True)
class FileBatch:
    """The files first discovered by one job run, with one list in `files` per input."""

    name: str
    files: list[list[str]]


def register_new_files(batch_log: Folder, *inputs: Sequence[str]) -> list[FileBatch]:
    """Register unseen files in `inputs` as a new batch and return all batches in order.

    Batches are immutable, so processing each batch once by name processes each file exactly once,
    even across job restarts. The first batch is created even if there are no files.
    """
    batches = [
        FileBatch(entry.name, entry.read_note()) for entry in batch_log.children()
    ]
    new_files = [
        sorted(set(files).difference(*(batch.files[index] for batch in batches)))
        for index, files in enumerate(inputs)
    ]
    if any(new_files) or not batches:
        batches.append(FileBatch(f"{len(batches):08d}", new_files))
        (batch_log / batches[-1].name).create_once(
            lambda staging: staging.write_note(new_files)
        )
    return batches
