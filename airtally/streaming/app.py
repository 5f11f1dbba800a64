"""End-to-end streaming application that counts an artist's plays per station.

archive files -> running counts -> topic -+-> count table, then offset table
                                          +-> decoded messages (console)
live files ----> document index           +-> totals per artist (console)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from airtally.folders import Folder
from airtally.operators.counts import filter_by_artist, count_plays
from airtally.operators.messages import parse_count_messages, decode, filter_valid
from airtally.sources.events import EventFiles
from airtally.stores.indexes import DocumentIndex, FileIndex
from airtally.stores.tables import COUNTS, OFFSETS, FileTable, KeyedTable
from airtally.stores.topics import FileTopic, Topic
from airtally.streaming.consumers import resume_subscription, store_counts
from airtally.streaming.producers import index_artist_events, publish_counts
from airtally.streaming.queries import Stream, run_available_now, run_until_stopped
from airtally.streaming.sinks import show_batches
from airtally.streaming.totals import compute_additive_totals


@dataclass(frozen=True)
class AirplayApp:
    """Runs five named streams, each with its own checkpoint so they recover independently.

    If the checkpoints are lost, the producer recomputes and republishes all counts, and the
    consumers resume from the offset table. `with_board` adds a sixth stream, which prints the
    complete count table after every batch.
    """

    archive: EventFiles
    feed: EventFiles
    artist: str
    topic: Topic
    counts: KeyedTable
    offsets: KeyedTable
    index: DocumentIndex
    checkpoints: Folder
    total_seed: int = 1
    with_board: bool = False

    @classmethod
    def on_files(
        cls,
        archive: EventFiles,
        feed: EventFiles,
        artist: str,
        topic_name: str,
        base_dir: Folder,
        partitions: int = 1,
    ) -> AirplayApp:
        """Create an app with its topic, tables, index and checkpoints stored under `base_dir`."""
        return cls(
            archive,
            feed,
            artist,
            topic=FileTopic(base_dir / "topic", topic_name, partitions),
            counts=FileTable(base_dir / "counts", COUNTS),
            offsets=FileTable(base_dir / "offsets", OFFSETS),
            index=FileIndex(base_dir / "index"),
            checkpoints=base_dir / "checkpoints",
        )

    def publish_counts(self) -> Stream:
        checkpoint = self.checkpoints / "publish_counts"
        events = self.archive.stream()
        return publish_counts(
            events, self.artist, self.topic, checkpoint, self.offsets.read()
        )

    def index_events(self) -> Stream:
        checkpoint = self.checkpoints / "index_events"
        return index_artist_events(
            self.feed.stream(), self.artist, self.index, checkpoint
        )

    def store_counts(self) -> Stream:
        """Upsert counts, idempotently replaying the last stored offset to recover a lost write."""
        checkpoint = self.checkpoints / "store_counts"
        messages = self._subscribe(checkpoint, reread_last=True)
        return store_counts(messages, self.counts, self.offsets, checkpoint)

    def show_messages(self) -> Stream:
        checkpoint = self.checkpoints / "show_messages"
        return show_batches(
            filter_valid(decode(self._subscribe(checkpoint))), checkpoint, "append"
        )

    def show_totals(self) -> Stream:
        checkpoint = self.checkpoints / "show_totals"
        totals = compute_additive_totals(
            parse_count_messages(self._subscribe(checkpoint)), self.total_seed
        )
        return show_batches(totals, checkpoint, "update")

    def show_board(self) -> Stream:
        counts = count_plays(filter_by_artist(self.archive.stream(), self.artist))
        return show_batches(counts, self.checkpoints / "show_board", "complete")

    def producers(self) -> list[Stream]:
        board_streams = [self.show_board()] if self.with_board else []
        return [self.publish_counts(), self.index_events(), *board_streams]

    def consumers(self) -> list[Stream]:
        return [self.store_counts(), self.show_messages(), self.show_totals()]

    def run_once(self) -> None:
        """Process the available input files through to every sink, then stop."""
        run_available_now(*self.producers())
        run_available_now(*self.consumers())

    def run_until_stopped(self, **trigger) -> None:
        """Run all streams concurrently until any of them terminates."""
        run_until_stopped(*self.producers(), *self.consumers(), **trigger)

    def _subscribe(self, checkpoint: Folder, reread_last: bool = False) -> DataFrame:
        return resume_subscription(self.topic, self.offsets, checkpoint, reread_last)
