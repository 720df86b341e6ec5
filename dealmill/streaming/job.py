"""Base class for streaming jobs that write to a ``Store`` with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealmill.operators.rows import empty_dataframe
from dealmill.sources.files import Folder
from dealmill.sources.scratch import scratch_scope
from dealmill.sources.store import Draft, Store

NO_BATCH = -1
CHECKPOINT = "_checkpoint"


class StreamingJob(ABC):
    """Incrementally updates stored tables from a stream.

    Each batch id is committed atomically with the batch's writes. If the job fails before the
    commit, Spark replays the batch and no partial writes are visible. If it fails just after the
    commit, the replayed batch is detected by its id and skipped.
    """

    def __init__(self, store: Store):
        self.store = store

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches are passed to ``apply``."""
        return stream

    def open(self, draft: Draft) -> None:
        """Initialise any tables that need data before the first batch."""

    @abstractmethod
    def apply(self, batch: DataFrame, draft: Draft) -> None:
        """Apply one micro-batch to ``draft``. ``self.store`` still reads the pre-batch state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last committed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. "1 minute"), or ``availableNow``."""
        spark, root = self.store.spark, self.store.root
        if "batch" not in self.store.notes:
            with self.store.commit(batch=NO_BATCH) as draft:
                self.open(draft)
        if self.store.notes["batch"] != NO_BATCH and not Folder(spark, root).has(
            CHECKPOINT
        ):
            raise RuntimeError(
                f"{root} has lost its checkpoint, so its batch ids mean nothing"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self.commit_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{root}/{CHECKPOINT}")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result, even if the stream is empty."""
        self.start(stream).awaitTermination()
        if self.store.notes["batch"] == NO_BATCH:
            with self.store.commit() as draft:
                self.apply(
                    empty_dataframe(draft.spark, self.prepare(stream).schema), draft
                )
        return self.result()

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.notes["batch"]:
            return
        with scratch_scope(), self.store.commit(batch=batch_id) as draft:
            self.apply(batch, draft)
