"""Exactly-once processing of micro-batches into a store."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgermark.sources.store import Store


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger interval. By default, a stream processes available files in large batches and stops."""

    files_per_batch: int | None = None
    every: str | None = None


class StreamJob(ABC):
    """Base class for jobs that incrementally update a stored result from a stream.

    Spark's checkpoint is kept inside the store and records the input of each batch. The store records
    the ID of the last committed batch. If the job stops between the store commit and the checkpoint
    commit, Spark replays that batch and the job skips it.
    """

    def __init__(self, store: Store):
        self.store = store

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Write the changes from one micro-batch to the store."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query in the background, at an interval like ``"1 minute"`` or with ``availableNow`` if unset."""
        trigger_options = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.prepare(stream_df).writeStream.trigger(**trigger_options)
        return writer.foreachBatch(self._apply_once).start(
            checkpointLocation=f"{self.store.path}/_checkpoint"
        )

    def run(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the ``result``."""
        query = self.start(stream_df, trigger_interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.store.mark is None:
            # A stream without files produces no batches, so apply an empty one to create the tables.
            with self.store.update():
                self.apply(
                    self.prepare(
                        stream_df.sparkSession.createDataFrame([], stream_df.schema)
                    )
                )
        return self.result()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.store.mark
        if last_batch_id == (batch_id - 1 if batch_id else None):
            with self.store.update(batch_id):
                self.apply(batch_df)
        elif last_batch_id != batch_id:
            raise RuntimeError(
                f"Batch {batch_id} cannot follow batch {last_batch_id} in {self.store.path}"
            )
