"""Deduplication of redelivered messages, regardless of how late they arrive."""

from pyspark.sql import DataFrame

from ledgermark.sources.keyed import KeyedTable, sequential_id_block
from ledgermark.sources.store import STATE_PREFIX, Store


class MessageDeduplicator:
    """Deduplicate messages against a state table that stores only the columns a job passes in.

    Without a watermark, ``dropDuplicates`` would keep them in executor state indefinitely, and it would
    shuffle every copy of a message to a single task.
    """

    def __init__(self, store: Store):
        self._seen = KeyedTable(
            store,
            f"{STATE_PREFIX}seen_messages",
            ["message_id"],
            sequential_id_block("message_id"),
        )

    def admit(self, messages_df: DataFrame) -> DataFrame:
        """Record and return one row for each message that has not been seen before."""
        deduped_df = messages_df.distinct()
        if self._seen.exists:
            deduped_df = deduped_df.join(
                self._seen.lookup(messages_df.select("message_id")),
                "message_id",
                "left_anti",
            )
        return self._seen.upsert(deduped_df)
