"""Write streams to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from revloom.sources.scratch import scratch_scope
from revloom.sources.store import Commit, Store, Table


class LiveJob:
    """Manages the streaming queries that write to one store.

    With a trigger ``interval`` such as ``"1 minute"`` they run until stopped. Without one they process
    all available data and terminate. Either way, a later job on the store resumes from the checkpoints.
    """

    def __init__(self, store: Store, interval: str | None = None):
        self.store = store
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    def run(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, Commit], None],
    ) -> None:
        """Start a query that passes each micro-batch of new or updated rows to ``write_batch``.

        The writes are committed atomically with the batch ID, which makes retries idempotent: a
        batch that Spark replays after a failure is written only if it was not already committed.
        """
        store = self.store

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= store.manifest().batches.get(name, -1):
                # Already committed, but the batch must still be evaluated to update the state store.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_scope(), store.commit() as commit:
                write_batch(batch, commit)
                commit.batches[name] = batch_id

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        checkpoint = f"{store.path}/_streams/{name}"
        self._queries.append(
            writer.trigger(**self._trigger).start(checkpointLocation=checkpoint)
        )

    def keep_current(self, table: Table, stream: DataFrame) -> None:
        """Start a query that upserts the stream's rows into ``table``."""
        self.run(table.name, stream, lambda batch, commit: commit.upsert(table, batch))

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = self._queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries; the next job reprocesses any in-flight batch."""
        for query in self._queries:
            query.stop()
