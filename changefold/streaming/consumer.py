"""Write a stream to a warehouse, committing every micro-batch exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changefold.files import Folder
from changefold.schema import LAST_RESET
from changefold.session import session_settings, shuffle_partitions
from changefold.sinks.warehouse import Transaction, Version, Warehouse

# Metadata keys for the name of a warehouse's consumer and the ID of the last committed micro-batch.
_OWNER_KEY = "consumer"
_LAST_BATCH_KEY = "last_batch"

# Settings for state that grows with the log: RocksDB keeps it on disk, and a commit uploads only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CheckpointMismatchError(RuntimeError):
    """A consumer's checkpoint does not match the tables of its warehouse."""


@dataclass(frozen=True)
class Consumer:
    """A named streaming consumer that keeps the tables of one warehouse up to date.

    ``prepare`` is the transformation that runs in the streaming query: it selects the columns to read, and
    is stateful if it aggregates. ``step`` writes each micro-batch of its output in a transaction. The
    batch ID is committed with the tables, so a micro-batch that Spark replays after a crash is
    detected and skipped. ``settings`` override the session configuration for this query.
    """

    name: str
    step: Callable[[Transaction, DataFrame], object]
    prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(
        self, stream: DataFrame, warehouse: Warehouse, every: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. ``every`` is the trigger interval; without it, run until caught up."""
        live_version = warehouse.live()
        root = warehouse.root
        checkpoint_path = _get_checkpoint_path(live_version)
        if live_version.marks.get(_OWNER_KEY, self.name) != self.name:
            raise ValueError(
                f"{root} is kept by the consumer {live_version.marks[_OWNER_KEY]!r}; {self.name!r} needs its own."
            )
        if _LAST_BATCH_KEY in live_version.marks and not Folder(
            warehouse.spark, root
        ).exists(checkpoint_path):
            raise CheckpointMismatchError(
                f"{root}/{checkpoint_path} is gone, so it is unknown what was consumed. Reset the warehouse."
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            transaction = Warehouse(batch.sparkSession, root).draft()
            if _get_checkpoint_path(transaction) != checkpoint_path:
                raise CheckpointMismatchError(
                    f"{root} was reset while {self.name!r} was running. Start it again."
                )
            if transaction.marks.get(_LAST_BATCH_KEY, -1) >= batch_id:
                # Spark commits a micro-batch to its state store only when the rows are consumed.
                batch.write.format("noop").mode("append").save()
                return
            self.step(transaction, batch)
            transaction.marks |= {_OWNER_KEY: self.name, _LAST_BATCH_KEY: batch_id}
            transaction.commit()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        with session_settings(stream.sparkSession, self.settings):
            return writer.start(checkpointLocation=f"{root}/{checkpoint_path}")

    def run(
        self, stream: DataFrame, warehouse: Warehouse, every: str | None = None
    ) -> None:
        """Like :meth:`start`, but block until the query terminates."""
        spark = stream.sparkSession
        # Cap listing parallelism, or a file stream launches one task per new file just to look it up.
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                shuffle_partitions(spark)
            )
        }
        with session_settings(spark, listing_settings):
            self.start(stream, warehouse, every).awaitTermination()


def _get_checkpoint_path(version: Version) -> str:
    """Return the relative checkpoint path. A reset empties the tables, so it must also start a new checkpoint."""
    return f"_progress/since-version-{version.marks.get(LAST_RESET, 0)}"
