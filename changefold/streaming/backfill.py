"""Stream a folder of landed rows, and backfill a consumer from a landing table.

A backfill copies no rows. It writes notifications for the table's new source files to the warehouse's ``_feed``
folder. Spark streams the notifications and joins them with the table, and they are retained as a delivery log.
"""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    least,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from changefold.files import Folder, escape_glob_path
from changefold.operators import ordered
from changefold.operators.keyed import broadcast_if_small
from changefold.schema import LANDING_SCHEMA
from changefold.session import (
    MAX_BACKFILL_BATCH_ROWS,
    checkpoint,
    create_local_df,
    get_setting,
    scale_partitions_for,
)
from changefold.sinks.warehouse import Version, Warehouse
from changefold.sources.incoming import NO_AGE_LIMIT
from changefold.streaming.consumer import Consumer

# Even a small backlog is split into several batches, so that an interruption loses only part of the work.
MIN_BACKFILL_BATCHES = 3
_NOTIFICATION_SCHEMA = (
    "source_file string, first_row bigint, last_row bigint, rows bigint"
)


class SourceTableChangedError(RuntimeError):
    """Rows already delivered to a consumer no longer match the source table."""


def read_feed(
    spark: SparkSession, path: str, schema: StructType | str = LANDING_SCHEMA
) -> DataFrame:
    """Stream Parquet files from a folder recursively.

    A micro-batch reads all new files. To deliver a source file atomically, write its parts to a hidden
    subfolder, whose name starts with ``_``, then rename the subfolder.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_AGE_LIMIT)
    return reader.parquet(escape_glob_path(path), recursiveFileLookup=True)


class NotificationFeed:
    """A folder of source file notifications for a warehouse's consumer."""

    def __init__(self, warehouse: Warehouse, schema: StructType | str) -> None:
        self._spark = warehouse.spark
        self._schema = schema
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/_feed")
        self.is_new = not self._folder.names("instalment-*", last=1)

    def entries(self) -> DataFrame:
        """Return all notifications published by earlier runs."""
        if self.is_new:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            escape_glob_path(self._folder.path), recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Read the notifications as a stream."""
        return read_feed(self._spark, self._folder.path, self._schema)

    def post(
        self,
        notifications: DataFrame,
        order_by: str,
        row_count: Column,
        reverse: bool = False,
    ) -> Iterator[tuple[Column, int]]:
        """Publish notifications in batches by ``order_by``. After each, yield a predicate they match, and their count.

        Each notification covers ``row_count`` rows. A batch exceeds the session's row limit by at most one notification.
        """
        preceding_rows = ordered.total(row_count, ordered.PRECEDING_FRAME)
        total_rows = ordered.total(row_count, ordered.UNBOUNDED_FRAME)
        with_totals = ordered.with_global_measures(
            notifications, [order_by], _before=preceding_rows, _all=total_rows
        )
        batch_size = least(
            ceil(col("_all") / MIN_BACKFILL_BATCHES),
            lit(get_setting(self._spark, MAX_BACKFILL_BATCH_ROWS)),
        )
        batched = checkpoint(
            with_totals.select(
                *notifications.columns,
                floor(zeroifnull("_before") / batch_size).alias("step"),
            )
        )
        staging_dir = self._folder.hidden_name()
        batched.write.parquet(f"{self._folder.path}/{staging_dir}", partitionBy="step")

        batches = (
            batched.groupBy("step")
            .agg(F.min("source_file"), F.max("source_file"), F.count("*"))
            .collect()
        )
        for batch_index, first_file, last_file, count in sorted(
            batches, reverse=reverse
        ):
            self._folder.rename(
                f"{staging_dir}/step={batch_index}", f"instalment-{uuid.uuid4().hex}"
            )
            yield col("source_file").between(first_file, last_file), count
        if self.is_new and not batches:
            # An empty micro-batch lets the consumer create its tables.
            self.entries().write.parquet(
                f"{self._folder.path}/instalment-{uuid.uuid4().hex}"
            )
            yield lit(True), 0


def backfill(
    landing: DataFrame,
    consumer: Consumer,
    warehouse: Warehouse,
    newest_first: bool = False,
) -> Version:
    """Deliver the unprocessed rows of ``landing`` to a consumer in whole files, and return the resulting version.

    The consumer is started for every batch and stops when it has caught up, so each run resumes from the
    checkpoint. Rows appended to a known file are delivered too. If a known file has gained or lost any
    other rows, :class:`SourceTableChangedError` is raised.
    """
    feed = NotificationFeed(warehouse, _NOTIFICATION_SCHEMA)
    row_count = landing.count()

    def run_consumer(file_filter: Column, file_count: int) -> None:
        joined = landing.where(file_filter).join(
            broadcast_if_small(feed.stream(), file_count), "source_file"
        )
        deliveries = joined.where("row_num between first_row and last_row").select(
            *landing.columns
        )
        with scale_partitions_for(landing.sparkSession, row_count):
            consumer.run(deliveries, warehouse)

    known_file_count = 0 if feed.is_new else feed.entries().count()
    if not feed.is_new:
        run_consumer(lit(True), known_file_count)
    new_files = _find_new_files(landing, feed.entries(), known_file_count)
    for batch in feed.post(new_files, "source_file", col("rows"), reverse=newest_first):
        run_consumer(*batch)
    return warehouse.live()


def _find_new_files(
    landing: DataFrame, notifications: DataFrame, known_file_count: int
) -> DataFrame:
    known_files = notifications.groupBy("source_file").agg(
        F.max("last_row").alias("known_row"), F.sum("rows").alias("known")
    )
    new_row_num = when(col("row_num") <= col("known_row"), None).otherwise(
        col("row_num")
    )
    by_file = landing.join(
        broadcast_if_small(known_files, known_file_count), "source_file", "left"
    ).groupBy("source_file")
    file_stats = by_file.agg(
        F.min(new_row_num).alias("first_row"),
        F.max(new_row_num).alias("last_row"),
        F.count(new_row_num).alias("rows"),
        (count_if(new_row_num.isNull()) != F.max("known")).alias("altered"),
    )
    if known_file_count and (
        changed_file := (file_stats := checkpoint(file_stats)).where("altered").first()
    ):
        raise SourceTableChangedError(
            f"The delivered rows of {changed_file.source_file!r} have changed. Use a new warehouse."
        )
    return file_stats.where("rows > 0").drop("altered")
