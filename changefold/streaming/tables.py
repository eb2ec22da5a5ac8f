"""Consumers that maintain the core tables. They accept deliveries in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from changefold.quality.suite import ChecksFailedError
from changefold.schema import (
    CHANGE_LOG,
    LANDING_COLUMNS,
    ORDER_STATE,
    PUBLISHED_TABLES,
    RAW_LANDING,
)
from changefold.sinks.warehouse import Transaction
from changefold.sources.incoming import IncomingFolder
from changefold.streaming.consumer import LARGE_STATE_SETTINGS, Consumer
from changefold.workflows.incremental import (
    upsert_dimensions,
    upsert_orders,
    upsert_fact,
    upsert_change_log,
)
from changefold.workflows.load import CheckScope, load_into
from changefold.workflows.records import commit_run, record_audit

COUNTED_CHANGE_LOG = "counted_change_log"


def make_landing_consumer(incoming: IncomingFolder) -> Consumer:
    """Create a consumer that appends the records of each file in ``incoming.arrivals()`` to the raw landing table."""

    def land_files(draft: Transaction, new_files: DataFrame) -> None:
        draft.append(RAW_LANDING, incoming.files_of(new_files).records())

    return Consumer("land_files", land_files)


def make_load_consumer(
    incoming: IncomingFolder, checks: CheckScope = CheckScope.TOUCHED
) -> Consumer:
    """Create a consumer that loads the files in ``incoming.arrivals()`` and stops if a load fails its checks."""

    def load_files(draft: Transaction, new_files: DataFrame) -> None:
        report = load_into(draft, incoming.files_of(new_files), checks=checks).checks
        if not report.passed:
            commit_run(draft, report)
            raise ChecksFailedError(str(report))

    return Consumer("load_files", load_files)


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``tx_seq`` using min and count, which, unlike ``dropDuplicates``, don't depend on arrival order."""
    record = struct(*(name for name in LANDING_COLUMNS if name != "tx_seq"))
    return deliveries.groupBy("tx_seq").agg(
        F.min(record).alias("earliest"), count("*").alias("deliveries")
    )


def _upsert_counted_changes(draft: Transaction, updated: DataFrame) -> None:
    draft.upsert(
        COUNTED_CHANGE_LOG,
        updated.select("earliest.*", "tx_seq", "deliveries"),
        "tx_seq",
    )


def advance_state(
    draft: Transaction, deliveries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Update the change log and order states, and return the affected states before and after the update."""
    return upsert_orders(
        draft, ORDER_STATE, upsert_change_log(draft, CHANGE_LOG, deliveries)
    )


def _publish_batch(draft: Transaction, deliveries: DataFrame) -> None:
    upsert_dimensions(draft, upsert_fact(draft, deliveries))
    record_audit(draft, {name: draft.row_count(name) for name in PUBLISHED_TABLES})


DEDUPE_CONSUMER = Consumer(
    "dedupe",
    _upsert_counted_changes,
    prepare=_deduplicate_deliveries,
    settings=LARGE_STATE_SETTINGS,
)
"""Maintains ``counted_change_log``: each change's earliest landing record and its ``deliveries`` count."""

ORDER_STATE_CONSUMER = Consumer("order_state", advance_state)
"""Maintains ``order_state``. A late-arriving duplicate with earlier lineage retracts the change it supersedes."""

PUBLISH_CONSUMER = Consumer("publish", _publish_batch)
"""Maintains both dimensions, the fact table and their audit. A source file must not be split across micro-batches."""
