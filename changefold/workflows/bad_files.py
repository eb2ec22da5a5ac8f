"""Handle a file that fails data quality checks, either by stopping before it or by excluding it from the feed."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from changefold.operators.keyed import broadcast_if_small
from changefold.plans import models
from changefold.plans.log import deduplicate_changes
from changefold.quality import rules
from changefold.schema import ORDER_STATE
from changefold.session import scale_partitions_for
from changefold.sinks.warehouse import Warehouse
from changefold.workflows.build import build

log = logging.getLogger(__name__)

BLOCKING_ROWS = "blocking_rows"
WITHDRAWN_FILES = "withdrawn_files"


@dataclass(frozen=True)
class PublishResult:
    """The last file published, the first file that failed its checks, and the number of blocking rows."""

    published_through: str | None
    red_file: str | None
    blocking_rows: int


def publish_until_check_failure(
    warehouse: Warehouse, landing: DataFrame
) -> PublishResult:
    """Publish the longest prefix of files, in name order, whose build passes its checks.

    A later file cannot supersede a change from an earlier one, so a row that fails one build fails all
    later builds. A single pass therefore finds the first failing file, and only one build is needed.
    The rows that cause the failure are saved to the ``blocking_rows`` table.
    """
    source_file = col("source_file")
    with scale_partitions_for(warehouse.spark, landing.count()):
        blocking_rows = warehouse.save(
            BLOCKING_ROWS, rules.find_first_blocking_rows(landing)
        )
    first_failed_file, blocking_count = blocking_rows.agg(
        F.min(source_file), count("*")
    ).first()
    if first_failed_file is not None:
        log.warning(
            "%s and later files are held back by %d rows, see %s.",
            first_failed_file,
            blocking_count,
            BLOCKING_ROWS,
        )

    valid_rows = (
        landing
        if first_failed_file is None
        else landing.where(source_file < first_failed_file)
    )
    last_valid_file = valid_rows.agg(F.max(source_file)).first()[0]
    is_published = last_valid_file is not None and build(warehouse, valid_rows).is_live
    return PublishResult(
        last_valid_file if is_published else None, first_failed_file, blocking_count
    )


def rebuild_without_bad_files(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Record the files that fail staging, and rebuild the order table without them.

    A duplicate in another file may replace an excluded change. Returns the new order table.
    """
    draft = warehouse.draft()
    invalid_files = draft.replace(
        WITHDRAWN_FILES,
        rules.find_invalid_files(landing).withColumn("withdrawn_at", draft.run_time),
    )
    valid_rows = landing.join(
        broadcast_if_small(invalid_files, draft.row_count(WITHDRAWN_FILES)),
        "source_file",
        "left_anti",
    )
    states = draft.replace(
        ORDER_STATE, models.build_order_states(deduplicate_changes(valid_rows))
    )
    draft.commit()
    return states
