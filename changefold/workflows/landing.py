"""Ingest files from the incoming folder into landing tables with lineage columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from changefold.functions.compare import concat_matching_names
from changefold.plans.files import get_next_pending_file
from changefold.schema import (
    LANDING,
    LANDING_COLUMNS,
    QUARANTINE,
    RAW_LANDING,
    LINEAGE_COLUMNS,
)
from changefold.session import cached, create_local_df
from changefold.sinks.warehouse import Transaction, Warehouse
from changefold.sources.change_files import cast_to_landing_types
from changefold.sources.incoming import IncomingFolder
from changefold.workflows.records import read_ledger, record_loads


def land_next(warehouse: Warehouse, incoming: IncomingFolder) -> str | None:
    """Add the next pending file to the ledger, and rebuild the raw landing table from the ledger.

    Returns the file name, or None if no file is pending. The ledger and table are committed
    atomically, so an interrupted run retries the same file.
    """
    draft, files = warehouse.draft(), incoming.files()
    next_file = get_next_pending_file(files.listing(), read_ledger(draft))
    if next_file is not None:
        record_loads(
            draft,
            create_local_df(
                draft.spark,
                [(next_file, 1)],
                "source_file string, queue_position bigint",
            ),
        )
    if next_file is not None or RAW_LANDING not in draft:
        draft.replace(RAW_LANDING, files.records(among=read_ledger(draft)))
        draft.commit()
    return next_file


def rebuild_typed_landing(warehouse: Warehouse, incoming: IncomingFolder) -> None:
    """Rebuild the landing and quarantine tables from all files."""
    draft = warehouse.draft()
    replace_landing(draft, incoming.files().records())
    draft.commit()


def replace_landing(draft: Transaction, records: DataFrame) -> DataFrame:
    """Like :func:`append_landing`, but overwrite the landing and quarantine tables."""
    draft.drop(LANDING)
    draft.drop(QUARANTINE)
    return append_landing(draft, records)


def append_landing(
    draft: Transaction, records: DataFrame, required_fields: Sequence[str] = ()
) -> DataFrame:
    """Cast raw string records to the landing types, and return those appended to the landing table.

    A record that has a malformed value or lacks one of ``required_fields`` is quarantined instead,
    with its raw values and the offending field names in ``bad_fields`` and ``missing_fields``.
    """
    missing_fields = concat_matching_names(
        {name: isnull(f"delivered.{name}") for name in required_fields}
    )
    is_invalid = col("bad_fields").isNotNull() | col("missing_fields").isNotNull()
    typed = cast_to_landing_types(records).withColumn("missing_fields", missing_fields)
    with cached(
        typed.withColumn("delivered", when(is_invalid, col("delivered")))
    ) as flagged:
        landed = draft.append(
            LANDING, flagged.where(~is_invalid).select(*LANDING_COLUMNS)
        )
        draft.append(
            QUARANTINE,
            flagged.where(is_invalid).select(
                *LINEAGE_COLUMNS, "delivered.*", "bad_fields", "missing_fields"
            ),
        )
    return landed
