"""Update stored tables incrementally from new deliveries, with the same result as a full rebuild.

Each step looks up only the keys affected by the deliveries, and writes only the key ranges that
contain them. Batch loads and streaming consumers share these steps.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from changefold.operators.bitsets import bitset_contains, pack_bitset
from changefold.operators.dedupe import dedupe_changes
from changefold.operators.keyed import fits_broadcast, union_all, anti_join
from changefold.operators.lookup import BatchKeyFilter
from changefold.plans import models
from changefold.schema import (
    CHANGE_FIELDS,
    DIM_CUSTOMER,
    DIM_ORDER,
    FACT,
    LINEAGE_COLUMNS,
)
from changefold.session import checkpoint, run_concurrently
from changefold.sinks.warehouse import Transaction, Plan, Version
from changefold.workflows.marts import drop_stored_mart


@dataclass(frozen=True)
class LogUpdate:
    """The result of upserting deliveries into the change log ``table``."""

    table: str
    added: DataFrame
    """The newly applied changes."""
    displaced: DataFrame | None = None
    """Stored changes superseded by a duplicate with earlier lineage, if any."""
    withdrawn: DataFrame | None = None
    """Retracted changes: the superseded ones whose payload differs from their replacement's, if any."""


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _is_broadcastable(version: Version, table: str) -> bool:
    return fits_broadcast(version.spark, version.row_count(table))


def _read_for_batch_keys(
    version: Version, table: str, key: str, batch: DataFrame
) -> DataFrame:
    """Read the stored rows for every ``key`` in ``batch``. The result may include other rows too."""
    return version.read(
        table,
        (
            _identity
            if _is_broadcastable(version, table)
            else BatchKeyFilter(batch, key).rows_near
        ),
    )


def upsert_change_log(
    draft: Transaction, table: str, deliveries: DataFrame, transform: Plan = _identity
) -> LogUpdate:
    """Upsert ``deliveries``, which may arrive in any order, into the change log ``table``.

    ``transform`` maps applied changes to the table's schema. If it drops ``row_num``, a source file
    must not be split across calls.
    """
    if not draft.row_count(table):
        return LogUpdate(
            table,
            draft.append(
                table, transform(dedupe_changes(deliveries, "tx_seq", LINEAGE_COLUMNS))
            ),
        )

    added, may_supersede = run_concurrently(
        draft.spark,
        lambda: draft.append(
            table,
            transform(_get_new_or_earlier_deliveries(draft.base, table, deliveries)),
        ),
        lambda: _may_supersede_stored(draft.base, table, deliveries),
    )
    if not may_supersede:
        return LogUpdate(table, added)
    superseded = checkpoint(
        draft.base.read(table, BatchKeyFilter(added, "tx_seq").rows_of)
    )
    if superseded.isEmpty():
        return LogUpdate(table, added)
    lineage_columns = [name for name in LINEAGE_COLUMNS if name in added.columns]
    draft.rewrite(
        table,
        "tx_seq",
        superseded,
        lambda candidates: dedupe_changes(candidates, "tx_seq", lineage_columns),
    )
    replacements = added.join(
        pack_bitset(superseded, "tx_seq"), bitset_contains("tx_seq"), "left_semi"
    )
    retracted = checkpoint(anti_join(superseded, replacements, CHANGE_FIELDS))
    return LogUpdate(
        table, added, superseded, None if retracted.isEmpty() else retracted
    )


def _get_new_or_earlier_deliveries(
    version: Version, table: str, deliveries: DataFrame
) -> DataFrame:
    """Return deliveries that are new or precede the stored change, comparing lineage in the deduplication shuffle."""
    stored = _read_for_batch_keys(version, table, "tx_seq", deliveries)
    row_num = col("row_num") if "row_num" in stored.columns else lit(0).alias("row_num")
    stored_lineage = stored.select(
        "tx_seq", "source_file", row_num, lit(True).alias("is_stored")
    )
    earliest = dedupe_changes(
        union_all([deliveries, stored_lineage]),
        "tx_seq",
        [*LINEAGE_COLUMNS, "is_stored"],
    )
    return earliest.where("is_stored is null").drop("is_stored")


def _may_supersede_stored(version: Version, table: str, deliveries: DataFrame) -> bool:
    """Return whether any delivery could supersede a stored change.

    Files usually arrive in name order, in which case Parquet statistics answer this without reading any rows.
    """
    first_file = deliveries.agg(F.min("source_file")).first()[0]
    return not version.read(
        table, lambda change_log: change_log.where(col("source_file") >= first_file)
    ).isEmpty()


def upsert_orders(
    draft: Transaction, table: str, update: LogUpdate, transform: Plan = _identity
) -> tuple[DataFrame, DataFrame]:
    """Apply ``update`` to the order table ``table``, and return the affected rows before and after.

    New changes are merged into the stored state. A merge cannot be reversed, so an order with a
    retracted change is replayed from the log, and deleted if none of its changes remain.
    ``transform`` maps order states to the table's schema.
    """
    affected, changes = update.added, update.added
    if update.withdrawn is not None:
        affected = affected.unionByName(update.withdrawn)
        changes = changes.unionByName(
            draft.read(
                update.table, BatchKeyFilter(update.withdrawn, "order_id").rows_of
            )
        )
    new_states = models.changes_to_order_states(changes)

    def merge_new_states(stored: DataFrame) -> DataFrame:
        if update.withdrawn is not None:
            stored = anti_join(
                stored, update.withdrawn.select("order_id").distinct(), ["order_id"]
            )
        return transform(models.merge_order_states(union_all([new_states, stored])))

    if draft.row_count(table):
        return draft.rewrite(table, "order_id", affected, merge_new_states)
    after = draft.append(table, transform(models.merge_order_states(new_states)))
    return after.limit(0), after


def _update_customers(draft: Transaction, update: LogUpdate) -> None:
    """Insert new customers, and delete those referenced only by retracted changes."""
    key = "customer_id"
    new_customers = models.get_distinct_customers(update.added)
    if draft.row_count(DIM_CUSTOMER):
        new_customers = anti_join(
            new_customers,
            _read_for_batch_keys(draft.base, DIM_CUSTOMER, key, update.added),
            [key],
        )
        if update.withdrawn is not None:
            referenced = pack_bitset(
                draft.read(update.table, BatchKeyFilter(update.withdrawn, key).rows_of),
                key,
            )
            draft.rewrite(
                DIM_CUSTOMER,
                key,
                update.withdrawn,
                lambda rows: rows.join(referenced, bitset_contains(key), "semi"),
            )
    draft.append(DIM_CUSTOMER, models.build_dim_customer(new_customers, draft.run_time))


def upsert_fact(draft: Transaction, landed: DataFrame) -> LogUpdate:
    """Upsert the change fact table from newly landed files, which must be complete but may arrive in any order."""
    drop_stored_mart(draft, FACT)
    return upsert_change_log(
        draft,
        FACT,
        landed,
        lambda changes: models.build_fact_order_change(changes, draft.run_time),
    )


def upsert_dimensions(draft: Transaction, update: LogUpdate) -> None:
    """Upsert the order and customer dimensions after :func:`upsert_fact`."""
    drop_stored_mart(draft, DIM_ORDER)
    run_concurrently(
        draft.spark,
        lambda: upsert_orders(
            draft,
            DIM_ORDER,
            update,
            lambda states: models.dim_order(states, draft.run_time),
        ),
        lambda: _update_customers(draft, update),
    )
