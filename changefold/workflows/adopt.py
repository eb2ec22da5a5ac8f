"""Initialize a warehouse from the tables of a legacy deployment. Existing tables are left unchanged."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from changefold.operators import ordered
from changefold.plans import models
from changefold.schema import (
    DIM_CUSTOMER,
    DIM_ORDER,
    FACT,
    LANDING,
    LANDING_COLUMNS,
    LEDGER,
    ORDER_STATE,
    STATE_COLUMNS,
)
from changefold.session import run_concurrently
from changefold.sinks.warehouse import Warehouse

# Legacy-to-current schema conversions. Published tables gain surrogate keys and keep their published_at.
_CONVERSIONS = {
    DIM_ORDER: lambda df: models.dim_order(df, col("published_at")),
    DIM_CUSTOMER: lambda df: models.build_dim_customer(df, col("published_at")),
    FACT: lambda df: models.build_fact_order_change(df, col("published_at")),
    ORDER_STATE: lambda df: df.select(*STATE_COLUMNS),
    LANDING: lambda df: df.select(*LANDING_COLUMNS),
    LEDGER: lambda df: df.select(
        "source_file", "load_no", lit(None).cast("timestamp_ntz").alias("loaded_at")
    ),
}


def migrate_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Copy legacy ``tables``, keyed by warehouse table name, in a single commit.

    If a landing table is migrated without a ledger, its files are recorded as loaded in name order.
    """
    draft = warehouse.draft()
    missing = {name: df for name, df in tables.items() if name not in draft}
    if LANDING in missing and LEDGER not in tables and LEDGER not in draft:
        files = missing[LANDING].select("source_file").distinct()
        missing[LEDGER] = ordered.with_global_measures(
            files, ["source_file"], load_no=ordered.row_number()
        )
    if missing:
        copy_tasks = [
            partial(draft.replace, name, _CONVERSIONS[name](df))
            for name, df in missing.items()
        ]
        run_concurrently(warehouse.spark, *copy_tasks)
        draft.commit()
