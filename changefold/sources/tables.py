"""Readers for the jobs' input tables.

A data folder stores each table as ``<name>.parquet``. A warehouse root can also be used as a data folder: its
live tables are read in place of the corresponding inputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changefold.files import escape_glob_path
from changefold.schema import (
    AUDIT,
    AUDIT_SCHEMA,
    DIM_CUSTOMER,
    DIM_ORDER,
    FACT,
    LANDING,
    LANDING_SCHEMA,
    LEDGER,
    PUBLISHED_SCHEMAS,
    RUN_LOG,
    RUN_LOG_SCHEMA,
    STATE_SCHEMA,
)
from changefold.sinks.warehouse import Warehouse
from changefold.sources.change_files import filter_change_files

INPUT_SCHEMAS = {
    "order_changes": LANDING_SCHEMA,
    "change_files": "file_name string, modified_at timestamp_ntz, file_text string",
    "load_ledger": "source_file string, load_no bigint",
    "stored_orders": f"{STATE_SCHEMA}, published_at timestamp_ntz",
    "stored_changes": PUBLISHED_SCHEMAS[FACT],
    "stored_customers": "customer_id bigint, published_at timestamp_ntz",
    "asof_requests": "request_id bigint, order_id bigint, as_of_tx_seq bigint",
    "model_audit": AUDIT_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}
_INPUT_TO_PUBLISHED_TABLE = {
    "stored_orders": DIM_ORDER,
    "stored_customers": DIM_CUSTOMER,
    "stored_changes": FACT,
}
_INPUT_TO_WAREHOUSE_TABLE = {
    "order_changes": LANDING,
    "load_ledger": LEDGER,
    "model_audit": AUDIT,
    "run_log": RUN_LOG,
    **_INPUT_TO_PUBLISHED_TABLE,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    live_version = Warehouse(spark, data_dir).live()
    if (
        name in _INPUT_TO_WAREHOUSE_TABLE
        and _INPUT_TO_WAREHOUSE_TABLE[name] in live_version
    ):
        return live_version.read(_INPUT_TO_WAREHOUSE_TABLE[name]).select(
            StructType.fromDDL(schema).names
        )
    return spark.read.schema(schema).parquet(
        escape_glob_path(f"{data_dir}/{name}.parquet")
    )


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table: one row per delivered record, including redeliveries."""
    return read_table(spark, data_dir, "order_changes")


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three stored tables, keyed by published table name."""
    return {
        published_name: read_table(spark, data_dir, name)
        for name, published_name in _INPUT_TO_PUBLISHED_TABLE.items()
    }


def read_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``*.csv`` files of the archive, deriving ``source_file`` from each file name."""
    files = filter_change_files(read_table(spark, data_dir, "change_files"))
    return files.select("source_file", "file_name", "modified_at", "file_text")
