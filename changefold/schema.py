"""Constants for the order change feed: accepted values, column lists, table names and schemas."""

# Accepted operation codes and order statuses.
INSERT, UPDATE, DELETE = "I", "U", "D"
OPS = (INSERT, UPDATE, DELETE)
STATUSES = ("pending", "paid", "shipped", "cancelled")

# The fields of a change file, in the expected header order, with their landing types.
FIELD_TYPES = {
    "op": "string",
    "order_id": "bigint",
    "customer_id": "bigint",
    "status": "string",
    "amount": "decimal(10,2)",
    "changed_at": "timestamp_ntz",
    "tx_seq": "bigint",
}
CHANGE_FIELDS = tuple(FIELD_TYPES)
# Fields required to apply a change record.
REQUIRED_FIELDS = ("op", "order_id", "tx_seq")

# Source location of a record. Deduplication sorts by these columns to choose which duplicate to apply.
LINEAGE_COLUMNS = ("source_file", "row_num")
LANDING_COLUMNS = (*LINEAGE_COLUMNS, *CHANGE_FIELDS)

# Order attributes in a change record, and the state columns stored for each order.
ORDER_VALUE_COLUMNS = ("customer_id", "status", "amount", "changed_at")
STATE_COLUMNS = (
    "order_id",
    *ORDER_VALUE_COLUMNS,
    "latest_tx_seq",
    "is_deleted",
    "deleted_at",
)

# Published tables, and the marts that are views over them.
DIM_ORDER = "dim_order"
DIM_CUSTOMER = "dim_customer"
FACT = "fact_order_change"
OPEN_ORDERS = "dm_open_orders"
ORDER_AS_OF = "dm_order_as_of"
PUBLISHED_TABLES = (DIM_ORDER, DIM_CUSTOMER, FACT)
MARTS = (OPEN_ORDERS, ORDER_AS_OF)
MODELS = (*PUBLISHED_TABLES, *MARTS)

# Intermediate and metadata tables shared across workflows.
LANDING = "landing"
RAW_LANDING = "raw_landing"
QUARANTINE = "quarantine"
LEDGER = "load_ledger"
CHANGE_LOG = "change_log"
ORDER_STATE = "order_state"
AUDIT = "model_audit"
RUN_LOG = "run_log"
RUN_OUTCOMES = "run_outcomes"
CHECK_FAILURES = "check_failures"

# Actions recorded in the run log.
LOAD_NEXT, RESET = "load_next", "reset"

# Manifest metadata keys (``marks``): the version created by the latest reset, and the redelivered row count.
LAST_RESET = "last_reset"
REDELIVERED_TOTAL = "redelivered_ignored"

LANDING_SCHEMA = "source_file string, row_num bigint, " + ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)
RAW_LANDING_SCHEMA = "source_file string, row_num bigint, " + ", ".join(
    f"{name} string" for name in CHANGE_FIELDS
)
STATE_SCHEMA = (
    "order_id bigint, customer_id bigint, status string, amount decimal(10,2), changed_at timestamp_ntz, "
    "latest_tx_seq bigint, is_deleted boolean, deleted_at timestamp_ntz"
)
PUBLISHED_SCHEMAS = {
    DIM_ORDER: f"order_key decimal(20,0), customer_key decimal(20,0), {STATE_SCHEMA}, published_at timestamp_ntz",
    DIM_CUSTOMER: "customer_key decimal(20,0), customer_id bigint, published_at timestamp_ntz",
    FACT: (
        "tx_seq bigint, order_id bigint, customer_id bigint, op string, status string, amount decimal(10,2), "
        "changed_at timestamp_ntz, source_file string, published_at timestamp_ntz"
    ),
}
LEDGER_SCHEMA = "source_file string, load_no bigint, loaded_at timestamp_ntz"
AUDIT_SCHEMA = (
    "model_name string, row_count bigint, invocation_id string, loaded_at timestamp_ntz"
)
RUN_LOG_SCHEMA = (
    "run_id bigint, run_at timestamp_ntz, run_action string, loaded_file string, passed bigint, "
    "failed bigint, orders_total bigint, orders_open bigint, orders_deleted bigint, "
    "changes_applied bigint, redelivered_ignored bigint"
)
RUN_OUTCOMES_SCHEMA = (
    "run_id bigint, inserts bigint, updates bigint, deletes bigint, other_ops bigint, redelivered bigint, "
    "fact_rows bigint, orders_open bigint"
)
