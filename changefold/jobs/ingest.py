"""Change file ingestion jobs. Jobs that load files first unpack ``change_files`` into an incoming folder."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, max_by

from changefold.functions.keys import record_key
from changefold.operators.keyed import union_all
from changefold.plans import files
from changefold.plans.outcomes import summarize_load_outcomes
from changefold.plans.runs import HISTORY_RUNS
from changefold.quality.suite import FailureCallback, warn
from changefold.schema import (
    AUDIT,
    AUDIT_SCHEMA,
    DIM_ORDER,
    LANDING,
    LANDING_COLUMNS,
    LEDGER,
    MODELS,
    QUARANTINE,
    RAW_LANDING,
    REQUIRED_FIELDS,
    LINEAGE_COLUMNS,
    STATE_COLUMNS,
    STATE_SCHEMA,
)
from changefold.session import checkpoint, create_local_df
from changefold.sinks.warehouse import Warehouse
from changefold.sources.change_files import (
    should_quarantine,
    parse_file_texts,
    cast_to_landing_types,
)
from changefold.sources.incoming import IncomingFolder
from changefold.sources.tables import read_change_files, read_table
from changefold.workflows.adopt import migrate_tables
from changefold.workflows.landing import land_next, rebuild_typed_landing
from changefold.workflows.load import load
from changefold.workflows.marts import count_model_rows
from changefold.workflows.report import publish_sections


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending change files in load order.

    Returns one row per ``*.csv`` file not in the ledger. ``sorts_before_loaded`` flags a file whose name
    sorts before a loaded file, because its duplicates would replace changes that were already applied.
    """
    file_listing = read_change_files(spark, data_dir).drop("file_text")
    return files.build_queue_report(
        file_listing, read_table(spark, data_dir, "load_ledger")
    )


def preview_next_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of loading the next pending file.

    Returns one row per raw record in the file. ``effect`` is ``new``, ``replaces`` (overrides a change from
    a file whose name sorts later), ``redelivered``, ``repeat`` (duplicate within the file) or ``quarantined``.
    """
    return files.preview_next_load(
        read_change_files(spark, data_dir), read_table(spark, data_dir, "load_ledger")
    )


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in change file headers, since missing columns would silently load as null.

    Returns one row per affected file, with its missing and extra columns and whether the expected
    columns are out of order. Column names must match exactly.
    """
    return files.detect_header_drift(read_change_files(spark, data_dir))


def land_next_file(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add the next pending file to the ledger, and rebuild the raw landing table from the ledger.

    Returns that table: all records from the listed files as untrimmed text, with ``is_new`` flagging those
    from the added file. The table is derived from the ledger alone, so a rerun cannot duplicate a file.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    migrate_tables(warehouse, {LEDGER: read_table(spark, data_dir, "load_ledger")})
    landed_file = land_next(
        warehouse, IncomingFolder.unpack(read_table(spark, data_dir, "change_files"))
    )
    landing = warehouse.read(RAW_LANDING)
    return landing.withColumn("is_new", landing.source_file.eqNullSafe(landed_file))


def land_typed_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land all files with their declared types, quarantining records with malformed values.

    Returns the union of the landing and quarantine tables. Malformed values are null in the result, and
    ``bad_fields`` lists their columns. The quarantine table keeps the raw text so it can be corrected.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_typed_landing(
        warehouse, IncomingFolder.unpack(read_table(spark, data_dir, "change_files"))
    )
    live_version = warehouse.live()
    records = union_all(
        [
            live_version.read(LANDING),
            cast_to_landing_types(live_version.read(QUARANTINE)),
        ]
    )
    return records.select(
        record_key().alias("record_key"), *LANDING_COLUMNS, "bad_fields"
    )


def _get_export_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, f"{warehouse.root}/export")


def _load_in_three_runs(
    warehouse: Warehouse, data_dir: str, on_red: FailureCallback
) -> Iterator[int]:
    """Load the files in ``load_ledger``, then the next pending file, then the rest. Yields each run number."""
    incoming = IncomingFolder.unpack(
        read_table(warehouse.spark, data_dir, "change_files")
    )
    run_options = (
        {"among": read_table(warehouse.spark, data_dir, "load_ledger")},
        {"max_files": 1},
        {},
    )
    for run_no, options in enumerate(run_options, start=1):
        result = load(
            warehouse,
            incoming,
            **options,
            export_to=_get_export_warehouse(warehouse),
            blocking=False,
            gzip=True,
        )
        result.checks.tell(on_red)
        yield run_no


def load_queue_end_to_end(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_red: FailureCallback = warn,
) -> DataFrame:
    """Process the entire incoming folder, from raw CSV to exported tables, and return the orders.

    The first run loads the files in ``load_ledger``, the second the next pending file, and the third
    the rest. Runs share only persisted state. Each is validated, audited and exported as gzipped JSON.
    Invalid records are quarantined and check failures are recorded, but neither blocks a run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    list(_load_in_three_runs(warehouse, data_dir, on_red))
    return (
        warehouse.live().read_or_empty(DIM_ORDER, STATE_SCHEMA).select(*STATE_COLUMNS)
    )


def audit_and_export_every_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_red: FailureCallback = warn,
) -> DataFrame:
    """Execute the three runs of ``load_queue_end_to_end``, and return row counts for reconciliation.

    Returns one row per run and model, with the latest audited count and the count read back from the
    export. A run with nothing to load leaves both unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    counts = []
    for run_no in _load_in_three_runs(warehouse, data_dir, on_red):
        audit, export = (
            warehouse.live().read_or_empty(AUDIT, AUDIT_SCHEMA),
            _get_export_warehouse(warehouse).live(),
        )
        audit_counts = dict(
            audit.groupBy("model_name").agg(max_by("row_count", "loaded_at")).collect()
        )
        counts += [
            (
                run_no,
                name,
                audit_counts.get(name, 0),
                export.number and count_model_rows(export, name),
            )
            for name in MODELS
        ]
    return create_local_df(
        spark,
        counts,
        "run_no bigint, model_name string, audit_rows bigint, exported_rows bigint",
    )


def run_history_with_outcomes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the outcome of each load in the ledger without replaying it, and report the last twelve.

    Returns one row per load. Valid records are counted by op, except those ``redelivered`` from a loaded
    file whose name sorts earlier. ``fact_rows`` and ``orders_open`` are totals after the load. The full
    history is saved as ``load_history``, and the report is written to ``report`` in the warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ledger = read_table(spark, data_dir, "load_ledger")
    loaded_files = read_change_files(spark, data_dir).join(
        ledger, "source_file", "left_semi"
    )
    records = cast_to_landing_types(parse_file_texts(loaded_files)).select(
        *LINEAGE_COLUMNS, *REQUIRED_FIELDS, should_quarantine().alias("is_bad")
    )
    history = warehouse.save(
        "load_history",
        summarize_load_outcomes(checkpoint(records).where("not is_bad"), ledger),
    )
    recent_runs = history.orderBy(desc("run_no")).limit(HISTORY_RUNS)
    publish_sections(
        Warehouse(spark, f"{warehouse.root}/report"), {"run_history": recent_runs}
    )
    return history


def check_folder_against_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the incoming folder before a rebuild, and save any issues as ``folder_problems``.

    Returns one row per file with a ``problem``. A ``missing_file`` is in the ledger but not the folder, so the
    landing table cannot be rebuilt. A file without a ``.csv`` extension is ``never_picked_up``. A file with
    records is ``resent`` if it is byte-identical to an ``original_file`` whose name sorts earlier.
    """
    contents = IncomingFolder.unpack(
        read_table(spark, data_dir, "change_files")
    ).contents()
    problems = files.find_folder_problems(
        contents, read_table(spark, data_dir, "load_ledger")
    )
    return Warehouse(spark, warehouse_dir).save("folder_problems", problems)
