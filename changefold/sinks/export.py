"""JSON exports for downstream consumers, validated for completeness before they replace the previous export.

Each export is a small standalone warehouse whose latest manifest lists one JSON folder per table.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, xxhash64, zeroifnull

from changefold.functions.measures import MONEY_TOTAL_TYPE
from changefold.session import run_concurrently, create_local_df
from changefold.sinks.warehouse import Transaction, Warehouse

SUMMARY_TABLE = "summary"
_SUMMARY_SCHEMA = f"table_name string, row_count bigint, amount_sum {MONEY_TOTAL_TYPE}, last_changed_at timestamp_ntz"
_LABEL, _EXPORTED_IN = "label", "exported_in"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class ExportError(RuntimeError):
    """Raised when the target is not an export or the written files do not match the source rows."""


def get_export_label(target: Warehouse) -> str | None:
    """Return the ``label`` of the latest export, if any."""
    return target.live().marks.get(_LABEL)


def export_tables(
    tables: Mapping[str, DataFrame],
    target: Warehouse,
    label: str | None = None,
    gzip: bool = False,
    marks: Mapping[str, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Export each table in full as JSON Lines, optionally gzipped, and return a summary of control totals.

    The totals are computed from the written files. Raises :class:`ExportError`, leaving the previous
    export in place, if their row count or checksum differs from the source. An export overwrites
    all tables in its target, so a target containing anything other than an export is rejected.

    ``marks`` defines extra aggregates per table, which are computed in the same scan and stored in the manifest.
    """
    draft = target.draft()
    if draft.base.number and draft.marks.get(_EXPORTED_IN) != draft.base.number:
        raise ExportError(
            f"{target.root} holds tables that no export wrote. Give the export a folder of its own."
        )
    if gzip:
        draft.write_options = _GZIP_OPTIONS
    draft.marks = {_LABEL: label, _EXPORTED_IN: draft.number}
    export_actions = (
        partial(_export_table, draft, name, df, (marks or {}).get(name, {}))
        for name, df in tables.items()
    )
    totals = run_concurrently(target.spark, *export_actions)
    summary_df = create_local_df(
        target.spark,
        [
            (name, row.row_count, row.amount_sum, row.last_changed_at)
            for name, row in zip(tables, totals, strict=True)
        ],
        _SUMMARY_SCHEMA,
    )
    written_df = draft.replace(
        SUMMARY_TABLE, summary_df.coalesce(1), file_format="json"
    )
    for name in set(draft.names()) - {*tables, SUMMARY_TABLE}:
        draft.drop(name)
    draft.commit()
    return written_df


def _export_table(
    draft: Transaction, name: str, rows: DataFrame, marks: Mapping[str, Column]
) -> Row:
    def get_column_or_null(column: str) -> Column:
        return col(column) if column in rows.columns else lit(None)

    # Use only 20 bits of each row hash so that trillions of rows can be summed without overflow.
    checksum = zeroifnull(F.sum(shiftright(xxhash64(*rows.columns), 44)))
    validation_metrics = [count("*").alias("row_count"), checksum.alias("checksum")]
    source_observation = Observation()
    exported_df = draft.replace(
        name, rows.observe(source_observation, *validation_metrics), file_format="json"
    )
    totals = exported_df.agg(
        *validation_metrics,
        F.sum(get_column_or_null("amount")).cast(MONEY_TOTAL_TYPE).alias("amount_sum"),
        F.max(get_column_or_null("changed_at")).alias("last_changed_at"),
        *(aggregate.alias(metadata_key) for metadata_key, aggregate in marks.items()),
    ).first()
    if any(totals[metric] != value for metric, value in source_observation.get.items()):
        raise ExportError(
            f"The export of {name} reads back as {totals}, but {source_observation.get} was written."
        )
    draft.marks.update({metadata_key: totals[metadata_key] for metadata_key in marks})
    return totals
