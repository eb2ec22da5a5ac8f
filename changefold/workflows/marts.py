"""Read and export the published models by name.

Marts are views over the published tables unless materialized. The point-in-time mart has one row per file
and order, so it is stored and exported as spans: one row per state, with the range of batches it is valid for.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr

from changefold.operators.as_of import BatchCutoffs
from changefold.plans import models
from changefold.schema import DIM_ORDER, FACT, MODELS, OPEN_ORDERS, ORDER_AS_OF
from changefold.session import run_concurrently
from changefold.sinks.export import SUMMARY_TABLE, get_export_label, export_tables
from changefold.sinks.warehouse import Transaction, Version, Warehouse

_AS_OF_CUTS = "as_of_cuts"
_AS_OF_SPANS = "as_of_spans"
# Metadata key for the row count of the expanded spans. It is set whenever the spans are written.
_AS_OF_ROWS = "as_of_rows"
# Maps each published table to the tables in which its mart may be materialized.
_STORED_MARTS = {DIM_ORDER: (OPEN_ORDERS,), FACT: (_AS_OF_SPANS, _AS_OF_CUTS)}


def as_of_cuts(changes: DataFrame) -> BatchCutoffs:
    """Return the batch cutoffs for a change log's point-in-time mart, reusable for counting, storing and exporting it."""
    return BatchCutoffs(changes, "source_file", "tx_seq")


def _span_row_count() -> Column:
    return expr("zeroifnull(sum(to_cut - from_cut))")


def _build_as_of_tables(
    changes: DataFrame, cuts: BatchCutoffs | None = None
) -> dict[str, DataFrame]:
    cuts = cuts or as_of_cuts(changes)
    return {
        _AS_OF_SPANS: models.build_order_spans(changes, cuts),
        _AS_OF_CUTS: cuts.table.hint("rebalance"),
    }


def store_as_of(
    draft: Transaction, changes: DataFrame, cuts: BatchCutoffs | None = None
) -> None:
    """Materialize a change log's point-in-time mart as spans, so that it can be read without a shuffle."""
    tables = _build_as_of_tables(changes, cuts)
    observation = Observation()
    tables[_AS_OF_SPANS] = tables[_AS_OF_SPANS].observe(
        observation, _span_row_count().alias(_AS_OF_ROWS)
    )
    run_concurrently(
        draft.spark, *(partial(draft.replace, name, df) for name, df in tables.items())
    )
    draft.marks |= observation.get


def read_as_of_tables(version: Version) -> tuple[DataFrame, DataFrame]:
    """Read the span and batch cutoff tables written by :func:`store_as_of`."""
    return version.read(_AS_OF_SPANS), version.read(_AS_OF_CUTS)


def drop_stored_mart(draft: Transaction, table: str) -> None:
    """Revert a published table's materialized mart to a view. Every run that modifies the table must call this."""
    for name in _STORED_MARTS.get(table, ()):
        draft.drop(name)


def read_model(version: Version, name: str) -> DataFrame:
    """Read a mart or table from ``version`` by name."""
    if name in version or name not in (OPEN_ORDERS, ORDER_AS_OF):
        return version.read(name)
    if name == OPEN_ORDERS:
        return models.get_open_orders(version.read(DIM_ORDER))
    if _AS_OF_SPANS in version:
        cuts = BatchCutoffs(version.read(_AS_OF_CUTS), "batch", "cut_seq")
        return models.expand_spans_by_batch(version.read(_AS_OF_SPANS), cuts)
    return models.build_order_as_of(version.read(FACT))


def list_readable_names(version: Version) -> list[str]:
    """Return the names of a version's tables and of the marts that can be derived from them."""
    marts = {DIM_ORDER: OPEN_ORDERS, FACT: ORDER_AS_OF, _AS_OF_SPANS: ORDER_AS_OF}
    return sorted(
        {
            *version.names(),
            *(mart for source, mart in marts.items() if source in version),
        }
    )


def count_model_rows(
    version: Version, name: str, cuts: BatchCutoffs | None = None
) -> int:
    """Return the row count of a mart or table. The point-in-time mart is counted without expanding its rows."""
    if name in version:
        return version.row_count(name)
    if name != ORDER_AS_OF:
        return read_model(version, name).count()
    if _AS_OF_SPANS not in version:
        return (
            models.count_order_as_of_rows(version.read(FACT), cuts)
            if version.row_count(FACT)
            else 0
        )
    if _AS_OF_ROWS in version.marks:
        return version.marks[_AS_OF_ROWS]
    return version.read(_AS_OF_SPANS).select(_span_row_count()).first()[0]


def control_totals(version: Version) -> DataFrame:
    """Compute control totals for all models, counting each span once per batch. The point-in-time mart must be materialized."""
    tables = {name: read_model(version, name) for name in MODELS if name != ORDER_AS_OF}
    spans = version.read(_AS_OF_SPANS).selectExpr("*", "to_cut - from_cut as copies")
    return models.compute_control_totals(tables | {ORDER_AS_OF: spans})


def register_views(
    version: Version, names: Sequence[str] = MODELS, prefix: str = ""
) -> None:
    """Register models as temporary views for use with ``spark.sql`` and ``spark.table``."""
    for name in names:
        read_model(version, name).createOrReplaceTempView(prefix + name)


def export_models(
    version: Version,
    target: Warehouse,
    names: Sequence[str] = MODELS,
    gzip: bool = False,
    cuts: BatchCutoffs | None = None,
) -> DataFrame:
    """Export models as JSON, unless ``target`` already contains the same export, and return its control totals.

    Use :func:`read_model` to read any model back from the export in full. Pass ``cuts`` to reuse the
    :func:`as_of_cuts` of the version's fact table, if already computed.
    """
    label = f"version {version.number} of {version.warehouse.root}: {', '.join(names)}"
    if get_export_label(target) == label:
        return target.read(SUMMARY_TABLE)
    tables = {name: read_model(version, name) for name in names if name != ORDER_AS_OF}
    if ORDER_AS_OF in names:
        stored = {
            name: version.read(name) for name in _STORED_MARTS[FACT] if name in version
        }
        tables |= stored or _build_as_of_tables(version.read(FACT), cuts)
    return export_tables(
        tables,
        target,
        label,
        gzip,
        marks={_AS_OF_SPANS: {_AS_OF_ROWS: _span_row_count()}},
    )
