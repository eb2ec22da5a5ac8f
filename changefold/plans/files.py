"""Pre-load checks and reports for change files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    concat,
    isnotnull,
    lit,
    min_by,
    sha2,
    size,
    when,
)

from changefold.functions import csv
from changefold.functions.compare import is_true
from changefold.operators import ordered
from changefold.operators.keyed import broadcast_if_small, union_all
from changefold.operators.lookup import BatchKeyFilter
from changefold.schema import CHANGE_FIELDS, LINEAGE_COLUMNS
from changefold.session import checkpoint
from changefold.sources.change_files import (
    SUFFIX,
    should_quarantine,
    parse_file_texts,
    cast_to_landing_types,
)


def get_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the change files not yet in the ledger, with a ``queue_position`` ordered by ``file_name``."""
    pending_files = files.join(ledger, "source_file", "left_anti")
    return (
        ordered.build_window(pending_files, [], ["file_name"], like=files)
        .calculate(queue_position=ordered.row_number())
        .rows()
    )


def get_next_pending_file(files: DataFrame, ledger: DataFrame) -> str | None:
    """Return the first ``source_file`` in :func:`get_pending_files` order, or None if nothing is pending."""
    return (
        files.join(ledger, "source_file", "left_anti")
        .agg(min_by("source_file", "file_name"))
        .first()[0]
    )


def build_queue_report(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report pending files for operators. A file that sorts before a loaded one may replace applied changes."""
    last_loaded = ledger.agg(F.max("source_file")).scalar()
    return (
        get_pending_files(files, ledger)
        .drop("file_name")
        .withColumns(
            {
                "is_next": col("queue_position") == 1,
                "sorts_before_loaded": is_true(col("source_file") < last_loaded),
            }
        )
    )


def find_applied_files(
    files: DataFrame, ledger: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the ``applied_file`` for each ``tx_seq`` in ``incoming`` that already occurs in a loaded file.

    Loaded files are parsed without repartitioning, and only the matching records are shuffled.
    """
    loaded_files = files.join(
        broadcast_if_small(ledger, ledger.count()), "source_file", "left_semi"
    )
    matches = BatchKeyFilter(incoming, "tx_seq").rows_among(
        cast_to_landing_types(parse_file_texts(loaded_files, spread=False))
    )
    return matches.groupBy("tx_seq").agg(
        F.min(when(~should_quarantine(), col("source_file"))).alias("applied_file")
    )


def preview_next_load(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the records of the next pending file, with the ``effect`` that loading each would have."""
    next_file = files.where(col("source_file") == get_next_pending_file(files, ledger))
    incoming = checkpoint(cast_to_landing_types(parse_file_texts(next_file)))
    is_invalid = should_quarantine()

    # Applied changes have a null row_num, so they sort first and propagate applied_file to incoming duplicates.
    combined = checkpoint(
        union_all([incoming, find_applied_files(files, ledger, incoming)])
    )
    annotated = ordered.build_window(combined, ["tx_seq"], ["row_num"]).calculate(
        loaded_from=ordered.lowest("applied_file"),
        offered_before=ordered.highest(~is_invalid, ordered.PRECEDING_FRAME),
    )
    effect = (
        when(is_invalid, "quarantined")
        .when(col("loaded_from") < col("source_file"), "redelivered")
        .when(col("offered_before"), "repeat")
        .when(isnotnull("loaded_from"), "replaces")
        .otherwise("new")
    )
    return (
        annotated.rows()
        .where("row_num is not null")
        .select(*LINEAGE_COLUMNS, "delivered.*", effect.alias("effect"))
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return files whose header differs from the expected one, reporting missing, extra and reordered columns."""
    expected = lit(list(CHANGE_FIELDS))
    actual = col("names")
    headers = files.select(
        "source_file",
        csv.parse_header(csv.extract_header(col("file_text"))).alias("names"),
    )
    column_diffs = {
        "missing_columns": array_except(expected, actual),
        "extra_columns": F.filter(actual, lambda name: ~name.isin(*CHANGE_FIELDS)),
    }
    return headers.where(actual != expected).select(
        "source_file",
        *(
            when(size(diff) > 0, array_join(diff, ",")).alias(name)
            for name, diff in column_diffs.items()
        ),
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "reordered"
        ),
    )


def find_folder_problems(contents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find files that are in the ledger but not the folder, lack the required suffix, or duplicate another file."""
    file_name = col("file_name")
    file_text = col("file_text")
    has_records = file_name.endswith(SUFFIX) & file_text.rlike(r"\n(?!\r?\n|\z)")
    file_digests = checkpoint(
        contents.select(
            file_name, when(has_records, sha2(file_text, 256)).alias("digest")
        )
    )
    originals = checkpoint(
        file_digests.dropna()
        .groupBy("digest")
        .agg(F.min(file_name).alias("original_file"))
    )
    loaded_files = ledger.select(
        concat("source_file", lit(SUFFIX)).alias("file_name"), "load_no"
    )
    duplicates = file_digests.join(originals, "digest").where(
        "original_file < file_name"
    )
    files_by_problem = {
        "missing_file": loaded_files.join(file_digests, "file_name", "left_anti"),
        "never_picked_up": file_digests.where(~file_name.endswith(SUFFIX)),
        "resent": duplicates.join(loaded_files, "file_name", "left"),
    }
    problems = union_all(
        df.withColumn("problem", lit(problem))
        for problem, df in files_by_problem.items()
    )
    return problems.select("file_name", "problem", "original_file", "load_no")
