"""Parse change files into records with lineage columns, and cast those to typed landing rows.

The first line of a file is its header. Fields are matched by exact name, using the last occurrence of
a duplicate name; a missing or empty field is null, and unknown fields are dropped. Empty lines
after the header are skipped, and ``row_num`` numbers the remaining records from 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    floor,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from changefold.functions import csv
from changefold.functions.compare import any_of, is_true, concat_matching_names
from changefold.functions.typed import parse_strict
from changefold.operators import ordered
from changefold.operators.keyed import broadcast_if_small
from changefold.schema import (
    CHANGE_FIELDS,
    FIELD_TYPES,
    REQUIRED_FIELDS,
    LINEAGE_COLUMNS,
)
from changefold.session import checkpoint

SUFFIX = ".csv"
# A longer record is assumed to be caused by an unbalanced quote, and fails the run.
MAX_RECORD_BYTES = 32 << 20
_RECORDS_PER_CHUNK = 16_384


def filter_change_files(files: DataFrame) -> DataFrame:
    """Keep the rows whose ``file_name`` ends in ``.csv``, adding the name without the suffix as ``source_file``."""
    file_name = col("file_name")
    return files.where(file_name.endswith(SUFFIX)).withColumn(
        "source_file", left(file_name, length(file_name) - len(SUFFIX))
    )


def parse_file_texts(files: DataFrame, spread: bool = True) -> DataFrame:
    """Parse files, given as ``source_file`` and ``file_text``, into records with string fields.

    With ``spread``, records are repartitioned in chunks before their fields are parsed. This distributes a large
    file across tasks, and combines many small ones into reasonably sized output files.
    """
    with_header = files.withColumn(
        "names",
        csv.parse_header(
            _enforce_max_record_size(csv.extract_header(col("file_text")))
        ),
    )
    indexed = with_header.select("source_file", "file_text", _field_indexes())
    records = indexed.select(
        "source_file",
        "indexes",
        posexplode(csv.extract_data_records(col("file_text"))).alias(
            "skipped", "record"
        ),
    ).withColumn("record", _enforce_max_record_size(col("record")))
    if spread:
        records = records.repartition(
            "source_file", floor(col("skipped") / _RECORDS_PER_CHUNK)
        )
    return _extract_fields(records.withColumn("row_num", col("skipped") + 1))


def _enforce_max_record_size(
    value: Column, record_bytes: Column | None = None
) -> Column:
    """Return ``value``, failing the query if its size (or ``record_bytes``, if given) exceeds the limit."""
    too_long = (
        octet_length(value) if record_bytes is None else record_bytes
    ) > MAX_RECORD_BYTES
    error_message = concat(
        "source_file",
        lit(f" has a record of over {MAX_RECORD_BYTES} bytes. Check its quotes."),
    )
    return when(too_long, raise_error(error_message)).otherwise(value)


def _with_quote_state(lines: DataFrame) -> tuple[ordered.SegmentedWindow, Column]:
    """Return an ordered window over each file's lines, and a predicate for lines that start inside quotes.

    Each line's end state is computed for both possible start states. A line either preserves, toggles or
    resets the quote state. Its start state is thus the state at the last reset, inverted for every toggle since.
    """
    line = col("line")
    end_states = {
        "from_outside": csv.ends_in_quotes(line, False),
        "from_inside": csv.ends_in_quotes(line, True),
    }
    toggle_flag = expr("int(from_outside and not from_inside)")
    reset_state = expr(
        "if(from_outside = from_inside, struct(place, int(from_outside) + flips as state), null)"
    )
    file_window = (
        ordered.build_window(
            checkpoint(lines.withColumns(end_states)), ["source_file"], ["place"]
        )
        .checkpointed()
        .calculate(
            flips=ordered.total(toggle_flag),
            last_quote=ordered.highest(
                when(line.contains('"'), col("place")), ordered.UNBOUNDED_FRAME
            ),
            line_num=ordered.row_number(),
        )
        .calculate(settled=ordered.highest(reset_state, ordered.PRECEDING_FRAME))
    )
    state = zeroifnull("settled.state") + col("flips") - toggle_flag
    return file_window, (state % 2 == 1) & (col("place") <= col("last_quote"))


def parse_file_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_file_texts`, but parse large files from their lines so that no task holds a whole file.

    ``lines`` has ``source_file``, ``line`` without its LF, and ``place``, the sort key within a
    file. A line that starts inside quotes continues the previous record.
    """
    file_window, is_continuation = _with_quote_state(lines)
    line = col("line")
    is_first = col("line_num") == 1
    flagged = file_window.rows().where(is_first | is_continuation | ~csv.is_blank(line))
    flagged = checkpoint(
        flagged.select(
            "source_file", "line_num", "line", is_continuation.alias("continues")
        )
    )
    numbered = checkpoint(
        ordered.build_window(flagged, ["source_file"], ["line_num"])
        .calculate(
            row_num=ordered.total((~col("continues") & ~is_first).cast("int")),
            after=ordered.lead("continues"),
        )
        .rows()
    )
    is_multiline = col("continues") | is_true("after.continues")
    # Validate record sizes before collecting their lines, so that no task buffers an oversized record.
    record_sizes = (
        numbered.where(is_multiline)
        .groupBy(*LINEAGE_COLUMNS)
        .agg((F.sum(octet_length(line) + 1) - 1).alias("bytes"))
    )
    record_sizes.agg(
        F.max(_enforce_max_record_size(col("bytes"), col("bytes")))
    ).collect()
    sorted_lines = sort_array(collect_list(struct("line_num", "line")))
    records = (
        numbered.where(~is_multiline)
        .select(*LINEAGE_COLUMNS, line.alias("record"))
        .unionByName(
            numbered.where(is_multiline)
            .groupBy(*LINEAGE_COLUMNS)
            .agg(array_join(sorted_lines["line"], "\n").alias("record"))
        )
    )
    headers = records.where("row_num = 0").select(
        "source_file", csv.parse_header(col("record")).alias("names")
    )
    indexes = checkpoint(headers.select("source_file", _field_indexes()))
    file_count = indexes.count()
    return _extract_fields(
        records.where("row_num > 0").join(
            broadcast_if_small(indexes, file_count), "source_file"
        )
    )


def _field_indexes() -> Column:
    return csv.find_last_indexes(col("names"), CHANGE_FIELDS).alias("indexes")


def _extract_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("fields", csv.split_fields(col("record"))).selectExpr(
        "source_file",
        "bigint(row_num) as row_num",
        *(
            f"nullif(get(fields, indexes[{position}]), '') as {name}"
            for position, name in enumerate(CHANGE_FIELDS)
        ),
    )


def cast_to_landing_types(records: DataFrame) -> DataFrame:
    """Cast string records to the landing types.

    A malformed value becomes null and its column is listed in ``bad_fields``. The struct
    ``delivered`` preserves the raw values of all fields.
    """
    typed = records.select(
        *LINEAGE_COLUMNS,
        *(
            parse_strict(col(name), data_type).alias(name)
            for name, data_type in FIELD_TYPES.items()
        ),
        struct(*CHANGE_FIELDS).alias("delivered"),
    )
    cast_failures = {
        name: expr(f"{name} is null and delivered.{name} is not null")
        for name in CHANGE_FIELDS
    }
    return typed.withColumn("bad_fields", concat_matching_names(cast_failures))


def should_quarantine() -> Column:
    """Return a predicate for the rows of :func:`cast_to_landing_types` that a load quarantines."""
    return isnotnull("bad_fields") | any_of(isnull(name) for name in REQUIRED_FIELDS)
