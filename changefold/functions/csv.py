"""Column expressions for parsing RFC 4180 CSV text.

Spark's CSV source maps fields by position, with one header for all files. Each change file
has its own header, so the files are parsed here and their fields are resolved by name.

Malformed quoting has defined behaviour. A quote opens a quoted segment only at the start of a field
or immediately after another quoted segment, and only if the file has a later quote. Any other quote is literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    left,
    length,
    lit,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

# A field is zero or more quoted segments ("a""b" is two) followed by unquoted text. Possessive
# quantifiers prevent backtracking, so long fields cannot overflow the stack.
_FIELD = r'(?:"[^"]*+")*+[^,\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_OPTIONAL_BOM = r"(?:\A\uFEFF)?+"
_CLOSED_FIELD = r'(?:"[^"]*+")*+(?!")[^,]*+'
_UNCLOSED_QUOTE = rf'\A(?:{_CLOSED_FIELD},)*+(?:"[^"]*+")*+"'


def extract_header(text: Column) -> Column:
    """Return the header record without any byte order mark. It is empty if the file or its first line is empty."""
    return regexp_extract(text, rf"{_OPTIONAL_BOM}({_RECORD})", 1)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted segment, assuming a later line contains a quote."""
    return (concat(lit('"'), line) if starts_in_quotes else line).rlike(_UNCLOSED_QUOTE)


def is_blank(record: Column) -> Column:
    """Return whether a record is empty apart from its line ending."""
    return record.isin("", "\r")


def extract_data_records(text: Column) -> Column:
    """Return the records after the header in file order, skipping blank lines."""
    records = regexp_extract_all(text, lit(rf"{_OPTIONAL_BOM}({_RECORD})(?:\n|\z)"), 1)
    return F.filter(records, lambda record, index: (index > 0) & ~is_blank(record))


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field values."""
    line = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)


def parse_header(header: Column) -> Column:
    """Return the column names in a header record, or an empty array if it is blank."""
    return when(is_blank(header), array()).otherwise(split_fields(header))


def find_last_indexes(names: Column, target_names: Sequence[str]) -> Column:
    """Return the last zero-based index in ``names`` of each target name, or null where it is absent."""
    return transform(
        lit(list(target_names)),
        lambda name: size(names)
        - nullifzero(array_position(reverse(names), name)).cast("int"),
    )
