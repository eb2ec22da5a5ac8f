"""Keys derived from other columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    substring,
)


def surrogate_key(*columns: str) -> Column:
    """Hash a natural key into a deterministic, non-null, unsigned 64-bit key of type ``decimal(20,0)``.

    The values are cast to strings (empty for null) and joined with ``|``. The key is the first
    eight bytes of that string's MD5 digest, read as a little-endian integer.
    """
    natural_key = concat_ws(
        "|", *(coalesce(col(name).cast("string"), lit("")) for name in columns)
    )
    digest = md5(natural_key)
    big_endian_hex = concat(
        *(substring(digest, 2 * byte_index + 1, 2) for byte_index in reversed(range(8)))
    )
    return conv(big_endian_hex, 16, 10).cast("decimal(20,0)")


def record_key(
    source_file_col: str = "source_file", row_num_col: str = "row_num"
) -> Column:
    """Build a landed record's key from its source file and row number, such as ``feed_01:17``."""
    return concat(col(source_file_col), lit(":"), col(row_num_col).cast("string"))
