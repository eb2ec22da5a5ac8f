"""Strict parsing of raw strings into the landing schema's types.

A plain cast would trim whitespace, drop extra decimal places and accept many date formats,
silently turning malformed values into plausible ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

# The only formats accepted for each landing type.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "decimal(10,2)": r"-?[0-9]{1,8}(\.[0-9]{1,2})?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z",
}


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null for malformed values and invalid dates."""
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
