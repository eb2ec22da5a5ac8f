"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from changefold.sources.tables import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    """Return a table's rows as a multiset of tuples, with floats rounded to ten significant digits."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        (
            [
                None if value is None else float(f"{value:.10g}")
                for value in column.to_pylist()
            ]
            if pa.types.is_floating(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return Counter(zip(*columns, strict=True))


def assert_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the table contains exactly the expected tuples, including duplicates, in any order."""
    actual_rows = to_multiset(actual)
    expected_rows = Counter(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same schema (column names, types and order) and the same rows."""
    actual_table = actual.toArrow()
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual_table, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows(actual_table, to_multiset(expected))


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column in ascending order."""
    return [row[0] for row in df.select(name).orderBy(name).collect()]
