"""Shared DataFrame helpers for preparing input, staging intermediate tables, and tiling large groups."""

import math
from collections.abc import Callable, Iterable, Iterator, Sized
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changefold.files import escape_glob_path
from changefold.llm.batches import Batches
from changefold.llm.parcels import batch_by_weight
from changefold.operators.keyed import broadcast_if_small
from changefold.session import (
    new_scratch_path,
    session_settings,
    shuffle_partitions,
    temporary_folder,
)

Stage = Callable[[DataFrame], DataFrame]

_ROWS_PER_BATCH = 256


def select_id_and_bytes(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes (empty if null), and any ``extra_columns``."""
    text = coalesce(col(text_column).cast("string"), lit("")).cast("binary")
    return docs.select(
        col(id_column).cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's row iterator, using Arrow batches of bounded size."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def estimate_size(row: tuple) -> int:
        return sum(len(value) if isinstance(value, Sized) else 64 for value in row)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for rows in batch_by_weight(
            transform(row for part in slices for row in part.to_pylist()),
            estimate_size,
            1 << 21,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(map_partition, schema)


def sum_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def choose_group_count(spark: SparkSession, total: float, per_group: int) -> int:
    """Return the group count for ``total`` items at about ``per_group`` each, at least one per shuffle partition."""
    return max(shuffle_partitions(spark), math.ceil(total / per_group))


def exclude_ids(docs: DataFrame, id_column: str, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``doc_id`` in the materialized table ``excluded``, preserving the schema."""
    ids = broadcast_if_small(excluded.select("doc_id"), excluded.count())
    return docs.join(ids, docs[id_column] == ids["doc_id"], "left_anti")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # Reloading the table truncates its lineage, so upstream shuffle files can be cleaned up immediately.
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.select("*").write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(escape_glob_path(path))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    Aggregates that are joined back to their source rows are staged too: Spark splits a skewed join key only if
    neither side is partitioned for an aggregation.
    """
    with temporary_folder(spark, label) as folder:
        table_ids = count()
        yield lambda df: _write_and_reload(df, f"{folder}/{next(table_ids)}")


def assign_tiles(
    df: DataFrame, key: str, id_column: str, row_weight: Column, stage: Stage
) -> DataFrame:
    """Salt and replicate each key's rows into tiles, so each probe/build pair for a key is in exactly one tile.

    The boolean column ``guest`` marks the probe side. ``row_weight`` is the fraction of a tile's side a row fills.
    The result has an extra ``tile`` column, and is partitioned and sorted by key and tile.
    """
    is_probe = col("guest")
    slice_counts = df.groupBy(key).agg(
        ceil(F.sum(when(is_probe, row_weight))).alias("guest_slices"),
        ceil(F.sum(when(~is_probe, row_weight))).alias("host_slices"),
    )
    probe_slices = col("guest_slices")
    build_slices = col("host_slices")
    salt = pmod(
        xxhash64(id_column), when(is_probe, probe_slices).otherwise(build_slices)
    )
    other_side_salts = sequence(
        lit(0), when(is_probe, build_slices).otherwise(probe_slices) - 1
    )
    matched_keys = stage(slice_counts.where((probe_slices > 0) & (build_slices > 0)))
    replicated = df.join(matched_keys, key).withColumn(
        "other", explode(other_side_salts)
    )
    tile = when(is_probe, salt * build_slices + col("other")).otherwise(
        col("other") * build_slices + salt
    )
    tiles = replicated.select(*df.columns, tile.alias("tile"))
    return tiles.repartition(
        shuffle_partitions(df.sparkSession), key, "tile"
    ).sortWithinPartitions(key, "tile")
