"""Shuffle large numbers of small records by packing them into a few rows.

Spark spends about 40 bytes and a microsecond on each shuffled row, which is too expensive for every word in a corpus.
Each task therefore packs its records for a bucket into one compressed payload, and Spark groups payloads by bucket.

The bucket count grows with the corpus while a task's batch size does not, so payloads would shrink to one record each.
With more than ``FAN_OUT`` buckets, a payload is therefore routed to a *bucket group* first and split there.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from changefold.llm.arrays import find_equal_runs, mix64

PAYLOAD_SCHEMA = "bucket long, parcel binary"
RECORDS_IN_MEMORY = 1 << 19
FAN_OUT = 1 << 12
_MIN_RECORDS_FOR_CODE_TABLE = 2048


def pack(records: np.ndarray) -> bytes:
    """Compress an array, transposing it into byte planes first because bytes of equal significance are similar."""
    byte_planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
        .T
    )
    if len(records) < _MIN_RECORDS_FOR_CODE_TABLE:
        return zstandard.compress(byte_planes.tobytes(), 1)
    compressor = zstandard.ZstdCompressor(1).compressobj(records.nbytes)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(parcel: bytes, dtype: np.dtype | type) -> np.ndarray:
    """Decompress a payload produced by ``pack`` into an array of ``dtype``."""
    byte_planes = np.frombuffer(zstandard.decompress(parcel), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.copy().ravel().view(dtype)


def parcels(records: np.ndarray, routes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Hash-partition records by ``routes`` into ``PAYLOAD_SCHEMA`` rows, to be passed to ``route_to_buckets``."""
    bucket_ids = (mix64(routes) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    return _wrapped(records, bucket_ids, _bucket_group_sizes(buckets)[0])


def route_to_buckets(
    payloads_df: DataFrame, dtype: np.dtype, buckets: int
) -> DataFrame:
    """Split payloads from ``parcels`` until each targets a single bucket. A no-op for up to ``FAN_OUT`` buckets."""
    for group_size, next_group_size in pairwise(_bucket_group_sizes(buckets)):
        payloads_df = _split_bucket_groups(
            payloads_df, dtype, group_size, next_group_size
        )
    return payloads_df


def _bucket_group_sizes(buckets: int) -> list[int]:
    """Return the number of buckets per payload at each shuffle stage, ending with one."""
    num_stages = next(stages for stages in count(1) if FAN_OUT**stages >= buckets)
    fan_out = min(math.ceil(buckets ** (1 / num_stages)), FAN_OUT)
    return [fan_out**power for power in reversed(range(num_stages))]


def _split_bucket_groups(
    payloads_df: DataFrame, dtype: np.dtype, group_size: int, next_group_size: int
) -> DataFrame:
    """Run one shuffle stage, splitting each bucket group into smaller groups.

    Each group has one salt value (``lane``) per bucket, so a salted group holds about as many records as a bucket.
    The salt comes from the source partition ID rather than row order, so a retried task uses the same value.
    """

    def split_group(salted_group: pa.Table) -> pa.Table:
        bucketed_records = unpack_bucket(salted_group, _bucketed_dtype(dtype))
        return pa.table(
            _wrapped(
                bucketed_records["record"], bucketed_records["bucket"], next_group_size
            )
        )

    salted_groups = payloads_df.withColumn(
        "lane", spark_partition_id() % group_size
    ).groupBy("bucket", "lane")
    return salted_groups.applyInArrow(split_group, PAYLOAD_SCHEMA)


def _bucketed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("bucket", "u4"), ("record", dtype)])


def _wrapped(
    records: np.ndarray, bucket: np.ndarray, group_size: int
) -> pa.RecordBatch:
    """Pack one payload per group of ``group_size`` buckets. Records that need further routing keep their bucket ID."""
    if group_size > 1:
        bucketed_records = np.empty(len(records), _bucketed_dtype(records.dtype))
        bucketed_records["bucket"], bucketed_records["record"] = bucket, records
        records, bucket = bucketed_records, bucket // group_size
    sort_order = np.argsort(bucket, kind="stable")
    records, bucket = records.take(sort_order), bucket[sort_order]
    starts, lengths = find_equal_runs(bucket)
    payloads = [
        pack(records[start : start + length])
        for start, length in zip(starts, lengths, strict=True)
    ]
    return pa.record_batch(
        {
            "bucket": bucket[starts].astype(np.int64),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def unpack_bucket(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack all of a bucket's payloads into one record array."""
    return _concat_records(
        [
            np.empty(0, dtype),
            *(unpack(payload.as_py(), dtype) for payload in bucket["parcel"]),
        ]
    )


def batch_by_weight(
    items: Iterable, weight_fn: Callable[..., int], size: int = RECORDS_IN_MEMORY
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each as soon as its total weight reaches ``size``."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_fn(item)
        if total_weight >= size:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def coalesce_arrays(
    arrays: Iterable[np.ndarray], size: int = RECORDS_IN_MEMORY
) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches of about ``size`` records to avoid undersized payloads."""
    return map(_concat_records, batch_by_weight(arrays, len, size))


def _concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([records.view(np.uint8) for records in arrays]).view(
        arrays[0].dtype
    )


def partition_by_key(records: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Partition records for duplicate-key detection (map side). Requires ``key``, ``doc_id`` and a ``shared`` flag.

    Records whose key is duplicated within the batch are flagged, and only one goes to the key's bucket. The rest are
    salted to avoid skew, so a key's bucket gets one record per batch however frequent the key is. Routing depends on
    the batch contents, so the task's input must be sorted for a retried task to produce the same payloads.
    """
    sort_order = np.argsort(records["key"])
    starts, lengths = find_equal_runs(records["key"][sort_order])
    needs_salt = np.ones(len(records), bool)
    needs_salt[sort_order[starts]] = False
    records["shared"][sort_order] = np.repeat(lengths > 1, lengths)
    salt = (records["doc_id"] + np.arange(len(records))).astype(np.uint64)
    return parcels(records, records["key"] + salt * needs_salt, buckets)


def filter_shared_keys(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Return the records whose key is duplicated in this bucket or already flagged as ``shared`` (reduce side)."""
    records = unpack_bucket(bucket, dtype)
    sort_order = np.argsort(records["key"])
    _, lengths = find_equal_runs(records["key"][sort_order])
    return records.take(
        sort_order[np.repeat(lengths > 1, lengths) | records["shared"][sort_order]]
    )
