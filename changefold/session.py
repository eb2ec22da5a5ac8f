"""SparkSession setup, shared scratch storage and execution helpers."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Tuning settings and their defaults. They affect how work is distributed, never the results.
MIN_SEGMENT_ROWS = "spark.changefold.minSegmentRows"
MAX_BROADCAST_ROWS = "spark.changefold.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.changefold.maxBroadcastBytes"
MAX_WHOLE_FILE_BYTES = "spark.changefold.maxWholeFileBytes"
ROWS_PER_KEY_RANGE = "spark.changefold.rowsPerKeyRange"
MAX_BACKFILL_BATCH_ROWS = "spark.changefold.maxBackfillBatchRows"
ROWS_PER_TASK = "spark.changefold.rowsPerTask"
_DEFAULTS = {
    MIN_SEGMENT_ROWS: 32_768,
    MAX_BROADCAST_ROWS: 500_000,
    MAX_BROADCAST_BYTES: 256 << 20,
    MAX_WHOLE_FILE_BYTES: 32 << 20,
    ROWS_PER_KEY_RANGE: 32_000_000,
    MAX_BACKFILL_BATCH_ROWS: 500_000_000,
    ROWS_PER_TASK: 1_000_000,
}
# Lower-bound estimates of compressed size: a full row in a file, and a key-only row in a shuffle.
_BYTES_PER_ROW = {
    "spark.sql.files.maxPartitionBytes": 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 6,
}


def build_session(
    app_name: str = "changefold", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster sizing come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column takes longer than planning most queries.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a tuning setting, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings. On exit, restore only those that had to be changed."""
    current = {name: spark.conf.get(name, None) for name in settings}
    to_restore = {
        name: value for name, value in current.items() if value != settings[name]
    }
    for name in to_restore:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scale_partitions_for(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily scale partitioning to keep task size bounded for tables of up to ``row_count`` rows.

    Spark sizes tasks by compressed bytes. Keys compress so well that a task would otherwise hash gigabytes of them.
    """
    rows_per_task = get_setting(spark, ROWS_PER_TASK)
    parse_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes
    sizes = {
        name: min(parse_bytes(spark.conf.get(name)), rows_per_task * size)
        for name, size in _BYTES_PER_ROW.items()
    }
    sizes["spark.sql.shuffle.partitions"] = max(
        shuffle_partitions(spark), math.ceil(row_count / rows_per_task)
    )
    return session_settings(spark, {name: str(size) for name, size in sizes.items()})


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="changefold-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path inside the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark)}/changefold/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch folder and delete it on exit."""
    folder = new_scratch_path(spark, label)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors and unpersist on exit. Lost blocks are recomputed."""
    # Without this, even a tiny DataFrame would be cached in as many partitions as the largest shuffle.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it does not start Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
