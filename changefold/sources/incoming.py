"""List, read and stream change files from the incoming folder."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from changefold.files import Folder, escape_glob_path
from changefold.functions.measures import to_utc_ntz
from changefold.session import MAX_WHOLE_FILE_BYTES, new_scratch_path, get_setting
from changefold.sources.change_files import (
    SUFFIX,
    filter_change_files,
    parse_file_lines,
    parse_file_texts,
)

MAX_FILES_PICKED_BY_NAME = 10_000
# By default a file stream ignores a file that is a week older than the newest it has seen.
NO_AGE_LIMIT = "36500d"
# A coarse pre-filter for listings. The exact suffix is checked on the unescaped name.
_FILE_GLOB = "*csv"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Characters invalid in Hadoop paths, leading characters that make Spark skip a file, and the escape character.
_UNSAFE_NAME_PATTERN = re.compile(r"[/:\x00-\x1f]|^[._]|%")


class IncomingFolder:
    """A folder of incoming ``*.csv`` files. Other suffixes, such as those of partial uploads, are ignored.

    With ``escaped_names`` the stored names are percent-encoded, as :meth:`unpack` writes them.
    """

    def __init__(
        self, spark: SparkSession, path: str, escaped_names: bool = False
    ) -> None:
        self.spark = spark
        self.path = Folder(spark, path).path
        self.escaped_names = escaped_names

    @staticmethod
    def unpack(files: DataFrame, path: str | None = None) -> IncomingFolder:
        """Extract an archive of ``file_name`` and ``file_text`` to files, by default in shared scratch space.

        Executors write each file atomically and skip any that already exist,
        so tasks are idempotent and safe to retry.
        """
        spark = files.sparkSession
        folder = Folder(spark, path or new_scratch_path(spark, "incoming"))
        folder.create()
        scheme, authority, uri_path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(/.*)", folder.path
        ).groups("")
        fs_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, fs_root = pafs.FileSystem.from_uri(fs_uri)
            base_path = fs_root.rstrip("/") + uri_path
            for batch in batches:
                for name, text in zip(
                    batch["file_name"].to_pylist(), batch["file_text"], strict=True
                ):
                    target_path = f"{base_path}/{_UNSAFE_NAME_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', name)}"
                    if fs.get_file_info(target_path).type == pafs.FileType.NotFound:
                        temp_path = f"{base_path}/_unfinished-{uuid.uuid4().hex}"
                        with fs.open_output_stream(
                            temp_path, compression=None
                        ) as stream:
                            stream.write(text.as_buffer())
                        fs.move(temp_path, target_path)
                yield batch.select(["file_name"])

        files.select("file_name", "file_text").mapInArrow(
            write_files, "file_name string"
        ).count()
        return IncomingFolder(spark, folder.path, escaped_names=True)

    def files(self) -> ChangeFiles:
        """Return the change files currently in the folder."""
        return ChangeFiles(self, [self.path])

    def files_of(self, batch: DataFrame) -> ChangeFiles:
        """Return the bounded set of files in one micro-batch of :meth:`arrivals`, without relisting the folder."""
        # Spark duplicates all files of a micro-batch for each name in it that looks like a glob pattern.
        return ChangeFiles(
            self, [row.path for row in batch.select("path").distinct().collect()]
        )

    def contents(self) -> DataFrame:
        """Return the ``file_name`` and ``file_text`` of every file, regardless of suffix."""
        entries = self.spark.read.load(escape_glob_path(self.path), "binaryFile")
        texts = entries.select(self.scanned_name.alias("file_name"), _file_text())
        empty_files = _list_file_names(entries, self).join(
            texts.select("file_name"), "file_name", "left_anti"
        )
        return texts.union(empty_files.withColumn("file_text", lit("")))

    def arrivals(self, files_per_batch: int = MAX_FILES_PICKED_BY_NAME) -> DataFrame:
        """Stream the ``path`` of every non-empty change file. Each file appears in a single micro-batch."""
        entries = self.spark.readStream.load(
            escape_glob_path(self.path),
            format="binaryFile",
            schema=_BINARY_FILE_SCHEMA,
            pathGlobFilter=_FILE_GLOB,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=NO_AGE_LIMIT,
        )
        return filter_change_files(
            entries.select(self.scanned_name.alias("file_name"), "path")
        )

    def name_sql(self, name_expr: str = "_metadata.file_name") -> str:
        """Build the SQL expression that decodes a file name reported by Spark."""
        # Spark reports names percent-encoded, but leaves + as a literal character.
        for _ in range(2 if self.escaped_names else 1):
            name_expr = f"url_decode(replace({name_expr}, '+', '%2B'))"
        return name_expr

    @property
    def scanned_name(self) -> Column:
        """The name of the file that a scanned row comes from."""
        return expr(self.name_sql())


class ChangeFiles:
    """The files of an incoming folder at or under the given ``paths``, listed once."""

    def __init__(self, folder: IncomingFolder, paths: list[str]) -> None:
        self._folder = folder
        self._paths = [escape_glob_path(path) for path in paths]
        self._name = folder.scanned_name.alias("file_name")
        self._entries = folder.spark.read.load(
            self._paths, "binaryFile", pathGlobFilter=_FILE_GLOB
        )

    def listing(self) -> DataFrame:
        """List the ``file_name`` and ``source_file`` of every file, including empty ones. No file is opened."""
        return filter_change_files(_list_file_names(self._entries, self._folder))

    def arrival_times(self) -> DataFrame:
        """Return the ``file_name``, ``source_file`` and ``modified_at`` of every non-empty file."""
        modified_at = to_utc_ntz(col("modificationTime")).alias("modified_at")
        return filter_change_files(self._entries.select(self._name, modified_at))

    def records(self, among: DataFrame | None = None) -> DataFrame:
        """Read string records with lineage columns from all files, or those whose ``source_file`` is in ``among``.

        A file within the whole-file size limit is split into records by the task that reads it. A larger one is
        read in input splits.
        """
        spark = self._folder.spark
        file_filter, is_exact = (
            (lit(True), True) if among is None else self._name_filter(among)
        )

        def select_requested(scan: DataFrame, *columns: Column) -> DataFrame:
            df = filter_change_files(scan.select(self._name, *columns)).drop(
                "file_name"
            )
            return df if is_exact else df.join(among, "source_file", "left_semi")

        is_large = col("_metadata.file_size") > get_setting(spark, MAX_WHOLE_FILE_BYTES)
        records = parse_file_texts(
            select_requested(self._entries.where(file_filter & ~is_large), _file_text())
        )
        if self._entries.where(file_filter & is_large).isEmpty():
            return records
        lines = spark.read.text(
            self._paths, lineSep="\n", pathGlobFilter=_FILE_GLOB
        ).where(file_filter & is_large)
        sort_key = struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("line_id")
        )
        return records.unionByName(
            parse_file_lines(
                select_requested(
                    lines, sort_key.alias("place"), col("value").alias("line")
                )
            )
        )

    def _name_filter(self, among: DataFrame) -> tuple[Column, bool]:
        """Return a file-pruning predicate, and whether it matches only the requested files.

        A small set of files is matched by name. For a large set, only the min/max name range is pushed down.
        """
        names = among.select(concat("source_file", lit(SUFFIX)).alias("name"))
        collected_names = [row.name for row in names.take(MAX_FILES_PICKED_BY_NAME + 1)]
        if len(collected_names) <= MAX_FILES_PICKED_BY_NAME:
            hex_names = "', X'".join(name.encode().hex() for name in collected_names)
            return expr(f"binary({self._folder.name_sql()}) in (X'{hex_names}')"), True
        return (
            self._folder.scanned_name.between(
                *names.agg(F.min("name"), F.max("name")).first()
            ),
            False,
        )


def _file_text() -> Column:
    return col("content").cast("string").alias("file_text")


def _list_file_names(scan: DataFrame, folder: IncomingFolder) -> DataFrame:
    """Return the ``file_name`` of every input file of a scan, including the empty ones that Spark would skip.

    The DataFrame is built inside the JVM, as transferring every name to Python takes longer than the listing itself.
    """
    spark = folder.spark
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uris_jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(uris_jdf, spark).selectExpr(
        folder.name_sql("substring_index(value, '/', -1)") + " as file_name"
    )
