"""Write pages to WARC archives and read archives in parallel by byte range.

Tasks open the files with PyArrow, so the folder must be on a file system that both PyArrow and Spark support.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
)

from changefold.files import Folder, escape_glob_path
from changefold.llm.staging import choose_group_count, map_rows, staging, materialize
from changefold.llm.warc_records import (
    HEADER_TERMINATOR,
    ArchiveReader,
    WarcRecord,
    encode_gzip_record,
    parse_header_fields,
)
from changefold.operators.keyed import broadcast_if_small

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "archive string, offset long, record_type string, page_id long, refers_to long, url string, "
    "payload_bytes long, payload_digest string, payload binary"
)
_ARCHIVE_GLOB = "*.warc.gz"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row and one archive per partition. Return ``archive``, ``records`` and ``bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response
    record, and the others as revisit records that refer to it. The folder must not already contain archives. Each
    archive is committed atomically, and a retried task overwrites its own output.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Duplicate rows are all written, with the same record type. A row with a null id is always a
    response.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.names(_ARCHIVE_GLOB, last=1):
        raise FileExistsError(f"{target.path} already holds archives.")
    target.create()
    target_uri = quote(target.path, safe=":/")
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        fs, path = FileSystem.from_uri(target_uri)
        file_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        num_records, size = 0, 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for page in chain([first_row], rows):
                num_records, size = num_records + 1, size + file.write(
                    _build_page_record(page, warc_date, compression_level)
                )
        fs.move(temp_path, f"{path}/{file_name}")
        yield f"{target_uri}/{file_name}", num_records, size

    payload = coalesce(col(html_column).cast("binary"), lit(b""))
    df = pages.select(
        col(id_column).cast("long"),
        col(url_column).cast("string"),
        payload,
        sha2(payload, 256),
    )
    df = df.toDF("page_id", "url", "payload", "digest")
    with staging(spark, "warc") as stage:
        digests = stage(
            df.where(octet_length("payload") >= min_revisit_bytes).select(
                "page_id", "digest"
            )
        )
        digest_stats = digests.groupBy("digest").agg(
            F.min("page_id").alias("refers_to"), count("*").alias("pages")
        )
        revisits = digests.join(
            stage(digest_stats.where("pages > 1").drop("pages")), "digest"
        )
        revisits = stage(revisits.where("page_id > refers_to").distinct())
        records = df.join(
            broadcast_if_small(revisits, revisits.count()),
            ["page_id", "digest"],
            "left",
        )
        return materialize(
            map_rows(
                records, write_partition, "archive string, records long, bytes long"
            ),
            "archives",
        )


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_page_record(page: dict, warc_date: str, level: int) -> bytes:
    def record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    original_id = page["refers_to"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original_id is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(original_id),
            "Refers-To-Page": original_id,
        }
    return encode_gzip_record(
        fields,
        http_header.encode()
        + HEADER_TERMINATOR
        + (payload if original_id is None else b""),
        level,
    )


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 1 << 22
) -> DataFrame:
    """Read a folder's ``*.warc.gz`` files as ``RECORD_SCHEMA`` rows. Tasks scan byte ranges, and no index is needed.

    The payload of an HTTP record is its HTTP body. Size and digest are computed from the bytes read. A revisit record
    has a null payload and reports the size and digest it declares for the original. ``page_id`` and ``refers_to`` are
    null for archives written by other tools. A folder with no archives returns no rows; a corrupt archive fails
    the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _ARCHIVE_GLOB)
        .load(escape_glob_path(str(folder)))
    )
    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.where("length > 0").select(
        "path", explode(start_offsets).alias("start")
    )

    def read_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            fs, path = FileSystem.from_uri(quote(row["path"], safe=":/"))
            with fs.open_input_file(path) as file:
                for record in ArchiveReader(file, path).records_starting_in(
                    row["start"], row["start"] + range_bytes
                ):
                    yield row["path"], record.start, *_record_to_row(record)

    num_partitions = choose_group_count(spark, ranges.count() * range_bytes, 1 << 27)
    return map_rows(
        ranges.repartition(num_partitions, "path", "start"),
        read_partition,
        RECORD_SCHEMA,
    )


def _record_to_row(record: WarcRecord) -> tuple:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(HEADER_TERMINATOR)
    ids = [
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page")
    ]
    metadata = fields.get("warc-type"), *ids, fields.get("warc-target-uri")
    if fields.get("warc-type") != "revisit":
        return *metadata, len(payload), _sha1(payload), payload
    size = parse_header_fields(http_header).get("content-length", "")
    digest = fields.get("warc-payload-digest", "")
    return (
        *metadata,
        int(size) if size.isdecimal() else None,
        digest.removeprefix("sha1:") or None,
        None,
    )
