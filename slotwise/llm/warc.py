"""Write web pages to WARC archives and read archives into a DataFrame of validated records.

Each task writes one archive or reads whole archives as streams, so archives need not fit in memory.
Tasks access files through Arrow filesystems: shared mounts, HDFS, S3, GCS and Azure.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader, BytesIO
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from slotwise.llm.blocks import BLOCK_SIZE, block_slices
from slotwise.llm.text import to_valid_utf8
from slotwise.llm.warc_format import CorruptRecordError, pack_record, read_records
from slotwise.operators.skew import salted_join
from slotwise.sources import files
from slotwise.sources.workspace import stage

# A revisit record saves no space for payloads below this size.
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BATCH_BYTES = 2**22
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and path."""
    scheme, authority, path = re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", uri).groups(
        ""
    )
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {digest} {page['url']}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _page_record(page: dict, date: str, level: int) -> bytes:
    original = page["original"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return pack_record(
        fields, HTTP_HEAD % page["size"] + (page["payload"] or b""), level
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition via a hidden temporary file so a failed task exposes no partial archive."""
    if (first_batch := next(batches, None)) is None:
        return
    file_system, output_dir = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{output_dir}/.{uuid4().hex}.draft"
    record_count = 0
    with file_system.open_output_stream(temp_path, compression=None) as sink:
        for batch in chain([first_batch], batches):
            for block in block_slices(batch["payload"], BLOCK_SIZE):
                sink.write(
                    b"".join(
                        _page_record(page, date, level)
                        for page in batch[block].to_pylist()
                    )
                )
            record_count += len(batch)
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    yield pa.record_batch({"archive": [file_name], "records": [record_count]})


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace the payload of each revisit with the id and URL of its ``original``."""
    payload = to_valid_utf8("html").cast("binary")
    payloads_df = pages.select(
        "page_id", to_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    payloads_df = payloads_df.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )
    page_key = struct(isnull("page_id").alias("lacks_id"), "page_id", "url")
    digests_df = stage(payloads_df.drop("payload"))
    groups_df = (
        digests_df.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_key).alias("original"), count("*").alias("pages"))
    )
    # Materialize so Spark knows the size and can broadcast a small table, avoiding a page shuffle.
    originals_df = stage(groups_df.where(col("pages") > 1).drop("pages"))
    return (
        salted_join(payloads_df, originals_df, ["digest"], census=digests_df)
        .withColumn("original", when(col("original") != page_key, col("original")))
        .withColumn("payload", when(isnull("original"), col("payload")))
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write one record per row of ``pages`` to a new or empty folder and return the archive list.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the first page by ``page_id`` (nulls last), then
    ``url``, is written as a response record and the rest as revisit records. Exact duplicate rows
    produce duplicate records. The id is stored in the ``Page-ID`` field. Invalid URL characters are
    percent-encoded, and a missing URL defaults to ``about:blank``. Other columns are ignored, and
    empty input produces no archives.
    """
    spark = pages.sparkSession
    if files.list_directory(spark, folder):
        raise FileExistsError(f"Archives need a new or empty folder, unlike {folder}")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    output_dir = files.make_directory(spark, folder)
    write_fn = partial(
        _write_archive, folder=output_dir, date=date, level=compression_level
    )
    deduplicated_df = _deduplicate_payloads(pages, min_revisit_bytes)
    return stage(deduplicated_df.mapInArrow(write_fn, "archive string, records long"))


def _archive_rows(file: dict, strict: bool) -> Iterator[dict]:
    if "content" in file:
        stream = BytesIO(file["content"])
    else:
        file_system, path = _resolve_filesystem(file["path"])
        stream = BufferedReader(file_system.open_input_file(path), BATCH_BYTES)
    with stream:
        for record in read_records(stream):
            if strict and record.problem:
                raise CorruptRecordError(
                    f"{file['path']} at byte {record.offset}: {record.problem}"
                )
            yield {"archive": file["path"], **record._asdict()}


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _archive_rows(file, strict):
            rows.append(row)
            buffered_bytes += row["length"] + len(row["payload"] or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, *, strict: bool = True, streamed: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one row per record, verifying digests.

    In addition to the main WARC fields, each row has the record's ``archive``, ``offset``,
    compressed ``length``, all ``fields`` and the ``payload`` (null for a revisit). If ``strict``, a
    corrupt record fails the job; otherwise the error is reported in ``problem`` and reading
    continues. Disable ``streamed`` for storage that only Spark can access; each archive is then
    loaded fully into memory.
    """
    files_df = spark.read.format("binaryFile").load(
        str(path), pathGlobFilter="*.warc.gz"
    )
    files_df = (
        files_df.select("path") if streamed else files_df.select("path", "content")
    )
    records_df = files_df.mapInArrow(
        partial(_read_files, strict=strict), from_arrow_schema(RECORD_SCHEMA)
    )
    fields = col("fields")
    return records_df.withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to_record": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "page_id": fields["page-id"].try_cast("long"),
        }
    )


def payload_index(records: DataFrame) -> DataFrame:
    """Return the size and SHA-256 of the payload each response stores or each revisit references.

    ``refers_to`` is the ``page_id`` of the response that a revisit references. If that response is
    missing from ``records``, the size, digest and ``refers_to`` are null. The records are scanned
    once, and no payloads are shuffled.
    """
    index_df = stage(
        records.select(
            "page_id",
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            coalesce("refers_to_record", "record_id").alias("holder"),
        )
    )
    responses_df = index_df.where(col("record_type") == "response")
    payload_cols = ("payload_bytes", "payload_digest")
    payload_lookup_df = responses_df.groupBy("holder").agg(
        F.min("page_id").alias("refers_to"),
        *[F.min(name).alias(name) for name in payload_cols],
    )
    revisits_df = index_df.where(col("record_type") == "revisit").drop(*payload_cols)
    resolved_df = salted_join(revisits_df, stage(payload_lookup_df), ["holder"])
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
