"""Writes pages to compressed WARC archives and reads them back record by record.

Tasks stream the files through Arrow's file systems (``file``, ``hdfs``, ``s3``, ``gs`` and
``abfs``), so they buffer only a few records and never load a whole archive into memory.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, make_valid_utf8, sha1
from pyspark.sql.pandas.types import from_arrow_schema

from graphweft.errors import MalformedInputError
from graphweft.llm.runtime import ship_library, stage_table, sanitize_text
from graphweft.llm.warc_format import (
    WarcRecord,
    format_sha1_digest,
    iter_gzip_members,
    serialize_record,
    parse_digest,
)
from graphweft.plans.filesystem import resolve_uri, join_path, glob_paths
from graphweft.plans.skew import salted_lookup_join

# The standard WARC-Profile URI for a revisit record with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_MANIFEST_SCHEMA = "path STRING, n_records LONG, n_bytes LONG"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "verified": pa.bool_(),
        "payload": pa.binary(),
    }
)
_GZIP_LEVEL = 4
_CHUNK_BYTES = 16 << 10
_BUFFER_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``revisit_bytes``
    are deduplicated: the page with the largest id is written as a response and the others as
    revisits of it. Duplicates of that row are also responses, and null ids rank lowest. A null URL
    or id is omitted from the header, control characters in URLs are percent-encoded and other
    columns are ignored. Each archive is closed once it reaches ``archive_bytes``.

    Returns the folder's manifest ``(path, n_records, n_bytes)``. Spark commits the manifest, so it
    lists exactly the archives written by successful task attempts. A lost executor may leave an
    orphaned file, which ``find_archives`` does not list.
    """
    spark = pages.sparkSession
    ship_library(spark)
    url = make_valid_utf8("url").alias("url")
    pages = pages.select(
        col("page_id").cast("long"), url, sanitize_text("html").alias("payload")
    )
    pages = pages.withColumn("payload", col("payload").cast("binary"))
    pages = pages.withColumns({"size": length("payload"), "digest": sha1("payload")})
    revisits = _find_duplicate_payloads(
        pages.where(col("size") >= revisit_bytes).drop("payload")
    )
    revisit_keys = revisits.selectExpr(
        "page_id AS revisiting", "digest AS revisited"
    ).distinct()
    responses = pages.join(
        revisit_keys, expr("page_id <=> revisiting AND digest = revisited"), "left_anti"
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_partition, resolve_uri(spark, folder), archive_bytes, timestamp
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    records.mapInArrow(write_fn, _MANIFEST_SCHEMA).write.parquet(
        join_path(folder, "manifest")
    )
    return find_archives(spark, folder)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path`` from the folder's manifest, falling back to ``*.warc.gz`` files."""
    manifest_path = join_path(folder, "manifest")
    if glob_paths(spark, manifest_path):
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    return spark.read.format("binaryFile").load(folder, **options).select("path")


def read_archives(archives: DataFrame, *, strict: bool = True) -> DataFrame:
    """Read the archives in ``path``, one row per record. One task reads each archive sequentially.

    Each row has the record's ``path``, ``offset``, ``stored_bytes``, ``record_type``, ``record_id``,
    ``date``, ``url``, ``page_id`` and ``payload``. A revisit has no payload, but references the
    response in ``refers_to_record`` and its page in ``refers_to``. ``payload_bytes`` and
    ``payload_digest`` (hexadecimal SHA-1) describe the full payload; for a revisit they come from
    its headers. Missing header fields are null. Null paths are skipped and duplicates are read once.

    Corrupt compression or framing fails the job. So does a block or payload digest mismatch, unless
    ``strict`` is false, in which case the record is returned with ``verified`` set to false.
    """
    ship_library(archives.sparkSession)
    paths = archives.select("path").dropna().distinct()
    partitioned_paths = paths.repartition(max(paths.count(), 1))
    return partitioned_paths.mapInArrow(
        partial(_read_partition, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_duplicate_payloads(large_pages: DataFrame) -> DataFrame:
    """Return rows that duplicate the payload of a higher-id page, with the max id in ``refers_to``."""
    large_pages = stage_table(large_pages)
    digest_groups = large_pages.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), expr("count(*) n")
    )
    responses = stage_table(
        digest_groups.where("n > 1 AND refers_to IS NOT NULL").drop("n")
    )
    return stage_table(
        salted_lookup_join(large_pages, responses, "digest").where(
            "NOT page_id <=> refers_to"
        )
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _write_partition(
    folder: str, archive_bytes: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_record(date, **page) for batch in batches for page in batch.to_pylist()
    )
    for first_record in records:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        fs, fs_path = _resolve_filesystem(folder)
        fs.create_dir(fs_path)
        with fs.open_output_stream(
            join_path(fs_path, filename), None, _BUFFER_BYTES
        ) as archive:
            for member in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + archive.write(member)
                if n_bytes >= archive_bytes:
                    break
        manifest_entry = {
            "path": join_path(folder, filename),
            "n_records": n_records,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes | None,
    size: int,
    digest: str,
    refers_to: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": format_sha1_digest(digest),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, digest),
            "Refers-To-Page-ID": refers_to,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return serialize_record(
        fields, f"{http_header}\r\n\r\n".encode() + (payload or b""), _GZIP_LEVEL
    )


def _read_partition(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        try:
            yield from _read_archive(path, strict)
        except MalformedInputError as error:
            raise MalformedInputError(f"{path}: {error}") from error


def _read_archive(path: str, strict: bool) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _resolve_filesystem(path)
    rows, buffered_bytes = [], 0
    with fs.open_input_stream(fs_path, None, _BUFFER_BYTES) as archive:
        for offset, size, member in iter_gzip_members(
            iter(partial(archive.read, _CHUNK_BYTES), b"")
        ):
            location = {"path": path, "offset": offset, "stored_bytes": size}
            row = location | _record_to_row(WarcRecord.parse(member))
            if strict and not row["verified"]:
                raise MalformedInputError(
                    f"the record at byte {offset} does not match its digest"
                )
            rows.append(row)
            if (buffered_bytes := buffered_bytes + len(member)) >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: WarcRecord) -> dict[str, object]:
    fields = record.fields
    http_headers, payload = record.parts()
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "verified": record.digests_agree(payload),
    }
    if row["record_type"] != "revisit":
        digest = hashlib.sha1(payload).hexdigest()
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    algorithm, digest = parse_digest(fields.get("warc-payload-digest", "")) or (
        None,
        None,
    )
    size = _parse_int(http_headers.get("content-length"))
    return row | {
        "payload_bytes": size,
        "payload_digest": digest if algorithm == "sha1" else None,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
