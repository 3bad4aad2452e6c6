"""WARC archives: exact round trips, revisits, and files that are corrupted for the tests."""

import gzip
import hashlib
import random
from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from graphweft.errors import MalformedInputError
from graphweft.llm import jobs
from graphweft.llm.warc import find_archives, read_archives, write_archives
from graphweft.llm.warc_format import WarcRecord, iter_gzip_members, serialize_record
from tests.llm.support import create_df, query_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_by_id, collect_sorted_rows

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"


def make_third_party_record(block, declared=None, length=None):
    """Build a third-party-style record with WARC version 1.0, a folded header and a hex digest."""
    digest = hashlib.sha256(declared or block).hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: SHA-256:{digest}\r\n"
    return (
        f"{header}Content-Length: {length or len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 20])
def test_finds_gzip_members_for_any_chunk_size(chunk_bytes):
    random_bytes = random.Random(0).randbytes(5000)
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\n", gzip.compress(b"inner"), random_bytes]
    stream = b"".join(
        serialize_record({"WARC-Type": "resource"}, block, 1) for block in blocks
    )
    members = list(iter_gzip_members(map(bytes, batched(stream, chunk_bytes))))
    assert [WarcRecord.parse(member).block for _, _, member in members] == blocks
    assert all(
        gzip.decompress(stream[offset : offset + size]) == member
        for offset, size, member in members
    )


@pytest.mark.parametrize(
    ("stream", "complaint"),
    [
        (gzip.compress(make_third_party_record(b"text"))[:-3], "cut short"),
        (gzip.compress(make_third_party_record(b"text"))[:-8] + bytes(8), "damaged"),
        (gzip.compress(make_third_party_record(b"text", length=3)), "Content-Length"),
        (gzip.compress(make_third_party_record(b"text") * 2), "Content-Length"),
        (gzip.compress(b"<html>"), "no WARC record"),
    ],
    ids=["truncated", "wrong checksum", "wrong length", "two records", "no record"],
)
def test_corrupt_stream_raises_malformed_input_error(stream, complaint):
    with pytest.raises(MalformedInputError, match=complaint):
        [WarcRecord.parse(member) for _, _, member in iter_gzip_members([stream])]


@pytest.mark.usefixtures("as_if_large")
def test_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = random.Random(1).randbytes(3_000_000).hex()
    rows = [(i, f"http://example.com/{i}", large) for i in range(40)] + [
        (None, None, large)
    ]
    rows += [(50, "a\r\nb", small), (51, "", small), (52, "ü", None), (53, None, "")]
    rows += [(54, "", huge)]
    rows += [
        rows[0],
        rows[39],
        (None, None, "\r\n\r\n" * 300),
        (None, None, "\r\n\r\n" * 300),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows), "payload", "digest", "refers_to"
    )
    manifest_df = write_archives(
        pages_df, str(tmp_path / "a b%20c"), archive_bytes=2000
    )
    records = read_archives(manifest_df).collect()

    def make_expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 39
        stored_fields = (
            ("revisit", 39, None) if is_revisit else ("response", None, payload)
        )
        digest = hashlib.sha1(payload).hexdigest()
        return (
            page_id,
            url and url.replace("\r\n", "%0D%0A"),
            len(payload),
            digest,
            *stored_fields,
        )

    columns = (
        "page_id url payload_bytes payload_digest record_type refers_to payload".split()
    )
    actual = [tuple(record[column] for column in columns) for record in records]
    assert sorted(actual, key=repr) == sorted(
        (make_expected_row(*row) for row in rows), key=repr
    )
    response_ids = {record.record_id for record in records if record.page_id == 39}
    assert {record.refers_to_record for record in records} == {None, *response_ids}
    assert manifest_df.count() > 5 and manifest_df.groupBy().sum("n_records").first()[
        0
    ] == len(rows)


def test_ignores_orphan_file_from_failed_task(spark, out):
    write_archives(create_df(spark, PAGES_SCHEMA, [(1, "u", "text")]), out)
    (archive,) = Path(out).glob("*.warc.gz")
    Path(out, "lost.warc.gz").write_bytes(archive.read_bytes()[:50])
    assert collect_sorted_rows(
        read_archives(find_archives(spark, out)).select("page_id")
    ) == [(1,)]


def test_digest_mismatch_raises_when_strict_and_flags_record_otherwise(spark, tmp_path):
    records = [
        make_third_party_record(b"sound"),
        make_third_party_record(b"altered", declared=b"original"),
    ]
    (tmp_path / "other crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "empty.warc.gz").touch()
    archives_df = find_archives(spark, str(tmp_path))
    with pytest.raises(
        PythonException, match="crawl.warc.gz: .* does not match its digest"
    ):
        read_archives(archives_df).collect()
    lenient_df = read_archives(archives_df.union(archives_df), strict=False)
    assert collect_by_id(lenient_df["payload_bytes", "verified"]) == {5: True, 7: False}


def test_empty_input_produces_no_archives(spark, out):
    assert read_archives(
        write_archives(create_df(spark, PAGES_SCHEMA, []), out)
    ).isEmpty()


def test_archived_pages_matches_reference_sql(spark, medium):
    expected = query_rows(medium.dir, jobs.ARCHIVED_PAGES_SQL)
    assert_same_rows(jobs.archived_pages(spark, medium.dir), expected)
