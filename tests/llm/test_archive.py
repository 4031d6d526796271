"""Tests that the archive deduplicates payloads and round-trips every record byte for byte."""

import base64
import gzip
import hashlib
import re
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelwise.llm import queries
from panelwise.llm.archive import archive_pages, archive_records, read_archive
from panelwise.llm.warc_files import read_warc_files, write_warc_files
from tests.helpers import assert_same_rows, get_physical_plan, create_session
from tests.llm.corpus import (
    create_df_with_conflicting_columns,
    create_pages_df,
    read_rows,
)

side_by_side = pytest.mark.side_by_side

NOON = datetime(2025, 1, 2, 12, tzinfo=timezone.utc)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(index, payload, is_http=True):
    block = (
        b"HTTP/1.1 200 OK\r\nX-Odd:  \xff %d\r\n\r\n" % index if is_http else b""
    ) + payload
    content_type = b"application/http" if is_http else b"image/png"
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-type:%s\r\nContent-Length: %d\r\n\r\n"
        % (content_type, len(block))
    )
    return header + block + b"\r\n\r\n"


def read_records(spark, archive_dir):
    return [row.record for row in read_archive(spark, str(archive_dir)).collect()]


def read_stored_payloads(archive_dir):
    [payloads_dir] = archive_dir.glob("*/payloads")
    return sorted(pq.read_table(payloads_dir)["payload"].to_pylist())


@side_by_side
def test_reports_sample_pages_and_marks_duplicates_as_revisits(
    spark, small_dir, tmp_path
):
    pages = read_rows(small_dir, "pages", "page_id", "url", "html")
    pages += [(-1, "http://copy/", pages[3][2]), (900, None, pages[3][2])]
    pages += [(901, "http://x/", None), (902, "é\r\n", "")]
    create_pages_df(spark, pages).write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_payload, expected = {}, []
    for page_id, _, page_html in sorted(pages):
        payload = (page_html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_reference))
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


@side_by_side
def test_edge_case_pages_produce_valid_warc_records(spark, tmp_path):
    long_html = "é\r\n\r\nWARC/1.1\r\n" * 100_000
    rows = [(1, "http://a/ b\r\nWARC-Type: x", long_html)] * 2 + [
        (None, None, long_html),
        (2, "http://c/", None),
    ]
    archive_pages(create_pages_df(spark, rows), str(tmp_path), NOON)
    parsed_records = []
    for record in read_records(spark, tmp_path):
        header, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert (
            int(fields["Content-Length"]) == len(block)
            and fields["WARC-Date"] == "2025-01-02T12:00:00Z"
        )
        parsed_records.append(fields | {"payload": block.split(b"\r\n\r\n", 1)[1]})
    records_by_id = {fields["WARC-Record-ID"]: fields for fields in parsed_records}
    for fields in parsed_records:
        response = records_by_id[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(response['payload'])}"
        assert fields is response or fields["payload"] == b""
    record_types = {
        (fields.get("WARC-Page-ID"), fields["WARC-Type"])
        for fields in records_by_id.values()
    }
    assert record_types == {
        ("1", "response"),
        ("1", "revisit"),
        (None, "revisit"),
        ("2", "response"),
    }
    assert read_stored_payloads(tmp_path) == [b"", long_html.encode()]


@side_by_side
def test_warc_files_round_trip_with_skewed_payloads(spark, tmp_path):
    payloads = [b"not found"] * 1200 + [b"", b"\x00\xff\r\n\r\n", bytes(range(256))]
    records = [
        make_warc_record(i, payload, i % 2) for i, payload in enumerate(payloads)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:600]))
    (tmp_path / "in" / "b c.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[600:]))
    )
    archive_records(
        read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    assert read_stored_payloads(tmp_path / "archive") == sorted(set(payloads))
    write_warc_files(
        read_archive(spark, str(tmp_path / "archive")), str(tmp_path / "out")
    )
    assert Counter(
        row.record for row in read_warc_files(spark, str(tmp_path / "out")).collect()
    ) == Counter(records)


@side_by_side
def test_preserves_malformed_records_but_rejects_truncated_file(spark, tmp_path):
    # Intentionally malformed records.
    records = [
        b"",
        b"\r\n\r\n",
        b"no header",
        make_warc_record(1, b"cut short")[:-6],
        b"a\r\n\r\n\r\n",
    ]
    archive_records(
        create_df_with_conflicting_columns(
            spark, "record binary", [(record,) for record in [*records, None]]
        ),
        str(tmp_path / "a"),
    )
    assert sorted(read_records(spark, tmp_path / "a")) == sorted(records)
    (tmp_path / "cut.warc").write_bytes(records[3])
    with pytest.raises(Exception, match="broken record"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


@side_by_side
def test_detects_corrupted_payload(spark, tmp_path):
    archive_pages(
        create_pages_df(spark, [(1, "http://a/", "true")]), str(tmp_path / "true"), NOON
    )
    for path in (tmp_path / "true").rglob("*.parquet"):
        table = pq.read_table(path)
        copy_path = tmp_path / "false" / path.relative_to(tmp_path / "true")
        if path.parent.name == "payloads":
            table = table.set_column(
                1, "payload", pa.array([b"false"] * table.num_rows, pa.binary())
            )
        copy_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, copy_path)
    (tmp_path / "false" / "layout.json").write_text(
        (tmp_path / "true" / "layout.json").read_text()
    )
    with pytest.raises(Exception, match="missing or damaged"):
        read_records(spark, tmp_path / "false")


@side_by_side
def test_empty_input_creates_empty_archive_that_is_not_overwritten(spark, tmp_path):
    archive_pages(create_pages_df(spark, []), str(tmp_path), NOON)
    assert read_records(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        archive_pages(create_pages_df(spark, []), str(tmp_path), NOON)


def test_read_shuffles_only_record_headers(spark, tmp_path, capsys):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    archive_pages(
        create_pages_df(
            session, [(page_id, None, str(page_id)) for page_id in range(20)]
        ),
        str(tmp_path),
        NOON,
    )
    assert (
        len(
            re.findall(
                r"\bExchange\b",
                get_physical_plan(read_archive(session, str(tmp_path)), capsys),
            )
        )
        == 1
    )
