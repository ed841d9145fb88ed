"""All pages and records in these tests are synthetic, and the archives are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import sort_rows, random_text, table
from tests.support import assert_matches_sql, collect_sorted_rows
from tillbook.llm import plain_sql, queries, warc
from tillbook.llm.warc_format import scan_archive, serialise_record

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(record_id, gzip_level, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    return serialise_record(
        fields,
        (
            random_text(record_id, 10 + 20 * record_id).encode()
            if block is None
            else block
        ),
        gzip_level=gzip_level,
    )


def read(data, most_bytes=1 << 30):
    return list(scan_archive(pa.BufferReader(bytes(data)), most_bytes))


def read_ids_or_errors(data, **limits):
    return [
        segment.problem or int(segment.record.fields["warc-record-id"][7:-1])
        for segment in read(data, **limits)
    ]


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_recovers_intact_records_after_random_corruption(gzip_level):
    rng = random.Random(0)
    originals = [record(record_id, gzip_level) for record_id in range(12)]
    blocks = [read(original)[0].record.block for original in originals]
    for _ in range(300):
        records = list(originals)
        corrupted_ids = rng.sample(range(12), 3)
        for record_id in corrupted_ids:
            offset = rng.randrange(len(records[record_id]))
            inserted_bytes = rng.randbytes(rng.choice([0, 1, 50]))
            n_deleted = rng.choice([1, 30, 9999])
            records[record_id] = (
                records[record_id][:offset]
                + inserted_bytes
                + records[record_id][offset + n_deleted :]
            )
        data = b"".join(records)
        segments = read(data)
        recovered_ids = [
            blocks.index(segment.record.block) for segment in segments if segment.record
        ]
        assert set(recovered_ids) >= set(range(12)) - set(
            corrupted_ids
        ) and recovered_ids == sorted(set(recovered_ids))
        assert (
            b"".join(
                data[segment.offset : segment.offset + segment.length]
                for segment in segments
            )
            == data
        )


def test_reports_error_for_each_corrupt_segment():
    uncompressed = [record(n, None) for n in range(3)]
    compressed = [record(n, 6) for n in range(3)]
    assert read_ids_or_errors(b"") == []
    assert read_ids_or_errors(
        b"junk WARC/1.1\r\n \x1f\x8b\x08" + uncompressed[0] + compressed[1]
    ) == ["no version line", 0, 1]
    assert read_ids_or_errors(
        uncompressed[0].replace(b" w", b" x", 1) + uncompressed[1]
    ) == ["wrong block digest", 1]
    assert read_ids_or_errors(uncompressed[0][:-9] + uncompressed[1]) == [
        "wrong length",
        1,
    ]
    assert read_ids_or_errors(
        uncompressed[0].replace(b"Length: ", b"Length: -") + uncompressed[1]
    ) == ["malformed header", 1]
    assert read_ids_or_errors(
        uncompressed[0][:25] + uncompressed[1] + uncompressed[2][:30]
    ) == ["malformed header", 1, "truncated header"]
    assert read_ids_or_errors(compressed[0][:-8] + bytes(8) + compressed[1]) == [
        "corrupt gzip member",
        1,
    ]
    assert read_ids_or_errors(compressed[1] + compressed[2][:-5]) == [
        1,
        "truncated gzip member",
    ]
    assert read_ids_or_errors(
        gzip.compress(uncompressed[0] + b"junk" + uncompressed[1])
    ) == [0, "no version line", 1]
    assert read_ids_or_errors(
        record(0, 6, bytes(10**6)) + compressed[1], most_bytes=10**5
    ) == ["oversized gzip member", 1]


def test_handles_nested_archive_and_long_corrupt_segment():
    assert read_ids_or_errors(record(5, None, record(1, None) + record(2, 6))) == [5]
    corrupt_segment, valid_segment = read(bytes(9_000_000) + record(1, 6))
    assert (corrupt_segment.offset, corrupt_segment.length, valid_segment.offset) == (
        0,
        9_000_000,
        9_000_000,
    )


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:4>\r\nWARC-Date: 2026\r\n"
    external_record = (
        header
        + b"Content-Length: 4\r\nWARC-Block-Digest: sha1:"
        + digest
        + b"\r\n\r\nbody\r\n\r\n"
    )
    assert read_ids_or_errors(
        external_record + external_record.replace(b"body", b"b0dy")
    ) == [4, "wrong block digest"]


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_edge_case_pages_round_trip(spark, tmp_path, gzip_level):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = f"\r\n\r\nWARC/1.1\r\n{random_text(0, 900_000)}"
    cases = [
        (7, "http://a.example/\r\nWARC-Type: é", large_html, None),
        (7, "http://a.example/\r\nWARC-Type: é", large_html, None),
        (2**63 - 1, None, large_html, 7),
        (None, "", large_html, 7),
        (None, "http://b.example", huge_html, None),
        *(
            (n, "http://c.example", html, None)
            for n, html in enumerate([small_html, small_html, "", None], start=-4)
        ),
    ]
    pages_df = table(spark, cases, PAGES_SCHEMA).withColumns(
        {"digest": lit(1), "payload": lit(2)}
    )
    manifest = warc.write_archives(
        pages_df, f"{tmp_path}/out here", gzip_level=gzip_level, file_bytes=500
    ).collect()
    files_on_disk = {
        path.name for path in tmp_path.glob("out here/*") if path.suffix != ".crc"
    }
    assert files_on_disk == {"_SUCCESS", *(Path(row.file).name for row in manifest)}
    assert len(manifest) > 3 and sum(row.n_records for row in manifest) == len(cases)

    def make_expected_row(page_id, payload, refers_to):
        record_type, stored_payload = (
            ("revisit", b"") if refers_to else ("response", payload)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
            stored_payload,
        )

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_rows(
        warc.read_archives(spark, f"{tmp_path}/out here"), *columns
    ) == sort_rows(
        make_expected_row(page_id, (html or "").encode(), refers_to)
        for page_id, _, html, refers_to in cases
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, f"{tmp_path}/out here")


def test_reports_corrupt_segments_alongside_recovered_records(spark, tmp_path):
    warc.write_archives(
        table(
            spark, [(n, None, random_text(n, 200)) for n in range(9)], PAGES_SCHEMA
        ).coalesce(1),
        str(tmp_path),
    )
    target_record = (
        warc.read_archives(spark, str(tmp_path)).where("page_id = 4").first()
    )
    with next(tmp_path.glob("*.warc.gz")).open("r+b") as archive:
        archive.seek(target_record.offset + 100)
        archive.write(b"damage")
    segments_df = warc.read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(segments_df.where("problem IS NULL"), "page_id") == [
        (n,) for n in range(9) if n != 4
    ]
    assert collect_sorted_rows(
        segments_df.dropna(subset="problem"), "file", "offset", "length"
    ) == [target_record[:3]]


def test_handles_empty_input(spark, tmp_path):
    assert warc.write_archives(
        table(spark, [], PAGES_SCHEMA), f"{tmp_path}/new"
    ).isEmpty()
    assert warc.read_archives(spark, f"{tmp_path}/new").isEmpty()


def test_sample_pages_match_sql(spark, usual_shop):
    assert_matches_sql(
        queries.archived_pages(spark, usual_shop),
        usual_shop,
        plain_sql.ARCHIVED_PAGES_SQL,
    )
