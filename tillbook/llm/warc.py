"""Write pages to deduplicated WARC archives, and read archives with recovery from corrupt records."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, make_valid_utf8, sha2, struct, when
from pyspark.sql.types import StructType

from tillbook.llm import warc_format
from tillbook.llm.columns import broadcast_if_small, text_or_empty
from tillbook.llm.shared_files import resolve_filesystem
from tillbook.llm.tasks import Columns, map_partitions, map_rows, pieces
from tillbook.sources import folders

ARCHIVE_SEGMENT_SCHEMA = """
    file string, offset bigint, length bigint, problem string, record_type string, page_id bigint, url string,
    refers_to bigint, payload_bytes bigint, payload_digest string, payload binary, fields map<string, string>
"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,18})\b")
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 3,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new or empty shared ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record, and the others
    become revisit records that refer to it and have no payload. Duplicate rows each produce a record of the same type.
    A page with a null id is never a revisit target. A null URL becomes ``about:blank``, characters that are invalid in
    a URI are percent-encoded, and other columns are ignored.

    Returns (``file``, ``n_records``, ``n_bytes``). Files roll over once they reach ``file_bytes``. Tasks write hidden
    temporary files, and only those from committed tasks are published, so failed or retried tasks cannot duplicate
    records. A ``_SUCCESS`` marker is written on completion.
    """
    spark = pages.sparkSession
    folder = folders.qualify_path(spark, folder)
    if any(not name.startswith(".") for name in folders.list_names(spark, folder)):
        raise FileExistsError(f"{folder} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for chunk in pieces(batches, "payload", _BATCH_BYTES)
            for row in chunk.to_pylist()
        )
        records = (
            warc_format.serialise_record(
                *_build_record(date, **row), gzip_level=gzip_level
            )
            for row in rows
        )
        file_system, path = resolve_filesystem(folder)
        file_system.create_dir(path)
        for first_record in records:
            name = f"pages-{uuid.uuid4().hex}{suffix}"
            n_records = 0
            n_bytes = 0
            with file_system.open_output_stream(
                f"{path}/.{name}.open", None, 1 << 20
            ) as stream:
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                    if n_bytes >= file_bytes:
                        break
            yield {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}

    def publish_file(name: str, n_records: int, n_bytes: int) -> Columns:
        file_system, path = resolve_filesystem(folder)
        if not file_system.get_file_info(f"{path}/{name}").is_file:
            file_system.move(f"{path}/.{name}.open", f"{path}/{name}")
        return {
            "file": [f"{folder}/{name}"],
            "n_records": [n_records],
            "n_bytes": [n_bytes],
        }

    def stage_and_publish() -> DataFrame:
        stats = "n_records bigint, n_bytes bigint"
        staged = map_partitions(
            _with_revisit_targets(pages, min_revisit_bytes),
            stage_files,
            f"name string, {stats}",
        )
        return map_rows(
            folders.materialize(staged), publish_file, f"file string, {stats}"
        )

    files = folders.materialize_result(spark, stage_and_publish)
    folders.create_text(spark, f"{folder}/_SUCCESS", "")
    return files


def read_archives(
    spark: SparkSession, location: str, *, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``location`` as rows of :data:`ARCHIVE_SEGMENT_SCHEMA`.

    Each row is a valid record or a quarantined byte range. Quarantined rows set only ``file``, ``offset``, ``length``
    and ``problem``; valid records have a null ``problem``. See :func:`warc_format.scan_archive` for the validation
    rules. A revisit's ``payload`` is empty, while ``payload_bytes`` and the hex SHA-256 ``payload_digest`` describe
    the full payload, if the record declares them. An empty file produces no rows. Each file is streamed by one task,
    and records or gzip members larger than ``max_record_bytes`` are quarantined to bound memory use.
    """
    columns = StructType.fromDDL(ARCHIVE_SEGMENT_SCHEMA).names

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, path = resolve_filesystem(file)
            rows, buffered_bytes = [], 0
            with file_system.open_input_file(path) as source:
                for offset, length, record, problem in warc_format.scan_archive(
                    source, max_record_bytes
                ):
                    rows.append(
                        {
                            "file": file,
                            "offset": offset,
                            "length": length,
                            "problem": problem,
                        }
                    )
                    if record:
                        rows[-1] |= _record_to_row(record)
                    buffered_bytes += 1024 + len(rows[-1].get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield {
                            name: [row.get(name) for row in rows] for name in columns
                        }
                        rows, buffered_bytes = [], 0
            yield {name: [row.get(name) for row in rows] for name in columns}

    files = spark.read.load(
        location,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return map_partitions(files.select("path"), read_files, ARCHIVE_SEGMENT_SCHEMA)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload``, ``digest`` and revisit target (``original``), if any.

    Only digests are aggregated. Payloads are shuffled only if there are too many duplicated digests to broadcast.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    original = F.min(when(col("page_id").isNotNull(), struct("page_id", "url"))).alias(
        "original"
    )
    by_digest = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = (
        by_digest.agg(original, count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    originals = broadcast_if_small(
        folders.materialize(duplicates),
        "octet_length(concat_ws('', digest, original.url))",
    )
    joined = hashed_pages.join(originals, "digest", "left")
    return joined.withColumn(
        "original", expr("if(page_id <=> original.page_id, NULL, original)")
    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> tuple[dict[str, object], bytes]:
    def make_record_id(target_id: int | None, target_url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_url} {date} {target_id} {digest}').urn}>"

    def encode_uri(target_url: str | None) -> str:
        return quote(target_url, _URI_PUNCTUATION) if target_url else "about:blank"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if not original:
        return fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original["page_id"], original["url"]),
        "WARC-Refers-To-Target-URI": encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return fields | revisit_fields, _HTTP_HEADER_TEMPLATE % len(payload)


def _record_to_row(record: warc_format.WarcRecord) -> dict[str, object]:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(warc_format.END_OF_HEADER)
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_CONTENT_LENGTH.search(http_header)
        algorithm, digest_bytes = warc_format.parse_digest(
            fields.get("warc-payload-digest", "")
        ) or (None, None)
        length = length_match and int(length_match[1])
        digest = digest_bytes.hex() if algorithm == "sha256" else None
    else:
        length = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "record_type": fields["warc-type"],
        "page_id": _parse_page_id(fields.get("page-id", "")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_page_id(fields.get("refers-to-page-id", "")),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload,
        "fields": list(fields.items()),
    }


def _parse_page_id(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )
