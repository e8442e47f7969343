"""Read and write web pages as WARC archives, using revisit records for duplicate payloads.

Executors stream files through Arrow filesystems: a shared mount, S3, GCS or HDFS. Each task attempt
writes uniquely named files, and only files from successful attempts are committed to the manifest.
Readers use the manifest, so executor failures cannot drop or duplicate records.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticklake.llm.kernels import warc_format
from ticklake.operators.joins import aggregate_for_skew_join
from ticklake.sources import files

_EPOCH = datetime.fromtimestamp(0, UTC)
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PRINTABLE_ASCII = bytes(range(0x21, 0x7F))
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})", re.IGNORECASE)
_BATCH_BYTES = 8 * 1024**2

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1024**3,
    gzip_level: int = 1,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id``
    gets the response record and the rest get revisit records. Null IDs sort last and are never
    referenced. Duplicate rows produce identical records. A null ``html`` becomes an empty payload,
    a null ``url`` is omitted, and invalid URL characters are percent-encoded. Timestamps come from
    ``time_column`` and default to the Unix epoch. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    timestamp_micros = F.unix_micros(time_column) if time_column else F.lit(None)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce(timestamp_micros, F.lit(0)).alias("micros"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    eligible = captures.where(F.length("payload") >= min_revisit_bytes)
    payload_stats = aggregate_for_skew_join(
        eligible, ["content"], original=F.min("page_id"), copies=F.count("*")
    )
    records = captures.join(payload_stats.where("copies > 1"), "content", "left").drop(
        "copies"
    )
    uri = files.qualify_path(pages.sparkSession, folder)
    write_partition = partial(
        _write_files, folder=uri, file_bytes=file_bytes, level=gzip_level
    )
    records.mapInArrow(write_partition, "archive string").write.parquet(
        f"{folder}/manifest"
    )


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the captures written by `write_archives`. See `read_from_manifest` for the output."""
    return read_from_manifest(
        spark.read.parquet(f"{folder}/manifest"), folder, with_payloads
    )


def read_from_manifest(
    manifest: DataFrame, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read one row per response or revisit record, with its ``offset``, from any crawler's archives.

    The manifest's ``archive`` column lists ``.warc.gz`` paths relative to ``folder``. Other record
    types are not captures and are skipped.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit, whose
    own ``payload`` is null. They are null if the revisit omits them, as is ``page_id`` in
    third-party archives. A response that does not match its declared SHA-1 raises an error.
    """
    schema = (
        _RECORD_SCHEMA
        if with_payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    uri = files.qualify_path(manifest.sparkSession, folder)
    read_partition = partial(_read_files, folder=uri, schema=schema)
    archives = manifest.select("archive").repartition(max(manifest.count(), 1))
    return archives.mapInArrow(read_partition, from_arrow_schema(schema))


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = files.resolve_arrow_path(folder)
    records = (_serialize_record(level, **capture) for capture in _iter_rows(batches))
    record = next(records, None)
    while record:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        filesystem.create_dir(base_path)
        with filesystem.open_output_stream(
            f"{base_path}/{filename}", None, buffer_size=2**20
        ) as file:
            while record and file.tell() < file_bytes:
                file.write(record)
                record = next(records, None)
        yield pa.record_batch({"archive": [filename]})


def _serialize_record(
    level: int,
    page_id: int | None,
    url: str | None,
    micros: int,
    payload: bytes,
    content: bytes,
    original: int | None,
) -> bytes:
    is_revisit = original not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, content),
        "WARC-Date": f"{_EPOCH + timedelta(microseconds=micros):%Y-%m-%dT%H:%M:%S.%fZ}",
        "WARC-Target-URI": url and quote(url, safe=_PRINTABLE_ASCII),
        "WARC-Payload-Digest": f"sha1:{_sha1_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE_URI
        fields["WARC-Refers-To"] = _record_id(original, content)
        fields["Refers-To-Page-ID"] = original
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.serialize_message(
        "HTTP/1.1 200 OK", headers, b"" if is_revisit else payload
    )
    return warc_format.build_compressed_record(fields, block, level)


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = files.resolve_arrow_path(folder)
    for entry in _iter_rows(batches):
        rows, buffered_bytes = [], 0
        with filesystem.open_input_stream(
            f"{base_path}/{entry['archive']}", None
        ) as file:
            for offset, length, fields, block in warc_format.read_records(file):
                if fields.get("warc-type") not in ("response", "revisit"):
                    continue
                rows.append(
                    _parse_record(fields, block)
                    | entry
                    | dict(offset=offset, length=length)
                )
                if (buffered_bytes := buffered_bytes + len(block)) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_record(fields: dict[str, str], block: bytes) -> dict[str, object]:
    is_http = block.startswith(b"HTTP/")
    headers, payload = warc_format.parse_message(block) if is_http else ({}, block)
    digest_match = _BASE32_SHA1.fullmatch(fields.get("warc-payload-digest", ""))
    declared_digest = digest_match and digest_match[1].upper()
    if fields["warc-type"] == "revisit":
        size = _parse_int(headers.get("content-length"))
        digest = declared_digest
        payload = None
    else:
        size, digest = len(payload), _sha1_digest(payload)
    if declared_digest not in (None, digest):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "url": _normalize_target_uri(fields.get("warc-target-uri")),
        "date": fields["warc-date"],
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _normalize_target_uri(url: str | None) -> str | None:
    """Unwrap and percent-encode the URL; some WARC 1.0 writers add angle brackets or leave spaces."""
    if url and url[0] + url[-1] == "<>":
        url = url[1:-1]
    return url and quote(url, safe=_PRINTABLE_ASCII)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{content_hash.hex()}').urn}>"


def _sha1_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
