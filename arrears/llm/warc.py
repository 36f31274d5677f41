"""Read and write web pages as WARC 1.1 records in indexed, seekable Zstandard bundles.

An archive is a directory containing ``bundles`` and ``index``. Tasks stream their pages into
bundles and return each record's location: a frame and an offset within it. Every task attempt uses
unique file names, and only files listed in the index belong to the archive. Spark commits the
index, so a failed or retried task can at worst leave orphaned files that are never read.

Executors access the bundles through Arrow file systems: shared disks, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, nullif, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from arrears.llm.columns import encode_utf8
from arrears.llm.frames import split_by_ids
from arrears.llm.seekable import SeekableFile, build_seek_table
from arrears.llm.shipping import prepare_workers
from arrears.operators.dedup import union_all
from arrears.operators.sizing import shuffle_width
from arrears.operators.skew import find_column_hot_keys, salted_join
from arrears.sources.files import Folder
from arrears.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class BundleConfig:
    """Size thresholds and compression level for bundle files.

    A frame is flushed after ``frame_bytes`` of uncompressed records, and a file rolls over after
    ``bundle_bytes`` of compressed frames. Larger frames compress better, but reading one record
    requires decompressing its entire frame.
    """

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a record ID. It includes the digest so revisits resolve even if pages share an ID."""
    return f"<urn:x-page:{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = record_id.split(":")[2]
    return int(raw_id) if raw_id else None


def format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return a page's record ID and bytes. Revisits keep the HTTP header but omit the payload."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    digest = _digest(payload)
    record_id = _make_record_id(page["page_id"], digest)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or NO_URL
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(page["refers_to"], digest)
    return record_id, _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Parse a record from ``format_record``. Raise ``ValueError`` on a payload digest mismatch."""
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and _digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields["WARC-Refers-To"]) if is_revisit else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _bundles_uri(spark: SparkSession, archive: str) -> str:
    """Return the bundle directory URI, mapping Hadoop's ``s3a`` and ``s3n`` to Arrow's ``s3``."""
    return re.sub(r"^s3[an]:", "s3:", Folder(spark, f"{archive}/bundles").uri)


def _iter_frames(
    pages: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list]]:
    """Yield each frame's uncompressed content and index entries. Records never span frames."""
    content, entries = bytearray(), []
    for page in pages:
        record_id, record = format_record(page, date)
        id_fields = {"record_id": record_id, "page_id": page["page_id"]}
        entries.append({**id_fields, "offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, bundling: BundleConfig
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    compressor = zstandard.ZstdCompressor(bundling.level, write_checksum=True)
    frames = _iter_frames(_rows(batches), date, bundling.frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid4().hex}.warc.zst"
        frame_sizes = []
        with fs.open_output_stream(f"{directory}/{bundle}", compression=None) as file:
            for content, entries in chain([first_frame], frames):
                location = {"bundle": bundle, "frame": len(frame_sizes)}
                frame_sizes.append(
                    (file.write(compressor.compress(content)), len(content))
                )
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in entries], _INDEX_SCHEMA
                )
                if file.tell() >= bundling.bundle_bytes:
                    break
            file.write(build_seek_table(frame_sizes))


def _read_bundles(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{directory}/{bundle}") as file:
            seekable = SeekableFile(file)
            for frame, entries in groupby(bundle_entries, itemgetter("frame")):
                content = seekable.frame(frame)
                records = (
                    content[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in entries
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(parse_record, records)), _RECORDS_SCHEMA
                )


def _mark_duplicate_payloads(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Add a ``refers_to`` column pointing each duplicate payload to its canonical page.

    Duplicates are detected by digest alone. Only pages that share a payload are shuffled.
    """
    is_eligible = length("payload") >= revisit_from_bytes
    hashed_pages = pages.withColumn(
        "digest", when(is_eligible, unhex(sha2("payload", 256)))
    )
    digests = materialize(hashed_pages.select("page_id", "digest"))
    canonical_ids = materialize(
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("digest").alias("holders"))
        .where("holders > 1")
        .drop("holders")
    )
    duplicates, unmatched = split_by_ids(hashed_pages, canonical_ids, "digest")
    hot_keys = find_column_hot_keys(digests, "digest")
    joined = salted_join(
        duplicates, canonical_ids, "digest", "left", hot=hot_keys, spread_by="page_id"
    )
    refers_to = nullif("original", "page_id").alias("refers_to")
    return union_all([unmatched, joined]).select(*pages.columns, refers_to)


def write_archive(
    pages: DataFrame,
    archive: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    bundling: BundleConfig = BundleConfig(),
) -> None:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` to a new archive.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the
    largest ID becomes the response record, and the others become revisits that refer to it. All
    records are timestamped with ``captured_at``, which defaults to now. Writing to an existing
    archive raises an error and leaves it unchanged.

    Null HTML becomes an empty payload, a null or empty URL becomes ``NO_URL``, and whitespace in
    URLs is percent-encoded. No rows are dropped: a null ID sorts lowest, and rows with the same ID
    and payload get the same record type and record ID. Other columns are ignored. Empty input
    produces an empty archive.
    """
    prepare_workers(pages.sparkSession)
    encoded = pages.select(
        col("page_id").cast("bigint"), "url", encode_utf8("html").alias("payload")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = _bundles_uri(pages.sparkSession, archive)
    records = _mark_duplicate_payloads(encoded, revisit_from_bytes)
    writer = partial(_write_bundles, uri=uri, date=date, bundling=bundling)
    records.mapInArrow(writer, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{archive}/index"
    )


def read_index(spark: SparkSession, archive: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, bundle, frame, in-frame offset and length."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive}/index"
    )


def read_records(index: DataFrame, archive: str) -> DataFrame:
    """Read the records in ``index``, which may be filtered. Only the referenced frames are read.

    A revisit has a null ``payload`` but carries the size and digest of the one it ``refers_to``.
    """
    prepare_workers(index.sparkSession)
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(shuffle_width(index), "bundle", "frame")
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(
            partial(_read_bundles, uri=_bundles_uri(index.sparkSession, archive)),
            from_arrow_schema(_RECORDS_SCHEMA),
        )
    )
