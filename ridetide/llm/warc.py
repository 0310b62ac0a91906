"""WARC 1.1 archives of web pages: written in parallel, and read by byte range through an index.

Each record is a separate gzip member. Tasks access the archive folder through Arrow file systems.
Orphaned files from failed tasks are not indexed, so they are never read.
"""

import base64
import hashlib
import uuid
import zlib
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridetide.llm import capture_index
from ridetide.llm.capture_index import (
    GZIP_WBITS,
    task_attempt_filename,
    iter_chunks,
    locations_to_batch,
    iter_rows,
)
from ridetide.llm.kernels.blocks import Batches
from ridetide.llm.staging import scratch_tables
from ridetide.runtime import spread
from ridetide.sources.folder_tasks import open_folder
from ridetide.sources.storage import Location

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 1
_READ_BYTES = 4 * 2**20
_RECORD_SCHEMA = pa.schema(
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


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    block_lines: int = capture_index.BLOCK_LINES,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into a new, indexed folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is a response record and the rest are revisit records. Smaller pages are always responses.

    Null html becomes an empty payload, and long html is not truncated. A null URL is stored as
    empty; invalid URL characters are percent-encoded. A null id sorts last and reads back as null.
    Duplicate rows produce duplicate records. An empty table produces an empty index.
    """
    location = Location(pages.sparkSession, folder)
    location.make_folder()
    root = location.uri()
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Batches:
        rows = iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        (fs, base_path), filename = open_folder(root), task_attempt_filename("warc.gz")
        with fs.open_output_stream(
            f"{base_path}/{filename}", None, buffer_size=2**20
        ) as stream:
            stream.write(_build_warcinfo_record(filename, date))
            for chunk in iter_chunks(chain([first_row], rows), 256):
                locations = []
                for key, *page in chunk:
                    record = _build_page_record(date, *page)
                    locations.append((key, filename, stream.tell(), len(record)))
                    stream.write(record)
                yield locations_to_batch(locations)

    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit(""))).alias(
            "url"
        ),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 used for record digests has known collisions.
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    with scratch_tables() as stage:
        dedup_candidates = rows.where(F.length("payload") >= min_revisit_bytes)
        originals = stage(_find_original_pages(dedup_candidates), "repeated-payloads")
        captures = rows.join(originals, "content", "left").select(
            capture_index.url_key(F.col("url")).alias("key"),
            "page_id",
            "url",
            "payload",
            F.when(F.col("original") != _page_sort_key(), F.col("original")).alias(
                "original"
            ),
        )
        locations = stage(
            captures.mapInArrow(write_partition, capture_index.LOCATION_SCHEMA),
            "captures",
        )
        capture_index.write_index(locations, index_folder(folder), block_lines)


def index_folder(folder: str) -> str:
    """Return the path of an archive folder's capture index."""
    return f"{folder}/index"


def fetch_pages(urls: DataFrame, folder: str) -> DataFrame:
    """Return all records whose URL key matches that of an input ``url``; see ``read_records``."""
    return read_records(capture_index.lookup_urls(urls, index_folder(folder)), folder)


def read_records(locations: DataFrame, folder: str) -> DataFrame:
    """Read the records at the locations returned by the index, and verify their digests.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page),
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) of the full payload, and ``payload``,
    which is null for a revisit. A corrupt record raises an error.
    """
    root = Location(locations.sparkSession, folder).uri()

    def read_partition(batches: Batches) -> Batches:
        fs, base_path = open_folder(root)
        records, batch_bytes = [], 0
        for filename, file_ranges in groupby(iter_rows(batches), itemgetter(0)):
            with fs.open_input_file(f"{base_path}/{filename}") as stream:
                for _, offset, length in file_ranges:
                    record = zlib.decompress(stream.read_at(length, offset), GZIP_WBITS)
                    records.append(parse_record(record))
                    if (batch_bytes := batch_bytes + len(record)) >= _READ_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    ranges = locations.select("file", "offset", "length")
    regions = ranges.withColumn("region", F.floor(F.col("offset") / _READ_BYTES))
    sorted_ranges = spread(regions, "file", "region").sortWithinPartitions(
        "file", "offset"
    )
    return sorted_ranges.drop("region").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def parse_record(record: bytes) -> dict:
    """Parse a response or revisit record into a ``read_records`` row."""
    warc_header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_headers(warc_header)
    block = body[: int(fields["Content-Length"])]
    if (
        _digest(block) != fields["WARC-Block-Digest"]
        or body[len(block) :] != _BLANK_LINE
    ):
        raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged")
    http_header, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    digest = _digest(payload) if is_response else fields["WARC-Payload-Digest"]
    ids = [fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID")]
    page_id, refers_to = (None if text is None else int(text) for text in ids)
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_headers(http_header)["Content-Length"])
        ),
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _page_sort_key() -> Column:
    return F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url")


def _find_original_pages(pages: DataFrame) -> DataFrame:
    """Return the first page, by sort key, for each duplicated payload."""
    page_keys = pages.select("content", _page_sort_key().alias("page"))
    groups = page_keys.groupBy("content").agg(
        F.min("page").alias("original"), F.count("*").alias("n")
    )
    return groups.where("n > 1").drop("n")


def _build_page_record(
    date: str, page_id: int | None, url: str, payload: bytes, original: dict | None
):
    digest = _digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_PUNCTUATION),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_record(
        fields,
        _format_headers("HTTP/1.1 200 OK", http_fields)
        + (b"" if original else payload),
    )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: ridetide\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_record(fields: dict, block: bytes) -> bytes:
    block_fields = {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    record = _format_headers("WARC/1.1", fields | block_fields) + block + _BLANK_LINE
    return zlib.compress(record, _COMPRESSION_LEVEL, GZIP_WBITS)


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _record_id(*parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
