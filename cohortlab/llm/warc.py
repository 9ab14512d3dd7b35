"""Write web pages as WARC archives, and read them back with segmented records reassembled.

An oversized record is stored as a first segment plus continuation records, which may appear in any file and in any
order. The reader groups them by origin id, sorts them by segment number and verifies the total length before
decoding the HTTP framing. Unsegmented records are decoded by the task that reads them and are never shuffled.
"""

import gzip
import io
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.llm.corpus import (
    BATCH_BYTES,
    Columns,
    split_batches,
    map_arrow_partitions,
    working_tables,
)
from cohortlab.llm.crowds import find_hot_join_keys
from cohortlab.llm.files import (
    list_files,
    create_output_folder,
    open_input,
    published,
    task_file_name,
)
from cohortlab.llm.warc_records import (
    Record,
    encode_chunked,
    extract_http_payload,
    read_records,
    record_id,
)
from cohortlab.relational.skew import repeat_rows
from cohortlab.sources.scratch import materialize

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# Standard WARC profile for a revisit whose payload digest matches an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Characters with special meaning in a URI, which must not be percent-encoded.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_PLACEHOLDER_URL = "about:blank"

_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string, n_segments int,"
    "status string, payload_bytes long, payload_digest string, payload binary"
)
_SEGMENT_SCHEMA = (
    "origin string, number long, total long, fields map<string, string>, block binary"
)
_ROWS_PER_BATCH = 1000


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
    gzip_level: int = 3,
    captured_at: datetime | None = None,
    file_bytes: int = 2**27,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new or empty folder.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: one row with the lowest id becomes the response, and the rest, including duplicate rows, become
    revisits. Null ids sort last, and a null URL is written as ``about:blank``. Bodies are encoded in chunks of
    ``chunk_bytes``, and record blocks are capped at ``segment_bytes``. Files roll over after the record that reaches
    ``file_bytes``, even between two segments, which bounds the work per read task.

    Returns each ``file`` with its ``n_records``.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_page_record(page: dict, record_key: str) -> Record:
        original_id = record_id(f"{folder}/{page['content'].hex()}")
        fields = {
            "WARC-Type": "revisit" if page["payload"] is None else "response",
            "WARC-Record-ID": (
                original_id if page["is_original"] else record_id(record_key)
            ),
            "WARC-Date": warc_date,
            "WARC-Target-URI": quote(page["url"] or _PLACEHOLDER_URL, _URI_SAFE_CHARS),
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": f"sha1:{b32encode(page['sha1']).decode()}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page["payload"] is None:
            return Record(
                fields
                | {
                    "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                    "WARC-Refers-To": original_id,
                },
                _HTTP_HEAD,
            )
        return Record(fields, _HTTP_HEAD + encode_chunked(page["payload"], chunk_bytes))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        path_prefix = f"{folder}/{task_file_name('')}"
        partition_pages = _iter_rows(split_batches(batches, "payload", BATCH_BYTES))
        records = (
            build_page_record(page, f"{path_prefix}/{index}")
            for index, page in enumerate(partition_pages)
        )
        members = (
            segment.gzipped(gzip_level)
            for record in records
            for segment in record.segments(segment_bytes)
        )
        return _write_rolling_files(members, path_prefix, file_bytes)

    with working_tables(spark):
        return materialize(
            map_arrow_partitions(
                _plan_records(pages, min_revisit_bytes),
                write_partition,
                "file string, n_records long",
            )
        )


def _write_rolling_files(
    members: Iterator[bytes], path_prefix: str, file_bytes: int
) -> Iterator[Columns]:
    """Write gzip members to numbered files, rolling over once a file reaches ``file_bytes``."""
    for file_index, first_member in enumerate(members):
        path = f"{path_prefix}-{file_index:05d}.warc.gz"
        n_records = 0
        n_bytes = 0
        with published(path) as stream:
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                if n_bytes >= file_bytes:
                    break
        yield {"file": [path], "n_records": [n_records]}


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record. Revisits have no payload and reference their response by content hash to avoid a join.

    Rows are sorted within partitions so that a retried task writes each record to the same file.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages_df = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    # SHA-1 is vulnerable to collision attacks, so deduplicate payloads by SHA-256.
    pages_df = pages_df.withColumns(
        {"content": F.unhex(F.sha2("payload", 256)), "sha1": F.unhex(F.sha1("payload"))}
    )
    should_dedupe = F.length("payload") >= min_revisit_bytes
    page_columns = [F.isnull("page_id").alias("lacks_id"), "page_id", "url"]

    content_groups = pages_df.where(should_dedupe).groupBy("content", "sha1")
    originals = content_groups.agg(
        F.min(F.struct(*page_columns, "payload")).alias("first")
    ).select("content", "sha1", "first.*")

    visits = materialize(
        pages_df.where(should_dedupe)
        .groupBy("content", "sha1", F.struct(*page_columns).alias("page"))
        .count()
    )
    visits = visits.withColumn("key", F.xxhash64("content"))
    first_visits = visits.groupBy("key", "content").agg(
        F.min("page").alias("first"), F.sum("count").alias("n_visits")
    )
    duplicates = find_hot_join_keys(visits, "key").join(
        visits, first_visits.where("n_visits > 1"), also_on=["content"]
    )
    n_revisits = F.col("count") - F.col("page").eqNullSafe(F.col("first")).cast("int")
    revisits = repeat_rows(
        duplicates.select("content", "sha1", "page.*", n_revisits.alias("count")),
        "count",
    )

    remaining_records = revisits.unionByName(
        pages_df.where(~should_dedupe), allowMissingColumns=True
    )
    originals = originals.sortWithinPartitions("content").withColumn(
        "is_original", F.lit(True)
    )
    return originals.unionByName(
        remaining_records.sortWithinPartitions("content", "page_id", "url"),
        allowMissingColumns=True,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per logical record.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, ``n_segments``, ``status``,
    ``payload_bytes``, ``payload_digest`` (base32 SHA-1) and ``payload``. Revisits have a declared digest but no payload.

    ``status`` is ``ok`` or an error code, in which case the payload is null: ``missing_segment``,
    ``conflicting_segments``, ``wrong_length``, ``broken_framing`` or ``wrong_digest``. Identical segments are
    deduplicated. A non-WARC file raises an error. Each task holds a bounded batch, or one full record, in memory.
    """
    files = _list_archive_files(spark, folder)
    segments = _scan(files, _parse_segment, _SEGMENT_SCHEMA, "block")
    return _scan(files, _parse_unsegmented_record, _RECORD_SCHEMA, "payload").union(
        _decode_records(_reassemble_segments(segments))
    )


def list_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of ``read_archives`` without ``payload``. Payloads are still decoded and verified.

    Each file is parsed once rather than twice: without payloads, the first pass is small enough to materialize.
    """

    def parse_segment_or_metadata(record: Record) -> dict:
        return _parse_segment(record) or _parse_unsegmented_record(record) | {
            "payload": None
        }

    schema = f"{_RECORD_SCHEMA}, {_SEGMENT_SCHEMA}"
    scanned = materialize(
        _scan(
            _list_archive_files(spark, folder),
            parse_segment_or_metadata,
            schema,
            "block",
        )
    )
    decoded = _decode_records(
        _reassemble_segments(scanned.where("block IS NOT NULL"))
    ).drop("payload")
    return scanned.where("block IS NULL").select(decoded.columns).union(decoded)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits without payloads, joining each revisit to its response.

    A revisit gets the response's ``payload_bytes``, and its page id as ``refers_to``. Both are null if the response
    is not in ``records``.
    """
    pages = records.where(F.col("record_type").isin("response", "revisit")).drop(
        "payload"
    )
    pages = materialize(
        pages.withColumn("key", F.xxhash64(F.coalesce("refers_to_record", "record_id")))
    )
    responses = pages.where("record_type = 'response'")
    revisits = pages.where("record_type = 'revisit'")
    response_lookup = responses.groupBy(
        "key", F.col("record_id").alias("refers_to_record")
    ).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    resolved = find_hot_join_keys(revisits, "key").join(
        revisits.drop("payload_bytes"), response_lookup, "left", ["refers_to_record"]
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("key")


def _list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_files(spark, folder, "*.{warc,warc.gz}").select("path")


def _scan(
    files: DataFrame,
    parse_record: Callable[[Record], dict | None],
    schema: str,
    large_column: str,
) -> DataFrame:
    """Stream each file and convert its records to rows, skipping those for which ``parse_record`` returns None."""
    column_names = StructType.fromDDL(schema).names

    def read_file(path: str) -> Iterator[Record]:
        with open_input(path) as raw:
            buffered = io.BufferedReader(raw, 2**20)
            yield from read_records(
                gzip.GzipFile(fileobj=buffered) if path.endswith(".gz") else buffered
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            parse_record(record)
            for file in _iter_rows(batches)
            for record in read_file(file["path"])
        )
        return _batch_rows(filter(None, rows), column_names, large_column)

    return map_arrow_partitions(files, scan_partition, schema)


def _parse_unsegmented_record(record: Record) -> dict | None:
    """Return a ``_RECORD_SCHEMA`` row, or None if the record is a segment."""
    return (
        None
        if "warc-segment-number" in record.fields
        else _build_record_row(record.fields, record.block, 1)
    )


def _parse_segment(record: Record) -> dict | None:
    """Return a ``_SEGMENT_SCHEMA`` row, or None if the record is not a segment."""
    fields = record.fields
    if "warc-segment-number" not in fields:
        return None
    segment_number = _parse_int(fields["warc-segment-number"])
    return {
        "origin": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
        "number": segment_number,
        "total": _parse_int(fields.get("warc-segment-total-length")),
        "fields": fields if segment_number == 1 else None,
        "block": record.block,
    }


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return each origin's first-segment headers, concatenated block, and any validation error as ``fault``."""
    records = segments.groupBy("origin").agg(
        F.first("fields", ignorenulls=True).alias("fields"),
        F.max("total").alias("total"),
        F.array_distinct(
            F.sort_array(F.collect_set(F.struct("number", "block")))
        ).alias("parts"),
    )
    segment_numbers = F.col("parts.number")
    n_segments = F.size("parts")
    reassembled = records.withColumn(
        "block",
        F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary"),
    )
    error_code = (
        F.when(
            F.size(F.array_distinct(segment_numbers)) < n_segments,
            "conflicting_segments",
        )
        .when(
            F.isnull("total")
            | (segment_numbers != F.sequence(F.lit(1).cast("long"), n_segments)),
            "missing_segment",
        )
        .when(F.length("block") != F.col("total"), "wrong_length")
    )
    return reassembled.select(
        "origin",
        "fields",
        "block",
        n_segments.alias("n_segments"),
        error_code.alias("fault"),
    )


def _decode_records(reassembled: DataFrame) -> DataFrame:
    """Decode reassembled records into ``_RECORD_SCHEMA`` rows."""
    column_names = StructType.fromDDL(_RECORD_SCHEMA).names

    def decode_row(row: dict) -> dict:
        fields = dict(row["fields"] or {"warc-record-id": row["origin"]})
        return _build_record_row(fields, row["block"], row["n_segments"], row["fault"])

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _batch_rows(
            map(decode_row, _iter_rows(split_batches(batches, "block", BATCH_BYTES))),
            column_names,
            "payload",
        )

    return map_arrow_partitions(reassembled, decode_partition, _RECORD_SCHEMA)


def _build_record_row(
    fields: Mapping[str, str],
    block: bytes,
    n_segments: int,
    error_code: str | None = None,
) -> dict:
    """Build a ``_RECORD_SCHEMA`` row, extracting the payload and verifying any declared base32 SHA-1 digest."""
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )
    payload = None
    if not error_code and fields.get("warc-type") != "revisit":
        payload = (
            extract_http_payload(block)
            if fields.get("content-type", "").startswith("application/http")
            else block
        )
        if payload is None:
            error_code = "broken_framing"
        elif (actual_digest := b32encode(sha1(payload).digest()).decode()) != (
            digest := digest or actual_digest
        ):
            error_code, payload = "wrong_digest", None
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "n_segments": n_segments,
        "status": error_code or "ok",
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_rows(
    rows: Iterable[dict], column_names: list[str], large_column: str
) -> Iterator[Columns]:
    """Group rows into columnar batches of bounded size, filling missing columns with null."""
    buffer, buffered_bytes = [], 0
    for row in chain(rows, [None]):
        if buffer and (
            row is None
            or buffered_bytes >= 4 * BATCH_BYTES
            or len(buffer) == _ROWS_PER_BATCH
        ):
            yield {
                name: [buffered_row.get(name) for buffered_row in buffer]
                for name in column_names
            }
            buffer, buffered_bytes = [], 0
        if row is not None:
            buffer.append(row)
            buffered_bytes += len(row.get(large_column) or b"")
