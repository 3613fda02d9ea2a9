"""Write web pages to WARC archives and read them back, reassembling segmented records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from itertools import repeat
from typing import IO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    length,
    lit,
    min_by,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfindex.llm.arrays import iter_rows, to_batches
from shelfindex.llm.partitioning import spread, with_group_min_max
from shelfindex.llm.warc_format import (
    MalformedRecordError,
    build_http_header,
    encode_chunked,
    parse_records,
    parse_response,
    encode_gzip_record,
)
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.sources import inbox
from shelfindex.storage.scratch import materialize, releasing_shuffles, scratch_scope

PAGE_ID_FIELD = "Page-ID"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7F]")
_CONTENT_SCHEMA = (
    "fields map<string, string>, status int, payload binary, problem string"
)
_RECORD_SCHEMA = f"archive string, {_CONTENT_SCHEMA}"
# Parser output: each row is either a complete record or a segment awaiting reassembly.
_PARSED_SCHEMA = f"{_CONTENT_SCHEMA}, origin string, number bigint, total_length bigint, block binary"


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for serializing pages as WARC records.

    Blocks larger than ``segment_bytes`` are split into continuation records. Payloads use chunked transfer
    encoding with chunks of ``chunk_bytes``, or Content-Length if that is None. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated.
    """

    segment_bytes: int = 16 << 10
    chunk_bytes: int | None = 4 << 10
    min_revisit_bytes: int = 100
    compression_level: int = 3
    captured_at: datetime = field(default_factory=partial(datetime.now, timezone.utc))


def write_archives(
    pages: DataFrame, output_dir: str, layout: ArchiveLayout | None = None
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Among pages with identical payloads, the one with the smallest id is written as a response and the rest as
    revisits. Pages with a null id and rows tied for the smallest id are always responses. A null ``html``
    becomes an empty payload, a null ``url`` is omitted, and spaces and control characters in URLs are
    percent-encoded. Spark commits the files, so a lost executor leaves no partial archive.
    """
    spark = pages.sparkSession
    layout = layout or ArchiveLayout()
    payload = coalesce("html", lit("")).cast("binary")
    pages = spread(
        pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    with releasing_shuffles(spark), scratch_scope(spark):
        dedup_candidates = pages.where(
            col("page_id").isNotNull() & (length("payload") >= layout.min_revisit_bytes)
        )
        dedup_candidates = materialize(dedup_candidates.drop("payload"))
        with_originals = with_group_min_max(
            dedup_candidates, "digest", struct("page_id", "url"), salt_by="page_id"
        )
        revisits = with_originals.where("page_id > least.page_id").select(
            "page_id", "digest", col("least").alias("original")
        )
        pages = pages.join(
            broadcast_if_small(materialize(revisits.distinct())),
            ["page_id", "digest"],
            "left",
        )
        members = _flat_map(
            pages, partial(_build_gzip_members, layout), "member binary"
        )
        # The text writer passes bytes through, and the NUL line separator restores each member's stripped last byte.
        members.select(col("member").cast("string")).write.text(
            output_dir, compression="none", lineSep="\0"
        )
    part_files = inbox.read_folder(spark, output_dir).where(
        col("file_path").rlike(r"^part-.*\.txt$")
    )
    inbox.rename_files(part_files, regexp_replace("location", r"\.txt$", ".warc.gz"))


def open_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list ``path`` and ``location`` for all ``.warc`` and ``.warc.gz`` files, of any name or size."""
    files = inbox.read_folder(spark, input_dir).where(
        col("file_path").rlike(r"\.warc(\.gz)?\z")
    )
    return files.select(col("file_path").alias("path"), "location")


def read_records(archives: DataFrame) -> DataFrame:
    """Read one row per logical WARC record. ``archives`` needs ``path`` and either ``content`` or ``location``.

    Output columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, ``archive``,
    ``fields`` (all headers), ``status``, ``payload`` and ``problem``. The payload is the body with transfer
    encoding removed for HTTP responses, null for revisits, and the raw block for all other records.

    Each archive is streamed once and materialized; a task holds one record at a time regardless of archive
    size. Segments may appear in any order and span archives. Only segments are shuffled, keyed by their origin
    record. Duplicate records are preserved, and null or empty archives produce no rows.
    Malformed input produces a row with a null payload and a ``problem`` of ``missing_segment``,
    ``conflicting_segments``, ``length_mismatch``, ``bad_http_head``, ``bad_chunking``, ``digest_mismatch``,
    or ``damaged_archive``, which means the rest of that file was skipped.
    """
    source_types = {"content": "binary", "location": "string"}
    source_exprs = (
        name if name in archives.columns else f"{data_type}(NULL) AS {name}"
        for name, data_type in source_types.items()
    )
    files = archives.selectExpr("path AS file_path", *source_exprs).dropna(
        how="all", subset=list(source_types)
    )
    parsed = materialize(
        inbox.decode(files, _parse_archive, _PARSED_SCHEMA).withColumnRenamed(
            "file_path", "archive"
        )
    )
    segments_by_origin = parsed.dropna(subset="origin").groupBy("origin")
    segmented_records = segments_by_origin.agg(
        min_by("archive", struct("number", "archive")).alias("archive"),
        min_by("fields", struct("number", "archive")).alias("fields"),
        sort_array(collect_set(struct("number", "total_length", "block"))).alias(
            "segments"
        ),
        count_if(col("number") == 1).alias("n_copies"),
    )
    reassembled = _flat_map(segmented_records, _reassemble_segments, _RECORD_SCHEMA)
    records = (
        parsed.where("origin IS NULL").select(*reassembled.columns).union(reassembled)
    )
    fields = col("fields")
    return records.select(
        coalesce(fields["warc-segment-origin-id"], fields["warc-record-id"]).alias(
            "record_id"
        ),
        fields["warc-type"].alias("record_type"),
        fields[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-refers-to"].alias("refers_to_record"),
        "*",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the referenced record for revisits, or from the record itself.

    It is null if the referenced record is missing. Revisits of the same record are spread across tasks to avoid skew.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    keyed = records.select(
        struct("*").alias("record"),
        "record_id",
        when(is_revisit, col("refers_to_record"))
        .otherwise(col("record_id"))
        .alias("original_id"),
        when(~is_revisit, struct(*columns)).alias("own"),
    ).fillna({"original_id": ""})
    with_originals = with_group_min_max(
        keyed, "original_id", when(col("original_id") != "", col("own")), "record_id"
    )
    resolved = col("record").withField("original", coalesce("own", "least"))
    return with_originals.select(resolved.alias("record")).select("record.*")


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: to_batches(
            (output_row for row in iter_rows(batches) for output_row in func(row)),
            arrow_schema,
        ),
        schema,
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str | None:
    return url and _UNSAFE_IN_URI.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _build_gzip_members(layout: ArchiveLayout, page: dict) -> Iterator[dict]:
    """Yield a page's gzip members without their last byte, the high byte of the uncompressed record length.

    That byte is zero for records under 16 MiB. Larger records are followed by an empty member, which ends in zero.
    """
    for fields, block in _build_page_records(layout, page):
        member = encode_gzip_record(fields, block, layout.compression_level)
        yield {
            "member": (member + gzip.compress(b"", mtime=0) if member[-1] else member)[
                :-1
            ]
        }


def _build_page_records(
    layout: ArchiveLayout, page: dict
) -> Iterator[tuple[dict, bytes]]:
    payload = page["payload"]
    original = page["original"]
    digest = page["digest"]
    record_id = _record_id(page["page_id"], page["url"], digest)
    common_fields = {
        "WARC-Date": f"{layout.captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _escape_uri(page["url"]),
    }
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = build_http_header(len(payload), chunked=layout.chunk_bytes is not None)
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
    else:
        block += (
            payload
            if layout.chunk_bytes is None
            else encode_chunked(payload, layout.chunk_bytes)
        )

    starts = range(0, len(block), layout.segment_bytes)
    yield {**fields, "WARC-Segment-Number": 1 if len(starts) > 1 else None}, block[
        : layout.segment_bytes
    ]
    for segment_number, start in enumerate(starts[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(starts) else None
            ),
        }
        yield continuation_fields, block[start : start + layout.segment_bytes]


def _parse_archive(
    archive: dict, open_archive: Callable[[], IO[bytes]]
) -> Iterator[dict]:
    """Yield complete records and segments, stopping at archive corruption. Segments with no id can't be reassembled."""
    try:
        for fields, block in parse_records(open_archive()):
            if "warc-segment-number" not in fields:
                yield {"fields": fields, **_parse_content(fields, block)}
            elif origin_id := fields.get("warc-segment-origin-id") or fields.get(
                "warc-record-id"
            ):
                yield {
                    "fields": fields,
                    "origin": origin_id,
                    "number": _parse_count(fields["warc-segment-number"]),
                    "total_length": _parse_count(
                        fields.get("warc-segment-total-length", "")
                    ),
                    "block": block,
                }
            else:
                yield {"fields": fields, "problem": "missing_segment"}
    except MalformedRecordError as error:
        yield {"problem": str(error)}


def _parse_count(text: str) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def _reassemble_segments(record: dict) -> Iterator[dict]:
    segments = record["segments"]
    fields = dict(record["fields"])
    segment_numbers = [segment["number"] for segment in segments]
    total_length = segments[-1]["total_length"]
    block = b"".join(segment["block"] for segment in segments)
    if len(set(segment_numbers)) < len(segment_numbers):
        content = {"problem": "conflicting_segments"}
    elif (
        segment_numbers != list(range(1, len(segment_numbers) + 1))
        or total_length is None
    ):
        content = {"problem": "missing_segment"}
    elif total_length != len(block):
        content = {"problem": "length_mismatch"}
    else:
        content = _parse_content(fields, block)
    return repeat(
        {"archive": record["archive"], "fields": fields, **content},
        max(record["n_copies"], 1),
    )


def _parse_content(fields: dict[str, str], block: bytes) -> dict:
    """Return a complete record's status and payload, or a ``problem`` code if it is malformed."""
    record_type = fields.get("warc-type")
    status = None
    payload = block
    if record_type == "revisit":
        return {}
    if record_type == "response" and fields.get("content-type", "").lower().startswith(
        "application/http"
    ):
        try:
            status, payload = parse_response(block)
        except MalformedRecordError as error:
            return {"problem": str(error)}
        if not _matches_digest(payload, fields.get("warc-payload-digest", "")):
            return {"status": status, "problem": "digest_mismatch"}
    return {"status": status, "payload": payload}


def _matches_digest(payload: bytes, expected_digest: str) -> bool:
    """Check a payload against a hex or Base32 SHA-1 or SHA-256 digest. Other algorithms pass without verification."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("sha1", "sha256"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
