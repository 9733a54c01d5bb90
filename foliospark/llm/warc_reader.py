"""A fault-tolerant WARC reader that recovers every intact record from a corrupt archive.

When validation fails, it scans forward to the next gzip member or version line that starts a valid
record. The skipped bytes are quarantined: they are logged as a gap, with the first validation error
as the reason. Spark lists and opens the archives, and each is read by one task.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from foliospark.operators.joins import lookup_join
from foliospark.sources.scratch import materialize

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
FOLDED_LINE = re.compile(r"\r\n[ \t]+")
FIELD_NAME = re.compile(r"[!#-'*+.0-9A-Z^-z|~-]+")
INTEGER = re.compile(r"-?[0-9]{1,19}")
BLANK_LINE = b"\r\n\r\n"
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

MAX_HEADER_BYTES = 4 * 2**20
INFLATE_CHUNK_BYTES = 8 * 2**10
BATCH_BYTES = 8 * 2**20
BATCH_ROWS = 5_000

ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
    }
)


class CorruptRecordError(ValueError):
    """Raised when a record or gzip member fails validation; the message gives the reason."""


def read_warc(
    spark: SparkSession, path: str, max_member_bytes: int = 2**29
) -> DataFrame:
    """Read the archives at `path`, returning one `ENTRY_SCHEMA` row per record or gap.

    `offset` and `length` locate the bytes in the `archive`; entries inside a gzip member use the
    member's byte range. A record has a null `damage`, and its `payload` is its block without HTTP
    headers. A gap has only its location and `damage`. Every byte belongs to a record or a gap.

    Archives may be uncompressed, gzipped per record or gzipped whole, and up to 2 GB in size. A
    member that decompresses to more than `max_member_bytes` is reported as a gap. Missing fields
    are null, records are not deduplicated, and an empty file or folder returns no rows.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(
        partial(_read_archives, limit=max_member_bytes), from_arrow_schema(ENTRY_SCHEMA)
    )


def get_valid_records(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("damage").isNull()).drop("damage")


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the unreadable byte ranges and the failure reason for each."""
    gaps = entries.where(F.col("damage").isNotNull())
    return gaps.select("archive", "offset", "length", "damage")


def build_capture_index(entries: DataFrame) -> DataFrame:
    """Index each response and revisit record with the size and SHA-256 of its recovered payload.

    A revisit takes both from the original response, whose page id is returned as `refers_to`. If
    that response is missing, all three are null.
    """
    captures = materialize(
        get_valid_records(entries)
        .where(F.col("record_type").isin("response", "revisit"))
        .select(
            "page_id",
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response_id"),
            F.length("payload").cast("long").alias("bytes"),
            F.sha2("payload", 256).alias("digest"),
        )
    )
    responses = (
        captures.where("record_type = 'response'")
        .groupBy("response_id")
        .agg(F.min(F.struct("page_id", "bytes", "digest")).alias("response"))
    )
    return lookup_join(captures, responses, "response_id", row_id="page_id").selectExpr(
        "page_id",
        "response.bytes AS payload_bytes",
        "response.digest AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', response.page_id, NULL) AS refers_to",
    )


def recover_entries(data: bytes, limit: int | None) -> Iterator[dict]:
    """Yield an archive's records and gaps in order. A `limit` of None disables decompression."""
    position, gap = 0, None
    while position < len(data):
        try:
            if limit is not None and data.startswith(GZIP_MAGIC, position):
                content, end = _inflate(data, position, limit)
                entries = recover_entries(content, limit=None)
            else:
                record, end = _parse_record(data, position)
                entries = [record]
        except CorruptRecordError as error:
            gap = gap or {"offset": position, "damage": str(error)}
            candidate = RECORD_START.search(data, position + 1)
            position = candidate.start() if candidate else len(data)
            continue
        if gap:
            yield gap | {"length": position - gap["offset"]}
        for entry in entries:
            yield entry | {"offset": position, "length": end - position}
        position, gap = end, None
    if gap:
        yield gap | {"length": position - gap["offset"]}


def _read_archives(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for entry in recover_entries(content.as_py(), limit):
                rows.append(entry | {"archive": path})
                buffered_bytes += len(entry.get("payload", b""))
                if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)


def _inflate(data: bytes, position: int, limit: int) -> tuple[bytes, int]:
    """Return a gzip member's content and end offset; zlib verifies its checksum and length."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    parts = []
    size = 0
    while not decompressor.eof:
        chunk = data[position : position + INFLATE_CHUNK_BYTES]
        if not chunk:
            raise CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        position = position + len(chunk)
        size = size + len(parts[-1])
        if size > limit:
            raise CorruptRecordError("oversized gzip member")
    return b"".join(parts), position - len(decompressor.unused_data)


def _parse_record(data: bytes, position: int) -> tuple[dict, int]:
    version_match = VERSION_LINE.match(data, position)
    if not version_match:
        raise CorruptRecordError("no version line")
    header_end = data.find(BLANK_LINE, position, position + MAX_HEADER_BYTES)
    if header_end < 0:
        raise CorruptRecordError("unterminated header")
    fields = _parse_fields(
        data[version_match.end() : header_end].decode(errors="replace")
    )

    start = header_end + len(BLANK_LINE)
    length = _parse_long(fields["content-length"])
    if length is None or length < 0:
        raise CorruptRecordError("malformed content length")
    if start + length > len(data):
        raise CorruptRecordError("truncated block")
    if not data.startswith(BLANK_LINE, start + length):
        raise CorruptRecordError("no record terminator")
    block = data[start : start + length]
    _verify_digest(block, fields.get("warc-block-digest", ""))

    is_http = fields.get("content-type", "").startswith("application/http")
    record = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "page_id": _parse_long(fields.get("warc-page-id", "")),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload": block.partition(BLANK_LINE)[2] if is_http else block,
    }
    return record, start + length + len(BLANK_LINE)


def _parse_fields(header: str) -> dict[str, str]:
    fields = {}
    for line in FOLDED_LINE.sub(" ", header).split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        # A required field appears twice when a truncated header runs into the next record.
        if (
            not (colon and FIELD_NAME.fullmatch(name))
            or name in REQUIRED_FIELDS
            and name in fields
        ):
            raise CorruptRecordError("malformed header")
        fields[name] = value.strip(" \t")
    if not all(name in fields for name in REQUIRED_FIELDS):
        raise CorruptRecordError("missing required field")
    return fields


def _verify_digest(block: bytes, expected_digest: str) -> None:
    """Verify a hex or base32 digest. Skip the check if it is missing or its algorithm is unknown."""
    algorithm, _, value = expected_digest.lower().rstrip("=").partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, block).digest()
        if value != digest.hex() and value != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("block digest mismatch")


def _parse_long(text: str) -> int | None:
    return (
        int(text) if INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63 else None
    )
