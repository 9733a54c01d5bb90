"""Write web pages as WARC 1.1 archives (ISO 28500), with one gzip member per record."""

import gzip
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.llm.frames import or_empty, repartition_if_small
from foliospark.operators.joins import lookup_join
from foliospark.sources.folders import Folder
from foliospark.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
MISSING_URL = "about:blank"
ARCHIVE_SUFFIX = ".warc.gz"
GZIP_LEVEL = 3


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    records_per_archive: int = 20_000,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to the new folder `path`.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest ID becomes a response record and the others become
    revisit records without a payload. The ID is stored in the WARC-Page-ID extension field. Files
    are committed by Spark's built-in writer, so failed or retried tasks leave no partial output.

    Null HTML is written as empty, a null URL as about:blank, and line breaks in URLs are
    percent-encoded. A page with a null ID is always a response. Duplicate rows are all written,
    and every row with the smallest ID is a response. Other columns are ignored, and empty input
    produces no records.
    """
    payload = or_empty("html").cast("binary")
    url = F.coalesce("url", F.lit(MISSING_URL))
    captures = repartition_if_small(pages.select("page_id", "url", "html")).select(
        F.col("page_id").cast("long"),
        F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    joined_df = lookup_join(
        captures,
        _find_revisit_targets(captures, min_revisit_bytes),
        "digest",
        row_id="page_id",
    )
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    gzip_member = F.arrow_udf(_gzip_records, "binary")(
        _build_record(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}")
    )
    writer = joined_df.select(gzip_member.cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        path, "none", lineSep="\0"
    )

    folder = Folder(pages.sparkSession, path)
    for name in folder.file_names():
        if name.endswith(".txt"):
            folder.rename(name, name.removesuffix(".txt") + ARCHIVE_SUFFIX)


def _find_revisit_targets(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the page with the smallest ID for each duplicated payload of at least `min_bytes`."""
    return materialize(
        captures.filter(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select("digest", "original")
    )


def _build_record(warc_date: str) -> Column:
    is_revisit = F.col("page_id") > F.col("original.page_id")
    http_header = F.concat(
        F.lit(HTTP_HEAD),
        _format_header_field("Content-Length", F.length("payload")),
        F.lit("\r\n"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    block = F.concat(http_header.cast("binary"), body)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id", "url"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _build_record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    header_lines = [_format_header_field(name, value) for name, value in fields.items()]
    warc_header = F.concat_ws("", F.lit("WARC/1.1\r\n"), *header_lines, F.lit("\r\n"))
    return F.concat(warc_header.cast("binary"), block, F.lit(b"\r\n\r\n"))


def _format_header_field(name: str, value: Column) -> Column:
    """Format a header line, or return null if `value` is null."""
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))


def _build_record_id(page_id_col: str, url_col: str) -> Column:
    """Build a deterministic name-based UUID, so a retried task writes the same record."""
    name_hash = F.md5(
        F.concat_ws("\n", F.col(page_id_col).cast("string"), url_col, "digest")
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _gzip_records(records: pa.Array) -> pa.Array:
    """Compress each record into a gzip member and strip the trailing zero byte.

    The text writer restores that byte as its line separator. It is the most significant byte of
    the uncompressed length; if it is nonzero, an empty member is appended before stripping.
    """
    members = (gzip.compress(record.as_py(), GZIP_LEVEL, mtime=0) for record in records)
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [(m + empty_member if m[-1] else m)[:-1] for m in members], pa.binary()
    )
