"""Exact deduplication: group by a 128-bit hash, then verify by comparing bytes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.llm.frames import or_empty, unpack_row_with_columns, row_struct
from foliospark.operators.joins import lookup_join
from foliospark.sources.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which needs no replacing.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"


def single_spaced(text: Column | str) -> Column:
    """Collapse whitespace runs to single spaces and return UTF-8 bytes, treating null as empty."""
    return F.regexp_replace(or_empty(text), IRREGULAR_WHITESPACE_PATTERN, " ").cast(
        "binary"
    )


def mark_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column | str], Column] = single_spaced,
    fingerprint: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every input row.

    Rows are duplicates if their texts are equal after `normalize`; the smallest `doc_id` is kept.
    Different texts with a `fingerprint` collision are not treated as duplicates.

    Null and empty texts form one group, and texts of any length are compared in full. Null ids
    sort last. Repeated rows each count towards `group_size` and get the same result. Result
    columns replace input columns of the same name. Empty input gives empty output.
    """
    grouped = _with_duplicate_groups(docs, normalize, fingerprint)
    return unpack_row_with_columns(
        grouped, **{name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one kept row per `mark_exact_duplicates` group, with only the input columns."""
    kept_rows = _with_duplicate_groups(docs, single_spaced, F.md5).filter("kept")
    deduplicated = (
        kept_rows.filter("group_size > 1")
        .groupBy("fingerprint", single_spaced("row.text"))
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unpack_row_with_columns(
        kept_rows.filter("group_size = 1")
        .select("row")
        .union(deduplicated.select("row"))
    )


def _with_duplicate_groups(
    docs: DataFrame, normalize: Callable, fingerprint: Callable
) -> DataFrame:
    hashed = docs.select(
        row_struct(), "doc_id", fingerprint(normalize("text")).alias("fingerprint")
    )
    joined = lookup_join(
        hashed,
        _find_content_variants(hashed, normalize),
        "fingerprint",
        row_id="doc_id",
    )

    def matches_row(variant: Column) -> Column:
        return variant["content"].isNull() | (
            variant["content"] == normalize("row.text")
        )

    matched_variant = F.get(F.filter("variants", matches_row), 0)
    keep_id = F.coalesce(matched_variant["keep_id"], "doc_id")
    return joined.select(
        "row",
        "fingerprint",
        keep_id.alias("keep_id"),
        F.coalesce(matched_variant["group_size"], F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _find_content_variants(hashed: DataFrame, normalize: Callable) -> DataFrame:
    """Return the distinct normalized texts for each fingerprint shared by multiple rows.

    Only those rows have their bytes compared, and partial aggregation means each task shuffles one
    copy of each text. The bytes are stored only where needed to resolve a hash collision.
    """
    fingerprint_counts = hashed.groupBy("fingerprint").count()
    shared_fingerprints = materialize(
        fingerprint_counts.filter("count > 1").select("fingerprint")
    )
    variants = (
        lookup_join(
            hashed, shared_fingerprints, "fingerprint", row_id="doc_id", how="inner"
        )
        .groupBy("fingerprint", normalize("row.text").alias("content"))
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("fingerprint")
        .agg(
            F.collect_list(F.struct("content", "keep_id", "group_size")).alias(
                "variants"
            )
        )
    )
    has_collision = F.size("variants") > 1
    pruned_variants = F.transform(
        "variants",
        lambda v: v.withField("content", F.when(has_collision, v["content"])),
    )
    return materialize(variants.withColumn("variants", pruned_variants))
