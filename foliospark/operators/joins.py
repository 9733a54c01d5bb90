"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.operators.sizing import (
    fits_broadcast,
    get_input_bytes,
    get_shuffle_partitions,
)
from foliospark.sources.scratch import materialize

# A key is hot if its row count, estimated from a 1-in-SAMPLE_STRIDE sample, reaches
# HOT_KEY_ROW_THRESHOLD. Any key outside the top MAX_HOT_KEYS has at most 0.1% of the rows and is
# joined without salting.
HOT_KEY_ROW_THRESHOLD = 2_000
SAMPLE_STRIDE = 100
MAX_HOT_KEYS = 1_000

# Each Bloom filter row has four 64-bit words, and a key sets one bit in each word.
BLOOM_FILTER_WORDS = 4
BLOOM_FILTER_KEYS_PER_ROW = 20
BLOOM_FILTER_MAX_ROWS = 2**19

HOT_KEY_CACHE_SIZE = 500
_hot_key_cache: dict[tuple[int, int], list[int]] = {}


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    row_id: str | Sequence[str] | None,
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup_df`, which has at most one row per key; `how` is "left" or "inner".

    Broadcast the lookup table if it is small enough, otherwise use `salted_lookup_join`. Pass
    `row_id=None` to skip hot key detection when the number of rows per key is bounded.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), _as_column_list(on), how)
    if row_id is None:
        return df.join(lookup_df, _as_column_list(on), how)
    return salted_lookup_join(df, lookup_df, on, row_id, how)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    row_id: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Perform a `lookup_join` as a shuffle join, salting hot keys.

    Rows of each hot key, including null, are salted across all partitions, and the matching lookup
    row is replicated for every salt. `row_id` names columns that distinguish rows with the same
    key. The salt is a hash of those columns, so partitioning is deterministic across task retries.
    """
    join_keys = _as_column_list(on)
    id_cols = _as_column_list(row_id)
    is_hot = build_hot_key_predicate(df, join_keys, id_cols)
    if is_hot is None:
        return df.join(lookup_df, join_keys, how)

    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salt = F.when(is_hot, F.pmod(F.hash(*id_cols), F.lit(num_salts))).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        df.withColumn("_salt", salt)
        .join(lookup_df.withColumn("_salt", exploded_salts), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is in `other_df`, using null-safe equality."""
    return _null_safe_filter_join(df, other_df, keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`, using null-safe equality."""
    return _null_safe_filter_join(df, other_df, keys, "left_anti")


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into definite non-matches and possible matches against the keys of `other_df`.

    Uses a size-bounded Bloom filter to avoid shuffling `df`. The possible matches include every
    true match and some false positives. Key types must be the same on both sides.
    """
    hashes = materialize(other_df.select(F.xxhash64(*keys).alias("_hash")))
    num_slots = min(
        hashes.count() // BLOOM_FILTER_KEYS_PER_ROW + 1, BLOOM_FILTER_MAX_ROWS
    )
    slot = F.pmod(F.shiftright("_hash", 6 * BLOOM_FILTER_WORDS), F.lit(num_slots))
    bit_masks = {
        f"_word_{i}": F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))")
        for i in range(BLOOM_FILTER_WORDS)
    }
    hashes_by_slot = (
        hashes.withColumn("_slot", slot).repartition("_slot").groupBy("_slot")
    )
    bloom_filter = hashes_by_slot.agg(
        *[F.bit_or(mask).alias(word) for word, mask in bit_masks.items()]
    )
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys)).withColumn("_slot", slot)
    joined_df = hashed_df.join(F.broadcast(bloom_filter), "_slot", "left")
    bit_checks = [
        F.coalesce(word, F.lit(0)).bitwiseAND(mask) != 0
        for word, mask in bit_masks.items()
    ]
    might_contain = F.least(*bit_checks)
    return tuple(
        joined_df.filter(predicate).select(df.columns)
        for predicate in (~might_contain, might_contain)
    )


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys.

    `id_cols` must distinguish rows with the same key.
    """
    hashes = _estimate_hot_key_hashes(df, keys, id_cols)
    return F.xxhash64(*keys).isin(hashes) if hashes else None


def _null_safe_filter_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = other_df.select(
        *[F.col(key).alias(f"_other_{key}") for key in keys]
    )
    return df.join(
        other_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys],
        how,
    )


def _estimate_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> list[int]:
    """Estimate the hot keys and return their hashes. This affects partitioning, never results.

    Sampling by ID lets Spark push the filter below the deduplication step, so the estimate costs
    little more than a scan. It is cached per query plan and key, and recomputed when the size of
    the input files changes.
    """
    hot_key_counts = (
        df.filter(F.pmod(F.xxhash64(*id_cols), F.lit(SAMPLE_STRIDE)) == 0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .count()
        .filter(F.col("count") * SAMPLE_STRIDE >= HOT_KEY_ROW_THRESHOLD)
    )
    top_keys_df = hot_key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    cache_key = top_keys_df.semanticHash(), get_input_bytes(top_keys_df)
    if (hashes := _hot_key_cache.get(cache_key)) is None:
        hashes = [row.key_hash for row in top_keys_df.collect()]
        if len(_hot_key_cache) >= HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
        _hot_key_cache[cache_key] = hashes
    return hashes


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
