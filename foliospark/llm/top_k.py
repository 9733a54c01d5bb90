"""Exact top-k maximum inner product search.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. A task
multiplies one block by one shard and keeps only each query's top k, and those partial results are
merged with a tree aggregation. The cross join of vectors is never materialized as rows.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from foliospark.llm import arrays
from foliospark.sources.scratch import materialize

SCORES_PER_PRODUCT = 2**21
LARGEST_EXACT_DOUBLE = 2**53
LARGEST_LONG = 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_rows: int = 8_192,
    shard_rows: int = 16_384,
    fan_in: int = 16,
) -> DataFrame:
    """Return `query_id`, one-based `rank`, `vec_id` and `score` of each query's top `k` candidates.

    Both inputs have an integer `vec_id` and an array `embedding`; other columns are ignored. If
    both embeddings hold integers, scores are exact and saturate at the range of a long; otherwise
    they are doubles. Ties go to the smaller `vec_id`. With `exclude_self`, a query never matches
    its own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows with the
    same id are deduplicated to the smallest vector. Shorter vectors, including empty ones, are
    zero-padded. A query with fewer than `k` candidates gets all of them, and an empty input returns
    no rows.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries, candidates = _prepare_vectors(queries, element_type), _prepare_vectors(
        candidates, element_type
    )
    num_blocks = max(ceil(queries.count() / block_rows), 1)
    num_shards = max(ceil(candidates.count() / shard_rows), 1)

    top_hits = (
        queries.select(
            "*",
            _hash_partition_id(num_blocks).alias("block"),
            _explode_partition_ids(num_shards).alias("shard"),
        )
        .groupBy("block", "shard")
        .cogroup(
            candidates.select(
                "*",
                _explode_partition_ids(num_blocks).alias("block"),
                _hash_partition_id(num_shards).alias("shard"),
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            partial(_search_tile, k=k, exclude_self=exclude_self),
            f"query_id long, shard int, best array<struct<cost: {element_type}, vec_id: long>>",
        )
    )
    while num_shards > 1:
        merged_hits = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        parent_shard = (F.col("shard") / fan_in).cast("int").alias("shard")
        top_hits = top_hits.groupBy("query_id", parent_shard).agg(
            merged_hits.alias("best")
        )
        num_shards = ceil(num_shards / fan_in)
    return top_hits.select(
        "query_id", F.posexplode("best").alias("place", "hit")
    ).selectExpr("query_id", "place + 1 AS rank", "hit.vec_id", "0 - hit.cost AS score")


def is_finite(vector: Column | str) -> Column:
    """Return true if every component is a finite number; otherwise false or null."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def quantize(vector: Column | str, steps: int) -> Column:
    """Return floor(steps * x) for each component, or null unless all components are finite."""
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    return F.when(is_finite(vector), quantized)


def _prepare_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    return materialize(
        vectors.filter(F.col("vec_id").isNotNull() & is_finite("embedding"))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.min(F.col("embedding").cast(f"array<{element_type}>")).alias("embedding")
        )
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_tile(
    block: pa.Table, shard: pa.Table, *, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top `k` in one shard as (cost, id), best first, where cost = -score."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block)
    candidates = _to_matrix(shard)
    num_dims = min(queries.shape[1], candidates.shape[1])
    score_dtype = queries.dtype
    exact_dtype = _select_exact_dtype(queries, candidates)
    queries = queries[:, :num_dims].astype(exact_dtype)
    candidates = candidates[:, :num_dims].astype(exact_dtype)

    # When excluding self-matches, select one extra hit so that k remain afterwards.
    num_hits = min(k + exclude_self, len(candidate_ids))
    top_indices = np.empty((len(queries), num_hits), np.int64)
    costs = np.empty((len(queries), num_hits), score_dtype)
    for chunk in arrays.slice_by_size(
        np.full(len(queries) if num_hits else 0, len(candidate_ids)), SCORES_PER_PRODUCT
    ):
        scores = queries[chunk] @ candidates.T
        if exact_dtype is object:
            scores = scores.clip(-LARGEST_LONG, LARGEST_LONG).astype(np.int64)
        top_indices[chunk] = _top_k_indices(np.nan_to_num(scores, copy=False), num_hits)
        costs[chunk] = 0 - np.take_along_axis(scores, top_indices[chunk], axis=1)

    keep_mask = (candidate_ids[top_indices] != query_ids[:, None]) | (not exclude_self)
    keep_mask &= keep_mask.cumsum(axis=1) <= k
    hits = pa.StructArray.from_arrays(
        [costs[keep_mask], candidate_ids[top_indices][keep_mask]], ["cost", "vec_id"]
    )
    top_hits = arrays.to_list_array(hits, keep_mask.sum(axis=1))
    return pa.table({"query_id": query_ids, "shard": block["shard"], "best": top_hits})


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` scores, highest score first.

    Uses partial selection rather than a full sort. Ties go to the lower index.
    """
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    is_selected = is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
    indices = (np.flatnonzero(is_selected) % scores.shape[1]).reshape(len(scores), k)
    order = np.argsort(
        -np.take_along_axis(scores, indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(indices, order, axis=1)


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Choose float64 for speed, unless integer sums could exceed its exact range of 2**53."""
    if left.dtype.kind == "f":
        return np.float64
    max_abs = [
        np.abs(matrix.astype(np.float64)).max(initial=0) for matrix in (left, right)
    ]
    return (
        np.float64
        if max_abs[0] * max_abs[1] * left.shape[1] < LARGEST_EXACT_DOUBLE
        else object
    )
