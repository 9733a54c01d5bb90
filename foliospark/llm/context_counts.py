"""Exact zero and one counts at every node of a prefix code, for every context.

A context's node counts can be derived from how often each symbol followed it, so only (context,
symbol) pair counts are stored. Pairs are hash-partitioned by context into buckets, whose number
grows with the corpus. A block of texts queries the buckets with its distinct pairs. The response
holds their counts and, once per node, any nonzero count of symbols that branch off there from all
of the block's codes. Most of these values are small, and they determine the log-odds of every bit.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.llm import arrays
from foliospark.llm.code_trees import Forest, rank_codes, compute_path_log_odds

SMOOTHING = 4.0
PAIRS_PER_BUCKET = 2**19
PAIRS_AT_ONCE = 2**19
PAIRS_PER_DESCENT = 2**14
BUCKETS_PER_TASK = 4

# Contexts compress best as two packed integers, with the second in this many low bits.
HALF_BITS = 32

RESPONSE_COLUMNS = ("counts", "masks", "turned_off")

# Maps a block's row to the context and symbol of each occurrence, both as 64-bit integers.
# An optional third array marks which occurrences to count; by default all are counted.
PairExtractor = Callable[[dict], tuple[np.ndarray, ...]]
# Maps symbols to their code lengths and codes, least significant bit (LSB) first.
PathLookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ContextCounts:
    """Bucketed pair counts. `table` holds the packed `pairs` per training `block` and `bucket`."""

    table: DataFrame
    buckets: int

    @classmethod
    def of(
        cls, blocks: DataFrame, extract_pairs: PairExtractor, num_occurrences: int
    ) -> "ContextCounts":
        parallelism = blocks.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(
            num_occurrences // PAIRS_PER_BUCKET, parallelism * BUCKETS_PER_TASK
        )
        return cls(_partition_pairs(blocks, extract_pairs, num_buckets), num_buckets)

    def odds_for(
        self,
        blocks: DataFrame,
        extract_pairs: PairExtractor,
        paths_of: PathLookup,
        with_paths: bool = True,
    ) -> DataFrame:
        """Return one response per `bucket` and `block`, to be decoded by `unpack_log_odds`.

        Callers that already know the code can omit `paths`, which are a large part of a response.
        """
        queries = _partition_pairs(blocks, extract_pairs, self.buckets)
        combined = queries.unionByName(
            self.table.drop("block"), allowMissingColumns=True
        )
        flagged = self._by_bucket(combined).withColumn("is_counted", F.isnull("block"))
        return _lookup_counts(flagged, paths_of, with_paths)

    def own_odds(self, paths_of: PathLookup, with_paths: bool = True) -> DataFrame:
        """Compute `odds_for` on the training blocks, with one shuffle for counting and lookup."""
        is_counted = F.explode(F.lit([True, False]))
        flagged = self._by_bucket(self.table).withColumn("is_counted", is_counted)
        return _lookup_counts(flagged, paths_of, with_paths)

    def _by_bucket(self, pairs: DataFrame) -> DataFrame:
        return pairs.repartition(self.buckets // BUCKETS_PER_TASK, "bucket")


class _Leaves(NamedTuple):
    """The distinct pairs of a bucket, sorted by local context key (`names`) and code."""

    names: np.ndarray
    symbols: np.ndarray
    paths: np.ndarray
    counts: np.ndarray


def unpack_log_odds(
    responses: pa.Table,
    contexts: np.ndarray,
    symbols: np.ndarray,
    lengths: np.ndarray,
    num_buckets: int,
    paths: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one block's concatenated log-odds and the start offset of each occurrence.

    If the responses omit paths, `paths[symbols]` must give the codes of the occurrences.
    """
    by_bucket = {response["bucket"]: response for response in responses.to_pylist()}
    odds = np.empty(lengths.sum(dtype=np.int64), np.float16)
    num_written = 0
    starts = np.empty(len(contexts), np.int32 if len(odds) < 2**31 else np.int64)
    codes = paths
    code_ranks = None if paths is None else rank_codes(paths)
    for indices, bucket_ids, local_keys in _iter_bucket_chunks(contexts, num_buckets):
        chunk_responses = [
            by_bucket[bucket]
            for bucket in bucket_ids[arrays.run_boundaries(bucket_ids)[:-1]].tolist()
        ]
        tree_ids = _dense_rank_rows(
            bucket_ids - bucket_ids[0], *_split_high_low_bits(local_keys)
        )
        code_ids = symbols.take(indices)
        if paths is None:
            codes = _unpack_column(chunk_responses, "paths")
            code_ranks = rank_codes(codes)
            code_ids = _dense_rank_rows(tree_ids, code_ids)
        pair_ids = _dense_rank_rows(tree_ids, code_ranks.take(code_ids))
        unique_indices = _representative_indices(pair_ids)
        sizes = lengths.take(indices.take(unique_indices)).astype(np.int64)
        offsets = num_written + arrays.sizes_to_offsets(sizes)
        odds[num_written : offsets[-1]] = compute_path_log_odds(
            tree_ids.take(unique_indices),
            sizes,
            codes.take(code_ids.take(unique_indices)),
            *(_unpack_column(chunk_responses, name) for name in RESPONSE_COLUMNS),
            SMOOTHING,
        )
        starts[indices], num_written = offsets.take(pair_ids), offsets[-1]
    return odds[:num_written], starts


def _unpack_column(responses: list[dict], name: str) -> np.ndarray:
    return arrays.unpack_varints(*(response[name] for response in responses))


def _split_high_low_bits(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (contexts >> HALF_BITS) & (2**HALF_BITS - 1), contexts & (2**HALF_BITS - 1)


def _to_local_keys(contexts: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return a key that identifies each context within its bucket, using fewer bits."""
    low = contexts & (2**HALF_BITS - 1)
    return contexts - low + low // num_buckets


def _assign_buckets(contexts: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign contexts that share a local key to consecutive buckets, starting at the key's hash."""
    hashed = arrays.mix64(
        _to_local_keys(contexts, num_buckets).view(np.uint64)
    ) >> np.uint64(2)
    offset_hashes = hashed.view(np.int64) + (contexts & (2**HALF_BITS - 1))
    return (offset_hashes - offset_hashes // num_buckets * num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )


def _iter_bucket_chunks(
    contexts: np.ndarray, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield occurrence indices, bucket ids and local keys in small chunks, sorted by bucket."""
    chunks = np.array_split(contexts, len(contexts) // PAIRS_PER_DESCENT + 1)
    bucket_ids = np.concatenate(
        [_assign_buckets(chunk, num_buckets) for chunk in chunks]
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = np.sort(bucket_ids, kind="stable")
    offsets = arrays.run_boundaries(bucket_ids)
    for bucket_slice in arrays.slice_by_size(np.diff(offsets), PAIRS_PER_DESCENT):
        span = slice(offsets[bucket_slice.start], offsets[bucket_slice.stop])
        yield order[span], bucket_ids[span], _to_local_keys(
            contexts.take(order[span]), num_buckets
        )


def _dense_rank_rows(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based dense rank. All columns must be non-negative."""
    keys = columns[0].astype(np.int64, copy=False)
    for column in columns[1:]:
        width = int(column.max()).bit_length()
        if int(keys.max()).bit_length() + width > 63:
            keys = arrays.factorize(keys)[1]
        keys = keys << width | column
    return arrays.factorize(keys)[1]


def _representative_indices(labels: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each label."""
    indices = np.empty(labels.max() + 1, np.int64)
    indices[labels] = np.arange(len(labels))
    return indices


def _partition_pairs(
    blocks: DataFrame, extract_pairs: PairExtractor, num_buckets: int
) -> DataFrame:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            bucket_ids, payloads = zip(
                *_pack_buckets(num_buckets, *extract_pairs(block))
            )
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "block": [block["block"]] * len(bucket_ids),
                    "pairs": payloads,
                }
            )

    return blocks.mapInArrow(
        pack_blocks, "bucket long, block long, pairs array<binary>"
    )


def _pack_buckets(
    num_buckets: int,
    contexts: np.ndarray,
    symbols: np.ndarray,
    counts: np.ndarray | None = None,
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield each bucket id with its distinct pairs, packed as columns.

    Of the local key's two halves and the symbol, the first field that differs from the previous
    pair is delta-encoded, and the fields after it are stored as absolute values.
    """
    for indices, bucket_ids, local_keys in _iter_bucket_chunks(contexts, num_buckets):
        high, low, chunk_symbols = *_split_high_low_bits(local_keys), symbols.take(
            indices
        )
        pair_ids = _dense_rank_rows(
            bucket_ids - bucket_ids[0], high, low, chunk_symbols
        )
        totals = np.bincount(
            pair_ids, None if counts is None else counts.take(indices)
        ).astype(np.int64)
        unique_indices = _representative_indices(pair_ids)
        bucket_ids, *columns = (
            column.take(unique_indices)
            for column in (bucket_ids, high, low, chunk_symbols)
        )
        is_delta = np.diff(bucket_ids) == 0
        for column in columns:
            column[1:] -= column[:-1] * is_delta
            is_delta &= column[1:] == 0
        offsets = arrays.run_boundaries(bucket_ids)
        packed = (
            arrays.pack_varint_segments(column, offsets)
            for column in (*columns, totals)
        )
        yield from zip(bucket_ids[offsets[:-1]].tolist(), map(list, zip(*packed)))


def _unpack_pairs(
    payloads: list[list[bytes]], sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Decode packed pairs into concatenated local keys, symbols and counts."""
    high, low, symbols, counts = (
        arrays.unpack_varints(*blobs) for blobs in zip(*payloads)
    )
    is_absolute = np.zeros(len(counts), bool)
    is_absolute[arrays.sizes_to_offsets(sizes)[:-1]] = True
    for column in (high, low, symbols):
        sums, differs = column.cumsum(), column != 0
        np.subtract(
            sums, np.maximum.accumulate((sums - column) * is_absolute), out=column
        )
        is_absolute |= differs
    return high << HALF_BITS | low, symbols, counts


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _lookup_counts(
    pairs: DataFrame, paths_of: PathLookup, with_paths: bool
) -> DataFrame:
    """Look up training counts for the pairs with a `block`. A bucket must not span partitions."""
    packed_columns = [*RESPONSE_COLUMNS, "paths"] if with_paths else RESPONSE_COLUMNS
    return pairs.sortWithinPartitions("bucket", F.desc("is_counted")).mapInArrow(
        partial(_lookup_partition_counts, paths_of=paths_of, with_paths=with_paths),
        "bucket long, block long, "
        + ", ".join(f"{name} binary" for name in packed_columns),
    )


def _lookup_partition_counts(
    batches: Iterator[pa.RecordBatch], paths_of: PathLookup, with_paths: bool
) -> Iterator[pa.RecordBatch]:
    """Aggregate each bucket's training rows, which sort first, then answer its queries in batches.

    Blocks in the last training batch already have valid leaf indices and are answered immediately.
    """
    for bucket, rows in groupby(_rows(batches), lambda row: row["bucket"]):
        leaves, indices_by_block = _Leaves(*np.zeros((4, 0), np.int64)), {}
        for is_counted, group in groupby(rows, lambda row: row["is_counted"]):
            if is_counted:
                for row_batch in _batch_rows(group):
                    leaves, indices_by_block = _merge_leaves(
                        leaves, row_batch, paths_of
                    )
                yield from _build_responses(
                    bucket, leaves, indices_by_block, with_paths
                )
                continue
            for row_batch in _batch_rows(
                row for row in group if row["block"] not in indices_by_block
            ):
                yield from _build_responses(
                    bucket, *_merge_leaves(leaves, row_batch, paths_of), with_paths
                )


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Yield batches with a bounded pair count, merging a small remainder into the last batch."""
    full_batch, current_batch, num_pairs = [], [], 0
    for row in rows:
        current_batch.append(row)
        num_pairs += arrays.count_packed_integers(row["pairs"][0])
        if full_batch and num_pairs >= PAIRS_AT_ONCE // 2:
            yield full_batch
            full_batch = []
        if num_pairs >= PAIRS_AT_ONCE:
            full_batch = current_batch
            current_batch = []
            num_pairs = 0
    if full_batch or current_batch:
        yield full_batch + current_batch


def _merge_leaves(
    leaves: _Leaves, rows: list[dict], paths_of: PathLookup
) -> tuple[_Leaves, dict[int, np.ndarray]]:
    """Return `leaves` merged with the pairs in `rows`, and each block's leaf indices."""
    sizes = np.array([arrays.count_packed_integers(row["pairs"][0]) for row in rows])
    offsets = (len(leaves.counts) + arrays.sizes_to_offsets(sizes)).tolist()
    local_keys, symbols, counts = (
        np.pad(column, (0, sizes.sum()))
        for column in (leaves.names, leaves.symbols, leaves.counts)
    )
    for chunk in arrays.slice_by_size(sizes, PAIRS_PER_DESCENT):
        span = slice(offsets[chunk.start], offsets[chunk.stop])
        payloads = [r["pairs"] for r in rows[chunk]]
        local_keys[span], symbols[span], chunk_counts = _unpack_pairs(
            payloads, sizes[chunk]
        )
        counts[span] = chunk_counts if rows[0]["is_counted"] else 0

    unique_symbols, symbols = arrays.factorize(symbols)
    paths = paths_of(unique_symbols)[1]
    leaf_indices = _dense_rank_rows(
        _dense_rank_rows(*_split_high_low_bits(local_keys)),
        rank_codes(paths).take(symbols),
    )
    unique_indices = _representative_indices(leaf_indices)
    counts = np.bincount(leaf_indices, counts).astype(np.int64)
    symbols = symbols.take(unique_indices)
    merged = _Leaves(
        local_keys.take(unique_indices),
        unique_symbols.take(symbols),
        paths.take(symbols),
        counts,
    )
    spans = zip((row["block"] for row in rows), pairwise(offsets))
    return merged, {
        block: leaf_indices[start:end]
        for block, (start, end) in spans
        if block is not None
    }


def _build_responses(
    bucket: int,
    leaves: _Leaves,
    indices_by_block: dict[int, np.ndarray],
    with_paths: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each block's packed leaf and branch counts for the `leaves` that it queried."""
    if not indices_by_block:
        return
    forest = Forest.of(leaves.names, leaves.paths, leaves.counts)
    blocks = list(indices_by_block)
    sizes = np.array([len(indices) for indices in indices_by_block.values()])
    for chunk in arrays.slice_by_size(sizes, PAIRS_PER_DESCENT):
        indices = np.concatenate(
            [np.sort(indices_by_block[block]) for block in blocks[chunk]]
        )
        offsets = arrays.sizes_to_offsets(sizes[chunk])
        masks, branch_counts, branches_per_leaf = forest.told(indices, offsets[:-1])
        responses = {
            "bucket": [bucket] * len(blocks[chunk]),
            "block": blocks[chunk],
            "counts": arrays.pack_varint_segments(leaves.counts.take(indices), offsets),
            "masks": arrays.pack_varint_segments(masks, offsets),
            "turned_off": arrays.pack_varint_segments(
                branch_counts, arrays.sizes_to_offsets(branches_per_leaf)[offsets]
            ),
        }
        if with_paths:
            query_order = np.concatenate(
                [indices_by_block[block] for block in blocks[chunk]]
            )
            responses["paths"] = arrays.pack_varint_segments(
                leaves.paths.take(query_order), offsets
            )
        yield pa.record_batch(responses)
