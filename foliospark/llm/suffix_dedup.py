"""Exact substring deduplication using a distributed suffix sort.

The goal is that of Lee et al., "Deduplicating training data makes language models better" (2022).
Sampled splitters range-partition the suffixes by leading token into evenly sized buckets, and each
bucket is sorted by one task. A splitter may fall between suffixes with the same leading token,
which prevents skew when a passage occurs in, say, a third of all texts. The suffixes with that
token that remain in each bucket are then compared across bucket boundaries.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliospark.llm import arrays
from foliospark.llm.frames import broadcast_with_code, select_id_and_text
from foliospark.llm.suffixes import (
    WORD_BYTES,
    RunFormat,
    bytes_at,
    hash_run_positions,
    rank_runs,
    rank_suffixes,
)
from foliospark.operators.joins import lookup_join
from foliospark.operators.numbering import add_global_row_number
from foliospark.operators.sizing import get_shuffle_partitions
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import union_all

SAMPLES_PER_BUCKET = 32
BUCKETS_PER_TASK = 16
SUFFIXES_PER_SORT = 2**17
MAX_LENGTH = 2**13

# Maximum number of splitters to broadcast. A corpus that needs more is sorted in several passes.
SPLITTERS_PER_PASS = 2**21

# A task partitions SHUFFLE_BATCH_BYTES at a time into at most FAN_OUT ranges, so each gets enough
# data to compress well. With more buckets, wide ranges are repartitioned into narrower ones.
SHUFFLE_BATCH_BYTES = 32 * 2**20
FAN_OUT = 2_048

MAX_POSITION = 2**63 - 1
DOCUMENT_KEYS = ["position", "version"]


class _SortPass(NamedTuple):
    """A consecutive slice of splitters and the range of their buckets to sort in one pass."""

    splitters: np.ndarray
    buckets: range


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, bucket_bytes: int = 24 * 2**20
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` duplicate spans and the `kept` bytes for each row.

    Texts are treated as UTF-8 bytes. A byte is removed if it lies in a substring of `length` bytes
    that also starts earlier: in a document with a smaller id, or at a lower offset in the same one.
    Occurrences may overlap and are matched on the input bytes, so a span may split a character.
    Spans are maximal, zero-based and end-exclusive. A sort task holds about `bucket_bytes` of
    suffixes.

    A null text is treated as empty, and texts shorter than `length` are unchanged. Null ids sort
    last. Different texts with the same id are ordered by hash, while duplicate rows count as one
    document and get the same result. Other columns are ignored, and an empty input returns no rows.
    """
    if not WORD_BYTES <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from {WORD_BYTES} to {MAX_LENGTH} bytes")
    texts = _with_document_key(select_id_and_text(docs))
    form = RunFormat(length)
    keyed_texts = texts.select(*DOCUMENT_KEYS, "text")
    sort_passes = _iter_sort_passes(
        _sample_splitters(keyed_texts, form, bucket_bytes), form
    )
    sort_results = union_all(
        materialize(_run_sort_pass(keyed_texts, form, sort_pass))
        for sort_pass in sort_passes
    )

    # Each bucket emits an unresolved substring at most once, so these window partitions are small.
    substring_window = Window.partitionBy("unsettled").orderBy(*DOCUMENT_KEYS, "start")
    cross_bucket_duplicates = (
        sort_results.filter("unsettled IS NOT NULL")
        .withColumn("place", F.rank().over(substring_window))
        .filter("place > 1")
        .drop("place")
    )
    span = F.struct(
        "start", (F.col("start") + F.col("count") + (length - 1)).alias("end")
    )
    duplicate_spans = materialize(
        sort_results.filter("unsettled IS NULL")
        .union(cross_bucket_duplicates)
        .groupBy(DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        .select(*DOCUMENT_KEYS, _merge_spans(F.col("spans")).alias("spans"))
    )
    removed_spans = F.coalesce("spans", F.array())
    text = F.col("text").cast("binary")
    return lookup_join(texts, duplicate_spans, DOCUMENT_KEYS, row_id=None).select(
        "doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        removed_spans.alias("removed"),
        _remove_spans(text, removed_spans).alias("kept"),
    )


def _with_document_key(texts: DataFrame) -> DataFrame:
    """Add the `DOCUMENT_KEYS` columns. If ids are unique, a constant version saves shuffle space."""
    with_position = texts.withColumn(
        "position", F.coalesce("doc_id", F.lit(MAX_POSITION))
    )
    has_unique_ids = (
        with_position.groupBy("position").count().filter("count > 1").isEmpty()
    )
    return with_position.withColumn(
        "version", F.lit(0).cast("long") if has_unique_ids else F.xxhash64("text")
    )


def _sample_splitters(
    keyed_texts: DataFrame, form: RunFormat, bucket_bytes: int
) -> DataFrame:
    """Sample the runs of all texts, sort the sample on the executors, and take evenly spaced keys.

    The splitters only affect partitioning, never the result.
    """
    stride = np.uint64(
        max(bucket_bytes // form.record.itemsize // SAMPLES_PER_BUCKET, 1)
    )

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sampled_runs = [
                runs[hash_run_positions(runs) % stride == 0] for runs in form.cut(batch)
            ]
            keys = (
                form.sort_keys(np.concatenate(sampled_runs)).tolist()
                if sampled_runs
                else []
            )
            yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    samples = materialize(keyed_texts.mapInArrow(sample_keys, "key binary"))
    # Number the keys globally, since a partition may hold less than one bucket's worth of samples.
    numbered_samples = add_global_row_number(samples, ["key"], "place")
    return materialize(
        numbered_samples.filter(F.col("place") % SAMPLES_PER_BUCKET == 0).select("key")
    )


def _iter_sort_passes(splitters: DataFrame, form: RunFormat) -> Iterator[_SortPass]:
    """Yield the splitters in bounded passes, each starting with the previous pass's last splitter."""
    carryover, remaining = [], splitters
    while True:
        keys = (
            remaining.orderBy("key")
            .limit(SPLITTERS_PER_PASS)
            .toArrow()["key"]
            .to_pylist()
        )
        is_last = len(keys) < SPLITTERS_PER_PASS
        bounds = np.array(carryover + keys, f"S{form.token_bytes + WORD_BYTES}")
        yield _SortPass(bounds, range(len(carryover), len(bounds) + is_last))
        if is_last:
            return
        carryover = keys[-1:]
        remaining = splitters.filter(F.col("key") > keys[-1])


def _run_sort_pass(
    keyed_texts: DataFrame, form: RunFormat, sort_pass: _SortPass
) -> DataFrame:
    spark = keyed_texts.sparkSession
    pass_broadcast = broadcast_with_code(spark, sort_pass)

    def partition_runs(width: int) -> DataFrame:
        """Partition the runs into ranges of `width` buckets."""
        source_df, extract_runs = keyed_texts, form.cut
        if sort_pass.buckets.stop > width * FAN_OUT:
            coarse_ranges = partition_runs(width * FAN_OUT).hint("rebalance", "bucket")
            source_df = coarse_ranges.sortWithinPartitions("bucket")
            extract_runs = partial(_unpack_runs, form)
        partitioner = partial(
            _range_partition_runs,
            runs_of=extract_runs,
            form=form,
            shared=pass_broadcast,
            width=width,
        )
        return source_df.mapInArrow(
            partitioner, "bucket int, places binary, texts binary"
        )

    def unpack_and_sort(
        key: tuple, parcels: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket_id, buffer = key[0].as_py(), bytearray()
        for runs in (runs for batch in parcels for runs in _unpack_runs(form, batch)):
            buffer += runs.tobytes()
        bounds = pass_broadcast.value.splitters[max(bucket_id - 1, 0) : bucket_id + 1]
        yield from _sort_bucket(np.frombuffer(buffer, form.record), form, bounds)

    output_schema = (
        "position long, version long, start int, count int, unsettled binary"
    )
    num_tasks = max(
        get_shuffle_partitions(spark), len(sort_pass.buckets) // BUCKETS_PER_TASK
    )
    bucketed_runs = partition_runs(width=1).repartitionById(
        min(num_tasks, len(sort_pass.buckets)), "bucket"
    )
    return bucketed_runs.groupBy("bucket").applyInArrow(unpack_and_sort, output_schema)


def _range_partition_runs(
    batches: Iterator[pa.RecordBatch],
    runs_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    form: RunFormat,
    shared: Broadcast,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Buffer runs and emit one compressed row per range of `width` buckets on each flush."""
    splitters, pass_buckets = shared.value

    def flush(buffer: bytearray) -> Iterator[pa.RecordBatch]:
        runs = np.frombuffer(buffer, form.record)
        bucket_ids = np.searchsorted(splitters, form.sort_keys(runs))
        order = np.argsort(bucket_ids // width, kind="stable")
        order = order[
            (bucket_ids[order] >= pass_buckets.start)
            & (bucket_ids[order] < pass_buckets.stop)
        ]
        if len(order):
            range_ids = (bucket_ids[order] // width).astype(np.int32)
            starts = arrays.run_boundaries(range_ids)[:-1]
            metadata, texts = zip(
                *[
                    form.pack(runs.take(indices))
                    for indices in np.split(order, starts[1:])
                ]
            )
            yield pa.record_batch(
                {"bucket": range_ids[starts], "places": metadata, "texts": texts}
            )

    buffer = bytearray()
    for runs in (runs for batch in batches for runs in runs_of(batch)):
        buffer += runs.tobytes()
        if len(buffer) >= SHUFFLE_BATCH_BYTES:
            yield from flush(buffer)
            buffer = bytearray()
    if buffer:
        yield from flush(buffer)


def _unpack_runs(form: RunFormat, parcels: pa.RecordBatch) -> Iterator[np.ndarray]:
    for metadata, texts in zip(parcels["places"], parcels["texts"]):
        yield form.unpack(metadata.as_py(), texts.as_py())


def _sort_bucket(
    runs: np.ndarray, form: RunFormat, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate suffixes, plus those that may occur earlier in another bucket.

    The latter include their bytes for cross-bucket comparison. The sort has three stages, each
    applied to what the previous one left unresolved: by leading token, by whole run (which resolves
    the interior of long duplicates in one step), and by individual suffix.
    """
    rows = np.arange(len(runs))
    token_ranks = rank_suffixes(
        runs, rows, runs["anchor"], form.token_bytes, np.zeros_like(rows)
    )

    token_dtype = f"S{form.token_bytes}"
    is_on_boundary = np.isin(
        form.leading_tokens(runs).view(token_dtype)[:, 0], bounds.astype(token_dtype)
    )
    rows = rows[is_on_boundary | (np.bincount(token_ranks)[token_ranks] > 1)]

    # Pack the document rank and start offset into one integer that orders the occurrences.
    rows_by_doc = rows[
        np.lexsort([runs[name][rows] for name in reversed(DOCUMENT_KEYS)])
    ]
    doc_ranks = arrays.sizes_to_parent_indices(
        np.diff(arrays.run_boundaries(runs[DOCUMENT_KEYS][rows_by_doc]))
    )
    order_keys = runs["start"].astype(np.int64)
    order_keys[rows_by_doc] += doc_ranks << 32

    is_first, is_duplicate = _mark_first_and_duplicates(
        rank_runs(runs, rows, token_ranks[rows]), order_keys[rows]
    )
    duplicate_rows, rows = rows[is_duplicate], rows[is_first]

    is_first, is_duplicate = _mark_duplicate_suffixes(
        runs, rows, token_ranks[rows], order_keys[rows], form
    )
    transitions = np.argwhere(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    (indices, starts), (_, ends) = transitions[::2].T, transitions[1::2].T
    yield _build_result_batch(runs, duplicate_rows, 0, runs["count"][duplicate_rows])
    yield _build_result_batch(runs, rows[indices], starts, ends - starts)

    boundary_indices = np.flatnonzero(is_on_boundary[rows])
    for chunk in arrays.slice_by_size(
        runs["count"][rows[boundary_indices]], SUFFIXES_PER_SORT
    ):
        indices, offsets = np.nonzero(is_first[boundary_indices[chunk]])
        indices = rows[boundary_indices[chunk]][indices]
        yield _build_result_batch(
            runs, indices, offsets, 1, bytes_at(runs, indices, offsets, form.length)
        )


def _mark_duplicate_suffixes(
    runs: np.ndarray,
    rows: np.ndarray,
    token_ranks: np.ndarray,
    order_keys: np.ndarray,
    form: RunFormat,
) -> np.ndarray:
    """Return `_mark_first_and_duplicates` masks for these runs' suffixes, by run and offset.

    Equal suffixes are the same distance from their anchor, so a few distances are sorted at a time.
    """
    anchors = runs["anchor"][rows].astype(np.int64)
    counts = runs["count"][rows]
    masks = np.zeros((2, len(rows), form.longest_run), bool)
    step = max(SUFFIXES_PER_SORT // max(len(rows), 1), 1)
    for min_distance in range(0, form.longest_run, step):
        starts = np.maximum(anchors - min_distance - step + 1, 0)
        sizes = np.maximum(np.minimum(anchors - min_distance + 1, counts) - starts, 0)
        indices = arrays.sizes_to_parent_indices(sizes)
        offsets = arrays.concat_ranges(starts, sizes)
        group_ids = token_ranks[indices] * form.longest_run + anchors[indices] - offsets
        ranks = rank_suffixes(runs, rows[indices], offsets, form.length, group_ids)
        masks[:, indices, offsets] = _mark_first_and_duplicates(
            ranks, order_keys[indices] + offsets
        )
    return masks


def _build_result_batch(
    runs: np.ndarray,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    counts: np.ndarray | int,
    unsettled: np.ndarray | None = None,
) -> pa.RecordBatch:
    substrings = (
        pa.nulls(len(rows))
        if unsettled is None
        else [row.tobytes() for row in unsettled]
    )
    return pa.record_batch(
        {
            **{name: runs[name][rows] for name in DOCUMENT_KEYS},
            "start": (runs["start"][rows] + offsets).astype(np.int32),
            "count": np.full(len(rows), counts, np.int32),
            "unsettled": pa.array(substrings, pa.binary()),
        }
    )


def _mark_first_and_duplicates(
    ranks: np.ndarray, order_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one first occurrence per rank and for all strictly later occurrences."""
    min_order_keys = np.full(len(ranks), MAX_POSITION)
    np.minimum.at(min_order_keys, ranks, order_keys)
    is_duplicate = order_keys > min_order_keys[ranks]
    first_indices = np.empty(len(ranks), np.int64)
    first_indices[ranks[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    return first_indices[ranks] == np.arange(len(ranks)), is_duplicate


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(text, start + 1, end - start).cast("string")

    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    return F.array_join(F.zip_with(starts, ends, slice_text), "").cast("binary")
