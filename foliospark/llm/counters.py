"""A table of hashed counters over a whole corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foliospark.llm import arrays

SEGMENT_BITS = 16


def count_slots(
    texts: DataFrame,
    extract_slots: Callable[[pa.Array], Iterable[np.ndarray]],
    hash_bits: int,
    summarize: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Count how often `extract_slots` emits each of 2**hash_bits slots over the `text` column.

    Each task counts its own rows, and the partial counts are summed per segment on the executors.
    Only the output of `summarize` for each segment is collected, regardless of corpus size.
    """
    num_segments = 2 ** max(hash_bits - SEGMENT_BITS, 0)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**hash_bits, np.uint32)
        for batch in arrays.slice_batches(batches):
            for slots in extract_slots(batch["text"]):
                np.add.at(counts, slots, np.uint32(1))
        if counts.any():
            packed = [
                arrays.pack_array(segment_counts)
                for segment_counts in counts.reshape(num_segments, -1)
            ]
            yield pa.record_batch(
                {"segment": np.arange(num_segments), "counts": packed}
            )

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**hash_bits // num_segments, np.uint64)
        for batch in batches:
            for segment_counts in batch["counts"]:
                total += arrays.unpack_array(segment_counts.as_py(), np.uint32)
        summary = arrays.pack_array(summarize(total))
        yield pa.record_batch({"segment": [key[0].as_py()], "counts": [summary]})

    schema = "segment long, counts binary"
    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    table = np.tile(
        summarize(np.zeros(2**hash_bits // num_segments, np.uint64)), (num_segments, 1)
    )
    for segment, counts in (
        partial_counts.groupBy("segment").applyInArrow(merge_counts, schema).collect()
    ):
        table[segment] = arrays.unpack_array(counts, table.dtype)
    return table.ravel()
