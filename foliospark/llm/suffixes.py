"""Split texts into runs of suffixes, and sort the suffixes within a bucket.

Only the first `length` bytes of a suffix matter, and adjacent suffixes share nearly all of them.
They are therefore shuffled in runs: consecutive suffixes with the same *anchor*, the position in
their first bytes where the token with the lowest hash starts (the minimizer, or leading token).
Suffixes with equal first bytes have the same minimizer, so sorting runs by the text at their anchor
co-locates them, at a cost of a few bytes per suffix instead of `length`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from foliospark.llm import arrays

# Suffixes are compared this many bytes at a time, as one unsigned integer.
WORD_BYTES = 8
SUFFIXES_PER_BATCH = 2**15


@dataclass(frozen=True)
class RunFormat:
    """Record format for runs of suffixes that are compared by their first `length` bytes."""

    length: int

    @property
    def token_bytes(self) -> int:
        """Leading token size. Longer tokens give fewer accidental matches but shorter runs."""
        return WORD_BYTES * max(self.length // 32, 1)

    @property
    def longest_run(self) -> int:
        return self.length - self.token_bytes + 1

    @property
    def text_bytes(self) -> int:
        return self.longest_run + self.length - 1

    @property
    def record(self) -> np.dtype:
        """Dtype of a run: `count` suffixes from `start`, the anchor offset and zero-padded text."""
        location_fields = [
            ("position", "<i8"),
            ("version", "<i8"),
            ("start", "<i4"),
            ("anchor", "<i2"),
        ]
        return np.dtype(
            [*location_fields, ("count", "<i2"), ("text", "u1", self.text_bytes)]
        )

    def cut(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield bounded batches of runs that cover each suffix of at least `length` bytes once."""
        data, offsets = arrays.raw_bytes(docs["text"])
        positions = docs["position"].to_numpy()
        versions = docs["version"].to_numpy()
        for base in range(0, len(data) - self.length + 1, SUFFIXES_PER_BATCH):
            chunk = data[base : base + SUFFIXES_PER_BATCH + self.length - 1]
            boundaries, anchors = self._anchors(chunk)
            doc_indices = np.searchsorted(offsets, base + anchors, side="right") - 1
            starts = np.maximum(boundaries[:-1], offsets[doc_indices] - base)
            counts = (
                np.minimum(
                    boundaries[1:], offsets[doc_indices + 1] - base - self.length + 1
                )
                - starts
            )
            doc_indices, anchors, starts, counts = (
                x[counts > 0] for x in (doc_indices, anchors, starts, counts)
            )

            runs = np.empty(len(doc_indices), self.record)
            runs["position"], runs["version"] = (
                positions[doc_indices],
                versions[doc_indices],
            )
            runs["start"], runs["anchor"] = (
                base + starts - offsets[doc_indices],
                anchors - starts,
            )
            runs["count"] = counts
            text_windows = sliding_window_view(
                np.pad(chunk, (0, self.text_bytes)), self.text_bytes
            )
            runs["text"] = text_windows[starts] * self._is_used(runs)
            yield runs

    def pack(self, runs: np.ndarray) -> tuple[bytes, bytes]:
        """Serialize runs as byte-transposed metadata and unpadded text, which compress best."""
        metadata = runs.view(np.uint8).reshape(len(runs), -1)[:, : -self.text_bytes]
        return arrays.pack_array(metadata.T), arrays.pack_array(
            runs["text"][self._is_used(runs)]
        )

    def unpack(self, metadata: bytes, texts: bytes) -> np.ndarray:
        columns = arrays.unpack_array(metadata, np.uint8).reshape(
            self.record.fields["text"][1], -1
        )
        runs = np.zeros(columns.shape[1], self.record)
        runs.view(np.uint8).reshape(len(runs), -1)[:, : -self.text_bytes] = columns.T
        runs["text"][self._is_used(runs)] = arrays.unpack_array(texts, np.uint8)
        return runs

    def sort_keys(self, runs: np.ndarray) -> np.ndarray:
        """Return each leading token salted with a location hash, so splitters can divide ties."""
        salt = (
            hash_run_positions(runs)
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, WORD_BYTES)
        )
        return np.hstack([self.leading_tokens(runs), salt]).view(
            f"S{self.token_bytes + WORD_BYTES}"
        )[:, 0]

    def leading_tokens(self, runs: np.ndarray) -> np.ndarray:
        return bytes_at(runs, np.arange(len(runs)), runs["anchor"], self.token_bytes)

    def _is_used(self, runs: np.ndarray) -> np.ndarray:
        return (
            np.arange(self.text_bytes, dtype=np.int16)
            < runs["count"][:, None] + self.length - 1
        )

    def _anchors(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's run boundaries and each run's anchor, taking the leftmost on ties."""
        words = _sliding_word_view(chunk, "<u8").copy()
        num_tokens = len(chunk) - self.token_bytes + 1
        hashes = np.zeros(num_tokens, np.uint64)
        for offset in range(0, self.token_bytes, WORD_BYTES):
            hashes = (
                hashes + words[offset : offset + num_tokens]
            ) * arrays.GOLDEN_GAMMA
        offset_mask = np.uint64(2**24 - 1)
        minimizers = (hashes & ~offset_mask) | np.arange(num_tokens, dtype=np.uint64)
        window_size = 1
        while window_size < self.longest_run:
            step = min(window_size, self.longest_run - window_size)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            window_size = window_size + step
        boundaries = arrays.run_boundaries(minimizers)
        return boundaries, (minimizers[boundaries[:-1]] & offset_mask).astype(np.int64)


def hash_run_positions(runs: np.ndarray) -> np.ndarray:
    """Return a deterministic hash of each run's document key and start offset."""
    doc_hashes = arrays.mix64((runs["position"] + runs["version"]).view(np.uint64))
    return arrays.mix64(doc_hashes + runs["start"].astype(np.uint64))


def bytes_at(
    runs: np.ndarray, rows: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    return sliding_window_view(runs["text"], size, axis=1)[rows, offsets]


def rank_runs(runs: np.ndarray, rows: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Rank the selected runs by group, count and full text using `multikey_quicksort`."""
    offset = runs.dtype.fields["count"][1]
    starts = rows * runs.itemsize + offset
    return multikey_quicksort(
        runs.view(np.uint8), starts, runs.itemsize - offset, group_ids
    )


def rank_suffixes(
    runs: np.ndarray,
    rows: np.ndarray,
    offsets: np.ndarray,
    depth: int,
    group_ids: np.ndarray,
) -> np.ndarray:
    """Rank the suffixes at the given offsets of the selected runs using `multikey_quicksort`."""
    starts = rows * runs.itemsize + runs.dtype.fields["text"][1] + offsets
    return multikey_quicksort(runs.view(np.uint8), starts, depth, group_ids)


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, depth: int, group_ids: np.ndarray
) -> np.ndarray:
    """Return how many suffixes sort before each suffix, by group and then the first `depth` bytes.

    Uses the algorithm of Bentley and Sedgewick (1997): partition a range three ways around a
    pivot's next word, and advance to the following word only in the equal partition. All ranges
    are partitioned at once.
    """
    words = _sliding_word_view(data, ">u8")
    rng = np.random.default_rng(0)
    indices = np.argsort(group_ids)
    boundaries = arrays.run_boundaries(group_ids[indices])
    ranks = np.empty(len(indices), np.int64)
    base_ranks, sizes, matched_bytes = (
        boundaries[:-1],
        np.diff(boundaries),
        np.zeros(len(boundaries) - 1, np.int64),
    )
    while True:
        is_active_range = (sizes > 1) & (matched_bytes < depth)
        is_active_suffix = np.repeat(is_active_range, sizes)
        ranks[indices[~is_active_suffix]] = np.repeat(
            base_ranks[~is_active_range], sizes[~is_active_range]
        )
        if not is_active_range.any():
            return ranks
        indices = indices[is_active_suffix]
        active_ranges = np.flatnonzero(is_active_range)
        base_ranks, sizes, matched_bytes = (
            base_ranks[active_ranges],
            sizes[active_ranges],
            matched_bytes[active_ranges],
        )

        range_starts, range_ids = arrays.sizes_to_offsets(sizes)[
            :-1
        ], arrays.sizes_to_parent_indices(sizes)
        keys = words[
            starts[indices] + np.minimum(matched_bytes, depth - WORD_BYTES)[range_ids]
        ].astype(np.uint64)
        pivot = keys[range_starts + (rng.random(len(sizes)) * sizes).astype(np.int64)][
            range_ids
        ]
        partitions = [
            np.flatnonzero(mask) for mask in (keys < pivot, keys == pivot, keys > pivot)
        ]
        num_less, num_equal, num_greater = (
            np.bincount(range_ids[part], minlength=len(sizes)) for part in partitions
        )
        indices = indices[np.concatenate(partitions)]
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + num_less, base_ranks + num_less + num_equal]
        )
        matched_bytes = np.concatenate(
            [matched_bytes, matched_bytes + WORD_BYTES, matched_bytes]
        )
        sizes = np.concatenate([num_less, num_equal, num_greater])


def _sliding_word_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view of the word starting at each byte offset."""
    return np.ndarray(len(data) - WORD_BYTES + 1, dtype, data, strides=(1,))
