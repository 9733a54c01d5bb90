"""Vectorised NumPy and Arrow helpers for processing text batches within a Spark task."""

from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# Texts are processed in slices of about this size to bound the size of intermediate arrays.
SLICE_BYTES = 2 * 2**20
ZSTD_LEVEL = 3
# zstd level for data with few repeated sequences, where a deeper match search gains nothing.
ENTROPY_LEVEL = 1

# Odd multipliers of the SplitMix64 generator: its increment and its two mixing constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return sizes_to_parent_indices(self.counts())

    def lengths(self) -> np.ndarray:
        return byte_lengths(self.vocabulary)[self.codes]

    def hashes(self) -> np.ndarray:
        vocab = self.vocabulary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    words, counts = [], []
    for chunk in slice_texts(texts):
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(chunk))
        tokens = token_lists.flatten().cast(pa.binary())
        is_word = byte_lengths(tokens) > 0
        token_offsets = sizes_to_offsets(token_lists.value_lengths().to_numpy())
        num_empty_before = np.searchsorted(np.flatnonzero(~is_word), token_offsets)
        words.append(tokens.filter(is_word))
        counts.append(np.diff(token_offsets - num_empty_before))
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(np.concatenate(counts)),
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer and its offsets. `texts` must have no nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose size, excluding the last item, is below `limit`."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_boundaries(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_texts(texts: pa.Array) -> list[pa.Array]:
    """Group whole texts into slices of bounded size. Empty input returns one empty slice."""
    return [
        texts[span] for span in slice_by_size(byte_lengths(texts) + 1, SLICE_BYTES)
    ] or [texts]


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch, bounded by the byte size of the `text` column."""
    for batch in batches:
        for span in slice_by_size(byte_lengths(batch["text"]) + 1, limit):
            yield batch[span]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's parent list index, e.g. sizes [2, 0, 1] give [0, 0, 2]."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def prefix_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    """Return a mask with `width` columns in which the first `sizes[i]` of row i are True."""
    return np.tri(width + 1, width, -1, bool).take(sizes, axis=0)


def gather_short_spans(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute `values[concat_ranges(starts, sizes)]` for short spans without the index array."""
    if not (width := int(sizes.max(initial=0))):
        return values[:0]
    windows = sliding_window_view(values, width).view(f"V{width * values.itemsize}")[
        :, 0
    ]
    window_offsets = np.maximum(starts - (len(windows) - 1), 0)
    in_span = prefix_mask(window_offsets + sizes, width)
    clamped_idx = np.flatnonzero(window_offsets > 0)
    in_span[clamped_idx] ^= prefix_mask(window_offsets[clamped_idx], width)
    return windows[starts - window_offsets].view(values.dtype)[in_span.ravel()]


def sort_with_indices(
    values: np.ndarray, kind: str | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted integers and their `argsort` indices for the given sort `kind`.

    When the values are small enough, their indices are packed into the low bits, because a plain
    sort is much faster than `argsort`.
    """
    index_bits = len(values).bit_length()
    if (
        max(int(values.max(initial=0)), -int(values.min(initial=0))).bit_length()
        + index_bits
        > 63
    ):
        order = np.argsort(values, kind=kind)
        return values.take(order), order
    keys = np.left_shift(values, index_bits, dtype=np.int64)
    keys |= np.arange(len(values))
    keys.sort()
    return keys >> index_bits, keys & (2**index_bits - 1)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique integers and each input value's index into them."""
    sorted_values, order = sort_with_indices(values)
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    codes = np.empty_like(order)
    codes[order] = is_run_start.astype(np.int64).cumsum() - 1
    return sorted_values.compress(is_run_start), codes


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the inverse of a permutation."""
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a uint64 bijection where each bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def pack_array(values: np.ndarray) -> bytes:
    """Serialise an array to compressed bytes so it can be shuffled as a single value."""
    raw = values.ravel().view(np.uint8)
    return raw.size.to_bytes(8, "little") + pa.Codec("zstd", ZSTD_LEVEL).compress(
        raw, asbytes=True
    )


def unpack_array(blob: bytes, dtype: np.dtype) -> np.ndarray:
    size = int.from_bytes(blob[:8], "little")
    return np.frombuffer(pa.decompress(blob[8:], size, "zstd", asbytes=True), dtype)


def pack_varints(values: np.ndarray) -> bytes:
    """Serialise integers as compressed varints; like `pack_array`, but for mostly small values."""
    return pack_varint_segments(values, np.array([0, len(values)]))[0]


def pack_varint_segments(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return one `pack_varints` blob for each segment of `values` delimited by `offsets`.

    Each byte holds seven data bits and a continuation bit. Each byte plane (all first bytes, then
    all second bytes, and so on) is compressed separately, since similar bytes compress best.
    """
    remaining = values.astype(np.uint64)
    codec = pa.Codec("zstd", ENTROPY_LEVEL)
    headers = np.stack(
        [np.diff(offsets), np.zeros_like(offsets[1:])], axis=1, dtype="<i4"
    )
    segment_frames = [[] for _ in headers]
    while len(remaining):
        has_more = remaining > 127
        plane = (remaining.astype(np.uint8) | has_more.view(np.uint8) * 128).tobytes()
        for frames, (start, end) in zip(segment_frames, pairwise(offsets.tolist())):
            if start < end:
                frames.append(codec.compress(plane[start:end], asbytes=True))
        headers[:, 1] += np.diff(offsets)
        continued_idx = np.flatnonzero(has_more)
        remaining = remaining.take(continued_idx) >> 7
        offsets = np.searchsorted(continued_idx, offsets)
    return [
        b"".join([header.tobytes(), *frames])
        for header, frames in zip(headers, segment_frames)
    ]


def count_packed_integers(blob: bytes) -> int:
    return int.from_bytes(blob[:4], "little")


def unpack_varints(*blobs: bytes) -> np.ndarray:
    """Decode varint blobs into a single concatenated integer array."""
    codec, offsets = pa.Codec("zstd"), sizes_to_offsets(
        np.array(list(map(count_packed_integers, blobs)))
    )
    payloads = ((blob[8:], int.from_bytes(blob[4:8], "little")) for blob in blobs)
    streams = [
        BytesIO(frames and codec.decompress(frames, n, asbytes=True))
        for frames, n in payloads
    ]

    def read_plane() -> np.ndarray:
        return np.frombuffer(
            b"".join(map(BytesIO.read, streams, np.diff(offsets))), np.uint8
        )

    values, indices, shift = ((plane := read_plane()) & 127).astype(np.int64), None, 7
    while len(continued_idx := np.flatnonzero(plane > 127)):
        indices = continued_idx if indices is None else indices.take(continued_idx)
        offsets = np.searchsorted(continued_idx, offsets)
        plane = read_plane()
        values[indices] = values.take(indices) | (plane & 127).astype(np.int64) << shift
        shift += 7
    return values
