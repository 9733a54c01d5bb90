"""Bit stream prediction by online logistic mixing, as in the PAQ compressors.

See Mahoney, "Adaptive weighing of context models for lossless data compression" (2005). Every
predictor gives the log-odds that the next bit is 1. A gate selects one of several weight sets, the
weighted sum is refined by an adaptive probability map, and both are updated from their errors.

The functions are vectorized over many passages. Each passage has its own model state, so its result
doesn't depend on the others or on how rows are partitioned.
"""

import heapq
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foliospark.llm import arrays

# Bits between updates of the weights and the probability map; about ten words.
STEP_BITS = 128
MIXER_RATE = 0.005
MAP_RATE = 0.002

# The probability map has one entry per half unit of log-odds, up to this absolute value.
MAX_LOG_ODDS = 12
MAP_ENTRIES = 4 * MAX_LOG_ODDS + 1

# Approximate number of ranks whose code arrays fit in the CPU cache.
CACHED_RANKS = 2**12


@dataclass(frozen=True)
class PrefixCode:
    """A prefix code that encodes each symbol as the `bits` along its path of tree `nodes`."""

    offsets: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def for_weights(cls, weights: np.ndarray) -> "PrefixCode":
        """Build the Huffman code for the given symbol weights."""
        trees = sorted(
            (weight, [symbol]) for symbol, weight in enumerate(weights.tolist())
        )
        paths, odds = [[] for _ in trees], []
        while len(trees) > 1:
            left = heapq.heappop(trees)
            right = heapq.heappop(trees)
            for bit, (_, symbols) in enumerate((left, right)):
                for symbol in symbols:
                    paths[symbol].insert(0, (len(odds), bit))
            odds.append(right[0] / left[0])
            heapq.heappush(trees, (left[0] + right[0], left[1] + right[1]))
        steps = np.array([step for path in paths for step in path], np.int32).reshape(
            -1, 2
        )
        offsets = arrays.sizes_to_offsets(np.array([len(path) for path in paths]))
        return cls(
            offsets, steps[:, 0].copy(), steps[:, 1] > 0, np.log(odds, dtype=np.float32)
        )

    def spell(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each symbol's code length, and the concatenated nodes and bits of all codes."""
        lengths = np.diff(self.offsets)[symbols]
        indices = arrays.concat_ranges(self.offsets[symbols], lengths)
        return lengths, self.nodes.take(indices), self.bits.take(indices)

    def paths(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's code length and its code as an LSB-first integer."""
        lengths = np.diff(self.offsets)
        paths = np.zeros_like(lengths)
        depths = arrays.concat_ranges(np.zeros_like(lengths), lengths)
        np.add.at(
            paths,
            arrays.sizes_to_parent_indices(lengths),
            self.bits.astype(np.int64) << depths,
        )
        return lengths[symbols], paths[symbols]


@dataclass(frozen=True)
class RankCode:
    """A prefix code for any number of ranks, grouped into equal-weight runs bounded by `edges`.

    A rank is encoded as the Huffman code of its run, followed by its position in the run, LSB
    first, until the position is unambiguous. No per-rank state needs to be stored.
    """

    edges: np.ndarray
    runs: PrefixCode

    @classmethod
    def for_runs(cls, edges: np.ndarray, weights: np.ndarray) -> "RankCode":
        code = cls(edges, PrefixCode.for_weights(weights * np.diff(edges)))
        if code.paths(edges[:-1])[0].max() > 63:
            raise ValueError("the weights are too uneven for codes of 63 bits")
        return code

    def run_of(self, ranks: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, ranks, side="right") - 1

    def paths(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each rank's code length and its code as an LSB-first integer."""
        runs, positions, tail_lengths = self._placed(ranks)
        head_lengths, paths = self.runs.paths(runs)
        return head_lengths + tail_lengths, paths | positions << head_lengths

    def among(self, ranks: np.ndarray) -> PrefixCode:
        """Build an explicit `PrefixCode` for the given ranks, with their indices as symbols."""
        runs, positions, tail_lengths = self._placed(ranks)
        head_lengths, head_nodes, head_bits = self.runs.spell(runs)
        offsets = arrays.sizes_to_offsets(head_lengths + tail_lengths)
        head_indices = arrays.concat_ranges(offsets[:-1], head_lengths)
        tail_indices = arrays.concat_ranges(offsets[:-1] + head_lengths, tail_lengths)

        def interleave(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
            merged = np.empty(offsets[-1], tail.dtype)
            merged[head_indices], merged[tail_indices] = head, tail
            return merged

        tail_odds = self._tail_odds(runs, positions, tail_lengths)
        runs = np.repeat(runs, tail_lengths)
        positions = np.repeat(positions, tail_lengths)
        bit_mask = 1 << arrays.concat_ranges(np.zeros_like(tail_lengths), tail_lengths)
        tail_nodes = (
            len(self.runs.log_odds)
            + self.edges[runs]
            + bit_mask
            + (positions & (bit_mask - 1))
        )
        unique_nodes, nodes = np.unique(
            interleave(head_nodes, tail_nodes), return_inverse=True
        )
        odds = np.empty(len(unique_nodes), np.float32)
        odds[nodes] = interleave(self.runs.log_odds[head_nodes], tail_odds)
        return PrefixCode(
            offsets, nodes, interleave(head_bits, positions & bit_mask > 0), odds
        )

    def odds_of(self, ranks: np.ndarray) -> np.ndarray:
        """Return the concatenated log-odds for every bit of the ranks' codes."""
        odds_chunks = []
        head_odds = self.runs.log_odds[self.runs.nodes]
        for chunk in np.array_split(ranks, len(ranks) // CACHED_RANKS + 1):
            runs, positions, tail_lengths = self._placed(chunk)
            head_lengths = np.diff(self.runs.offsets)[runs]
            is_tail = np.tile([False, True], len(chunk)).repeat(
                np.ravel([head_lengths, tail_lengths], "F")
            )
            odds = np.empty(len(is_tail), np.float32)
            odds[~is_tail] = arrays.gather_short_spans(
                head_odds, self.runs.offsets[runs], head_lengths
            )
            odds[is_tail] = self._tail_odds(runs, positions, tail_lengths)
            odds_chunks.append(odds)
        return np.concatenate(odds_chunks)

    def _tail_odds(
        self, runs: np.ndarray, places: np.ndarray, tail_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the log-odds of each position bit from the number of positions still possible."""
        depths = np.arange(tail_lengths.max(initial=0))[:, None]
        last_positions = np.diff(self.edges)[runs] - 1
        remaining = ((last_positions - (places & ((1 << depths) - 1))) >> depths) + 1
        odds = log_odds((remaining + 1) >> 1, np.maximum(remaining >> 1, 1), 0)
        return odds.T.copy()[arrays.prefix_mask(tail_lengths, len(depths))]

    def _placed(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each rank's run, its position in the run, and that position's code length."""
        runs = self.run_of(ranks)
        positions = ranks - self.edges[runs]
        sizes = np.diff(self.edges)[runs]
        min_bits = np.frexp(sizes)[1].astype(np.int64) - 1
        bit_mask = 1 << min_bits
        return (
            runs,
            positions,
            min_bits + ((positions & (bit_mask - 1)) + bit_mask < sizes),
        )


def log_odds(
    zeros: np.ndarray, ones: np.ndarray, smoothing: float, out: np.ndarray | None = None
) -> np.ndarray:
    ones = ones.astype(np.float32)
    zeros = zeros.astype(np.float32)
    ones += smoothing
    zeros += smoothing
    odds = np.divide(ones, zeros, out=out)
    return np.log(odds, out=odds)


def to_bit_matrix(values: np.ndarray, min_width: int = 0) -> np.ndarray:
    """Unpack values into LSB-first bit rows with a power-of-two width of at least `min_width`."""
    dtype = np.min_scalar_type(values.max(initial=2**min_width - 1)).newbyteorder("<")
    bits = np.unpackbits(values.astype(dtype).view(np.uint8), bitorder="little")
    return bits.view(bool).reshape(-1, 8 * dtype.itemsize)


def codes_to_bits(lengths: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return the concatenated bits of the LSB-first codes in `paths`."""
    bit_matrix = to_bit_matrix(paths, int(lengths.max(initial=0)))
    return bit_matrix[arrays.prefix_mask(lengths, bit_matrix.shape[1])]


def running_bit_counts(
    slots: np.ndarray,
    paths: np.ndarray,
    sizes: np.ndarray,
    lengths: np.ndarray | int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """For each code bit, count the zeros and ones seen at the same node earlier in its passage.

    `sizes` gives the number of codes per passage, and `lengths` the bits per LSB-first code. Only
    codes with the same slot and the same bit prefix are counted.
    """
    offsets = arrays.sizes_to_offsets(np.broadcast_to(lengths, len(slots)))
    keys = (
        arrays.sizes_to_parent_indices(sizes) * (int(slots.max(initial=0)) + 1) + slots
    )
    keys, order = arrays.sort_with_indices(keys, "stable")
    group_sizes = np.diff(arrays.run_boundaries(keys))
    # Traverse all codes one level at a time. Codes with a common prefix stay adjacent and in
    # passage order, and a sentinel bit above the last code bit marks where each code ends.
    count_dtype = np.min_scalar_type(sizes.max(initial=0)).newbyteorder("<")
    num_prior = arrays.concat_ranges(np.zeros_like(group_sizes), group_sizes).astype(
        count_dtype
    )
    starts = offsets.take(order)
    suffixes = (paths | np.int64(1) << lengths).view(np.uint64).take(order)
    suffixes = suffixes.astype(np.min_scalar_type(suffixes.max(initial=0)))
    counts = np.zeros(offsets[-1], f"<u{2 * count_dtype.itemsize}")
    indices = np.arange(len(slots))
    active, depth = np.flatnonzero(suffixes > 1), 0
    while len(active):
        num_prior = num_prior.take(active)
        starts = starts.take(active)
        suffixes = suffixes.take(active)
        bits = suffixes.astype(count_dtype) & 1
        # The running sum can safely overflow, as only its differences within a passage are used.
        ones = bits.cumsum(dtype=count_dtype) - bits
        ones -= ones.take(indices[: len(active)] - num_prior)
        zeros = num_prior - ones
        counts[depth:][starts] = (
            ones.astype(counts.dtype) << 8 * count_dtype.itemsize | zeros
        )

        stays_active, is_one = num_prior > 0, bits > 0
        stays_active[:-1] |= num_prior[1:] > 0
        stays_active &= suffixes > 3
        active = np.concatenate(
            [*(stays_active > is_one).nonzero(), *(stays_active & is_one).nonzero()]
        )
        num_prior = zeros + bits * (ones - zeros)
        suffixes = suffixes >> 1
        depth = depth + 1
    return counts.view(count_dtype)[::2], counts.view(count_dtype)[1::2]


def compute_code_lengths(
    inputs: list[np.ndarray] | np.ndarray,
    gates: np.ndarray,
    bits: np.ndarray,
    sizes: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Return the ideal code length in bits of each passage, given the passage lengths in `sizes`.

    `inputs` holds each predictor's log-odds, and `initial_weights` one row of weights per gate. All
    passages advance in lockstep, and no prediction uses updates from its own bit or later ones.
    Arrays already padded with `STEP_BITS` trailing zeros are not copied.
    """

    def to_windows(values: list[np.ndarray] | np.ndarray) -> np.ndarray:
        """Return the step-sized window at each bit. Values past a passage's end are unused."""
        values = np.asarray(values)
        if (padding := sizes.sum() + STEP_BITS - values.shape[-1]) > 0:
            values = np.pad(values, [(0, 0)] * (values.ndim - 1) + [(0, padding)])
        return np.moveaxis(sliding_window_view(values, STEP_BITS, axis=-1), -2, 0)

    inputs = to_windows(inputs)
    gates = to_windows(gates)
    bits = to_windows(bits)
    gate_ids = np.arange(len(initial_weights), dtype=gates.dtype)[:, None, None]
    steps = -(-sizes // STEP_BITS)
    longest_first = np.argsort(-steps)
    starts, first_rows = (
        arrays.sizes_to_offsets(lengths)[longest_first] for lengths in (sizes, steps)
    )
    active_per_step = np.searchsorted(
        -steps[longest_first], -np.arange(steps.max(initial=0))
    )
    weights = np.tile(initial_weights.astype(np.float32), (len(sizes), 1, 1))
    corrections = np.zeros(len(sizes) * MAP_ENTRIES, np.float32)
    map_centers = np.arange(len(sizes))[:, None] * MAP_ENTRIES + MAP_ENTRIES // 2
    errors = np.empty((steps.sum(), STEP_BITS), np.float32)
    for step, num_active in enumerate(active_per_step.tolist()):
        offsets = starts[:num_active] + step * STEP_BITS
        features = inputs[offsets]
        targets = bits[offsets].astype(np.float32)
        gate_mask = (gates[offsets] == gate_ids).astype(np.float32).transpose(1, 0, 2)

        mixed = _clip_log_odds(
            np.einsum("pgb,pgb->pb", weights[:num_active] @ features, gate_mask)
        )
        map_indices = map_centers[:num_active] + np.rint(2 * mixed).astype(np.int64)
        step_errors = targets - _sigmoid(
            _clip_log_odds(mixed + corrections.take(map_indices))
        )
        errors[step:][first_rows[:num_active]] = step_errors

        gate_mask *= (targets - _sigmoid(mixed))[:, None]
        weights[:num_active] += MIXER_RATE * (gate_mask @ features.transpose(0, 2, 1))
        np.add.at(corrections, map_indices.ravel(), MAP_RATE * step_errors.ravel())

    remaining = np.repeat(sizes, steps) - STEP_BITS * arrays.concat_ranges(
        np.zeros_like(steps), steps
    )
    errors *= arrays.prefix_mask(np.minimum(remaining, STEP_BITS), STEP_BITS)
    likelihoods = np.subtract(1, np.abs(errors, out=errors), out=errors)
    step_losses = -np.log2(likelihoods, out=likelihoods).sum(axis=1, dtype=np.float64)
    return np.bincount(
        arrays.sizes_to_parent_indices(steps), step_losses, minlength=len(sizes)
    )


def _clip_log_odds(log_odds: np.ndarray) -> np.ndarray:
    return log_odds.clip(np.float32(-MAX_LOG_ODDS), np.float32(MAX_LOG_ODDS))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
