"""Per-context symbol counts stored as array-backed binary prefix trees.

Leaves are sorted by context and code. `shared` is the longest common prefix (LCP) array: the number
of leading bits each leaf shares with the previous one, or -1 for the first leaf of a context.
Adjacent leaves in a context diverge at a branch node of that depth, and every branch node
corresponds to exactly one adjacent pair.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from foliospark.llm import arrays
from foliospark.llm.context_mixing import to_bit_matrix, codes_to_bits, log_odds

BIT_REVERSAL_TABLE = np.packbits(
    np.unpackbits(np.arange(256, dtype=np.uint8)), bitorder="little"
)


class Forest(NamedTuple):
    """One tree per context. With n leaves, leaf i is node i and the branch before it is node n + i.

    For each non-root node, `parents` holds its parent and `opposite` its sibling's symbol count.
    A leaf's mask has a bit set for each depth at which its path has a branch node.
    """

    contexts: np.ndarray
    paths: np.ndarray
    counts: np.ndarray
    masks: np.ndarray
    parents: np.ndarray
    opposite: np.ndarray

    @classmethod
    def of(
        cls, contexts: np.ndarray, paths: np.ndarray, counts: np.ndarray
    ) -> "Forest":
        num_leaves = len(counts)
        cum_counts = arrays.sizes_to_offsets(counts)
        parents, sibling_counts = np.zeros((2, 2 * num_leaves), np.int64)
        subtree_roots = np.arange(num_leaves)
        mask_deltas = np.zeros(num_leaves + 1, np.int64)
        for depth, starts, splits, ends in _group_branches_by_depth(
            _common_prefix_lengths(contexts, paths)
        ):
            left = subtree_roots[starts]
            right = subtree_roots[splits]
            cum_at_split = cum_counts[splits]
            sibling_counts[left], sibling_counts[right] = (
                cum_counts[ends] - cum_at_split,
                cum_at_split - cum_counts[starts],
            )
            parents[left] = parents[right] = subtree_roots[starts] = num_leaves + splits
            mask_deltas[starts] += 1 << depth
            mask_deltas[ends] -= 1 << depth
        return cls(
            contexts, paths, counts, mask_deltas.cumsum(), parents, sibling_counts
        )

    def told(self, leaves: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Extract `compute_path_log_odds` inputs for ascending `leaves` lists at offsets `starts`.

        Each leaf covers the branch nodes below the one where it diverges from the previous leaf.
        Returns the branch masks, the sibling counts at those nodes and the number of counts per
        leaf. A count is omitted where later leaves in the list branch off, since it can be derived
        from theirs.
        """
        shared = _common_prefix_lengths(self.contexts[leaves], self.paths[leaves])
        shared[starts] = -1
        masks = self.masks[leaves] >> (shared + 1)
        sizes = np.bitwise_count(masks)
        offsets = arrays.sizes_to_offsets(sizes)
        by_size_desc = np.argsort(~sizes, kind="stable")
        nodes = leaves[by_size_desc]
        write_idx = offsets[1:][by_size_desc]
        sibling_counts = np.empty(offsets[-1], np.int64)
        for num_active in (len(sizes) - np.bincount(sizes).cumsum()[:-1]).tolist():
            nodes = nodes[:num_active]
            write_idx = write_idx[:num_active] - 1
            sibling_counts[write_idx], nodes = self.opposite.take(
                nodes
            ), self.parents.take(nodes)
        derived_idx, first_leaves, _, _ = _locate_branches(shared, masks, offsets)
        sizes = sizes - np.bincount(first_leaves, minlength=len(sizes))
        return masks, np.delete(sibling_counts, derived_idx), sizes


def rank_codes(paths: np.ndarray) -> np.ndarray:
    """Return each code's lexicographic dense rank. `paths` are stored LSB-first."""
    bit_reversed = BIT_REVERSAL_TABLE.take(paths.astype("<i8").view(np.uint8)).view(
        ">u8"
    )
    width = int(paths.max(initial=1)).bit_length()
    return arrays.factorize((bit_reversed >> np.uint64(64 - width)).astype(np.int64))[1]


def compute_path_log_odds(
    contexts: np.ndarray,
    lengths: np.ndarray,
    paths: np.ndarray,
    counts: np.ndarray,
    masks: np.ndarray,
    stored_sibling_counts: np.ndarray,
    smoothing: float,
) -> np.ndarray:
    """Compute the log-odds at each bit of the concatenated leaf paths from `Forest.told` output."""
    shared = _common_prefix_lengths(contexts, paths)
    sizes = np.bitwise_count(masks)
    offsets = arrays.sizes_to_offsets(sizes)
    path_offsets = arrays.sizes_to_offsets(lengths)
    derived_idx, _, splits, ends = _locate_branches(shared, masks, offsets)
    sibling_counts = np.zeros(offsets[-1], np.int64)
    is_stored = np.ones(offsets[-1], bool)
    is_stored[derived_idx] = False
    sibling_counts[is_stored] = stored_sibling_counts
    cum_counts = (
        arrays.sizes_to_offsets(counts)
        + arrays.sizes_to_offsets(sibling_counts)[offsets]
    )
    sibling_counts[derived_idx] = cum_counts[ends] - cum_counts[splits]

    # The on-path count at a branch node is the leaf's count plus all deeper sibling counts.
    is_branch = to_bit_matrix(masks)
    set_bits = np.flatnonzero(is_branch)
    width = is_branch.shape[1]
    leaves = set_bits // width
    cum_sibling_counts = arrays.sizes_to_offsets(sibling_counts)
    branch_pos = (path_offsets[:-1] + shared + 1)[leaves] + (set_bits & (width - 1))
    path_counts = (counts + cum_sibling_counts[offsets[1:]])[
        leaves
    ] - cum_sibling_counts[1:]

    bits = codes_to_bits(lengths, paths)
    logits = _unbranched_log_odds(counts, lengths, bits, smoothing)
    swap_delta = (path_counts - sibling_counts) * bits[branch_pos]
    logits[branch_pos] = log_odds(
        path_counts - swap_delta, sibling_counts + swap_delta, smoothing
    ).astype(np.float16)
    gap_sizes = np.minimum(np.diff(set_bits, prepend=-1) - 1, set_bits & (width - 1))
    gap_idx = np.flatnonzero(gap_sizes > 0)
    gap_pos = arrays.concat_ranges(
        branch_pos[gap_idx] - (gap_sizes := gap_sizes[gap_idx]), gap_sizes
    )
    logits[gap_pos] = _unbranched_log_odds(
        path_counts[gap_idx] + sibling_counts[gap_idx],
        gap_sizes,
        bits[gap_pos],
        smoothing,
    )

    # Copy the previous leaf's log-odds down to and including the node where the two diverge.
    active, depth = np.flatnonzero(shared >= 0), 0
    while len(active):
        sources = np.maximum.accumulate((active - 1) * (shared[active - 1] < depth))
        logits[depth:][path_offsets[active]] = logits[depth:][path_offsets[sources]]
        active = active.compress(shared[active] > depth)
        depth = depth + 1
    return logits


def _unbranched_log_odds(
    counts: np.ndarray, sizes: np.ndarray, bits: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute the log-odds along unbranched segments, where all `counts` symbols follow `bits`."""
    if_zero, if_one = (
        log_odds(*bit_counts, smoothing).astype(np.float16).view(np.uint16)
        for bit_counts in ((counts, np.zeros(1)), (np.zeros(1), counts))
    )
    return (np.repeat(if_zero, sizes) ^ np.repeat(if_zero ^ if_one, sizes) * bits).view(
        np.float16
    )


def _common_prefix_lengths(contexts: np.ndarray, paths: np.ndarray) -> np.ndarray:
    diff_bits = paths[1:] ^ paths[:-1]
    first_diff_pos = np.bitwise_count(diff_bits ^ (diff_bits - 1)).view(np.int8)
    return np.append(np.int8(0), first_diff_pos * (contexts[1:] == contexts[:-1])) - 1


def _group_branches_by_depth(
    shared: np.ndarray,
) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Return each depth with its branch nodes' start, split and end leaf indices, deepest first."""
    order = np.flatnonzero(shared >= 0)
    order = order[np.argsort(-shared[order], kind="stable")]
    prev_idx = np.arange(-1, len(shared))
    next_idx = np.arange(1, len(shared) + 2)
    levels = []
    for run_start, run_end in pairwise(arrays.run_boundaries(shared[order]).tolist()):
        splits = order[run_start:run_end]
        # Deeper branch nodes are already unlinked, so the remaining neighbours are shallower.
        starts, ends = prev_idx[splits], next_idx[splits]
        next_idx[starts], prev_idx[ends] = ends, starts
        levels.append((int(shared[splits[0]]), starts, splits, ends))
    return levels


def _locate_branches(
    shared: np.ndarray, masks: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Locate the branch nodes between adjacent leaves.

    Returns their indices among all set bits in `masks`, followed by their start, split and end leaf
    indices as in `_group_branches_by_depth`.
    """
    levels = (level[1:] for level in _group_branches_by_depth(shared))
    starts, splits, ends = np.hstack([np.zeros((3, 0), np.int64), *levels])
    ancestor_mask = (np.int64(1) << (shared[splits] - shared[starts] - 1)) - 1
    return (
        offsets[starts] + np.bitwise_count(masks[starts] & ancestor_mask),
        starts,
        splits,
        ends,
    )
