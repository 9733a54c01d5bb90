"""Shingle sets and prefix-filter signatures for generating similarity join candidates.

Implements the partitioned k-wise scheme of Wang et al., "Local similarity search for unstructured
text" (SIGMOD 2016), with shingles as tokens. All sets use the same token order, rarest first. A
rare token is a signature by itself. Frequent tokens form signatures only in pairs, and very
frequent ones in triples, within a subclass. A subclass with n tokens in a prefix has a *coverage*
of n - k + 1: the number that must be missing from another set before no combination is shared. A
prefix is extended until its coverage exceeds the number of tokens a similar set can be missing.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foliospark.llm import arrays

# Approximate maximum document frequency of a rare token (level <= 0). Each level doubles it.
RARE_DOC_FREQUENCY = 16
FIRST_TRIPLE_LEVEL = 7

# A set with surplus rare tokens indexes one extra token, and requires one extra match, per this
# many tokens.
TOKENS_PER_EXTRA_MATCH = 50


class Prefix(NamedTuple):
    """A set's prefix signatures, and the number of tokens `covered` before each one.

    Rare-token signatures are even. Two similar sets share at least as many signatures as the
    smaller of their `matches` values.
    """

    signatures: np.ndarray
    covered: np.ndarray
    matches: int


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their word shingles is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def holds(self, left: bytes, right: bytes) -> bool:
        """Check the Jaccard threshold exactly, comparing words rather than hashes."""
        left_set = self._shingles(left)
        right_set = self._shingles(right)
        overlap = len(left_set & right_set)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left_set) + len(right_set) - overlap
        )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = arrays.split_words(texts)
        word_hashes = words.hashes()
        counts = words.counts()
        words_remaining = np.repeat(words.offsets[1:], counts) - np.arange(
            len(word_hashes)
        )
        shingle_hashes = word_hashes
        for shift in range(1, self.shingle_words):
            extended_hashes = shingle_hashes * arrays.GOLDEN_GAMMA + np.roll(
                word_hashes, -shift
            )
            shingle_hashes = np.where(
                words_remaining > shift, extended_hashes, shingle_hashes
            )
        shingle_hashes = arrays.mix64(shingle_hashes)
        sizes = np.maximum(counts - self.shingle_words + 1, counts > 0)
        sorted_hashes = [
            np.sort(shingle_hashes[start : start + size])
            for start, size in zip(words.offsets, sizes)
        ]
        return [tokens[arrays.run_boundaries(tokens)[:-1]] for tokens in sorted_hashes]

    def prefix(self, tokens: np.ndarray, levels: np.ndarray) -> Prefix:
        """Build the prefix for one set from `hashed_sets`, given each token's frequency level.

        Rare tokens are also ordered by level, so shingles unique to a text come before a passage
        shared with a dozen other texts, and those texts never become candidate pairs.
        """
        size = len(tokens)
        min_overlap = -(-size * self.percent // 100)
        max_missing = size - min_overlap
        order = np.argsort(levels, kind="stable")
        tokens, levels = tokens[order], levels[order]
        rare_tokens = tokens[levels <= 0] & ~np.uint64(1)
        if len(rare_tokens) > max_missing or not size:
            min_matches = min(
                len(rare_tokens) - max_missing, 2 + size // TOKENS_PER_EXTRA_MATCH
            )
            return Prefix(
                rare_tokens[: max_missing + min_matches],
                np.arange(max_missing + min_matches),
                min_matches,
            )

        frequent_tokens = list(zip(tokens.tolist(), levels.tolist()))[
            len(rare_tokens) :
        ]
        signature_coverage = dict(zip(rare_tokens.tolist(), range(len(rare_tokens))))
        # The subclass count scales with the smaller set of a pair, so each subclass holds only a
        # few tokens regardless of text length. The count stays too low to exhaust the overlap.
        for size_bits in range(min_overlap.bit_length(), size.bit_length() + 1):
            num_subclasses = 2 ** (size_bits - 1) * self.percent // 400
            tokens_by_subclass = defaultdict(list)
            coverage = len(rare_tokens)
            for token, level in frequent_tokens:
                k = (3 if level >= FIRST_TRIPLE_LEVEL else 2) if num_subclasses else 1
                subclass_tokens = tokens_by_subclass[k, token * num_subclasses >> 64]
                for other_tokens in combinations(subclass_tokens, k - 1):
                    signature = sum(other_tokens, token) % 2**64 | 1
                    signature_coverage[signature] = min(
                        coverage, signature_coverage.get(signature, coverage)
                    )
                subclass_tokens.append(token)
                coverage += len(subclass_tokens) >= k
                if coverage > max_missing:
                    break
        return Prefix(
            np.array(list(signature_coverage), np.uint64),
            np.array(list(signature_coverage.values())),
            1,
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *[words[shift:] for shift in range(min(self.shingle_words, len(words)))]
            )
        )


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Return each hashed counter's frequency level after subtracting typical collision noise."""
    noise = float(np.median(counts))
    rare_threshold = RARE_DOC_FREQUENCY + 4 * noise**0.5
    return np.ceil(np.log2(np.maximum(counts - noise, 1) / rare_threshold)).astype(
        np.int8
    )
