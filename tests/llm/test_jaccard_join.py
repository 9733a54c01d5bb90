import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from foliospark.llm import jaccard_join
from foliospark.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from foliospark.llm.signatures import Similarity, frequency_levels
from foliospark.operators.sizing import BROADCAST_BYTES_CONF
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_prose,
    words,
)


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = [f"w{rng.randrange(10**6)}"][
            : rng.randrange(3)
        ]
    return edited


def shingle_sets(rows, width):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width, 0) + 1)
        return frozenset(
            tuple(tokens[start : start + width]) for start in starts if tokens
        )

    return [(doc_id, get_shingles(text)) for doc_id, text in rows]


def links_of(sets, percent):
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in sets
            if doc_id is not None and shingles
        ],
        2,
    )
    for (left_id, left), (right_id, right) in pairs:
        overlap = len(left & right)
        if 100 * overlap >= percent * (len(left) + len(right) - overlap):
            yield left_id, right_id


def brute_force(rows, width, percent):
    sets = shingle_sets(rows, width)
    components = {doc_id: {doc_id} for doc_id, _ in sets}
    for left_id, right_id in links_of(sets, percent):
        merged = components[left_id] | components[right_id]
        components.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles), min(components[doc_id])) for doc_id, shingles in sets
    )


def generate_near_duplicates() -> list[list[str]]:
    """Generate chains of edited copies, many just above or below the similarity threshold."""
    rng, texts = random.Random(8), []
    for seed, (size, copies) in enumerate(
        [(2, 30), (12, 40), (33, 60), (66, 90), (140, 9)] * 2
    ):
        variants = [words(seed, size)]
        for _ in range(copies):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randrange(4), rng)
            )
        texts += variants
    return texts


@pytest.mark.parametrize(
    "width, percent, broadcast_bytes", [(3, 90, 2**24), (5, 80, 0)]
)
def test_groups_match_brute_force(
    spark, configure, monkeypatch, width, percent, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONF, broadcast_bytes)
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 20)
    texts = generate_near_duplicates()
    long_doc = words(50, 60_000)
    boundary_doc = words(51, 9 + width)
    texts += [
        long_doc,
        long_doc[:57_000],
        long_doc[:30_000] + words(52, 30_000),
        boundary_doc,
        boundary_doc[:-1],
        boundary_doc[:-3],
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_ROWS,
        (8000, "ONE"),
        (8001, generate_prose(904, 40)),
    ]
    docs_df = documents(
        spark, rows, clashing="size group component_id n_shingles digest a"
    )
    groups_df = find_similar_groups(docs_df, Similarity(width, percent))
    assert collect_multiset(groups_df) == brute_force(rows, width, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = [*enumerate(map(" ".join, generate_near_duplicates())), (None, "x")]
    first_ids = {}
    sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets(rows[:-1], 5)
        if shingles
    ]
    expected = Counter(
        (doc_id, first_ids.setdefault(shingles, doc_id)) for doc_id, shingles in sets
    )
    pairs_df, members_df = find_similar_pairs(documents(spark, rows + rows[::7]))
    assert collect_multiset(members_df) == expected
    assert collect_multiset(pairs_df) == Counter(
        links_of([(first_id, shingles) for shingles, first_id in first_ids.items()], 80)
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rng, original = random.Random(9), words(1, 200)
    rows = [
        (i, " ".join(apply_random_edits(original, i % 3, rng))) for i in range(3_000)
    ]
    docs_df = documents(
        spark,
        [*rows, (3_000, generate_prose(2, 200)), (None, "x")],
        clashing="component_id",
    )
    deduplicated = collect_multiset(
        drop_near_duplicates(docs_df), "doc_id", "component_id"
    )
    assert deduplicated == {(doc_id, "stale"): 1 for doc_id in (0, 3_000, None)}
    assert sum(pair_counts) < 3 * len(rows)


def test_prefix_excludes_frequent_tokens_when_enough_rare_tokens_exist():
    tokens = np.arange(0, 200, 2, dtype=np.uint64)
    counters = np.concatenate([np.full(60, 12), np.ones(40), np.zeros(1_000)]).astype(
        np.uint64
    )
    prefix = Similarity().prefix(tokens, frequency_levels(counters)[:100])
    assert len(prefix.signatures) > 20 and set(prefix.signatures) <= set(tokens[60:])


def test_empty_input_returns_no_rows(spark):
    assert find_similar_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_sets_at_threshold_share_enough_signatures_for_any_token_frequencies(percent):
    rng = np.random.default_rng(percent)
    similarity = Similarity(percent=percent)
    for _ in range(1_500):
        union_size = int(rng.integers(1, 2 ** rng.integers(1, 9)))
        tokens = np.sort(rng.integers(2**64, size=union_size, dtype=np.uint64))
        levels = rng.choice(rng.choice([-4, -1, 0, 1, 1, 3, 7, 7, 9], 3), union_size)
        # Tokens unique to one set either sort first (the worst case) or are chosen at random.
        order = (
            np.argsort(levels, kind="stable")
            if union_size % 2
            else rng.permutation(union_size)
        )
        unshared = order[: union_size * (100 - percent) // 100]
        left, right = (
            similarity.prefix(np.delete(tokens, removed), np.delete(levels, removed))
            for removed in np.split(
                rng.permutation(unshared), [rng.integers(len(unshared) + 1)]
            )
        )
        shared = np.intersect1d(left.signatures, right.signatures)
        assert len(shared) >= min(left.matches, right.matches) >= 1
