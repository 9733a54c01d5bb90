import random
from collections import Counter
from operator import mul

from foliospark.llm.top_k import quantize, top_inner_products
from tests.expected import assert_only_equi_joins
from tests.llm.corpus import collect_multiset, table, with_conflicting_columns

LONG_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
FLOAT_VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_top_k_matches_brute_force_with_many_tiles_and_ties(spark):
    rng = random.Random(3)
    rows = [
        (i - 9, rng.choices(range(-2, 3), k=4) if i % 3 else [2] * 4)
        for i in range(300)
    ]
    rows += [(500, []), (501, [3]), (502, [1, 1, 1, 1, 9])]
    vectors = with_conflicting_columns(
        table(spark, rows, LONG_VECTOR_SCHEMA), "shard block rank score best"
    )
    queries = vectors.filter("vec_id % 10 = 0 OR vec_id > 500")
    result = top_inner_products(
        queries, vectors, 7, True, block_rows=9, shard_rows=20, fan_in=3
    )
    assert_only_equi_joins(result)
    query_rows = [row for row in rows if row[0] % 10 == 0 or row[0] > 500]
    assert collect_multiset(result) == Counter(brute_force(query_rows, rows, 7))


def test_scores_stay_exact_beyond_double_precision_and_saturate_on_long_overflow(spark):
    queries = table(spark, [(0, [2**30, 1])], LONG_VECTOR_SCHEMA)
    candidates = table(
        spark, [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0])], LONG_VECTOR_SCHEMA
    )
    result = top_inner_products(queries, candidates, 5, shard_rows=1)
    assert sorted(collect_multiset(result)) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 1),
        (0, 3, 1, 2**60),
    ]


def test_ignores_invalid_and_duplicate_vectors(spark):
    invalid_rows = enumerate(
        [None, [None, 1], [float("nan"), 1], [float("-inf"), 1]], start=3
    )
    rows = [
        (1, [0.5, -0.125]),
        (2, [1, 1]),
        (2, [1, 1]),
        (2, [9, 9]),
        (None, [1, 1]),
        *invalid_rows,
    ]
    vectors = table(spark, rows, FLOAT_VECTOR_SCHEMA)
    result = top_inner_products(vectors, vectors, 1)
    assert sorted(collect_multiset(result)) == [(1, 1, 2, 0.375), (2, 1, 2, 2.0)]
    quantized = vectors.withColumn("embedding", quantize("embedding", 4))
    assert sorted(
        collect_multiset(top_inner_products(quantized, quantized, 9, True))
    ) == [(1, 1, 2, 4), (2, 1, 1, 4)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors = table(spark, [(1, [1])], LONG_VECTOR_SCHEMA)
    empty_df = table(spark, [], LONG_VECTOR_SCHEMA)
    assert top_inner_products(vectors, empty_df, 3).count() == 0
    assert top_inner_products(empty_df, vectors, 3).count() == 0
