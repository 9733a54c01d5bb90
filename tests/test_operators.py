import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from foliospark.operators import numbering
from foliospark.operators.components import connected_components
from foliospark.operators.joins import (
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from foliospark.operators.numbering import (
    forward_fill,
    number_by_id,
    running_total_by_id,
    running_totals,
)
from foliospark.operators.ranking import ranking_order, top_n_per_group
from foliospark.operators.sizing import BROADCAST_BYTES_CONF
from tests.expected import get_query_plan, values
from tests.samples import make_df

BOUNDARY_VALUES = [
    -(2**63),
    -(2**40) - 1,
    -65537,
    -1,
    0,
    1,
    65535,
    65536,
    2**40,
    2**63 - 1,
]


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs span multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_number_by_id_is_consecutive_for_any_id_distribution(spark, many_partitions):
    rng = random.Random(2)
    ids = {*BOUNDARY_VALUES, *(rng.getrandbits(rng.randint(1, 62)) for _ in range(500))}
    rows = sorted((kind, id_) for kind in "ab" for id_ in ids)
    numbered_df = number_by_id(
        make_df(spark, "kind string, id long", rows[::-1]), "id", "no", ["kind"]
    )
    assert values(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(rows, 1)
    ]
    assert "SinglePartition" not in get_query_plan(numbered_df)


@pytest.mark.parametrize("masks_fit", [True, False])
def test_number_in_place_shuffles_only_when_mask_limit_is_exceeded(
    spark, monkeypatch, masks_fit
):
    monkeypatch.setattr(numbering, "MAX_MASKS", 1_000 if masks_fit else 10)
    ids = {*BOUNDARY_VALUES, *range(-130, 130), *range(4_000, 4_300, 7)}
    rows = sorted((kind, id_) for kind in "ab" for id_ in ids)
    df = make_df(spark, "kind string, id long", rows[::-1])
    actual = numbering.number_in_place(df, "id", "no", ["kind"], df).collect()
    expected_rows = [(row_number, *row) for row_number, row in enumerate(rows, 1)]
    assert sorted(actual) == expected_rows
    assert (actual == expected_rows[::-1]) == masks_fit


def test_running_total_by_id_sorts_nulls_first(spark, many_partitions):
    rows = [
        (id_, step, step + 2) for id_ in [None, *BOUNDARY_VALUES] for step in range(3)
    ]
    df = make_df(spark, "id long, step int, amount int", rows[::-1])
    totals_df = running_total_by_id(df, ["id", "step"], F.col("amount"), "total")
    expected_totals = accumulate(amount for *_, amount in rows)
    assert values(totals_df) == [
        (*row, total) for row, total in zip(rows, expected_totals)
    ]


def test_running_totals_and_forward_fill_carry_across_partitions(
    spark, many_partitions
):
    rows = [(i, i % 7 - 3, f"mark {i}" if i in (5, 350) else None) for i in range(400)]
    df = make_df(spark, "no int, amount int, mark string", rows[::-1])
    totals_df = running_totals(df, ["no"], {"total": F.col("amount")})
    assert values(totals_df, "no", "total") == list(
        enumerate(accumulate(row[1] for row in rows))
    )
    expected_marks = [None] * 5 + ["mark 5"] * 345 + ["mark 350"] * 50
    assert values(forward_fill(df, ["no"], "mark"), "no", "mark") == list(
        enumerate(expected_marks)
    )


@pytest.mark.parametrize("n", [0, 3, 1200, 2**63 - 1])
def test_top_n_per_group_with_small_and_large_n(spark, many_partitions, n):
    rows = [("big" if i % 10 else None, i % 50, i) for i in range(1500)]
    df = make_df(spark, "team string, score int, id int", rows)
    ranked = sorted(rows, key=lambda row: (row[0] is not None, -row[1], row[2]))
    assert values(
        top_n_per_group(df, ["team"], ranking_order("score", "id"), n),
        "team",
        "position",
        "id",
    ) == [
        (team, position, row[2])
        for team, members in groupby(ranked, key=lambda row: row[0])
        for position, row in enumerate(members, 1)
        if position <= n
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_mitigates_skew_for_large_lookup_table(
    spark, configure, many_partitions, how
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(30_000).selectExpr("id", key_expr)
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS found")
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(skewed_df, lookup_df, "key", "id", how)
    )

    configure(BROADCAST_BYTES_CONF, 1_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = lookup_join(skewed_df, lookup_df, "key", "id", how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", how))
    partition_sizes = values(
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(count for _, count in partition_sizes) < 0.25 * sum(
        count for _, count in partition_sizes
    )


def test_hot_keys_are_estimated_once_for_the_same_input(spark, configure):
    configure(BROADCAST_BYTES_CONF, 0)
    tracker = spark.sparkContext.statusTracker()
    last_job_ids = []
    for lookup_size in (10, 20):
        df = spark.range(123_456).selectExpr("id AS no", "id % 3 AS id")
        lookup_join(df, spark.range(lookup_size), "id", "no")
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        last_job_ids.append(max(tracker.getJobIdsForGroup()))
    assert last_job_ids[0] == last_job_ids[1]


def test_semi_and_anti_joins_match_null_keys(spark):
    left_df, right_df = (make_df(spark, "key int", [(None,), (key,)]) for key in (1, 2))
    assert values(null_safe_semi_join(left_df, right_df, ["key"])) == [None]
    assert values(null_safe_anti_join(left_df, right_df, ["key"])) == [1]


@pytest.mark.parametrize("block_edges", [7, 1_000])
def test_connected_components_of_chain_star_and_cycle_graphs(spark, block_edges):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1050)]
    edges = chain + star + [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (5000, 5000)]
    components_df = connected_components(
        make_df(spark, "a long, b long", edges), block_edges
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert values(summary_df.drop("component")) == [
        (-3, -1, 3),
        (0, 300, 301),
        (1000, 1049, 50),
    ]
