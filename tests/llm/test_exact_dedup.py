import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foliospark.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from foliospark.operators.sizing import BROADCAST_BYTES_CONF
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, generate_prose

LONG_TEXT = generate_prose(1, 100_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [
            "a  b\n",
            "a\tb ",
            "a b",
            "A b",
            " a b",
            "a b",
            LONG_TEXT,
            LONG_TEXT + "!",
            LONG_TEXT,
        ]
    ),
    (20, generate_prose(901, 40)),
]
RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows):
    normalized = [
        (doc_id, re.sub("[ \t-\r]+", " ", text or "")) for doc_id, text in rows
    ]
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id


@pytest.mark.parametrize("fingerprint", [F.md5, lambda content: F.length(content) % 2])
def test_groups_match_brute_force_even_if_fingerprints_collide(spark, fingerprint):
    docs_df = documents(
        spark, ROWS, clashing="row fingerprint variants content KEPT keep_id"
    )
    marked_df = mark_exact_duplicates(docs_df, fingerprint=fingerprint)
    assert collect_multiset(marked_df, *RESULT_COLUMNS) == Counter(brute_force(ROWS))
    assert (
        marked_df.columns[2:]
        == "row fingerprint variants content keep_id group_size kept".split()
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS, clashing="kept group_size")
    expected = {
        (i, t, "stale", "stale")
        for (i, t), mark in zip(ROWS, brute_force(ROWS))
        if mark[3]
    }
    assert collect_multiset(drop_exact_duplicates(docs_df)) == Counter(expected)


def test_handles_skewed_group_with_broadcast_disabled(spark, configure):
    configure(BROADCAST_BYTES_CONF, 0)
    docs_df = documents(
        spark, [(i, f"text {i}" if i % 3 else "hot") for i in range(12_000)]
    )
    marked_df = mark_exact_duplicates(docs_df)
    assert collect_multiset(marked_df.filter("NOT kept"), "keep_id", "group_size") == {
        (0, 4_000): 3_999
    }


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0
