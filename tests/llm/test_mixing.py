import random
from itertools import product

import numpy as np
import pytest

from foliospark.llm.mixing import (
    Tempered,
    select_balanced_sample,
    sample_mixture,
    rake,
    with_tokens_and_topic,
)
from foliospark.operators.sizing import BROADCAST_BYTES_CONF
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"hot": 2, "wiki": 2, None: 1},
    "lang": {"en": 3, "de": 2},
    "topic": Tempered(0),
}


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_marginal_token_shares_match_targets(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_CONF, broadcast_bytes)
    rng = random.Random(1)
    sources = ["hot", "hot", "hot", "wiki", None, "spam"]
    column_values = (sources, ["en", "en", "de"], [0, 1, 1], [None, -1, 9, 30])
    rows = [(i, *map(rng.choice, column_values)) for i in range(20_000)]
    docs = with_conflicting_columns(
        table(spark, rows, SCHEMA), "cell tokens row probability"
    )
    result = (
        sample_mixture(docs, TARGETS, token_share=0.2)
        .toPandas()
        .fillna({"source": "?", "n_tokens": 0})
    )
    budget_shares = result.n_tokens.clip(0) / (0.2 * result.n_tokens.clip(0).sum())
    expected = {
        "source": {"hot": 0.4, "wiki": 0.4, "?": 0.2, "spam": 0},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {0: 0.5, 1: 0.5},
    }
    assert len(result) == len(rows)
    for column, shares in expected.items():
        for weight, tolerance in ((result.probability, 1e-7), (result.selected, 0.04)):
            actual = (budget_shares * weight).groupby(result[column]).sum().to_dict()
            assert actual == pytest.approx(shares, abs=tolerance)


def test_raking_preserves_cell_odds_ratio():
    tokens = np.array([80.0, 20, 30, 70])
    rates = rake(
        list(product("ab", "xy")), tokens, [{"a": 1, "b": 3}, {"x": 1, "y": 1}], 40
    )
    assert rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])
    assert (rates * tokens).reshape(2, 2).sum(axis=1) == pytest.approx([10, 30])


def test_small_source_is_fully_sampled_and_shortfall_is_redistributed():
    rates = rake(["a", "b", "c"], np.array([10.0, 100, 200]), [Tempered(0)], 110)
    assert rates == pytest.approx([1, 0.5, 0.25])


def test_first_target_takes_precedence_on_conflict():
    rates = rake(
        ["ax", "by"], np.array([100.0, 100]), [{"a": 1, "b": 3}, {"x": 3, "y": 1}], 40
    )
    assert rates == pytest.approx([0.1, 0.3])


def test_edge_case_rows_get_token_counts_and_are_sampled_deterministically(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_prose(1, 400_000)),
        *[(i, generate_prose(i, 9_000)) for i in range(2, 60)],
    ]
    docs = documents(spark, rows, clashing="source lang topic n_tokens selected found")
    token_counts = dict(
        with_tokens_and_topic(docs).select("doc_id", "n_tokens").collect()
    )
    assert [token_counts[i] for i in (9001, 9002, 9003, 9004, 9005, 1)] == [
        0,
        0,
        0,
        1,
        4,
        400_000,
    ]
    sample_df = select_balanced_sample(docs)
    assert sample_df.columns == docs.columns
    sampled_rows = collect_multiset(sample_df, "doc_id", "selected")
    assert 0 < len(sampled_rows) < len(rows)
    assert sampled_rows == collect_multiset(
        select_balanced_sample(docs.repartition(2)), "doc_id", "selected"
    )


def test_empty_input_returns_no_rows_and_too_many_cells_raises(spark):
    assert sample_mixture(table(spark, [], SCHEMA), TARGETS).count() == 0
    with pytest.raises(ValueError, match="cells"):
        sample_mixture(
            table(spark, [(i, "hot", "en", i, 1) for i in range(5)], SCHEMA),
            TARGETS,
            max_cells=4,
        )
