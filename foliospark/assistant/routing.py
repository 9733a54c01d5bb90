"""Rule-based intent classification of question text.

The vocabulary is compiled to column expressions, so routing needs no shuffle or Python UDF and
works on both batch and streaming DataFrames.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.assistant import vocabulary
from foliospark.functions.text import (
    case_when,
    map_lookup,
    extract_number,
    strip_whitespace,
)

Rules = Sequence[tuple[str, Sequence[str]]]


def filter_non_blank(questions: DataFrame) -> DataFrame:
    return questions.filter(strip_whitespace("text") != "")


def with_route(questions: DataFrame) -> DataFrame:
    """Drop blank questions and add `lowered` (the lowercased text), `route` and `mart`.

    The route is "report", "analytical" for exact figures, or "rag" (retrieval) by default.
    """
    is_report = (F.col("channel") == "report") | _matches_all(
        [vocabulary.REPORT_REQUEST_PATTERN]
    )
    is_analytical = reduce(or_, map(_matches_all, vocabulary.ANALYTICAL_PATTERNS))
    route = case_when(
        [(is_report, "report"), (is_analytical, "analytical")], default="rag"
    )
    return (
        filter_non_blank(questions)
        .withColumn("lowered", F.lower("text"))
        .withColumns(
            {"route": route, "mart": first_matching_label(vocabulary.MART_RULES)}
        )
    )


def with_branch(routed_df: DataFrame) -> DataFrame:
    """Add `branch`, the analytical query type; it is null for all other routes."""

    def matches_branch(branch: str, patterns: Sequence[str]) -> Column:
        mart_filters = [
            F.col("mart").eqNullSafe(m) for m in vocabulary.BRANCH_MARTS.get(branch, ())
        ]
        return (
            _matches_all(patterns) & reduce(or_, mart_filters)
            if mart_filters
            else _matches_all(patterns)
        )

    branch = case_when(
        (matches_branch(*rule), rule[0]) for rule in vocabulary.BRANCH_RULES
    )
    return routed_df.withColumn(
        "branch", F.when(F.col("route") == "analytical", branch)
    )


def with_metric(routed_df: DataFrame) -> DataFrame:
    """Add `metric`, `top_n` and `sort_order`; `metric` is null for marts without metric rules."""
    metrics = {
        mart: first_matching_label(rules)
        for mart, rules in vocabulary.METRIC_RULES.items()
    }
    requested_top_n = extract_number(F.col("lowered"), vocabulary.TOP_N_PATTERN)
    # Sort losses ascending, since the biggest loss is the lowest `gain_loss`.
    is_loss_query = (F.col("metric") == "gain_loss") & _matches_all(["loss"])
    is_ascending = _matches_all([vocabulary.ASCENDING_PATTERN]) | is_loss_query
    return routed_df.withColumn("metric", map_lookup("mart", metrics)).withColumns(
        {
            "top_n": F.coalesce(requested_top_n, F.lit(vocabulary.DEFAULT_TOP_N)),
            "sort_order": F.when(is_ascending, "asc").otherwise("desc"),
        }
    )


def interpret_questions(questions: DataFrame) -> DataFrame:
    """Drop blank questions and add the route, branch and metric columns used to answer them."""
    return with_metric(with_branch(with_route(questions)))


def needs_retrieval() -> Column:
    """Return a predicate for questions routed to RAG or declined by the analytical route."""
    return (F.col("route") == "rag") | F.col("branch").eqNullSafe("declined")


def first_matching_label(rules: Rules) -> Column:
    """Return the label of the first rule that matches the `lowered` column."""
    return case_when((_matches_all(patterns), label) for label, patterns in rules)


def _matches_all(patterns: Sequence[str]) -> Column:
    predicates = [
        f"NOT {_pattern_to_sql(p[1:])}" if p.startswith("!") else _pattern_to_sql(p)
        for p in patterns
    ]
    return F.expr(" AND ".join(predicates) or "true")


def _pattern_to_sql(pattern: str) -> str:
    """Build a SQL predicate. Plain keywords use `contains`, several times faster than `rlike`."""
    if re.fullmatch("[a-z |]+", pattern):
        return (
            "("
            + " OR ".join(f"contains(lowered, '{w}')" for w in pattern.split("|"))
            + ")"
        )
    return f"rlike(lowered, r'{pattern}')"
