"""Routing and analytical queries for the question log in a feed directory."""

from pyspark.sql import DataFrame, SparkSession
from foliospark.assistant.routing import (
    interpret_questions,
    with_branch,
    with_metric,
    with_route,
)
from foliospark.assistant.vocabulary import METRIC_RULES
from foliospark.functions.exact import cast_decimals_to_double
from foliospark.marts.build import materialize_marts
from foliospark.session import run_concurrently
from foliospark.sources.feeds import read_input
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import Tables


def question_routing(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each question's route (report, analytical or RAG) and target mart."""
    return with_route(read_input(spark, feed_dir, "questions")).select(
        "question_id", "route", "mart"
    )


def question_metric(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the metric, top-N limit and sort order requested by each question."""
    questions = with_metric(with_route(read_input(spark, feed_dir, "questions")))
    return questions.filter("mart <> 'executive'").select(
        "question_id", "mart", "metric", "top_n", "sort_order"
    )


def question_branch(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the branch (query type) of each analytical question."""
    questions = with_branch(with_route(read_input(spark, feed_dir, "questions")))
    return questions.filter("route = 'analytical'").select("question_id", "branch")


def _load_inputs(
    spark: SparkSession, feed_dir: str, *marts: str
) -> tuple[DataFrame, Tables]:
    """Materialize the parsed questions and the given marts concurrently."""
    questions = read_input(spark, feed_dir, "questions").select(
        "question_id", "channel", "text"
    )
    return run_concurrently(
        spark,
        lambda: materialize(interpret_questions(questions)),
        lambda: materialize_marts(spark, feed_dir, marts),
    )
