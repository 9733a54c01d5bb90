"""Test assistant routing and parameter extraction with synthetic questions."""

from foliospark.assistant.routing import interpret_questions
from tests.expected import values
from tests.samples import questions


def interpret_texts(spark, *texts):
    return interpret_questions(questions(spark, *texts))


def test_assigns_route_mart_and_branch(spark):
    cases = {
        "CREATE A\nREPORT for the fund house Oak": ("report", "amc", None),
        "how is the weather": ("rag", None, None),
        "describe the aum of the desk": ("rag", None, None),
        "aum in 2026": ("analytical", None, "declined"),
        "do plans stop?": ("analytical", None, "declined"),
        "a summary please": ("analytical", "executive", "declined"),
        "show business health": ("analytical", "executive", "executive"),
        "client\x0b7": ("analytical", "client", "client"),
        "compare client 7": ("analytical", "client", "compare"),
        "advisor of the highest gain client": (
            "analytical",
            "advisor",
            "best_client_advisor",
        ),
        "count agents": ("analytical", "advisor", "count"),
        "count withdrawals": ("analytical", "redemption", "ranked"),
        "list clients above 2 schemes": ("analytical", "scheme", "scheme_threshold"),
        "gain below 3": ("analytical", None, "gain_threshold"),
        "total of the top funds": ("analytical", "scheme", "ranked"),
        "avg trail": ("analytical", "revenue", "average"),
    }
    routed_df = interpret_texts(spark, *cases, None, "", " \t\x0b\n")
    actual = {
        text: tuple(fields)
        for text, *fields in values(routed_df, "text", "route", "mart", "branch")
    }
    assert actual == cases


def test_extracts_metric_top_n_and_sort_order(spark):
    cases = {
        "top3 funds by nav per unit": ("latest_nav", 3, "desc"),
        "bottom 5 sips by nav per unit": ("total_units", 10, "asc"),
        "top 0 customers by loss": ("gain_loss", 0, "asc"),
        "top 99999999999999999999 customers by gain or loss": (
            "gain_percent",
            10,
            "desc",
        ),
        "agents by average aum": ("average_client_aum", 10, "desc"),
        "smallest amc": ("total_aum", 10, "asc"),
    }
    parsed_rows = values(
        interpret_texts(spark, *cases), "text", "metric", "top_n", "sort_order"
    )
    assert {text: tuple(fields) for text, *fields in parsed_rows} == cases
