import pytest

from foliospark.marts import dashboards
from foliospark.marts.build import build_mart_tables
from foliospark.warehouse.quality import top_advisors_by_aum
from foliospark.warehouse.star import LazyStarSchema
from tests.expected import values
from tests.firm import SAMPLE_FIRM
from tests.samples import feeds, make_df


def test_client_mart_groups_unknown_clients_and_excludes_schemes_without_latest_nav(
    firm,
):
    metric_cols = [
        "total_investment",
        "current_value",
        "gain_percent",
        "active_scheme_count",
    ]
    assert values(firm["client"], "client_id", *metric_cols) == [
        (None, 20, 24, 20, 1),
        (1, 100, 120, 20, 1),
        (2, -5, 0, 0, 0),
        (3, 30, 24, -20, 1),
        (4, 10, None, None, 1),
    ]


def test_clients_without_units_count_in_advisor_mart_but_not_scheme_mart(firm):
    metric_cols = [
        "total_clients",
        "average_client_aum",
        "total_revenue",
        "active_sip_count",
    ]
    assert values(firm["advisor"], "advisor_id", *metric_cols) == [
        (1, 2, 60, 3, 1),
        (2, 1, 24, 7, 0),
        (3, 1, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ]
    assert values(
        firm["scheme"], "scheme_id", "investor_count", "total_aum", "latest_nav"
    ) == [
        (1, 2, 168, 12),
        (2, 0, 0, None),
        (3, 1, 0, None),
    ]


def test_revenue_is_null_only_when_all_amounts_are_null(firm):
    assert values(firm["revenue"].drop("advisor_name")) == [
        (None, None, None, 1, 0, 1),
        (1, 1, 2026, 3, 0, 3),
        (2, 1, 2026, 0, 7, 7),
        (3, 2, 2026, None, 0, None),
    ]


def test_date_dependent_marts_are_empty_when_latest_nav_date_is_outside_calendar(spark):
    nav_rows = SAMPLE_FIRM["nav_history"] + [(1, "2027-01-04", 13)]
    star = LazyStarSchema(
        spark, feeds(spark, **SAMPLE_FIRM | {"nav_history": nav_rows})
    )
    marts = build_mart_tables(star)
    assert [marts[name].count() for name in ("client", "advisor", "scheme")] == [
        0,
        0,
        0,
    ]
    assert values(marts["executive"], "total_aum") == [182]
    assert values(top_advisors_by_aum(star)) == [
        (1, "Meera", 144),
        (2, "D'Silva", None),
    ]


def test_histogram_bins_include_lower_bound(spark):
    gains_df = make_df(
        spark,
        "gain_percent decimal(35,2)",
        [("-0.01",), (0,), ("4.99",), (5,), (None,)],
    )
    assert values(dashboards.gain_histogram(gains_df)) == [
        (None, 1),
        (-5, 1),
        (0, 2),
        (5, 1),
    ]


def test_worst_gain_leaderboard_sorts_nulls_last(firm):
    leaderboard_df = dashboards.entity_board(firm, "worst_gain")
    assert values(leaderboard_df, "position", "entity_id") == [
        (1, 3),
        (2, 1),
        (3, None),
        (4, 4),
    ]
