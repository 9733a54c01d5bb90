import random
from collections import defaultdict, deque
from datetime import date
from fractions import Fraction
from itertools import product

import pytest

from foliospark.insights.households import assign_households
from foliospark.insights.lots import compute_fifo_costs
from foliospark.insights.queries import (
    approx_investor_reach,
    approx_portfolio_percentiles,
    client_money_weighted_return,
    redemption_fifo_cost,
)
from foliospark.insights.reconciliation import reconcile_brokerage
from foliospark.insights.returns import compute_money_weighted_returns
from foliospark.insights.schedules import build_installment_schedule
from foliospark.settings import LAST_TRADING_DAY
from foliospark.warehouse.silver import build_silver_tables
from tests.expected import collect_rows, values
from tests.samples import feed, feeds, investor, make_purchase, redemption

BUY, SAVE, SELL = range(3)


def test_payments_are_assigned_to_most_recent_due_date(spark):
    raw_feeds = feeds(
        spark,
        sip_registrations=[
            (1, 1, 1, 100, "2026-01-01", None, "ACTIVE"),
            (2, 1, 1, 100, "2026-01-01", None, "active"),
            (3, 1, 1, 100, "2026-03-03", None, "ACTIVE"),
        ],
        sip_installments=[
            (1, 1, "2025-12-31", 100, 1),
            (2, 1, "2026-01-01", 50, 1),
            (3, 1, "2026-01-30", 50, 1),
            (4, 1, "2026-01-31", 50, 1),
        ],
        nav_history=[(1, "2026-01-01", 3), (1, "2026-01-31", 0)],
    )
    assert values(
        build_installment_schedule(build_silver_tables(raw_feeds), date(2026, 3, 2))
    ) == [
        (1, 1, "2026-01-01", 100, 33.3333, 100, "paid"),
        (1, 2, "2026-01-31", 100, None, 50, "short"),
        (1, 3, "2026-03-02", 100, None, 0, "missed"),
    ]


def test_reconciliation_reports_first_failed_check_per_purchase(spark):
    payments = [(1, "0.51"), (2, "0.50"), (3, 1), (3, None), (9, 1), (None, 1)]
    raw_feeds = feeds(
        spark,
        purchases=[make_purchase(txn_id, amount=101) for txn_id in (1, 2, 3, 4)],
        brokerage=[
            (i, txn_id, 1, 1, None, amount)
            for i, (txn_id, amount) in enumerate(payments)
        ],
    )
    outcomes = values(
        reconcile_brokerage(build_silver_tables(raw_feeds)), "transaction_id", "outcome"
    )
    assert outcomes == [
        (1, "ok"),
        (2, "out_of_range"),
        (3, "repeated"),
        (4, "unpaid"),
        (9, "no_purchase"),
    ]


def compute_expected_fifo(trades: list[tuple]) -> list:
    """Compute reference FIFO results for (folio, scheme, day, kind, id, units, amount) trades."""
    queues, results = defaultdict(deque), []
    for folio, scheme, _, kind, txn_id, units, amount in sorted(
        t for t in trades if None not in t
    ):
        lots = queues[folio, scheme]
        units = Fraction(str(units))
        matched = 0
        cost = 0
        if kind != SELL:
            lots.append([units, amount / units])
            continue
        while lots and matched < units:
            qty = min(lots[0][0], units - matched)
            matched, cost, lots[0][0] = (
                matched + qty,
                cost + qty * lots[0][1],
                lots[0][0] - qty,
            )
            if lots[0][0] == 0:
                lots.popleft()
        metrics = (matched, units - matched, cost, amount * matched / units)
        results.append((txn_id, folio, scheme, *map(float, metrics)))
    return [pytest.approx(row, rel=1e-12) for row in sorted(results)]


def test_fifo_costs_match_reference(spark, untidy, expected):
    def select_columns(table_name: str, *columns: str) -> list[tuple]:
        return [
            tuple(row[column] for column in columns)
            for row in expected.rows(table_name)
        ]

    key_cols = ("folio_id", "scheme_id")
    plans = {
        sip_id: rest
        for sip_id, *rest in select_columns("silver_registrations", "sip_id", *key_cols)
    }
    purchase_cols = ("transaction_date", "transaction_id", "units", "amount")
    installment_cols = (
        "installment_date",
        "sip_installment_id",
        "units",
        "installment_amount",
    )
    redemption_cols = (
        "redemption_date",
        "redemption_id",
        "redeemed_units",
        "redeemed_amount",
    )
    by_kind = {
        BUY: select_columns("silver_purchases", *key_cols, *purchase_cols),
        SAVE: [
            (*plans.get(sip_id, (None, None)), *rest)
            for sip_id, *rest in select_columns(
                "silver_installments", "sip_id", *installment_cols
            )
        ],
        SELL: select_columns("silver_redemptions", *key_cols, *redemption_cols),
    }
    trades = [
        (*row[:3], kind, *row[3:]) for kind, rows in by_kind.items() for row in rows
    ]
    assert values(redemption_fifo_cost(spark, untidy)) == compute_expected_fifo(trades)


def test_fifo_handles_oversold_accounts_and_same_day_trades(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(5)
    days = [None, *(f"2026-01-{day:02d}" for day in range(1, 25))]
    trades = [
        (rng.choice([1, 1, 1, 2, 3, None]), 1, rng.choice(days), kind, txn_id)
        + (rng.randint(1, 9 if kind == SELL else 4) / 2, rng.randint(1, 999))
        for kind, txn_id in product((BUY, SAVE, SELL), range(150))
    ]
    trades += [(4, 1, days[1], SELL, 200, 5, 9), (4, 1, days[2], BUY, 200, 2, 9)]
    trades += [(4, 1, days[2], SELL, 201, 3, 9), (5, 1, days[1], SELL, 202, 1, 9)]

    def filter_trades(trade_kind: int) -> list[tuple]:
        return [
            (i, f, s, day, u, a)
            for f, s, day, kind, i, u, a in trades
            if kind == trade_kind
        ]

    raw_feeds = feeds(
        spark,
        purchases=[make_purchase(*trade) for trade in filter_trades(BUY)],
        redemptions=[redemption(*trade) for trade in filter_trades(SELL)],
        sip_registrations=[(folio, folio, 1) for folio in (1, 2, 3)],
        sip_installments=[
            (i, sip_id, day, a, u) for i, sip_id, _, day, u, a in filter_trades(SAVE)
        ],
    )
    assert values(
        compute_fifo_costs(build_silver_tables(raw_feeds))
    ) == compute_expected_fifo(trades)


def test_money_weighted_return_is_annual_factor_or_null_without_root(spark):
    raw_feeds = feeds(
        spark,
        folios=[(i, i) for i in (1, 2, 3, 4)],
        nav_history=[
            (1, "2026-06-01", "12.1"),
            (1, "2026-06-02", 0),
            (1, "2026-07-01", 99),
        ],
        purchases=[
            make_purchase(1, 1, day="2024-06-30"),
            make_purchase(2, 1, day=None),
            make_purchase(3, 1, day="2026-07-01"),
            make_purchase(4, 2, day="2026-06-30"),
            make_purchase(5, 3, day="2025-06-30", amount=1),
            make_purchase(6, 4, scheme_id=2, day="2025-06-30"),
        ],
    )
    assert values(
        compute_money_weighted_returns(build_silver_tables(raw_feeds), LAST_TRADING_DAY)
    ) == [
        (1, 1, 12.1, pytest.approx(1.1)),
        (2, 1, 12.1, None),
        (3, 1, 12.1, None),
    ]


def test_money_weighted_returns_match_reference_bisection(spark, untidy, expected):
    nav_rows = sorted(
        expected.rows("silver_nav_history"), key=lambda row: row["nav_date"]
    )
    prices = {row["scheme_id"]: row["nav"] for row in nav_rows if (row["nav"] or 0) > 0}
    client_flows = defaultdict(list)
    for row in expected.rows("position_ledger"):
        if (
            row["client_id"] is not None
            and row["event_date"]
            and row["scheme_id"] in prices
        ):
            years = (LAST_TRADING_DAY - row["event_date"]).days / 365
            value = row["units_delta"] * prices[row["scheme_id"]]
            client_flows[row["client_id"]].append((value, row["cost_delta"], years))

    no_root = -1.0

    def solve(flows: list[tuple]) -> float:
        def residual(factor: float) -> float:
            return sum(value - cost * factor**years for value, cost, years in flows)

        low, high = 0.01, 11.0
        if residual(low) * residual(high) >= 0:
            return no_root
        while high - low > 1e-12:
            mid = (low + high) / 2
            low, high = (mid, high) if residual(mid) * residual(low) > 0 else (low, mid)
        return low

    expected_rows = [
        (c, len(flows), sum(f[0] for f in flows), solve(flows))
        for c, flows in sorted(client_flows.items())
    ]
    actual = values(
        client_money_weighted_return(spark, untidy).fillna({"annual_factor": no_root})
    )
    assert actual == [pytest.approx(row, rel=1e-9, abs=1e-8) for row in expected_rows]


def test_households_link_transitively_and_ignore_placeholder_contacts(spark):
    # The contact details are synthetic test data.
    rows = [
        investor(5, mobile="1"),
        investor(3, mobile="1", email="a"),
        investor(4, email="a", pan="shared"),
        investor(9, pan="shared", mobile=""),
        investor(10, mobile="", email="1"),
        *[investor(client_id, mobile="000") for client_id in (20, 21, 22)],
    ]
    assert values(
        assign_households(feed(spark, "investors", rows), most_sharers=2)
    ) == [
        *[(client_id, 3, 4) for client_id in (3, 4, 5, 9)],
        *[(client_id, client_id, 1) for client_id in (10, 20, 21, 22)],
    ]


def test_approx_reach_is_close_to_exact_distinct_count(spark, untidy, expected):
    clients_by_group = defaultdict(list)
    for row in expected.rows("client_trades"):
        day = row["event_date"]
        if row["kind"] != "redemption" and None not in (
            row["client_id"],
            row["scheme_id"],
            day,
        ):
            fy_start = day.year - (day.month < 4)
            for group in product(
                (row["scheme_id"], None), (f"{fy_start}-{fy_start + 1}", None)
            ):
                clients_by_group[group].append(row["client_id"])
    actual = values(approx_investor_reach(spark, untidy))
    assert len(actual) == len(clients_by_group)
    for scheme, year, event_count, estimate in actual:
        assert event_count == len(clients_by_group[scheme, year])
        assert estimate == pytest.approx(
            len(set(clients_by_group[scheme, year])), rel=0.03, abs=1
        )


def test_approx_percentiles_are_within_rank_tolerance(spark, untidy, expected):
    risk = {
        row["client_id"]: row["risk_category"] for row in expected.rows("dim_client")
    }
    groups = defaultdict(list)
    for row in expected.rows("mart_client_portfolio_summary"):
        for metric in ("current_value", "gain_percent"):
            if (
                row["client_id"] in risk
                and row["total_investment"] > 0
                and row[metric] is not None
            ):
                groups[risk[row["client_id"]], metric].append(row[metric])
    actual = collect_rows(approx_portfolio_percentiles(spark, untidy))
    assert len(actual) == 6 * len(groups)
    for row in actual:
        sorted_values = sorted(groups[row["risk_category"], row["metric"]])
        ranks = [
            rank
            for rank, value in enumerate(sorted_values, 1)
            if value == row["estimate"]
        ]
        assert row["client_count"] == len(sorted_values)
        assert (
            min(
                abs(rank - len(sorted_values) * row["percentile"] / 100)
                for rank in ranks
            )
            <= 1
        )
