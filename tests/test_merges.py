from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from foliospark.functions.exact import cast_decimals_to_double
from foliospark.plans.merges import ClientDimension, SilverTable
from foliospark.plans.queries import dim_client_upsert, holdings_incremental_refresh
from foliospark.plans.restatement import HoldingsTable
from foliospark.sources.feeds import FEEDS, SCHEMAS, read_feeds
from tests.expected import SqlReference, assert_same_rows, collect_rows, values
from tests.samples import feed, feeds, investor, make_purchase


def build_reference_before(
    cutoff: datetime, source_dir: str, target_dir: Path
) -> SqlReference:
    target_dir.mkdir()
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        snapshot = (
            table.filter(pc.field("received_at") < cutoff) if name in FEEDS else table
        )
        pq.write_table(snapshot, target_dir / f"{name}.parquet")
    return SqlReference(str(target_dir))


def test_merge_preserves_cancellations_and_is_idempotent(spark, folder):
    older = [
        make_purchase(txn_id, amount=5, received_at="2026-01-01")
        for txn_id in (1, 2, 3)
    ]
    newer = [make_purchase(1, amount=0), make_purchase(2, amount=9)]
    tied = [make_purchase(2, amount=8)]
    table = SilverTable(folder, "purchases")
    versions = [
        table.merge(feed(spark, "purchases", rows))
        for rows in (newer, older, tied, newer)
    ]

    assert values(table.read(), "transaction_id", "amount") == [(2, 8), (3, 5)]
    assert values(table.withdrawn(versions[2]), "amount") == [9]
    assert table.versions.changes(versions[3]).isEmpty()


def test_client_surrogate_keys_are_never_changed_or_reused(spark, folder):
    dimension = ClientDimension(folder)

    def merge(received_at: str, *rows: dict) -> list:
        batch_df = feed(
            spark, "investors", [row | {"received_at": received_at} for row in rows]
        )
        merged_df = dimension.read_with_change(dimension.merge(batch_df))
        return values(merged_df, "client_key", "client_id", "client_name", "change")

    merge(
        "2026-01-01",
        investor(20),
        investor(30),
        investor(40, None),
        investor(5, pan=None),
    )
    updates = [
        investor(20, "Anna"),
        investor(30, "Lost", pan="x"),
        investor(40, None),
        investor(5),
    ]
    assert merge("2026-01-02", *updates) == [
        (1, 20, "Anna", "updated"),
        (2, 30, "Asha", "retired"),
        (3, 40, None, "unchanged"),
        (4, 5, "Asha", "inserted"),
    ]
    assert {row[3] for row in merge("2026-01-02", *updates)} == {"unchanged"}
    actual = merge("2026-01-03", investor(30, "Back"), investor(1))
    assert [actual[1], actual[4]] == [
        (2, 30, "Back", "updated"),
        (5, 1, "Asha", "inserted"),
    ]


def test_client_upsert_matches_diff_of_two_full_builds(
    spark, untidy, expected, tmp_path
):
    baseline = build_reference_before(datetime(2025, 1, 1), untidy, tmp_path / "early")
    before, after = (
        {r["client_id"]: r for r in ref.rows("dim_client")}
        for ref in (baseline, expected)
    )
    merged = {
        row["client_id"]: row for row in collect_rows(dim_client_upsert(spark, untidy))
    }
    ids_in_key_order = sorted(before) + sorted(after.keys() - before.keys())
    assert len(merged) == len(ids_in_key_order)
    for key, client in enumerate(ids_in_key_order, 1):
        row = after.get(client, before.get(client)) | {"client_key": key}
        change = "unchanged" if row == before.get(client) else "updated"
        change = (
            "inserted"
            if client not in before
            else change if client in after else "retired"
        )
        assert merged[client].items() <= (row | {"change": change}).items()


def test_holdings_merge_applies_folio_reassignments_cancellations_and_nav_updates(
    spark, folder
):
    def backdate(*row) -> tuple:
        return (*row, "2026-01-01")

    initial_batch = {
        "folios": [
            backdate(1, 10, None, None),
            backdate(2, 20, None, None),
            backdate(3, 30, None, None),
        ],
        "nav_history": [backdate(1, "2026-01-05", 10), backdate(1, "2026-01-06", 10)],
        "purchases": [make_purchase(i, i, received_at="2026-01-01") for i in (1, 2, 3)],
    }
    incremental_batch = {
        "folios": [(1, 11)],
        "nav_history": [(1, "2026-01-06", None), (1, "2026-01-07", 12)],
        "purchases": [make_purchase(2, 2, amount=0)],
    }
    table = HoldingsTable(folder)
    table.merge(feeds(spark, **initial_batch))
    changes_df = table.changes(table.merge(feeds(spark, **incremental_batch)))
    assert values(changes_df.groupBy("client_id", "_change").count()) == [
        (10, "deleted", 2),
        (11, "inserted", 3),
        (20, "deleted", 2),
        (30, "inserted", 1),
        (30, "restated", 1),
    ]


def test_merge_recomputes_only_affected_holdings_and_recovers_from_crash(
    spark, folder, tmp_path
):
    start_date = "2026-01-01"
    first_day = "2026-01-05"
    next_day = "2026-01-06"
    initial_batch = {
        "folios": [(i, i) for i in range(1, 40)],
        "nav_history": [(1, first_day, 10)],
        "purchases": [make_purchase(i, i, day=start_date) for i in range(1, 40)],
        "sip_registrations": [
            (1, 2, 1, 50, start_date, "MONTHLY", "ACTIVE", start_date)
        ],
        "sip_installments": [(1, 1, start_date, 50, 5, 10)],
    }
    incremental_batch = {
        "nav_history": [(1, next_day, 11)],
        "purchases": [make_purchase(100, 1, day=next_day)],
        "sip_registrations": [(1, 3, 1, 50, start_date, "MONTHLY", "ACTIVE")],
    }
    HoldingsTable(folder).merge(feeds(spark, **initial_batch))
    table = HoldingsTable(folder)
    version = table.merge(feeds(spark, **incremental_batch))
    changed_positions = values(
        table.positions.changes(version), "client_id", "units_held"
    )
    assert changed_positions == [(1, 2), (2, 1), (3, 6)]
    change_counts = values(
        table.changes(version).groupBy("nav_date", "_change").count()
    )
    assert change_counts == [(first_day, "restated", 2), (next_day, "inserted", 39)]

    rows_before_crash = values(table.read())
    for name in ("client_positions", "daily"):
        (tmp_path / name / "changes" / "0000000001" / "_SUCCESS").unlink()
    table.merge(feeds(spark))
    assert values(table.read()) == rows_before_crash


def test_incremental_holdings_refresh_matches_full_build(
    spark, untidy, expected, folder, tmp_path
):
    summary = collect_rows(holdings_incremental_refresh(spark, untidy, folder.uri))
    table = HoldingsTable(folder / "merged" / "holdings")
    assert_same_rows(
        cast_decimals_to_double(table.read()), expected.table("daily_holdings_carry_in")
    )
    assert table.changes(table.merge(read_feeds(spark, untidy))).isEmpty()

    baseline = build_reference_before(datetime(2026, 6, 1), untidy, tmp_path / "early")
    snapshots: dict[tuple, tuple[dict, dict]] = {}
    for i, reference in enumerate((baseline, expected)):
        for row in reference.rows("daily_holdings_carry_in"):
            snapshot_pair = snapshots.setdefault(
                (row["scheme_id"], row["nav_date"]), ({}, {})
            )
            snapshot_pair[i][row["client_id"]] = row
    assert len(summary) == len(snapshots)
    for row in summary:
        before, after = snapshots[row["scheme_id"], row["nav_date"]]
        assert row["holders"] == sum(
            holding["units_held"] > 0 for holding in after.values()
        )
        assert row["inserted_rows"] == len(after.keys() - before.keys())
        assert row["deleted_rows"] == len(before.keys() - after.keys())
        assert row["restated_rows"] == sum(
            before[c] != after[c] for c in before if c in after
        )
