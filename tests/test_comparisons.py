"""Reconciliation, restatement after late files, and owners of events, on made-up and sample rows."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir, run_duckdb
from ledgerlens.operators.checks import audit
from ledgerlens.operators.comparison import FINDINGS, reconcile, restatement
from ledgerlens.operators.concurrency import concurrent_updates
from ledgerlens.operators.graph import wallet_chain_breaks, wallet_chain_order
from ledgerlens.operators.ownership import recover_owners
from ledgerlens.plans import log_jobs as L
from ledgerlens.schema import LEDGER_SCHEMA

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def events(spark, rows):
    """A made-up ledger of (requestId, userId, walletId, hour, oldBalance, newBalance)."""
    data = [(rid, "f", i, "x", None if hour is None else T0 + timedelta(hours=hour), None, None, old, new, 1.0, None, None, wallet, user, None, None)
            for i, (rid, user, wallet, hour, old, new) in enumerate(rows)]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def test_owner_is_told_by_the_break_that_an_event_fills(spark):
    rows = [("a1", "u1", "w1", 0, 10.0, 20.0), ("a2", "u1", "w1", 900, 25.0, 30.0),   # a break of five weeks: 20 to 25
            ("b1", "u2", "w2", 0, 0.0, 7.0), ("b2", "u2", "w2", 5, 9.0, 9.0),          # twice the same break: 7 to 9
            ("c1", "u3", "w3", 0, 0.0, 7.0), ("c2", "u3", "w3", 5, 9.0, 9.0),
            ("fits", None, None, 700, 20.0 + 4e-7, 25.0 - 4e-7), ("late", None, None, 901, 20.0, 25.0),
            ("other", "u9", None, 700, 20.0, 25.0), ("either", None, None, 3, 7.0, 9.0), ("told", "u3", None, 3, 7.0, 9.0),
            ("far", None, "w1", 700, 20.0, 25.1), ("null", None, "w1", None, 20.0, 25.0), ("nan", None, "w1", 700, float("nan"), 25.0)]
    found = {r.requestId: (r.candidates, r.found_userId, r.found_walletId) for r in recover_owners(events(spark, rows + rows[:1])).collect()}
    assert found == {"fits": (1, "u1", "w1"), "late": (0, None, None), "other": (0, None, None), "either": (2, None, None),
                     "told": (1, None, None), "far": (0, None, None), "null": (0, None, None), "nan": (0, None, None)}


def test_sources_are_compared_by_sets_of_values(spark):
    nan = float("nan")
    logged = events(spark, [("same", "u", None, 0, nan, 0.0), ("same", "v", None, 0, 1.0, 0.0), ("user", "u", "w", 0, 1.0, 1.0),
                            ("both", "u", "w", 0, None, 1.0), ("logs", "u", "w", 0, 1.0, 1.0)])
    loaded = events(spark, [("same", "v", None, 3, 1.0, -0.0), ("same", "u", None, 0, None, 0.0), ("user", None, "w", 0, 1.0, 1.0),
                            ("both", "u", "W", 0, 2.0, 1.0), ("ledger", "u", "w", 0, 1.0, 1.0)])
    found = {r.requestId: (r.status, r.log_blocks, r.ledger_blocks, r.differing) for r in reconcile(logged, loaded.union(loaded)).collect()}
    assert found == {"same": ("equal", 2, 2, []), "user": ("different", 1, 1, ["userId"]), "both": ("different", 1, 1, ["walletId", "oldBalance"]),
                     "logs": ("missing_in_ledger", 1, 0, None), "ledger": ("missing_in_logs", 0, 1, None)}


def test_reconciliation_does_not_multiply_its_rows(spark, capsys):
    """Distinct counts would repeat each row once for every count and shuffle all of them again."""
    some = events(spark, [("r", "u", "w", 0, 1.0, 1.0)])
    reconcile(some, some).explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan and plan.count("hashpartitioning(requestId") == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reconciliation_equals_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(L.reconcile_ledger_with_logs(spark, folder), run_duckdb(L.RECONCILE_LEDGER_WITH_LOGS_SQL, folder, ("log_lines", "balance_ledger")))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(L.concurrent_wallet_updates, L.CONCURRENT_WALLET_UPDATES_SQL),
                                      (L.log_messages_behind_issues, L.LOG_MESSAGES_BEHIND_ISSUES_SQL)])
def test_log_findings_equal_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    expected = run_duckdb(sql, folder, ("log_lines",))
    assert len(expected) or scale != "odd"
    assert_same_rows(job(spark, folder), expected)


def test_overlapping_requests_of_any_length(spark):
    # Made-up requests of one wallet, from a moment to months; all pairs are compared.
    second = [0, 5, 5, 63, 64, 100, 4000, 5000, 90_000, 9_000_000]
    length = [70, 0, 1, 2, 5_000_000, 0, 1000, 10_000_000, 1, 3]
    rows = [(f"r{i}", "u", "w", T0 + timedelta(seconds=s), T0 + timedelta(seconds=s + d), 1.0 if i % 2 else None, 3.0)
            for i, (s, d) in enumerate(zip(second, length))]
    requests = spark.createDataFrame(rows + rows[:3], "requestId string, userId string, walletId string, ts timestamp, end_ts timestamp, oldBalance double, newBalance double")
    expected = {(a[0], b[0], 2.0 if a[5] and b[5] else None) for a in rows for b in rows
                if a[0] != b[0] and a[3] < b[4] and b[3] < a[4] and (a[4], a[3], a[0]) < (b[4], b[3], b[0])}
    found = concurrent_updates(requests).collect()
    assert {(r.first_request, r.second_request, r.lost_change) for r in found} == expected and len(found) == len(expected) > 10


def test_restatement_equals_two_audits(spark):
    folder = data_dir("odd")
    close = "2025-03-20T00:00:00Z"
    found = {(r.file, r.block_no, r.flag): r.change for r in L.late_delivery_restatement(spark, folder, close).collect()}
    ledger = L.ledger_from_blocks(L.blocks_of(spark.read.parquet(f"{folder}/log_lines.parquet")))
    holds = lambda rows: {(r.file, r.block_no, flag) for r in audit(rows).collect() for flag, column in FINDINGS.items() if r[column]}
    early = ledger.where(F.col("file_modified") < F.to_timestamp(F.lit(close)))
    before, after = holds(early), holds(ledger)
    known = {(r.file, r.block_no) for r in early.collect()}
    assert found == {k: "late" if k[:2] not in known else "raised" if k in after else "cleared" for k in before ^ after}
    assert {"late", "raised", "cleared"} <= set(found.values())
    assert restatement(ledger, "2100-01-01T00:00:00Z").isEmpty()


def test_balances_beyond_whole_cents_are_unknown_in_chains(spark):
    ledger = events(spark, [("a", "u", "w", 0, 1.0, 1e18), ("b", "u", "w", 1, 1e18, 2.0)])
    assert wallet_chain_order(ledger).count() == 2
    assert {r.requestId for r in wallet_chain_breaks(ledger).where("unknown_balance").collect()} == {"a", "b"}
