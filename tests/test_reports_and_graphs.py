"""Report tables, linked accounts, balance chains, iterative outliers and sketches."""

import collections
import datetime
import math
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import data_dir
from ledgerlens.operators import analytics as A
from ledgerlens.operators import graph as G
from ledgerlens.operators import summary as S
from ledgerlens.operators.checks import audit
from ledgerlens.plans import report
from ledgerlens.plans.report_jobs import audit_ledger_to
from ledgerlens.schema import LEDGER_SCHEMA


def test_report_tables(spark, scratch):
    ledger = spark.read.parquet(f"{data_dir('sf0.001')}/balance_ledger.parquet")
    out = f"{scratch}/report"
    # A complete report of a few rows, then a run that stopped after two tables, restarted without cleanup.
    audit_ledger_to(ledger.limit(3), out)
    report.write_tables(audit(ledger), out, report.REPORT_TABLES[:2])
    assert report.read_table(spark, out, "SampleRaw").count() == 3
    summary = audit_ledger_to(ledger, out)
    audited = audit(ledger)
    assert summary.exceptAll(S.user_summary(audited)).count() == 0
    manifest = {r.table: r.rows for r in report.read_manifest(spark, out).collect()}
    assert set(manifest) == set(report.REPORT_TABLES)
    assert manifest["RedFlags"] == S.red_flags(audited).count()
    assert manifest["SampleRaw"] == min(200, ledger.count())
    flags = report.read_table(spark, out, "RedFlags")
    assert dict(flags.dtypes)["ts"] == "timestamp_ntz"
    assert all("comment" in f.metadata for f in flags.schema.fields)


def test_empty_ledger_writes_every_table(spark, scratch):
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    run = report.write_report(audit(empty), f"{scratch}/empty")
    assert run.parsed_blocks == 0 and set(run.rows) == set(report.REPORT_TABLES)
    assert report.read_table(spark, f"{scratch}/empty", "PerUserSummary").columns[0] == "userId"


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for user, wallet, email in rows:
        if user is None:
            continue
        parent.setdefault(user, user)
        for key in (("w", wallet), ("e", email)):
            if key[1] is None:
                continue
            if key in owner:
                a, b = find(owner[key]), find(user)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = user
    return {u: find(u) for u in parent}


def test_linked_accounts_match_union_find(spark):
    # Made-up users: a chain u3-u1 via wallet, u1-u5 via e-mail, u2 alone.
    rows = [("u3", "w1", None), ("u1", "w1", "a@x"), ("u5", None, "a@x"), ("u2", "w2", "b@x"),
            ("u6", "w9", "A@x"), (None, "w2", "b@x"), ("u4", "w3", None), ("u7", "w3", "c@x"),
            ("u8", None, "c@x")]
    df = spark.createDataFrame(rows, "userId string, walletId string, email string")
    got = {r.userId: (r.component, r.size) for r in G.linked_accounts(df).collect()}
    comp = _union_find(rows)
    sizes = collections.Counter(comp.values())
    assert got == {u: (c, sizes[c]) for u, c in comp.items()}
    t = pq.read_table(f"{data_dir('odd')}/balance_ledger.parquet").to_pandas()
    comp = _union_find(zip(t.userId, t.walletId, t.email))
    sizes = collections.Counter(comp.values())
    got = {r.userId: (r.component, r.size) for r in
           G.linked_accounts(spark.read.parquet(f"{data_dir('odd')}/balance_ledger.parquet")).collect()}
    assert got == {u: (c, sizes[c]) for u, c in comp.items()}


def test_chain_order_follows_balances(spark):
    # Made-up wallet history: times are scrambled, balances chain 0 -> 10 -> 4 -> 9.
    rows = [("r1", "f", 1, None, 3, 0.0, 10.0), ("r2", "f", 2, None, 1, 10.0, 4.0),
            ("r3", "f", 3, None, 2, 4.0, 9.0), ("r4", "f", 4, None, 4, 50.0, 60.0)]
    data = [(rid, f, b, "x", None, None, None, ob, nb, None, None, None, "w", "u", None, None)
            for rid, f, b, _, _, ob, nb in rows]
    got = {r.requestId: (r.position, r.chain_length) for r in
           G.wallet_chain_order(spark.createDataFrame(data, LEDGER_SCHEMA)).collect()}
    assert got == {"r1": (0, 3), "r2": (1, 3), "r3": (2, 3), "r4": (0, 1)}


def _cents(x):
    """Half-up rounding to cents, as Spark's round does; None for a missing balance."""
    if x is None or math.isnan(x):
        return None
    v = x * 100
    return int(math.copysign(math.floor(abs(v) + 0.5), v))


def _chain_breaks(rows):
    """Chain breaks stated directly: count matching balances event by event."""
    wallets = collections.defaultdict(list)
    for r in rows:
        if r["userId"] is not None and r["walletId"] is not None:
            wallets[(r["userId"], r["walletId"])].append(r)
    out = {}
    for events in wallets.values():
        times = [e["ts"] for e in events if e["ts"] is not None]
        first, last = (min(times), max(times)) if times else (None, None)
        for e in events:
            o, c = _cents(e["oldBalance"]), _cents(e["newBalance"])
            nxt = None if c is None else sum(
                1 for f in events if f is not e and _cents(f["oldBalance"]) == c)
            prev = None if o is None else sum(
                1 for f in events if f is not e and _cents(f["newBalance"]) == o)
            later = e["ts"] is None or last is None or e["ts"] < last
            earlier = e["ts"] is None or first is None or e["ts"] > first
            flags = (nxt == 0 and later, prev == 0 and earlier,
                     nxt is not None and nxt > 1, prev is not None and prev > 1,
                     o is None or c is None)
            if any(flags):
                out[(e["file"], e["block_no"])] = (nxt, prev, *flags)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chain_breaks_match_direct_count(spark, folder):
    path = f"{data_dir(folder)}/balance_ledger.parquet"
    table = pq.read_table(path).to_pandas().drop_duplicates()
    rows = table.astype(object).where(table.notna(), None).to_dict("records")
    got = {(r.file, r.block_no): (r.successors, r.predecessors, r.no_next, r.no_prev,
                                  r.several_next, r.several_prev, r.unknown_balance)
           for r in G.wallet_chain_breaks(spark.read.parquet(path)).collect()}
    assert got == _chain_breaks(rows)


def test_chain_breaks_tell_a_dropped_event(spark):
    # Made-up wallet history: 0 -> 10 -> 4 -> 9, with the 10 -> 4 event missing,
    # and a balance of 9 opened twice later on.
    rows = [("r1", 1, 1, 0.0, 10.0), ("r3", 3, 3, 4.0, 9.0), ("r4", 4, 4, 9.0, 1.0),
            ("r5", 5, 5, 9.0, 2.0)]
    data = [(rid, "f", b, "x", _ts(t), None, None, ob, nb, None, None, None, "w", "u", None, None)
            for rid, b, t, ob, nb in rows]
    got = {r.requestId: (r.no_next, r.no_prev, r.several_next) for r in
           G.wallet_chain_breaks(spark.createDataFrame(data, LEDGER_SCHEMA)).collect()}
    # r4 closes at 1, which nothing opens, while r5 follows it in time.
    assert got == {"r1": (True, False, False), "r3": (False, True, True),
                   "r4": (True, False, False)}


def _ts(hour):
    return datetime.datetime(2025, 3, 1, hour)


def _clip(deltas):
    """Repeated three-sigma clipping of one user's deltas, stated directly."""
    remaining, out, rnd = list(deltas), {}, 1
    while True:
        if len(remaining) < 5:
            return out
        m, s = statistics.fmean(remaining), statistics.stdev(remaining)
        hit = [d for d in remaining if s > 0 and abs(d - m) > 3 * s]
        if not hit:
            return out
        for d in hit:
            out.setdefault(d, rnd)
        remaining = [d for d in remaining if d not in hit]
        rnd += 1


def test_sketches_are_exact_for_small_groups(spark):
    ledger = spark.read.parquet(f"{data_dir('sf0.01')}/balance_ledger.parquet")
    est = {r.day: r.users_estimate for r in A.approx_distinct_users_per_day(ledger).collect()}
    from ledgerlens.functions.columns import utc_day
    exact = {r.day: r.n for r in ledger.where(F.col("ts").isNotNull()).groupBy(utc_day("ts").alias("day"))
             .agg(F.count_distinct("userId").alias("n")).collect()}
    assert est == {d: float(n) for d, n in exact.items()}
    q = {r.userId: r for r in A.approx_delta_quantiles_per_user(ledger).collect()}
    t = ledger.select("userId", (F.col("newBalance") - F.col("oldBalance")).alias("d")).toPandas()
    for user, group in t.dropna().groupby("userId"):
        values = sorted(group.d)
        n = len(values)
        for p, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            rank = max(1, -(-int(p * n * 1000) // 1000))
            tol = -(-n // 100)
            lo, hi = values[max(0, rank - 1 - tol)], values[min(n - 1, rank - 1 + tol)]
            assert lo <= q[user][name] <= hi, (user, name)


def test_balance_circles_open_at_their_earliest_event(spark):
    from datetime import datetime
    from ledgerlens.operators.graph import wallet_chain_order
    steps = {"w1": [(0.0, 10.0), (10.0, 0.0)], "w2": [(5.0, 7.0), (7.0, 9.0), (9.0, 5.0)], "w3": [(1.0, 2.0), (2.0, 3.0)]}
    rows = [("u", wallet, f"r{i}", "f", 10 * k + i, datetime(2025, 3, 1, i), old, new)
            for k, (wallet, moves) in enumerate(steps.items()) for i, (old, new) in enumerate(moves)]
    ledger = spark.createDataFrame(rows, "userId string, walletId string, requestId string, file string, block_no long, "
                                         "ts timestamp, oldBalance double, newBalance double")
    found = {(r.walletId, r.requestId): (r.position, r.chain_length) for r in wallet_chain_order(ledger).collect()}
    assert found == {(w, f"r{i}"): (i, len(moves)) for w, moves in steps.items() for i in range(len(moves))}


def test_events_linked_in_time_order_are_ranked_as_one(spark, monkeypatch):
    ranked = []
    rank = G._ranked
    monkeypatch.setattr(G, "_ranked", lambda stretches, rounds: ranked.append(stretches.count()) or rank(stretches, rounds))
    data = [(f"r{i}", "f", i, "x", datetime.datetime(2025, 3, 1, i // 60, i % 60), None, None, float(i), i + 1.0, None, None, None, "w", "u", None, None)
            for i in range(300)]
    rows = G.wallet_chain_order(spark.createDataFrame(data, LEDGER_SCHEMA), partitions=3).collect()
    assert {(r.requestId, r.position, r.chain_length, r.time_agrees) for r in rows} == {(f"r{i}", i, 300, True) for i in range(300)}
    assert max(ranked) <= 3
