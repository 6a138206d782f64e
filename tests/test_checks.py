"""Audit checks and summaries: hand-worked rows, outlier cases and SQL statements of the results."""

from datetime import datetime, timedelta, timezone

import pytest

from frames import assert_same_rows, data_dir, run_duckdb
from ledgerlens.operators import summary as S
from ledgerlens.operators.checks import audit
from ledgerlens.plans import ledger_jobs as J
from ledgerlens.schema import LEDGER_SCHEMA

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)

# requestId, userId, walletId, minute, oldBalance, newBalance, amount, then the
# expected delta, amount_sign, expected_delta, mismatch, overdraft_before,
# overdraft_after, overdraft_cross, next_old, flow_break.
HAND_WORKED = """
r01,u1,w1,1,100,70,30,-30,-1,-30,F,F,F,F,70,F
r02,u1,w1,2,70,-10,80,-80,-1,-80,F,F,T,T,-5,T
r03,u1,w1,9,-5,20,20,25,1,20,T,T,F,F,,F
r04,u1,w2,3,0,-4,-4,-4,1,-4,F,F,T,T,,F
r05,u2,w3,1,10,10,5,0,1,5,T,F,F,F,,F
r06,u2,w3,2,,-1,1,,,,F,F,T,T,50,T
r07,u2,w3,,50,0,50,-50,-1,-50,F,F,F,F,,F
r08,u3,,1,1,2,1,1,1,1,F,F,F,F,,F
r09,u3,,2,9,,1,,,,F,F,F,F,,F
r10,u3,w4,5,7,8,,1,,,F,F,F,F,,F
r11,,w1,1,5,-5,10,-10,-1,-10,F,F,T,T,,F
r12,u4,w5,1,,,,,,,F,F,F,F,,F
"""


def minutes(t):
    """Minutes after T0 of a naive UTC time as Spark returns it in a UTC session."""
    return int((t.replace(tzinfo=timezone.utc) - T0).total_seconds() // 60)


def _num(v):
    return float(v) if v != "" else None


def _ledger(spark, rows):
    data = []
    for i, (rid, user, wallet, minute, old, new, amount) in enumerate(rows):
        ts = T0 + timedelta(minutes=int(minute)) if minute not in ("", None) else None
        data.append((rid, "f", i, "x", ts, None, None, old, new, amount, None, None,
                     wallet or None, user or None, None, None))
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def _hand_rows():
    return [line.split(",") for line in HAND_WORKED.strip().splitlines()]


def test_hand_worked_checks(spark):
    rows = _hand_rows()
    ledger = _ledger(spark, [(r[0], r[1], r[2], r[3], _num(r[4]), _num(r[5]), _num(r[6])) for r in rows])
    got = {r.requestId: r for r in audit(ledger, partitions=3).collect()}
    for r in rows:
        a = got[r[0]]
        assert a.delta == _num(r[7]) and a.amount_sign == _num(r[8]) and a.expected_delta == _num(r[9]), r
        flags = [a.mismatch, a.overdraft_before, a.overdraft_after, a.overdraft_cross]
        assert flags == [v == "T" for v in r[10:14]], r
        assert a.next_old == _num(r[14]) and a.flow_break == (r[15] == "T"), r
        assert a.delta_anomaly is False


def test_hand_worked_summary(spark):
    rows = _hand_rows()
    ledger = _ledger(spark, [(r[0], r[1], r[2], r[3], _num(r[4]), _num(r[5]), _num(r[6])) for r in rows])
    audited = audit(ledger)
    got = {r.userId: r for r in S.user_summary(audited).collect()}
    expected = {
        "u1": (1, 9, 4, 2, 2, 1, 1, -4.0, -10.0, 70.0, True),
        "u2": (1, 2, 3, 1, 1, 1, 1, 0.0, -1.0, 10.0, False),
        "u3": (1, 5, 3, 0, 0, 0, 0, 2.0, 2.0, 8.0, False),
        "u4": (1, 1, 1, 0, 0, 0, 0, None, None, None, False),
    }
    assert set(got) == set(expected)
    for user, exp in expected.items():
        g = got[user]
        assert (minutes(g.first_ts), minutes(g.last_ts), g.events, g.overdraft_events, g.overdraft_crossings,
                g.mismatches, g.flow_breaks, g.last_balance, g.min_balance, g.max_balance,
                g.final_overdraft) == exp, user
    flagged = sorted(r.requestId for r in S.red_flags(audited).collect())
    assert flagged == ["r02", "r03", "r04", "r05", "r06", "r11"]
    order = [r.requestId for r in S.audit_sample(audited).orderBy("row_no").collect()]
    assert order == ["r01", "r02", "r03", "r04", "r05", "r06", "r07", "r10", "r08", "r09", "r12", "r11"]


def _deltas_ledger(spark, deltas, users=None, wallets=None):
    rows = []
    for i, d in enumerate(deltas):
        user = users[i] if users else "u"
        wallet = wallets[i] if wallets else "w"
        new = None if d is None else 100.0 + d
        rows.append((f"r{i:03d}", user, wallet, str(i), 100.0, new, None))
    return _ledger(spark, rows)


@pytest.mark.parametrize("deltas,users,wallets,flagged", [
    ([1] * 3 + [1000], None, None, 0),
    ([1] * 9 + [1000], None, None, 0),
    ([1] * 10 + [1000], None, None, 1),
    ([1] * 10 + [1000], None, ["a", "b"] * 5 + ["a"], 1),
    ([1] * 10 + [1000, None], None, None, 1),
    ([1] * 10 + [1000], [None] * 11, None, 0),
    ([5] * 12, None, None, 0),
])
def test_outlier_cases(spark, deltas, users, wallets, flagged):
    audited = audit(_deltas_ledger(spark, deltas, users, wallets))
    assert audited.where("delta_anomaly").count() == flagged
    assert audited.where("delta_anomaly IS NULL OR flow_break IS NULL OR mismatch IS NULL").count() == 0


def test_results_independent_of_partitioning(spark):
    ledger = spark.read.parquet(f"{data_dir('odd')}/balance_ledger.parquet")
    plain = audit(ledger)
    for runs in (audit(ledger, partitions=1),
                 audit(ledger.repartition(7), partitions=13)):
        assert plain.exceptAll(runs).count() == 0 and runs.exceptAll(plain).count() == 0


def test_red_flags_are_the_union_of_issue_views(spark):
    audited = audit(spark.read.parquet(f"{data_dir('odd')}/balance_ledger.parquet"))
    views = [S.overdraft_events, S.mismatch_events, S.flow_break_events, S.anomaly_events]
    union = views[0](audited)
    for v in views[1:]:
        union = union.union(v(audited))
    assert S.red_flags(audited).distinct().exceptAll(union.distinct()).count() == 0
    assert union.distinct().exceptAll(S.red_flags(audited).distinct()).count() == 0


SQL_JOBS = sorted(n[:-4].lower() for n in dir(J) if n.endswith("_SQL") and n != "AUDITED_LEDGER_SQL")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS + ["audited_ledger"])
def test_matches_sql_statement(spark, scale, name):
    folder = data_dir(scale)
    sql = J.AUDITED_LEDGER_SQL if name == "audited_ledger" else getattr(J, name.upper() + "_SQL")
    expected = run_duckdb(sql, folder, ("balance_ledger",))
    got = getattr(J, name)(spark, folder)
    columns = [c for c in got.columns if not (name == "audit_sample" and c == "row_no")]
    assert_same_rows(got, expected, columns)


def test_episodes_through_runs_equal_plain_windows(spark):
    from ledgerlens.operators.analytics import overdraft_episodes
    ledger = spark.read.parquet(f"{data_dir('odd')}/balance_ledger.parquet")
    plain = overdraft_episodes(ledger)
    runs = overdraft_episodes(ledger, partitions=11)
    assert plain.exceptAll(runs).count() == 0 and runs.exceptAll(plain).count() == 0
