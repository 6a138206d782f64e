"""Streaming and incremental jobs end equal to the batch results, across stops and restarts."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir
from ledgerlens.operators import summary as S
from ledgerlens.operators.checks import audit
from ledgerlens.operators.graph import linked_accounts
from ledgerlens.plans import log_jobs as L
from ledgerlens.sources.logfiles import lines_from_listing
from ledgerlens.streaming import ledger_streams as LS
from ledgerlens.streaming.account_clusters import merge_batch, current_clusters, run_linked_accounts


def _same(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_ledger(spark, scratch, parts=3):
    """Split the sample ledger into arrival files, in a shuffled order of rows."""
    ledger = spark.read.parquet(f"{data_dir('odd')}/balance_ledger.parquet")
    slot = F.abs(F.xxhash64("requestId", "block_no")) % parts
    for k in range(parts):
        ledger.where(slot == k).coalesce(1).write.parquet(f"{scratch}/land/p{k}")
    return ledger


def _stream(spark, scratch, schema):
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1).parquet(f"{scratch}/land"))


def test_revised_red_flags_and_summary(spark, scratch):
    ledger = _land_ledger(spark, scratch)
    _, flags, summary = LS.run_revised_audit(_stream(spark, scratch, ledger.schema),
                                             f"{scratch}/state", f"{scratch}/ck", buckets=4)
    audited = audit(ledger)
    assert _same(flags, S.red_flags(audited))
    assert _same(summary, S.user_summary(audited))


def _event(user, minute, old, new, amount):
    """A made-up ledger row of the user's only wallet."""
    return {"requestId": f"{user}-{minute}", "file": "f", "block_no": minute, "userId": user, "walletId": "w",
            "ts": datetime(2025, 3, 1, 0, minute), "oldBalance": old, "newBalance": new, "amount": amount}


def test_a_batch_replaces_only_the_buckets_of_its_users(spark, scratch):
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/balance_ledger.parquet").schema
    users = [f"user{n}" for n in range(12)]
    # Every user has a flow break at minute 1, until user3's missing event arrives late.
    first = [e for u in users for e in (_event(u, 1, 0.0, 10.0, 10.0), _event(u, 3, 7.0, 9.0, 2.0))]
    late = [_event("user3", 2, 10.0, 7.0, 3.0)]

    def run(number, events):
        rows = spark.createDataFrame([[e.get(c) for c in schema.names] for e in events], schema)
        rows.coalesce(1).write.parquet(f"{scratch}/land/p{number}")
        found = LS.run_revised_audit(_stream(spark, scratch, schema), f"{scratch}/state", f"{scratch}/ck", buckets=64)
        files = {str(f) for t in ("audited", "red_flags", "user_summary") for f in (Path(scratch) / "state" / t).rglob("*.parquet")}
        return {r.userId for r in found[1].collect()}, {r.userId: r.events for r in found[2].collect()}, files

    flagged, events, before = run(0, first)
    assert flagged == set(users) and set(events.values()) == {2}
    flagged, events, after = run(1, late)
    assert flagged == set(users) - {"user3"} and events["user3"] == 3
    changed = {f.split("bucket=")[1].split("/")[0] for f in before ^ after}
    assert len(changed) == 1


def test_a_stream_without_rows_gives_empty_tables(spark, scratch):
    ledger = spark.read.parquet(f"{data_dir('sf0.001')}/balance_ledger.parquet").limit(0)
    ledger.write.parquet(f"{scratch}/land/p0")
    found = LS.run_revised_audit(_stream(spark, scratch, ledger.schema), f"{scratch}/state", f"{scratch}/ck")
    assert [t.count() for t in found] == [0, 0, 0]


def test_alerts_and_wallet_balance_resume(spark, scratch):
    ledger = spark.read.parquet(f"{data_dir('sf0.001')}/balance_ledger.parquet")
    half = F.abs(F.xxhash64("requestId", "block_no")) % 2
    ledger.where(half == 0).write.parquet(f"{scratch}/land/a")
    LS.run_overdraft_alerts(_stream(spark, scratch, ledger.schema), f"{scratch}/alerts", f"{scratch}/ck1")
    LS.run_wallet_current_balance(_stream(spark, scratch, ledger.schema), f"{scratch}/bal", f"{scratch}/ck2")
    ledger.where(half == 1).write.parquet(f"{scratch}/land/b")
    alerts = LS.run_overdraft_alerts(_stream(spark, scratch, ledger.schema), f"{scratch}/alerts", f"{scratch}/ck1")
    balances = LS.run_wallet_current_balance(_stream(spark, scratch, ledger.schema), f"{scratch}/bal",
                                             f"{scratch}/ck2")
    assert _same(alerts, LS.overdraft_alerts(ledger))
    nb = F.when(~F.isnan("newBalance"), F.col("newBalance"))
    latest = (ledger.where(F.col("userId").isNotNull() & F.col("walletId").isNotNull())
              .groupBy("userId", "walletId")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.max(F.when(F.col("ts").isNotNull() & nb.isNotNull(),
                                F.struct("ts", "requestId", nb.alias("nb")))).alias("l")))
    expected = latest.select("userId", "walletId", "events", F.col("l.nb").alias("balance"),
                             F.col("l.ts").alias("as_of"), F.col("l.requestId").alias("requestId"),
                             F.coalesce(F.col("l.nb") < 0, F.lit(False)).alias("overdrawn"))
    assert _same(balances, expected)


def test_line_stream_closes_blocks_across_batches(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    files = [r.file for r in lines.groupBy("file").agg(F.max("file_modified").alias("m"))
             .orderBy("m", "file").collect()]
    cut = len(files) // 2
    first = lines.where(F.col("file").isin(files[:cut])).unionByName(
        lines.where((F.col("file") == files[cut]) & (F.col("line_no") < 40)))
    second = lines.where((F.col("file") == files[cut]) & (F.col("line_no") >= 40)).unionByName(
        lines.where(F.col("file").isin(files[cut + 1:])))
    out = None
    for k, part in enumerate([first, second]):
        part.write.parquet(f"{scratch}/land/p{k}")
        out = LS.run_ledger_from_lines(_stream(spark, scratch, lines.schema), f"{scratch}/ledger",
                                       f"{scratch}/state", f"{scratch}/ck", finish=(k == 1))
    assert _same(out, L.ledger_of(lines))


def test_line_stream_keeps_state_of_touched_files_only(spark, scratch):
    # Made-up log: two open blocks; the second file's goes on after the output was already finished once.
    day = datetime(2025, 3, 1)
    arrivals = [[("a", 1, "2025-03-01T00:00:00Z START RequestId: 11111111-1111-1111-1111-111111111111 Version: 1"), ("a", 2, "amount: 1,"),
                 ("b", 1, "2025-03-01T00:00:00Z START RequestId: 22222222-2222-2222-2222-222222222222 Version: 1")],
                [("b", 2, "amount: 2,"), ("b", 3, "2025-03-01T00:00:01Z END RequestId: 22222222-2222-2222-2222-222222222222"),
                 ("b", 4, "2025-03-01T00:00:02Z START RequestId: 33333333-3333-3333-3333-333333333333 Version: 1")]]
    seen = []
    for number, arrived in enumerate(arrivals):
        seen += arrived
        schema = "file string, file_modified timestamp, line_no bigint, line string"
        frame = spark.createDataFrame([(f, day, n, text) for f, n, text in arrived], schema)
        frame.coalesce(1).write.parquet(f"{scratch}/land/p{number}")
        out = LS.run_ledger_from_lines(_stream(spark, scratch, frame.schema), f"{scratch}/ledger", f"{scratch}/state", f"{scratch}/ck")
        assert _same(out, L.ledger_of(spark.createDataFrame([(f, day, n, text) for f, n, text in seen], schema)))
    touched = spark.read.parquet(f"{scratch}/state/files").where("batch = 1")
    assert [r.file for r in touched.collect()] == ["b"]


def test_hourly_counts_of_a_table_in_parts(spark, scratch):
    ledger = spark.read.parquet(f"{data_dir('sf0.001')}/balance_ledger.parquet")
    ledger.repartition(3).write.parquet(f"{scratch}/parts")
    expected = (ledger.where("ts IS NOT NULL").groupBy(F.date_trunc("hour", "ts").alias("window_start"))
                .agg(F.count("*").alias("events"), F.count_if((F.col("newBalance") < 0)).alias("overdrafts")).toPandas())
    for name, path, files in [("one", f"{data_dir('sf0.001')}/balance_ledger.parquet", None), ("parts", f"{scratch}/parts", 1)]:
        got = LS.run_hourly_flag_counts(LS.table_stream(spark, path, files), f"{scratch}/{name}-out", f"{scratch}/{name}-ck")
        assert_same_rows(got.select("window_start", "events", "overdrafts"), expected)
        assert {r.closed for r in got.select("closed").distinct().collect()} == {True, False}


def test_linked_accounts_after_every_batch_and_a_restart(spark, scratch):
    ledger = spark.read.parquet(f"{data_dir('odd')}/balance_ledger.parquet")
    slot = F.abs(F.xxhash64("requestId", "block_no")) % 3
    seen = None
    for number in range(3):
        part = ledger.where(slot == number)
        part.coalesce(1).write.parquet(f"{scratch}/land/p{number}")
        seen = part if seen is None else seen.union(part)
        found = run_linked_accounts(_stream(spark, scratch, ledger.schema), f"{scratch}/state", f"{scratch}/ck")
        assert _same(found, linked_accounts(seen))


def test_clusters_join_and_a_batch_may_run_again(spark, scratch):
    # Made-up accounts: two pairs that a later row joins, and a user without a wallet or address.
    batches = [[("d", "w1", None), ("c", "w1", None), ("b", None, "x@x.example"), ("a", None, "x@x.example"), ("z", None, None), (None, "w1", "x@x.example")],
               [("e", "w1", "x@x.example"), ("z", None, None)], [("z", "w9", None), ("y", "w9", None)]]
    expected = [{"a": "a", "b": "a", "c": "c", "d": "c", "z": "z"}, {**dict.fromkeys("abcde", "a"), "z": "z"}, {**dict.fromkeys("abcde", "a"), "y": "y", "z": "y"}]
    for number, (rows, clusters) in enumerate(zip(batches, expected)):
        batch = spark.createDataFrame(rows, "userId string, walletId string, email string")
        for _ in range(2):
            merge_batch(batch, number, scratch)
        found = {r.userId: (r.component, r.size) for r in current_clusters(spark, scratch).collect()}
        assert found == {u: (c, list(clusters.values()).count(c)) for u, c in clusters.items()}


def test_a_batch_of_lines_is_cut_into_blocks_once(spark, capsys):
    """Closed blocks and the lines left open come from stored blocks. Lines and ids are made up."""
    opens = [f"2024-01-01T10:0{i}:00Z START RequestId: 00000000-0000-4000-8000-00000000000{i}" for i in (1, 2, 3)]
    rows = [("a", datetime(2024, 1, 2), i, line) for i, line in enumerate([opens[0], "amount: 5", opens[1], opens[2], " amount: 7 "], 1)]
    lines = spark.createDataFrame(rows, "file string, file_modified timestamp, line_no bigint, line string")
    files = spark.createDataFrame([("a", 4, False)], "file string, blocks_before bigint, complete boolean")
    closed, still_open = LS._close_blocks(lines, files)
    assert sorted((r.block_no, r.amount) for r in closed.collect()) == [(5, 5.0), (6, None)]
    assert sorted((r.line_no, r.line) for r in still_open.collect()) == [(4, opens[2]), (5, "amount: 7")]
    closed.explain()
    still_open.explain()
    assert "Window" not in capsys.readouterr().out
