"""Block assembly and field capture, on hand-worked lines and against SQL statements of their results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir, run_duckdb
from ledgerlens.operators.blocks import assemble_blocks, block_sizes, count_blocks, tag_lines
from ledgerlens.operators.fields import block_fields, ledger_from_blocks, unparseable_values
from ledgerlens.plans import log_jobs
from ledgerlens.plans.log_jobs import LEDGER_FROM_LOG_LINES_SQL, REQUEST_BLOCKS_SQL

A = "00000000-0000-4000-8000-00000000000a"
B = "00000000-0000-4000-8000-00000000000b"
C = "00000000-0000-4000-8000-00000000000c"

# Made-up log lines for the test.
FILE_A = [
    "preamble oldBalance: 999",
    f"2024-01-01T10:00:00.000Z START RequestId: {A} Version: 1",
    "  userId: 'u1', amount: 30, action: 'debit',",
    "  oldBalance: 100, newBalance: 70, amount: 555",
    '{"walletId":"w1","email":"u1@example.com","id":7}',
    f"2024-01-01T10:00:00.100Z END RequestId: {A}",
    f"2024-01-01T10:00:00.200Z REPORT RequestId: {A} paymentBalance: 999",
    f"2024-01-01T10:01:00.000Z START RequestId: {B} Version: 1",
    f"2024-01-01T10:01:00.100Z END RequestId: {A}",
    "  userId: 'u1', oldBalance: 70, newBalance: 1.2.3",
    f"2024-01-01T10:02:00.000Z START RequestId: {B} Version: 1",
    f"2024-01-01T10:02:00.100Z END RequestId: {B}",
    "amount: 999",
    f"2024-01-01T10:02:00.200Z END RequestId: {B}",
    f"  2024-13-45T10:03:00.000Z START RequestId: {C} Version: 1",
    "  userId: 'u2', newBalance:",
    "  -5",
]
FILE_B = ["amount: 999", f"2024-01-01T10:03:00.100Z END RequestId: {C}"]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


@pytest.mark.parametrize("chunk", [1 << 20, 3])
def test_hand_worked_blocks(spark, chunk):
    lines = _lines(spark, {"a.gz": FILE_A, "b.gz": FILE_B})
    ledger = ledger_from_blocks(assemble_blocks(tag_lines(lines, chunk))).orderBy("block_no").collect()
    got = [(r.block_no, r.requestId, r.userId, r.walletId, r.id, r.oldBalance, r.newBalance, r.amount,
            r.paymentBalance, r.ts is None) for r in ledger]
    assert got == [
        (1, A, "u1", "w1", "7", 100.0, 70.0, 30.0, None, False),
        (2, B, "u1", None, None, 70.0, None, None, None, False),
        (3, B, None, None, None, None, None, None, None, False),
        (4, C, "u2", None, None, None, -5.0, None, None, True),
    ]
    blocks = assemble_blocks(tag_lines(lines, chunk)).orderBy("block_no").collect()
    assert [b.n_lines for b in blocks] == [5, 3, 2, 3]
    assert [b.closed for b in blocks] == [True, False, True, False]


FIELD_CASES = [
    ["amount: -12.50,", "amount", "-12.50"],
    ["amount: 1e-7", "amount", "1"],
    ["amount: 1,250.50", "amount", "1"],
    ["amount: '5'", "amount", None],
    ['{"amount":5}', "amount", None],
    ["amount: null, amount: 4", "amount", "4"],
    ["amount: 1.2.3, amount: 4", "amount", "1.2.3"],
    ["vat_amount: 2, amount: 9", "amount", "2"],
    ["totalAmount: 2, amount: 9", "amount", "9"],
    ["UPDATEPAYMENTBALANCE: True", "updatePaymentBalance", "True"],
    ["updatePaymentBalance: 3", "paymentBalance", None],
    ["transactionAction: 'refund'", "action", None],
    ["transaction: 't9'", "action", "t9"],
    ["userId: ''", "userId", None],
    ['{"userId":"u1"}', "userId", None],
    ["walletId: 'w1'", "walletId", None],
    ['{"walletId":42}', "walletId", "42"],
    ['{"walletId":null}', "walletId", "null"],
    ['{"walletId": "w1"}', "walletId", " "],
    ['{"email":"o\'neil@example.com"}', "email", "o"],
    ["newBalance:\n\n  -5", "newBalance", "-5"],
    ["action: 'two\nlines'", "action", "two\nlines"],
]


def test_field_capture(spark):
    rows = [("f", i, f"r{i}", "2024-01-01T00:00:00Z", text) for i, (text, _, _) in enumerate(FIELD_CASES)]
    blocks = spark.createDataFrame(rows, "file string, block_no bigint, requestId string, start_ts string, text string")
    got = {r.block_no: r for r in block_fields(blocks).collect()}
    for i, (text, field, expected) in enumerate(FIELD_CASES):
        assert got[i][field] == expected, (text, field)


def test_lenient_values(spark):
    rows = [("f", 1, "r", ts, n) for ts, n in [
        ("2025-03-02T05:17:23.485384Z", "5."), ("2025-02-30T01:00:00Z", ".5"), ("2025-03-01T27:00:00Z", "-"),
        ("2025-03-01T10:00:00.123Z", "1-2"), ("not a time", "--1"), ("2025-03-01T10:00Z", "-0.50")]]
    fields = spark.createDataFrame(rows, "file string, block_no bigint, requestId string, start_ts string, amount string")
    for c in ("paymentBalance", "oldBalance", "newBalance"):
        fields = fields.withColumn(c, F.lit(None).cast("string"))
    bad = {(r.field, r.raw) for r in unparseable_values(fields).collect()}
    assert ("amount", "-") in bad and ("amount", "1-2") in bad and ("amount", "--1") in bad
    assert ("start_ts", "2025-02-30T01:00:00Z") in bad and ("start_ts", "not a time") in bad
    assert ("amount", "5.") not in bad and ("start_ts", "2025-03-01T10:00Z") not in bad


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunk", [1 << 20, 5])
def test_blocks_match_sql(spark, scale, chunk):
    folder = data_dir(scale)
    expected = run_duckdb(REQUEST_BLOCKS_SQL, folder, ("log_lines",))
    got = assemble_blocks(tag_lines(spark.read.parquet(f"{folder}/log_lines.parquet"), chunk))
    assert_same_rows(got.select("file", "block_no", "requestId", "start_line", "start_ts", "text",
                                "n_lines", "closed", "last_line_no"), expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ledger_matches_sql(spark, scale):
    folder = data_dir(scale)
    expected = run_duckdb(LEDGER_FROM_LOG_LINES_SQL, folder, ("log_lines",))
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    assert_same_rows(ledger_from_blocks(assemble_blocks(tag_lines(lines))).drop("file_modified"), expected)
    assert count_blocks(lines).first()["blocks"] == len(expected)


def test_lines_after_a_block_belong_to_none(spark):
    stray = [f"amount: {i}" for i in range(2000)]
    lines = _lines(spark, {"a.gz": FILE_A[1:6] + stray})
    for chunk in (1 << 20, 100):
        (block,) = assemble_blocks(tag_lines(lines, chunk)).collect()
        assert (block.n_lines, block.last_line_no, block.closed) == (5, 5, True)


def test_block_diagnostics(spark, scratch):
    """FILE_A has one block without END, one END of another request inside a block, and an open last block."""
    rows = [(name, datetime(2024, 1, 3), i + 1, line)
            for name, lines in {"a.gz": FILE_A, "b.gz": FILE_B}.items() for i, line in enumerate(lines)]
    (spark.createDataFrame(rows, "file string, file_modified timestamp, line_no bigint, line string")
     .write.parquet(f"{scratch}/log_lines.parquet"))
    assert sorted(r.block_no for r in log_jobs.unclosed_blocks(spark, scratch).collect()) == [2, 4]
    foreign = log_jobs.foreign_end_lines(spark, scratch).collect()
    assert [(r.file, r.line_no) for r in foreign if r.file == "a.gz"][:1] == [("a.gz", 9)]
    stats = {r.file: r for r in log_jobs.file_block_stats(spark, scratch).collect()}
    assert stats["a.gz"].blocks == 4


def test_a_block_can_end_in_a_later_chunk(spark):
    """The own END line comes three chunks after START, between END lines of other requests; stray lines follow it."""
    body = [f"amount: {i}" for i in range(11)] + [f"2024-01-01T10:00:00.100Z END RequestId: {B}"]
    lines = _lines(spark, {"a.gz": [FILE_A[1], *body, FILE_A[5], *body, *body, FILE_A[10], "x"]})
    blocks = assemble_blocks(tag_lines(lines, 4)).orderBy("block_no").collect()
    assert [(b.n_lines, b.last_line_no, b.closed, b.chars == len(b.text)) for b in blocks] == [(14, 14, True, True), (2, 40, False, True)]
    assert tag_lines(lines, 4).where("ended").count() == 24


def test_lines_are_shuffled_twice(spark, capsys):
    """Only once, by chunk, even when tables are too large to broadcast: the assembly of blocks needs no second shuffle."""
    lines = _lines(spark, {"a.gz": FILE_A})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assemble_blocks(tag_lines(lines)).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    exchanges = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part]
    assert sum(" s#" in e for e in exchanges) == 1 and sum("hashpartitioning(file" in e and "block_no" in e.split("Arguments")[1] for e in exchanges) == 0


def test_lines_of_one_large_file_are_dealt_out(spark):
    lines = spark.range(400_000).select(F.lit("f").alias("file"), F.col("id").alias("line_no"), F.lit("amount: 1,").alias("line"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in tag_lines(lines).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 400_000 and max(sizes) < 400_000


@pytest.mark.parametrize("chunk", [1 << 17, 5, 3])
def test_block_sizes_equal_those_of_assembled_blocks(spark, chunk):
    """Made-up lines with gaps in their numbers, END lines of other requests and blocks that cross chunks."""
    lines = (_lines(spark, {"a.gz": FILE_A * 9, "b.gz": FILE_B + FILE_A[1:5] + ["x"] * 300 + FILE_A[5:]})
             .withColumn("line_no", F.when(F.col("file") == "b.gz", F.col("line_no") * 3 + 1).otherwise(F.col("line_no"))))
    expected = assemble_blocks(tag_lines(lines)).select("file", "block_no", "requestId", "n_lines", "closed")
    assert sorted(block_sizes(lines, chunk).collect()) == sorted(expected.collect())


def test_lines_are_sorted_once(spark, capsys):
    """Each further sort of the lines would hold a whole partition of them in memory beside the first."""
    lines = _lines(spark, {"a.gz": FILE_A})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assemble_blocks(tag_lines(lines)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and sum("Sort [" in x and "line_no" in x for x in plan.splitlines()) == 1
