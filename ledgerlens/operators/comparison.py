"""Comparing two versions of the truth: a ledger with its logs, and an audit with a later one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import nan_to_null
from ledgerlens.operators.checks import audit

COMPARED = ("userId", "walletId", "oldBalance", "newBalance", "amount")
FINDINGS = {"overdraft": "overdraft_after", "mismatch": "mismatch", "flow_break": "flow_break", "anomaly": "delta_anomaly"}


def reconcile(logged: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every request id of the logs or the ledger, and whether both record it alike.

    ``differing`` names the compared columns whose sets of distinct values differ
    between the sources; null is a value and NaN counts as null. It is null if a
    source lacks the request. Both sources are first reduced to their distinct
    values and meet in one shuffle by request id, so repeated rows change nothing.
    """
    def events(source: DataFrame, from_logs: bool) -> DataFrame:
        money = {c: nan_to_null(c) + F.lit(0.0) for c in ("oldBalance", "newBalance", "amount")}  # -0.0 is 0.0
        return source.withColumns(money).select("requestId", "file", "block_no", *COMPARED, F.lit(from_logs).alias("logged"))

    def values(column: str, logged: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("logged") == logged, F.struct(column))))

    both = events(logged, True).unionByName(events(loaded, False))
    block = F.struct("file", "block_no")
    found = both.groupBy("requestId").agg(
        # Sizes of sets: distinct counts would repeat every row for each of them.
        F.size(F.collect_set(F.when(F.col("logged"), block))).cast("long").alias("log_blocks"),
        F.size(F.collect_set(F.when(~F.col("logged"), block))).cast("long").alias("ledger_blocks"),
        F.array(*(F.when(values(c, True) != values(c, False), c) for c in COMPARED)).alias("differing"))
    in_both = (F.col("log_blocks") > 0) & (F.col("ledger_blocks") > 0)
    return (found.withColumn("differing", F.when(in_both, F.array_compact("differing")))
            .select("requestId", F.when(F.col("ledger_blocks") == 0, "missing_in_ledger").when(F.col("log_blocks") == 0, "missing_in_logs")
                    .when(F.size("differing") > 0, "different").otherwise("equal").alias("status"), "log_blocks", "ledger_blocks", "differing"))


def restatement(ledger: DataFrame, close: str) -> DataFrame:
    """The audit findings that files delivered at ``close`` or later add, raise or clear.

    Takes a ledger with ``file_modified``. A finding is a flag of one block; those
    that hold in both audits, or in neither, are left out. ``change`` is 'late' if
    the block itself came late, 'raised' or 'cleared' if its verdict changed.
    """
    in_time = F.col("file_modified") < F.to_timestamp(F.lit(close))
    flags = list(FINDINGS.values())
    before = audit(ledger.where(in_time).drop("file_modified")).select("file", "block_no", F.struct(*flags).alias("before"))
    after = audit(ledger.drop("file_modified")).select("file", "block_no", "requestId", "userId", "walletId", "ts", F.struct(*flags).alias("after"))
    verdict = lambda flag: F.struct(F.lit(flag).alias("flag"), F.coalesce(F.col(f"before.{FINDINGS[flag]}"), F.lit(False)).alias("was"),
                                    F.col(f"after.{FINDINGS[flag]}").alias("holds"))
    change = F.when(F.col("before").isNull(), "late").when(F.col("verdict.holds"), "raised").otherwise("cleared")
    return (after.join(before, ["file", "block_no"], "left")
            .withColumn("verdict", F.explode(F.array(*map(verdict, FINDINGS)))).where("verdict.was != verdict.holds")
            .select("file", "block_no", "verdict.flag", change.alias("change"), "requestId", "userId", "walletId", "ts"))
