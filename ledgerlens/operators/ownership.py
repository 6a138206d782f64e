"""Finding the owner of events that were logged without a user or wallet.

A continuity break in a wallet's history can be the trace of such an event: the
balance that the wallet had before the break is where the event starts, and the
balance after the break is where it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import TOLERANCE, nan_to_null
from ledgerlens.operators.checks import audit
from ledgerlens.session import stored

# Balances are compared through buckets of a cent. Whole cents lie in the middle
# of their bucket, so few balances are near enough to an edge to need two.
BUCKET = 0.01
# Breaks are filed by duration, in powers of two seconds: from 18 hours to all times there are.
SPANS = range(16, 39)


def _bucket(balance: Column) -> Column:
    return F.round(balance / BUCKET)


def _buckets(balance: Column) -> Column:
    """The buckets of all balances within the tolerance."""
    return F.array_distinct(F.array(_bucket(balance - TOLERANCE), _bucket(balance + TOLERANCE)))


def _seconds(ts: str) -> Column:
    return F.floor(F.unix_micros(ts) / 1_000_000)


def fitting_breaks(orphans: DataFrame, breaks: DataFrame) -> DataFrame:
    """Pairs of an orphan and a break that it fills in time, balances and known owner.

    A break is filed under the span (a power of two seconds) that is at least as
    long as itself, in the one or two slots of that length that it touches; an
    orphan looks into one slot of each span. Together with the two balance
    buckets this makes an ordinary equality join, however long the breaks are.
    """
    start, end = _seconds("after_ts"), _seconds("before_ts")
    span = F.greatest(F.lit(SPANS[0]), F.ceil(F.log2(end - start + 1))).cast("int")
    slot = lambda second, span: F.floor(second / F.pow(F.lit(2.0), span))
    filed = (breaks.withColumn("span", span)
             .withColumn("slot", F.explode(F.array_distinct(F.array(slot(start, F.col("span")), slot(end, F.col("span"))))))
             .withColumns({"from_bucket": _bucket(F.col("from_balance")), "to_bucket": _bucket(F.col("to_balance"))}))
    looking = (orphans.where("ts IS NOT NULL AND opening IS NOT NULL AND closing IS NOT NULL")
               .withColumn("from_bucket", F.explode(_buckets(F.col("opening"))))
               .withColumn("to_bucket", F.explode(_buckets(F.col("closing"))))
               .withColumn("span", F.explode(F.array(*map(F.lit, SPANS))))
               .withColumn("slot", slot(_seconds("ts"), F.col("span"))))
    same = lambda known, owner: F.col(known).isNull() | (F.col(known) == F.col(owner))
    return (looking.join(filed, ["span", "slot", "from_bucket", "to_bucket"])
            .where(F.col("ts").between(F.col("after_ts"), F.col("before_ts"))
                   & (F.abs(F.col("opening") - F.col("from_balance")) <= TOLERANCE)
                   & (F.abs(F.col("closing") - F.col("to_balance")) <= TOLERANCE)
                   & same("userId", "owner") & same("walletId", "owner_wallet")))


def recover_owners(ledger: DataFrame) -> DataFrame:
    """Each event without a user or wallet, with the owner if exactly one can be told.

    Exact repeats of rows count once. An event fits a continuity break if it lies
    between the break's two rows in time, starts at the balance before the break,
    ends at the balance after it, and carries no other user or wallet.
    ``candidates`` counts the breaks that it fits. The owner is given if there is
    one such break and no other event fits it. Unknown times and balances never fit.
    """
    audited = audit(ledger.dropDuplicates(), with_next_ts=True)
    parts = stored(audited.where("flow_break OR userId IS NULL OR walletId IS NULL").select(
        "file", "block_no", "requestId", "ts", "userId", "walletId", "flow_break", "next_ts", "next_old",
        nan_to_null("oldBalance").alias("opening"), nan_to_null("newBalance").alias("closing")), "breaks-and-orphans")
    orphans = parts.where("userId IS NULL OR walletId IS NULL").drop("flow_break", "next_ts", "next_old")
    breaks = parts.where("flow_break AND ts IS NOT NULL AND next_ts IS NOT NULL").select(
        F.struct("file", "block_no").alias("gap"), F.col("userId").alias("owner"), F.col("walletId").alias("owner_wallet"),
        F.col("ts").alias("after_ts"), F.col("next_ts").alias("before_ts"), F.col("closing").alias("from_balance"),
        F.col("next_old").alias("to_balance"))
    pairs = stored(fitting_breaks(orphans, breaks).select("file", "block_no", "gap", "owner", "owner_wallet"), "fitting-breaks")
    contested = pairs.groupBy("gap").agg(F.count("*").alias("n")).where("n > 1").select("gap", F.lit(True).alias("contested"))
    fits = (pairs.join(contested, "gap", "left").groupBy("file", "block_no")
            .agg(F.count("*").alias("n"), F.max("contested").alias("contested"), F.min("owner").alias("owner"), F.min("owner_wallet").alias("owner_wallet")))
    sure = (F.col("n") == 1) & F.col("contested").isNull()
    return (orphans.join(fits, ["file", "block_no"], "left")
            .select("file", "block_no", "requestId", "ts", "userId", "walletId", F.coalesce("n", F.lit(0)).cast("long").alias("candidates"),
                    F.when(sure, F.col("owner")).alias("found_userId"), F.when(sure, F.col("owner_wallet")).alias("found_walletId")))
