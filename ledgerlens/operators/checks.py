"""The audit checks added to every ledger row.

Row checks (balance change, sign inference, mismatch, overdrafts) are plain
column expressions. The continuity check needs each wallet's next opening
balance, taken with a skew-safe ordered scan. The outlier check compares each
balance change with its user's mean and sample deviation, computed by a
partially aggregated ``groupBy`` and joined back, so a very active user is
aggregated in parallel rather than in one window task.

NaN in any money column counts as a missing value. Every flag is two-valued:
when its inputs are unknown it is false, never null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import TOLERANCE, is_true, nan_to_null
from ledgerlens.operators.runs import ordered_scan
from ledgerlens.schema import CHECK_COLUMNS, MONEY, TIE_BREAK, WALLET_ORDER

# A user needs this many known balance changes before any can be an outlier.
MIN_DELTAS = 5
# Outliers lie more than this many sample deviations from the user's mean.
SIGMAS = 3.0

_CLEAN = {m: f"_{m}" for m in MONEY}


def row_checks(ledger: DataFrame) -> DataFrame:
    """Balance change, inferred sign, expected change, mismatch and overdraft flags."""
    df = ledger
    for m, clean in _CLEAN.items():
        df = df.withColumn(clean, nan_to_null(m))
    old, new, amt = F.col("_oldBalance"), F.col("_newBalance"), F.col("_amount")
    delta = new - old
    # The sign that brings the amount nearer to the balance change; a tie is +1.
    sign = (F.when(delta.isNull() | amt.isNull(), F.lit(None).cast("double"))
            .when(F.abs(delta - amt) <= F.abs(delta + amt), F.lit(1.0))
            .otherwise(F.lit(-1.0)))
    df = (df.withColumn("delta", delta)
            .withColumn("amount_sign", sign)
            .withColumn("expected_delta", amt * F.col("amount_sign"))
            .withColumn("mismatch", is_true(F.abs(F.col("delta") - F.col("expected_delta")) > TOLERANCE))
            .withColumn("overdraft_before", is_true(old < 0))
            .withColumn("overdraft_after", is_true(new < 0)))
    return df.withColumn("overdraft_cross", F.col("overdraft_after") & ~F.col("overdraft_before"))


def continuity(df: DataFrame, partitions: int | None = None, with_next_ts: bool = False) -> DataFrame:
    """Next opening balance of the same wallet and the flow-break flag.

    The wallet is (userId, walletId), both non-null; its history is ordered by
    ts and requestId (nulls last), then file and block_no. The *next* row is
    taken even when its opening balance is missing. The earlier row of a pair
    whose balances do not chain is the one flagged.
    """
    lead = {"_lead_old": "_oldBalance"}
    if with_next_ts:
        lead["_lead_ts"] = "ts"
    scanned = ordered_scan(df, ["userId", "walletId"], [*WALLET_ORDER, *TIE_BREAK],
                           lead=lead, partitions=partitions)
    keyed = F.col("userId").isNotNull() & F.col("walletId").isNotNull()
    out = scanned.withColumn("next_old", F.when(keyed, F.col("_lead_old")))
    if with_next_ts:
        out = out.withColumn("next_ts", F.when(keyed, F.col("_lead_ts")))
    return (out.withColumn("flow_break",
                           is_true(F.abs(F.col("_newBalance") - F.col("next_old")) > TOLERANCE))
               .drop(*lead))


def user_delta_stats(df: DataFrame) -> DataFrame:
    """Per user: count, mean and sample deviation of the known balance changes."""
    return (df.where(F.col("userId").isNotNull())
              .groupBy("userId")
              .agg(F.count("delta").alias("_n"), F.avg("delta").alias("_mean"),
                   F.stddev_samp("delta").alias("_sd")))


def outliers(df: DataFrame, min_deltas: int = MIN_DELTAS, sigmas: float = SIGMAS,
             stats_of: DataFrame | None = None) -> DataFrame:
    """Three-sigma outlier flag of each row's balance change within its user.

    The tested row is part of its user's statistics. They are aggregated from
    ``stats_of`` when given (the same rows, before a repartition, so that the
    aggregate combines map-side), else from ``df``.
    """
    return flag_outliers(df, user_delta_stats(df if stats_of is None else stats_of), min_deltas, sigmas)


def flag_outliers(df: DataFrame, stats: DataFrame, min_deltas: int = MIN_DELTAS, sigmas: float = SIGMAS) -> DataFrame:
    """The outlier flag from given statistics, with the columns of ``user_delta_stats``."""
    test = ((F.col("_n") >= min_deltas) & (F.col("_sd") > 0)
            & (F.abs(F.col("delta") - F.col("_mean")) > sigmas * F.col("_sd")))
    return (df.join(stats, "userId", "left")
              .withColumn("delta_anomaly", is_true(test))
              .drop("_n", "_mean", "_sd"))


def audit(ledger: DataFrame, partitions: int | None = None, with_next_ts: bool = False) -> DataFrame:
    """The ledger with its ten check columns, one row per input row.

    Input columns are kept as given and in their order; the checks follow.
    With ``with_next_ts`` an extra ``next_ts`` column gives the time of the
    wallet's next row.
    """
    rows = row_checks(ledger)
    checked = outliers(continuity(rows, partitions, with_next_ts), stats_of=rows)
    extra = ["next_ts"] if with_next_ts else []
    return checked.select(*ledger.columns, *CHECK_COLUMNS, *extra)
