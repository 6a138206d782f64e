"""Per-user and per-wallet summaries, exception views and the canonical sample.

All summaries are single ``groupBy`` aggregations with map-side partial
aggregation, so a very active user or wallet does not become one large task.
"Last" values in an order are taken with ``max`` over an ordering struct (null
flags first, so missing values sort last), which is also partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import asc_last, is_true, nan_to_null, nulls_last_key, utc_day
from ledgerlens.schema import CANONICAL_ORDER, ISSUE_FLAGS, TIE_BREAK, WALLET_ORDER

# Rows of the canonical sample.
SAMPLE_ROWS = 200


def _last_in_order(order: tuple[str, ...], value: Column, name: str) -> Column:
    """Struct of the last row (in ``order``, nulls last) where ``value`` is known."""
    return F.max(F.when(value.isNotNull(),
                        F.struct(*nulls_last_key(*order), value.alias(name)))).alias(f"_last_{name}")


def any_issue() -> Column:
    return F.col(ISSUE_FLAGS[0]) | F.col(ISSUE_FLAGS[1]) | F.col(ISSUE_FLAGS[2]) | F.col(ISSUE_FLAGS[3])


def red_flags(audited: DataFrame) -> DataFrame:
    """Rows with any issue: overdraft, mismatch, flow break or outlier; each once."""
    return audited.where(any_issue())


def overdraft_events(audited: DataFrame) -> DataFrame:
    """Rows leaving a wallet below zero (every negative closing balance)."""
    return audited.where("overdraft_after")


def overdraft_crossings(audited: DataFrame) -> DataFrame:
    """Rows where a wallet goes from non-negative or unknown to negative."""
    return audited.where("overdraft_cross")


def mismatch_events(audited: DataFrame) -> DataFrame:
    """Rows whose balance change disagrees in magnitude with the amount."""
    return audited.where("mismatch")


def flow_break_events(audited: DataFrame) -> DataFrame:
    """Rows whose closing balance differs from the wallet's next opening balance."""
    return audited.where("flow_break")


def anomaly_events(audited: DataFrame) -> DataFrame:
    """Rows whose balance change is a three-sigma outlier for their user."""
    return audited.where("delta_anomaly")


def user_summary(audited: DataFrame) -> DataFrame:
    """One row per non-null user: activity, issue counts and balances.

    ``last_balance`` is the closing balance of the user's last row in canonical
    order (wallet, time, request id, nulls last), so it comes from the
    last-sorting wallet rather than necessarily the latest time.
    """
    nb = nan_to_null("newBalance")
    order = (*CANONICAL_ORDER[1:], *TIE_BREAK)
    agg = (audited.where(F.col("userId").isNotNull())
           .groupBy("userId")
           .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                F.count(F.lit(1)).alias("events"),
                F.count_if("overdraft_after").alias("overdraft_events"),
                F.count_if("overdraft_cross").alias("overdraft_crossings"),
                F.count_if("mismatch").alias("mismatches"),
                F.count_if("flow_break").alias("flow_breaks"),
                _last_in_order(order, nb, "nb"),
                F.min(nb).alias("min_balance"), F.max(nb).alias("max_balance")))
    return agg.select(
        "userId", "first_ts", "last_ts", "events", "overdraft_events", "overdraft_crossings",
        "mismatches", "flow_breaks", F.col("_last_nb")["nb"].alias("last_balance"),
        "min_balance", "max_balance",
        is_true(F.col("_last_nb")["nb"] < 0).alias("final_overdraft"))


def user_last_balance(ledger: DataFrame) -> DataFrame:
    """Each user's closing balance of its last row in canonical order, with that row's wallet and time."""
    nb = nan_to_null("newBalance")
    order = (*CANONICAL_ORDER[1:], *TIE_BREAK)
    last = (ledger.where(F.col("userId").isNotNull())
            .groupBy("userId").agg(_last_in_order(order, nb, "nb")))
    return last.select("userId", F.col("_last_nb")["walletId"].alias("walletId"),
                       F.col("_last_nb")["ts"].alias("ts"),
                       F.col("_last_nb")["nb"].alias("last_balance"))


def users_ending_overdrawn(summary: DataFrame) -> DataFrame:
    return summary.where("final_overdraft").select("userId", "last_balance", "min_balance")


def wallet_summary(audited: DataFrame) -> DataFrame:
    """One row per (userId, walletId) pair: activity, issues and balances."""
    nb = nan_to_null("newBalance")
    order = (*WALLET_ORDER, *TIE_BREAK)
    agg = (audited.where(F.col("userId").isNotNull() & F.col("walletId").isNotNull())
           .groupBy("userId", "walletId")
           .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                F.count(F.lit(1)).alias("events"),
                F.count_if("overdraft_after").alias("overdraft_events"),
                F.count_if("mismatch").alias("mismatches"),
                F.count_if("flow_break").alias("flow_breaks"),
                _last_in_order(order, nb, "nb"),
                F.min(nb).alias("min_balance"), F.max(nb).alias("max_balance")))
    return agg.select("userId", "walletId", "first_ts", "last_ts", "events", "overdraft_events",
                      "mismatches", "flow_breaks", F.col("_last_nb")["nb"].alias("last_balance"),
                      "min_balance", "max_balance")


def canonical_order() -> list[Column]:
    return asc_last(*CANONICAL_ORDER) + [F.col(c).asc() for c in TIE_BREAK]


def audit_sample(audited: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """The first ``rows`` audited rows in canonical order, numbered from 1.

    Planned as a distributed top-k (each task keeps its best ``rows``), so only
    ``rows`` rows per task ever meet; the numbering runs over those few rows.
    """
    top = audited.orderBy(*canonical_order()).limit(rows)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*canonical_order()))
                              .cast("long"))
    return numbered.select("row_no", *audited.columns)


def top_overdrawn_users(summary: DataFrame, top: int = 20) -> DataFrame:
    """Users with the deepest lowest balance below zero, deepest first."""
    order = [F.col("min_balance").asc(), F.col("userId").asc()]
    best = summary.where(F.col("min_balance") < 0).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                       "userId", "min_balance", "overdraft_events", "final_overdraft")


def top_overdraft_wallets(audited: DataFrame, top: int = 20) -> DataFrame:
    """Wallets with the most overdrawn events, most first."""
    counts = (audited.where(F.col("overdraft_after") & F.col("userId").isNotNull()
                            & F.col("walletId").isNotNull())
              .groupBy("userId", "walletId").agg(F.count(F.lit(1)).alias("overdrafts")))
    order = [F.col("overdrafts").desc(), F.col("userId").asc(), F.col("walletId").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                       "userId", "walletId", "overdrafts")


def issue_pivot(audited: DataFrame) -> DataFrame:
    """Counts of events and issues by UTC day, action and transaction type, with all subtotals.

    A dimension that a row sums over is null and marked by ``day_total``,
    ``action_total`` or ``type_total``, so a subtotal differs from rows where the
    value itself is null. The ledger is first reduced to one row per combination
    with user and wallet, and only that is expanded into the eight groupings.
    """
    flags = {"overdrafts": F.col("overdraft_after"), "mismatches": F.col("mismatch"), "flow_breaks": F.col("flow_break"),
             "anomalies": F.col("delta_anomaly"), "red_flags": any_issue()}
    dims = {"day": "day_total", "action": "action_total", "transactionAction": "type_total"}
    base = (audited.withColumn("day", utc_day("ts")).groupBy(*dims, "userId", "walletId")
            .agg(F.count("*").alias("events"), F.sum(nan_to_null("amount")).alias("amount_total"),
                 *[F.count_if(flag).alias(name) for name, flag in flags.items()]))
    counted = base.cube(*dims).agg(
        *[(F.grouping(dim) == 1).alias(total) for dim, total in dims.items()], F.sum("events").alias("events"),
        F.count_distinct("userId").alias("users"), F.count_distinct("walletId").alias("wallets"),
        F.sum("amount_total").alias("amount_total"), *[F.sum(name).alias(name) for name in flags])
    return counted.select(*dims.values(), *dims, "events", "users", "wallets", "amount_total", *flags)
