"""Streaming and incremental jobs over the sample tables.

Each ``(spark, folder)`` job reads a table of the folder as a file stream,
keeps its output and checkpoint in a fresh folder under the cluster's
checkpoint folder, runs until the input is processed, and returns the result
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import work_dir
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming import ledger_streams as LS
from ledgerlens.streaming.account_clusters import run_linked_accounts


def _ledger_stream(spark: SparkSession, folder: str) -> DataFrame:
    return LS.table_stream(spark, table_path(folder, "balance_ledger"))


def stream_overdraft_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """An alert for each ledger row that leaves a wallet overdrawn, as rows arrive."""
    root = work_dir(spark, "overdraft-alerts")
    return LS.run_overdraft_alerts(_ledger_stream(spark, folder), f"{root}/alerts", f"{root}/checkpoint")


def stream_wallet_current_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each wallet's latest known balance, kept current as ledger rows stream in."""
    root = work_dir(spark, "wallet-balance")
    return LS.run_wallet_current_balance(_ledger_stream(spark, folder), f"{root}/balances",
                                         f"{root}/checkpoint")


def stream_hourly_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and overdrafts per hour, and whether the event-time watermark has closed the hour."""
    root = work_dir(spark, "hourly-flags")
    return LS.run_hourly_flag_counts(_ledger_stream(spark, folder), f"{root}/counts",
                                     f"{root}/checkpoint")


def stream_red_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The red-flag table kept current as ledger rows arrive, revising earlier verdicts."""
    root = work_dir(spark, "red-flags")
    _, flags, _ = LS.run_revised_audit(_ledger_stream(spark, folder), f"{root}/state",
                                       f"{root}/checkpoint")
    return flags


def stream_user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-user summary kept current as ledger rows arrive."""
    root = work_dir(spark, "user-summary")
    _, _, summary = LS.run_revised_audit(_ledger_stream(spark, folder), f"{root}/state",
                                         f"{root}/checkpoint")
    return summary


def stream_ledger_from_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger extracted continuously as raw log files land (here: the rows of log_files)."""
    root = work_dir(spark, "ledger-from-files")
    listing = LS.table_stream(spark, table_path(folder, "log_files"))
    return LS.run_ledger_from_files(listing, f"{root}/ledger", f"{root}/checkpoint")


def stream_ledger_from_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger extracted continuously as log lines arrive, resuming after stops."""
    root = work_dir(spark, "ledger-from-lines")
    lines = LS.table_stream(spark, table_path(folder, "log_lines"))
    return LS.run_ledger_from_lines(lines, f"{root}/ledger", f"{root}/state", f"{root}/checkpoint")


def stream_linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Linked-account clusters kept current as ledger rows bring new wallets and e-mail addresses."""
    root = work_dir(spark, "linked-accounts")
    return run_linked_accounts(_ledger_stream(spark, folder), f"{root}/state", f"{root}/checkpoint")
