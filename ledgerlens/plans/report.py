"""The audit report: seven tables written from one audited ledger.

The audited ledger is written once to a fresh working folder under the
cluster's checkpoint folder and read back, so the seven outputs share one
computation and a lost executor recomputes from stored data rather than from
the raw logs.

Each run writes to a folder of its own inside the report's folder. When all
tables and the manifest (names, row counts, descriptions) are complete, one row
appended to the table ``published`` makes them the current report. A run that
stops midway is never visible, and starting again needs no cleanup. Folders of
earlier runs stay until whoever owns the report's folder deletes them.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import from_zoneless_utc, zoneless_utc
from ledgerlens.operators import summary as S
from ledgerlens.session import stored

log = logging.getLogger(__name__)

TABLE_DESCRIPTIONS = {
    "PerUserSummary": "One row per user: activity span, event count, issue counts and balances.",
    "RedFlags": "Every audited row with at least one issue: overdraft, mismatch, flow break or outlier.",
    "OverdraftEvents": "Audited rows whose closing balance is below zero.",
    "MismatchEvents": "Audited rows whose balance change differs from the amount in magnitude.",
    "FlowBreaks": "Audited rows whose closing balance differs from the wallet's next opening balance.",
    "Anomalies": "Audited rows whose balance change lies over three deviations from the user's mean.",
    "SampleRaw": "The first 200 audited rows in canonical order (user, wallet, time, request id).",
}
REPORT_TABLES = tuple(TABLE_DESCRIPTIONS)

COLUMN_DESCRIPTIONS = {
    "row_no": "Position in canonical order, from 1.",
    "requestId": "Request id of the log block that recorded the event.",
    "file": "Log file the block came from.",
    "block_no": "Number of the block within its file.",
    "start_ts": "Start time of the block as written in the log.",
    "ts": "Start time of the block, UTC.",
    "paymentBalance": "Balance recorded at payment.",
    "updatePaymentBalance": "Whether the payment balance was updated, as logged.",
    "oldBalance": "Wallet balance before the event.",
    "newBalance": "Wallet balance after the event.",
    "amount": "Amount of the event.",
    "action": "Logged action, such as debit or credit.",
    "transactionAction": "Kind of transaction, such as payment or topup.",
    "walletId": "Wallet identifier.",
    "userId": "User identifier.",
    "email": "User e-mail address as logged.",
    "id": "Business transaction id.",
    "delta": "newBalance minus oldBalance.",
    "amount_sign": "+1 when the amount acts as a credit, -1 as a debit.",
    "expected_delta": "amount times amount_sign.",
    "mismatch": "The balance change differs from the amount by more than 1e-6.",
    "overdraft_before": "The opening balance is below zero.",
    "overdraft_after": "The closing balance is below zero.",
    "overdraft_cross": "Overdrawn after the event but not before it.",
    "next_old": "Opening balance of the wallet's next event.",
    "flow_break": "The closing balance differs from the next opening balance.",
    "delta_anomaly": "The balance change is a three-sigma outlier for the user.",
    "first_ts": "Earliest event time, UTC.",
    "last_ts": "Latest event time, UTC.",
    "events": "Number of events.",
    "overdraft_events": "Events leaving a wallet below zero.",
    "overdraft_crossings": "Events taking a wallet from non-negative or unknown to below zero.",
    "mismatches": "Events whose balance change differs from the amount.",
    "flow_breaks": "Events whose closing balance does not carry to the next event.",
    "last_balance": "Closing balance of the last event in canonical order.",
    "min_balance": "Lowest closing balance.",
    "max_balance": "Highest closing balance.",
    "final_overdraft": "The last balance is below zero.",
}

_TIME_COLUMNS = ("ts", "first_ts", "last_ts")


@dataclass
class ReportRun:
    """Where a report run wrote its tables and what it found."""

    run_dir: str
    parsed_blocks: int
    rows: dict[str, int]


def _describe(df: DataFrame) -> DataFrame:
    """Zoneless UTC report times and a description on every column."""
    cols: list[Column] = []
    for name in df.columns:
        c = zoneless_utc(name) if name in _TIME_COLUMNS else F.col(name)
        cols.append(c.alias(name, metadata={"comment": COLUMN_DESCRIPTIONS.get(name, name)}))
    return df.select(*cols)


def _tables(audited: DataFrame) -> dict[str, DataFrame]:
    return {
        "PerUserSummary": S.user_summary(audited),
        "RedFlags": S.red_flags(audited),
        "OverdraftEvents": S.overdraft_events(audited),
        "MismatchEvents": S.mismatch_events(audited),
        "FlowBreaks": S.flow_break_events(audited),
        "Anomalies": S.anomaly_events(audited),
        "SampleRaw": S.audit_sample(audited),
    }


def write_tables(audited: DataFrame, out_dir: str, tables: tuple[str, ...] = REPORT_TABLES) -> ReportRun:
    """Write report tables of an audited ledger to a new run folder, which readers do not see yet."""
    spark = audited.sparkSession
    run_dir = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}"
    rows_once = stored(audited, "audited")
    blocks = rows_once.count()
    log.info("parsed blocks: %d", blocks)

    built = _tables(rows_once)

    def write_one(name: str) -> int:
        _describe(built[name]).write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}").count()

    # The tables are independent jobs over the stored ledger; submitting them
    # together lets the scheduler fill slots a single small job leaves idle.
    with ThreadPoolExecutor(max_workers=len(tables) or 1) as pool:
        counts = list(pool.map(write_one, tables))
    return ReportRun(run_dir, blocks, dict(zip(tables, counts)))


def write_report(audited: DataFrame, out_dir: str) -> ReportRun:
    """Write all report tables of an audited ledger, then publish them together.

    Every table is written even when empty, with its fixed columns. Until the
    last one is complete, readers of ``out_dir`` see the report before.
    """
    spark = audited.sparkSession
    run = write_tables(audited, out_dir)
    manifest = spark.createDataFrame(
        [(n, rows, TABLE_DESCRIPTIONS[n]) for n, rows in run.rows.items()],
        T.StructType([T.StructField("table", T.StringType()), T.StructField("rows", T.LongType()),
                      T.StructField("description", T.StringType())]))
    manifest.coalesce(1).write.parquet(f"{run.run_dir}/manifest")
    published = spark.createDataFrame([(run.run_dir.rsplit("/", 1)[1], time.time_ns(), run.parsed_blocks)],
                                      "run string, published_ns bigint, parsed_blocks bigint")
    published.coalesce(1).write.mode("append").parquet(f"{out_dir.rstrip('/')}/published")
    return run


def read_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table of the newest published report in ``out_dir``."""
    root = out_dir.rstrip("/")
    newest = spark.read.parquet(f"{root}/published").agg(F.max_by("run", "published_ns")).first()[0]
    return spark.read.parquet(f"{root}/{newest}/{table}")


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, out_dir, "manifest")


def summary_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written per-user summary, with its times as UTC instants again."""
    df = read_table(spark, out_dir, "PerUserSummary")
    return df.select(*[
        from_zoneless_utc(c).alias(c) if c in _TIME_COLUMNS else F.col(c)
        for c in df.columns])
