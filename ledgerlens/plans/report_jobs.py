"""The whole audit job: input to the seven report tables.

Three entry kinds share one writer: a ledger table, raw log lines, and a
folder (or zip archive) of raw gzip logs. Each returns the per-user summary it
wrote. The ``(spark, folder)`` forms read the sample tables of a folder and
write to a fresh folder under the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.checks import audit
from ledgerlens.plans import report
from ledgerlens.plans.file_jobs import ledger_from_folder
from ledgerlens.plans.log_jobs import stored_ledger_of
from ledgerlens.session import stored, work_dir
from ledgerlens.sources import logfiles
from ledgerlens.sources.tables import balance_ledger, log_lines


def audit_ledger_to(ledger: DataFrame, out_dir: str) -> DataFrame:
    """Audit a ledger table and write the report to ``out_dir``; returns the summary."""
    report.write_report(audit(ledger), out_dir)
    return report.summary_rows(ledger.sparkSession, out_dir)


def audit_lines_to(lines: DataFrame, out_dir: str) -> DataFrame:
    """Assemble blocks from raw log lines, extract and audit the ledger, write the report."""
    return audit_ledger_to(stored_ledger_of(lines), out_dir)


def audit_listing_to(listing: DataFrame, out_dir: str) -> DataFrame:
    """Audit a binary listing of raw log files (gzip or zip) and write the report."""
    return audit_lines_to(logfiles.lines_from_listing(listing), out_dir)


def audit_log_folder(spark: SparkSession, location: str, out_dir: str) -> DataFrame:
    """Audit a folder of gzip logs, or a zip archive of one, into ``out_dir``.

    Raises ``MissingInputError`` for a missing input and ``NoLogFilesError``
    when it holds no ``.gz`` file.
    """
    return audit_ledger_to(stored(ledger_from_folder(spark, location), "ledger"), out_dir)


def audit_report_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the balance ledger table and write the seven report tables."""
    return audit_ledger_to(balance_ledger(spark, folder), work_dir(spark, "report"))


def audit_report_from_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines to the seven report tables, returning the per-user summary."""
    return audit_lines_to(log_lines(spark, folder), work_dir(spark, "report"))


def audit_report_from_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed raw log files (gzip and zip) to the seven report tables."""
    return audit_listing_to(logfiles.landed_files(spark, folder), work_dir(spark, "report"))


def report_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The report tables a ledger audit run wrote, with their row counts."""
    out_dir = work_dir(spark, "report")
    audit_ledger_to(balance_ledger(spark, folder), out_dir)
    return report.read_manifest(spark, out_dir)
