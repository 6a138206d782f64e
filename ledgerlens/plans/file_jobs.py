"""Jobs over landed raw log files (a binary file listing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.block_quality import damaged_files
from ledgerlens.plans.log_jobs import ledger_of
from ledgerlens.session import stored
from ledgerlens.sources import logfiles
from ledgerlens.sources.log_folders import read_log_lines
from ledgerlens.sources.tables import line_tasks, log_files


def log_lines_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log files, gzip or zipped, read into numbered text lines."""
    return logfiles.lines_from_listing(log_files(spark, folder))


def ledger_from_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """The typed balance ledger extracted from raw gzip log files and zip archives."""
    return ledger_of(logfiles.lines_from_listing(logfiles.landed_files(spark, folder)))


def ledger_from_folder(spark: SparkSession, location: str) -> DataFrame:
    """The typed balance ledger of a folder of gzip logs, or of one zip archive of a whole export, whatever its size.

    A log file is decoded by one task, however long it is. Its lines are stored
    first, so that later steps share them out evenly.
    """
    lines = stored(read_log_lines(spark, location), "log-lines")
    return ledger_of(lines, tasks=line_tasks(lines))


def log_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw log file with its kind, readability and line count."""
    return logfiles.file_inventory(log_files(spark, folder))


def zip_archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """The members of every zip archive among the landed files, and which are read as logs."""
    return logfiles.zip_members(log_files(spark, folder))


def damaged_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Damaged log files with what was recovered before the damage, so that they can be delivered again."""
    return damaged_files(stored(logfiles.recovered_lines(log_files(spark, folder)), "recovered-lines"))
