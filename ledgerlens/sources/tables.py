"""Reading the audit's input tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Columns are selected by the
jobs themselves, so Parquet scans read only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Log lines that one task sorts: some 50 MB of them.
TASK_LINES = 1 << 18


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def balance_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Balance events already extracted by an upstream loader."""
    return read_table(spark, folder, "balance_ledger")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines: file, file_modified, line_no, line."""
    return read_table(spark, folder, "log_lines")


def line_tasks(lines: DataFrame) -> int:
    """How many tasks share the sorting of a stored table of log lines: at most ``spark.sql.shuffle.partitions``.

    Adaptive execution merges partitions by their packed size, and log lines take
    about ten times as much when unpacked. A stated number is left as it is.
    """
    spark = lines.sparkSession
    wanted = max(spark.sparkContext.defaultParallelism, lines.count() // TASK_LINES + 1)
    return min(wanted, int(spark.conf.get("spark.sql.shuffle.partitions")))


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """A binary listing of landed log files: path, modificationTime, length, content."""
    return read_table(spark, folder, "log_files")
