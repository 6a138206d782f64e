"""Diagnostics of request-block assembly: unclosed blocks, stray END lines,
per-file statistics, oversized and late blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.blocks import tag_lines


def unclosed_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks that never reach their own END line, and what ended them.

    ``closed_by`` is 'start' when a later START line of the file ended the
    block and 'end_of_file' when the file ended first.
    """
    last_block = blocks.groupBy("file").agg(F.max("block_no").alias("_last_block"))
    return (blocks.where(~F.col("closed"))
            .join(last_block, "file", "left")
            .select("file", "block_no", "requestId", "n_lines",
                    F.when(F.col("block_no") < F.col("_last_block"), F.lit("start"))
                    .otherwise(F.lit("end_of_file")).alias("closed_by")))


def foreign_end_lines(tagged: DataFrame, blocks: DataFrame) -> DataFrame:
    """END lines of other requests that lie inside an open block (they stay block text)."""
    ends = (tagged.where((F.col("block_no") > 0) & F.col("end_id").isNotNull()
                         & (F.col("end_id") != F.col("requestId")))
            .select("file", "line_no", "block_no", "requestId", "end_id"))
    spans = blocks.select("file", "block_no", "last_line_no")
    return (ends.join(spans, ["file", "block_no"])
            .where(F.col("line_no") <= F.col("last_line_no"))
            .select("file", "line_no", "block_no", "requestId", "end_id"))


def file_block_stats(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per file: lines, blocks, unclosed blocks, lines outside any block, distinct request ids."""
    per_file = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    per_block = (blocks.groupBy("file")
                 .agg(F.count(F.lit(1)).alias("blocks"),
                      F.count_if(~F.col("closed")).alias("unclosed_blocks"),
                      F.sum("n_lines").alias("_in_blocks"),
                      F.count_distinct("requestId").alias("request_ids")))
    return (per_file.join(per_block, "file", "left")
            .select("file", "lines",
                    F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks"),
                    F.coalesce("unclosed_blocks", F.lit(0)).cast("long").alias("unclosed_blocks"),
                    (F.col("lines") - F.coalesce("_in_blocks", F.lit(0))).cast("long")
                    .alias("outside_lines"),
                    F.coalesce("request_ids", F.lit(0)).cast("long").alias("request_ids")))


def oversized_blocks(blocks: DataFrame, n: int = 40) -> DataFrame:
    """Blocks with more than ``n`` lines, such as stack traces or missing END lines."""
    return (blocks.where(F.col("n_lines") > n)
            .select("file", "block_no", "requestId", "n_lines",
                    "chars"))


def late_blocks(ledger_with_arrival: DataFrame, hours: float = 36.0) -> DataFrame:
    """Blocks whose file arrived more than ``hours`` after the block's start time."""
    lateness = (F.unix_micros("file_modified") - F.unix_micros("ts")) / F.lit(3.6e9)
    return (ledger_with_arrival.where(F.col("ts").isNotNull())
            .select("file", "block_no", "requestId", "ts", "file_modified",
                    lateness.alias("lateness_hours"))
            .where(F.col("lateness_hours") > hours))


def damaged_files(recovered: DataFrame) -> DataFrame:
    """Per damaged file: lines and closed request blocks before the damage, and the request that was cut off.

    Takes the rows of ``recovered_lines``. A block is closed by its own END line or
    by the next START line, so only a file's last block can be cut.
    """
    blocks = (tag_lines(recovered.where("line_no > 0")).where("block_no > 0").groupBy("file", "block_no")
              .agg(F.max("requestId").alias("requestId"), F.coalesce(F.max(F.col("end_id") == F.col("requestId")), F.lit(False)).alias("ended"))
              .groupBy("file").agg(F.count("*").alias("all"), F.max(F.struct("block_no", "requestId", "ended")).alias("last")))
    cut = ~F.col("last.ended")
    return (recovered.groupBy("file").agg(F.first("damage").alias("damage"), F.max("line_no").alias("lines"))
            .join(blocks, "file", "left")
            .select("file", "damage", "lines", F.coalesce(F.col("all") - cut.cast("long"), F.lit(0)).cast("long").alias("blocks"),
                    F.when(cut, F.col("last.requestId")).alias("cut_request_id")))
