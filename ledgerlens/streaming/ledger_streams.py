"""Structured Streaming jobs over an arriving ledger and arriving log files.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, runs until the available input is processed, and can be restarted
from its checkpoint with no row lost or counted twice:

* alerts and extracted ledgers are appended through sinks that commit once
  per micro-batch (the file sink's log, or a per-batch folder rewritten
  whole when a batch is re-run);
* a wallet's latest balance is a streaming aggregation whose state lives in
  the checkpoint; each batch appends the wallets it changed;
* blocks still open and the number of blocks per log file are state of that
  file; each batch appends it for the files it touched;
* red flags and user summaries depend on later rows (a wallet's next opening
  balance, a user's statistics). Users are dealt out to buckets. Each batch is
  added to a history, and the buckets of its users are audited again from
  their history and replaced; all other buckets stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.columns import is_true, nan_to_null
from ledgerlens.operators import summary as S
from ledgerlens.operators.blocks import assemble_blocks, tag_lines
from ledgerlens.operators.checks import audit
from ledgerlens.operators.fields import ledger_from_blocks
from ledgerlens.plans.log_jobs import ledger_of
from ledgerlens.schema import LOG_LEDGER_COLUMNS, LOG_LEDGER_SCHEMA, USER_SUMMARY_COLUMNS
from ledgerlens.session import stored
from ledgerlens.sources.logfiles import lines_from_listing
from ledgerlens.streaming.tables import BatchHistory, BucketedTable, read_if_present


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")
    return query


def table_stream(spark: SparkSession, path: str, max_files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files, whether it is one file or a folder of parts.

    Spark streams a plain path only if it is a folder, but a pattern may match
    a file as well, so the path is given as a pattern that matches it alone.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


# --- append-only outputs -----------------------------------------------------

def overdraft_alerts(rows: DataFrame) -> DataFrame:
    """One alert per row that leaves a wallet below zero."""
    new = nan_to_null("newBalance")
    return (rows.where(new < 0)
            .select("requestId", "file", "block_no", "userId", "walletId", "ts", "oldBalance",
                    "newBalance", (~is_true(nan_to_null("oldBalance") < 0)).alias("crossing")))


def run_overdraft_alerts(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Append overdraft alerts to a Parquet table as ledger rows arrive."""
    query = (overdraft_alerts(stream).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start(out_dir))
    run_to_end(query)
    return stream.sparkSession.read.parquet(out_dir)


def run_ledger_from_files(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Append the ledger of each newly landed log file (a binary listing stream).

    Every file arrives whole in one batch, so a batch's blocks are complete.
    Damaged files yield what can be read and never stop the stream.
    """
    spark = stream.sparkSession
    history = BatchHistory(spark, out_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        history.write(ledger_of(lines_from_listing(batch)), batch_id)

    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return _read_ledger(spark, out_dir)


def _read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All rows appended so far; without any batch yet, an empty ledger."""
    rows = read_if_present(spark, root)
    return spark.createDataFrame([], LOG_LEDGER_SCHEMA) if rows is None else rows.drop("batch")


# --- aggregations kept in streaming state -------------------------------------

def run_wallet_current_balance(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Keep each wallet's latest known balance as rows arrive, late rows included.

    The latest row is the greatest (ts, requestId, newBalance) among rows with
    a time and a balance, so a late row never replaces a later balance.
    """
    spark = stream.sparkSession
    nb = nan_to_null("newBalance")
    latest = F.max(F.when(F.col("ts").isNotNull() & nb.isNotNull(),
                          F.struct(F.col("ts"), F.col("requestId"), nb.alias("nb"))))
    agg = (stream.where(F.col("userId").isNotNull() & F.col("walletId").isNotNull())
           .groupBy("userId", "walletId")
           .agg(F.count(F.lit(1)).alias("events"), latest.alias("_latest")))
    changes = BatchHistory(spark, out_dir, "userId string, walletId string, events bigint, "
                           "balance double, as_of timestamp, requestId string, overdrawn boolean")

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select("userId", "walletId", "events",
                              F.col("_latest.nb").alias("balance"), F.col("_latest.ts").alias("as_of"),
                              F.col("_latest.requestId").alias("requestId"),
                              is_true(F.col("_latest.nb") < 0).alias("overdrawn"))
        changes.write(rows, batch_id)

    query = (agg.writeStream.outputMode("update").foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return changes.newest(["userId", "walletId"]).drop("batch")


def run_hourly_flag_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                           lateness: str = "2 days") -> DataFrame:
    """Events and overdrafts per UTC hour, however late their rows arrive.

    An hour is ``closed`` once events ``lateness`` after its end have been
    seen. A row that comes still later is counted too, so a closed hour can
    change; readers that need final figures choose a longer ``lateness``.
    State is one row per hour.
    """
    counts = (stream.where(F.col("ts").isNotNull())
              .groupBy(F.window("ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_if(nan_to_null("newBalance") < 0).alias("overdrafts"),
                   F.max("ts").alias("latest"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "events", "overdrafts", "latest"))
    changes = BatchHistory(stream.sparkSession, out_dir, "window_start timestamp, window_end timestamp, "
                           "events bigint, overdrafts bigint, latest timestamp")

    query = (counts.writeStream.outputMode("update").foreachBatch(lambda rows, batch_id: changes.write(rows, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    hours = changes.newest(["window_start"]).drop("batch")
    watermark = F.lit(hours.agg(F.max("latest")).first()[0]).cast("timestamp") - F.expr(f"INTERVAL {lateness}")
    return hours.drop("latest").withColumn("closed", is_true(F.col("window_end") <= watermark))


# --- results that later rows revise ------------------------------------------

def run_revised_audit(stream: DataFrame, state_dir: str, checkpoint: str,
                      buckets: int = 256) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep the audited ledger, red flags and user summary current as rows arrive, and return them.

    All checks of a row need only rows of the same user, so the users' rows are
    kept in ``buckets`` buckets, and rows without a user in those of their
    request ids. The more buckets, the fewer rows a small batch reads and writes
    again. Their number must stay the same for a ``state_dir``. While a batch is
    written, a reader may find its buckets old, new or missing.
    """
    spark = stream.sparkSession
    history = BatchHistory(spark, f"{state_dir}/history")
    audited, flags, summary = (BucketedTable(spark, f"{state_dir}/{name}")
                               for name in ("audited", "red_flags", "user_summary"))
    bucket = F.pmod(F.xxhash64(F.coalesce("userId", "requestId")), F.lit(buckets)).cast("int")
    user_bucket = F.pmod(F.xxhash64("userId"), F.lit(buckets)).cast("int")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        touched = [r.bucket for r in batch.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return
        history.write(batch.withColumn("bucket", bucket), batch_id, "bucket")
        again = history.before(batch_id + 1).where(F.col("bucket").isin(touched)).select(*batch.columns)
        audited.replace(audit(again).withColumn("bucket", bucket), touched)
        current = audited.read(touched)
        flags.replace(S.red_flags(current.drop("bucket")).withColumn("bucket", bucket), touched)
        summary.replace(S.user_summary(current).select(*USER_SUMMARY_COLUMNS).withColumn("bucket", user_bucket), touched)

    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    if read_if_present(spark, audited.root) is None:
        nothing = audit(spark.createDataFrame([], stream.schema))
        return nothing, S.red_flags(nothing), S.user_summary(nothing)
    return tuple(table.read().drop("bucket") for table in (audited, flags, summary))


# --- blocks of arriving log lines ---------------------------------------------

_LINES_SCHEMA = "file string, file_modified timestamp, line_no bigint, line string"
_FILES_SCHEMA = "file string, blocks_before bigint, last_modified timestamp, open boolean"


def _close_blocks(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows of the given lines' closed blocks, and the lines of blocks still open.

    ``lines`` hold, per file, the lines of its open block (if any) followed by
    new lines, so block numbers count from the open block and are shifted by
    the file's earlier blocks. A block is closed by its own END line, by a
    later START line, or, where its file is ``complete``, by the end of the file.

    The blocks are written once, those without END with their lines, so that the
    lines are shuffled only once.
    """
    blocks = assemble_blocks(tag_lines(lines)).withColumn("open_lines", F.when(~F.col("closed"), F.col("lines")))
    rows = stored(ledger_from_blocks(blocks), "arrived-blocks")
    last = rows.groupBy("file").agg(F.max("block_no").alias("_last"))
    ends = stored(files.select("file", "blocks_before", "complete").join(last, "file"), "last-blocks")
    marked = rows.join(ends, "file")
    done = F.col("open_lines").isNull() | (F.col("block_no") < F.col("_last")) | F.col("complete")
    closed = marked.where(done).withColumn("block_no", F.col("block_no") + F.col("blocks_before"))
    open_lines = marked.where(~done).select("file", "file_modified", F.inline("open_lines"))
    return closed, open_lines.withColumnRenamed("s", "line")


def run_ledger_from_lines(stream: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                          completion_delay: str = "1 day", finish: bool = True) -> DataFrame:
    """Extract the ledger continuously as log lines arrive.

    Only closed blocks are appended. The state of a file is the number of
    blocks already emitted and the lines of its open block; a batch reads and
    writes it only for files that got lines or became complete. A file is
    complete once lines of files modified ``completion_delay`` later have
    arrived. With ``finish`` every file counts as complete when the available
    input is processed, so open blocks are emitted too; the next batch takes
    that back where more lines follow.
    """
    spark = stream.sparkSession
    sink = BatchHistory(spark, out_dir)
    pending = BatchHistory(spark, f"{state_dir}/pending", _LINES_SCHEMA)
    files = BatchHistory(spark, f"{state_dir}/files", _FILES_SCHEMA)

    def step(lines: DataFrame, batch_id: int, all_complete: bool) -> None:
        known = files.newest(["file"], batch_id)
        newest = (known.select("last_modified").union(lines.select("file_modified"))
                  .agg(F.max("last_modified").alias("at")).first().at)
        complete = F.lit(all_complete) | is_true(
            F.col("last_modified") < F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {completion_delay}"))
        arrived = lines.groupBy("file").agg(F.max("file_modified").alias("modified"))
        touched = stored(
            known.join(arrived, "file", "full")
            .select("file", F.coalesce("blocks_before", F.lit(0).cast("long")).alias("blocks_before"),
                    F.greatest("last_modified", "modified").alias("last_modified"),
                    is_true(F.col("open")).alias("open"), "batch", F.col("modified").isNotNull().alias("arrived"))
            .withColumn("complete", complete)
            .where(F.col("arrived") | (F.col("open") & F.col("complete"))), "touched-files")
        waiting = pending.before(batch_id).join(touched.where("open").select("file", "batch"), ["file", "batch"], "left_semi")
        closed, still_open = _close_blocks(waiting.drop("batch").unionByName(lines), touched)
        sink.write(closed.select(*LOG_LEDGER_COLUMNS), batch_id)
        pending.write(still_open, batch_id)
        emitted = (spark.read.parquet(f"{sink.root}/batch={batch_id}")
                   .groupBy("file").agg(F.count("*").alias("emitted")))
        opened = (spark.read.parquet(f"{pending.root}/batch={batch_id}")
                  .select("file", F.lit(True).alias("still_open")).distinct())
        files.write(touched.join(emitted, "file", "left").join(opened, "file", "left").select(
            "file", (F.col("blocks_before") + F.coalesce("emitted", F.lit(0))).alias("blocks_before"),
            "last_modified", is_true(F.col("still_open")).alias("open")), batch_id)

    columns = [c.split()[0] for c in _LINES_SCHEMA.split(", ")]
    query = (stream.writeStream.foreachBatch(lambda batch, i: step(batch.select(*columns), i, False))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    if finish:
        state = files.newest(["file"]).agg(F.max("batch").alias("last"), F.bool_or("open").alias("open")).first()
        if state.open:
            step(spark.createDataFrame([], _LINES_SCHEMA), state.last + 1, True)
    return _read_ledger(spark, out_dir)
