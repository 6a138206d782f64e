"""Cutting log lines into request blocks.

A request block starts at a START marker line and runs to the first END marker
line carrying the same request id (inclusive), or up to the next START line, or
to the end of its file. Lines outside blocks are dropped, and a block never
continues into another file.

Block numbers are a running count of START lines per file, which is an ordered
scan. To keep a very large file from landing in a single task, each file is cut
into chunks of consecutive line numbers (at most ``chunk_lines`` lines each, since line
numbers are unique within a file). Lines at the head of a chunk that continue a block
are moved to the chunk in which that block starts, so every block lies in one
chunk and one shuffle of the lines serves both the scan and the assembly. What
that takes (the number of START lines before a chunk, the block still open and
whether its END has passed) comes from a small table with one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import patterns as P
from ledgerlens.functions.columns import capture, strip_line

# Lines per scan chunk. Large enough that chunk edges are rare, small enough
# that a task can sort several of them in memory.
DEFAULT_CHUNK_LINES = 1 << 17


def _mark(lines: DataFrame) -> DataFrame:
    """Stripped lines with the request id of START lines and of other END lines."""
    keep = ["file", "line_no"] + (["file_modified"] if "file_modified" in lines.columns else [])
    return (lines
            .select(*keep, strip_line("line").alias("s"))
            # The cheap substring tests skip the regular expressions on most lines.
            .withColumn("start_id", F.when(F.col("s").contains("START RequestId:"),
                                           capture("s", P.START_MARKER)))
            .withColumn("end_id", F.when(F.col("start_id").isNull()
                                         & F.col("s").contains("END RequestId:"),
                                         capture("s", P.END_MARKER))))


def _carried(marked: DataFrame) -> DataFrame:
    """What each chunk takes over from those before it; chunks without a START line before them have no row.

    ``starts_before`` counts earlier START lines, ``id_before`` is the id of the last of
    them and ``ended_before`` tells whether its block has ended. ``home`` is the
    chunk of that START line, ``home_starts`` counts the START lines before ``home``, and
    ``first_start`` is the chunk's own first START line.

    Lines are counted by request id before anything is shuffled, so only one narrow
    row for each id of a chunk is.
    """
    by_id = marked.groupBy("file", "chunk", F.coalesce("start_id", "end_id").alias("id")).agg(
        F.count("start_id").alias("starts"),
        F.min(F.when(F.col("start_id").isNotNull(), F.col("line_no"))).alias("first_start"),
        F.max(F.when(F.col("start_id").isNotNull(), F.col("line_no"))).alias("started"),
        F.max(F.when(F.col("end_id").isNotNull(), F.col("line_no"))).alias("ended"))
    opens = F.col("started").isNotNull()
    chunks = by_id.groupBy("file", "chunk").agg(
        F.sum("starts").alias("starts"), F.min("first_start").alias("first_start"),
        F.max(F.when(opens, F.struct("started", "id", F.coalesce(F.col("ended") > F.col("started"), F.lit(False)).alias("ended"))))
        .alias("last"),
        F.collect_list(F.when(~opens, F.col("id"))).alias("ends"))
    before = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    id_before = F.last("last.id", ignorenulls=True).over(before)
    ends_open_block = (F.when(F.col("last").isNotNull(), F.col("last.ended"))
                       .when(F.array_contains("ends", F.col("id_before")), F.lit(True)))
    home = F.when(F.col("last").isNotNull(), F.struct("chunk", F.coalesce("starts_before", F.lit(0)).alias("starts")))
    return (chunks.withColumn("id_before", id_before).withColumn("_ends", ends_open_block)
            .withColumn("starts_before", F.sum("starts").over(before))
            .withColumn("_home", F.last(home, ignorenulls=True).over(before))
            .withColumn("ended_before", F.last("_ends", ignorenulls=True).over(before))
            .where("starts_before > 0")
            .select("file", "chunk", "id_before", "starts_before", "ended_before", "first_start",
                    F.col("_home.chunk").alias("home"), F.col("_home.starts").alias("home_starts")))


def _in_home_chunks(rows: DataFrame, carried: DataFrame) -> DataFrame:
    """Rows with what their chunk takes over, those that continue a block moved to the chunk of its START line.

    The table of chunks has a row for every ``chunk_lines`` lines at most and none for
    a file's first chunk, so it is small enough for every task.
    """
    continues = ~F.col("ended_before") & (F.col("first_start").isNull() | (F.col("line_no") < F.col("first_start")))
    return (rows.join(F.broadcast(carried), ["file", "chunk"], "left")
            .withColumn("starts_before", F.coalesce(F.when(continues, F.col("home_starts")), "starts_before", F.lit(0)))
            .withColumns({"chunk": F.when(continues, F.col("home")).otherwise(F.col("chunk")),
                          "ended_before": F.when(F.col("ended_before"), F.lit(True))})
            .drop("home", "home_starts", "first_start"))


def _chunk(chunk_lines: int) -> Column:
    return F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Block number, request id and end of block for each row of :func:`_in_home_chunks`."""
    by_line = Window.partitionBy("file", "chunk").orderBy(*order)
    upto = by_line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_line.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.col("start_id").isNotNull()
    turns = F.when(starts, F.lit(False)).when(F.col("end_id") == F.col("requestId"), F.lit(True))
    return (rows
            .withColumn("block_no", F.col("starts_before") + F.count("start_id").over(upto))
            .withColumn("requestId", F.coalesce(F.last("start_id", ignorenulls=True).over(upto),
                                                F.col("id_before")))
            .withColumn("ended", ~starts & F.coalesce(F.last(turns, ignorenulls=True).over(earlier),
                                                      "ended_before", F.lit(False)))
            .drop("starts_before", "id_before", "ended_before"))


def tag_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, tasks: int | None = None) -> DataFrame:
    """Number each line's block.

    Input: ``file``, ``line_no`` and ``line`` (plus ``file_modified`` if
    present). Output adds ``s`` (the stripped line), ``start_id`` (id of a START
    line), ``end_id`` (id of an END line that is no START line), ``block_no``
    (0 before the file's first START), ``requestId`` (id of the open block),
    ``ended`` (whether the line comes after the own END line of its block) and
    ``chunk`` (all lines of a block up to its END have the same).

    Files are scanned in chunks of at most ``chunk_lines`` lines and what continues
    their last block. The chunks are dealt out to ``tasks`` tasks; without a number,
    Spark chooses one.
    """
    marked = _mark(lines).withColumn("chunk", _chunk(chunk_lines))
    rows = _in_home_chunks(marked, _carried(marked))
    return _numbered(rows.repartition(tasks, "file", "chunk") if tasks else rows, "line_no")


def block_sizes(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per block without its text: ``file``, ``block_no``, ``requestId``, ``n_lines`` and ``closed``.

    Only START and END lines are shuffled. All lines are first noted as bits, 64 line
    numbers to a row, from which the lines between two markers are counted.
    """
    marked = _mark(lines).withColumn("chunk", _chunk(chunk_lines))
    carried = _carried(marked)
    marks = (_in_home_chunks(marked.where("start_id IS NOT NULL OR end_id IS NOT NULL"), carried)
             .select("file", "chunk", "line_no", "starts_before", "ended_before", "id_before", "start_id", "end_id", F.lit(True).alias("mark")))
    place = F.col("line_no").bitwiseAND(F.lit(63)).cast("int")
    first = (F.col("line_no") - place).alias("line_no")
    bits = (_in_home_chunks(lines.select("file", "line_no", _chunk(chunk_lines).alias("chunk")), carried)
            .groupBy("file", "chunk", first)
            .agg(F.max("starts_before").alias("starts_before"), F.bool_or("ended_before").alias("ended_before"),
                 F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("bits"), F.lit(False).alias("mark")))
    by_line = Window.partitionBy("file", "chunk").orderBy("line_no", "mark")
    from_place = lambda at: F.bit_count(F.call_function("shiftrightunsigned", F.col("_bits"), at.bitwiseAND(F.lit(63)).cast("int")))
    same_row = F.shiftright("_next", 6) == F.shiftright("line_no", 6)
    own_end = F.coalesce(F.col("end_id") == F.col("requestId"), F.lit(False))
    return (_numbered(marks.unionByName(bits, allowMissingColumns=True), "line_no", "mark")
            .withColumn("_bits", F.last("bits", ignorenulls=True).over(by_line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_next", F.lead("line_no").over(by_line))
            .where((F.col("block_no") > 0) & ~F.col("ended"))
            .withColumn("n", F.when(own_end, F.lit(1)).otherwise(
                from_place(F.col("line_no")) - F.when(same_row, from_place(F.col("_next"))).otherwise(F.lit(0))))
            .where("n > 0")
            .groupBy("file", "chunk", "block_no", "requestId").agg(F.sum("n").alias("n_lines"), F.bool_or(own_end).alias("closed"))
            .drop("chunk"))


def _start_ts(start_line: Column) -> Column:
    """Raw start time: the START line up to its first 'Z', else its first 25 characters."""
    return F.when(start_line.contains("Z"),
                  F.concat(F.substring_index(start_line, "Z", 1), F.lit("Z"))
                  ).otherwise(F.substring(start_line, 1, 25))


def assemble_blocks(tagged: DataFrame) -> DataFrame:
    """One row per block from tagged lines.

    Columns: ``file``, ``block_no``, ``requestId``, ``start_line``, ``start_ts``,
    ``text`` (the block's stripped lines joined by line feeds), ``n_lines``,
    ``chars`` (length of ``text``), ``last_line_no`` (line number of its last line),
    ``closed`` (whether its own END line ended it), ``lines`` (numbers and stripped lines)
    and ``file_modified`` when the lines carry it. Jobs that select neither text nor lines
    gather none.
    """
    extra = ["file_modified"] if "file_modified" in tagged.columns else []
    # The chunk is a key because lines are dealt out by it already: no second shuffle.
    blocks = (tagged.where((F.col("block_no") > 0) & ~F.col("ended"))
              .groupBy("file", "chunk", "block_no")
              .agg(F.max("requestId").alias("requestId"),
                   F.array_sort(F.collect_list(F.struct("line_no", "s"))).alias("_lines"),
                   F.count("*").alias("n_lines"),
                   (F.sum(F.length("s") + 1) - 1).alias("chars"),
                   F.max("line_no").alias("last_line_no"),
                   F.coalesce(F.max(F.col("end_id") == F.col("requestId")), F.lit(False)).alias("closed"),
                   *[F.max(c).alias(c) for c in extra]))
    start_line = F.col("_lines")[0]["s"]
    return blocks.select(
        "file", "block_no", "requestId", start_line.alias("start_line"), _start_ts(start_line).alias("start_ts"),
        F.array_join(F.col("_lines")["s"], "\n").alias("text"),
        "n_lines", "chars", "last_line_no", "closed", F.col("_lines").alias("lines"), *extra)


def request_blocks(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Request blocks of raw log lines (see :func:`assemble_blocks` and :func:`tag_lines`)."""
    return assemble_blocks(tag_lines(lines, chunk_lines))


def count_blocks(lines: DataFrame) -> DataFrame:
    """Number of request blocks: every START line opens exactly one.

    A single filtered scan with a partial count; no shuffle of lines.
    """
    is_start = strip_line("line").rlike(P.START_MARKER)
    return lines.agg(F.count_if(is_start).cast("long").alias("blocks"))
