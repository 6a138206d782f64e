"""Lines of a folder of gzip logs, or of zip archives of them, read where they lie.

Files are opened by the tasks that decode them and read in pieces, so neither an
archive nor a file has a greatest size. Every member of an archive is a file of
its own: the members of one archive are dealt out over many tasks, and each task
reads only the archive's directory and its own members.

Gzip cannot be split, so one gzip file is decoded by one task.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.session import stored
from ledgerlens.sources.logfiles import (
    LINE_SCHEMA, MissingInputError, NoLogFilesError, inflate, numbered_lines, pieces, text_lines)
from ledgerlens.sources.storage import open_storage

# A log file: its name, where it lies, its place among an archive's members (null for a plain file) and its packed size.
PART_SCHEMA = "file string, path string, member bigint, bytes bigint"
# Packed bytes that a task decodes, unless a single file has more.
TASK_BYTES = 64 << 20
# Bytes asked of the storage at a time.
REQUEST_BYTES = 4 << 20

# What a damaged member raises. Errors of the storage itself are not among them: they fail the task, which then runs again.
_DAMAGE = (zipfile.BadZipFile, EOFError, zlib.error, RuntimeError, NotImplementedError)


def _open(path: str) -> io.BufferedReader:
    store, inside = open_storage(path)
    return io.BufferedReader(store.open_input_file(inside), REQUEST_BYTES)


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The .gz members of archives (prefix, path); an archive whose directory is damaged has none."""
    for prefix, path in (row for batch in batches for row in batch.itertuples(index=False)):
        with _open(path) as file:
            try:
                entries = zipfile.ZipFile(file).infolist()
            except zipfile.BadZipFile:
                continue
        rows = [(prefix + e.filename, path, at, e.compress_size) for at, e in enumerate(entries) if e.filename.endswith(".gz")]
        yield pd.DataFrame(rows, columns=["file", "path", "member", "bytes"])


def _member_bytes(archive: zipfile.ZipFile, at: int) -> Iterator[bytes]:
    try:
        with archive.open(archive.infolist()[at]) as member:
            yield from inflate(pieces(member))
    except _DAMAGE:
        return


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    opened, file, archive = None, None, None
    for name, path, member in (row for batch in batches for row in batch.itertuples(index=False)):
        if path != opened:
            if file is not None:
                file.close()
            opened, file = path, _open(path)
            archive = None if pd.isna(member) else zipfile.ZipFile(file)
        yield from numbered_lines(name, text_lines(inflate(pieces(file)) if archive is None else _member_bytes(archive, int(member))))
    if file is not None:
        file.close()


def list_logs(spark: SparkSession, location: str) -> DataFrame:
    """The log files of a folder tree or of a single zip archive, archive members included; no content is read.

    ``file`` is the path below the location; a member of an archive in a folder is
    named ``archive!/member``. Names that start with '_' or '.' are skipped in
    folders, not in archives.
    """
    # A location is a name, not a pattern: log streams have brackets in their names.
    literal = re.sub(r"([\[\]{}*?\\])", r"\\\1", location)
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(literal).select("path", "length")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(f"input location does not exist: {location}") from err
    if location.lower().endswith(".zip") and listing.count() == 1:
        return listing.select(F.lit(""), "path").mapInPandas(_members, PART_SCHEMA)
    root = re.escape(location.rstrip("/").split("://")[-1])
    named = (listing.withColumn("file", F.regexp_replace("path", f"^.*?{root}/?", ""))
             .where(~F.col("file").rlike("(^|/)[_.]")))
    plain = named.where(F.col("file").endswith(".gz")).select("file", "path", F.lit(None).cast("long").alias("member"), F.col("length").alias("bytes"))
    archives = named.where(F.lower("file").endswith(".zip")).select(F.concat("file", F.lit("!/")), "path")
    return plain.unionByName(archives.mapInPandas(_members, PART_SCHEMA))


def read_log_lines(spark: SparkSession, location: str) -> DataFrame:
    """Numbered lines (file, line_no, line) of all logs under a location.

    Of damaged files the lines before the damage are kept. Fails with
    :class:`MissingInputError` when the location does not exist and with
    :class:`NoLogFilesError` when it holds no ``.gz`` file, archives included.
    """
    logs = stored(list_logs(spark, location), "log-listing")
    found = logs.agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")).first()
    if not found.files:
        raise NoLogFilesError(f"no .gz log files under: {location}")
    # A stated number of partitions, since adaptive execution would merge these few small rows into one task.
    tasks = min(found.files, max(spark.sparkContext.defaultParallelism, found.bytes // TASK_BYTES + 1))
    return logs.select("file", "path", "member").repartition(tasks).mapInPandas(_lines, LINE_SCHEMA)
