"""Raw log files: gzip streams and zip archives, read from a binary file listing.

A listing has the columns Spark's ``binaryFile`` source returns: ``path``,
``modificationTime``, ``length`` and ``content``. Each listed file is decoded
on an executor by ``mapInPandas``: gzip content (all concatenated members) is
inflated incrementally, decoded as UTF-8 with invalid bytes dropped, and split
into lines at LF, CRLF or lone CR. A zip archive is read as the tree it holds:
each member whose name ends in ``.gz`` becomes a file ``archive!/member``.

Damage never fails a job: empty or non-gzip content yields no lines, and a
truncated or corrupt stream yields the lines decoded before the damage.

Files are decoded by the task that reads their row, so contents are never
shuffled; lines leave the task in bounded batches and are spread out again by
the block assembly. A row's content has at most 2 GiB; ``log_folders`` reads
larger files and archives from their folder.
"""

from __future__ import annotations

import codecs
import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from pyspark.sql.utils import AnalysisException

from ledgerlens.sources.tables import log_files

LINE_SCHEMA = "file string, line_no bigint, line string"
INVENTORY_SCHEMA = ("path string, kind string, skipped boolean, readable boolean, "
                    "members bigint, lines bigint")
RECOVERED_SCHEMA = "file string, damage string, line_no bigint, line string"
MEMBER_SCHEMA = "archive string, member string, bytes bigint, read boolean, lines bigint"

# Lines per Arrow batch handed back to Spark.
BATCH_LINES = 50_000
# Compressed bytes fed to the inflater at a time.
READ_BYTES = 1 << 16
INFLATED_BYTES = 1 << 16

GZIP_MAGIC = b"\x1f\x8b"

_BREAK = re.compile(r"\r\n|\r|\n")
_MEMBER_ERRORS = (zipfile.BadZipFile, OSError, EOFError, zlib.error, RuntimeError, NotImplementedError)


class MissingInputError(FileNotFoundError):
    """The input location does not exist."""


class NoLogFilesError(FileNotFoundError):
    """The input location holds no .gz log file."""


# --- decoding, per file ------------------------------------------------------

def pieces(data: bytes | io.BufferedIOBase) -> Iterator[bytes]:
    """Content in pieces of ``READ_BYTES``."""
    if isinstance(data, (bytes, bytearray, memoryview)):
        view = memoryview(data)
        for i in range(0, len(view), READ_BYTES):
            yield bytes(view[i:i + READ_BYTES])
        return
    while True:
        block = data.read(READ_BYTES)
        if not block:
            return
        yield block


def inflate(chunks: Iterable[bytes], status: dict | None = None) -> Iterator[bytes]:
    """Inflate a gzip stream of one or more members, stopping quietly at damage.

    At most ``INFLATED_BYTES`` come at a time, which bounds memory; all
    that comes before the damage is kept.

    ``status["complete"]`` tells afterwards whether the input was whole gzip
    members and nothing else but zero bytes, which some writers pad files with.
    """
    status = status if status is not None else {}
    status["complete"] = False
    inflater = zlib.decompressobj(wbits=31)
    member_open = padded = False
    members = 0
    for data in chunks:
        more = False
        while data or more:
            if members and not member_open:
                padded = padded or data.startswith(b"\0")
                data = data.lstrip(b"\0")
                if not data:
                    break
                if padded:
                    return
            before = inflater.copy()
            try:
                out = inflater.decompress(data, INFLATED_BYTES)
            except zlib.error:
                yield from _until_damage(before, data)
                return
            member_open = True
            if out:
                yield out
            if inflater.eof:
                members += 1
                data = inflater.unused_data
                inflater = zlib.decompressobj(wbits=31)
                member_open = more = False
            else:
                data, more = inflater.unconsumed_tail, len(out) == INFLATED_BYTES
    status["complete"] = members > 0 and not member_open


def _until_damage(inflater, data: bytes) -> Iterator[bytes]:
    """What a damaged piece gives when read byte by byte up to the damage."""
    try:
        for at in range(len(data)):
            yield inflater.decompress(data[at:at + 1])
    except zlib.error:
        return


def text_lines(byte_chunks: Iterable[bytes]) -> Iterator[str]:
    """UTF-8 lines with invalid bytes dropped and a leading byte-order mark removed.

    LF, CRLF and a lone CR end a line; a final line without an ending counts.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="ignore")
    open_line: list[str] = []
    held = ""
    at_start = True
    for chunk in byte_chunks:
        text = held + decoder.decode(chunk)
        if at_start and text:
            text = text.removeprefix("\ufeff")
            at_start = False
        # A trailing CR may be the first half of a CRLF split across chunks.
        held = "\r" if text.endswith("\r") else ""
        first, *others = _BREAK.split(text.removesuffix("\r"))
        open_line.append(first)
        if others:
            yield "".join(open_line)
            yield from others[:-1]
            open_line = [others[-1]]
    rest = "".join(open_line) + decoder.decode(b"", final=True)
    if rest or held:
        yield rest


def gzip_lines(data: bytes | io.BufferedIOBase, status: dict | None = None) -> Iterator[str]:
    return text_lines(inflate(pieces(data), status))


def path_skipped(path: str) -> bool:
    """Hidden names: any folder or file name in the path starting with '_' or '.'."""
    parts = [p for p in re.split(r"/+", path.split("://", 1)[-1]) if p]
    return any(p.startswith(("_", ".")) for p in parts)


def kind_of(path: str) -> str:
    if path.endswith(".gz"):
        return "gz"
    if path.lower().endswith(".zip"):
        return "zip"
    return "other"


def _zip_entries(content: bytes) -> list[zipfile.ZipInfo] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            return [i for i in zf.infolist() if not i.is_dir()]
    except (zipfile.BadZipFile, ValueError, OSError, EOFError):
        return None


def _inflated_member(content: bytes, info: zipfile.ZipInfo, status: dict | None = None) -> Iterator[bytes]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf, zf.open(info) as member:
            yield from inflate(pieces(member), status)
    except _MEMBER_ERRORS:
        if status is not None:
            status["complete"] = False


def _member_lines(content: bytes, info: zipfile.ZipInfo, status: dict | None = None) -> Iterator[str]:
    yield from text_lines(_inflated_member(content, info, status))


def _gzip_sources(path: str, content: bytes) -> Iterator[tuple[str, bytes | None, Callable[[dict], Iterator[bytes]]]]:
    """The gzip files that a listed file holds: name, first bytes (None if unreadable) and a function that inflates them."""
    kind = kind_of(path)
    if path_skipped(path) or kind == "other":
        return
    if kind == "gz":
        yield path, content[:2], lambda status: inflate(pieces(content), status)
        return
    for info in _zip_entries(content) or []:
        if info.filename.endswith(".gz"):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf, zf.open(info) as member:
                    head = member.read(2)
            except _MEMBER_ERRORS:
                head = None
            yield f"{path}!/{info.filename}", head, lambda status, info=info: _inflated_member(content, info, status)


def _damage(head: bytes | None, inflated: Callable[[dict], Iterator[bytes]]) -> str | None:
    """'empty', 'not_gzip' or 'broken'; None for a sound file."""
    if head == b"":
        return "empty"
    if head is not None and head != GZIP_MAGIC:
        return "not_gzip"
    status: dict = {}
    for _ in inflated(status):
        pass
    return None if status["complete"] else "broken"


def _ended_lines(byte_chunks: Iterable[bytes]) -> Iterator[str]:
    """The lines that have a line end. A byte put behind the text joins whatever comes after the last end, and that is left out."""
    last = None
    for line in text_lines(chain(byte_chunks, [b"."])):
        if last is not None:
            yield last
        last = line


# --- Spark jobs --------------------------------------------------------------

def numbered_lines(name: str, lines: Iterable[str]) -> Iterator[pd.DataFrame]:
    """One file's lines with their numbers from 1, at most ``BATCH_LINES`` at a time."""
    lines, number = iter(lines), 1
    while batch := list(islice(lines, BATCH_LINES)):
        yield pd.DataFrame({"file": name, "line_no": range(number, number + len(batch)), "line": batch})
        number += len(batch)


def _emit_lines(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for name, _, inflated in _gzip_sources(path, content or b""):
                yield from numbered_lines(name, text_lines(inflated({})))


def lines_from_listing(listing: DataFrame) -> DataFrame:
    """Numbered text lines of every readable log file in a binary listing.

    Columns: ``file``, ``line_no`` (1-based within the file) and ``line``.
    Only candidate files are shipped to Python: gzip paths and zip archives
    that are not hidden.
    """
    lower = F.lower("path")
    candidates = listing.where(F.col("path").endswith(".gz") | lower.endswith(".zip"))
    return candidates.select("path", "content").mapInPandas(_emit_lines, LINE_SCHEMA)


def lines_with_arrival(listing: DataFrame) -> DataFrame:
    """Lines plus ``file_modified``, the modification time of the listed file they came from."""
    lines = lines_from_listing(listing)
    arrivals = listing.select(F.col("path").alias("_path"),
                              F.col("modificationTime").alias("file_modified"))
    source = F.when(F.col("file").contains(".zip!/") | F.col("file").contains(".ZIP!/"),
                    F.regexp_extract("file", r"^(.*?\.(?i:zip))!/", 1)).otherwise(F.col("file"))
    return (lines.withColumn("_path", source).join(arrivals, "_path", "left")
            .select("file", "file_modified", "line_no", "line"))


def _count(it: Iterable) -> int:
    n = 0
    for _ in it:
        n += 1
    return n


def _inventory(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            kind = kind_of(path)
            skipped = kind == "other" or path_skipped(path)
            readable, members, lines = False, None, None
            if kind == "gz" and content:
                status: dict = {}
                n = _count(gzip_lines(content, status))
                readable = bool(status.get("complete"))
                lines = n if readable else None
            elif kind == "zip" and content:
                entries = _zip_entries(content)
                if entries is not None:
                    readable = True
                    gz = [e for e in entries if e.filename.endswith(".gz")]
                    members = len(gz)
                    lines = 0
                    for e in gz:
                        status = {}
                        n = _count(_member_lines(content, e, status))
                        if status.get("complete"):
                            lines += n
            rows.append((path, kind, skipped, readable, members, lines))
        yield pd.DataFrame(rows, columns=["path", "kind", "skipped", "readable", "members", "lines"]
                           ).astype({"members": "Int64", "lines": "Int64"})


def file_inventory(listing: DataFrame) -> DataFrame:
    """Every listed file with its kind, whether it is skipped or readable, and its line count."""
    return listing.select("path", "content").mapInPandas(_inventory, INVENTORY_SCHEMA)


def _recovered(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file", "damage", "line_no", "line"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for name, head, inflated in _gzip_sources(path, content or b""):
                damage = _damage(head, inflated)
                if damage is None:
                    continue
                rows = [(name, damage, 0, None)]
                for number, line in enumerate(_ended_lines(inflated({})), 1):
                    rows.append((name, damage, number, line))
                    if len(rows) >= BATCH_LINES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)


def recovered_lines(listing: DataFrame) -> DataFrame:
    """What damaged gzip files, archive members included, hold before the damage: file, damage, line_no and line.

    ``damage`` is 'empty' for a file without bytes, 'not_gzip' if it does not begin
    as gzip does, else 'broken'. Each file has a row with line number 0 and no
    line, and then the lines that end before the damage. Sound files have no rows;
    archives that cannot be opened are left out.
    """
    candidates = listing.where(F.col("path").endswith(".gz") | F.lower("path").endswith(".zip"))
    return candidates.select("path", "content").mapInPandas(_recovered, RECOVERED_SCHEMA)


def _members(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            for info in (_zip_entries(content) if content else None) or []:
                read = info.filename.endswith(".gz")
                lines = _count(_member_lines(content, info)) if read else None
                rows.append((path, info.filename, info.file_size, read, lines))
        yield pd.DataFrame(rows, columns=["archive", "member", "bytes", "read", "lines"]
                           ).astype({"bytes": "Int64", "lines": "Int64"})


def zip_members(listing: DataFrame) -> DataFrame:
    """Members of every readable zip archive, and which of them are read as logs."""
    archives = listing.where(F.lower("path").endswith(".zip"))
    return archives.select("path", "content").mapInPandas(_members, MEMBER_SCHEMA)


@F.pandas_udf(BooleanType())
def _holds_logs(contents: pd.Series) -> pd.Series:
    """Whether a zip archive has a .gz member, by the names in its directory."""
    return contents.map(lambda c: any(e.filename.endswith(".gz") for e in (_zip_entries(c) if c else None) or [])).astype(bool)


def require_logs(listing: DataFrame, location: str) -> DataFrame:
    """The listing itself; fails with :class:`NoLogFilesError` if it has no ``.gz`` file, inside archives included."""
    if listing.where(F.col("path").endswith(".gz")).select("path").isEmpty():
        archives = listing.where(F.lower("path").endswith(".zip"))
        if archives.where(_holds_logs("content")).select("path").isEmpty():
            raise NoLogFilesError(f"no .gz log files under: {location}")
    return listing


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's table of landed log files, with the same two errors as a folder of logs."""
    try:
        listing = log_files(spark, folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(f"no landed log files in: {folder}") from err
    return require_logs(listing, folder)
