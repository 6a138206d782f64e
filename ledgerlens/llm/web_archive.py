"""Web archives: pages written as WARC records in ZIP packages, and read back by byte range."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import whole_text
from ledgerlens.session import stored, work_dir
from ledgerlens.sources.storage import open_storage
from ledgerlens.sources.tables import read_table

PACKAGE_BYTES = 256 << 20
READ_BYTES = 8 << 20
RANGES_A_TASK = 16
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PAGE = "urn:page:"

TAIL, TAIL_64, TAIL_64_PLACE, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"


class Member(NamedTuple):
    """A file inside a package: its name, where its bytes start, how many there are, and whether they are stored as they are."""

    name: str
    start: int
    size: int
    stored: bool


def _read(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    found = file.read(size)
    if len(found) < size:
        raise ValueError("the package ends too early")
    return found


def members(file: BinaryIO, size: int) -> list[Member]:
    """The files of a ZIP package, from its central directory; only the directory and the members' headers are read.

    A package of more than 4 GiB or 65,535 members has a ZIP64 directory.
    Anything else than a whole ZIP package raises ValueError.
    """
    back = min(size, 22 + 65_535)
    tail = _read(file, size - back, back)
    at = tail.rfind(TAIL)
    if at < 0 or len(tail) - at < 22:
        raise ValueError("not a ZIP package")
    count, length, start = struct.unpack("<HII", tail[at + 10:at + 20])
    place = size - back + at - 20
    if place >= 0 and _read(file, place, 4) == TAIL_64_PLACE:
        end_64 = struct.unpack("<Q", _read(file, place + 8, 8))[0]
        record = _read(file, end_64, 56)
        if record[:4] != TAIL_64:
            raise ValueError("the ZIP64 directory is damaged")
        count, length, start = struct.unpack("<QQQ", record[32:56])
    directory = _read(file, start, length)
    found, at = [], 0
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("the central directory is damaged")
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name_size, extra_size, comment_size = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode("utf-8")
        packed, header = _large_values(directory[at + 46 + name_size:][:extra_size], full, packed, header)
        local = _read(file, header, 30)
        if local[:4] != LOCAL:
            raise ValueError(f"the header of {name} is damaged")
        found.append(Member(name, header + 30 + sum(struct.unpack("<HH", local[26:30])), packed, method == zipfile.ZIP_STORED))
        at += 46 + name_size + extra_size + comment_size
    return found


def _large_values(extra: bytes, full: int, packed: int, header: int) -> tuple[int, int]:
    """Size and header place, from the ZIP64 field where the directory has no room for them."""
    while len(extra) >= 4:
        kind, size = struct.unpack("<HH", extra[:4])
        if kind == 1:
            values = iter(struct.unpack(f"<{size // 8}Q", extra[4:4 + size // 8 * 8]))
            if full == 0xFFFFFFFF:
                next(values)
            return (next(values) if packed == 0xFFFFFFFF else packed, next(values) if header == 0xFFFFFFFF else header)
        extra = extra[4 + size:]
    return packed, header


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One record as a gzip member of its own. A revisit names the page with the same payload and leaves the payload out."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    target = quote(url, safe=":/?#[]@!$&'()*+,;=%~-._") if url else f"{PAGE}{'' if page_id is None else page_id}"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<{PAGE}{refers_to}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n", 6, mtime=0)


def read_record(packed: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields, by lower-case name, and its payload."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    return fields, rest[:int(fields["content-length"])].partition(b"\r\n\r\n")[2]


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) into ZIP packages under ``folder``; returns their (path, bytes).

    Of pages with equal html, the one with the largest id is written as a
    response and the others as revisits of it. Rows that share that id are all
    responses. Null html counts as empty; a null id counts as the smallest.
    Each task writes its own packages, of about ``PACKAGE_BYTES``, under names
    that no other attempt uses; the returned table lists those of finished
    tasks only, and any others are not part of the archive.
    """
    html = pages.select("page_id", "url", whole_text("html").alias("html")).withColumn("content", F.sha2("html", 256))
    groups = html.groupBy("content").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = html.join(groups, "content", "left").select("page_id", "url", "html", "first_id", revisits.alias("revisit"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_storage(folder)
        rows = (row for batch in batches for row in batch.astype({"page_id": "Int64", "first_id": "Int64"}).itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name, index, place = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as data:
                    while row is not None and place < PACKAGE_BYTES:
                        known = lambda value: None if pd.isna(value) else int(value)
                        packed = warc_record(known(row.page_id), row.url, row.html.encode("utf-8"), known(row.first_id), row.revisit)
                        data.write(packed)
                        index.append(json.dumps({"offset": place, "length": len(packed)}))
                        place += len(packed)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pd.DataFrame({"path": [name], "bytes": [store.get_file_info(name).size]})

    return stored(records.mapInPandas(write, "path string, bytes long"), "packages")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """All records of ZIP packages (path, bytes) under ``folder``, read in place.

    One task per package reads its directory and index and lists ranges of
    whole records; then the ranges are dealt out and read, each in one
    request. The payload of a revisit is null; any other payload that differs
    from its digest fails the job.
    """
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_storage(folder)
        for path, size in (row for batch in batches for row in batch.itertuples(index=False)):
            with store.open_input_file(path) as file:
                inside = {m.name: m for m in members(file, size)}
                if not all(inside[name].stored for name in (RECORDS, INDEX)):
                    raise ValueError(f"{path} holds compressed members, which can't be read by range")
                index = [json.loads(line) for line in _read(file, inside[INDEX].start, inside[INDEX].size).splitlines()]
            found, lengths = [], []
            for entry in index:
                if lengths and sum(lengths) + entry["length"] > READ_BYTES:
                    found.append((path, start, lengths))
                    lengths = []
                start = start if lengths else inside[RECORDS].start + entry["offset"]
                lengths.append(entry["length"])
            yield pd.DataFrame(found + [(path, start, lengths)] * bool(lengths), columns=["path", "start", "lengths"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_storage(folder)
        for path, start, lengths in (row for batch in batches for row in batch.itertuples(index=False)):
            with store.open_input_file(path) as file:
                block = _read(file, start, int(sum(lengths)))
            rows, at = [], 0
            for length in lengths:
                fields, payload = read_record(block[at:at + length])
                at += length
                revisit = fields["warc-type"] == "revisit"
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                if not revisit and payload_digest(payload) != digest:
                    raise ValueError(f"the payload of {fields['warc-record-id']} in {path} differs from its digest")
                page = lambda name: fields.get(name, "").strip("<>").removeprefix(PAGE) or None
                rows.append((page("warc-record-id"), fields["warc-target-uri"], fields["warc-type"], int(fields["payload-length"]),
                             digest, page("warc-refers-to"), None if revisit else payload))
            yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])

    listed = stored(packages.select("path", "bytes").mapInPandas(ranges, "path string, start long, lengths array<long>"), "ranges")
    # A stated number of partitions, since adaptive execution would merge these few small rows into one task.
    ranges_found = listed.count()
    tasks = max(1, min(ranges_found, max(packages.sparkSession.sparkContext.defaultParallelism, ranges_found // RANGES_A_TASK)))
    found = listed.repartition(tasks).mapInPandas(
        records, "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary")
    return found.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and lists the records as read back, responses checked against their digest."""
    archive = work_dir(spark, "web-archive")
    records = read_packages(write_packages(read_table(spark, folder, "pages"), archive), archive)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
