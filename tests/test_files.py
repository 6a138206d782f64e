"""Raw gzip and zip logs: decoding, damage, folder input and inventory."""

import gzip
import io
import os
import zipfile
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.block_quality import damaged_files
from ledgerlens.plans import file_jobs, report_jobs
from ledgerlens.sources import logfiles as LF
from ledgerlens.sources.log_folders import list_logs, read_log_lines
from ledgerlens.sources.storage import split_location
from ledgerlens.sources.tables import line_tasks

ID = "00000000-0000-4000-8000-0000000000a1"
# Made-up log text for the test.
BLOCK = (f"2025-03-01T10:00:00.000Z START RequestId: {ID} Version: 1\n"
         "  userId: 'u1',\n  oldBalance: 10.00,\n  newBalance: 5.00,\n  amount: 5.00,\n"
         '{"walletId":"w1","email":"u1@example.com","id":"t1"}\n'
         f"2025-03-01T10:00:01.000Z END RequestId: {ID}\n")


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_line_endings_members_and_bytes():
    assert list(LF.gzip_lines(gzip.compress(b"a\r\nb\rc\nd"))) == ["a", "b", "c", "d"]
    assert list(LF.gzip_lines(gzip.compress(b"a\n") + gzip.compress(b"b\n"))) == ["a", "b"]
    assert list(LF.gzip_lines(gzip.compress(b"\xef\xbb\xbf1\xff2\n"))) == ["12"]
    status = {}
    assert list(LF.gzip_lines(b"plain text", status)) == [] and status["complete"] is False
    assert list(LF.gzip_lines(b"")) == []


def test_truncated_stream_keeps_earlier_lines():
    data = gzip.compress(b"".join(b"line %d\n" % i for i in range(50_000)))
    status = {}
    lines = list(LF.gzip_lines(data[: len(data) // 2], status))
    assert 0 < len(lines) < 50_000 and status["complete"] is False
    assert lines[:3] == ["line 0", "line 1", "line 2"]


def test_skipped_names_and_kinds():
    assert LF.path_skipped("a/_b/c.gz") and LF.path_skipped("a/.c.gz") and not LF.path_skipped("a/b/c.gz")
    assert LF.kind_of("x.gz") == "gz" and LF.kind_of("x.GZ") == "other" and LF.kind_of("x.ZIP") == "zip"


def _tree(root):
    _write(f"{root}/[$LATEST] ab/one.gz", gzip.compress(BLOCK.encode()))
    _write(f"{root}/two.gz", gzip.compress(BLOCK.replace("a1", "a2").replace("u1", "u2").encode()))
    _write(f"{root}/bad.gz", b"not gzip at all")
    _write(f"{root}/empty.gz", b"")
    _write(f"{root}/notes.txt", b"ignored")
    _write(f"{root}/_hidden/three.gz", gzip.compress(BLOCK.encode()))


def test_folder_and_zip_give_the_same_rows(spark, scratch):
    tree = f"{scratch}/tree"
    _tree(tree)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for folder, _, files in os.walk(tree):
            for name in files:
                full = os.path.join(folder, name)
                relative = os.path.relpath(full, tree)
                # Folder listings skip hidden names; every .gz member of an archive is read.
                if not LF.path_skipped(relative):
                    zf.write(full, relative)
    _write(f"{scratch}/logs.ZIP", buf.getvalue())
    from_tree = report_jobs.audit_log_folder(spark, tree, f"{scratch}/out1")
    from_zip = report_jobs.audit_log_folder(spark, f"{scratch}/logs.ZIP", f"{scratch}/out2")
    assert sorted(r.userId for r in from_tree.collect()) == ["u1", "u2"]
    assert from_tree.exceptAll(from_zip).count() == 0 and from_zip.exceptAll(from_tree).count() == 0


def test_missing_input_and_no_logs_fail_distinctly(spark, scratch):
    with pytest.raises(LF.MissingInputError):
        report_jobs.audit_log_folder(spark, f"{scratch}/nowhere", f"{scratch}/out")
    _write(f"{scratch}/plain/readme.txt", b"no logs here")
    with pytest.raises(LF.NoLogFilesError):
        report_jobs.audit_log_folder(spark, f"{scratch}/plain", f"{scratch}/out")


def test_inventory_and_members(spark):
    rows = [("a/x.gz", gzip.compress(b"1\n2\n3")), ("a/_y.gz", gzip.compress(b"1\n")),
            ("a/z.gz", b"junk"), ("a/e.gz", b""), ("a/w.txt", b"t")]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("logs/m.gz", gzip.compress(b"a\nb\n"))
        zf.writestr("logs/README.txt", "hello")
        zf.writestr("logs/bad.gz", b"nope")
    rows.append(("a/arc.zip", buf.getvalue()))
    listing = spark.createDataFrame([(p, None, len(c), c) for p, c in rows],
                                    "path string, modificationTime timestamp, length bigint, content binary")
    inv = {r.path: r for r in LF.file_inventory(listing).collect()}
    assert (inv["a/x.gz"].readable, inv["a/x.gz"].lines) == (True, 3)
    assert inv["a/_y.gz"].skipped and not inv["a/z.gz"].readable and not inv["a/e.gz"].readable
    assert inv["a/w.txt"].kind == "other" and inv["a/w.txt"].skipped
    assert (inv["a/arc.zip"].members, inv["a/arc.zip"].lines) == (2, 2)
    members = {r.member: r for r in LF.zip_members(listing).collect()}
    assert members["logs/m.gz"].lines == 2 and members["logs/bad.gz"].lines == 0
    assert members["logs/README.txt"].read is False and members["logs/README.txt"].lines is None
    lines = {(r.file, r.line_no, r.line) for r in LF.lines_from_listing(listing).collect()}
    assert lines == {("a/x.gz", 1, "1"), ("a/x.gz", 2, "2"), ("a/x.gz", 3, "3"),
                     ("a/arc.zip!/logs/m.gz", 1, "a"), ("a/arc.zip!/logs/m.gz", 2, "b")}


def test_lines_before_gzip_damage_are_kept():
    import gzip
    import random
    from ledgerlens.sources.logfiles import inflate
    random.seed(2)
    text = "".join(f"line {i} {random.random()}\n" for i in range(5000)).encode()
    whole = gzip.compress(text)

    def read(data):
        status = {}
        return b"".join(inflate([data[i:i + 9000] for i in range(0, len(data), 9000)], status)), status["complete"]

    assert read(whole + whole) == (text + text, True)
    assert read(gzip.compress(b"a" * 10_000_000)) == (b"a" * 10_000_000, True)
    assert read(whole[:-8] + b"badcheck") == (text, False)
    middle = len(whole) // 2
    kept, complete = read(whole[:middle] + b"\xff\xff\xff\xff" + whole[middle + 4:])
    assert not complete and len(kept) > len(text) // 3 and text.startswith(kept[:len(text) // 3])


def test_landed_files_errors(spark, scratch):
    with pytest.raises(LF.MissingInputError):
        file_jobs.ledger_from_log_files(spark, f"{scratch}/nowhere")
    (spark.createDataFrame([("notes.txt", bytearray(b"x"))], "path string, content binary")
     .write.parquet(f"{scratch}/log_files.parquet"))
    with pytest.raises(LF.NoLogFilesError):
        file_jobs.ledger_from_log_files(spark, scratch)


def test_folder_names_are_no_patterns(spark, scratch):
    folder = os.path.join(scratch, "2025[$LATEST]abc")
    _write(os.path.join(folder, "a.gz"), gzip.compress(b"one line\n"))
    assert [r.line for r in read_log_lines(spark, folder).collect()] == ["one line"]


def test_lines_of_a_folder_are_stored_and_shared_out(spark, scratch, capsys):
    """One task decodes a whole file, so it must not also sort or count the file's lines."""
    for i in range(40):
        _write(f"{scratch}/logs/{i}.gz", gzip.compress(BLOCK.encode()))
    ledger = file_jobs.ledger_from_folder(spark, f"{scratch}/logs")
    ledger.explain()
    assert "MapInPandas" not in capsys.readouterr().out
    tasks = ledger.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 40


def test_tasks_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.sources.tables.TASK_LINES", 10)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        assert [line_tasks(spark.range(n)) for n in (0, 100, 200, 10_000)] == [4, 11, 21, 50]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_damaged_files_tell_what_was_recovered(spark):
    def cut(text):
        """A gzip file that ends in the middle of its stream, after the given text."""
        writer = zlib.compressobj(wbits=31)
        return writer.compress(text.encode()) + writer.flush(zlib.Z_FULL_FLUSH)

    second = BLOCK.replace("a1", "a2")
    opened = second.splitlines(keepends=True)
    whole = gzip.compress(BLOCK.encode())
    files = {
        "sound": whole, "members": whole + whole, "padded": whole + bytes(70_000),
        "empty": b"", "text": b"no gzip", "byte": b"\x1f", "header": b"\x1f\x8b\x08",
        "open": cut(BLOCK + "".join(opened[:3]) + "half a li"), "closed": cut(BLOCK + "after\r"), "next": cut(opened[0] + BLOCK + "x\n"),
        "junk": whole + b"junk", "zeros": whole + bytes(9) + whole, "check": whole[:-8] + b"badcheck"}
    size, other = BLOCK.count("\n"), ID.replace("a1", "a2")
    expected = {
        "empty": ("empty", 0, 0, None), "text": ("not_gzip", 0, 0, None), "byte": ("not_gzip", 0, 0, None), "header": ("broken", 0, 0, None),
        "open": ("broken", size + 3, 1, other), "closed": ("broken", size + 1, 1, None), "next": ("broken", size + 2, 2, None),
        "junk": ("broken", size, 1, None), "zeros": ("broken", size, 1, None), "check": ("broken", size, 1, None)}
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zf:
        for name, data in files.items():
            zf.writestr(f"in/{name}.gz", data)
        zf.writestr("in/readme.txt", b"no log")
    rows = [(f"{name}.gz", data) for name, data in files.items()] + [("a.zip", archive.getvalue()), ("bad.zip", b"PK"), ("_x/y.gz", b""), ("z.txt", b"")]
    listing = spark.createDataFrame([(p, bytearray(d)) for p, d in rows], "path string, content binary")
    found = {r.file: tuple(r)[1:] for r in damaged_files(LF.recovered_lines(listing)).collect()}
    assert found == {f"{folder}{name}.gz": row for name, row in expected.items() for folder in ("", "a.zip!/in/")}


def test_members_of_one_archive_are_read_by_several_tasks(spark, scratch):
    path = f"{scratch}/export #1.zip"
    texts = {f"day {i}/[$LATEST] {i}.gz": f"first {i}\r\nsecond {i}".encode() for i in range(12)}
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in texts.items():
            archive.writestr(name, gzip.compress(text))
        archive.writestr("cut.gz", gzip.compress(b"kept\n" + os.urandom(200_000))[:100_000])
        archive.writestr("plain.gz", b"no gzip")
        archive.writestr("UPPER.GZ", gzip.compress(b"not read"))
    with open(path, "r+b") as file:
        data = file.read()
        # Damages the packed bytes of one member.
        file.seek(data.index(b"day 3/") + len("day 3/[$LATEST] 3.gz"))
        file.write(b"\xff" * 20)
    rows = read_log_lines(spark, path)
    found = {(r.file, r.line_no): r.line for r in rows.collect()}
    expected = {(name, n): line for name, text in texts.items() if "day 3/" not in name
                for n, line in enumerate(text.decode().split("\r\n"), 1)}
    assert {k: v for k, v in found.items() if k[0] != "cut.gz"} == expected and found["cut.gz", 1] == "kept"
    assert rows.rdd.getNumPartitions() > 1
    in_folder = {r.file for r in list_logs(spark, scratch).collect()}
    assert in_folder == {f"export #1.zip!/{name}" for name in (*texts, "cut.gz", "plain.gz")}


def test_long_lines_and_split_line_ends():
    whole = ("\ufeff" + "x" * 300_000 + "\r\n\r\ny\rz\r").encode()
    for size in (1, 7, 65_536):
        parts = (whole[i:i + size] for i in range(0, len(whole), size))
        assert list(LF.text_lines(parts)) == ["x" * 300_000, "", "y", "z"]
    assert list(LF.text_lines([b"\r"])) == [""] and list(LF.text_lines([b"a\n"])) == ["a"] and list(LF.text_lines([])) == []


def test_storage_locations():
    for location in ("file:/a b/c#1%20.gz", "file:///a b/c#1%20.gz", "/a b/c#1%20.gz"):
        assert split_location(location) == ("", "/a b/c#1%20.gz")
    assert split_location("s3a://bucket/a [1]/b.gz") == ("s3://bucket/", "/a [1]/b.gz")
    assert split_location("hdfs:///logs/b.gz") == ("hdfs:///", "/logs/b.gz")
