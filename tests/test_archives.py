"""Archive expansion and manifest on hand-built ZIP files (contents invented for the test)."""

from __future__ import annotations

import io
import zipfile

from saleyard.sources.archives import archive_lines, archive_manifest
from saleyard.sources.lines import sale_line_scan


def make_zip(members: dict[str, bytes], folders=()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for d in folders:
            zf.writestr(zipfile.ZipInfo(d), b"")
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def archives_df(spark):
    first = make_zip({
        "001_20240101_000.DAT": b"A;H\r\nB;1;first\r\n\r\nZ;1\r\n",
        "002_20240101_000.dat": b"B;2;caf\xc3\xa9\nB;2;bad\xff\xfebytes\rZ;2",
        "readme.txt": b"not a weekly file\n",
        "previous/001_20240101_000.DAT": b"B;stale\n",
    }, folders=("previous/",))
    second = make_zip({
        "001_20240101_000.DAT": b"A;H\nB;1;amended\nZ;1",
        "empty.DAT": b"",
    })
    rows = [("weekly_20240101_000.zip", bytearray(first)), ("weekly_20240101_000_r2.zip", bytearray(second))]
    return spark.createDataFrame(rows, "archive_name string, content binary")


def test_lines_take_the_last_archive_and_split_every_break(spark):
    got = sorted((r.archive_name, r.source_file, r.line_no, r.value)
                 for r in archive_lines(archives_df(spark)).collect())
    assert got == [
        ("weekly_20240101_000.zip", "002_20240101_000.dat", 1, "B;2;café"),
        ("weekly_20240101_000.zip", "002_20240101_000.dat", 2, "B;2;badbytes"),
        ("weekly_20240101_000.zip", "002_20240101_000.dat", 3, "Z;2"),
        ("weekly_20240101_000_r2.zip", "001_20240101_000.DAT", 1, "A;H"),
        ("weekly_20240101_000_r2.zip", "001_20240101_000.DAT", 2, "B;1;amended"),
        ("weekly_20240101_000_r2.zip", "001_20240101_000.DAT", 3, "Z;1"),
    ]


def test_manifest_flags(spark):
    got = {(r.archive_name, r.member_name): (r.size_bytes, r.is_weekly_file, r.superseded, r.valid_utf8)
           for r in archive_manifest(archives_df(spark)).collect()}
    first, second = "weekly_20240101_000.zip", "weekly_20240101_000_r2.zip"
    assert got[(first, "001_20240101_000.DAT")][1:] == (True, True, True)
    assert got[(first, "002_20240101_000.dat")][1:] == (True, False, False)
    assert got[(first, "readme.txt")][1:3] == (False, False)
    assert got[(first, "previous/001_20240101_000.DAT")][1] is False
    assert got[(first, "previous/")][0] == 0
    assert got[(second, "001_20240101_000.DAT")][1:] == (True, False, True)
    assert got[(second, "empty.DAT")] == (0, True, False, True)
    assert len(got) == 7


def test_scan_counts_plain_and_archive_lines(spark):
    plain = spark.createDataFrame([("x.DAT", 1, "B;1"), ("x.DAT", 2, " B;2")],
                                  "source_file string, line_no int, value string")
    scan = sale_line_scan(plain, archives_df(spark))
    assert scan.count() == 2 + 6
    assert scan.where("from_archive").count() == 6


def test_zip_folder_reads_as_archive_table(spark, scratch):
    from pathlib import Path

    from saleyard.sources.archives import read_zip_files
    for row in archives_df(spark).collect():
        Path(scratch, row.archive_name.replace(".zip", ".ZIP")).write_bytes(bytes(row.content))
    Path(scratch, "notes.txt").write_text("not an archive")
    folder = read_zip_files(spark, scratch)
    assert sorted(r.archive_name for r in folder.collect()) == [
        "weekly_20240101_000.ZIP", "weekly_20240101_000_r2.ZIP"]
    got = sorted((r.source_file, r.line_no, r.value) for r in archive_lines(folder).collect())
    want = sorted((r.source_file, r.line_no, r.value) for r in archive_lines(archives_df(spark)).collect())
    assert got == want
