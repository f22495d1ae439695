"""What happens with conflicting aliases, bad bytes, missing sale lines and repeated publishing runs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from test_incremental import ARCHIVE_SCHEMA, LINES_SCHEMA, rows, zipped

from saleyard.operators.aliases import ConflictingAliasError, alias_lookup
from saleyard.operators.parse import parse_sales
from saleyard.operators.quality import type_checks
from saleyard.sources.lines import read_dat_files, sale_line_scan
from saleyard.streaming.incremental import StagingStore


def test_every_conflicting_alias_can_be_found(spark):
    aliases = [(f"PLACE {i}", "2000", name) for i in range(25) for name in ("A", "B")]
    scanned = spark.createDataFrame([*aliases, ("FINE", "2000", "A")], "locality_key string, postcode_key string, canonical_key string")
    with pytest.raises(ConflictingAliasError, match="^25 alias keys") as failure:
        alias_lookup(scanned)
    found = spark.read.parquet(failure.value.path)
    assert {r.locality_key for r in found.collect()} == {f"PLACE {i}" for i in range(25)}


def test_dat_files_lose_only_their_bad_bytes(spark, scratch):
    # Made up for the test: one byte that is not UTF-8, and one real replacement character.
    Path(scratch, "x.DAT").write_bytes(b"A\xff1\r\nB" + "�2".encode() + b"\n")
    assert [r.value for r in read_dat_files(spark, scratch).orderBy("line_no").collect()] == ["A1", "B�2"]


def test_redelivered_member_without_sales_replaces_the_older_one(spark, scratch):
    sale = "B;001;5;1;20240101;;;1;A ST;SYDNEY;2000;500;M;20240110;20240201;500;R2;R;RES;;;;;AT5\n"
    lines = spark.createDataFrame([], LINES_SCHEMA)
    archives = spark.createDataFrame([("w.zip", zipped({"a.DAT": sale, "b.DAT": sale}), dt.datetime(2024, 1, 1)),
                                      ("w_r2.zip", zipped({"a.DAT": "Z;0\n"}), dt.datetime(2024, 2, 1))], ARCHIVE_SCHEMA)
    store = StagingStore(spark, scratch)
    store.run(lines, archives, until=dt.datetime(2024, 1, 10))
    assert [r[0] for r in rows(store.staged())] == ["a.DAT", "b.DAT"]
    store.run(lines, archives)
    assert rows(store.staged()) == rows(parse_sales(sale_line_scan(lines.drop("received_at"), archives)))
    assert [r[0] for r in rows(store.staged())] == ["b.DAT"]


def test_type_checks_name_all_rules_without_sale_lines(spark, scratch):
    lines = spark.createDataFrame([("f", 1, "Z;1")], "source_file string, line_no int, value string")
    for name, given in (("no_sales", lines), ("no_lines", lines.where("false"))):
        found = type_checks(given, f"{scratch}/{name}")
        assert sorted(tuple(r) for r in found.collect()) == [
            ("contract_date_valid", 0, 0), ("postcode_four_digits", 0, 0), ("price_numeric", 0, 0)]
