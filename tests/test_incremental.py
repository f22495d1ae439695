"""Incremental staging equals a full parse after stops, a lost commit and a late re-delivery."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from saleyard.operators.parse import parse_sales
from saleyard.sources.lines import sale_line_scan
from saleyard.streaming.incremental import StagingStore

LINES_SCHEMA = "source_file string, line_no int, value string, received_at timestamp_ntz"
ARCHIVE_SCHEMA = "archive_name string, content binary, received_at timestamp_ntz"


def zipped(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for k, v in members.items():
            zf.writestr(k, v)
    return bytearray(buf.getvalue())


def inputs(spark):
    d = dt.datetime
    rec = "B;001;{p};1;20240101;;;1;A ST;SYDNEY;2000;500;M;20240110;20240201;{price};R2;R;RES;;;;;{dn}"
    lines = [("f1.DAT", 1, rec.format(p=1, price=100, dn="AT1"), d(2024, 1, 1)),
             ("f1.DAT", 2, "Z;1", d(2024, 1, 1)),
             ("f2.DAT", 1, rec.format(p=2, price=200, dn="AT2"), d(2024, 1, 8)),
             ("f3.DAT", 1, rec.format(p=3, price=300, dn="AT3"), d(2024, 1, 15)),
             ("f3.DAT", 2, rec.format(p=4, price=400, dn="AT4"), d(2024, 1, 15))]
    archives = [
        # A week delivered twice; the re-delivery (later name) amends one price and arrives last.
        ("weekly_20240122_000.zip", zipped({"a1.DAT": rec.format(p=5, price=500, dn="AT5") + "\n",
                                            "readme.txt": "x"}), d(2024, 1, 22)),
        ("weekly_20240122_000_r2.zip", zipped({"a1.DAT": rec.format(p=5, price=555, dn="AT5") + "\n"}),
         d(2024, 2, 1)),
    ]
    return (spark.createDataFrame(lines, LINES_SCHEMA), spark.createDataFrame(archives, ARCHIVE_SCHEMA))


def rows(df):
    return sorted((r.source_file, r.line_no, r.property_id, r.purchase_price) for r in df.collect())


def test_batches_stops_and_redelivery(spark, scratch):
    lines, archives = inputs(spark)
    store = StagingStore(spark, scratch)
    assert store.run(lines, archives, until=dt.datetime(2024, 1, 10), max_units=1).committed
    lost = store.run(lines, archives, until=dt.datetime(2024, 1, 10), commit=False)
    assert lost.units == 1 and not lost.committed
    assert store.staged().count() == 1
    while store.run(lines, archives, until=dt.datetime(2024, 1, 25), max_units=2).units:
        pass
    assert (("a1.DAT", 1, "5", 500.0)) in rows(store.staged())
    store.run(lines, archives)
    full = parse_sales(sale_line_scan(lines.drop("received_at"), archives))
    assert rows(store.staged()) == rows(full)
    assert ("a1.DAT", 1, "5", 555.0) in rows(store.staged())
    before = rows(store.staged())
    assert store.run(lines, archives).units == 0
    assert rows(store.staged()) == before


def test_old_lines_are_not_listed_again(spark, scratch):
    lines, archives = inputs(spark)
    lines.write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    store = StagingStore(spark, f"{scratch}/store", lookback=dt.timedelta(days=8))
    assert store.run(lines, archives, until=dt.datetime(2024, 1, 9)).units == 2
    late = [(name, 1, "Z;1", when) for name, when in (("late.DAT", dt.datetime(2024, 1, 2)), ("old.DAT", dt.datetime(2023, 12, 1)))]
    more = lines.unionByName(spark.createDataFrame(late, LINES_SCHEMA))
    assert {r.name for r in store.pending(more, archives).collect()} == {
        "late.DAT", "f3.DAT", "weekly_20240122_000.zip", "weekly_20240122_000_r2.zip"}
    plan = store.pending(lines, archives)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(received_at,2023-12-31T00:00" in plan
    assert store.catch_up(lines, archives, max_units=1) == 3
    assert rows(store.staged()) == rows(parse_sales(sale_line_scan(lines.drop("received_at"), archives)))
