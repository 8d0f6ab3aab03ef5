"""Record-table operators on small hand-built tables with repeated and missing keys."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tessera.operators import records as ops
from tessera.plans.records import partitioned_age_lookup
from tessera.sources.points import read_labelled_points
from tessera.storage import latest_version

LEDGER = [(1, Decimal("5.00")), (2, Decimal("0.00")), (3, Decimal("99.99"))]
DELTAS = [
    (1, Decimal("10.00")), (1, Decimal("10.00")), (1, None), (2, Decimal("-0.01")),
    (7, Decimal("3.00")), (7, None),
]


def test_apply_increments_counts_every_row(spark):
    ledger = spark.createDataFrame(LEDGER, "order_id BIGINT, total DECIMAL(18,2)")
    deltas = spark.createDataFrame(DELTAS, "order_id BIGINT, delta DECIMAL(18,2)")
    out = ops.apply_increments(ledger, deltas, "order_id", "total")
    assert out.schema == ledger.schema
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, Decimal("25.00")), (2, Decimal("-0.01")), (3, Decimal("99.99"))
    ]
    unknown = sorted((tuple(r) for r in ops.unknown_key_rows(deltas, ledger, "order_id").collect()), key=str)
    assert unknown == [(7, Decimal("3.00")), (7, None)]


def test_split_by_key_uniqueness_quarantines_every_copy(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "C"), (4, None)]
    df = spark.createDataFrame(rows, "id BIGINT, v STRING")
    clean, quarantine = ops.split_by_key_uniqueness(df, ["id"])
    assert sorted((tuple(r) for r in clean.collect()), key=str) == [(1, "a"), (4, None)]
    assert sorted(tuple(r) for r in quarantine.collect()) == [(2, "b"), (2, "b"), (3, "C"), (3, "c")]
    assert sorted(tuple(r) for r in ops.unique_key_violations(df, ["id"]).collect()) == [(2, 2), (3, 2)]


def test_partitioned_lookup_reads_one_folder(spark, tmp_path):
    rows = [(1, "A", 30, "0123456789", "x"), (2, "B", None, None, "y"), (3, "C", 31, "0-12", "z"),
            (1, "A", 30, "0123456789", "x")]
    root = tmp_path / "tables"
    spark.createDataFrame(rows, "member_id BIGINT, name STRING, age INT, phone STRING, address STRING") \
        .write.parquet(str(root / "members.parquet"))
    out = str(tmp_path / "by_age")
    result = partitioned_age_lookup(spark, str(root), 30, out)
    assert sorted(tuple(r) for r in result.collect()) == [(1, "A", 30, "0123456789", "x")] * 2
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(age" in plan and "(age" in plan
    assert sorted(p.name for p in Path(latest_version(spark, out).removeprefix("file:")).iterdir() if p.is_dir()) == [
        "age=30", "age=31", "age=__HIVE_DEFAULT_PARTITION__"
    ]


def test_labelled_points_reader(spark, tmp_path):
    (tmp_path / "a.csv").write_text("class,x1,x2\n1,0.5,2\n,1e3,\n2,abc,3.25\nclass,x1,x2\n3,4,5,6\n1,0.5,2\n")
    got = sorted((tuple(r) for r in read_labelled_points(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([(1, 0.5, 2.0), (None, 1000.0, None), (2, None, 3.25), (3, 4.0, 5.0), (1, 0.5, 2.0)],
                         key=str)


def test_ledger_audit_balances_on_dirty_tables(spark):
    from tessera.plans.records import ledger_audit
    from tests.compare import data_dir

    for scale in ("sf0.001", "odd"):
        sums = {r.measure: r.amount for r in ledger_audit(spark, data_dir(scale)).collect()}
        assert sums["after"] == sums["before"] + sums["applied"]


def test_sorted_layout_lookup_returns_same_rows(spark, tmp_path):
    rows = [(i, f"n{i % 7}", 20 + i % 61, None, "x") for i in range(500)] + [(3, "n3", 23, None, "x")]
    df = spark.createDataFrame(rows, "member_id BIGINT, name STRING, age INT, phone STRING, address STRING")
    path = str(tmp_path / "sorted")
    ops.write_sorted(df, path, "member_id")
    back = ops.equality_lookup(spark.read.parquet(path), "member_id", 3)
    assert sorted(tuple(r) for r in back.collect()) == [(3, "n3", 23, None, "x")] * 2
    assert "PushedFilters: [IsNotNull(member_id), EqualTo(member_id,3)]" in back._jdf.queryExecution().executedPlan().toString()


def test_guarded_increments_match_one_by_one_booking(spark):
    rng = random.Random(5)
    start = datetime(2023, 3, 15)
    ledger = [(i, Decimal(rng.randrange(-500, 3000)) / 100) for i in range(40)] + [(98, None), (99, Decimal("7.00"))]
    # Order 0 holds most bookings and stays near zero, so parts of its day depend on each other.
    deltas = [(rng.choice([0, 0, 0, *range(45), None]), start + timedelta(minutes=5 * rng.randrange(72)), Decimal(rng.randrange(-900, 800)) / 100)
              for _ in range(1500)]
    deltas += [(1, start, None), (98, start, Decimal("-1.00")), (2, None, Decimal("-0.01")), *deltas[:20]]
    want, refused = {}, []
    for order, balance in ledger:
        n = total = 0
        bookings = [d for d in deltas if d[0] == order and d[2] is not None and balance is not None]
        for booking in sorted(bookings, key=lambda d: (d[1] is not None, d[1] or start, -d[2])):
            if booking[2] < 0 and balance + booking[2] < 0:
                n, total = n + 1, total + booking[2]
                refused.append((order, booking[2], booking[1]))
            else:
                balance += booking[2]
        want[order] = (order, balance, n, total)
    table = spark.createDataFrame(ledger, "id LONG, total DECIMAL(18,2)")
    rows = spark.createDataFrame(deltas, "id LONG, at TIMESTAMP, delta DECIMAL(18,2)")
    applied, kept_out = ops.guarded_increments(table, rows, "id", "total", "at")
    assert {r.id: tuple(r) for r in applied.collect()} == want
    order = lambda row: (row[0], row[1], str(row[2]))
    assert sorted(map(tuple, kept_out.collect()), key=order) == sorted(refused, key=order) and len(refused) > 100
    none, nothing = ops.guarded_increments(table, rows.limit(0), "id", "total", "at")
    assert {tuple(r) for r in none.collect()} == {(*r, 0, 0) for r in ledger} and nothing.count() == 0
