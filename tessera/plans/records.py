"""Batch jobs over keyed record tables: customers and an order ledger.

Each job takes a session and the folder of Parquet tables holding
``members (member_id, name, age, phone, address)``, ``ledger (order_id,
total)`` and ``ledger_deltas (order_id, delta, created_at)``. Jobs that store a
table write it under ``out`` (by default a folder under the session's work
root, see ``tessera.storage``) and return the stored table read back, so the
result is what a later reader of the table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import records as ops
from tessera.sources.tables import read_table
from tessera.storage import new_version

MEMBER_KEY = ["member_id"]
LOOKUP_AGE = 30
LOOKUP_ID = 1


def members_of(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer records cast to the declared member schema."""
    return ops.with_schema(read_table(spark, root, "members"), ops.MEMBER_SCHEMA)


def member_table_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads customers into a table keyed by id; every row of a repeated id goes to quarantine.

    The key is checked before anything is written. Each run then creates the
    target table from nothing as a new version of ``out`` that replaces the
    earlier table, with the declared schema. The quarantine output next to it
    holds the rows that were kept out, so nothing is silently lost.
    """
    clean, quarantine = ops.split_by_key_uniqueness(members_of(spark, root), MEMBER_KEY)
    with new_version(spark, out, "member_table") as base:
        quarantine.write.parquet(f"{base}/quarantine")
        clean.write.parquet(f"{base}/table")
    return spark.read.schema(ops.MEMBER_SCHEMA).parquet(f"{base}/table")


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every customer id held by more than one row, with its number of rows."""
    return ops.unique_key_violations(members_of(spark, root), MEMBER_KEY)


def member_age_lookup(spark: SparkSession, root: str, age: int = LOOKUP_AGE) -> DataFrame:
    """All customer records of one age; the filter reaches the Parquet reader."""
    return ops.equality_lookup(members_of(spark, root), "age", age)


def partitioned_age_lookup(spark: SparkSession, root: str, age: int = LOOKUP_AGE, out: str | None = None) -> DataFrame:
    """Customers laid out by age, then looked up in the one folder of ``age``.

    Null ages get a folder of their own. The lookup is a partition filter, so
    the scan lists and reads only ``age=<age>``.
    """
    with new_version(spark, out, "members_by_age") as path:
        ops.write_partitioned(members_of(spark, root), path, "age")
    table = spark.read.schema(ops.MEMBER_SCHEMA).parquet(path)
    return ops.equality_lookup(table, "age", age).select(*ops.MEMBER_SCHEMA.fieldNames())


def member_id_lookup(spark: SparkSession, root: str, member_id: int = LOOKUP_ID, out: str | None = None) -> DataFrame:
    """All records of one customer id, from a stored copy of the table sorted for lookups by any id."""
    with new_version(spark, out, "members_by_id") as path:
        ops.write_sorted(members_of(spark, root), path, "member_id")
    return ops.equality_lookup(spark.read.schema(ops.MEMBER_SCHEMA).parquet(path), "member_id", member_id)


def ledger_statement(spark: SparkSession, root: str) -> DataFrame:
    """Every booking on every order with the balance after it; bookings on unknown orders are left out."""
    ledger, deltas = read_table(spark, root, "ledger"), read_table(spark, root, "ledger_deltas")
    return ops.running_balances(ledger, deltas, "order_id", "total", "created_at")


def ledger_increments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Applies all increments to the ledger as a new snapshot; unknown-order increments are set aside.

    Each run writes a new version of ``out`` with a ``snapshot`` of the ledger's own
    schema and the increments whose order is missing as ``unapplied``; the input
    ledger is never modified.
    """
    ledger = read_table(spark, root, "ledger")
    deltas = read_table(spark, root, "ledger_deltas")
    with new_version(spark, out, "ledger") as base:
        ops.unknown_key_rows(deltas, ledger, "order_id").write.parquet(f"{base}/unapplied")
        ops.apply_increments(ledger, deltas, "order_id", "total").write.parquet(f"{base}/snapshot")
    return spark.read.schema(ledger.schema).parquet(f"{base}/snapshot")


def ledger_guarded_increments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Applies increments in the order of booking, refusing each one that would overdraw its order.

    Each run writes a new version of ``out`` with a ``snapshot`` of the ledger's own schema,
    the ``refused`` increments and, ``unapplied``, those whose order is missing. Returns the
    ledger with the number and sum of each order's refused increments.
    """
    ledger, deltas = read_table(spark, root, "ledger"), read_table(spark, root, "ledger_deltas")
    applied, refused = ops.guarded_increments(ledger, deltas, "order_id", "total", "created_at")
    with new_version(spark, out, "guarded_ledger") as base:
        applied.write.parquet(f"{base}/totals")
        totals = spark.read.parquet(f"{base}/totals")
        totals.select(*ledger.columns).write.parquet(f"{base}/snapshot")
        refused.write.parquet(f"{base}/refused")
        ops.unknown_key_rows(deltas, ledger, "order_id").write.parquet(f"{base}/unapplied")
    return totals.select("order_id", "total", "refused", "refused_sum")


def unknown_key_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Increments whose order is not in the ledger, unchanged and with repeats."""
    return ops.unknown_key_rows(read_table(spark, root, "ledger_deltas"), read_table(spark, root, "ledger"), "order_id")


def ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    """Money totals around a batch of increments, one row per measure: ``(measure, amount)``.

    ``before`` and ``after`` are the ledger sums without and with the
    increments, ``applied`` the non-null increments of known orders and
    ``unapplied`` those of unknown orders. A correct batch has
    ``after = before + applied``, and ``applied + unapplied`` is the sum of
    all non-null increments. All four sums come from one aggregation over a
    tagged union, so each input is scanned once per measure and nothing is
    joined to a global aggregate.
    """
    ledger = read_table(spark, root, "ledger")
    deltas = read_table(spark, root, "ledger_deltas")
    known = deltas.join(ledger.select("order_id"), "order_id", "left_semi")
    parts = [
        ("before", ledger, "total"),
        ("after", ops.apply_increments(ledger, deltas, "order_id", "total"), "total"),
        ("applied", known, "delta"),
        ("unapplied", ops.unknown_key_rows(deltas, ledger, "order_id"), "delta"),
    ]
    tagged = None
    for measure, df, column in parts:
        part = df.select(F.lit(measure).alias("measure"), F.col(column).cast("decimal(38,2)").alias("amount"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("measure").agg(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(38,2)")).alias("amount"))
