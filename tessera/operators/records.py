"""Keyed record tables: key checks, typed loads, lookups and batched increments.

These are bulk, table-level forms of single-record database operations: a
unique index becomes a key check before a write, a secondary index becomes a
partitioned layout that lets a filter skip files, and a transactional
``total + 10`` becomes a batch of keyed increments applied in one join.

Skew. One key may own a large share of rows (a busy order receives many
increments, a repeated id many copies). Every per-key count or sum here is a
group-by with a map-side partial aggregate, so a hot key costs one row per
partition in the shuffle; joins against the aggregated side see each key
once, and adaptive execution splits a skewed partition of the raw side.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.storage import ensure_checkpoint_dir, fresh_path

# Declared schema of the customer table.
MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("phone", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key: ``(keys..., n)``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def unique_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every key held by two or more rows, exact copies included: ``(keys..., n)``."""
    return key_counts(df, keys).filter(F.col("n") > 1)


def split_by_key_uniqueness(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: rows whose key occurs once, and every row of a repeated key.

    Only keys are counted, so no other column is shuffled for it. The repeated
    keys are usually few; Spark then broadcasts them after its size check and
    neither side of the table moves. Rows without a key count as one key's.
    """
    repeated = unique_key_violations(df, keys).select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def equality_lookup(df: DataFrame, column: str, value) -> DataFrame:
    """All rows whose ``column`` equals ``value``; nulls never match.

    On a Parquet scan the predicate reaches the reader as a pushed filter, and
    on a table partitioned by ``column`` it becomes a partition filter that
    skips every other folder.
    """
    return df.filter(F.col(column) == F.lit(value))


def sum_increments(deltas: DataFrame, key: str, value: str) -> DataFrame:
    """Sum of the non-null increments per key: ``(key, value)``; repeated rows each count."""
    return deltas.filter(F.col(value).isNotNull()).groupBy(key).agg(F.sum(value).alias(value))


def apply_increments(table: DataFrame, deltas: DataFrame, key: str, column: str, delta: str = "delta") -> DataFrame:
    """The table with every key's increments added to ``column``; none lost, none invented.

    Increments are summed per key first (exact decimal arithmetic, with a
    partial aggregate so a busy key is pre-summed on every executor), then
    left-joined: keys without increments keep their value and increments for
    unknown keys are ignored. The sum is cast back to the column's type.
    """
    sums = sum_increments(deltas, key, delta)
    kind = table.schema[column].dataType
    joined = table.join(sums, key, "left")
    updated = (F.col(column) + F.coalesce(F.col(delta), F.lit(0))).cast(kind)
    return joined.select(*[updated.alias(c) if c == column else F.col(c) for c in table.columns])


def running_balances(table: DataFrame, deltas: DataFrame, key: str, column: str, time: str, delta: str = "delta",
                     part: str = "hour") -> DataFrame:
    """Every booking with the balance after it: ``(key, time, change, balance)``.

    A key's increments at one time are one booking, summed first with a map-side
    partial step. A balance is the table's value plus a prefix sum. One key may hold a
    large share of all bookings, so its prefix sums are formed in two steps: over
    the totals of its ``part``s of time, few rows however busy it is, and within
    each part, which are separate groups. All sums are exact decimals.
    """
    changes = deltas.filter(F.col(delta).isNotNull()).groupBy(key, time).agg(F.sum(delta).alias("change"))
    changes = changes.withColumn("_part", F.date_trunc(part, time))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = changes.groupBy(key, "_part").agg(F.sum("change").alias("_total"))
    starts = totals.withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0))).join(table.select(key, column), key)
    within = Window.partitionBy(key, "_part").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("_running", F.sum("change").over(within)).join(starts, [key, "_part"])
    kind = table.schema[column].dataType
    balance = F.col(column) + F.col("_start") + F.col("_running")
    return running.select(key, time, F.col("change").cast(kind).alias("change"), balance.cast(kind).alias("balance"))


def _guard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds to each booking the balance it leads to and whether it is refused; a part's rows come one after the other."""
    place, balance = None, 0
    for batch in batches:
        after, refused = np.zeros(len(batch), np.int64), np.zeros(len(batch), bool)
        for i, (key, part, start, units) in enumerate(zip(*(batch[c].tolist() for c in ("key", "part", "start", "units")))):
            if place != (key, part):
                place, balance = (key, part), start
            after[i] = balance + units
            refused[i] = units < 0 and after[i] < 0
            if not refused[i]:
                balance += units
        yield batch.assign(after=after, refused=refused)


def guarded_increments(table: DataFrame, deltas: DataFrame, key: str, column: str, time: str, delta: str = "delta",
                       part: str = "hour") -> tuple[DataFrame, DataFrame]:
    """The table after its increments in the order of ``time``, without those that would overdraw it; and the refused ones.

    An increment below 0 that would bring the balance below 0 is refused and changes
    nothing. At equal times the larger one comes first, and increments without a time
    precede all others. The table gets the columns ``refused``, a number, and ``refused_sum``.
    Its key is unique, and amounts in the column's smallest unit fit 64 bits.

    Whether an increment is refused depends on all before it, yet one key may hold a
    large share of them. So its bookings are cut into ``part``s of time that are applied
    at once, each from a guessed balance: as if nothing before were refused. A
    part's decisions hold for a range of balances around the guess. Where the balance
    that the earlier parts really lead to lies outside, the part is applied again from that one.
    Each pass settles at least the first open part of every key, and usually all but those near 0.
    """
    spark, kind = table.sparkSession, table.schema[column].dataType
    ensure_checkpoint_dir(spark)
    path, unit = fresh_path(spark, "guarded-increments"), Decimal(1).scaleb(-kind.scale)
    units = lambda name: (F.col(name).cast(kind) / F.lit(unit)).cast("long")
    amount = lambda value: (value.cast("decimal(20,0)") * F.lit(unit)).cast(kind)
    opening = table.where(F.col(column).isNotNull()).select(F.col(key).alias("key"), units(column).alias("opening"))
    since = F.coalesce(F.unix_seconds(F.date_trunc(part, time)), F.lit(-(1 << 62)))
    bookings = deltas.where(F.col(delta).isNotNull()).select(
        F.col(key).alias("key"), since.alias("part"), F.col(time).alias("time"), units(delta).alias("units"))
    bookings = bookings.join(opening.select("key"), "key", "left_semi").checkpoint()
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def started(parts: DataFrame) -> DataFrame:
        start = F.col("opening") + F.coalesce(F.sum("change").over(before), F.lit(0))
        return parts.join(opening, "key").withColumn("start", start).drop("opening")

    parts = bookings.groupBy("key", "part").agg(F.sum("units").alias("change"))
    settled, stale, number = None, started(parts).select("key", "part", "start").checkpoint(), 0
    while not stale.isEmpty():
        rows = bookings.join(stale, ["key", "part"]).repartition("key", "part")
        rows = rows.sortWithinPartitions("key", "part", "time", F.desc("units"))
        schema = T.StructType([*rows.schema.fields, T.StructField("after", T.LongType()), T.StructField("refused", T.BooleanType())])
        rows.mapInPandas(_guard, schema).write.parquet(f"{path}/pass={number}")
        taken = F.when(~F.col("refused"), F.col("units"))
        applied = spark.read.parquet(f"{path}/pass={number}").groupBy("key", "part").agg(
            F.coalesce(F.sum(taken), F.lit(0)).alias("change"),
            (F.first("start") - F.min(F.when(taken < 0, F.col("after")))).alias("least"),
            (F.first("start") - F.max(F.when(F.col("refused"), F.col("after")))).alias("below"),
            F.lit(number).alias("pass"))
        settled = applied if settled is None else settled.join(stale, ["key", "part"], "left_anti").unionByName(applied)
        settled = settled.checkpoint()
        outside = (F.col("start") < F.col("least")) | (F.col("start") >= F.col("below"))
        stale, number = started(settled).where(outside).select("key", "part", "start").checkpoint(), number + 1
    if settled is None:
        return (table.withColumns({"refused": F.lit(0).cast("long"), "refused_sum": F.lit(0).cast(kind)}),
                deltas.select(key, delta, time).limit(0))
    judged = spark.read.parquet(path).where("refused").join(settled.select("key", "part", "pass"), ["key", "part", "pass"])
    refusals = judged.groupBy("key").agg(F.count("*").alias("refused"), F.sum("units").alias("refused_units"))
    sums = settled.groupBy("key").agg(F.sum("change").alias("change")).join(refusals, "key", "left")
    zero = F.lit(0).cast("long")
    total = (F.col(column) + amount(F.coalesce("change", zero))).cast(kind)
    result = table.join(sums, table[key] == sums["key"], "left").select(
        *((total if c == column else table[c]).alias(c) for c in table.columns),
        F.coalesce("refused", zero).alias("refused"), amount(F.coalesce("refused_units", zero)).alias("refused_sum"))
    return result, judged.select(F.col("key").alias(key), amount(F.col("units")).alias(delta), F.col("time").alias(time))


def unknown_key_rows(deltas: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Rows of ``deltas`` whose key matches no row of ``table``, all columns unchanged."""
    return deltas.join(table.select(key), key, "left_anti")


def with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, in its order and cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Writes ``df`` to the new folder ``path``, laid out in one folder per value of ``column``.

    Rows are first rebalanced on ``column``, so each value's folder is written by
    few tasks and adaptive execution splits a value held by many rows over
    several; nulls get Hive's default partition folder.
    """
    df.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(path)


def write_sorted(df: DataFrame, path: str, column: str) -> None:
    """Writes ``df`` to the new folder ``path`` range-partitioned and sorted on ``column``.

    The layout for a key with too many values for one folder each (an id, a
    phone number): each file and row group then covers a narrow range of the
    key, and Parquet's min/max statistics let an equality lookup skip every
    row group whose range cannot hold the value. A hash of the row
    breaks ties, so a value held by many rows spreads over several files instead of
    piling into one task. Bloom filters tell values that lie within a row group's
    range but not in it. Pages are kept short, since within a row group that does
    hold the value only the pages with it are decoded.
    """
    ordered = df.repartitionByRange(F.col(column), F.xxhash64(*df.columns)).sortWithinPartitions(column)
    ordered.write.option(f"parquet.bloom.filter.enabled#{column}", "true").option("parquet.page.row.count.limit", "1000").parquet(path)
