"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equal length in words. Slot ``i`` goes to the
source in whose share of the slots the point ``i * a mod m`` falls, with ``m``
slots in all and ``a`` coprime to ``m`` near its golden section: every source
gets exactly its number of slots, spread evenly over the whole mix. Each
source's documents, shuffled by a hash, form one stream of words, cut into
blocks of a slot's length; the source's ``r``-th slot takes its ``r``-th block,
and a source wanted more than once over starts its stream again.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the input, and how often a document may be taken at most.
TOTAL_SHARE = 1.5
MOST_PASSES = 2
SLOT_WORDS = 2048
#: Parts into which each source's stream is split to add up word positions.
STREAM_PARTS = 4096
#: Slots that are ranked together.
CHUNK = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words wanted of each source: shares by weight, none above MOST_PASSES times its size, the excess shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    left, full, targets = TOTAL_SHARE * sum(sizes.values()), set(), {}
    while True:
        open_weight = sum(weight[s] for s in names if s not in full)
        targets = {s: float(MOST_PASSES * sizes[s]) if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and targets[s] > MOST_PASSES * sizes[s]}
        if not above:
            return targets
        full |= above
        left -= sum(MOST_PASSES * sizes[s] for s in above)


def in_parts(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``part``, the hashed part of its source's shuffled stream, and ``offset``, the first word's position in it."""
    rows = docs.withColumn("_hash", F.xxhash64("doc_id", "size"))
    rows = rows.withColumn("part", F.pmod("_hash", F.lit(STREAM_PARTS)))
    within = Window.partitionBy("source", "part").orderBy("_hash", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("offset", F.sum("size").over(within) - F.col("size")).drop("_hash")


def stream_parts(docs: DataFrame) -> DataFrame:
    """The ``words`` in each ``part`` of each ``source``, and those ``before`` it in the source's stream."""
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part = F.pmod(F.xxhash64("doc_id", "size"), F.lit(STREAM_PARTS)).alias("part")
    parts = docs.groupBy("source", part).agg(F.sum("size").alias("words"))
    return parts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))


def place_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``size`` and ``source``) plus ``start``, the first word's position in its source's shuffled stream.

    Positions are added up within hashed parts of a source and then over the parts,
    so a source of any size is spread over many tasks.
    """
    parts = stream_parts(docs).select(F.col("source").alias("_s"), F.col("part").alias("_p"), "before")
    rows = in_parts(docs).join(parts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("part") == F.col("_p")))
    return rows.withColumn("start", F.col("before") + F.col("offset")).drop("part", "offset", "_s", "_p", "before")


def golden_step(m: int) -> int:
    """A number coprime to ``m`` near its golden section whose multiples modulo ``m`` spread most evenly.

    Evenness is that of the section itself: no large quotient in Euclid's algorithm.
    """
    def unevenness(a: int) -> int:
        largest, b = 0, m
        while a:
            largest, a, b = max(largest, b // a), b % a, a
        return largest if b == 1 else m + 1

    near = round(m * 0.6180339887498949)
    return min(range(max(1, near - 50), near + 51), key=lambda a: (unevenness(a), abs(a - near))) if m > 1 else 1


def schedule(spark: SparkSession, targets: dict[str | None, float]) -> DataFrame:
    """``slot``, ``source`` and ``block``: which block of which source fills each slot of the mix."""
    names = [s for s, words in targets.items() if round(words) > 0]
    ends = np.cumsum([math.ceil(round(targets[s]) / SLOT_WORDS) for s in names])
    m = int(ends[-1]) if names else 0
    high, low = divmod(golden_step(m), 1 << 20)

    @F.pandas_udf("int")
    def owner(points: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, points.to_numpy(), side="right").astype(np.int32))

    # The product is taken in two halves, so that it fits 64 bits for up to 2^40 slots.
    point = (F.col("slot") * high % max(m, 1) * (1 << 20) + F.col("slot") * low) % max(m, 1)
    slots = spark.range(m).withColumnRenamed("id", "slot").withColumn("owner", owner(point)).withColumn("chunk", F.floor(F.col("slot") / CHUNK))
    before = Window.partitionBy("owner").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = slots.groupBy("owner", "chunk").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    ranked = slots.withColumn("rank", F.row_number().over(Window.partitionBy("owner", "chunk").orderBy("slot")))
    name = F.element_at(F.array(*map(F.lit, names or [""])), F.col("owner") + 1)
    return ranked.join(chunks, ["owner", "chunk"]).select("slot", name.alias("source"), (F.col("before") + F.col("rank") - 1).alias("block"))


def wanted_words(docs: DataFrame) -> tuple[DataFrame, dict[str | None, float]]:
    """``source_size`` and ``target`` of each ``source``, and the targets by source."""
    sizes = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(sizes)
    rows = [(s, sizes[s], targets[s]) for s in sizes]
    return docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double"), targets


def mix_sources(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The placed documents and the pieces of them that make up the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``size``. The first result adds
    ``start`` and ``target``, the words wanted of the document's source, and
    ``source_size``. The second has one row per slot and document in it: ``slot``,
    ``source``, ``start``, ``pass`` (0 or 1) and the piece's ``first`` and ``last``
    word. Sources are listed on the driver, one row each. Null sources form a source
    of their own, documents without words are never taken, repeated rows take
    places of their own, and an empty table gives an empty mix.
    """
    wanted, targets = wanted_words(docs)
    wanted = wanted.withColumnRenamed("source", "_s")
    placed = place_documents(docs).join(wanted, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    passes = placed.where("size > 0").select("source", "start", "size", "source_size", "target", F.explode(F.array(*map(F.lit, range(MOST_PASSES)))).alias("pass"))
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    passes = passes.withColumn("begin", begin).withColumn("end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("long")))
    blocks = F.sequence(F.floor(F.col("begin") / SLOT_WORDS), F.floor((F.col("end") - 1) / SLOT_WORDS))
    cut = passes.where("begin < end").withColumn("block", F.explode(blocks))
    slots = schedule(docs.sparkSession, targets).withColumnRenamed("source", "_s").withColumnRenamed("block", "_b")
    pieces = cut.join(slots, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")))
    return placed, pieces.select(
        "slot", "source", "start", "pass",
        (F.greatest("begin", F.col("block") * SLOT_WORDS) - F.col("begin")).alias("first"),
        (F.least("end", (F.col("block") + 1) * SLOT_WORDS) - F.col("begin") - 1).alias("last"))


def words_taken(docs: DataFrame) -> DataFrame:
    """``docs`` with ``start``, ``source_size``, ``target`` and the words ``taken`` in each pass, as an array."""
    placed, pieces = mix_sources(docs)
    in_pass = [F.sum(F.when(F.col("pass") == p, F.col("last") - F.col("first") + 1).otherwise(0)) for p in range(MOST_PASSES)]
    taken = pieces.groupBy(F.col("source").alias("_s"), F.col("start").alias("_at")).agg(F.array(*in_pass).alias("taken"), F.min("slot").alias("slot"))
    same = F.col("source").eqNullSafe(F.col("_s")) & (F.col("start") == F.col("_at")) & (F.col("size") > 0)
    return placed.join(taken, same, "left").drop("_s", "_at")


def part_slots(docs: DataFrame) -> DataFrame:
    """The slots of each part of a source's stream, one row for each pass that takes words of it.

    ``source`` must not be null. ``before`` is the part's position in the stream and
    ``begin`` that in all passes over it. ``slots`` has the slots of the part's blocks, in
    order, and ``stop`` is the position at which the source reaches its target.
    """
    wanted, targets = wanted_words(docs)
    passes = stream_parts(docs).join(wanted, "source").withColumn("pass", F.explode(F.array(*map(F.lit, range(MOST_PASSES)))))
    passes = passes.withColumn("begin", F.col("before") + F.col("pass") * F.col("source_size")).withColumn("stop", F.round("target").cast("long"))
    end = F.least(F.col("begin") + F.col("words"), F.col("stop"))
    blocks = F.sequence(F.floor(F.col("begin") / SLOT_WORDS), F.floor((end - 1) / SLOT_WORDS))
    cut = passes.where(F.col("begin") < end).withColumn("block", F.explode(blocks))
    # A source's blocks fill its slots in order, so sorting the slots puts them in the order of the blocks.
    slots = F.sort_array(F.collect_list("slot")).alias("slots")
    return cut.join(schedule(docs.sparkSession, targets), ["source", "block"]).groupBy("source", "part", "before", "begin", "stop").agg(slots)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as whole documents, each as often as it is taken.

    A document lies at the slot of its first word, once for each pass over its
    source, so repeats are a pass apart. The one at which a source reaches its target
    is taken if that ends nearer to the target than leaving it out. The columns are
    those of ``docs``, and the rows lie in the order of the mix.

    Texts are shuffled twice: to their part of the source's stream, where they also
    meet its slots, and to their place in the mix.
    """
    # Null gets a name, the last one, since Spark would shuffle the texts again to join them by a key that may be null.
    source = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source")
    rows = docs.select("doc_id", source, word_count(F.col("text")).alias("size"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    placed = in_parts(rows).join(part_slots(rows), ["source", "part"]).withColumn("first", F.col("begin") + F.col("offset"))
    words = F.least(F.col("first") + F.col("size"), F.col("stop")) - F.col("first")
    taken = placed.where((F.col("size") > 0) & (2 * words >= F.col("size")))
    block = F.floor(F.col("first") / SLOT_WORDS) - F.floor(F.col("begin") / SLOT_WORDS)
    order = ["slot", "source", "start"]
    taken = taken.select(F.get("slots", block.cast("int")).alias("slot"), "source", (F.col("before") + F.col("offset")).alias("start"), "row")
    return taken.repartitionByRange(*order).sortWithinPartitions(*order).select(*(F.col("row")[c].alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    total = F.coalesce(F.aggregate("taken", F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))
    return words_taken(docs).select("doc_id", "size", "source_size", "target", total.cast("long").alias("taken"))
