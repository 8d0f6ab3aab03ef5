"""Connected groups of linked items.

Links are rewritten in alternating passes until every item points at the smallest
item of its group. Each pass takes minima per item with a map-side partial step
and joins them back, so no task gathers an item's links, and the number of
passes grows with the logarithm of a group's extent rather than with the extent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.storage import ensure_checkpoint_dir


def _star(links: DataFrame) -> DataFrame:
    """Relinks each item's partners ``b`` to the smallest item among its partners and itself."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.join(least, "a")


def smallest_members(links: DataFrame) -> DataFrame:
    """The smallest item that each linked item can reach: ``(item, smallest)``.

    ``links`` holds pairs ``(a, b)`` of any orderable type, in either direction. Items
    without a link to another one have no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ordered = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = links.select(ordered("a", "b").alias("l")).select("l.*").where("a != b").distinct().checkpoint()
    state = None
    while True:
        # Larger partners move to the item's smallest partner, then smaller ones do, the item with them.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _star(large)
        links = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b"))).where("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    smallest = links.select(F.col("a").alias("item"), F.col("b").alias("smallest"))
    return smallest.unionByName(links.select(F.col("b").alias("item"), F.col("b").alias("smallest")).distinct())
