"""Pairs of items that share a group, with large groups split across tasks.

A self-join on the group key sends every pair of a group to one task, so
an order holding a third of all items would be paired by a single core.
Here a group of ``n`` items is cut into ``ceil(n / block)`` blocks by a
hash of the item, and the pairs of each block pair (i, j) are produced
under their own join key (group, i, j).  Each pair still appears exactly
once, and no task pairs more than ``block`` items with ``block`` items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most items of one group paired within a single join key.
BLOCK_ITEMS = 2000


def pairs_within_groups(df: DataFrame, group: str, item: str, ordered: bool, block: int = BLOCK_ITEMS) -> DataFrame:
    """One row ``(group, first, second)`` per pair of different items in a group.

    ``df`` must hold each (group, item) once.  With ``ordered`` both
    (a, b) and (b, a) are produced; otherwise only ``first < second``.
    """
    sizes = df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("_blocks"))
    tagged = df.join(sizes, group).withColumn("_b", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
    every_block = F.sequence(F.lit(0), F.col("_blocks") - 1)
    left = tagged.select(
        F.col(group).alias("_g"), F.col("_b").alias("_bl"), F.explode(every_block).alias("_br"), F.col(item).alias("first")
    )
    right = tagged.select(
        F.col(group).alias("_g"), F.explode(every_block).alias("_bl"), F.col("_b").alias("_br"), F.col(item).alias("second")
    )
    link = F.col("first") != F.col("second") if ordered else F.col("first") < F.col("second")
    return left.join(right, ["_g", "_bl", "_br"]).where(link).select(F.col("_g").alias(group), "first", "second")
