"""Mixing sources of text to target weights, by Sainte-Laguë apportionment.

Each source has a target in words. The mix is made of blocks of equal size.
Blocks go one by one to the source with the highest quotient target / (2n + 1),
where n is what it has so far, and a source's blocks go to its shards in the
same way, by shard size. Within a shard, documents lie in a seeded order and
its quota of blocks is read from the start, over and over if it is longer than
the shard. So every document is taken equally often, give or take one.

Only sizes are shuffled, never texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.storage import read_table, stored

# Words in a block.
BLOCK = 16
WHITE_SPACE = r"\x20\x09-\x0D"


def count_words(text: str) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    marked = F.regexp_replace(text, f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*", "x")
    # What white space is left stands before the first word.
    return F.coalesce(F.length(F.ltrim(F.translate(marked, "\t\n\x0b\x0c\r", "     "))), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: int, most: int) -> DataFrame:
    """Target of each source, from ``sizes`` with one row per ``source`` and its ``source_size``.

    Sources follow their code points, NULL last, and take the ``weights`` in
    turn. Together the targets make ``share`` percent of all words. None is above
    ``most`` times its source's size; what that leaves over goes to the others
    by weight. Adds ``number`` (of the source, from 0) and ``target``.
    """
    exact = "decimal(38,0)"
    number = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).alias("number")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    # A source is full once the share of one unit of weight reaches its ``level``.
    scale = math.lcm(*weights)
    sources = sizes.select("source", "source_size", number).withColumn("weight", weight.cast(exact)).withColumn(
        "room", (F.col("source_size") * most).cast(exact)
    ).withColumn("level", (F.col("room") * F.expr(f"{scale} div weight")).cast(exact))
    so_far = Window.orderBy("level")  # ties included
    everything = Window.partitionBy()
    heavier = F.sum("weight").over(everything) - F.sum("weight").over(so_far)
    total = (F.sum("source_size").over(everything) * share).cast(exact)
    filled = F.sum("room").over(so_far)
    full = (filled * scale + F.col("level") * heavier) * 100 <= total * scale
    sources = sources.withColumn("full", full).withColumn("total", total)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    left = F.col("total") / 100 - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).over(everything)
    shared = F.try_divide(left.cast("double") * F.col("weight").cast("double"), open_weight.cast("double"))
    return sources.select(
        "source", "source_size", "number", F.when(F.col("full"), F.col("room").cast("double")).otherwise(shared).alias("target")
    )


def highest_quotients(parties: DataFrame, group: list[str], party: str, size: str, seats: str) -> DataFrame:
    """Sainte-Laguë apportionment of ``seats`` among the parties of each group.

    Adds ``quota``. ``size`` and ``seats`` are whole numbers, ``seats`` the same
    in all of a group; equal quotients go to the smaller ``party`` first. Most
    seats follow from the size at once; only the last few per party are ranked.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count(F.lit(1)).over(whole), F.sum(size).over(whole)
    # With these seats, every quotient still to come is lower than any used.
    sure = F.col(size) * F.try_divide(F.greatest(F.col(seats) - n / 2, F.lit(0)), total)
    begun = parties.withColumn("_sure", F.coalesce(F.greatest(F.floor(sure + 0.5) - 1, F.lit(0)), F.lit(0)).cast("long")).withColumn(
        "_more", F.coalesce(F.ceil(F.try_divide(F.col(size) * n, total)), F.lit(0)).cast("long") + 3
    )
    begun = begun.withColumn("_left", F.col(seats) - F.sum("_sure").over(whole))
    tried = begun.withColumn("_n", F.explode(F.sequence("_sure", F.col("_sure") + F.col("_more"))))
    best = Window.partitionBy(*group).orderBy((F.col(size) / (2 * F.col("_n") + 1)).desc(), party)
    won = (F.row_number().over(best) <= F.col("_left")) & (F.col(size) > 0)
    return (
        tried.withColumn("_won", won.cast("long"))
        .groupBy(*parties.columns, "_sure")
        .agg(F.sum("_won").alias("_won"))
        .select(*parties.columns, (F.col("_sure") + F.col("_won")).alias("quota"))
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1,), share: int = 100, most: int = 2, block: int = BLOCK, seed: int = 0
) -> DataFrame:
    """How much of each row of ``docs`` (``doc_id``, ``source``, ``text``) a weighted mix takes.

    ``weights``, ``share`` and ``most`` are as in :func:`source_targets`. Returns
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``,
    ``laps``, how often the whole document is taken, ``extra``, how many of its
    first words are taken once more, and ``taken``, the words in all. Texts that
    are NULL or without words have size 0 and are never taken. The same rows give
    the same mix, however they are distributed; repeated rows count each on their
    own.
    """
    sized = stored(docs.select("doc_id", "source", count_words("text").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    targets = source_targets(sources.drop("_docs"), weights, share, most).withColumn("_size", F.round("target").cast("long"))
    seats = F.round(F.sum("_size").over(Window.partitionBy()) / block).cast("long")
    quotas = highest_quotients(targets.withColumn("_seats", seats), [], "number", "_size", "_seats")
    # As many shards as documents in each, so that both stay small.
    shards = F.ceil(F.sqrt(F.col("_docs"))).alias("_shards")
    quotas = stored(
        quotas.join(sources.select(F.col("source").alias("_source"), shards), F.col("source").eqNullSafe(F.col("_source")))
        .select(F.col("source").alias("_source"), "source_size", "number", "target", "_shards", F.col("quota").alias("_seats")),
        "quotas",
    )
    place = F.xxhash64(F.lit(seed), "doc_id")
    placed = sized.join(quotas, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), "_shards")
    )
    by_shard = placed.groupBy("number", "_shard", "_seats").agg(F.sum("size").alias("_shard_size"))
    shard_quotas = highest_quotients(by_shard, ["number"], "_shard", "_shard_size", "_seats").drop("_seats")
    order = Window.partitionBy("number", "_shard").orderBy(place, "doc_id", "size")
    begin = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    read = F.least(F.col("quota") * block, F.col("_shard_size") * most)
    laps = F.when(F.col("_shard_size") > 0, F.expr("_read div nullif(_shard_size, 0)")).otherwise(0)
    extra = F.greatest(F.least(F.col("_read") - F.col("laps") * F.col("_shard_size") - F.col("_begin"), F.col("size")), F.lit(0))
    return (
        placed.withColumn("_begin", begin)
        .join(shard_quotas, ["number", "_shard"])
        .withColumn("_read", read)
        .withColumn("laps", laps)
        .withColumn("extra", extra)
        .select(
            "doc_id", "source", "size", "source_size", "target", "laps", "extra",
            (F.col("laps") * F.col("size") + F.col("extra")).alias("taken"),
        )
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents of ``folder``, half as large again, with sources weighted 5, 2, 1 in turn."""
    mix = mix_sources(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=150, most=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken")
