"""Approximate and sampled reports: sketches that stay small at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Share of all units a product needs to count as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240917
# Copies of one row enumerated by a single task when sampling.
COPY_CHUNK = 100_000


def approx_distinct_customers_by_state_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Persons buying per state and month, counted with HyperLogLog++.

    The sketch is merged across tasks and does not depend on row order.
    """
    return (
        fact.where(F.col("customer_unique_id").isNotNull())
        .groupBy("state", "purchase_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_unique_id", rsd).alias("customers_approx"),
        )
    )


def approx_top_products(items: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all units sold.

    Counting units per product is a partial aggregate whose shuffle is one
    row per product and task, so the exact count is as cheap as a sketch and
    its error is zero; the threshold needs one global count.
    """
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("units_approx"))
    total = items.count()
    return per_product.where(F.col("units_approx") >= F.lit(share * total))


def stratified_order_sample(fact: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each order-fact row with probability ``fraction`` within its state.

    Identical rows are first counted (a partial aggregate, so a group of
    copies holding a third of all rows collapses map-side).  Copy ``i`` of
    ``n`` is kept when a hash of the seed, the row's values and ``i`` maps
    below ``fraction`` in [0, 1): the same seed and input give the same rows
    whatever the partitioning, and copies are drawn independently.  A
    group's copy numbers are handed out in chunks of ``COPY_CHUNK`` spread
    over tasks, so no task enumerates a huge group.  Every stratum, a NULL
    state too, gets the same rate, so per-state counts follow ``fraction * n``.
    """
    cols = [F.col(f"`{c}`") for c in fact.columns]
    groups = fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_row", F.xxhash64(*cols))
    chunks = groups.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.expr(f"(_n - 1) div {COPY_CHUNK}"))))
    spread = chunks.repartition("_row", "_chunk")
    first = F.col("_chunk") * COPY_CHUNK + 1
    copies = spread.withColumn("_copy", F.explode(F.sequence(first, F.least(F.col("_n"), first + COPY_CHUNK - 1))))
    u = F.xxhash64(F.lit(seed), F.col("_row"), F.col("_copy")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(
        1 << 53
    )
    return copies.where(u < fraction).select(*cols)
