"""Graph algorithms over a membership relation (node belongs to group).

Two nodes are linked when they share a group, e.g. two products bought in
the same order.  The algorithms work on the node-group memberships
directly, which is linear in the input, rather than on the node-node pairs,
which grow with the square of the largest group.  Every iteration is a pair
of joins and aggregates; the state is checkpointed to the shared folder
(``spark.checkpoint.dir``) each round so lineage stays short and a lost
executor only costs the current round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.pairs import pairs_within_groups
from souk.sources.catalog import shared_dir

DAMPING = 0.85
# Relative error allowed on every rank.
RANK_REL_ERROR = 1e-7
# Rounds between two convergence tests of the random walk.
CHECK_EVERY = 3


def _memberships(df: DataFrame, node: str, group: str) -> DataFrame:
    return (
        df.where(F.col(node).isNotNull() & F.col(group).isNotNull())
        .select(F.col(node).alias("node"), F.col(group).alias("grp"))
        .distinct()
    )


def connected_components(df: DataFrame, node: str, group: str) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Label propagation on the bipartite node-group graph: each group takes
    the smallest label among its nodes, each node the smallest label among
    its groups.  After every round each node also jumps to its label's
    label (labels are node ids), which halves chains of labels instead of
    moving one hop per round.  Stops when no label changes.  Returns
    ``node, component``.
    """
    shared_dir(df.sparkSession)
    members = _memberships(df, node, group).checkpoint()
    labels = members.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        group_label = members.join(labels, "node").groupBy("grp").agg(F.min("label").alias("glabel"))
        spread = members.join(group_label, "grp").groupBy("node").agg(F.min("glabel").alias("label"))
        hop = spread.select(F.col("node").alias("_l"), F.col("label").alias("_ll"))
        new = (
            spread.join(hop, F.col("label") == F.col("_l"), "left")
            .select("node", F.least("label", F.coalesce("_ll", "label")).alias("label"))
            .checkpoint()
        )
        changed = (
            new.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        labels = new
        if changed == 0:
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))


def copurchase_degree(df: DataFrame, node: str, group: str) -> DataFrame:
    """Number of distinct other nodes sharing at least one group with each node.

    This needs the distinct node pairs; large groups are paired in blocks
    spread over many tasks.
    """
    members = _memberships(df, node, group)
    pairs = pairs_within_groups(members, "grp", "node", ordered=True).select(
        F.col("first").alias("node"), F.col("second").alias("other")
    ).distinct()
    return pairs.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def weighted_pagerank(
    df: DataFrame, node: str, group: str, damping: float = DAMPING, rel_error: float = RANK_REL_ERROR
) -> DataFrame:
    """PageRank on the graph weighted by shared groups, without building pairs.

    With ``w(a, b)`` the number of groups holding both nodes and
    ``W(a) = sum_b w(a, b) = sum over a's groups of (size - 1)``, the walk
    moves from ``q`` to ``p`` with probability ``w(q, p) / W(q)`` and from a
    node with ``W = 0`` to any node uniformly.  Since
    ``sum_q x(q) w(q, p) = sum over p's groups of (S(g) - x(p))`` with
    ``x = rank / W`` and ``S(g)`` the sum of ``x`` over the group, one round
    is two aggregates over the memberships.  Nodes with ``W = 0`` have no
    neighbours, so they all share one rank, which also is what every node
    gets besides its neighbours' share.  Returns ``node, rank``.

    Weights are symmetric, so Chebyshev's acceleration applies: a round leaves
    56% of the error instead of 85%.  Memberships are numbered and kept in
    both orders, so a round only moves one number per membership and sum.
    """
    spark = df.sparkSession
    shared_dir(spark)
    members = _memberships(df, node, group).checkpoint()
    # Groups of one link nothing.  Checkpointed, so that numbers stay the same.
    groups = members.groupBy("grp").agg((F.count(F.lit(1)) - 1).alias("others")).where(F.col("others") > 0)
    groups = groups.withColumn("g", F.monotonically_increasing_id()).checkpoint()
    stats = members.join(groups, "grp", "left").groupBy("node").agg(
        F.count("others").alias("groups"), F.coalesce(F.sum("others"), F.lit(0)).alias("out_weight")
    )
    stats = stats.withColumn("n", F.monotonically_increasing_id()).checkpoint()
    counts = stats.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("out_weight") == 0).alias("iso")).first()
    if not counts["n"]:
        return stats.select(F.col("node").alias(node), F.lit(0.0).alias("rank"))
    isolated_rank = (1.0 - damping) / (counts["n"] - damping * counts["iso"])
    linked = stats.where(F.col("out_weight") > 0)
    edges = members.join(groups, "grp").join(linked, "node").select("n", "g").checkpoint()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_node, by_group = (edges.repartition(partitions, c).persist() for c in ("n", "g"))
    # This start gives every connected part of the graph its right sum.
    start = F.lit(isolated_rank / (1.0 - damping))
    ranks = linked.select("n", "groups", "out_weight", start.alias("previous"), start.alias("rank"))
    omega = 1.0
    for step in itertools.count(1):
        x = ranks.select("n", (F.col("rank") / F.col("out_weight")).alias("x"))
        sums = by_node.join(x, "n").groupBy("g").agg(F.sum("x").alias("s"))
        incoming = by_group.join(sums, "g").groupBy("n").agg(F.sum("s").alias("s"))
        own = F.col("groups") * F.col("rank") / F.col("out_weight")
        moved = ranks.join(incoming, "n").withColumn("moved", isolated_rank + damping * (F.col("s") - own))
        ranks = moved.select(
            "n",
            "groups",
            "out_weight",
            F.col("rank").alias("previous"),
            (omega * (F.col("moved") - F.col("previous")) + F.col("previous")).alias("rank"),
            "moved",
        ).checkpoint()
        omega = 1 / (1 - damping**2 * (omega / 4 if step > 1 else 0.5))
        if step % CHECK_EVERY == 0:
            # A step that changes no rank by more than a share of the isolated
            # rank is within that share of the solution, at every node.
            change = ranks.agg(F.max(F.abs(F.col("moved") - F.col("previous")))).first()[0]
            if change is None or change <= rel_error * isolated_rank:
                break
    by_node.unpersist()
    by_group.unpersist()
    found = stats.join(ranks.select("n", "moved"), "n", "left")
    return found.select(F.col("node").alias(node), F.coalesce("moved", F.lit(isolated_rank)).alias("rank"))
