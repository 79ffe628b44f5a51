"""How filters of a corpus interact: what each one removes, in every order.

The sets of filters that can have been applied form a lattice; applying one
more filter is an edge, and an order of all filters is a path from the empty
set to the full one. What an edge removes depends on its set alone, not on the
order inside it. So the removals of all edges are worked out once, and every
order reads its steps from them. Paths counted forwards from the empty set and
backwards from the full one tell how many orders use an edge; weighted with
this, the removals add up to each filter's Shapley value.

Documents are reduced to counts by the set of filters they fail, so the lattice
costs the same for any number of documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.storage import read_table

WHITE_SPACE = r"\x20\x09-\x0D"
# Fewer than 200 words; less than half of the words distinct; over 2 % capitals;
# markup characters; the text of a document with a smaller id.
FILTERS = "ABCDE"


def lattice_edges(filters: str) -> list[tuple[int, int, int]]:
    """Every step (applied filters as bits, next filter, number of orders that take it)."""
    n = len(filters)
    full = (1 << n) - 1
    reaching, leaving = [0] * (full + 1), [0] * (full + 1)
    reaching[0] = leaving[full] = 1
    for state in range(full + 1):
        for k in range(n):
            if not state >> k & 1:
                reaching[state | 1 << k] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | 1 << k] for k in range(n) if not state >> k & 1)
    return [
        (state, k, reaching[state] * leaving[state | 1 << k]) for state in range(full) for k in range(n) if not state >> k & 1
    ]


def order_steps(filters: str) -> list[tuple[str, int, int, int]]:
    """Every order of ``filters`` with its steps (order, step from 1, filters applied before as bits, filter)."""
    steps = []
    for order in permutations(range(len(filters))):
        state = 0
        for step, k in enumerate(order, 1):
            steps.append(("".join(filters[f] for f in order), step, state, k))
            state |= 1 << k
    return steps


def audit_orders(failures: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of each order, from counts of documents.

    ``failures`` has ``part``, ``failed`` (failed filters as bits, the first
    letter of ``filters`` lowest), ``n`` documents, ``good`` and ``toxic`` ones
    among them. Rows may repeat. Returns a row for every ``part``,
    ``filter_order`` and ``step``, zeros included: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, removed
    earlier), ``unique_fails`` (failing no other filter), ``good_lost``,
    ``toxic_lost`` and ``shapley``, what the filter removes summed over all
    orders.
    """
    spark = failures.sparkSession
    counts = failures.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    edge = F.explode(F.array(*[F.struct(F.lit(s).alias("state"), F.lit(k).alias("filter"), F.lit(w).alias("orders")) for s, k, w in lattice_edges(filters)]))
    # At most one row for each set of failed filters and edge in a part.
    met = counts.select("*", edge.alias("e")).select("*", "e.*")
    fails = F.expr("failed & shiftleft(1, filter)") != 0
    alive = F.col("failed").bitwiseAND(F.col("state")) == 0

    def total(condition: Column, c: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(c)).otherwise(0))

    edges = met.groupBy("part", "state", "filter", "orders").agg(
        total(alive & ~fails).alias("kept"),
        total(alive & fails).alias("removed"),
        total(~alive & fails).alias("redundant"),
        total(F.col("failed") == F.expr("shiftleft(1, filter)")).alias("unique_fails"),
        total(alive & fails, "good").alias("good_lost"),
        total(alive & fails, "toxic").alias("toxic_lost"),
    )
    shapley = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    steps = spark.createDataFrame(order_steps(filters), "filter_order string, step int, state int, filter int")
    return (
        edges.withColumn("shapley", shapley)
        .join(F.broadcast(steps), ["state", "filter"])  # a fixed number of rows
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by what they fail, ready for :func:`audit_orders` with ``FILTERS``.

    ``docs`` has ``doc_id``, ``source`` (the part; NULL is the empty string) and
    ``text``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. A NULL text is
    empty. Rows that repeat a doc_id count each, and never as copies of each
    other; a NULL doc_id counts as the largest.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select("*", F.array_remove(F.split("text", f"[{WHITE_SPACE}]+"), "").alias("words"))
    words = F.size("words")
    failures = [
        words < 200,
        100 * F.size(F.array_distinct("words")) < 50 * words,
        100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long") > 2 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    failed = sum((f.cast("int") * (1 << k) for k, f in enumerate(failures)), F.lit(0))
    checked = split.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed.alias("failed"))
    known = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(k) for c, k in (("quality", "good"), ("toxic", "toxic"))])
    flags = [F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    rows = (
        checked.join(known, "doc_id", "left")
        .groupBy("doc_id", "part", "digest", "failed", *flags)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Copies collapse here, so a text that a third of all documents share is a few rows.
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("n").alias("n"))).alias("first")
    copies = rows.groupBy("digest", "part", "failed", "good", "toxic").agg(F.sum("n").alias("n"), first)
    lowest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    unique = F.when(F.col("lowest").isNull(), F.col("n")).when(F.col("first.doc_id") == F.col("lowest"), F.col("first.n")).otherwise(0)
    split_up = copies.withColumn("lowest", lowest).select(
        "part", "good", "toxic",
        F.inline(
            F.array(
                F.struct(F.col("failed").alias("failed"), unique.alias("n")),
                F.struct(F.col("failed").bitwiseOR(1 << 4).alias("failed"), (F.col("n") - unique).alias("n")),
            )
        ),
    )
    return split_up.select("part", "failed", "n", (F.col("n") * F.col("good")).alias("good"), (F.col("n") * F.col("toxic")).alias("toxic"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of five filters over all documents of ``folder``, for each source."""
    return audit_orders(document_failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")), FILTERS)
