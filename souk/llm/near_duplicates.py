"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks.

Documents are compared as sets of five-word shingles. Steps:

1. Every text gets a signature and one key per band of it. Documents with the
   same set collapse to one node, so copies cost nothing from here on.
2. Nodes that share a band key form a bucket. Each bucket links its members
   to one centre, the member that shares keys with the most nodes, which in a
   family of edited copies is the original. The full sets decide each link.
3. Buckets whose members still lie in several groups are compared in full, in
   blocks of bounded size, and yield a spanning forest rather than all pairs.
4. Links are joined into groups by spreading the smallest node label.

Nothing is capped: a bucket of any size is either joined through its centre
or compared completely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.fingerprints import BASE, mix, shingle_set
from souk.llm.storage import likely_among, read_table, stored

# Signature positions; a prime, so that every step below walks all of them.
POSITIONS = 101
BANDS, ROWS = 20, 5
# Members of one block when a bucket is compared in full.
BLOCK = 256


def signature(items: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """SuperMinHash of a non-empty array of distinct 64-bit items.

    Every item visits all positions in an order of its own and offers rank +
    fraction at each; a position keeps the smallest offer. One item's ranks
    are all different, which lowers the variance against independent hashes.
    The walk stops once no later rank can win anywhere.
    """
    m = np.uint64(positions)
    at = items % m
    step = np.uint64(1) + (items // m) % (m - np.uint64(1))
    best = np.full(positions, np.iinfo(np.uint64).max, np.uint64)
    for rank in range(positions):
        fraction = mix(items + np.uint64((rank + 1) * int(BASE) % (1 << 64))) >> np.uint64(32)
        np.minimum.at(best, at, fraction | np.uint64(rank << 32))
        if best.max() < np.uint64((rank + 1) << 32):
            break
        at = (at + step) % m
    return best


def band_keys(items: np.ndarray) -> np.ndarray:
    rows = signature(items)[: BANDS * ROWS].reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * BASE + rows[:, k])
    return key.view(np.int64)


def similar(shared: int, a: int, b: int, percent: int) -> bool:
    return 100 * shared >= percent * (a + b - shared)


def _set_id(items: np.ndarray) -> bytes:
    return hashlib.blake2b(items.tobytes(), digest_size=16).digest()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, nodes, keys = batch.column(0), [], [], []
        for text in batch.column(1):
            items = shingle_set(text.as_py())
            sizes.append(len(items))
            nodes.append(_set_id(items) if len(items) else None)
            keys.append(band_keys(items) if len(items) else None)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "node", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
            sets = [shingle_set(text.as_py()) for text in part.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "items"],
            )


def _confirmed(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(similar(shared, len(a), len(b), percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return check


def _forest(percent: int):
    def links(table: pa.Table) -> pa.Table:
        """Compare all members of one block and link those that are similar."""
        nodes = table["node"].to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in table["items"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        values, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        _, group = np.unique(np.array([x.hex() for x in table["grp"].to_pylist()]), return_inverse=True)
        found = []
        for k in range(len(sets)):
            marked = np.zeros(len(values), np.int32)
            marked[inverse[offsets[k] : offsets[k] + sizes[k]]] = 1
            shared = np.add.reduceat(marked[inverse], offsets)
            close = 100 * shared >= percent * (sizes + sizes[k] - shared)
            for other in np.unique(group[close & (group != group[k])]):
                partner = int(np.flatnonzero(close & (group == other))[0])
                found.append((nodes[k], nodes[partner]))
                group[group == other] = group[k]
        return pa.table(
            {"a": pa.array([x for x, _ in found], pa.binary()), "b": pa.array([y for _, y in found], pa.binary())}
        )

    return links


def link_groups(links: DataFrame) -> DataFrame:
    """``node, grp``: the smallest node reachable over links ``a - b``.

    Each round, a node takes the smallest label around it and then that
    label's own label, so long chains shorten by half.
    """
    both = stored(links.union(links.select("b", "a")).distinct().toDF("node", "near"), "links")
    labels = stored(both.groupBy("node").agg(F.min(F.least("node", "near")).alias("grp")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("node", "near"), "near").groupBy("node").agg(F.min("grp").alias("low"))
        step = labels.join(around, "node").select("node", "grp", F.least("grp", "low").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("grp").alias("far"))
        new = stored(step.join(jump, "low").select("node", F.least("low", "far").alias("grp"), (F.least("low", "far") != F.col("grp")).alias("moved")), "labels")
        labels = new.select("node", "grp")
        if new.where("moved").isEmpty():
            return labels


def _binary(df: DataFrame, name: str) -> DataFrame:
    return df.select("node", F.col("items").alias(name))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its group of near copies.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    of the group) and ``kept`` (the row carries that id). Texts are linked
    when their sets share at least ``percent`` % of their union. NULL, empty
    and blank texts have no shingles and stand alone. Rows that repeat a
    doc_id each get their own row; a NULL doc_id is never the smallest.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(
        docs.mapInArrow(_signatures, "doc_id long, n_shingles long, node binary, keys array<long>"), "signatures"
    )
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys"))
    members = nodes.select("node", "first", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(shared, "key"), "members")

    # Most texts share no key and stay out of the exact join's shuffle.
    texts = likely_among(docs, F.xxhash64("doc_id"), members.select(F.xxhash64("first")))
    # An inner join: Spark would run a semi join first, on all texts.
    texts = texts.join(members.select("first").distinct(), texts["doc_id"].eqNullSafe(F.col("first")))
    sets = stored(texts.select("text").mapInArrow(_sets, "node binary, items binary"), "sets")

    rank = members.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = members.join(rank, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("top"))
    spokes = (
        members.join(centres, "key").select(F.col("node").alias("a"), F.col("top.node").alias("b")).where("a != b").distinct()
    )
    pairs = spokes.join(_binary(sets, "left").withColumnRenamed("node", "a"), "a").join(
        _binary(sets, "right").withColumnRenamed("node", "b"), "b"
    )
    links = stored(pairs.select("a", "b", "left", "right").mapInArrow(_confirmed(percent), "a binary, b binary"), "links")

    groups = link_groups(links)
    labelled = members.join(groups, "node", "left").withColumn("grp", F.coalesce("grp", "node"))
    open_keys = labelled.groupBy("key").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low != high")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    tiles = (
        labelled.join(open_keys.select("key"), "key", "left_semi")
        .select("key", "node", "grp", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "grp")
        .join(sets, "node")
    )
    more = tiles.groupBy("key", "i", "j").applyInArrow(_forest(percent), "a binary, b binary")
    groups = link_groups(links.union(stored(more, "links")))

    # The smallest doc_id is found among nodes, where copies are one row.
    grouped = nodes.select("node", "first").join(groups, "node", "left").withColumn("grp", F.coalesce("grp", "node"))
    smallest = grouped.groupBy("grp").agg(F.min("first").alias("low"))
    lowest = grouped.join(smallest, "grp").select("node", "low")
    with_words = rows.where("node IS NOT NULL").join(lowest, "node").select("doc_id", "n_shingles", "low")
    without = rows.where("node IS NULL").select("doc_id", "n_shingles", F.lit(None).cast("long").alias("low"))
    return with_words.unionByName(without).select(
        "doc_id",
        "n_shingles",
        F.coalesce("low", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("low", "doc_id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document of ``folder``."""
    return near_duplicates(read_table(spark, folder, "documents"))
