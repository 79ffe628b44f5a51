"""Exact nearest neighbours of a stated query set, as a block matrix join.

Vectors are rounded to int8 with a scale of their own and packed into blocks.
Each pair of a query block and a candidate block gives one product tile of
approximate distances. How far rounding moved each vector bounds every
distance from both sides. Tiles with a share of the candidates come first and
tell how far the k-th neighbour can be at most, the reach of a query. The
tiles with all candidates then only look for products within that reach, one
comparison a pair; what they find is measured on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from souk.llm.storage import read_table, stored

QUERY_BLOCK, CANDIDATE_BLOCK = 8192, 8192
# The first tiles see one candidate block in so many, and this many at least.
SHARE, LEAST_BLOCKS = 32, 4
# Bytes of query blocks that all tasks hold at once; more queries take more passes.
QUERY_BYTES = 64 << 20
# Queries of a tile multiplied at once, candidates whose best product stands for
# them all in the first tiles, and pairs measured at once.
ROWS, GROUP, PAIRS = 256, 32, 1 << 15
SIDE = ["ids", "codes", "scales", "errors", "reach", "vectors"]
BLOCKS = "dim int, block int, " + ", ".join(f"{name} binary" for name in SIDE)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``dim``, ``v``: vectors with an id, finite components and a direction."""
    single = vectors.schema["embedding"].dataType.elementType == FloatType()
    v = F.col("embedding").cast("array<float>" if single else "array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (
        vectors.select("vec_id", v.alias("v"))
        .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull())
        .where(F.forall("v", finite) & F.exists("v", lambda x: x != 0))
        .select("vec_id", F.size("v").alias("dim"), "v")
    )


def _block(table: pa.Table) -> pa.Table:
    dim = table["dim"][0].as_py()
    original = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    ids = np.asarray(table["vec_id"]).astype(np.int64)
    order = np.argsort(ids, kind="stable")
    original = original[order]
    vectors = original.astype(np.float64)
    scales = np.abs(vectors).max(axis=1) / 127
    scales = np.where(scales > 0, scales, 1.0)
    codes = np.rint(vectors / scales[:, None]).clip(-127, 127).astype(np.int8)
    # Taken relative to the scale, since squares of very large or small values don't fit.
    errors = np.sqrt(((vectors / scales[:, None] - codes) ** 2).sum(axis=1)) * scales
    row = {"dim": pa.array([dim], pa.int32()), "block": pa.array([table["block"][0].as_py()], pa.int32())}
    for name, values in zip(SIDE, (ids[order], codes, scales, errors, np.asarray(table["reach"])[order], original), strict=True):
        row[name] = pa.array([values.tobytes()], pa.binary())
    return pa.table(row)


def _in_blocks(vectors: DataFrame, blocks: int) -> DataFrame:
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)).cast("int"))
    return dealt.groupBy("dim", "block").applyInArrow(_block, BLOCKS)


class Side:
    """The vectors of one block, as numpy arrays."""

    def __init__(self, row: dict[str, pa.Buffer], dim: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        n = len(self.ids)
        self.codes = np.frombuffer(row["codes"], np.int8).reshape(n, dim)
        self.scales, self.errors, self.reach = (np.frombuffer(row[x]) for x in ("scales", "errors", "reach"))
        self.vectors = np.frombuffer(row["vectors"], np.float32 if len(row["vectors"]) == 4 * n * dim else np.float64).reshape(n, dim)

    def rounded(self, unit: float) -> tuple[np.ndarray, np.ndarray]:
        """The rounded vectors in multiples of ``unit``, and their squared lengths."""
        values = self.codes * (self.scales / unit).astype(np.float32)[:, None]
        return values, np.einsum("ij,ij->i", values, values)


def products(q: Side, c: Side) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, float]]:
    """Tiles of ``q . c - |c|^2 / 2``, largest where the distance is smallest.

    Yields the queries, their tile, their squared lengths, how far rounding can
    have moved a pair, and the unit of all lengths. A query's own id is out of reach.
    """
    unit = 127 * max(q.scales.max(), c.scales.max())
    (qv, q2), (cv, c2) = q.rounded(unit), c.rounded(unit)
    right = np.vstack([cv.T, -c2 / 2])
    left = np.hstack([qv, np.ones((len(qv), 1), np.float32)])
    first, last = np.searchsorted(c.ids, q.ids), np.searchsorted(c.ids, q.ids, "right")
    moved = (q.errors + c.errors.max()) / unit
    space = np.empty((min(ROWS, len(left)), right.shape[1]), np.float32)  # used again for each tile
    for at in range(0, len(left), ROWS):
        part = slice(at, at + ROWS)
        tile = np.matmul(left[part], right, out=space[: len(left[part])])
        for row in np.flatnonzero(first[part] < last[part]):
            tile[row, first[at + row] : last[at + row]] = -1e30
        # Sums of single precision are off by this much at most.
        slack = (q2[part].astype(np.float64) + c2.max()) * (qv.shape[1] + 8) * 2e-7
        yield part, tile, q2[part] + slack, moved[part], unit


def farthest(q: Side, c: Side, k: int) -> np.ndarray:
    """For each query, ``k`` distances within which lie ``k`` different rows of ``c``."""
    found = np.full((len(q.ids), k), np.inf)
    group = GROUP if len(c.ids) >= 4 * k * GROUP else 1
    for part, tile, squares, moved, unit in products(q, c):
        whole = tile.shape[1] // group * group
        best = tile[:, :whole].reshape(len(tile), group, -1).max(axis=1)
        if best.shape[1] > k:
            best = -np.partition(-best, k - 1, axis=1)[:, :k]
        near = np.sqrt(np.maximum(squares[:, None] - 2.0 * best, 0))
        found[part, : best.shape[1]] = (near + moved[:, None]) * unit * (1 + 1e-9)
    return found


def within_reach(q: Side, c: Side, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, vector ids and distances: up to ``k`` rows of ``c`` within each query's reach."""
    for part, tile, squares, moved, unit in products(q, c):
        limit = ((squares - (q.reach[part] / unit + moved) ** 2) / 2).clip(-1e29).astype(np.float32)
        limit = np.nextafter(limit, np.float32(-np.inf))
        some = np.flatnonzero(tile.max(axis=1) >= limit)
        rows, columns = np.nonzero(tile[some] >= limit[some, None])
        rows = some[rows] + part.start
        distances = np.empty(len(rows))
        for at in range(0, len(rows), PAIRS):
            pair = slice(at, at + PAIRS)
            apart = c.vectors[columns[pair]].astype(np.float64) - q.vectors[rows[pair]]
            distances[pair] = np.sqrt((apart**2).sum(axis=1))
        near = np.flatnonzero(distances <= q.reach[rows])
        near = near[np.lexsort((c.ids[columns[near]], distances[near], rows[near]))]
        ordered = rows[near]
        near = near[np.arange(len(near)) - np.searchsorted(ordered, ordered) < k]
        yield q.ids[rows[near]], c.ids[columns[near]], distances[near]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Side, Side]]:
    """Number of the query block, its vectors and those of a candidate block."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at] for name in batch.schema.names}
            dim = row["dim"].as_py()
            yield row["q_block"].as_py(), *(Side({x: row[f"{side}{x}"].as_buffer() for x in SIDE}, dim) for side in ("q_", ""))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the distance; ties go to the smaller
    vec_id. NULL and zero vectors and those with NULL or non-finite components
    take no part. Rows with the query's own vec_id are not its neighbours,
    repeated rows of a query count once, and vectors of another length are
    incomparable.
    """

    def reaches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for block, q, c in _tiles(batches):
            key, found = (q.codes.shape[1], block), farthest(q, c, k)
            if key in best:
                found = np.partition(np.hstack([best[key][1], found]), k - 1, axis=1)[:, :k]
            best[key] = q.ids.copy(), found
        for ids, found in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, k)), pa.array(found.ravel())], ["vec_id", "reach"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, q, c in _tiles(batches):
            for found in within_reach(q, c, k):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    everywhere = F.lit(float("inf"))
    candidates = usable(vectors).withColumn("reach", everywhere)
    asked = stored(usable(queries).dropDuplicates(["vec_id"]), "queries")
    size = asked.agg(F.count(F.lit(1)).alias("n"), F.max("dim").alias("dim")).first()
    n_asked, n = max(1, -(-size["n"] // QUERY_BLOCK)), max(1, -(-candidates.count() // CANDIDATE_BLOCK))
    at_once = max(1, QUERY_BYTES // (QUERY_BLOCK * (5 * (size["dim"] or 1) + 32)))

    def against(asked: DataFrame, candidates: DataFrame, work, schema: str, name: str) -> DataFrame:
        """``work`` on every tile of the two, stored."""
        asked = stored(_in_blocks(asked, n_asked), "query-blocks").select("dim", *[F.col(x).alias(f"q_{x}") for x in ["block", *SIDE]])
        parts = []
        for low in range(0, n_asked, at_once):
            some = asked.where(F.col("q_block").between(low, low + at_once - 1))
            parts.append(stored(candidates.join(F.broadcast(some), "dim").mapInArrow(work, schema), name))
        return reduce(DataFrame.union, parts)

    blocks = _in_blocks(candidates, n)
    first = F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)) < max(LEAST_BLOCKS, n // SHARE)
    bounds = against(asked.withColumn("reach", everywhere), _in_blocks(candidates.where(first), n), reaches, "vec_id long, reach double", "reaches")
    nearest = Window.partitionBy("vec_id").orderBy("reach")
    kth = bounds.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k).groupBy("vec_id").agg(F.max("reach").alias("reach"), F.count(F.lit(1)).alias("_n"))
    asked = asked.join(kth, "vec_id", "left").withColumn("reach", F.when(F.col("_n") == k, F.col("reach")).otherwise(everywhere)).drop("_n")
    found = against(asked, blocks, search, "query_id long, vec_id long, score double", "neighbours")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding of ``folder``."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
