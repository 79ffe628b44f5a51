"""Packing documents into fixed-length sequences by cutting-stock planning.

Only the histogram of piece lengths reaches the driver: one count for each of
at most ``capacity / UNIT`` length classes, however many documents there are.
Column generation solves the linear program "cover all counts with as few
sequences as possible": a knapsack recursion finds the pattern of lengths
that the current prices value most, until none is worth a sequence. Pieces
are then ranked within their class, and the rank says which sequence of which
pattern a piece fills.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.storage import read_table, stored
from souk.llm.token_ids import WordEncoder, default_tokenizer

CAPACITY = 4096
# Lengths are planned in classes of this many tokens, rounded up.
UNIT = 16
# Tokens of a bundle of short pieces, each less than a quarter as long; four bundles fill a sequence.
BUNDLE = 1000
END_ID = 2


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits ``room`` (unbounded knapsack)."""
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = sizes <= space
        offers = np.where(fits, prices + value[np.where(fits, space - sizes, 0)], -1.0)
        k = int(offers.argmax())
        value[space], choice[space] = value[space - 1], -2
        if offers[k] > value[space] + 1e-12:
            value[space], choice[space] = offers[k], k
    pattern, space = np.zeros(len(sizes)), room
    while space > 0 and choice[space] != -1:
        if choice[space] == -2:
            space -= 1
        else:
            pattern[choice[space]] += 1
            space -= sizes[choice[space]]
    return float(value[room]), pattern


def solve(sizes: np.ndarray, counts: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often each is used, as fractions, at least cost."""
    basis = np.diag((room // sizes).astype(float))
    inverse, used = np.diag(1 / np.diag(basis)), counts / np.diag(basis)
    for step in range(40 * len(sizes)):
        value, pattern = best_pattern(inverse.sum(axis=0), sizes, room)
        if value <= 1 + 1e-7:
            break
        direction = inverse @ pattern
        ratios = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratios.argmin())
        used = np.maximum(used - ratios[out] * direction, 0)
        used[out], basis[:, out] = ratios[out], pattern
        if step % 50 == 49:
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[out] / direction[out]
            inverse = inverse - np.outer(direction, row)
            inverse[out] = row
    return basis.T, used


def plan(histogram: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Which pieces go where: rows ``(size, first rank, rank after, per sequence, first sequence)``.

    Fractions are rounded down; what they leave over is packed largest first.
    """
    sizes = np.array(sorted(histogram, reverse=True))
    left = np.array([histogram[s] for s in sizes], np.int64)
    rows, given, sequence = [], np.zeros(len(sizes), np.int64), 0

    def use(pattern: np.ndarray, times: int) -> None:
        nonlocal sequence
        for k in np.flatnonzero(pattern):
            rows.append((int(sizes[k]), int(given[k]), int(given[k] + times * pattern[k]), int(pattern[k]), sequence))
        given[:] += times * pattern
        left[:] -= times * pattern
        sequence += times

    patterns, used = solve(sizes, left.astype(float), room) if len(sizes) else ([], [])
    for pattern, times in zip(patterns, used, strict=True):
        pattern = pattern.astype(np.int64)
        fits = np.flatnonzero(pattern)
        times = min([int(times + 1e-6), *(left[fits] // pattern[fits])]) if len(fits) else 0
        if times:
            use(pattern, times)
    while left.any():
        pattern, space = np.zeros_like(left), room
        for k, size in enumerate(sizes):
            pattern[k] = min(left[k], space // size)
            space -= pattern[k] * size
        fits = np.flatnonzero(pattern)
        use(pattern, int((left[fits] // pattern[fits]).min()))
    return rows


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Token ids of each document, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``
    and, if asked for, ``ids`` (little-endian unsigned 32-bit integers). Every
    document ends with ``end_id``; NULL and empty texts consist of it alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder.shared(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1)), strict=True):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, *[piece] * with_ids))
            kinds = [*[pa.int64()] * 5, *[pa.binary()] * with_ids]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY, unit: int = UNIT, bundle: int = BUNDLE) -> DataFrame:
    """Give every piece (``doc_id``, ``start``, ``length``, ...) a place.

    Adds ``sequence_id`` and ``offset``, the piece's place in its sequence;
    offsets of a sequence have no gaps and end by ``capacity``. Repeated rows
    are packed one by one.
    """
    spark = pieces.sparkSession
    room, bundle = capacity // unit, min(bundle, capacity // 2)
    # Ranks within a class: rows are dealt into slices, and a slice begins
    # where the slices before it end, so no task sees a whole class.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)).cast("int"))
    # Rounded up one by one, short pieces would leave gaps; in bundles they hardly do.
    in_slice = Window.partitionBy("_slice").orderBy("doc_id", "start")
    short = F.when(F.col("length") < bundle // 4, F.col("length"))
    begun = F.sum(short).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    number = F.when(short.isNotNull(), F.floor(begun / bundle)).otherwise(-F.row_number().over(in_slice))
    bundled = stored(sliced.withColumn("_bundle", number), "bundles")
    sized = bundled.groupBy("_slice", "_bundle").agg(F.ceil(F.sum("length") / unit).cast("int").alias("_size"))
    counts = sized.groupBy("_size", "_slice").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("_size").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("_size", "_slice", before.alias("_before"))

    histogram = {row["_size"]: row["n"] for row in sized.groupBy("_size").agg(F.count(F.lit(1)).alias("n")).collect()}
    columns = np.array(plan(histogram, room), np.int64).reshape(-1, 5).T
    # From an Arrow table, which executors read without Python workers; from tuples they would start more of them.
    places = spark.createDataFrame(pa.table(list(columns), names=["_size", "_low", "_high", "_each", "_first"]))
    places = places.withColumn("_size", F.col("_size").cast("int"))

    within = Window.partitionBy("_size", "_slice").orderBy("_bundle")
    ranked = sized.withColumn("_n", F.row_number().over(within)).join(offsets, ["_size", "_slice"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_n") - 1)
    # The plan has at most one row per pattern and class, whatever the input.
    placed = ranked.join(F.broadcast(places), "_size").where("_rank >= _low AND _rank < _high")
    placed = placed.withColumn("sequence_id", F.expr("_first + (_rank - _low) div _each"))
    placed = bundled.join(placed.select("_slice", "_bundle", "sequence_id"), ["_slice", "_bundle"])
    in_order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "_slice", "_bundle")
    offset = F.sum("length").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    return placed.select(*pieces.columns, "sequence_id", offset.alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document of ``folder`` in sequences of 4096 tokens."""
    return pack(stored(token_pieces(read_table(spark, folder, "documents"), default_tokenizer()), "pieces"))
