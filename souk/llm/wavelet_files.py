"""Token ids of documents in compressed shards that answer queries in place.

A shard is a wavelet matrix: one bit plane for each bit of an id, highest
first, with the ids stably sorted by each bit before the next plane. Rank
counts at every 512 bits let a reader fetch one token, count an id in a range
or find its occurrences without restoring the rest. Shards are binary values
of a Parquet table, so Spark commits them and a failed task leaves nothing.

Layout of a shard: magic ``WVM1``, number of ids and of planes (little-endian
unsigned 32-bit), then the planes, each packed eight bits to a byte (highest
bit first) and padded with zeros to whole bytes; all after the magic is
Zstandard-compressed. Rank counts are rebuilt on reading.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.storage import new_folder, read_table
from souk.llm.token_ids import WordEncoder, default_tokenizer

MAGIC = b"WVM1"
END_ID = 1
# A shard is closed at the first document that reaches this many ids.
SHARD_TOKENS = 1 << 20
RANK_EVERY = 512


class WaveletMatrix:
    """A sequence of unsigned ids as bit planes with rank and select."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for bit in range(bits - 1, -1, -1):
            ones = (ids & (1 << bit)) != 0
            planes.append(np.packbits(ones))
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        body = struct.pack("<II", self.n, len(self.planes)) + b"".join(p.tobytes() for p in self.planes)
        return MAGIC + zstandard.ZstdCompressor(level=1).compress(body)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a token shard")
        body = zstandard.ZstdDecompressor().decompress(data[4:])
        n, bits = struct.unpack_from("<II", body)
        size = (n + 7) // 8
        return cls(n, [np.frombuffer(body, np.uint8, size, 8 + k * size) for k in range(bits)])

    def ids(self) -> np.ndarray:
        """All ids in order, by undoing the sorts from the last plane up."""
        found = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            zeros = self.n - int(np.count_nonzero(ones))
            found[zeros:] |= found.dtype.type(1 << bit)
            before = np.empty_like(found)
            before[np.flatnonzero(~ones)] = found[:zeros]
            before[np.flatnonzero(ones)] = found[zeros:]
            found = before
        return found

    def _rank(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        if self._ranks is None:
            step = RANK_EVERY // 8
            self._ranks = [
                np.concatenate([[0], np.cumsum(np.add.reduceat(np.bitwise_count(p).astype(np.int64), np.arange(0, len(p), step)))])
                if len(p)
                else np.zeros(1, np.int64)
                for p in self.planes
            ]
        block = at // RANK_EVERY
        rest = np.unpackbits(self.planes[level][block * RANK_EVERY // 8 : (at + 7) // 8], count=at - block * RANK_EVERY)
        return int(self._ranks[level][block]) + int(rest.sum())

    def _down(self, level: int, bit: int, at: int) -> int:
        ones = self._rank(level, at)
        return self.n - self._rank(level, self.n) + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level][at // 8] >> (7 - at % 8)) & 1
            value, at = value << 1 | bit, self._down(level, bit, at)
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        bits = len(self.planes)
        if value >> bits:
            return 0, 0
        for level in range(bits):
            bit = value >> (bits - 1 - level) & 1
            start, end = self._down(level, bit, start), self._down(level, bit, end)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs in positions ``start`` to ``end`` (exclusive)."""
        low, high = self._range(value, start, self.n if end is None else end)
        return high - low

    def select(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence (from 0) of ``value``."""
        low, high = self._range(value, 0, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        at = low + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = value >> (len(self.planes) - 1 - level) & 1
            if bit:
                at -= self.n - self._rank(level, self.n)
            low, high = 0, self.n  # smallest prefix with at + 1 such bits
            while low < high:
                middle = (low + high) // 2
                ones = self._rank(level, middle + 1)
                if (ones if bit else middle + 1 - ones) >= at + 1:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at


SHARDS = "part long, shard long, n_tokens long, doc_ids array<long>, lengths array<long>, data binary"


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into shards under ``path``, by doc_id.

    Each document ends with ``end_id``; NULL and empty texts consist of it
    alone. Rows that repeat a doc_id are written one by one, ordered by text;
    a NULL doc_id comes first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder.shared(tokenizer), np.array([end_id], "<u4").tobytes()
        doc_ids, parts, size, shard, part = [], [], 0, 0, None

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = [part, shard, len(ids), doc_ids, [len(x) // 4 for x in parts], WaveletMatrix.build(ids).to_bytes()]
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.binary()]
            names = ["part", "shard", "n_tokens", "doc_ids", "lengths", "data"]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, ids, part in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(parts[-1]) // 4
                if size >= shard_tokens:
                    yield close()
                    doc_ids, parts, size, shard = [], [], 0, shard + 1
        if doc_ids:
            yield close()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    dealt.withColumn("part", F.spark_partition_id()).mapInArrow(encode, SHARDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of the shards under ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids`` as an array.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                first, doc_ids, lengths, data = (batch.column(c)[k].as_py() for c in range(4))
                ids = WaveletMatrix.from_bytes(data).ids().astype("<u4")
                ends = np.cumsum(lengths)
                spans = [ids[e - n : e] for e, n in zip(ends, lengths, strict=True)]
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    pa.array(first + ends - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([zlib.crc32(x) for x in spans], pa.int64()),
                    *[pa.array(spans, pa.list_(pa.int64()))] * with_ids,
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids])

    shards = spark.read.parquet(path)
    # Two steps, so that no task sees all shards: the totals of the parts (one
    # row per written part) and the shards within one part.
    sizes = shards.select("part", "shard", "n_tokens")
    totals = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = lambda by, value: F.coalesce(F.sum(value).over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = totals.select("part", earlier(Window.orderBy("part"), "n").alias("_part_first"))
    firsts = sizes.select("part", "shard", earlier(Window.partitionBy("part").orderBy("shard"), "n_tokens").alias("_first"))
    firsts = firsts.join(totals, "part").select("part", "shard", (F.col("_first") + F.col("_part_first")).alias("first"))
    placed = shards.join(firsts, ["part", "shard"]).select("first", "doc_ids", "lengths", "data")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents of ``folder`` and read them back."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), default_tokenizer(), path)
    return read_token_files(spark, path)
