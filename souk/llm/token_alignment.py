"""Which tokens of two tokenizers cover the same text, and how often.

Both tokenizers cut the same bytes. Wherever a token of each ends at one
offset, a group of tokens ends; most groups hold one token of either side. A
walk keeps the shift between the two token numbers. While the arrays of end
offsets agree at that shift, it doubles its stride and compares whole slices;
where they differ, it steps token by token to the next common end, which gives
the new shift.

Two tokens are linked if their bytes overlap. Counted over the corpus, links
tell which token of the first vocabulary best stands for one of the second,
for instance to move embeddings from one model to another.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.storage import read_table, stored

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokens compared at first where ends agree; twice as many each time they still do.
FIRST_STRIDE = 16
# Pairs of ids are counted as one number: first id * PAIR + second id.
PAIR = 1 << 20
# Pairs looked up in every task at most (some 10 MB); the others are joined.
FREQUENT_PAIRS = 200_000

_aligners: dict[tuple[str, str], Aligner] = {}


def letters_of_bytes() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_tokens(path: str) -> dict[bytes, int]:
    """Bytes and id of every token in a byte-level vocabulary, without special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["id"] for token in content["added_tokens"]}
    letters = letters_of_bytes()
    return {bytes(letters[c] for c in token): k for token, k in content["model"]["vocab"].items() if k not in special}


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[list[tuple[int, int, int]], list[int], list[int]]:
    """Where two rising arrays of end offsets (uint32, not 0) with the same last value agree.

    Returns runs (place in ``a``, place in ``b``, length) of equal ends at one
    shift, and the places of overlapping tokens outside these runs.
    """
    runs, only_a, only_b = [], [], []
    ends_a, ends_b, raw_a, raw_b = a.tolist(), b.tolist(), a.tobytes(), b.tobytes()
    i, j, n = 0, 0, len(a)
    while i < n:
        x, y = ends_a[i], ends_b[j]
        while x != y:
            only_a.append(i)
            only_b.append(j)
            if x < y:
                i += 1
                x = ends_a[i]
            else:
                j += 1
                y = ends_b[j]
        length, stride = 1, FIRST_STRIDE
        while True:
            at, to = (i + length) * 4, (j + length) * 4
            next_a, next_b = raw_a[at : at + stride * 4], raw_b[to : to + stride * 4]
            if next_a != next_b:
                # The lowest bit that differs is in the first end that differs.
                differing = int.from_bytes(next_a, "little") ^ int.from_bytes(next_b, "little")
                length += ((differing & -differing).bit_length() - 1) // 32
                break
            length += len(next_a) // 4
            if len(next_a) < stride * 4:
                break
            stride *= 2
        runs.append((i, j, length))
        i += length
        j += length
    return runs, only_a, only_b


class Aligner:
    """Encodes texts with a byte-level and a piece vocabulary and aligns the tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        ranks = byte_tokens(byte_path)
        self.bytewise = tiktoken.Encoding("bytewise", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.texts_a = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.texts_a[k] = token
        self.texts_b = [self._piece(k) for k in range(self.pieces.get_piece_size())]
        self.sizes_a = np.array([len(t) for t in self.texts_a], np.uint32)
        self.sizes_b = np.array([len(t) for t in self.texts_b], np.uint32)
        # Each id as text, followed by what may come after it in a group.
        self.first_b = 2 * len(self.texts_a)
        self.written = [b"%d%s" % (k, after) for n, ends in ((len(self.texts_a), (b",", b"|")), (len(self.texts_b), (b",", b";"))) for after in ends for k in range(n)]

    @classmethod
    def shared(cls, byte_path: str, piece_path: str) -> Aligner:
        """The aligner of this worker process, kept between tasks."""
        if (byte_path, piece_path) not in _aligners:
            _aligners[byte_path, piece_path] = cls(byte_path, piece_path)
        return _aligners[byte_path, piece_path]

    def _piece(self, k: int) -> bytes:
        piece = self.pieces.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(k) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text in both vocabularies; none if either changes the text."""
        if text:
            whole = (" " + text).encode("utf-8", "surrogatepass")
            a, b = np.array(self.bytewise.encode_ordinary(" " + text)), self.pieces.encode(text)
            # Byte-level tokens are cut from the text itself; pieces may come from a changed one.
            if self.sizes_a[a].sum() == len(whole) and b"".join(map(self.texts_b.__getitem__, b)) == whole:
                return a, np.array(b)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of both sides, groups, links, digest of the groups, distinct linked pairs and their counts."""
        a, b = self.encode(text)
        if not len(a):
            return 0, 0, 0, 0, "", a, a
        runs, only_a, only_b = common_ends(np.cumsum(self.sizes_a[a], dtype=np.uint32), np.cumsum(self.sizes_b[b], dtype=np.uint32))
        i, j, length = np.array(runs).T
        # The last token of each group, on either side.
        within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        last_a, last_b = np.repeat(i, length) + within, np.repeat(j, length) + within
        pairs = np.concatenate([a[last_a], a[only_a]]) * PAIR + np.concatenate([b[last_b], b[only_b]])
        return len(a), len(b), len(last_a), len(pairs), self._digest(a, b, last_a, last_b), *np.unique(pairs, return_counts=True)

    def _digest(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``."""
        before_a, before_b = a.copy(), b + self.first_b
        before_a[last_a] += len(self.texts_a)
        before_b[last_b] += len(self.texts_b)
        # Tokens of a group follow each other: its first side, then its second.
        group_a = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
        group_b = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1))
        line = np.empty(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + np.concatenate([[0], last_b[:-1] + 1])[group_a]] = before_a
        line[np.arange(len(b)) + last_a[group_b] + 1] = before_b
        return hashlib.sha256(b"".join(map(self.written.__getitem__, line.tolist()))[:-1]).hexdigest()


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``), with its aligned tokens.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and
    links, ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``, and
    the distinct linked ``pairs`` with how many ``times`` each occurs. Texts that
    are NULL, empty or changed by a tokenizer have no tokens. Every text gets a
    space in front, as the piece vocabulary adds one itself.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.shared(byte_path, piece_path)
        for batch in batches:
            found = [aligner.align(text.as_py()) for text in batch.column(1)]
            sizes = np.cumsum([0, *(len(f[5]) for f in found)]).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(sizes, np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)])) for k in (5, 6)
            ]
            numbers = [pa.array([f[k] for f in found], pa.int64()) for k in range(4)]
            digests = pa.array([f[4] for f in found], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *numbers, digests, *lists],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each two tokens are linked in all of ``aligned``.

    Returns ``pair``, its two ids ``a`` and ``b``, ``count``, and ``best``:
    whether no other token is linked with ``b`` more often.
    """
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    counts = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("count"))
    b = F.col("pair") % PAIR
    return counts.select(
        "pair", F.expr(f"pair div {PAIR}").alias("a"), b.alias("b"), "count",
        # As many rows for one id as the other vocabulary has tokens, at most.
        (F.col("count") == F.max("count").over(Window.partitionBy(b))).alias("best"),
    )


def _frequent(counts: DataFrame) -> Column:
    """Condition on ``count`` that holds for the most frequent pairs, ``FREQUENT_PAIRS`` at most."""
    by_size = counts.groupBy(F.length(F.bin("count")).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    room, least = FREQUENT_PAIRS, 64
    for bits, n in sorted(by_size.collect(), reverse=True):  # one row for each power of two
        room -= n
        if room < 0:
            break
        least = bits
    return F.length(F.bin("count")) >= least


def link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows of ``aligned`` with ``n_best``, their links with the best token, and ``count_sum``.

    ``aligned`` and ``counts`` must be stored tables, ``aligned`` with a column
    ``row`` that tells its rows apart. Frequent pairs, which make up nearly all
    links, are looked up where the documents are; only rare ones are shuffled.
    """
    scores = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    each = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    frequent = _frequent(counts)
    known = F.broadcast(counts.where(frequent).select("pair", "count", "best"))
    rare = each.join(known, "pair", "left_anti").join(counts.where(~frequent).select("pair", "count", "best"), "pair")
    found = each.join(known, "pair").groupBy("row").agg(*scores).unionByName(rare.groupBy("row").agg(*scores))
    found = found.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(found, "row", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")})


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of all documents of ``folder``, in figures."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    aligned = align_tokens(read_table(spark, folder, "documents"), *paths)
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    scored = link_scores(aligned, stored(pair_counts(aligned), "pair_counts"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
