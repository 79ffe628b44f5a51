"""Passages that an earlier document already holds: content-defined chunking.

A gear hash rolls over the words of a text. Where it is the lowest among its
neighbours, a chunk begins. That depends on a few words around the place only,
so words inserted elsewhere move no border, and a shared passage is cut alike in
all documents. Chunks vary in length, 5 words on average, and don't overlap.

A chunk whose digest also occurs in a document with a smaller id is a repeat.
Neighbouring repeats join into one passage. Common phrases can be repeats too,
each from another document, so one document must hold a good part of a passage.

Shared passages of 51 words are found, short of a few words at either end, but
for about one in ten thousand. In scripts written without spaces, such as
Chinese, Japanese and Thai, each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.fingerprints import distinct, mix, span_hashes, text_bytes, word_spans
from souk.llm.storage import read_table, stored, text_key

# The shortest repeated passage that counts.
MIN_WORDS = 20
# Words that the rolling hash remembers, and bits that each one moves on by.
MEMORY, STEP = 4, 16
# Neighbours on either side that may not have a lower hash where a chunk begins.
NEIGHBOURS = 2

# First two bytes of the characters of scripts written without spaces.
UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in [
    (0xE0B8, 0xE0BB),  # Thai, Lao
    (0xE180, 0xE181),  # Burmese
    (0xE19E, 0xE19F),  # Khmer
    (0xE380, 0xE9BF),  # kana, Chinese characters
    (0xEFA4, 0xEFAB),  # compatibility forms
    (0xEFBC, 0xEFBE),  # full-width forms
    (0xF0A0, 0xF0B3),  # rare Chinese characters
]:
    UNSPACED[_first : _last + 1] = True


def passage_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of words, and of each character of unspaced scripts."""
    starts, ends = word_spans(data)
    heads = np.flatnonzero(data[:-1] >= 0xE0)
    heads = heads[UNSPACED[data[heads].astype(np.int64) << 8 | data[heads + 1]]]
    if not len(heads):
        return starts, ends
    cuts = distinct(np.concatenate([heads, heads + np.where(data[heads] >= 0xF0, 4, 3)]))
    return (
        distinct(np.concatenate([starts, cuts[~np.isin(cuts, ends)]])),
        distinct(np.concatenate([ends, cuts[~np.isin(cuts, starts)]])),
    )


def gear_hashes(words: np.ndarray) -> np.ndarray:
    """The rolling hash after each word: what it was, moved on by ``STEP`` bits, plus the word.

    After ``MEMORY`` steps a word has left the 64 bits.
    """
    rolling = np.zeros(len(words), np.uint64)
    for age in range(min(MEMORY, len(words))):
        rolling[age:] += words[: len(words) - age] << np.uint64(STEP * age)
    return mix(rolling)


def chunk_starts(words: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a chunk, the first word included."""
    hashes = gear_hashes(words)
    lowest = np.ones(len(hashes), bool)
    for d in range(1, min(NEIGHBOURS, len(hashes) - 1) + 1):
        lowest[d:] &= hashes[d:] <= hashes[:-d]
        lowest[:-d] &= hashes[:-d] <= hashes[d:]
    lowest[:1] = True
    return np.flatnonzero(lowest)


def chunks(text: str | None) -> tuple[np.ndarray, ...]:
    """Digest, character offset and length, first word number and word count of each chunk."""
    data = text_bytes(text)
    starts, ends = passage_words(data)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    words = span_hashes(data, starts, ends)
    first = chunk_starts(words)
    last = np.append(first[1:], len(words))
    digests = span_hashes(words, first, last)
    characters = np.cumsum((data & 0xC0) != 0x80)
    begin = characters[starts[first]] - 1
    return digests.view(np.int64), begin, characters[ends[last - 1] - 1] - begin, first, last - first


CHUNK = ["digest", "begin", "length", "word", "n_words"]
CHUNKS = "doc_id long, text_key long, digest array<long>, begin array<int>, length array<int>, word array<int>, n_words array<int>"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [chunks(text.as_py()) for text in batch.column(2)]
        columns = [pa.array([f[k] for f in found], pa.list_(pa.int32() if k else pa.int64())) for k in range(5)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "text_key", *CHUNK])


def join_repeats(word: np.ndarray, n_words: np.ndarray, sources: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """First and last place (exclusive) of each passage among repeated chunks in text order."""
    passages = []
    edges = np.flatnonzero(word[1:] != (word + n_words)[:-1]) + 1
    for first, last in zip([0, *edges.tolist()], [*edges.tolist(), len(word)]):
        if n_words[first:last].sum() >= min_words:
            _, same = np.unique(sources[first:last], return_inverse=True)
            if np.bincount(same, n_words[first:last]).max() >= min_words / 2:
                passages.append((first, last))
    return passages


PASSAGES = "row long, doc_id long, start long, end long, n_words long, source_doc_id long"


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that smaller doc_ids hold too.

    Returns ``doc_id``, ``start`` and ``end`` (character offsets, end
    exclusive), ``n_words``, ``source_doc_id``, the smallest document that has
    the passage's first chunk, and ``text_key``, a hash of the whole text. The
    first holder of a passage and repeats within one document are not reported.
    NULL and empty texts have no chunks; very long ones are cut like any other.
    Rows with a NULL doc_id are left out; rows that repeat a doc_id count as one
    document, so they never repeat each other, and equal rows are reported once.
    """
    named = docs.where("doc_id IS NOT NULL").select("doc_id", text_key().alias("text_key"), "text")
    cut = stored(named.mapInArrow(_chunks, CHUNKS).withColumn("row", F.monotonically_increasing_id()), "chunks")
    # One long per chunk beside its digest; most chunks occur once, so nothing shrinks before the shuffle.
    firsts = cut.select("doc_id", F.explode("digest").alias("digest")).groupBy("digest").agg(F.min("doc_id").alias("source_doc_id"))
    each = cut.select("row", "doc_id", F.inline(F.arrays_zip(*CHUNK)))
    hits = each.join(firsts, "digest").where("source_doc_id < doc_id")
    per_text = hits.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.struct("word", "n_words", "begin", "length", "source_doc_id"))).alias("hits")
    )

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, hits = [], batch.column(2)
            fields = [hits.values.field(k).to_numpy() for k in range(5)]
            places = hits.offsets.to_pylist()
            for row, doc_id, start, stop in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), places, places[1:]):
                word, n_words, begin, length, sources = (field[start:stop] for field in fields)
                for first, last in join_repeats(word, n_words, sources, min_words):
                    end = begin[last - 1] + length[last - 1]
                    found.append((row, doc_id, begin[first], end, n_words[first:last].sum(), sources[first]))
            columns = zip(*found) if found else [()] * 6
            names = [field.split()[0] for field in PASSAGES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    found = per_text.mapInArrow(passages, PASSAGES)
    return found.join(cut.select("row", "text_key"), "row").drop("row").distinct()


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut from their texts.

    Documents without a passage stay as they are, whatever their columns are
    called. ``n_chars`` follows the new text where the column exists.
    """
    cuts = passages.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    cuts = cuts.select(F.struct("doc_id", "text_key").alias("of"), "cuts")
    whole = docs.select(F.struct("*").alias("doc"))
    # Cuts grow with the texts, so they are never sent to every task.
    joined = whole.join(
        cuts.hint("merge"), (F.col("doc.doc_id") == F.col("of.doc_id")) & (F.xxhash64("doc.text") == F.col("of.text_key")), "left"
    )
    is_cut = F.col("cuts").isNotNull()
    text = F.col("doc.text")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("cuts.end"))
    ends = F.concat(F.col("cuts.start"), F.array(F.length(text).cast("long")))
    between = F.zip_with(begins, ends, lambda begin, end: F.substring(text, (begin + 1).cast("int"), (end - begin).cast("int")))
    cut = joined.withColumn("left", F.when(is_cut, F.array_join(between, "")))
    new = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("left").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[F.when(is_cut, new[c]).otherwise(F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns])


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents of ``folder``."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("text_key")
