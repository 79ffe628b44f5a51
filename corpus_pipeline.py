"""A training corpus from raw documents, stage by stage.

``run(spark, folder)`` takes the ``documents`` of a folder through all of
``STAGES``. Each stage gets what the one before it kept, as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.benchmark_overlap import without_overlap
from souk.llm.near_duplicates import near_duplicates
from souk.llm.packing import pack, token_pieces
from souk.llm.repeated_passages import repeated_passages, without_passages
from souk.llm.storage import read_table, stored
from souk.llm.token_ids import default_tokenizer
from souk.llm.toxicity import train_on, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    return without_toxic(docs, train_on(docs, read_table(spark, folder, "labels")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that share a doc_id stay or go together, and exact repeats of one
    text under one id become one row. Documents without an id stay.
    """
    found = near_duplicates(docs, percent=80).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    found = stored(found.where("doc_id IS NOT NULL AND (NOT kept OR rows > 1)"), "found")
    repeated = found.where("kept").select("doc_id")
    # Only rows with a repeated id are compared with each other.
    once = docs.join(found.select("doc_id"), "doc_id", "left_anti")
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return without_passages(docs, stored(repeated_passages(docs), "passages"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    return without_overlap(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document in sequences of 4096 tokens."""
    return pack(stored(token_pieces(docs, default_tokenizer()), "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
