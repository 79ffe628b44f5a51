"""Input tables and intermediate tables of the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources.catalog import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path in the folder that all executors share."""
    return f"{shared_dir(spark)}/text/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read the files instead of computing ``df`` again, and a lost
    executor costs none of them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Slots of the filter below. A row holds 64 of them, so it has at most 2 million rows.
SLOTS = 1 << 27


def likely_among(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose hash ``key`` is in the one column of ``keys``, and few others.

    All tasks get the keys as a bitmap, which grows with them up to about
    100 MB. Used before an exact join, so that most rows are never shuffled.
    """
    slot = lambda value: value.bitwiseAND(F.lit(SLOTS - 1))
    place = F.col("slot").bitwiseAND(F.lit(63)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    bitmap = keys.toDF("key").select(slot(F.col("key")).alias("slot")).groupBy(F.shiftright("slot", 6).alias("_part")).agg(F.bit_or(bit).alias("_bits"))
    here = slot(key)
    inside = F.getbit(F.col("_bits"), here.bitwiseAND(F.lit(63)).cast("int")) == 1
    return df.join(F.broadcast(bitmap), (F.shiftright(here, 6) == F.col("_part")) & inside).drop("_part", "_bits")


def text_key() -> Column:
    """Hash of ``text``, which tells apart texts that carry the same doc_id."""
    return F.xxhash64("text")
