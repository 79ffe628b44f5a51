"""Top-1-per-key and share-of-total operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.scalars import rounded_ratio


def desc_nulls_first(c: Column | str) -> list[Column]:
    """Sort fields under which ``max`` prefers NULL, then the largest value."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]


def latest_per_key(df: DataFrame, keys, ranking: list[Column], payload) -> DataFrame:
    """Keep, per key, the row whose ``ranking`` fields are greatest.

    ``ranking`` is compared field by field, left to right (wrap a column with
    :func:`desc_nulls_first` to make NULL win).  This is an aggregate over a
    struct, not a window, so Spark combines rows map-side before the shuffle:
    a key holding a large share of all rows costs one partial result per task
    instead of one huge sorted partition.  ``payload`` names the columns
    returned with the keys.  Rows tied on every ranking field must agree on
    the payload for the result to be deterministic.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    payload = list(payload)
    fields = [r.alias(f"_r{i}") for i, r in enumerate(ranking)]
    winner = F.max(F.struct(*fields, *[F.col(p).alias(p) for p in payload])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{p}").alias(p) for p in payload])


def share_of_total(df: DataFrame, col: str, dp: int = 2, d_scale: int = 2) -> Column:
    """``100 * col / sum(col)`` over all rows of ``df``, rounded once.

    Meant for already aggregated rows (one per group), where the single
    window partition holds a handful of rows.
    """
    total = F.sum(col).over(Window.partitionBy())
    return rounded_ratio(F.col(col) * 100, total, dp, scale=2, d_scale=d_scale)
