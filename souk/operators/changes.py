"""Change capture between two loads of a table that may hold repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Distinct rows that ``old`` and ``new`` hold a different number of times.

    ``change`` is ``insert`` if ``new`` holds more copies, else ``delete``, and
    ``copies`` the difference, so taking the deletes from ``old`` and adding the
    inserts gives ``new`` exactly.  ``<key>_change`` says whether the key is
    ``new``, ``gone`` or ``changed``.  NULL equals NULL, in keys too.  Unchanged
    rows cancel out in one aggregate; only changed ones meet their key again.
    """
    columns = [F.col(f"`{c}`") for c in new.columns]
    both = old.select(*columns, F.lit(-1).alias("_load")).unionByName(new.select(*columns, F.lit(1).alias("_load")))
    rows = both.groupBy(*columns).agg(F.sum("_load").alias("_more")).where("_more <> 0")
    keys = both.groupBy(F.col(key).alias("_key")).agg(F.min("_load").alias("_first"), F.max("_load").alias("_last"))
    kind = F.when(F.col("_first") == 1, "new").when(F.col("_last") == -1, "gone").otherwise("changed")
    return rows.join(keys, F.col(key).eqNullSafe(F.col("_key"))).select(
        F.when(F.col("_more") > 0, "insert").otherwise("delete").alias("change"),
        F.abs("_more").alias("copies"),
        kind.alias(f"{key.removesuffix('_id')}_change"),
        *columns,
    )


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` after the changes of :func:`load_changes`, repeated rows included."""
    columns = [F.col(f"`{c}`") for c in old.columns]
    signed = F.when(F.col("change") == "insert", F.col("copies")).otherwise(-F.col("copies"))
    moved = old.select(*columns, F.lit(1).cast("bigint").alias("_n")).unionByName(changes.select(*columns, signed.alias("_n")))
    left = moved.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n > 0")
    return left.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "_n"))).select(*columns)
