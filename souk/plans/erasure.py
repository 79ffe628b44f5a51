"""Erasing persons from the stored warehouse.

A request names persons.  Their customer records go, the orders of these
records, and the items, payments and reviews of these orders; everything built
from them is built again.  Ids are compared as stored text, and NULL equals
nothing.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.scalars import ID_LENGTH
from souk.plans.refresh import build_relations
from souk.sources.catalog import publish_tables, remove_replaced, scan_source, stored_tables, working_folder
from souk.sources.raw import RAW_TABLES
from souk.warehouse import MART_RELATIONS, Warehouse

PERSONAL_TABLES = ("customers", "order_headers", "order_items", "payments", "reviews")


def _ids_to_erase(persons: DataFrame, raw: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Distinct ids of the persons, their customer records and orders, by column, stored in ``folder``."""
    ids: dict[str, DataFrame] = {}

    def keep(df: DataFrame, column: str) -> None:
        df.select(column).where(F.col(column).isNotNull()).distinct().write.parquet(f"{folder}/{column}")
        ids[column] = df.sparkSession.read.parquet(f"{folder}/{column}")

    keep(persons, "customer_unique_id")
    keep(raw["customers"].join(ids["customer_unique_id"], "customer_unique_id", "left_semi"), "customer_id")
    keep(raw["order_headers"].join(ids["customer_id"], "customer_id", "left_semi"), "order_id")
    return ids


def _as_cleaned(ids: dict[str, DataFrame], left: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ids as cleaned relations cut them, but for those that a remaining row is cut to as well."""
    homes = {"customer_unique_id": "customers", "customer_id": "customers", "order_id": "order_headers"}
    cut = lambda df, column: df.select(F.substring(column, 1, ID_LENGTH).alias(column))
    return {c: cut(df, c).distinct().join(cut(left[homes[c]], c), c, "left_anti") for c, df in ids.items()}


def _join_ids(df: DataFrame, ids: dict[str, DataFrame], how: str) -> list[DataFrame]:
    return [df.join(erased, column, how).select(*df.columns) for column, erased in ids.items() if column in df.columns]


def without_ids(df: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``df`` that hold none of ``ids`` in the columns of these names."""
    columns = df.columns
    for column in set(ids) & set(columns):
        df = df.join(ids[column], column, "left_anti")
    return df.select(*columns)


def _check_erased(tables: dict[tuple[str, str], DataFrame], raw_ids: dict[str, DataFrame], cleaned_ids: dict[str, DataFrame]) -> None:
    """Raise if a stored table still holds an erased id."""
    found = [
        rows.select(F.lit(f"{layer}.{name}").alias("table"))
        for (layer, name), df in tables.items()
        for rows in _join_ids(df, raw_ids if layer == "raw" else cleaned_ids, "left_semi")
    ]
    names = [row[0] for row in reduce(DataFrame.union, found).distinct().collect()]
    if names:
        raise RuntimeError(f"erased ids are still stored in {sorted(names)}")


def _row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in tables.items()]
    return {row["name"]: row["n"] for row in reduce(DataFrame.union, counts).collect()}


def erase_customers(spark: SparkSession, persons: DataFrame) -> DataFrame:
    """Erase ``persons`` (``customer_unique_id``) from the refreshed warehouse.

    Erased are the customer records of these persons with all records of the
    same customer_id, the orders of these ids with all rows of the same
    order_id, and the items, payments and reviews of these orders.  Other rows
    stay as they are, repeats included.  Marts are rebuilt, cleaned views
    follow, and other tables in the layers lose rows with an erased id.  It is
    an error if a stored table holds one afterwards.

    Copies that this process stored before are removed, so DataFrames read
    from them can't be used any more.  Copies of earlier processes are never
    removed; a warning names their folders.  After a stop at any point, another
    run with the same list erases the rest.

    Returns ``table_name``, ``rows_before``, ``rows_erased`` and ``rows_left``
    for each raw table with personal rows.
    """
    raw = {name: scan_source(spark, name) for name in PERSONAL_TABLES}
    before = _row_counts(raw)
    with working_folder(spark, "erasure") as folder:
        ids = _ids_to_erase(persons, raw, folder)
        left = {name: without_ids(df, ids) for name, df in raw.items()}
        cleaned_ids = _as_cleaned(ids, left)
        replaced = {("raw", name) for name in RAW_TABLES} | {("marts", name) for name in MART_RELATIONS}
        for layer, name in set(stored_tables(spark)) - replaced:
            df = scan_source(spark, name, layer)
            if set(ids) & set(df.columns):
                publish_tables({name: without_ids(df, ids if layer == "raw" else cleaned_ids)}, layer)
        # A table goes only after those that its rows lead to.
        for step in (("order_items", "payments", "reviews"), ("order_headers",), ("customers",)):
            publish_tables({name: left[name] for name in step}, "raw")
        build_relations(Warehouse(spark, raw={name: scan_source(spark, name) for name in RAW_TABLES}))
        stored = {(layer, name): scan_source(spark, name, layer) for layer, name in stored_tables(spark)}
        _check_erased(stored, ids, cleaned_ids)

    for layer, name in stored:
        if older := remove_replaced(spark, name, layer):
            logging.getLogger(__name__).warning("earlier copies of %s.%s may hold erased persons: %s", layer, name, older)
    after = _row_counts({name: scan_source(spark, name) for name in PERSONAL_TABLES})
    return spark.createDataFrame(
        [(name, before[name], before[name] - after[name], after[name]) for name in PERSONAL_TABLES],
        "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint",
    )
