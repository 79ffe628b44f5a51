"""One JSON document per order, for services that look up single orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.changes import load_changes

# Array in the document, the count column beside it, and the raw table it holds.
PARTS = (
    ("headers", "header_rows", "order_headers"),
    ("items", "item_rows", "order_items"),
    ("payments", "payment_rows", "payments"),
    ("reviews", "review_rows", "reviews"),
)


def order_documents(raw: dict[str, DataFrame]) -> DataFrame:
    """Everything the raw tables say about each order, unchanged, as one JSON ``document``.

    Each table is grouped by order before the groups meet, so the rows of one
    table never multiply those of another.  Rows without an order id belong to
    no document.
    """
    groups = [
        raw[table].where("order_id IS NOT NULL").groupBy("order_id").agg(F.collect_list(F.struct("*")).alias(name))
        for name, _, table in PARTS
    ]
    buyers = raw["order_headers"].where("order_id IS NOT NULL").select("order_id", F.col("customer_id").alias("_buyer")).distinct()
    people = raw["customers"].select("customer_id", F.struct("*").alias("_customer"))
    named = buyers.join(people, F.col("_buyer") == F.col("customer_id"))
    groups.append(named.groupBy("order_id").agg(F.collect_list("_customer").alias("customers")))
    whole = reduce(lambda a, b: a.join(b, "order_id", "full"), groups)
    names = [*[name for name, _, _ in PARTS], "customers"]
    types = {f.name: f.dataType for f in whole.schema}
    filled = whole.select("order_id", *[F.coalesce(name, F.array().cast(types[name])).alias(name) for name in names])
    counts = [*[(name, count) for name, count, _ in PARTS], ("customers", "customer_rows")]
    return filled.select(
        "order_id", F.to_json(F.struct("order_id", *names)).alias("document"), *[F.size(name).cast("bigint").alias(count) for name, count in counts]
    )


def rows_in_documents(documents: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """The raw rows behind the array ``name``, read by path from each document."""
    fields = ", ".join(f"`{c}`: string" for c in columns)
    found = F.variant_get(F.parse_json("document"), f"$.{name}", f"array<struct<{fields}>>")
    return documents.select(F.inline(found))


def check_documents(documents: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """``documents``, once every row with an order id has been rebuilt from them; else an error."""
    for name, _, table in PARTS:
        rows = raw[table].where("order_id IS NOT NULL")
        if not load_changes(rows, rows_in_documents(documents, name, rows.columns), "order_id").isEmpty():
            raise ValueError(f"the documents do not hold the rows of {table}")
    return documents
