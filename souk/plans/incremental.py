"""Incremental maintenance of stored tables.

Plain Parquet tables have no MERGE.  Orders are appended version by version
and resolved on reading.  The monthly mart is partitioned by month, and only
the months a batch touches are replaced, with Spark's dynamic partition
overwrite; their rows are checkpointed to the shared folder first, which cuts
their lineage from the partitions being replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.scalars import month_start, to_local_timestamp
from souk.plans import marts as M
from souk.plans import staging as S
from souk.sources.catalog import read_or_none, shared_dir, table_path

ORDER_TIMESTAMPS = ("delivered_at", "carrier_at", "approved_at", "estimated_at", "purchased_at")
ORDER_COLUMNS = ("order_id", "customer_id", "status", "purchased_at", "approved_at", "carrier_at", "delivered_at", "estimated_at")


def _overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def order_version_rank() -> list[F.Column]:
    """Fields under which ``max`` picks the winning version of an order.

    More non-NULL timestamps win; then later delivery, carrier, approval,
    estimate and purchase times (NULL lowest); then the greater status and
    customer id by code point (NULL lowest).
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in ORDER_TIMESTAMPS)
    fields = [filled]
    for c in (*ORDER_TIMESTAMPS, "status", "customer_id"):
        fields += [F.col(c).isNotNull(), F.col(c)]
    return fields


def current_orders(orders: DataFrame) -> DataFrame:
    """The winning version of every order id among ``orders``."""
    fields = [f.alias(f"_k{i}") for i, f in enumerate(order_version_rank())]
    payload = [F.col(c).alias(c) for c in ORDER_COLUMNS if c != "order_id"]
    best = orders.groupBy("order_id").agg(F.max(F.struct(*fields, *payload)).alias("_w"))
    return best.select("order_id", *[F.col(f"_w.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"])


def merge_order_updates(batch: DataFrame, path: str) -> DataFrame:
    """Upsert cleaned order rows into the current-order table at ``path``.

    The batch's winning versions are appended as new files; existing files
    stay as they are, so the cost follows the batch and a stop at any point
    leaves either the old table or the new one. Reading takes the ``max`` over
    the version ranking, so re-merging a batch, or merging batches in another
    order, gives the same table. Returns the current orders.
    """
    current_orders(batch.select(*ORDER_COLUMNS)).select(*ORDER_COLUMNS).write.mode("append").parquet(path)
    return read_current_orders(batch.sparkSession, path)


def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    return current_orders(spark.read.parquet(path)).select(*ORDER_COLUMNS)


def compact_orders(spark: SparkSession, path: str, new_path: str) -> DataFrame:
    """Write the current orders of ``path`` to the unused ``new_path``, without old versions.

    Readers and later merges then move to ``new_path``; ``path`` is untouched.
    """
    read_current_orders(spark, path).write.parquet(new_path)
    return read_current_orders(spark, new_path)


class MonthlySalesRefresher:
    """Keeps stored monthly category sales current as raw rows arrive in batches.

    Each batch of raw order and item rows is added to landing tables in a
    folder of its own, so re-applying a batch replaces it rather than adding it
    twice. Landed orders are partitioned by purchase month: the months that the
    batch touches are recomputed from their own orders, and only those month
    partitions of the stored mart are replaced.  Applied batch ids are recorded after the mart is written, so a
    restart skips finished batches and redoes an unfinished one.
    """

    def __init__(self, spark: SparkSession, products: DataFrame, name: str = "monthly_category_sales_live"):
        self.spark = spark
        self.products = products
        self.mart_path = table_path(spark, name, "marts")
        self.orders_path = table_path(spark, f"{name}_orders", "raw")
        self.items_path = table_path(spark, f"{name}_items", "raw")
        self.log_path = table_path(spark, f"{name}_batches", "raw")

    def applied_batches(self) -> set[int]:
        log = read_or_none(self.spark, self.log_path)
        return set() if log is None else {r[0] for r in log.select("batch_id").distinct().collect()}

    def is_applied(self, batch_id: int) -> bool:
        log = read_or_none(self.spark, self.log_path)
        return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()

    def apply(self, batch_id: int, orders_raw: DataFrame, items_raw: DataFrame) -> bool:
        """Apply one batch; returns False if it was applied before."""
        if self.is_applied(batch_id):
            return False
        by_month = orders_raw.withColumn("_month", month_start(to_local_timestamp("order_purchase_timestamp")))
        by_month.write.mode("overwrite").partitionBy("_month").parquet(f"{self.orders_path}/batch_id={batch_id}")
        items_raw.write.mode("overwrite").parquet(f"{self.items_path}/batch_id={batch_id}")
        landed = self.spark.read.parquet(self.orders_path)
        orders = S.stg_orders(landed)
        items = S.stg_order_items(self.spark.read.parquet(self.items_path))
        new_orders = S.stg_orders(orders_raw).select("order_id", "purchased_at")
        new_items = S.stg_order_items(items_raw).select("order_id").distinct()
        touched = new_orders.select(month_start("purchased_at").alias("month")).unionByName(
            orders.join(new_items, "order_id", "left_semi").select(month_start("purchased_at").alias("month"))
        ).distinct()
        # At most one value a month; as literals they prune the landed partitions.
        months = [r["month"] for r in touched.collect()]
        in_scope = F.col("_month").isin([m for m in months if m is not None])
        scoped = landed.where(in_scope | F.col("_month").isNull() if None in months else in_scope)
        fresh = M.monthly_category_sales(items, S.stg_orders(scoped), self.products)
        _overwrite_partitions(fresh.checkpoint(), self.mart_path, "month")
        self.spark.createDataFrame([(batch_id,)], "batch_id int").write.mode("append").parquet(self.log_path)
        return True

    def table(self) -> DataFrame:
        stored = self.spark.read.parquet(self.mart_path)
        return stored.select(
            F.col("month").cast("date").alias("month"),
            "category",
            "category_en",
            "order_count",
            "units_sold",
            "revenue",
            "freight_total",
            "avg_price",
        )
