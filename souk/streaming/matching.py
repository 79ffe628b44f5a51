"""Streams over two tables: hand-over alerts, and payments matched to their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.scalars import to_id, to_local_timestamp
from souk.operators.filters import is_live
from souk.plans import staging as S
from souk.plans.incremental import ORDER_COLUMNS, order_version_rank
from souk.sources.catalog import computed_once, read_or_none
from souk.streaming.jobs import read_raw_stream

# How long a payment waits for its order, and how much later than the newest
# file another file may arrive.
WAIT, DELAY = "3 days", "1 hour"


class HandoverAlerts:
    """Orders that are not with the carrier by their shipping limit.

    The clock is the latest purchase seen, so any new order can raise alerts for
    others.  Each micro-batch adds what it knows of its orders to ``state`` in a
    folder of its own and the alerts that are new by then to ``raised``.  A
    replay after a stop writes both again, so no alert is lost or repeated.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work

    def _state(self, batch: DataFrame) -> DataFrame:
        """Winning version, earliest limit and latest purchase per order of a batch."""
        version = F.struct(*[f.alias(f"_k{i}") for i, f in enumerate(order_version_rank())], *[F.col(c) for c in ORDER_COLUMNS if c != "order_id"])
        return batch.groupBy("order_id").agg(
            F.max(F.when(F.col("is_order"), version)).alias("version"), F.min("ship_by").alias("due_at"), F.max("purchased_at").alias("seen_at")
        )

    def alerts(self) -> DataFrame:
        """One row per order with an alert, by all that has arrived."""
        state = self.spark.read.parquet(f"{self.work}/state")
        clock = state.agg(F.max("seen_at")).first()[0]
        orders = state.groupBy("order_id").agg(F.max("version").alias("o"), F.min("due_at").alias("due_at"))
        carried = F.col("o.carrier_at")
        waits = carried.isNull() & ~F.col("o.status").isin("shipped", "delivered")
        late = is_live(F.col("o.status")) & (F.col("due_at") < F.lit(clock).cast("timestamp_ntz")) & (waits | (carried > F.col("due_at")))
        return orders.where(late).select("order_id", "due_at", carried.alias("handed_over_at"))

    def _apply(self, batch: DataFrame, epoch: int) -> None:
        self._state(batch).write.mode("overwrite").parquet(f"{self.work}/state/epoch={epoch}")
        new = self.alerts()
        raised = read_or_none(self.spark, f"{self.work}/raised")
        if raised is not None:
            new = new.join(raised.where(F.col("epoch") < epoch).select("order_id"), "order_id", "left_anti")
        computed_once(new).write.mode("overwrite").parquet(f"{self.work}/raised/epoch={epoch}")

    def run(self, orders_path: str, items_path: str) -> DataFrame:
        """Process all files that have arrived, then return the alerts."""
        orders = S.stg_orders(read_raw_stream(self.spark, orders_path, "order_headers"))
        items = S.stg_order_items(read_raw_stream(self.spark, items_path, "order_items"))
        both = orders.withColumn("is_order", F.lit(True)).unionByName(
            items.select("order_id", "ship_by", F.lit(False).alias("is_order")), allowMissingColumns=True
        )
        query = (
            both.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.alerts()


def match_payments(
    spark: SparkSession, orders_path: str, payments_path: str, work: str, wait: str = WAIT, delay: str = DELAY
) -> DataFrame:
    """Payments with their orders as both arrive, in either order.

    Neither table says when a row arrived, so the time of its file counts.  A
    payment is returned as soon as its order is there, or with ``matched`` false
    once ``wait`` has passed without it; then both are forgotten.  Rows that
    arrive more than ``delay`` after newer ones are left out and counted, see
    :func:`late_rows`.
    """

    def arriving(path: str, table: str, time: str) -> DataFrame:
        rows = read_raw_stream(spark, path, table)
        return rows.select("*", F.col("_metadata.file_modification_time").alias(time)).withWatermark(time, delay)

    payments = arriving(payments_path, "payments", "paid_file_at").where(S.payment_is_valid())
    payments = payments.select(
        to_id("order_id").alias("order_id"), *[c.alias(n) for n, c in S.payment_columns().items()], "paid_file_at"
    )
    orders = arriving(orders_path, "order_headers", "order_file_at").where("order_id IS NOT NULL AND customer_id IS NOT NULL")
    # Reloads and versions of an order count once.
    orders = orders.select(
        to_id("order_id").alias("known_id"), to_local_timestamp("order_purchase_timestamp").alias("purchased_at"), "order_file_at"
    ).dropDuplicatesWithinWatermark(["known_id"])
    near = F.expr(f"order_file_at BETWEEN paid_file_at - INTERVAL {wait} AND paid_file_at + INTERVAL {wait}")
    matched = payments.join(orders, (F.col("order_id") == F.col("known_id")) & near, "left").select(
        "order_id", *S.payment_columns(), "purchased_at", F.col("known_id").isNotNull().alias("matched")
    )
    query = (
        matched.writeStream.format("parquet")
        .option("path", f"{work}/table")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    late = sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress for state in progress["stateOperators"])
    spark.createDataFrame([(late,)], "late_rows bigint").write.mode("append").parquet(f"{work}/late")
    return spark.read.schema(matched.schema).parquet(f"{work}/table")


def late_rows(spark: SparkSession, work: str) -> int:
    """Rows that all runs in ``work`` left out because they came too late."""
    return spark.read.parquet(f"{work}/late").agg(F.sum("late_rows")).first()[0]
