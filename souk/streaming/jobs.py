"""Structured Streaming jobs over arriving raw rows.

Each job reads files as they land in a source path, keeps its progress and
state in a checkpoint folder under the shared folder, and writes to a
stored table.  Jobs run with ``availableNow``: they process everything that
has arrived, then stop; started again later, they resume from the
checkpoint and process only new files.  None of them sets a watermark, so no
row is ever dropped as late; the state they keep is bounded by their output
(one entry per window or per order).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.scalars import to_id
from souk.operators.filters import is_live
from souk.plans import marts as M
from souk.plans import staging as S
from souk.sources.catalog import shared_dir
from souk.sources.files import CSV_OPTIONS
from souk.sources.raw import RAW_COLUMNS, text_schema

HOUR = "1 hour"
WEEK = "7 days"
DAY = "1 day"
# Hash buckets of streamed tables kept current by key; a micro-batch
# rewrites only the buckets it touches.
KEY_BUCKETS = 64


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``.

    Pass the same folder again to resume a stopped run from its checkpoint.
    """
    return f"{shared_dir(spark)}/streams/{job}/{uuid.uuid4().hex}"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", line_sep: str = "\n"
) -> DataFrame:
    """Stream the files under ``path`` (a folder, or a glob) with a declared schema.

    CSV files are read with their header, quoted multi-line values and the
    given row separator, which keeps line breaks inside values unchanged.
    """
    reader = spark.readStream.schema(schema)
    if fmt == "csv":
        reader = reader.option("lineSep", line_sep)
        for key, value in CSV_OPTIONS.items():
            if value is not None and key not in ("enforceSchema", "inferSchema"):
                reader = reader.option(key, value)
        return reader.csv(path)
    return reader.format(fmt).load(path)


def read_raw_stream(spark: SparkSession, path: str, table: str, columns=None) -> DataFrame:
    """Stream a raw table as text columns."""
    return read_stream(spark, path, text_schema(columns or RAW_COLUMNS[table]))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket")
        .parquet(path)
    )


def _bucket(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def complete_to_table(agg: DataFrame, work: str) -> DataFrame:
    """Run an aggregate stream; each trigger replaces the table with its full result."""
    spark = agg.sparkSession
    out = f"{work}/table"

    def write(batch: DataFrame, _epoch: int) -> None:
        _overwrite(batch, out)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(out)


def hourly_order_counts(spark: SparkSession, orders_path: str, work: str) -> DataFrame:
    """Orders and live orders per hour of purchase, late rows included."""
    orders = S.stg_orders(read_raw_stream(spark, orders_path, "order_headers"))
    agg = (
        orders.where(F.col("purchased_at").isNotNull())
        .groupBy(F.window("purchased_at", HOUR).alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(is_live("status")).alias("live_orders"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "live_orders")
    )
    return complete_to_table(agg, work)


def weekly_revenue_by_state(spark: SparkSession, fact_path: str, schema: T.StructType, work: str) -> DataFrame:
    """Seven-day windows starting every midnight: live orders and revenue per state."""
    fact = read_stream(spark, fact_path, schema)
    agg = (
        fact.where(is_live("status") & F.col("purchased_at").isNotNull())
        .groupBy("state", F.window("purchased_at", WEEK, DAY).alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_value").cast("decimal(38,2)").alias("revenue"))
        .select("state", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "revenue")
    )
    return complete_to_table(agg, work)


def dedup_order_rows(spark: SparkSession, orders_path: str, work: str) -> DataFrame:
    """Each distinct raw order row once, however late its repeats arrive.

    The file sink's commit log makes the output exactly-once across restarts.
    """
    out = f"{work}/table"
    stream = read_raw_stream(spark, orders_path, "order_headers").dropDuplicates()
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(out)


def _best(rows: DataFrame, key: str, ranking: list[str]) -> DataFrame:
    """Per ``key``, the row whose ``ranking`` fields are greatest."""
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(ranking)]
    best = rows.groupBy(key).agg(F.max(F.struct(*keys, *[F.col(c).alias(c) for c in rows.columns])).alias("_w"))
    return best.select(*[F.col(f"_w.{c}").alias(c) for c in rows.columns])


def latest_review_per_order(spark: SparkSession, reviews_path: str, work: str) -> DataFrame:
    """The surviving review per order, kept current as reviews arrive in any order.

    Each micro-batch adds its best candidates in a folder of its own, which a
    replay after a stop writes again; folders of other batches are never
    touched.  Reading picks the winner with the ranking of the batch cleaning
    step.
    """
    out = f"{work}/table"
    valid = S.valid_reviews(read_raw_stream(spark, reviews_path, "reviews"))
    ranked = valid.select(
        "order_id",
        "review_id",
        "score",
        "_created_raw",
        "_answered_raw",
        F.col("_answered_raw").isNull().alias("_r0"),
        F.col("_answered_raw").alias("_r1"),
        F.col("review_id").alias("_r2"),
        F.col("score").alias("_r3"),
        F.col("_created_raw").isNull().alias("_r4"),
        F.col("_created_raw").alias("_r5"),
    )

    def add(batch: DataFrame, epoch: int) -> None:
        _overwrite(_best(batch, "order_id", ["_r0", "_r1", "_r2", "_r3", "_r4", "_r5"]), f"{out}/epoch={epoch}")

    query = (
        ranked.writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return S.latest_review(spark.read.parquet(out).select("order_id", "review_id", "score", "_created_raw", "_answered_raw"))


def ingest_files(
    spark: SparkSession, watch_dir: str, table: str, columns, out: str, checkpoint: str, line_sep: str = "\n"
) -> DataFrame:
    """Append newly arrived source files of ``table`` to a raw table, exactly once.

    The schema is declared (all text, from ``columns``), never inferred.  The
    file sink commits each micro-batch atomically and the checkpoint lists
    the files already read, so a stop and restart neither loses nor repeats
    rows.
    """
    stream = read_stream(spark, watch_dir, text_schema(columns), fmt="csv", line_sep=line_sep)
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(text_schema(columns)).parquet(out)


# Raw tables that feed the order fact, and the key tying each to an order.
FACT_SOURCES = ("order_headers", "customers", "order_items", "payments", "reviews")


class OrderFactStream:
    """Keeps the order fact current while its five raw tables arrive as streams.

    Every micro-batch lands its raw rows (partitioned by source and batch, so
    a replayed batch overwrites itself), finds the orders it can change
    (orders, items, payments and reviews by ``order_id``; customers through
    the orders that point at them), and rebuilds the fact only for the hash
    buckets of those orders, replacing just those buckets of the stored fact.
    Late rows of any table still change their order's row.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work
        self.landing = f"{work}/landing"
        self.out = f"{work}/table"

    def _landed(self, table: str) -> DataFrame:
        return self.spark.read.schema(text_schema(RAW_COLUMNS[table])).parquet(f"{self.landing}/{table}")

    def _apply(self, batch: DataFrame, epoch: int) -> None:
        spark = self.spark
        touched_orders = []
        for table in FACT_SOURCES:
            rows = batch.where(F.col("source") == table).select(
                F.from_json("row", text_schema(RAW_COLUMNS[table])).alias("r")
            ).select("r.*")
            (
                rows.withColumn("epoch", F.lit(epoch))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("epoch")
                .parquet(f"{self.landing}/{table}")
            )
            if table == "customers":
                ids = rows.select(to_id("customer_id").alias("customer_id")).distinct()
                orders = self._landed("order_headers")
                touched_orders.append(
                    orders.join(ids, to_id(orders["customer_id"]) == ids["customer_id"], "left_semi").select(
                        to_id("order_id").alias("order_id")
                    )
                )
            else:
                touched_orders.append(rows.select(to_id("order_id").alias("order_id")))
        touched = touched_orders[0]
        for part in touched_orders[1:]:
            touched = touched.unionByName(part)
        # At most KEY_BUCKETS rows: bounded by construction.
        buckets = F.broadcast(touched.where(F.col("order_id").isNotNull()).select(_bucket("order_id").alias("_bucket")).distinct())

        def scoped(table: str) -> DataFrame:
            df = self._landed(table)
            return df.withColumn("_bucket", _bucket(to_id("order_id"))).join(buckets, "_bucket", "left_semi").drop("_bucket")

        orders = S.stg_orders(scoped("order_headers"))
        customers = S.stg_customers(self._landed("customers"))
        fact = M.order_fact(
            orders,
            customers.join(orders.select("customer_id").distinct(), "customer_id", "left_semi"),
            S.stg_order_items(scoped("order_items")),
            S.stg_payments(scoped("payments")),
            S.stg_reviews(scoped("reviews")),
        )
        _overwrite_buckets(fact.withColumn("_bucket", _bucket("order_id")).checkpoint(), self.out)

    def run(self, paths: dict[str, str]) -> DataFrame:
        """Process all files that have arrived under ``paths`` (table -> source path)."""
        streams = [
            read_raw_stream(self.spark, paths[t], t).select(
                F.lit(t).alias("source"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")
            )
            for t in FACT_SOURCES
        ]
        union = streams[0]
        for s in streams[1:]:
            union = union.unionByName(s)
        query = (
            union.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        _run(query)
        return self.table()

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.out).select(*M.ORDER_FACT_COLUMNS)
