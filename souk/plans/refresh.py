"""The batch refresh: raw tables to cleaned views and stored marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.plans import marts as M
from souk.plans.marts import MONTHLY_CATEGORY_SALES_SQL
from souk.plans.views import CLEANING_VIEWS
from souk.sources.catalog import ensure_layers, publish_lasting_view, publish_tables, scan_source
from souk.sources.raw import RAW_TABLES
from souk.warehouse import MART_RELATIONS, STAGING_RELATIONS, Warehouse

PREVIEW_ROWS = 10


def refresh_warehouse(warehouse: Warehouse) -> DataFrame:
    """Build everything from the raw tables, replacing earlier results.

    Creates the raw, staging and marts layers if absent, stores the raw tables
    unchanged, publishes the six cleaned relations as lasting views over them,
    stores order fact, monthly category sales and payment mix, then sales by
    state and the KPI table from the stored fact.
    Every table is overwritten, so a second run, or a run after a stop,
    leaves the same stored results.  Returns one row per relation built with
    its row count; the counts are one Spark job over views and stored tables.
    Data-quality failures do not stop the build.
    """
    spark = warehouse.spark
    ensure_layers(spark)
    warehouse = Warehouse(spark, raw=publish_tables(warehouse.raw_tables(), "raw"))
    staged, stored = build_relations(warehouse)
    counts = [
        staged[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("staging").alias("layer"), F.lit(name).alias("relation"), "row_count"
        )
        for name in STAGING_RELATIONS
    ] + [
        stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("marts").alias("layer"), F.lit(name).alias("relation"), "row_count"
        )
        for name in MART_RELATIONS
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def build_relations(warehouse: Warehouse) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Publish the cleaned views and store the marts over the stored raw tables; both by name."""
    spark = warehouse.spark
    staged = {name: publish_lasting_view(spark, name, CLEANING_VIEWS[name], "staging") for name in STAGING_RELATIONS}
    stored = publish_tables({name: getattr(warehouse, name) for name in ("order_fact", "monthly_category_sales", "payment_mix")}, "marts")
    fact = stored["order_fact"]
    kpis = M.kpi_table(fact, staged["stg_order_items"], staged["stg_payments"], staged["stg_products"])
    stored |= publish_tables({"sales_by_state": M.sales_by_state(fact), "kpi_table": kpis}, "marts")
    return staged, stored


def published(spark: SparkSession) -> dict[str, DataFrame]:
    """The views and stored marts of the last refresh, as any reader finds them."""
    return {name: scan_source(spark, name, "staging") for name in STAGING_RELATIONS} | {
        name: scan_source(spark, name, "marts") for name in MART_RELATIONS
    }


def stored_relations(spark: SparkSession) -> DataFrame:
    """Every relation of the last refresh as a new session over the same catalog finds it.

    One row per relation: layer, name, kind (``view`` or ``table``) and the
    rows that session reads from it.
    """
    session = spark.newSession()
    layers = {"raw": RAW_TABLES, "staging": STAGING_RELATIONS, "marts": MART_RELATIONS}
    counts = [
        scan_source(session, name, layer).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("relation"),
            F.lit("view" if session.catalog.getTable(f"{layer}.{name}").tableType == "VIEW" else "table").alias("kind"),
            "row_count",
        )
        for layer, names in layers.items()
        for name in names
    ]
    # One row per relation, so the result can move to the caller's session.
    rows = reduce(lambda a, b: a.unionByName(b), counts).collect()
    return spark.createDataFrame(rows, "layer string, relation string, kind string, row_count bigint")


def mart_preview(monthly_sales: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first rows of stored monthly category sales in a fixed order.

    The order (month, revenue descending, both category names; NULLs last)
    is total over the mart's key, so the preview is deterministic.  The
    ``limit`` runs first, so the window numbers at most ``rows`` rows.
    """
    order = [
        F.col("month").asc_nulls_last(),
        F.col("revenue").desc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("category_en").asc_nulls_last(),
    ]
    top = monthly_sales.orderBy(*order).limit(rows)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *monthly_sales.columns
    )


def refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse from ``<source_dir>/<table>.parquet``."""
    return refresh_warehouse(Warehouse(spark, source_dir))


MART_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY month NULLS LAST, revenue DESC NULLS LAST, category NULLS LAST,
                                          category_en NULLS LAST) AS INTEGER) AS position, *
FROM ({MONTHLY_CATEGORY_SALES_SQL}) mcs
ORDER BY position LIMIT {PREVIEW_ROWS}"""
