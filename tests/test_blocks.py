"""The single-block jobs agree with the reports that compose them."""

import os

from pyspark.sql import functions as F

from souk import blocks, jobs
from souk.plans.marts import KPI_DEFINITIONS, payment_totals


def test_each_kpi_job_matches_the_table(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    table = {r.metric: r for r in jobs.kpi_table(spark, source).collect()}
    for ordinal, metric, _ in KPI_DEFINITIONS:
        (row,) = getattr(blocks, f"kpi_{metric}")(spark, source).collect()
        assert (row.ordinal, row.value) == (ordinal, table[metric].value)


def test_checks_find_the_defects(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    assert blocks.check_accepted_values(spark, source).collect()[0].status == "lost"
    assert blocks.check_relationship(spark, source).count() > 0


def test_payment_totals_by_value(spark):
    # Made-up payments: repeated rows, missing amounts and instalments.
    rows = [("a", "5.00", 2), ("a", "5.00", 2), ("a", None, None), ("b", None, 3), ("c", "0.10", None)]
    payments = spark.createDataFrame(rows, "order_id string, amount string, installments int").withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    got = {r.order_id: (r.total_paid and str(r.total_paid), r.max_installments, r.payment_count) for r in payment_totals(payments).collect()}
    assert got == {"a": ("10.00", 2, 3), "b": (None, 3, 1), "c": ("0.10", None, 1)}
