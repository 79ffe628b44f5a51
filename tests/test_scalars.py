"""Scalar expressions on awkward inputs (all values invented for the tests)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souk.functions import scalars as X
from souk.functions.aggregates import rounded_mean


def one(spark, expr, rows, schema="v string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_to_id_cuts_at_64_and_keeps_spaces(spark):
    got = one(spark, X.to_id("v"), [("x" * 70,), (" a ",), (None,)])
    assert got == ["x" * 64, " a ", None]


def test_title_case_breaks_words_at_any_non_alphanumeric(spark):
    rows = [(" santa bárbara d'oeste ",), ("MOGI-GUACU",), ("barra cambuí-açu\t",), ("",), (None,), ("são  joão 2de",)]
    got = one(spark, X.title_case("v"), rows)
    assert got == ["Santa Bárbara D'Oeste", "Mogi-Guacu", "Barra Cambuí-Açu\t", "", None, "São  João 2de"]


def test_pad_zip(spark):
    assert one(spark, X.pad_zip("v"), [("4830",), ("123456",), ("01037",), (None,)]) == ["04830", "12345", "01037", None]


def test_money_rounds_half_away_and_full_precision_filter(spark):
    got = one(spark, X.to_money("v"), [("50.005",), ("-50.005",), ("0",)])
    assert got == [Decimal("50.01"), Decimal("-50.01"), Decimal("0.00")]
    kept = spark.createDataFrame([("-0.004",), ("0",), (None,)], "v string").where(F.col("v").cast(X.NUMBER_TYPE) >= 0)
    assert [r.v for r in kept.collect()] == ["0"]


def test_money_overflow_raises(spark):
    with pytest.raises(Exception):
        one(spark, X.to_money("v"), [("100000000",)])


def test_on_time_flag(spark):
    rows = [("2018-02-11 09:00:00", "2018-02-11 00:00:00"), ("2018-02-02 00:00:01", None), (None, "2018-01-01 00:00:00"),
            ("2018-01-01 00:00:00", "2018-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "d string, e string").select(
        X.on_time_flag(X.to_local_timestamp("d"), X.to_local_timestamp("e"))
    )
    assert [r[0] for r in df.collect()] == [False, False, None, True]


def test_mean_is_exact_before_rounding(spark):
    # 100.00 over 20,001 rows is 0.0049998; avg on decimals would round to 0.005 first.
    df = spark.range(20001).select(F.when(F.col("id") == 0, F.lit(Decimal("100.00"))).otherwise(F.lit(Decimal("0.00"))).cast("decimal(10,2)").alias("v"))
    assert df.agg(rounded_mean("v", 2)).first()[0] == Decimal("0.00")


def test_ratio_half_away_and_zero_denominator(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(X.rounded_ratio(F.col("n") * 100, "d", 1, scale=0)).collect()]
    assert got == [Decimal("12.5"), Decimal("-12.5"), None]
    assert [r[0] for r in df.select(X.pct("n", "d")).collect()] == [Decimal("12.50"), Decimal("-12.50"), None]


def test_calendar_days_ignore_time(spark):
    df = spark.createDataFrame([("2018-01-31 23:59:59", "2018-02-01 00:00:01")], "a string, b string")
    got = df.select(X.calendar_days(X.to_local_timestamp("b"), X.to_local_timestamp("a")), X.month_start(X.to_local_timestamp("a"))).first()
    assert got[0] == 1 and str(got[1]) == "2018-01-01"
