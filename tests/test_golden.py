"""The hand-made marketplace through cleaning, marts and KPIs, against values worked out by hand."""

from decimal import Decimal

import pytest

from souk.plans import quality as Q
from souk.warehouse import Warehouse
from tests.fixtures import raw_tables


def D(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, raw=raw_tables(spark))


def test_staging_counts(wh):
    counts = {name: df.count() for name, df in wh.staging().items()}
    assert counts == {
        "stg_customers": 6,
        "stg_orders": 6,
        "stg_order_items": 6,
        "stg_products": 4,
        "stg_payments": 4,
        "stg_reviews": 2,
    }


def test_customer_cleaning(wh):
    rows = {r.customer_id: r for r in wh.stg_customers.collect()}
    assert rows["c3"].city == "Santa Barbara D'Oeste"
    assert rows["c5"].city == "Mogi-Guacu"
    assert rows["c1"].city == "Sao Paulo"
    assert rows["c1"].zip_prefix == "01037"
    assert rows["c5"].zip_prefix == "12345"
    assert rows["c3"].state == "SP"


def test_latest_review_wins_with_null_first(wh):
    assert {(r.order_id, r.review_id) for r in wh.stg_reviews.collect()} == {("o1", "r2"), ("o2", "r5")}


def test_order_fact(wh):
    got = {
        r.order_id: (
            str(r.purchase_month),
            r.delivery_days,
            r.on_time,
            r.item_count,
            r.goods_value,
            r.freight_value,
            r.total_value,
            r.total_paid,
            r.max_installments,
            r.review_score,
        )
        for r in wh.order_fact.collect()
    }
    assert got == {
        "o1": ("2018-01-01", 5, True, 2, D("150.01"), D("15.00"), D("165.01"), D("165.01"), 3, 5),
        "o2": ("2018-02-01", 10, False, 2, D("50.00"), D("3.00"), D("33.00"), D("53.00"), 2, 1),
        "o3": ("2018-01-01", None, None, 1, D("40.00"), D("4.00"), D("44.00"), None, None, None),
        "o4": ("2018-01-01", 2, False, 1, D("0.00"), D("7.50"), D("7.50"), D("7.50"), 1, None),
        "o5": ("2018-02-01", None, None, 0, D("0.00"), D("0.00"), D("0.00"), None, None, None),
        "o6": ("2018-02-01", None, None, 0, D("0.00"), D("0.00"), D("0.00"), None, None, None),
    }


def test_monthly_category_sales(wh):
    got = {
        (str(r.month), r.category, r.category_en): (r.order_count, r.units_sold, r.revenue, r.freight_total, r.avg_price)
        for r in wh.monthly_category_sales.collect()
    }
    assert got == {
        ("2018-01-01", "moveis", "furniture"): (1, 2, D("150.01"), D("15.00"), D("75.01")),
        ("2018-01-01", "nepoznato", "unknown"): (1, 1, D("0.00"), D("7.50"), D("0.00")),
        ("2018-02-01", "moveis", "furniture"): (1, 1, D("30.00"), D("3.00"), D("30.00")),
        ("2018-02-01", "moveis", "unknown"): (1, 1, D("20.00"), None, D("20.00")),
    }


def test_sales_by_state(wh):
    got = {tuple(r)[0]: tuple(r)[1:] for r in wh.sales_by_state.collect()}
    assert got == {
        "SP": (1, 2, D("198.01"), D("99.01"), D("7.5"), D("3.00")),
        "RJ": (1, 1, D("7.50"), D("7.50"), D("2.0"), None),
    }


def test_payment_mix(wh):
    got = {tuple(r)[0]: tuple(r)[1:] for r in wh.payment_mix.collect()}
    assert got == {
        "credit_card": (2, 2, D("203.00"), D("101.50"), D("2.50"), 3, D("90.02")),
        "voucher": (1, 1, D("15.01"), D("15.01"), D("1.00"), 1, D("6.66")),
        "boleto": (1, 1, D("7.50"), D("7.50"), D("1.00"), 1, D("3.33")),
    }


def test_kpi_table(wh):
    rows = wh.kpi_table.collect()
    assert [r.ordinal for r in rows] == list(range(1, 17))
    expected = "205.51 6 3 16.67 51.38 5 20.00 1.50 25.50 5.7 33.33 3.00 3 3 1.75 50.00".split()
    assert [r.value for r in rows] == [D(x) for x in expected]


def test_quality_report_all_pass(wh):
    report = Q.quality_report({**wh.staging(), **wh.marts()}).collect()
    assert len(report) == 36
    assert [r for r in report if not r.passed] == []
