"""A small hand-made marketplace: every row is invented for the tests.

``None`` is NULL.  Each raw table is all text, as a file loader leaves it.
"""

from souk.sources.raw import RAW_COLUMNS

CUSTOMERS = [
    ("c1", "u1", "1037", " sao paulo ", "sp"),
    ("c2", "u1", "01037", "SAO PAULO", "SP"),
    ("c3", "u2", "13450", "santa barbara d'oeste", " sp"),
    ("c4", "u3", "20000", "rio de janeiro", "rj"),
    ("c5", "u4", "123456", "mogi-guacu", "SP"),
    ("c6", "u5", "24000", "niteroi", "RJ"),
    (None, "u9", "1", "nowhere", "XX"),
]

ORDERS = [
    ("o1", "c1", "delivered", "2018-01-10 23:00:00", None, None, "2018-01-15 01:00:00", "2018-01-20 00:00:00"),
    ("o2", "c2", " Delivered ", "2018-02-01 10:00:00", None, None, "2018-02-11 09:00:00", "2018-02-11 00:00:00"),
    ("o3", "c3", "canceled", "2018-01-20 12:00:00", None, None, None, "2018-02-05 00:00:00"),
    ("o4", "c4", "delivered", "2018-01-31 23:59:59", None, None, "2018-02-02 00:00:01", None),
    ("o5", "c5", "shipped", "2018-02-10 08:00:00", None, None, None, "2018-03-01 00:00:00"),
    ("o6", "c6", "unavailable", "2018-02-12 08:00:00", None, None, None, "2018-03-01 00:00:00"),
    ("o7", None, "delivered", "2018-02-13 08:00:00", None, None, None, None),
]

ITEMS = [
    ("o1", "1", "p1", "s1", None, "100.00", "10.00"),
    ("o1", "2", "p1", "s1", None, "50.005", "5.00"),
    ("o2", "1", "p2", "s2", None, "20.00", None),
    ("o2", "2", "p1", "s1", None, "30.00", "3.00"),
    ("o3", "1", "p3", "s2", None, "40.00", "4.00"),
    ("o4", "1", "p3", "s2", None, "0", "7.50"),
    ("o4", "2", "p1", "s1", None, "-0.004", "1.00"),
    ("o4", "3", None, "s1", None, "9.00", "1.00"),
]

PRODUCTS = [
    ("p1", "moveis", None, None, None, None, None),
    ("p2", " moveis ", None, None, None, None, None),
    ("p3", None, None, None, None, None, None),
    ("p4", "jogos", None, None, None, None, None),
]

TRANSLATION = [("moveis", " furniture ")]

PAYMENTS = [
    ("o1", "1", "credit_card", "3", "150.00"),
    ("o1", "2", "voucher", "1", "15.01"),
    ("o2", "1", " CREDIT_CARD ", "2", "53.00"),
    ("o3", "1", "not_defined", "1", "0.00"),
    ("o4", "1", "boleto", "1", "7.50"),
    ("o5", "1", None, "1", "5.00"),
]

REVIEWS = [
    ("r1", "o1", "2", None, "2018-01-16 00:00:00"),
    ("r2", "o1", "5", None, "2018-01-18 00:00:00"),
    ("r3", "o1", "6", None, "2018-01-19 00:00:00"),
    ("r4", "o2", "4", None, "2018-02-12 00:00:00"),
    ("r5", "o2", "1", None, None),
    (None, "o4", "3", None, "2018-02-03 00:00:00"),
]

ROWS = {
    "customers": CUSTOMERS,
    "order_headers": ORDERS,
    "order_items": ITEMS,
    "products": PRODUCTS,
    "category_translation": TRANSLATION,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
}


def raw_tables(spark, rows=None):
    """The seven raw tables as all-text DataFrames."""
    rows = {**ROWS, **(rows or {})}
    return {
        table: spark.createDataFrame(rows[table], ", ".join(f"{c} string" for c in RAW_COLUMNS[table]))
        for table in RAW_COLUMNS
    }
