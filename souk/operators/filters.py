"""Row filters shared by the cleaning steps and the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.scalars import NUMBER_TYPE, normalize_code

# Order statuses a data-quality check accepts.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "invoiced",
    "processing",
    "unavailable",
    "approved",
    "created",
)
# Statuses of orders that produce no revenue.
LOST_STATUSES = ("canceled", "unavailable")
# The payment type that means "not recorded".
UNDEFINED_PAYMENT = "not_defined"


def keys_present(cols) -> Column:
    """True when every named column is non-NULL (an empty string passes)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def require_keys(df: DataFrame, cols) -> DataFrame:
    return df.where(keys_present(cols))


def non_negative(c: str) -> Column:
    """Price test at full precision: ``-0.004`` fails, NULL fails."""
    return F.col(c).cast(NUMBER_TYPE) >= 0


def keep_non_negative(df: DataFrame, col: str) -> DataFrame:
    return df.where(non_negative(col))


def defined(c: str, placeholder: str = UNDEFINED_PAYMENT) -> Column:
    """False for NULL and for text that normalises to the placeholder."""
    return normalize_code(c, "lower") != placeholder


def drop_placeholder(df: DataFrame, col: str, value: str = UNDEFINED_PAYMENT) -> DataFrame:
    return df.where(defined(col, value))


def in_range(c: str, lo: int, hi: int) -> Column:
    """A whole number between ``lo`` and ``hi`` inclusive; NULL and other text fail."""
    value = F.col(c).try_cast(NUMBER_TYPE)
    return F.coalesce((value == F.round(value, 0)) & value.between(lo, hi), F.lit(False))


def keep_in_range(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    return df.where(in_range(col, lo, hi))


def is_live(status: Column | str = "status") -> Column:
    """Neither canceled nor unavailable; a NULL status is not live either."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(~s.isin(*LOST_STATUSES), F.lit(False))


def live_orders(df: DataFrame, status: str = "status") -> DataFrame:
    return df.where(is_live(status))


def delivered_orders(df: DataFrame, status: str = "status") -> DataFrame:
    return df.where(F.col(status) == "delivered")
