"""Column expressions used by the cleaning and reporting steps.

Every function takes and returns a ``Column`` built only from Spark's
built-in expressions, so it stays inside whole-stage code generation and
runs on the executors.  Raw tables hold text; these functions give it types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifier columns are declared as text of at most 64 characters.
ID_LENGTH = 64
# Money is stored to the cent and must stay below 10^8.
MONEY_TYPE = "decimal(10,2)"
# Unbounded numeric measures keep every digit they are written with.
NUMBER_TYPE = "decimal(38,18)"

# A run of Unicode letters and digits, or a run of anything else.
_WORD_OR_GAP = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_id(c: Column | str) -> Column:
    """Text identifier: the first 64 characters, not trimmed."""
    return F.substring(_col(c).cast("string"), 1, ID_LENGTH)


def to_int(c: Column | str) -> Column:
    """Integer from text or number; rounds a fraction, raises on garbage."""
    return F.round(_col(c).cast(NUMBER_TYPE), 0).cast("int")


def to_money(c: Column | str) -> Column:
    """Money to the cent, rounded half away from zero; raises from 10^8 up."""
    return _col(c).cast(MONEY_TYPE)


def to_number(c: Column | str) -> Column:
    """Exact decimal that keeps the written fraction."""
    return _col(c).cast(NUMBER_TYPE)


def to_local_timestamp(c: Column | str) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` to a zone-less timestamp."""
    return _col(c).cast("timestamp_ntz")


def pad_zip(c: Column | str) -> Column:
    """Left-pad a postal code with zeros to five characters; longer text is cut."""
    return F.lpad(_col(c).cast("string"), 5, "0")


def title_case(c: Column | str) -> Column:
    """Trim spaces, then capitalise every run of letters and digits.

    Unlike ``initcap`` any non-alphanumeric character starts a new word, so
    ``d'oeste`` becomes ``D'Oeste`` and ``mogi-guacu`` becomes ``Mogi-Guacu``.
    Characters outside the runs (tabs, hyphens, inner spaces) are kept.
    """
    parts = F.regexp_extract_all(F.trim(_col(c).cast("string")), F.lit(_WORD_OR_GAP), 1)
    cased = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r"^[\p{L}\p{Nd}]"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def normalize_code(c: Column | str, case: str = "lower") -> Column:
    """Trim spaces (not tabs) and change case: ``'upper'`` or ``'lower'``."""
    trimmed = F.trim(_col(c).cast("string"))
    if case == "upper":
        return F.upper(trimmed)
    if case == "lower":
        return F.lower(trimmed)
    raise ValueError(f"case must be 'upper' or 'lower', not {case!r}")


def default_if_blank(c: Column | str, default: str) -> Column:
    """Trim spaces; NULL or empty text becomes ``default``."""
    return F.coalesce(F.nullif(F.trim(_col(c).cast("string")), F.lit("")), F.lit(default))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def month_start(c: Column | str) -> Column:
    """First day of the month of a zone-less timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end``, time of day ignored."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def on_time_flag(delivered: Column | str, estimated: Column | str) -> Column:
    """NULL if undelivered; true if delivered no later than the estimate.

    A delivered order with no estimate counts as late.
    """
    d, e = _col(delivered), _col(estimated)
    return F.when(d.isNotNull(), F.coalesce(d <= e, F.lit(False)))


def rounded_ratio(
    n: Column | str, d: Column | str, dp: int, scale: int = 2, d_scale: int = 0
) -> Column:
    """``n / d`` computed in decimals and rounded once, half away from zero.

    ``n`` is taken as a decimal with ``scale`` fraction digits and 22 integer
    digits, ``d`` (a count by default) with ``d_scale``.  That leaves Spark at
    least 14 fraction digits for the quotient, enough for the final rounding
    to be exact; ``avg`` would round to 6 places first.  A zero or NULL
    denominator gives NULL instead of an error.  The result is a
    ``decimal(38, dp)``.
    """
    num = _col(n).cast(f"decimal({22 + scale},{scale})")
    den = _col(d).cast(f"decimal({20 + d_scale},{d_scale})")
    return F.round(F.try_divide(num, den), dp).cast(f"decimal(38,{dp})")


def pct(n: Column | str, d: Column | str, dp: int = 2) -> Column:
    """Percentage ``100 * n / d``, rounded once; NULL when ``d`` is 0."""
    return rounded_ratio(_col(n).cast("decimal(20,0)") * 100, d, dp)
