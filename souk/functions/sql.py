"""Helpers that write DuckDB SQL text for the reference queries.

The reference SQL states what a report returns in plain SQL over the raw
tables (registered under their own names).  DuckDB returns doubles from
decimal means and divisions, so exact rounding is written out in integers:
``round_half_away(a / b)`` is ``sign(a) * ((2|a| + b) // 2b)`` for ``b > 0``.
"""

from __future__ import annotations


def rounded_ratio_sql(num: str, den: str, dp: int, num_scale: int = 2, den_scale: int = 0) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``dp`` places.

    ``num`` carries ``num_scale`` fraction digits and ``den`` ``den_scale``;
    both are scaled to integers first.  A zero or NULL denominator gives NULL.
    """
    a = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (dp + den_scale)})"
    b = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    unit = "1" if dp == 0 else "0." + "0" * (dp - 1) + "1"
    q = f"(sign({a}) * ((2 * abs({a}) + {b}) // (2 * {b})))"
    return f"(CASE WHEN ({den}) <> 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS DECIMAL(38,{dp})) END)"


def rounded_mean_sql(col: str, dp: int, scale: int = 2, where: str | None = None) -> str:
    """SQL for the exact mean of non-NULL ``col`` (optionally filtered), rounded once."""
    value = col if where is None else f"CASE WHEN {where} THEN {col} END"
    return rounded_ratio_sql(f"sum({value})", f"count({value})", dp, num_scale=scale)


def pct_sql(num: str, den: str, dp: int = 2) -> str:
    return rounded_ratio_sql(f"100 * ({num})", den, dp, num_scale=0)


def title_case_sql(col: str) -> str:
    runs = rf"regexp_extract_all(trim({col}, ' '), '[\p{{L}}\p{{Nd}}]+|[^\p{{L}}\p{{Nd}}]+')"
    cased = rf"list_transform({runs}, lambda x: CASE WHEN regexp_matches(x, '^[\p{{L}}\p{{Nd}}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END)"
    return f"CASE WHEN {col} IS NOT NULL THEN array_to_string({cased}, '') END"
