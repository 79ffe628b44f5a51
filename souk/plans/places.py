"""One name for each city, however it is spelled."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.plans.staging import STAGING_SQL


@cache
def accented_letters() -> tuple[str, str]:
    """All letters that decompose into one letter and marks, and those letters."""
    pairs = []
    for code in range(128, sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code))
        plain = [c for c in parts if unicodedata.category(c)[0] != "M"]
        if len(parts) > 1 and len(plain) == 1:
            pairs.append((chr(code), plain[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def spelling_key(city: str) -> Column:
    """Letters and digits of a name without case and accents; a name without any stands for itself."""
    letters = F.regexp_replace(F.translate(F.lower(city), *accented_letters()), r"[^\p{L}\p{Nd}]", "")
    return F.when(letters != "", letters).otherwise(F.concat(F.lit(" "), F.col(city)))


def city_name_mapping(customers: DataFrame) -> DataFrame:
    """Every spelling of a city in a state, with the city's most frequent spelling."""
    spellings = (
        customers.where(F.col("city").isNotNull())
        .groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("_key", spelling_key("city"))
    )
    # One row per spelling, so a large city is a handful of rows here.
    same = Window.partitionBy("state", "_key")
    return spellings.select(
        "state",
        "city",
        "records",
        F.first("city").over(same.orderBy(F.col("records").desc(), F.col("city").asc())).alias("main_city"),
        F.sum("records").over(same).alias("city_records"),
    )


def city_typo_candidates(customers: DataFrame) -> DataFrame:
    """Cities of one state whose names differ by one character, the likelier name first in records.

    Two such names share a form: one of them whole, or both without one
    character.  Only names that share the hash of a form are compared.
    """
    cities = city_name_mapping(customers).select("state", "main_city", "city_records", spelling_key("main_city").alias("name")).distinct()
    cities = cities.where(~F.col("name").startswith(" "))
    without = F.transform(
        F.sequence(F.lit(1), F.length("name")), lambda k: F.xxhash64(F.concat(F.substring("name", F.lit(1), k - 1), F.substring("name", k + 1, F.length("name"))))
    )
    forms = cities.withColumn("form", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("name")), without))))
    a, b = (forms.select("form", F.struct("state", "name", "main_city", "city_records").alias(x)) for x in "ab")
    near = a.join(b, "form").where(
        F.col("a.state").eqNullSafe(F.col("b.state")) & (F.col("a.name") < F.col("b.name")) & (F.levenshtein("a.name", "b.name") == 1)
    )
    more, tie = F.col("a.city_records") > F.col("b.city_records"), F.col("a.city_records") == F.col("b.city_records")
    a_first = more | (tie & (F.col("a.main_city") < F.col("b.main_city")))
    likely, other = F.when(a_first, F.col("a")).otherwise(F.col("b")), F.when(a_first, F.col("b")).otherwise(F.col("a"))
    return near.select("a", "b").distinct().select(
        F.col("a.state").alias("state"), other["main_city"].alias("city"), other["city_records"].alias("records"),
        likely["main_city"].alias("likely_city"), likely["city_records"].alias("likely_records"),
    )


# Reference SQL (DuckDB) over the raw tables.
CITY_NAME_MAPPING_SQL = STAGING_SQL + r""", spellings AS (
    SELECT state, city, count(*) AS records,
           coalesce(nullif(regexp_replace(strip_accents(lower(city)), '[^\p{L}\p{Nd}]', '', 'g'), ''), ' ' || city) AS key
    FROM stg_customers WHERE city IS NOT NULL GROUP BY state, city
)
SELECT state, city, records,
       first_value(city) OVER (PARTITION BY state, key ORDER BY records DESC, city) AS main_city,
       CAST(sum(records) OVER (PARTITION BY state, key) AS BIGINT) AS city_records
FROM spellings"""
