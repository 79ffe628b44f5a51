"""Copying marts to a relational database over JDBC.

The connection address, user and password come from environment
variables, never from code, arguments or output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

URL_VARIABLE = "SOUK_JDBC_URL"
USER_VARIABLE = "SOUK_JDBC_USER"
PASSWORD_VARIABLE = "SOUK_JDBC_PASSWORD"
DRIVER_VARIABLE = "SOUK_JDBC_DRIVER"


def connection_from_env() -> tuple[str, dict[str, str]]:
    """JDBC URL and connection properties read from the environment."""
    url = os.environ.get(URL_VARIABLE)
    if not url:
        raise RuntimeError(f"set {URL_VARIABLE} to the destination's JDBC URL")
    props = {}
    for key, variable in (("user", USER_VARIABLE), ("password", PASSWORD_VARIABLE), ("driver", DRIVER_VARIABLE)):
        if os.environ.get(variable):
            props[key] = os.environ[variable]
    return url, props


def write_jdbc(df: DataFrame, table: str, url: str, properties: dict[str, str]) -> None:
    """Replace destination table ``table`` with the rows of ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties)


def export_marts(spark: SparkSession, marts: dict[str, DataFrame]) -> DataFrame:
    """Copy each mart to a destination table of the same name and verify it.

    Returns one row per mart with the rows written and the rows read back.
    Each mart is also compared with its copy as a multiset of rows
    (``exceptAll`` both ways); a difference raises.
    """
    url, props = connection_from_env()
    rows = []
    for name, df in marts.items():
        written = df.count()
        write_jdbc(df, name, url, props)
        back = spark.read.jdbc(url, name, properties=props).select(*df.columns)
        back = back.select(*[F.col(c).cast(df.schema[c].dataType) for c in df.columns])
        if back.exceptAll(df).limit(1).count() or df.exceptAll(back).limit(1).count():
            raise RuntimeError(f"destination table {name} differs from the mart")
        rows.append((name, written, back.count()))
    return spark.createDataFrame(rows, "mart string, rows_written bigint, rows_read_back bigint")
