"""Publishing relations: views, stored tables and the warehouse layers.

Stored tables live in a shared folder (``spark.checkpoint.dir``) so every
executor of a cluster can reach them.  Each write of a table goes to a new
folder, to which the catalog then points the table in one step: readers see
either the old rows or the new ones, a DataFrame read earlier stays valid, and
a stop at any point leaves one of the two.  Only a table whose columns change is
dropped and created anew.  Folders of earlier writes stay until
``remove_replaced`` or, for those of other processes, their owner removes them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Warehouse layers: raw copies of the sources, cleaned relations, marts.
LAYERS = ("raw", "staging", "marts")
DEFAULT_LAYER = "staging"

# Table folders that this process wrote. No others are ever removed.
_written: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session without it
    (one machine, so a local folder is shared by all its tasks) gets a fresh
    folder of its own, which is also used for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="souk-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` as a checkpoint in the shared folder, for plans that read it several times."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def layer_path(spark: SparkSession, layer: str) -> str:
    return f"{shared_dir(spark)}/warehouse/{layer}.db"


def ensure_layer(spark: SparkSession, layer: str | None = None) -> str:
    """Create the layer's database if absent and return its name.

    A given name is trimmed and used as is; the default layer is ``staging``.
    """
    name = (layer or DEFAULT_LAYER).strip()
    if not name.replace("_", "").isalnum():
        raise ValueError(f"invalid layer name {layer!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{layer_path(spark, name)}'")
    return name


def ensure_layers(spark: SparkSession) -> list[str]:
    return [ensure_layer(spark, layer) for layer in LAYERS]


def table_path(spark: SparkSession, name: str, layer: str | None = None) -> str:
    return f"{layer_path(spark, (layer or DEFAULT_LAYER).strip())}/{name}"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there.

    A table that exists but cannot be read raises, so that a caller never
    mistakes it for a missing one.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return spark.read.parquet(path) if _file_system(spark, place).exists(place) else None


def _file_system(spark: SparkSession, place):
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@contextmanager
def working_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder in the shared folder that is removed at the end of the block."""
    path = f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        yield path
    finally:
        _file_system(spark, place).delete(place, True)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation under ``name`` without storing its rows."""
    df.createOrReplaceTempView(name)
    return df


def publish_lasting_view(spark: SparkSession, name: str, query: str, layer: str | None = None) -> DataFrame:
    """Keep ``query`` in the catalog as view ``layer.name``, for this and later sessions."""
    layer = ensure_layer(spark, layer)
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {query}")
    return spark.table(f"`{layer}`.`{name}`")


def publish_table(df: DataFrame, name: str, layer: str | None = None) -> DataFrame:
    """Store ``df`` as table ``layer.name``, replacing any earlier content.

    Returns the stored table, read back from the catalog.
    """
    spark = df.sparkSession
    layer = ensure_layer(spark, layer)
    path = f"{table_path(spark, name, layer)}/{uuid.uuid4().hex}"
    _written.add(path)
    df.write.parquet(path)
    table = f"`{layer}`.`{name}`"
    if spark.catalog.tableExists(table) and spark.table(table).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.table(table)


def publish_tables(tables: dict[str, DataFrame], layer: str) -> dict[str, DataFrame]:
    """Store several tables at once, so that small ones don't wait for each other."""
    ensure_layer(next(iter(tables.values())).sparkSession, layer)
    with ThreadPoolExecutor(len(tables)) as pool:
        stored = {name: pool.submit(publish_table, df, name, layer) for name, df in tables.items()}
        return {name: result.result() for name, result in stored.items()}


def stored_tables(spark: SparkSession) -> list[tuple[str, str]]:
    """Layer and name of every table, not view, of the warehouse layers."""
    layers = [layer for layer in LAYERS if spark.catalog.databaseExists(layer)]
    return [
        (layer, table.name)
        for layer in layers
        for table in spark.catalog.listTables(layer)
        if not table.isTemporary and table.tableType != "VIEW"
    ]


def remove_replaced(spark: SparkSession, name: str, layer: str) -> list[str]:
    """Remove the folders of ``layer.name`` that this process wrote and has replaced since.

    Returns the other folders of earlier writes, which are left to their owner.
    """
    details = spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{name}`")
    current = details.where("col_name = 'Location'").first()["data_type"].rstrip("/").rsplit("/", 1)[-1]
    home = spark._jvm.org.apache.hadoop.fs.Path(table_path(spark, name, layer))
    files = _file_system(spark, home)
    left = []
    for status in files.listStatus(home) if files.exists(home) else []:
        folder = status.getPath()
        path = f"{table_path(spark, name, layer)}/{folder.getName()}"
        if folder.getName() == current:
            continue
        if path in _written:
            files.delete(folder, True)
            _written.discard(path)
        else:
            left.append(path)
    return left


def scan_source(spark: SparkSession, entity: str, layer: str = "raw") -> DataFrame:
    """Resolve a declared source name to its stored raw table."""
    return spark.table(f"`{layer}`.`{entity}`")
