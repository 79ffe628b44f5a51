"""Content-addressed web archive: payloads once, WARC record headers apart.

An archive is a folder with two Parquet tables. ``payloads`` holds each
distinct payload once under its SHA-256; ``headers`` holds the exact header
bytes of every record with the address of its payload. A join restores the
original records. Of equal payloads worth the trouble, one record is a
``response`` and the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.storage import new_folder, read_table

# Smaller payloads are stored once too, but every record stays a response.
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    A NULL html is an empty payload. The response among equal payloads is the
    one with the largest page_id; rows that repeat that id are responses too.
    Line breaks in a url are percent-encoded; a NULL url gives no target line.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    pages.groupBy("address").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")

    records = pages.select(
        "page_id", "url", "address", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1")
    )
    largest = records.groupBy("address").agg(F.max("page_id").alias("_original"))
    again = (F.col("size") >= revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("_original"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.concat(line("WARC-Refers-To", _record_id(F.col("_original"))), line("WARC-Profile", F.lit(PROFILE)))
    block = F.when(again, len(HTTP_HEAD)).otherwise(F.col("size") + len(HTTP_HEAD))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(again, revisit).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", block.cast("string")),
        F.lit("\r\n" + HTTP_HEAD),
    )
    headers = records.join(largest, "address").select("address", header.cast("binary").alias("header"))
    headers.write.parquet(f"{path}/headers")


def _verified(spark: SparkSession, path: str) -> DataFrame:
    """Stored payloads with their digests; a payload that lost its address is an error."""
    address = F.sha2("payload", 256)
    intact = F.when(address == F.col("address"), F.col("address")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("string")
    )
    return spark.read.parquet(f"{path}/payloads").select(
        intact.alias("address"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive with their full payloads.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``, ``header`` and ``payload``. Every field but
    the payload comes from the header bytes; a header whose digest differs
    from its payload's is an error.
    """
    text = F.col("header").cast("string")
    field = lambda name, value: F.regexp_extract(text, rf"\r\n{name}: {value}\r\n", 1)
    records = spark.read.parquet(f"{path}/headers").join(_verified(spark, path), "address")
    digest = field("WARC-Payload-Digest", "sha1:([0-9a-f]+)")
    return records.select(
        field("WARC-Record-ID", "<urn:page:(-?[0-9]*)>").try_cast("long").alias("page_id"),
        "payload_bytes",
        F.when(digest == F.col("payload_digest"), digest)
        .otherwise(F.raise_error(F.concat(F.lit("header and payload differ at "), "address")).cast("string"))
        .alias("payload_digest"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]*)>").try_cast("long").alias("refers_to"),
        "header",
        "payload",
    )


def warc_records(archive: DataFrame) -> DataFrame:
    """``page_id`` and ``record``: each record's bytes as a WARC file holds them."""
    block = F.when(F.col("record_type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return archive.select("page_id", F.concat("header", block, F.lit("\r\n\r\n").cast("binary")).alias("record"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of ``folder`` and list the records read back."""
    path = new_folder(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).drop("header", "payload")
