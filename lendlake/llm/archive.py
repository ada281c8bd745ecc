"""Content-addressed web archive: payloads stored once by SHA-256, record headers kept apart.

`write_archive` stores two tables: `payloads` (content key, payload), with equal payloads stored once, and
`records` (page id, exact WARC and HTTP header bytes, content key).  The first record of a payload, by page
id, is a `response`; later ones are `revisit` records that refer to it.  `read_archive` joins the tables back
into full records.  A payload whose bytes no longer give its content key ends the read with an error.

A null page has an empty payload, a null URL an empty one.  Two rows with the same id and payload are the same
record, so both are of the same type.  Payloads below `least_bytes` are always stored as responses.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources import storage

RECORD_URI = "urn:x-page:"
#: `WARC-Date` of records whose capture time is not known.
NO_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: forty bits, ten hexadecimal digits, make eight characters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*parts: tuple[str, Column | str]) -> Column:
    """Header lines `name: value`; a null value leaves its line out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string")) for name, value in parts]
    return F.concat_ws("\r\n", *lines)


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html", least_bytes: int = 0, date: str = NO_DATE) -> str:
    """Store the pages as an archive in a new folder and return the folder."""
    spark = pages.sparkSession
    page = pages.select(F.col(id_column).alias("page_id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"),
                        F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8").alias("payload"))
    page = page.withColumn("content_key", F.sha2("payload", 256))
    (page.groupBy("content_key").agg(F.min_by("payload", "page_id").alias("payload"), F.min("page_id").alias("first_id"))
     .withColumn("payload", F.coalesce("payload", F.encode(F.lit(""), "UTF-8")))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))

    first = spark.read.parquet(f"{folder}/payloads").select("content_key", "first_id")
    told = page.select("page_id", "url", "content_key", F.octet_length("payload").alias("size"),
                       base32_sha1(F.col("payload")).alias("digest")).join(first, "content_key", "left")
    revisit = (F.col("size") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    uri = lambda of: F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(F.col(of).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", "text/html; charset=utf-8"),
                                                         ("Content-Length", F.col("size"))), F.lit("\r\n\r\n"))
    warc = F.concat(F.lit("WARC/1.1\r\n"), _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", uri("page_id")),
        ("WARC-Date", date), ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, uri("first_id"))), ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size")))), F.lit("\r\n\r\n"))
    told.select("page_id", "content_key", F.encode(F.concat(warc, http), "UTF-8").alias("header")).write.parquet(f"{folder}/records")
    return folder


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, header, payload) of every record; a revisit gets the payload of the record it refers to."""
    payloads = spark.read.parquet(f"{folder}/payloads").select("content_key", "payload")
    sound = F.sha2("payload", 256) == F.col("content_key")
    payloads = payloads.withColumn("payload", F.when(sound, F.col("payload"))
                                   .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "content_key")).cast("binary")))
    return spark.read.parquet(f"{folder}/records").join(payloads, "content_key", "left").select("page_id", "header", "payload")


def record_bytes(header: Column, payload: Column) -> Column:
    """A record as it stands in a WARC file: a revisit ends after its headers."""
    revisit = F.decode(header, "UTF-8").startswith("WARC/1.1\r\nWARC-Type: revisit")
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    return F.when(revisit, F.concat(header, end)).otherwise(F.concat(header, payload, end))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of `pages`, read the archive back and report each record's payload and type."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = write_archive(pages, storage.warehouse(spark, "web_archive", uuid.uuid4().hex))
    header = F.decode("header", "UTF-8")
    refers = F.regexp_extract(header, rf"\r\nWARC-Refers-To: <{RECORD_URI}([^>]*)>", 1)
    return read_archive(spark, folder).select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
        F.regexp_extract(header, r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.when(refers != "", refers).cast(pages.schema["page_id"].dataType).alias("refers_to"))
