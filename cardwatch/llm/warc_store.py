"""Content-addressed WARC archive.

The archive keeps two Parquet tables: ``payloads`` holds the bytes of each
distinct payload once, under their SHA-256, and ``records`` holds the exact
header block and HTTP head of every WARC record with the digest of its payload.  A join
gives the original records back, and each payload is checked against its
digest when it is read.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are never written as revisits.
REVISIT_BYTES = 1000

_LINE = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _http_head() -> Column:
    """The head of the HTTP response that the page stands for."""
    lines = [F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), F.col("n_bytes").cast("string"))]
    return F.concat(F.concat_ws(_LINE, *lines), F.lit(_LINE * 2))


def _header_block() -> Column:
    """The header lines of one record, ended by an empty line."""
    revisit = F.col("record_type") == "revisit"
    uri = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\r\n]", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp("archived_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("response_id")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.length("http") + F.when(revisit, 0).otherwise(F.col("n_bytes"))).cast("string")),
    ]
    return F.concat(F.concat_ws(_LINE, *lines), F.lit(_LINE * 2))


def write_archive(pages: DataFrame, folder: str) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every page in a new ``folder``.

    Among equal payloads of at least ``REVISIT_BYTES`` the largest page id is
    the response and the others revisit it.  A null html is an empty payload,
    a null url an empty target; a null page id never becomes the response
    while its payload has another page.  Other columns are not archived.  All
    records carry the time of this call as their date.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    keyed = rows.withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    stored = keyed.groupBy("sha256").agg(F.first("payload").alias("payload"))
    stored.write.option("compression", "zstd").parquet(os.path.join(folder, "payloads"))

    heads = keyed.select(
        "page_id", "url", "sha256", F.sha1("payload").alias("sha1"), F.length("payload").cast("long").alias("n_bytes")
    )
    responses = heads.where(F.col("n_bytes") >= REVISIT_BYTES).groupBy("sha256").agg(F.max("page_id").alias("response_id"))
    typed = heads.join(responses, "sha256", "left").withColumn(
        "record_type",
        F.when(F.col("response_id").isNull() | F.col("page_id").eqNullSafe(F.col("response_id")), "response").otherwise("revisit"),
    )
    now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    typed = typed.withColumns({"http": _http_head(), "archived_at": now})
    records = typed.select(_header_block().alias("header"), "http", "sha256")
    records.write.option("compression", "zstd").parquet(os.path.join(folder, "records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive: ``header``, ``http`` head and the full ``payload``, for revisits that of their response.

    A payload that does not match its digest stops the job.
    """
    payloads = spark.read.parquet(os.path.join(folder, "payloads"))
    sound = F.unhex(F.sha2("payload", 256)) == F.col("sha256")
    checked = payloads.select(
        "sha256", F.when(sound, F.col("payload")).otherwise(F.raise_error(F.lit("payload differs from its digest")).cast("binary")).alias("payload")
    )
    return spark.read.parquet(os.path.join(folder, "records")).join(checked, "sha256").select("header", "http", "payload")


def header_field(name: str) -> Column:
    """The value of one header line of a record, null where the record has no such line."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(F.contains(F.col("header"), F.lit(f"{_LINE}{name}: ")), value)


def record_bytes() -> Column:
    """One record as it stands in a ``.warc`` file; a revisit has no payload."""
    body = F.when(header_field("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return F.concat(F.col("header").cast("binary"), F.col("http").cast("binary"), body, F.lit(_LINE * 2).cast("binary"))


def describe_records(records: DataFrame) -> DataFrame:
    """Page id, payload size and digest, record type and the page referred to, all taken from the records read."""
    page = r"^<urn:page:(-?\d+)>$"
    number = lambda name: F.regexp_extract(header_field(name), page, 1).try_cast("long")
    return records.select(
        number("WARC-Record-ID").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )
