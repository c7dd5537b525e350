"""A web archive that stores each payload once, under its digest.

``records`` keeps every WARC record's header block as text, ``payloads`` the bytes
by SHA-256.  Joining the two gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.session import work_dir

CRLF = "\r\n"
#: Equal payloads of at least so many bytes become revisits of the first record.
REVISIT_BYTES = 100


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks in values are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), safe, F.lit(CRLF))).otherwise("")


def _read_field(name: str, value: str = "[^\r\n]*") -> Column:
    found = F.regexp_extract("header", f"\r\n{name}: ({value})\r\n", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write one record per page below ``folder``: tables ``records`` and ``payloads``.

    Of the pages with equal payloads of at least REVISIT_BYTES bytes the one with the
    smallest page_id is the response and the others revisit it.  A null html is an
    empty payload; a null url has no URI line; a null page_id counts as larger than any
    other; rows that repeat the response's page_id are responses too.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    order = F.coalesce("page_id", F.lit((1 << 63) - 1))
    firsts = rows.groupBy("digest").agg(F.min(order).alias("first"))
    sizes = rows.select("page_id", "url", "digest", F.length("payload").alias("bytes"))
    revisit = (F.col("bytes") >= REVISIT_BYTES) & (order != F.col("first"))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _page_urn(F.col("page_id"))), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Refers-To", F.when(revisit, _page_urn(F.col("first")))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")), F.lit(CRLF))
    sizes.join(firsts, "digest").select(header.alias("header")).write.parquet(f"{folder}/records", compression="zstd")
    (rows.select("digest", order.alias("first"), "payload").join(firsts, ["digest", "first"], "left_semi")
     .dropDuplicates(["digest", "first"]).select("digest", "payload")
     .write.parquet(f"{folder}/payloads", compression="zstd"))


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    urn = "<urn:page:-?[0-9]*>"
    number = lambda c: F.regexp_extract(c, "-?[0-9]+", 0).try_cast("long")
    return spark.read.parquet(f"{folder}/records").select(
        "header", number(_read_field("WARC-Record-ID", urn)).alias("page_id"), _read_field("WARC-Type").alias("record_type"),
        number(_read_field("WARC-Refers-To", urn)).alias("refers_to"),
        F.regexp_extract(_read_field("WARC-Payload-Digest"), "sha256:(.*)", 1).alias("digest"))


def _verified(digest: Column, payload: Column) -> Column:
    """The digest computed from the stored bytes; fails where it is not the stored one."""
    own = F.sha2(payload, 256)
    return F.when(own == digest, own).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), digest)))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every record.

    Size and digest come from the stored bytes, measured where they lie.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select(
        "digest", _verified(F.col("digest"), F.col("payload")).alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"))
    return _headers(spark, folder).join(stored, "digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, the original WARC ``record`` in bytes, and the page's whole ``payload``."""
    end = F.encode(F.lit(CRLF * 2), "UTF-8")
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return _headers(spark, folder).join(spark.read.parquet(f"{folder}/payloads"), "digest").select(
        "page_id", F.concat(F.encode("header", "UTF-8"), body, end).alias("record"), "payload")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a new folder and list the records found there."""
    folder = work_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_index(spark, folder)


#: What archived_pages returns, in DuckDB SQL over the table ``pages``.
ARCHIVED_PAGES_SQL = """
with payloads as (select page_id, encode(coalesce(html, '')) as payload from pages),
measured as (select page_id, octet_length(payload) as payload_bytes, sha256(payload) as payload_digest from payloads),
firsts as (select *, min(page_id) over (partition by payload_digest) as first from measured)
select page_id, payload_bytes::bigint as payload_bytes, payload_digest,
       case when payload_bytes >= 100 and first <> page_id then 'revisit' else 'response' end as record_type,
       case when payload_bytes >= 100 and first <> page_id then first end as refers_to
from firsts
"""
