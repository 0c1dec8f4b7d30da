"""A content-addressed web archive.

Each distinct payload is stored once, under its SHA-256.  Record headers are
stored apart, exactly as written, each with the digest of its payload.
Reading joins the two, verifies every stored payload against its digest and
so gives back the original WARC records, also for pages whose payload another
record holds.

An archive is a folder with two Parquet tables, `payloads` and `headers`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written.  Every five
    hex digits are four base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """Header block of one record, from page_id, url, size, digest and first_id."""
    revisit = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first_id")))),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(RECORD_END))


def write_archive(pages: DataFrame, path: str, date: str, revisit_from: int = 0) -> None:
    """Write a record for each row (page_id, url, html) to a new archive.

    Of pages with equal payloads of at least `revisit_from` bytes, that with
    the smallest page_id is a response and the others revisit it.  A NULL html
    is an empty payload, a NULL url leaves the field out, repeated rows are
    records of their own, and a page without an id revisits one with an id.
    `date` is the records' WARC-Date."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    (rows.groupBy("sha256").agg(F.min("page_id").alias("first_id"), F.first("payload").alias("payload"))
     .withColumn("size", F.octet_length("payload").cast("long")).withColumn("digest", sha1_base32(F.col("payload")))
     .write.parquet(f"{path}/payloads"))
    stored = pages.sparkSession.read.parquet(f"{path}/payloads").select("sha256", "first_id", "size", "digest")
    first = F.when(F.col("size") >= revisit_from, F.col("first_id")).otherwise(F.col("page_id"))
    (rows.select("page_id", "url", "sha256").join(stored, "sha256").withColumn("first_id", first)
     .select("page_id", _header(date).alias("header"), "sha256").write.parquet(f"{path}/headers"))


def field(header: Column, name: str) -> Column:
    """A field of a header block; NULL if it has none of that name."""
    found = F.regexp_extract(header, rf"(?i)\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(sha256, payload, payload_bytes, payload_digest) of every stored
    payload.  A payload that does not match its digest is an error."""
    stored = spark.read.parquet(f"{path}/payloads").select("sha256", "payload")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("binary")
    sound = stored.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(damaged))
    return (sound.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
            .withColumn("payload_digest", sha1_base32(F.col("payload"))))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: page_id, record_type, refers_to, header,
    payload (in full for revisits too), payload_bytes and payload_digest, both
    computed from the payload that was read."""
    headers = spark.read.parquet(f"{path}/headers")
    target = F.regexp_extract(field(F.col("header"), "WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1)
    return (headers.join(read_payloads(spark, path), "sha256")
            .select(field(F.col("header"), "WARC-Record-ID").alias("record_id"), "page_id",
                    field(F.col("header"), "WARC-Type").alias("record_type"),
                    F.when(target != "", target).cast("long").alias("refers_to"),
                    "header", "payload", "payload_bytes", "payload_digest"))


def export_warc(spark: SparkSession, path: str, target: str) -> None:
    """Write an archive's records as gzipped WARC files into a new folder."""
    records = read_archive(spark, path)
    block = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    (records.select(F.concat("header", block).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(target))
