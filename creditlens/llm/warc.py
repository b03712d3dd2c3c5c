"""Web archives (WARC 1.1) in which a payload is stored once.

Payload digests are shuffled to find, for each payload, the record with the smallest id; all
others become revisit records that refer to it and hold no payload. Archives are written by
Spark's text writer, as a record ends with two line breaks like a long line separator, so they
can go to any storage that Spark reaches. Reading follows the lengths given in the headers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.text import read_table
from creditlens.session import new_work_dir

CRLF = "\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 20_000
BATCH_BYTES = 16 << 20
RECORD_COLUMNS = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload binary"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archive headers give it: five hexadecimal digits make
    four of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", written_at: datetime | None = None) -> None:
    """Write one record per row of ``pages`` to gzipped archives in the folder ``path``.

    Of equal payloads of at least ``least_bytes``, that with the smallest id is written in full;
    smaller payloads always are. A null payload is an empty one; a null URL becomes the record's
    own name; line breaks in URLs are escaped. Rows that repeat an id and a payload are written
    alike. Rows without an id are written in full. An empty table gives archives without
    records; other columns are not read.
    """
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload")))
    originals = rows.select("digest", "id").groupBy("digest").agg(F.min("id").alias("original"))
    rows = rows.join(originals, "digest")
    size = F.octet_length("payload")
    revisit = F.coalesce((F.col("id") != F.col("original")) & (size >= least_bytes), F.lit(False))

    def header(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), *[F.lit(v) if isinstance(v, str) else v for v in value], F.lit(CRLF))

    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("none")))
    url = F.replace(F.replace(F.coalesce("url", name), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    header("Content-Length", size.cast("string")), F.lit(CRLF))
    block = F.concat(http.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", "<", name, ">"), header("WARC-Target-URI", url), header("WARC-Date", date),
        header("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(revisit, F.concat(header("WARC-Profile", IDENTICAL),
                                 header("WARC-Refers-To", "<urn:page:", F.col("original").cast("string"), ">")))
        .otherwise(""),
        header("Content-Type", "application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(CRLF))
    rows.select(F.concat(head.cast("binary"), block).cast("string").alias("value")) \
        .write.option("lineSep", CRLF * 2).option("compression", "gzip") \
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(archive: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzipped as a whole or record by record."""
    if archive[:2] == b"\x1f\x8b":
        parts = []
        while archive:
            member = zlib.decompressobj(wbits=31)
            parts.append(member.decompress(archive))
            archive = member.unused_data
        archive = b"".join(parts)
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        first, *lines = archive[at:end].decode("utf-8").split(CRLF)
        if not first.startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        _, _, payload = archive[end + 4:at].partition(b"\r\n\r\n")
        yield {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
               "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "payload": None if fields["warc-type"] == "revisit" else payload}
        at += 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; the payload of revisits is null."""
    schema = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string())
                        for c in RECORD_COLUMNS.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                records, size = [], 0
                for record in parse_archive(content.as_py()):
                    records.append(record)
                    size += len(record["payload"] or b"")
                    if size >= BATCH_BYTES or len(records) >= 10_000:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, size = [], 0
                yield pa.RecordBatch.from_pylist(records, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_COLUMNS)


def with_original_payloads(records: DataFrame) -> DataFrame:
    """``records`` with ``payload_bytes`` and ``payload_digest`` measured on the payload that
    each record stands for: its own, or for revisits that of the response referred to."""
    measured = records.select("record_id", "record_type", "refers_to", F.col("payload_digest").alias("stated"),
                              F.octet_length("payload").cast("long").alias("bytes"), sha1_base32(F.col("payload")).alias("digest"))
    full = measured.where("record_type = 'response'") \
        .select(F.col("record_id").alias("refers_to"), F.col("digest").alias("stated"), F.col("bytes").alias("full_bytes"),
                F.col("digest").alias("full_digest")).distinct()
    return measured.join(full, ["refers_to", "stated"], "left") \
        .select("record_id", "record_type", "refers_to", F.coalesce("bytes", "full_bytes").alias("payload_bytes"),
                F.coalesce("digest", "full_digest").alias("payload_digest"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back, with the response each revisit refers to."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)

    def number(name: str) -> Column:
        return F.expr(f"try_cast(substring_index({name}, ':', -1) as bigint)")

    return with_original_payloads(read_archives(spark, path)).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
