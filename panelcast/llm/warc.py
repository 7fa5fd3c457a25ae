"""WARC archives of pages in which every large payload is stored once.

Headers (id, digest, size) are grouped by payload digest; the row with the largest id
becomes the response, the others become revisit records that refer to it.  The archives are
written by Spark's text writer as gzip files, one record a row, and read back by their lengths.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import Scratch

CRLF = "\r\n"
MIN_PAYLOAD = 1000
ARCHIVE_BYTES = 32 << 20
FETCHED = "2024-01-01T00:00:00Z"
RECORD_ID = "urn:page:"


def _headed(fields: dict[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(CRLF)) for name, value in fields.items()]
    return F.concat(*(F.coalesce(line, F.lit("")) for line in lines), F.lit(CRLF))


def _record(fetched: str) -> Column:
    """One record without its closing blank lines, from id, url, payload, digest and refers_to."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}"), _headed({"Content-Type": "text/html; charset=utf-8", "Content-Length": F.octet_length("payload").cast("string")}))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    name = lambda page: F.concat(F.lit(f"<{RECORD_ID}"), page.cast("string"), F.lit(">"))
    header = _headed(
        {
            "WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
            "WARC-Record-ID": F.coalesce(name(F.col("page_id")), F.lit(f"<{RECORD_ID}>")),
            "WARC-Target-URI": F.regexp_replace("url", r"[\r\n\x00]", ""),
            "WARC-Date": fetched,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Refers-To": name(F.col("refers_to")),
            "WARC-Profile": F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length(block).cast("string"),
        }
    )
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), header, block)


def write_archives(pages: DataFrame, folder: str, fetched: str = FETCHED) -> None:
    """Write ``pages`` (page_id, url, html) as archives of about ``ARCHIVE_BYTES`` into the new ``folder``.

    A null html is an empty payload, a null url leaves its header out.  Rows that repeat the largest id
    of their payload are responses too.  Rows without an id are never referred to.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    headers = rows.filter(F.col("bytes") >= MIN_PAYLOAD).select("page_id", "digest", "bytes")
    originals = headers.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    revisits = headers.join(originals.filter("copies > 1"), ["digest", "bytes"]).filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    revisits = revisits.select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to").distinct()
    revisits = Scratch(pages.sparkSession, "revisits").keep(revisits)  # written first, so that its size is known
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    # Payloads meet only the list of revisits, which Spark broadcasts where it is small.
    resolved = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    archives = resolved.select(_record(fetched).alias("value")).repartition(total // ARCHIVE_BYTES + 1)
    archives.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(folder)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], int, int]]:
    """Every record's headers and where its HTTP payload begins and ends."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in archive[at:body].decode().split(CRLF)[1:] if line)
        end = body + int(fields["Content-Length"])
        yield fields, archive.index(b"\r\n\r\n", body, end) + 4, end
        at = end + 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda name: int(found[1]) if name and (found := re.search(rf"{RECORD_ID}(-?\d+)", name)) else None
    for batch in batches:
        for content in batch["content"]:
            archive, rows = gzip.decompress(content.as_py()), []
            view = memoryview(archive)
            for fields, start, end in parse(archive):
                kind = fields["WARC-Type"]
                digest = hashlib.sha1(view[start:end]).hexdigest() if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                rows.append((page(fields["WARC-Record-ID"]), end - start if kind == "response" else None, digest, kind, page(fields.get("WARC-Refers-To"))))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``: page, payload size and SHA-1, type and, for revisits, the original's page.

    Digests of responses are taken anew from what was stored; a revisit has its original's size.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    found = files.mapInArrow(_read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
    sizes = found.filter("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("size"))
    revisits = found.filter("record_type = 'revisit'").join(sizes, "payload_digest").withColumn("payload_bytes", F.col("size")).select(*found.columns)
    return found.filter("record_type = 'response'").unionByName(revisits)
