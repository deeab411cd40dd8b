"""WARC archives in which each payload is stored once.

Payloads meet by digest through their headers alone.  The page with the largest id of
each digest keeps the payload as a response record; the others become revisit records
that refer to it.  Reading an archive joins revisits with their responses again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeboard.llm.tables import store

FILE_BYTES = 32 << 20
LINE = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, page_id long, record_type string, url string, payload_bytes long, payload_digest string, refers_to string"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32: each 5 of the 40 hexadecimal digits give 4 letters."""
    digits = []
    for i in range(1, 41, 5):
        value = F.conv(F.substring(F.sha1(data), i, 5), 16, 10).cast("int")
        digits += [F.substring(F.lit(BASE32), F.shiftright(value, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*digits)


def record_id(page: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws(" ", page.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), *(x for i, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)) for x in ([F.lit("-")] if i > 1 else []) + [F.substring(h, i, n)]), F.lit(">"))


def header(*fields: tuple[str, Column]) -> Column:
    """Header lines of the fields that have a value, each ended by a line break."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit("")) for name, value in fields))


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_bytes: int = 0, date: datetime | None = None, compression: str = "gzip",
) -> None:
    """Write one WARC record for each row of ``pages`` into files below ``path``.

    Each file is one gzip stream unless ``compression`` is ``none``.

    Payloads of ``least_bytes`` or more are stored once, by the row with the largest id.
    A null payload is an empty one; a null URL gives no target line, and white space in a
    URL is percent-encoded.  A row without an id always is a response of its own.  Rows
    that repeat the largest id of a payload are all responses.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    url = F.regexp_replace(F.col(url_col), r"\s", "%20")
    pages = pages.select(F.col(id_col).cast("long").alias("id"), url.alias("url"), payload.alias("payload")).withColumn("digest", sha1_base32(F.encode("payload", "UTF-8")))
    heads = store(pages.select("id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes")), "heads")
    originals = heads.filter(F.col("id").isNotNull() & (F.col("bytes") >= least_bytes)).groupBy("digest").agg(F.max(F.struct("id", "url")).alias("first"))
    revisits = heads.select("id", "digest").distinct().join(originals, "digest").filter("id <> first.id")
    files = max(1, math.ceil((heads.agg(F.sum("bytes")).first()[0] or 0) / FILE_BYTES))
    rows = pages.repartition(files, "id", "digest").join(revisits, ["id", "digest"], "left")
    first, again = F.col("first"), F.col("first").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(LINE + LINE))
    block = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = header(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_id(F.col("id"), F.col("digest"))),
        ("WARC-Date", F.lit(when)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(again, record_id(first["id"], F.col("digest")))),
        ("WARC-Refers-To-Target-URI", first["url"]),
        ("WARC-Profile", F.when(again, F.lit(PROFILE))),
        ("Page-ID", F.col("id").cast("string")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    # Every record ends with two line breaks, which the text writer puts after each row.
    rows.select(F.concat(F.lit(f"WARC/1.1{LINE}"), fields, F.lit(LINE), block)).write.option("lineSep", LINE + LINE).option("compression", compression).text(path)


def parsed(content: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """(header fields, HTTP body) of each record of a WARC file."""
    at, end = 0, (LINE + LINE).encode()
    raw = content.obj
    while at < len(content):
        stop = raw.index(end, at)
        fields = dict(line.split(": ", 1) for line in bytes(content[at:stop]).decode().split(LINE)[1:])
        begin = stop + 4
        at = begin + int(fields["Content-Length"]) + 4
        yield fields, content[raw.index(end, begin) + 4 : at - 4]


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row for each record below ``path``, revisits resolved to their responses.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` of
    the full payload, computed from what is stored, ``refers_to`` (page id of a revisit's
    response, else null) and, on demand, ``payload``.  A revisit whose response isn't below
    ``path`` has null in the columns that come from it.
    """
    schema = RECORDS + ", payload binary" * payloads

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in schema.split(", ")]
        types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]] for f in schema.split(", ")]
        for batch in batches:
            for content in batch.column("content"):
                out, held = [], 0
                data = content.as_py()
                if data[:2] == b"\x1f\x8b":
                    data = gzip.decompress(data)
                for fields, body in parsed(memoryview(data)):
                    own = fields["WARC-Type"] == "response"
                    page = fields.get("Page-ID")
                    digest = base64.b32encode(hashlib.sha1(body).digest()).decode() if own else None
                    row = (fields["WARC-Record-ID"], int(page) if page else None, fields["WARC-Type"], fields.get("WARC-Target-URI"), len(body) if own else None, digest, fields.get("WARC-Refers-To"))
                    out.append(row + (bytes(body) if own else None,) * payloads)
                    held += len(body) * payloads
                    if len(out) >= 10_000 or held >= FILE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
                        out, held = [], 0
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    records = store(spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema), "records")
    full = ["payload_bytes", "payload_digest"] + ["payload"] * payloads
    responses = records.filter("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(F.any_value(F.struct("page_id", *full)).alias("original"))
    revisits = records.filter("record_type = 'revisit'").drop(*full).join(originals, "refers_to", "left")
    columns = ["page_id", "url", "record_type"]
    return responses.select(*columns, *full, F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.select(*columns, *(F.col(f"original.{c}").alias(c) for c in full), F.col("original.page_id").alias("refers_to"))
    )
