"""Web archives in the WARC format, written and read as a table of chunks.

A payload of any size becomes rows of (record, chunk number) with at most ``CHUNK_BYTES`` each.  Every row
carries the length and the digests of the payload up to its end, worked out as the chunks pass, so no step
needs a payload in one piece, and the last row has the digests of the whole.

The archives hold a WARC record for each row: the first chunk in a ``response`` record, later ones in
``continuation`` records, as the format has it for segmented payloads.  They are written and read as text
by Spark, so they can lie wherever Spark can write.  The line that starts each record separates them; a
payload that holds its text is cut inside it, so that it only ever stands between records.

Of records with equal payloads one is stored, and the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.llm.staging import Staging
from shoal.llm.wordhash import text_buffer

CHUNK_BYTES = 1 << 20
#: Shorter payloads are stored each time, since a reference would hardly be smaller.
LEAST_SHARED_BYTES = 1000

VERSION = b"WARC/1.1"
VERSION_LINE = f"{VERSION.decode()}\r\n"
URL_CHARACTERS = ":/?#[]@!$&'()*+,;=%"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType(), False),
        T.StructField("chunk_id", T.StringType(), False),
        T.StructField("chunk_no", T.LongType(), False),
        T.StructField("last", T.BooleanType(), False),
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("content", T.BinaryType(), False),
        T.StructField("payload_bytes", T.LongType(), False),
        T.StructField("sha1", T.StringType(), False),
        T.StructField("sha256", T.StringType(), False),
    ]
)
_DIGEST_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("payload_digest", T.StringType()),
    ]
)


def _cuts(payload: memoryview, most: int) -> Iterator[tuple[int, int]]:
    """Begin and end of a payload's chunks; an empty payload is one empty chunk."""
    start, size = 0, len(payload)
    while True:
        end = min(start + most, size)
        # Look a little beyond the end, since the version may lie across it.
        found = bytes(payload[start : end + len(VERSION) - 1]).find(VERSION)
        if found >= 0:
            end = min(end, start + found + 4)
        yield start, end
        start = end
        if start >= size:
            return


def payload_chunks(pages: DataFrame) -> DataFrame:
    """The payloads of web pages (page_id, url, html) as a table of chunks.

    Each row of ``pages`` is a record of its own, whatever its id.  A null payload counts as empty.
    """
    most = CHUNK_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            heads = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for row, (page_id, url) in enumerate(heads):
                url = None if url is None else quote(url, safe=URL_CHARACTERS).replace(VERSION.decode(), "WARC%2F1.1")
                payload = memoryview(data[offsets[row] : offsets[row + 1]])
                record_id = str(uuid.uuid4())
                sha1, sha256 = hashlib.sha1(), hashlib.sha256()
                for number, (start, end) in enumerate(_cuts(payload, most)):
                    sha1.update(payload[start:end])
                    sha256.update(payload[start:end])
                    chunk_id = str(uuid.uuid4()) if number else record_id
                    content = bytes(payload[start:end])
                    last = end == len(payload)
                    rows.append((record_id, chunk_id, number, last, page_id, url, content, end, sha1.hexdigest(), sha256.hexdigest()))
                    size += len(content)
                    if size >= 8 * most or len(rows) >= 10_000:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, CHUNK_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=CHUNK_SCHEMA.names)


def _revisits(chunks: DataFrame, staging: Staging) -> DataFrame:
    """(record_id, refers_to) for every record whose payload another record stores: the one with the largest page id."""
    whole = chunks.where("last").where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).select("record_id", "page_id", "sha256")
    stored = whole.groupBy("sha256").agg(F.max(F.struct("page_id", "record_id")).alias("stored"), F.count("*").alias("n"))
    stored = staging.keep(stored.where("n > 1").select("sha256", F.col("stored.record_id").alias("refers_to")), "stored")
    return staging.keep(whole.join(stored, "sha256").where("record_id <> refers_to").select("record_id", "refers_to"), "revisits")


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _urn(column: str) -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.col(column), F.lit(">"))


def write_archives(pages: DataFrame, path: str, staging: Staging) -> None:
    """Write web pages to compressed WARC files in a new folder.

    Characters that a URL cannot hold are percent-encoded in the archive.  ``Page-ID`` is a field of our own;
    a page without an id or a URL has records without these fields.
    """
    chunks = staging.keep(payload_chunks(pages), "chunks")
    records = chunks.join(_revisits(chunks, staging), "record_id", "left").where("refers_to IS NULL OR chunk_no = 0")
    revisit, first = F.col("refers_to").isNotNull(), F.col("chunk_no") == 0
    segmented = ~revisit & ~(first & F.col("last"))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("content"))
    block = F.concat(F.when(first, F.lit(HTTP_HEADER.encode())).otherwise(F.lit(b"")), body)
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat(
        F.lit(VERSION_LINE),
        _field("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        _field("WARC-Record-ID", _urn("chunk_id")),
        _field("WARC-Date", now),
        _field("WARC-Target-URI", F.col("url")),
        _field("Page-ID", F.col("page_id")),
        _field("WARC-Refers-To", _urn("refers_to")),
        _field("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _field("WARC-Segment-Number", F.when(segmented, F.col("chunk_no") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, _urn("record_id"))),
        _field("WARC-Segment-Total-Length", F.when(~first & F.col("last"), F.col("payload_bytes") + len(HTTP_HEADER))),
        _field("Content-Type", F.when(first, "application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(block)),
    )
    text = F.concat(header, F.lit("\r\n"), block.cast("string"), F.lit("\r\n"))
    records.select(text.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(fields, block) of every record in a folder of archives.

    ``fields`` maps header names to values.  A record cut short stops the read with an error.
    """
    lines = spark.read.option("lineSep", VERSION_LINE).text(path).where("value <> ''")
    split = lines.select(F.substring_index("value", "\r\n\r\n", 1).alias("header"), F.col("value").cast("binary").alias("bytes"))
    after = F.octet_length("header") + 5
    records = split.select(
        F.str_to_map("header", F.lit("\r\n"), F.lit(": ")).alias("fields"), F.substring("bytes", after, F.octet_length("bytes")).alias("rest")
    )
    length = F.col("fields")["Content-Length"].cast("int")
    whole = F.octet_length("rest") >= length
    return records.select("fields", F.when(whole, F.substring("rest", F.lit(1), length)).otherwise(F.raise_error(F.lit("record cut short"))).alias("block"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of each payload whose chunks arrive in order."""
    current, page, size, digest, rows = None, None, 0, hashlib.sha1(), []
    for batch in batches:
        for record_id, page_id, content in zip(*(batch.column(name) for name in ("record_id", "page_id", "content")), strict=True):
            if record_id.as_py() != current:
                if current is not None:
                    rows.append((current, page, size, digest.hexdigest()))
                current, page, size, digest = record_id.as_py(), page_id.as_py(), 0, hashlib.sha1()
            digest.update(content.as_buffer())
            size += len(content.as_buffer())
    if current is not None:
        rows.append((current, page, size, digest.hexdigest()))
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
    yield pa.RecordBatch.from_arrays(arrays, names=_DIGEST_SCHEMA.names)


def read_payloads(spark: SparkSession, path: str, staging: Staging) -> DataFrame:
    """What a folder of archives holds, one row per page: its payload's length and SHA-1, and where it is stored.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.  Lengths and digests are worked
    out from the stored bytes, for a revisit from those of the record it refers to.
    """
    records = read_records(spark, path)
    fields = F.col("fields")
    http = fields["WARC-Type"] == "response"
    parts = records.where(fields["WARC-Type"] != "revisit").select(
        F.coalesce(fields["WARC-Segment-Origin-ID"], fields["WARC-Record-ID"]).alias("record_id"),
        fields["Page-ID"].cast("long").alias("page_id"),
        fields["WARC-Segment-Number"].cast("long").alias("chunk_no"),
        F.when(http, F.substring("block", F.lit(len(HTTP_HEADER) + 1), F.octet_length("block"))).otherwise(F.col("block")).alias("content"),
    )
    single = parts.where("chunk_no IS NULL").select(
        "record_id", "page_id", F.octet_length("content").cast("long").alias("payload_bytes"), F.sha1("content").alias("payload_digest")
    )
    many = parts.where("chunk_no IS NOT NULL").repartition("record_id").sortWithinPartitions("record_id", "chunk_no")
    stored = staging.keep(single.union(many.mapInArrow(_digests, _DIGEST_SCHEMA)), "payloads")
    revisits = records.where(fields["WARC-Type"] == "revisit").select(
        fields["Page-ID"].cast("long").alias("visitor"), fields["WARC-Refers-To"].alias("record_id")
    )
    return stored.select(
        "page_id", "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")
    ).union(revisits.join(stored, "record_id").select("visitor", "payload_bytes", "payload_digest", F.lit("revisit"), "page_id"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives and return what reading them back gives, see ``read_payloads``."""
    staging = Staging(pages.sparkSession, "archives")
    path = f"{staging.root}/warc"
    write_archives(pages, path, staging)
    return read_payloads(pages.sparkSession, path, staging)
