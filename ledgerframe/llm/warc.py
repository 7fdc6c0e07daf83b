"""Web archives: writing captures as WARC records and assembling them again.

A capture is three records: the request, the response and metadata. The response
and the metadata name the request in ``WARC-Concurrent-To``. A page whose payload
another page has already is stored as a revisit record without the payload.

Archives are written and read with Spark's text source, whose line separator is the
blank line that ends a record, so they can lie in any store that Spark reaches. The
files are compressed as a whole and read from front to back, one task a file.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.session import checkpoint_root

BREAK = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Payloads shorter than this are stored again rather than referred to.
MIN_SHARED_BYTES = 100

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "http_head string, payload_bytes long, payload_digest string, payload binary"
)


def _record_id(*parts: Column) -> Column:
    h = F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("-")) for p in parts]))
    pieces = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *pieces), F.lit(">"))


def _record(kind: Column, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the blank line at its end; headers with a NULL value are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(BREAK), block)


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row as a capture into ``folder``.

    Of the pages with one payload of at least MIN_SHARED_BYTES, the one with the
    smallest id is stored as response and the others as revisits of it. NULL html is
    an empty payload. Line breaks inside a url are removed.
    """
    rows = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest", F.sha2("html", 256))
    holders = (
        rows.where(F.octet_length("html") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1")
    )
    page = rows.join(holders.select("digest", "holder"), "digest", "left")
    revisit = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id"))
    request_id = _record_id(F.lit("request"), F.col("page_id"), F.col("row"))
    uri, when, digest = F.col("url"), F.lit(date), F.concat(F.lit("sha256:"), F.col("digest"))
    common = [("WARC-Target-URI", uri), ("WARC-Date", when)]
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit(BREAK),
    )
    records = F.array(
        _record(
            F.lit("request"), request_id, [*common, ("Content-Type", F.lit("application/http;msgtype=request"))],
            F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1" + BREAK)),
        ),
        _record(
            F.when(revisit, "revisit").otherwise("response"),
            _record_id(F.lit("response"), F.col("page_id"), F.col("digest")),
            [
                *common, ("WARC-Concurrent-To", request_id), ("WARC-Payload-Digest", digest),
                ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
                ("WARC-Refers-To", F.when(revisit, _record_id(F.lit("response"), F.col("holder"), F.col("digest")))),
                ("Content-Type", F.lit("application/http;msgtype=response")),
            ],
            F.when(revisit, head).otherwise(F.concat(head, "html")),
        ),
        _record(
            F.lit("metadata"), _record_id(F.lit("metadata"), F.col("page_id"), F.col("row")),
            [*common, ("WARC-Concurrent-To", request_id), ("Content-Type", F.lit("application/warc-fields"))],
            F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
        ),
    )
    page.select(F.explode(records)).write.option("lineSep", BREAK).option("compression", "gzip").text(folder)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _parse(head: bytes, block: bytes, payloads: bool) -> tuple:
    fields = _fields(head)
    http_head, payload = "", block
    if fields.get("content-type", "").startswith("application/http"):
        first, _, payload = block.partition(b"\r\n\r\n")
        http_head = first.decode("utf-8", "replace")
    n_bytes, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if fields.get("warc-type") == "revisit":  # describes a payload that lies elsewhere
        n_bytes = int(_fields(http_head.encode()).get("content-length", 0))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    return (
        fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
        fields.get("warc-target-uri"), fields.get("warc-date"), http_head, n_bytes, digest,
        payload if payloads or fields.get("warc-type") == "metadata" else None,
    )


def _frames(parts: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """(head, block) of each record, from a file's text cut at every blank line."""
    held: list[bytes] = []
    size, need = 0, 0
    for part in parts:
        held += [part, b"\r\n\r\n"]
        size += len(part) + 4
        while size and size >= need:
            data = b"".join(held)
            end = data.find(b"\r\n\r\n")
            start = end + 4
            length = int(_fields(data[:end]).get("content-length", 0))
            need = start + length + 4
            held, size = [data], len(data)
            if size < need:
                break
            yield data[:end], data[start : start + length]
            held, size, need = [data[need:]], size - need, 0


def _reader(payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]

    def rows_to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for head, block in _frames(part.as_py() for batch in batches for part in batch.column(0)):
            rows.append(_parse(head, block, payloads))
            size += len(block) if payloads else 200
            if size > 8 << 20:
                yield rows_to_batch(rows)
                rows, size = [], 0
        if rows:
            yield rows_to_batch(rows)

    return read


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all compressed archives in ``folder``, see RECORD_SCHEMA.

    Length and SHA-256 digest are those of the payload, for revisits of the payload
    they refer to. Without ``payloads`` only those of metadata records are returned.
    """
    text = spark.read.option("lineSep", BREAK).text(folder).select(F.col("value").cast("binary"))
    return text.mapInArrow(_reader(payloads), RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``request``, ``response``, ``metadata``.

    Records belong together when they name the same record in ``concurrent_to``, or
    are that record. A part that is missing is NULL; of several requests or responses
    in one capture the one with the smallest id is taken; ``metadata`` is a list.
    """
    body = F.struct(*[F.col(c) for c in records.columns])
    of = lambda *kinds: F.when(F.col("record_type").isin(*kinds), body)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.min_by(of("request"), F.when(F.col("record_type") == "request", F.col("record_id"))).alias("request"),
        F.min_by(of("response", "revisit"), F.when(F.col("record_type").isin("response", "revisit"), F.col("record_id"))).alias("response"),
        F.collect_list(of("metadata")).alias("metadata"),
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives, read them back and describe every page.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``, the id of the page that a revisit refers to.

    * NULL html is an empty payload; NULL urls are empty.
    * Repeated rows are captures of their own; repeats of a response are responses.
    * Rows with a NULL id come back with a NULL id; as holders they count last.
    * An empty table gives an empty result; other columns are ignored.
    """
    spark = pages.sparkSession
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex[:12]}"
    write_archives(pages, folder)
    captures = assemble_captures(read_records(spark, folder, payloads=False))
    page_id = F.regexp_extract(F.get("metadata", F.lit(0))["payload"].cast("string"), r"page-id: (-?\d+)", 1)
    described = captures.select(F.try_to_number(page_id, F.lit("S9999999999999999999")).cast("long").alias("page_id"), "response.*")
    holders = (
        described.where("record_type = 'response'")
        .join(described.select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min("page_id").alias("holder"))
    )
    return described.join(holders, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("holder").alias("refers_to")
    )
