"""Web archives in WARC format: writing captures, and reading them back as one row per capture.

A capture is a transaction of up to three records: the server's response, the request that led to it and metadata
about it. Request and metadata name their response in ``WARC-Concurrent-To``. Archives may hold them in any order and
in different files, so the reader parses all records and joins each transaction by these identifiers.

Files are read and written by Spark's text source, whose rows are raw bytes here, so archives can lie in any store
that Spark knows. They are compressed with gzip, as is usual, so one task reads a file from start to end and holds
one record at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.staging import staged
from tablecraft.session import work_path
from tablecraft.sources.tables import load

_END = "\r\n"
#: Payloads from this size on are stored once; later captures of the same payload refer to the first.
REVISIT_BYTES = 1000
#: Equal rows of ``pages`` that one task numbers at a time.
RUN_ROWS = 1000
_RECORD = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
           "captured_at string, http_head string, payload_bytes bigint, payload_digest string, payload binary")
_TYPES = [pa.string()] * 7 + [pa.int64(), pa.string(), pa.binary()]


def _named(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and a ``name`` that no other row has.

    The name is the ``page_id`` where that is unique. Other rows are also told apart by what they hold, and equal rows by
    a number.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    # Staged, so that Spark knows its size: pages are only shuffled where many are repeated.
    repeated = staged(pages.where("page_id IS NOT NULL").groupBy("page_id").agg(F.count("*").alias("rows"))
                      .where("rows > 1").select("page_id"), "repeated")
    once = rows.where("page_id IS NOT NULL").join(repeated, "page_id", "left_anti")
    others = rows.where("page_id IS NULL").union(rows.join(repeated, "page_id", "left_semi"))
    held = F.concat_ws("/", F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                       F.coalesce(F.sha1(F.col("url").cast("binary")), F.lit("")), F.sha1("payload"))
    # Equal rows are counted, which needs no task to hold them all, and written out again in runs of bounded length.
    runs = (others.groupBy(*others.columns).agg(F.count("*").alias("rows"))
            .withColumn("from", F.explode(F.sequence(F.lit(1), "rows", F.lit(RUN_ROWS)))).repartition("page_id", "url", "from"))
    number = F.explode(F.sequence("from", F.least("rows", F.col("from") + RUN_ROWS - 1))).alias("number")
    others = runs.select(*others.columns, number).withColumn("name", F.concat_ws("/", held, F.col("number").cast("string")))
    return once.withColumn("name", F.col("page_id").cast("string")).union(others.drop("number"))


def _record_id(kind: str, name: Column) -> Column:
    """A name-based UUID, so that writing a page again gives the same identifiers."""
    h = F.sha1(F.concat_ws("/", F.lit(kind), name).cast("binary"))
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("5"), F.substring(h, 14, 3)),
             F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: list[tuple[str, Column | None]], block: Column) -> Column:
    """The bytes of one record without the two line ends that close it. Headers without a value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in headers if value is not None]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    head = F.concat_ws(_END, F.lit("WARC/1.1"), *lines, size, F.lit(_END))
    return F.concat(head.cast("binary"), block)


def write_archives(pages: DataFrame, path: str, captured_at: str = "2024-01-01T00:00:00Z") -> None:
    """Write each page (``page_id``, ``url``, ``html``) as a request, a response and a metadata record.

    Of pages with the same payload of at least ``REVISIT_BYTES`` bytes, that with the largest ``page_id`` is written as
    a response and the others as revisits that refer to it and carry no payload. A null payload is empty; a page
    without a ``url`` has no target. Every row is a capture of its own, also where ``page_id`` is repeated or null.
    """
    named = _named(pages)
    known = staged(named.select("page_id", "name", F.sha1("payload").alias("digest"),
                                F.octet_length("payload").cast("long").alias("bytes")), "payloads")
    first = (known.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.max(F.struct("page_id", "name"))["name"].alias("first_name"), F.count("*").alias("copies"))
             .where("copies > 1"))
    revisits = known.join(first, "digest").where("name <> first_name").select("name", "first_name")
    page = named.join(revisits, "name", "left")
    ids = {kind: _record_id(kind, F.col("name")) for kind in ("response", "request", "metadata")}
    again = F.col("first_name").isNotNull()
    common = [("WARC-Date", F.lit(captured_at)), ("WARC-Target-URI", _one_line(F.col("url")))]
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(_END * 2)).cast("binary")
    response = _record(
        [("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", ids["response"]), *common,
         ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
         ("WARC-Refers-To", F.when(again, _record_id("response", F.col("first_name")))),
         ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.when(again, head).otherwise(F.concat(head, F.col("payload"))))
    request = _record(
        [("WARC-Type", F.lit("request")), ("WARC-Record-ID", ids["request"]), *common,
         ("WARC-Concurrent-To", ids["response"]), ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.lit(f"GET / HTTP/1.1{_END * 2}").cast("binary"))
    metadata = _record(
        [("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", ids["metadata"]), *common,
         ("WARC-Concurrent-To", ids["response"]), ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(_END)).cast("binary"))
    records = page.select(F.explode(F.array(request, response, metadata)).alias("value"))
    # A string of the text source may hold any bytes; it writes them as they are.
    records.select(F.col("value").cast("string")).write.option("lineSep", _END * 2).option("compression", "gzip").text(path)


def _one_line(value: Column) -> Column:
    return F.regexp_replace(value, r"[\r\n]+", " ")


def _headers(lines: list[bytes]) -> dict[str, str]:
    found = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in found}


def _parse(headers: dict[str, str], block: bytes) -> tuple:
    """One row of a record. The payload of an HTTP message starts after its head; a revisit has none, so its size and
    digest are those that its headers state."""
    head, payload = "", block
    if headers.get("content-type", "").startswith("application/http"):
        first, gap, payload = block.partition(b"\r\n\r\n")
        head = first.decode("utf-8", "replace")
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if headers.get("warc-type") == "revisit":
        stated = _headers(head.encode().split(b"\r\n")[1:]).get("content-length", "")
        size = int(stated) if stated.isdigit() else None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return (headers.get("warc-record-id"), headers.get("warc-type"), headers.get("warc-concurrent-to"),
            headers.get("warc-refers-to"), headers.get("warc-target-uri"), headers.get("warc-date"), head, size, digest,
            payload)


def parse_records(lines: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    """Rows of ``_RECORD`` from the (file, line) pairs of archives, whose lines come in order and without their
    ``\\n``. A record that its file cuts short is left out."""
    file, headers, block, missing = None, None, [], 0
    for at, line in lines:
        if at != file:
            file, headers, missing = at, None, 0
        if missing > 0:
            block.append(line)
            missing -= len(line) + 1
            if missing <= 0:
                yield _parse(_headers(headers), b"\n".join(block)[:length] if missing else b"\n".join(block) + b"\n")
                headers = None
        elif headers is None:
            if line.startswith(b"WARC/"):
                headers = []
        elif line.strip():
            headers.append(line)
        else:
            length = missing = int(_headers(headers).get("content-length") or 0)
            block = []
            if not length:
                yield _parse(_headers(headers), b"")
                headers = None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip-compressed archives under ``path``."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        rows, size = [], 0
        for row in parse_records(lines()):
            rows.append(row)
            size += len(row[-1])
            if size > 1 << 24 or len(rows) == 4096:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    # Only \n ends a line, so that no byte of a payload is lost.
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(of_partition, _RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=names)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: its ``response`` (or revisit) with the ``request`` and ``metadata`` records concurrent to
    it, each as a nested record, null where the archives have none.

    ``records`` is read once for each kind, so stage it first. Requests and metadata without a response are left out. If several of a kind name the same response, the one with
    the smallest record identifier counts; a response that was archived twice counts once.
    """
    answers = records.where(F.col("record_type").isin("response", "revisit")).dropDuplicates(["record_id"])
    found = answers.select("record_id", F.struct(*answers.columns).alias("response"))
    for kind in ("request", "metadata"):
        part = records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        whole = F.struct(*part.columns)
        one = part.groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min_by(whole, "record_id").alias(kind))
        found = found.join(one, "record_id", "left")
    return found.drop("record_id")


def archived_pages(found: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` (the page whose response
    a revisit refers to) of captures written by :func:`write_archives`."""
    stated = F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1)
    page_id = F.nullif(stated, F.lit("")).cast("long")
    pages = found.select(page_id.alias("page_id"), "response.record_id", "response.refers_to", "response.record_type",
                         "response.payload_bytes", "response.payload_digest")
    first = pages.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"),
                                                           F.col("page_id").alias("first_id"))
    # A response looks up itself: rows without a key would all go to one task.
    revisit = F.col("record_type") == "revisit"
    looked_up = pages.withColumn("refers_to", F.when(revisit, F.col("refers_to")).otherwise(F.col("record_id")))
    return looked_up.join(first, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.when(revisit, F.col("first_id")).alias("refers_to"))


def run_warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each capture's payload."""
    path = work_path(spark, "archives")
    write_archives(load(spark, data_dir, "pages"), path)
    # The report needs the digests of the pages but not the pages themselves.
    records = read_records(spark, path).withColumn("payload", F.when(F.col("record_type") == "metadata", F.col("payload")))
    return archived_pages(captures(staged(records, "records")))
