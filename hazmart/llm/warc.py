"""Web archives: writing pages as WARC 1.1 records, and assembling captures from records.

A capture is a transaction of several records: the request, the response (or a
revisit that points to an earlier response with the same payload) and metadata.
The others name the response in ``WARC-Concurrent-To``. :func:`write_archives`
writes them, :func:`read_records` reads archives record by record, and
:func:`captures` joins the records of each transaction into one nested row.

Archives are written and read with Spark's own text source, so they may lie in
any store that Spark reaches, and a lost task leaves no partial file behind.
Files are gzip-compressed: Spark then gives a whole file to one task, which
reads its lines in order and cuts records by their content length. No task
holds more than one record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazmart.llm.tables import read_table
from hazmart.sources.storage import shared_folder

#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
EOL = "\r\n"

RECORD_SCHEMA = ("type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
                 "payload_digest string, content binary")
_HEADERS = {b"warc-type": "type", b"warc-record-id": "record_id", b"warc-concurrent-to": "concurrent_to",
            b"warc-refers-to": "refers_to", b"warc-target-uri": "target_uri", b"warc-payload-digest": "payload_digest"}


def _record(kind: str | Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without its last line end, which the text source adds. Headers with null values are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(EOL)) for name, value in headers]
    return F.concat(
        F.lit(f"WARC/1.1{EOL}WARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind), F.lit(EOL),
        *[F.coalesce(line, F.lit("")) for line in lines],
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(EOL + EOL), block, F.lit(EOL))


def _urn(kind: str, name: Column) -> Column:
    return F.concat(F.lit(f"<urn:page:{kind}:"), name.cast("string"), F.lit(">"))


def with_first_copy(pages: DataFrame) -> DataFrame:
    """Adds ``digest``, ``size`` and ``first_id``: the smallest page id with the same payload, null if the payload is small.

    The smallest id comes from a grouped minimum, and the join back can split a payload with very many copies.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        payload.alias("html"), F.sha2(payload, 256).alias("digest"),
                        F.octet_length(payload).cast("long").alias("size"))
    keys = rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("_copies"))
    return rows.join(keys.where("_copies > 1").drop("_copies"), "digest", "left")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes a request, a response or revisit, and a metadata record for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; null texts count as empty.
    Of equal payloads the one with the smallest id is the response. Line ends
    inside a url would end its header, so they are percent-encoded. The records of
    a page without an id have a random name, and its metadata no page id.
    """
    rows = with_first_copy(pages).withColumn("_name", F.coalesce(F.col("page_id").cast("string"), F.uuid()))
    revisit = F.coalesce(F.col("first_id") < F.col("page_id"), F.col("first_id").isNotNull())
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = F.col("_name")
    shared = [("WARC-Target-URI", url)]
    main_id = F.when(revisit, _urn("revisit", name)).otherwise(_urn("response", name))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}{EOL}"),
                    F.when(revisit, F.lit("")).otherwise(F.col("html")))
    main = _record(
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        [*shared, ("WARC-Record-ID", main_id), ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
         ("WARC-Refers-To", F.when(revisit, _urn("response", F.col("first_id"))))], http)
    request = _record("request", [*shared, ("WARC-Record-ID", _urn("request", name)), ("WARC-Concurrent-To", main_id)],
                      F.concat(F.lit("GET "), url, F.lit(f" HTTP/1.1{EOL}{EOL}")))
    metadata = _record("metadata", [*shared, ("WARC-Record-ID", _urn("metadata", name)), ("WARC-Concurrent-To", main_id)],
                       F.concat(F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(EOL)), F.lit("")), F.lit("payload-bytes: "),
                                F.col("size").cast("string"), F.lit(EOL)))
    records = rows.select(F.concat(request, F.lit(EOL), main, F.lit(EOL), metadata))
    records.write.option("lineSep", EOL).option("compression", "gzip").text(folder)


class _Parser:
    """Cuts the lines of one file into records by their content length."""

    def __init__(self) -> None:
        self.record: dict | None = None
        self.size, self.missing, self.block = 0, -1, []

    def line(self, line: bytes) -> dict | None:
        """Takes one line, without its line feed; returns a record when it is complete."""
        if self.record is None:
            if line.startswith(b"WARC/"):
                self.record, self.size, self.missing, self.block = {}, 0, -1, []
            return None
        if self.missing < 0:
            name, colon, value = line.rstrip(b"\r").partition(b":")
            if colon:
                key, value = name.strip().lower(), value.strip()
                if key == b"content-length":
                    self.size = int(value)
                elif key in _HEADERS:
                    self.record[_HEADERS[key]] = value.decode(errors="replace")
                return None
            self.missing = self.size
            return None if self.missing else self._done()
        self.block.append(line)
        self.missing -= len(line) + 1
        return self._done() if self.missing <= 0 else None

    def _done(self) -> dict:
        record, self.record = self.record, None
        return record | {"content": b"".join(x + b"\n" for x in self.block)[:self.size]}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the ``.gz`` archives in ``folder``.

    A record that a truncated file breaks off is left out; the next file starts afresh.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = [pa.string()] * (len(names) - 1) + [pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser, file = _Parser(), None
        for batch in batches:
            done, size = [], 0
            for line, name in zip(batch.column("value"), batch.column("file")):
                if name != file:
                    parser, file = _Parser(), name
                record = parser.line(line.as_py())
                if record is not None:
                    done.append(record)
                    size += len(record["content"])
                if size > 4_000_000:
                    yield table(done)
                    done, size = [], 0
            if done:
                yield table(done)

    def table(records: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r.get(n) for r in records], t) for n, t in zip(names, types)], names)

    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_name").alias("file")).mapInArrow(
        read, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response`` (or revisit), its ``request`` and its ``metadata``.

    Requests and metadata join through the record they are concurrent to; a
    capture without one has null there, and records that name no known response
    are left out. If a transaction repeats a record, the one with the largest id counts.
    """
    main = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id", F.struct("type", "record_id", "refers_to", "target_uri", "payload_digest", "content").alias("response"))
    part = F.struct("record_id", "content")
    others = records.where(F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
    parts = others.groupBy(F.col("concurrent_to").alias("record_id")).agg(
        F.max(F.when(F.col("type") == "request", part)).alias("request"),
        F.max(F.when(F.col("type") == "metadata", part)).alias("metadata"))
    return main.join(parts, "record_id", "left")


def _page_id(urn: Column) -> Column:
    return F.regexp_extract(urn, r":(-?\d+)>$", 1).try_cast("long")


def page_captures(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Archives the table ``pages`` in ``folder`` (by default a new shared one) and reads the captures back."""
    folder = folder or shared_folder(spark, "archives")
    write_archives(read_table(spark, location, "pages"), folder)
    rows = captures(read_records(spark, folder))
    notes = F.col("metadata.content").cast("string")
    return rows.select(
        F.regexp_extract(notes, r"page-id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        F.regexp_extract(notes, r"payload-bytes: (\d+)", 1).try_cast("long").alias("payload_bytes"),
        F.substring_index("response.payload_digest", ":", -1).alias("payload_digest"),
        F.col("response.type").alias("record_type"), _page_id(F.col("response.refers_to")).alias("refers_to"),
        F.col("response.target_uri").alias("url"))
