"""WARC archives of web captures: write them, read them back, and assemble one nested row per capture.

Each capture is a transaction of three records: the response (or a revisit that points to an equal
payload), the request and a metadata record. The latter two name the first in WARC-Concurrent-To.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.llm.storage import stored

VERSION = "WARC/1.1"
END = "\r\n"
HTTP = "HTTP/1.1 200 OK"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Captures per archive file. Payloads of more than ``LONG_PAYLOAD`` bytes get a file each, so no file outgrows a task.
CAPTURES_PER_FILE = 1000
LONG_PAYLOAD = 256 * 1024
#: Repeated payloads whose first keys are broadcast at most; more of them are joined by shuffle.
BROADCAST_PAYLOADS = 200_000


def _record(kind: str, record_id: Column, uri: Column, content_type: str, block: Column, headers: dict[str, Column]) -> Column:
    """One record without its closing blank lines."""
    lines = [F.lit(f"{VERSION}{END}WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines += [
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit(f"WARC-Date: 1970-01-01T00:00:00Z{END}Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return F.concat(F.concat_ws(END, *lines), F.lit(END + END), block)


def _urn(kind: str, key: Column, digest: Column) -> Column:
    """A record id that stays the same for the same capture: a name-based UUID of kind, key and payload digest."""
    h = F.md5(F.concat_ws(":", F.lit(kind), F.coalesce(key.cast("string"), F.lit("")), digest).cast("binary"))
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("3"), F.substring(h, 14, 3)),
             F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(
    pages: DataFrame, path: str, key_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_revisit: int = 1000,
) -> None:
    """Write every page as a capture into gzipped archive files below ``path``.

    Of pages whose payloads are equal and at least ``least_revisit`` bytes long, the one with the largest
    key is stored as a response and the others as revisits of it; a NULL key counts as the smallest.
    A NULL payload is empty, a NULL url blank, and line breaks in a url become spaces. Rows equal in
    key and payload are captures of the same kind. An empty table gives an archive without records.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(key_col).cast("long").alias("key"), payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", " ").alias("uri"),
    )
    repeats = stored(
        rows.filter(F.octet_length("payload") >= least_revisit).groupBy("digest").agg(
            F.max("key").alias("first"), F.count(F.lit(1)).alias("n")
        ).filter("n > 1").drop("n"), "repeated_payloads",
    )
    rows = rows.join(F.broadcast(repeats) if repeats.count() <= BROADCAST_PAYLOADS else repeats, "digest", "left")

    key, uri, digest = F.col("key"), F.col("uri"), F.col("digest")
    revisit = F.col("first").isNotNull() & ~key.eqNullSafe(F.col("first"))
    main_id, labelled = _urn("main", key, digest), {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest)}
    head = F.concat(F.lit(f"{HTTP}{END}Content-Length: "), F.octet_length("payload"), F.lit(END + END))
    response = _record("response", main_id, uri, "application/http; msgtype=response", F.concat(head, "payload"), labelled)
    again = _record("revisit", main_id, uri, "application/http; msgtype=response", head, labelled | {
        "WARC-Profile": F.lit(REVISIT_PROFILE), "WARC-Refers-To": _urn("main", F.col("first"), digest),
    })
    part_of = {"WARC-Concurrent-To": main_id}
    ask = F.concat(F.lit("GET "), F.regexp_replace(uri, " ", "%20"), F.lit(f" HTTP/1.1{END}{END}"))
    request = _record("request", _urn("request", key, digest), uri, "application/http; msgtype=request", ask, part_of)
    facts = F.concat_ws(
        END, F.concat(F.lit("key: "), key), F.when(revisit, F.concat(F.lit("revisit-of: "), F.col("first"))), F.lit("")
    )
    metadata = _record("metadata", _urn("metadata", key, digest), uri, "application/warc-fields", facts, part_of)
    capture = F.concat_ws(END + END, F.when(revisit, again).otherwise(response), request, metadata)
    long = F.octet_length("payload") > LONG_PAYLOAD
    for some, per_file in ((~long, CAPTURES_PER_FILE), (long, 1)):
        rows.filter(some).select(capture.alias("value")).write.mode("append").option("lineSep", END + END).option(
            "compression", "gzip"
        ).option("maxRecordsPerFile", per_file).text(path)


SCHEMA = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
    ("uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("start_line", pa.string()),
    ("payload", pa.binary()),
])
RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, uri string, payload_digest string, "
    "payload_bytes long, start_line string, payload binary"
)


def parse(archive: BinaryIO, types: tuple[str, ...]) -> Iterator[tuple]:
    """The records of one archive that have one of ``types``, in the order of ``SCHEMA``, one at a time.

    ``payload`` is what follows the HTTP headers, or the whole block of other content; a revisit has
    none, and its ``payload_bytes`` is the Content-Length of the response that it stands for.
    ``start_line`` is the first HTTP line: what a request asks for, or the status of a response.
    """
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {version[:40]!r}")
        lines = iter(lambda: archive.readline().decode("utf-8", "replace").rstrip(END), "")
        headers = {name.lower(): value for name, _, value in (x.partition(": ") for x in lines)}
        payload = archive.read(int(headers["content-length"]))
        archive.read(4)
        if headers["warc-type"] not in types:
            continue
        length, start_line = len(payload), None
        if headers.get("content-type", "").startswith("application/http"):
            http, _, payload = payload.partition(b"\r\n\r\n")
            first, *rest = http.split(b"\r\n")
            start_line = first.decode("utf-8", "replace")
            length = next((int(x[15:]) for x in rest if x.lower().startswith(b"content-length:")), len(payload))
        yield (
            headers["warc-record-id"], headers["warc-type"], headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
            headers.get("warc-target-uri"), headers.get("warc-payload-digest"), length, start_line,
            None if headers["warc-type"] == "revisit" else payload,
        )


def record_batches(records: Iterator[tuple], most_bytes: int = 8 * 2**20) -> Iterator[pa.RecordBatch]:
    """Records as Arrow batches that end once their payloads exceed ``most_bytes``."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record[-1] or b"") + 500
        if size > most_bytes:
            yield _batch(held)
            held, size = [], 0
    if held:
        yield _batch(held)


def _batch(records: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), SCHEMA.types)], schema=SCHEMA)


def read_records(spark: SparkSession, path: str, *types: str) -> DataFrame:
    """One row per record of these types in the archives below ``path`` (gzipped or not)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                archive = io.BytesIO(content.as_py())
                zipped = archive.getbuffer()[:2] == b"\x1f\x8b"
                yield from record_batches(parse(gzip.open(archive) if zipped else archive, types))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture: (record_id, response, request, metadata).

    ``response`` is the response or revisit record. Requests and metadata are found by their
    WARC-Concurrent-To and are NULL where the archive has none; of several, one is taken.
    """
    main = read_records(spark, path, "response", "revisit")
    parts = read_records(spark, path, "request", "metadata")
    one = lambda kind: F.max(F.when(F.col("type") == kind, F.struct(*parts.columns))).alias(kind)
    parts = parts.groupBy(F.col("concurrent_to").alias("record_id")).agg(one("request"), one("metadata"))
    return main.select("record_id", F.struct("*").alias("response")).join(parts, "record_id", "left")


def field(metadata: Column, name: str) -> Column:
    """A named value of a metadata record, NULL where it has none."""
    value = F.regexp_extract(metadata["payload"].cast("string"), rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)
