"""Write web captures as WARC archives and assemble archived records into captures.

A capture is three records: the request, the response (or a revisit that points to an
earlier response with the same payload, by its record id) and metadata. Request and metadata name the
response in ``WARC-Concurrent-To``; reading joins the three through it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

CRLF = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = ("record_id string, record_type string, concurrent_to string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, fields map<string,string>, payload string")


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a text's UTF-8 bytes: every 5 hex digits are 4 base-32 digits."""
    hexed = F.sha1(payload.cast("binary"))
    digits = []
    for block in range(8):
        number = F.conv(F.substring(hexed, 5 * block + 1, 5), 16, 10).cast("int")
        digits += [F.substring(F.lit(BASE32), F.shiftright(number, shift).bitwiseAND(31) + 1, F.lit(1))
                   for shift in (15, 10, 5, 0)]
    return F.concat(*digits)


def _record(kind: str, headers: dict[str, Column], block: Column) -> Column:
    """One WARC record without the two line breaks that end it. NULL headers are left out."""
    lines = [F.lit(f"WARC/1.1{CRLF}WARC-Type: {kind}")]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)


def write_archive(pages: DataFrame, path: str, at: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                  records_per_file: int = 9000) -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed WARC files below ``path``.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with
    the smallest page_id is a response and the others revisit it; rows that share that
    smallest id are all responses (with one record id), as are payloads without any page_id. NULL html is an
    empty payload. The files come from Spark's text writer: a record's closing line breaks
    are its line separator.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    # Only digests and ids are shuffled to find repeated payloads. Pages go to their first
    # capture by digest; adaptive execution splits a payload that many pages share.
    first = (pages.select("page_id", payload_digest(html).alias("digest"), F.octet_length(html).alias("size"))
             .where(F.col("size") >= min_revisit_bytes)
             .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first_id"))
    # A response that others revisit is named after its payload, so that they can refer to it.
    named = F.regexp_replace(F.md5(F.col("digest").cast("binary")), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    rows = (pages.select("page_id", F.col("url"), html.alias("html"), payload_digest(html).alias("digest"))
            .join(first, "digest", "left")
            .withColumn("capture", F.when(F.col("page_id") == F.col("first_id"), named).otherwise(F.expr("uuid()"))))
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull())
    identity = {
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]+", "%0A"),
        "WARC-Date": F.lit(at),
        "X-Page-Id": F.col("page_id").cast("string"),
    }
    main = F.format_string("<urn:uuid:%s>", "capture")
    own = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
           "X-Payload-Length": F.octet_length("html").cast("string")}
    head = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF * 2}"

    def beside(kind: str, block: Column, content: str) -> Column:
        return _record(kind, {"WARC-Record-ID": F.format_string(f"<urn:uuid:%s#{kind}>", "capture"),
                              "WARC-Concurrent-To": main, **identity, "Content-Type": F.lit(content)}, block)

    http = "application/http; msgtype="
    response = _record("response", {"WARC-Record-ID": main, **identity, **own,
                                    "Content-Type": F.lit(http + "response")}, F.concat(F.lit(head), F.col("html")))
    again = _record("revisit", {"WARC-Record-ID": main, **identity, **own,
                                "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                                "WARC-Refers-To": F.format_string("<urn:uuid:%s>", named),
                                "X-Refers-To-Page-Id": F.col("first_id").cast("string"),
                                "Content-Type": F.lit(http + "response")}, F.lit(head))
    target = F.coalesce(identity["WARC-Target-URI"], F.lit("/"))
    records = F.array(
        beside("request", F.concat(F.lit("GET "), target, F.lit(f" HTTP/1.1{CRLF * 2}")), http + "request"),
        F.when(revisit, again).otherwise(response),
        beside("metadata", F.lit(f"via: crawl{CRLF}"), "application/warc-fields"))
    (rows.select(F.explode(records).alias("value")).write
     .option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
     .text(path))


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record in the decompressed chunks of one WARC file.

    Only the current record is held in memory.
    """
    held = bytearray()
    ended = False

    def fill(size: int) -> None:
        nonlocal ended
        while len(held) < size and not ended:
            chunk = next(chunks, None)
            ended = chunk is None
            held.extend(chunk or b"")

    while True:
        fill(4)
        while held[:2] == b"\r\n":
            del held[:2]
            fill(4)
        if not held:
            return
        while (end := held.find(b"\r\n\r\n")) < 0:
            if ended:
                raise ValueError("a WARC record ends within its headers")
            fill(len(held) + 1)
        lines = held[:end].decode("utf-8").split(CRLF)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:60]!r}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        stop = end + 4 + int(headers["Content-Length"])
        fill(stop)
        if len(held) < stop:
            raise ValueError("a WARC record is shorter than its Content-Length")
        yield headers, bytes(held[end + 4:stop])
        del held[:stop]


def _inflated(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip file, which may have several members, chunk by chunk."""
    while data:
        member = zlib.decompressobj(31)
        while not member.eof:
            chunk = member.decompress(data, size)
            data = member.unconsumed_tail
            if chunk:
                yield chunk
            elif not data and not member.eof:
                raise ValueError("a gzip file ends early")
        data = member.unused_data


def _rows(batches: Iterator[pa.RecordBatch], with_payload: bool, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    types = [("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
             ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
             ("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.string())]
    schema, rows, held = pa.schema(types), [], 0
    for batch in batches:
        for content in batch.column(0):
            for headers, block in parse_records(_inflated(content.as_py())):
                payload = digest = size = None
                if headers["WARC-Type"] == "response":
                    payload = block[block.find(b"\r\n\r\n") + 4:]
                    digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                elif headers["WARC-Type"] == "revisit":
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = int(headers["X-Payload-Length"])
                rows.append((headers["WARC-Record-ID"], headers["WARC-Type"], headers.get("WARC-Concurrent-To"),
                             headers.get("WARC-Target-URI"), headers.get("WARC-Refers-To"), digest, size,
                             list(headers.items()), payload.decode() if with_payload and payload is not None else None))
                held += len(block) if with_payload else 200
                if held >= batch_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                                     schema=schema)
                    rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def read_records(spark: SparkSession, path: str, with_payload: bool = True, batch_bytes: int = 8 << 20) -> DataFrame:
    """One row per WARC record below ``path``.

    The digest and size of a response are computed from its payload; a revisit carries
    those of the response it repeats. Without payloads, only the facts about them are kept.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(lambda batches: _rows(batches, with_payload, batch_bytes), RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the request and metadata beside it.

    The parts meet on the identifier that WARC-Concurrent-To names. A response without a
    request or metadata record keeps NULL in its place.
    """
    names = [name for name in records.columns if name != "record_id"]
    whole = records.where("record_type in ('response', 'revisit')").select(
        F.col("record_id").alias("capture_id"), F.struct(*names).alias("response"))
    parts = (records.where("record_type in ('request', 'metadata')")
             .groupBy(F.col("concurrent_to").alias("capture_id"))
             .agg(*[F.first(F.when(F.col("record_type") == kind, F.struct("record_id", "target_uri", "fields")),
                            ignorenulls=True).alias(kind) for kind in ("request", "metadata")]))
    return whole.join(parts, "capture_id", "left")
