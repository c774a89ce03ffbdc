"""Web archives (WARC 1.1): writing pages as records and reading them back.

Pages are written as HTTP responses with chunked transfer framing.  A long response is cut
into segments: the first record carries segment number 1, the rest are continuation records
naming the first as their origin.  Of pages with equal payloads one is written in full and
the others as revisits of it.

Archives are written and read through Spark's own text source with the record separator as
line separator, so they can lie in any store Spark reaches.  They are gzip-compressed, which
keeps a file in one task; records are parsed from the stream by their stated length, so
memory is bounded by the longest record and payloads may hold any bytes.  Segments are put
together by origin identifier, ordered by number and checked against the stated total.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.frames import look_up, stored

SEPARATOR = b"\r\n\r\n"
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Transfer-Encoding: chunked\r\n\r\n")

RECORD = ("type string, id string, refers_to string, origin string, segment int, total long, "
          "digest string, block binary")
_FIELDS = {"warc-type": "type", "warc-record-id": "id", "warc-refers-to": "refers_to",
           "warc-segment-origin-id": "origin", "warc-segment-number": "segment",
           "warc-segment-total-length": "total", "warc-payload-digest": "digest"}
_RECORD_SCHEMA = pa.schema([("type", pa.string()), ("id", pa.string()), ("refers_to", pa.string()),
                            ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()),
                            ("digest", pa.string()), ("block", pa.binary())])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def digests(payloads: pa.Array) -> pa.Array:
    return pa.array([None if p is None else payload_digest(p) for p in payloads.to_pylist()], pa.string())


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), CHUNK_BYTES):
        piece = payload[at:at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(piece), piece, b"\r\n"]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("chunk cut short")
        at = end + 2 + size + 2


def http_payload(message: bytes) -> bytes:
    """The body of an HTTP response, its transfer framing removed."""
    head, _, body = message.partition(SEPARATOR)
    framed = any(line.lower().replace(b" ", b"") == b"transfer-encoding:chunked" for line in head.split(b"\r\n"))
    return unchunked(body) if framed else body


def _record(fields: dict, block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                 written: str) -> list[bytes]:
    """The records of one page, each without the separator that follows it."""
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": written,
              "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        return [_record(fields | {"WARC-Type": "revisit", "WARC-Profile": REVISIT, "WARC-Refers-To": refers_to},
                        HTTP_HEAD)]
    message = HTTP_HEAD + chunked(payload)
    if len(message) <= SEGMENT_BYTES:
        return [_record(fields, message)]
    pieces = [message[at:at + SEGMENT_BYTES] for at in range(0, len(message), SEGMENT_BYTES)]
    out = [_record(fields | {"WARC-Segment-Number": 1}, pieces[0])]
    for number, piece in enumerate(pieces[1:], 2):
        out.append(_record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"{record_id[:-1]}:{number}>", "WARC-Date": written,
            "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(message) if number == len(pieces) else None}, piece))
    return out


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                  html: str = "html", min_revisit_bytes: int = 0) -> None:
    """Writes every page to gzip-compressed archives in ``folder``, which must not exist.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with the
    largest id is written in full (of rows repeated with that id, all).  A NULL payload is an
    empty one; a NULL id is the smallest."""
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages[html], F.lit("")).cast("binary")
    rows = pages.select(pages[page_id].alias("page_id"), pages[url].cast("string").alias("url"),
                        payload.alias("payload"), F.arrow_udf(digests, "string")(payload).alias("digest"))
    # Only ids and digests are grouped; pages join back to one row per payload.
    keep = rows.where(F.length("payload") >= min_revisit_bytes).groupBy(
        F.col("digest").alias("d")).agg(F.max("page_id").alias("kept"))
    name = lambda i: F.concat(F.lit("<urn:page:"), F.coalesce(i.cast("string"), F.lit("")), F.lit(":"), "digest", F.lit(">"))
    refers = F.when(F.col("d").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept")), name(F.col("kept")))
    is_long = F.length("payload") >= min_revisit_bytes

    def build(ids: pa.Array, urls: pa.Array, payloads: pa.Array, digest: pa.Array, refers_to: pa.Array) -> pa.Array:
        return pa.array([page_records(*row, written) for row in zip(
            ids.to_pylist(), urls.to_pylist(), payloads.to_pylist(), digest.to_pylist(), refers_to.to_pylist())],
            pa.list_(pa.binary()))

    records = rows.join(keep, (F.col("digest") == F.col("d")) & is_long, "left").select(F.explode(
        F.arrow_udf(build, "array<binary>")(name(F.col("page_id")), "url", "payload", "digest", refers)).alias("r"))
    records.select(F.col("r").cast("string")).write.option("lineSep", SEPARATOR.decode()).option(
        "compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder)


def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces of archive files between separators, in file order."""
    buffer, head, need = bytearray(), None, 0
    for batch in batches:
        rows = []
        for piece in batch.column(0).to_pylist():
            buffer += piece
            buffer += SEPARATOR
            while True:
                if head is None:
                    start = 0
                    while buffer[start:start + 1] in (b"\r", b"\n"):
                        start += 1
                    del buffer[:start]
                    end = buffer.find(SEPARATOR)
                    if end < 0:
                        break
                    if not buffer.startswith(b"WARC/"):
                        raise ValueError("no record starts here; archives must be gzip-compressed")
                    lines = bytes(buffer[:end]).decode("utf-8", "replace").split("\r\n")[1:]
                    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                    need = int(head["content-length"])
                    del buffer[:end + len(SEPARATOR)]
                if len(buffer) < need:
                    break
                row = {_FIELDS[k]: v for k, v in head.items() if k in _FIELDS}
                for number in ("segment", "total"):
                    row[number] = int(row[number]) if number in row else None
                rows.append(row | {"block": bytes(buffer[:need])})
                del buffer[:need]
                head = None
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
    if head is not None:
        raise ValueError("an archive ends within a record")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the gzip-compressed archives in ``folder``."""
    pieces = spark.read.option("lineSep", SEPARATOR.decode()).text(folder)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(parse_records, RECORD)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page: ``type`` (response or revisit), ``id``, ``refers_to``, ``digest`` as
    stated and ``payload``, which is NULL for a revisit and for a response of which segments
    are missing.  Only segmented responses are shuffled."""
    records = read_records(spark, folder)
    pages = records.where(F.col("type").isin("response", "revisit"))
    fields = ["type", "id", "refers_to", "digest"]
    whole = pages.where("segment is null").select(*fields, F.when(F.col("type") == "response", F.col("block")).alias("m"))
    # A page's segments are bounded by the page.
    parts = records.where("segment is not null").groupBy(F.coalesce("origin", "id").alias("id")).agg(
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("s"), F.max("total").alias("total"))

    def assemble(segments: pa.Array, totals: pa.Array) -> pa.Array:
        out = []
        for pieces, total in zip(segments.to_pylist(), totals.to_pylist()):
            message = b"".join(p["block"] for p in pieces)
            numbers = [p["segment"] for p in pieces]
            out.append(message if len(message) == total and numbers == list(range(1, len(pieces) + 1)) else None)
        return pa.array(out, pa.binary())

    joined = parts.select("id", F.arrow_udf(assemble, "binary")("s", "total").alias("m"))
    cut = pages.where("segment is not null").select(*fields).join(joined, "id").select(*fields, "m")
    body = F.arrow_udf(lambda m: pa.array([None if x is None else http_payload(x) for x in m.to_pylist()], pa.binary()),
                       "binary")
    return whole.unionByName(cut).select(
        "type", "id", "refers_to", F.regexp_replace("digest", "^sha1:", "").alias("digest"), body("m").alias("payload"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives in ``folder`` say of each page: ``page_id``, ``payload_bytes``,
    ``payload_digest`` (both of the payload read back; for a revisit that of the response it
    names), ``record_type`` and ``refers_to``, the id of that response's page."""
    number = lambda c: F.split(c, ":")[2].try_cast("bigint")
    digest = F.arrow_udf(digests, "string")
    rows = read_payloads(spark, folder).select(
        "type", "id", "refers_to", F.length("payload").cast("long").alias("n"), digest("payload").alias("found"))
    rows = stored(rows, "archived-pages")  # read several times below
    whole, revisits = rows.where("refers_to IS NULL"), rows.where("refers_to IS NOT NULL")
    uses = revisits.groupBy("refers_to").agg(F.count(F.lit(1)).alias("uses"))
    full = whole.groupBy(F.col("id").alias("refers_to")).agg(
        F.max("n").alias("full_n"), F.max("found").alias("full_found")).join(uses, "refers_to")
    # One page may be what half of all others refer to.
    found = look_up(revisits, full, "refers_to", "uses", revisits.count())
    return found.unionByName(whole, allowMissingColumns=True).select(
        number("id").alias("page_id"), F.coalesce("n", "full_n").alias("payload_bytes"),
        F.coalesce("found", "full_found").alias("payload_digest"), F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"))
