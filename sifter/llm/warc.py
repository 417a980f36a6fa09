"""WARC archives: writing with revisits and segments, reading with reassembly.

A page becomes an HTTP response in chunked transfer framing. A response longer
than a segment is cut into a first record and continuations, which can lie
anywhere in the archive: reading groups them by the record they continue,
orders them by segment number, checks the total length and takes the framing
off. Payloads that another record has are written as revisits without body.
Each page row has a record id of its own; the page's id is the field ``Page-ID``.

Records are written and read by Spark, one archive file per partition, each a
gzip stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.stored import stored

_END = b"\r\n\r\n"
_CHUNK = 16 << 10
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + _END
_PART = "number int, total long, block binary"
_HEAD = "record_id string, kind string, url string, refers_to string, digest string, page_id string"
_RECORD = f"{_HEAD}, origin string, {_PART}"


def framed(payload: bytes, chunk: int = _CHUNK) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(p), p) for p in (payload[i:i + chunk] for i in range(0, len(payload), chunk))]
    return b"".join(parts) + b"0\r\n\r\n"


def unframed(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        if len(parts[-1]) != size or body[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("a chunk ends early")
        at = line + 4 + size


def _record(kind: str, fields: dict[str, str | int | None], block: bytes) -> bytes:
    head = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items() if v is not None),
            f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(head).encode() + _END + block


def _one_line(text: str | None) -> str | None:
    return None if text is None else text.replace("\r", "%0D").replace("\n", "%0A")


def records(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """``record``: the bytes of each WARC record, for ``id``, ``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``."""

    def write(key: str, page: str | None, url: str | None, payload: bytes, digest: str, refers: str | None) -> Iterator[bytes]:
        fields = {"WARC-Record-ID": f"<{key}>", "WARC-Target-URI": _one_line(url), "WARC-Payload-Digest": f"sha256:{digest}",
                  "Page-ID": None if page is None else quote(page)}
        if refers is not None:
            profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            yield _record("revisit", fields | {"WARC-Refers-To": f"<{refers}>", "WARC-Profile": profile}, b"")
            return
        block = _HTTP + framed(payload)
        if len(block) <= segment_bytes:
            yield _record("response", fields, block)
            return
        for number, start in enumerate(range(0, len(block), segment_bytes), 1):
            own = {"WARC-Segment-Number": number}
            if number > 1:
                own |= {"WARC-Record-ID": f"<{key};{number}>", "WARC-Segment-Origin-ID": f"<{key}>"}
            if start + segment_bytes >= len(block):
                own["WARC-Segment-Total-Length"] = len(block)
            yield _record("response" if number == 1 else "continuation", (fields if number == 1 else {}) | own,
                          block[start:start + segment_bytes])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield pa.RecordBatch.from_arrays([pa.array(write(*(v.as_py() for v in row)), pa.binary())], ["record"])

    return rows.select("id", "page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "record binary")


def write_archive(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str,
                  least_revisit_bytes: int = 100, segment_bytes: int = 64 << 10, records_per_file: int = 20_000) -> None:
    """Write one record per row of ``pages`` below ``path``, which must not exist yet.

    Of pages with equal payloads of at least ``least_revisit_bytes``, one with
    the smallest id holds the payload and the others refer to it. Texts are
    stored as UTF-8; a null payload is empty. Ids may be null or repeated.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    # Record ids are random, so they are stored before rows refer to each other.
    rows = stored(pages.select(
        F.expr("concat('urn:uuid:', uuid())").alias("id"), F.col(id_col).alias("key"), F.col(url_col).cast("string").alias("url"),
        payload.alias("payload"), F.length(payload).alias("n"), F.sha2(payload, 256).alias("digest")), "archive-rows")
    marks = rows.where(F.col("n") >= least_revisit_bytes).select("id", "key", "digest")
    first = marks.groupBy("digest").agg(F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "id"))["id"].alias("refers_to"),
                                        F.count("*").alias("times")).where("times > 1")
    again = marks.join(first, "digest").where("id != refers_to").select("id", "refers_to")
    told = rows.join(again, "id", "left").withColumn("page_id", F.col("key").cast("string"))
    # The text writer stores the bytes of a string as they are, and ends each record as WARC asks.
    records(told, segment_bytes).select(F.col("record").cast("string")).write \
        .option("lineSep", _END.decode()).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def _unzipped(data: bytes) -> Iterator[bytes]:
    """Decompressed pieces of one or many gzip members."""
    while data:
        stream = zlib.decompressobj(31)
        yield stream.decompress(data, 1 << 20)
        while stream.unconsumed_tail:
            yield stream.decompress(stream.unconsumed_tail, 1 << 20)
        yield stream.flush()
        data = stream.unused_data


def parsed(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    pieces, have, at = iter(pieces), bytearray(), 0

    def need(n: int) -> bool:
        nonlocal have, at
        while len(have) - at < n:
            more = next(pieces, None)
            if more is None:
                return False
            if at:
                del have[:at]
                at = 0
            have += more
        return True

    while True:
        while need(2) and have[at:at + 2] == b"\r\n":
            at += 2
        if not need(1):
            return
        while (end := have.find(_END, at)) < 0:
            if not need(len(have) - at + 1):
                raise ValueError("the archive ends within a record's header")
        lines = have[at:end].decode().split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = int(fields["content-length"])
        at = end + 4
        if not need(size):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(have[at:at + size])
        at += size


def _raw_records(spark: SparkSession, path: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bare = lambda v: v.strip("<>") if v else None
        for batch in batches:
            for file in batch.column(0):
                rows, size = [], 0
                for f, block in parsed(_unzipped(file.as_py())):
                    number, total = f.get("warc-segment-number"), f.get("warc-segment-total-length")
                    rows.append((bare(f.get("warc-record-id")), f["warc-type"], f.get("warc-target-uri"), bare(f.get("warc-refers-to")),
                                 (f.get("warc-payload-digest") or "").rpartition(":")[2] or None,
                                 unquote(f["page-id"]) if "page-id" in f else None, bare(f.get("warc-segment-origin-id")),
                                 int(number) if number else None, int(total) if total else None, block))
                    size += len(block)
                    if size > 4 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    kinds = [pa.string()] * 7 + [pa.int32(), pa.int64(), pa.binary()]
    names = ["record_id", "kind", "url", "refers_to", "digest", "page_id", "origin", "number", "total", "block"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content").mapInArrow(run, _RECORD)


def _opened(blocks: DataFrame) -> DataFrame:
    """Replace ``block``, an HTTP response, by its ``payload``."""
    def payload(block: bytes | None) -> bytes | None:
        if not block:
            return None
        head, _, body = block.partition(_END)
        return unframed(body) if b"transfer-encoding: chunked" in head.lower() else body

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = pa.array([payload(b.as_py()) for b in batch.column(6)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], opened], [*batch.schema.names[:6], "payload"])

    return blocks.select("record_id", "kind", "url", "refers_to", "digest", "page_id", "block") \
        .mapInArrow(run, f"{_HEAD}, payload binary")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``, segments put together.

    Returns ``record_id``, ``kind``, ``url``, ``refers_to``, ``digest`` (as the
    record states it), ``page_id`` (null if the page has none) and ``payload``
    (null for a revisit). Fails if segments
    are missing or their length is not the stated total.
    """
    found = _raw_records(spark, path)
    whole = found.where("number IS NULL")
    parts = found.where("number IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in ("kind", "url", "refers_to", "digest", "page_id")],
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"))
    block = F.aggregate("parts", F.lit(b""), lambda have, p: F.concat(have, p["block"]))
    complete = (F.length("block") == F.col("total")) & (F.element_at("parts", -1)["number"] == F.size("parts"))
    joined = parts.withColumn("block", block).withColumn("block", F.when(F.coalesce(complete, F.lit(False)), F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("Incomplete segments of "), "record_id")).cast("binary")))
    return _opened(whole).unionByName(_opened(joined))
