"""Converting legacy ARC web archives to WARC, and reading both.

An ARC file starts with a version block that names the fields of its header
lines: version 1 has five, version 2 ten. After each header line come as many
bytes as it declares, an HTTP response. The converter gives every record what
WARC asks for beyond that: an identifier, a type, an ISO timestamp and digests.
Of equal payloads one record keeps the body and the others refer to it.

Files are written through Spark's text writer, one record per row, so they can
go to any store that Spark writes to; bytes pass through it unchanged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a header line by the version in the file's first block.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}

MIN_REVISIT_BYTES = 1000
READ_BYTES = 1 << 20

HEADERS_END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_SCHEMA = "url string, ip string, date string, mime string, place string, http_headers binary, payload binary"
WARC_SCHEMA = (
    "record_id string, type string, url string, date string, payload_digest string, refers_to string,"
    " http_headers binary, payload binary"
)


class _Reader:
    """Reads delimited and counted bytes from a gzip-compressed or plain file held in memory."""

    def __init__(self, content: bytes):
        self._parts = self._inflate(content) if content[:2] == b"\x1f\x8b" else iter([content])
        self._ready, self._at = b"", 0

    @staticmethod
    def _inflate(content: bytes) -> Iterator[bytes]:
        member = zlib.decompressobj(31)
        for start in range(0, len(content), READ_BYTES):
            part = content[start : start + READ_BYTES]
            yield member.decompress(part)
            while member.unused_data:  # the file's next gzip member
                part, member = member.unused_data, zlib.decompressobj(31)
                yield member.decompress(part)

    def _more(self) -> bool:
        part = next(self._parts, None)
        if part is None:
            return False
        self._ready, self._at = self._ready[self._at :] + part, 0
        return True

    def until(self, end: bytes) -> bytes | None:
        """What comes before ``end``, which is skipped; None at the end of the file."""
        while (found := self._ready.find(end, self._at)) < 0:
            if not self._more():
                return None
        before, self._at = self._ready[self._at : found], found + len(end)
        return before

    def take(self, count: int) -> bytes:
        while len(self._ready) - self._at < count:
            if not self._more():
                raise ValueError(f"the archive ends inside a record of {count} bytes")
        self._at += count
        return self._ready[self._at - count : self._at]


def parse_arc(content: bytes) -> Iterator[dict]:
    """The records of an ARC file: header fields, HTTP headers and payload."""
    reader = _Reader(content)
    fields = None
    while (line := reader.until(b"\n")) is not None:
        if not line.strip():
            continue
        if fields is None:
            block = reader.take(int(line.split()[-1]))
            fields = ARC_FIELDS[block.split()[0]]
            continue
        record = dict(zip(fields, line.decode("utf-8", "replace").split(" ")))
        response = reader.take(int(record["length"]))
        headers, found, payload = response.partition(HEADERS_END)
        if not found or not headers.startswith(b"HTTP/"):  # other protocols have no headers
            headers, payload = b"", response
        yield {**record, "http_headers": headers, "payload": payload}


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of a WARC file, as ``warc_records`` makes them."""
    reader = _Reader(content)
    while (head := reader.until(HEADERS_END)) is not None:
        lines = head.decode("utf-8", "replace").strip().split("\r\n")
        named = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines[1:])}
        headers, _, payload = reader.take(int(named["content-length"])).partition(HEADERS_END)
        reader.take(len(HEADERS_END))
        yield {
            "record_id": named["warc-record-id"].strip("<>"),
            "type": named["warc-type"],
            "url": named["warc-target-uri"],
            "date": named["warc-date"],
            "payload_digest": named["warc-payload-digest"].removeprefix("sha1:"),
            "refers_to": named.get("warc-refers-to", "").strip("<>") or None,
            "http_headers": headers,
            "payload": payload,
        }


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.binary() if field.endswith("binary") else pa.string() for field in schema.split(", ")]

    def rows(records: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], t) for n, t in zip(names, types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records, size = [], 0
                for number, record in enumerate(parse(content.as_py())):
                    records.append({**record, "place": f"{path} {number}"})
                    size += len(record["payload"])
                    if size > READ_BYTES:
                        yield rows(records)
                        records, size = [], 0
                if records:
                    yield rows(records)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files in a folder: ``url``, ``ip``, ``date`` (14 digits), ``mime``, ``http_headers``, ``payload``.

    ``place`` is the file and the record's number in it, which tells repeated records apart.
    """
    return _read(spark, path, parse_arc, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in a folder."""
    return _read(spark, path, parse_warc, WARC_SCHEMA)


def write_archive(records: DataFrame, path: str, separator: str) -> None:
    """Write a binary column ``record`` to gzip files, one per partition, each record followed by ``separator``."""
    text = records.select(F.col("record").cast("string"))
    # A middle level: the default takes far longer for files that are little smaller.
    gzip = text.write.option("compression", "gzip").option("zlib.compress.level", "FOUR")
    gzip.option("lineSep", separator).text(path)


def _identifier(*parts: Column) -> Column:
    """A record identifier in UUID form from a digest of its parts, so that reruns agree."""
    digest = F.sha2(F.concat_ws("\n", *parts), 256)
    return F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "urn:uuid:$1-$2-8$3-8$4-$5")


def convert(arc: DataFrame, order: Column, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Give ``read_arc`` rows the fields of WARC records.

    Adds ``record_id``, ``type``, ``warc_date``, ``payload_digest`` (SHA-1) and
    ``refers_to``. Among equal payloads of ``min_revisit_bytes`` or more, the
    record with the largest ``order`` is the response and the others are
    revisits of it; with equal orders, the one with the largest record_id.
    Shorter payloads are all responses. A date that is not 14 digits becomes
    the start of 1970.
    """
    digest = F.sha1(F.col("payload"))
    headers = F.sha1(F.col("http_headers"))
    records = arc.withColumns(
        {
            "payload_digest": digest,
            "record_id": _identifier(F.col("place"), F.col("url"), F.col("date"), headers, digest),
            "_order": order,
            "warc_date": F.coalesce(
                F.date_format(F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                F.lit("1970-01-01T00:00:00Z"),
            ),
        }
    )
    shared = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max(F.struct("_order", "record_id")).alias("_first"), F.count("*").alias("_copies"))
        .where("_copies > 1")
        .select("payload_digest", F.col("_first.record_id").alias("refers_to"))
    )
    refers_to = F.when(F.col("refers_to") != F.col("record_id"), F.col("refers_to"))
    return (
        records.join(shared, "payload_digest", "left")
        .withColumn("refers_to", refers_to)
        .withColumn("type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
        .drop("_order")
    )


def warc_records(converted: DataFrame) -> DataFrame:
    """The bytes of each converted record, as column ``record``. Revisits carry the HTTP headers only."""
    body = F.when(F.col("type") == "response", F.col("payload")).otherwise(F.lit(b""))
    block = F.concat("http_headers", F.lit(HEADERS_END), body)
    lines = [
        F.lit("WARC/1.1"),
        F.format_string("WARC-Type: %s", "type"),
        F.format_string("WARC-Record-ID: <%s>", "record_id"),
        F.format_string("WARC-Date: %s", "warc_date"),
        F.format_string("WARC-Target-URI: %s", "url"),
        F.format_string("WARC-IP-Address: %s", "ip"),
        F.format_string("WARC-Payload-Digest: sha1:%s", "payload_digest"),
        F.when(F.col("refers_to").isNotNull(), F.format_string("WARC-Refers-To: <%s>", "refers_to")),
        F.when(F.col("refers_to").isNotNull(), F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.format_string("Content-Length: %d", F.length(block)),
    ]
    head = F.encode(F.concat_ws("\r\n", *lines), "UTF-8")
    return converted.select(F.concat(head, F.lit(HEADERS_END), block).alias("record"))


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: Column) -> DataFrame:
    """Convert a folder of ARC files to WARC files in a new folder, and read those back."""
    write_archive(warc_records(convert(read_arc(spark, arc_path), order)), warc_path, HEADERS_END.decode())
    return read_warc(spark, warc_path)


def with_originals(warc: DataFrame) -> DataFrame:
    """``read_warc`` rows without payloads, with ``payload_bytes`` of the full payload and the ``original`` record.

    ``original`` is the struct (http_headers, payload_bytes) of the response
    that a revisit refers to, and null for responses.
    """
    warc = warc.withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload")
    originals = warc.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.struct("http_headers", "payload_bytes").alias("original")
    )
    referred = warc.where("refers_to is not null").join(originals, "refers_to", "left")
    unreferred = warc.where("refers_to is null").withColumn("original", F.lit(None).cast(originals.schema["original"].dataType))
    return unreferred.unionByName(referred).withColumn(
        "payload_bytes", F.coalesce("original.payload_bytes", "payload_bytes")
    )
