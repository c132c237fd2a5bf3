"""Legacy ARC archives converted to WARC, and WARC archives read back.

An ARC file opens with a version block that names the fields of its record lines:
five in version 1, ten in version 2. Each record is such a line, whose last field is
the length of the block that follows. A WARC record needs more than that, so its
identifier, date, type and digests are derived from what the ARC record has.

Archives are read whole, a file to a row, so a file should fit in a task's memory
(2 GB at most). Both kinds may be compressed with gzip, as one stream or by record.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema


# Payloads shorter than this are stored again rather than referred to.
LEAST_REVISITED = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Rows leave a task in batches of about this many bytes.
_BATCH_BYTES = 8 << 20
# A gzip member of no bytes: Spark's text writer puts it between records.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")

ARC_FIELDS = {
    "1": ("url", "ip", "archived", "content_type", "length"),
    "2": (
        "url",
        "ip",
        "archived",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
_ARC_ROW = pa.schema(
    [
        ("file", pa.string()),
        ("position", pa.int64()),
        *((n, pa.string()) for n in ("version", "url", "ip", "archived", "content_type")),
        ("block", pa.binary()),
    ]
)
_WARC_ROW = pa.schema(
    [("file", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())]
)


def parse_arc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an ARC stream, its version block included.

    Raises ValueError where a record line doesn't fit the version's fields or a block is
    shorter than declared.
    """
    version, position = "", 0
    while line := stream.readline():
        start, position = position, position + len(line)
        if not line.strip(b"\r\n"):
            continue  # between records
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not version:  # the version block declares its own version in its first line
            length = int(text.rpartition(" ")[2])
            block = stream.read(length)
            version = block.split(b" ", 1)[0].decode("ascii", "replace")
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
        # addresses may hold spaces, the other fields don't
        fields = text.rsplit(" ", len(ARC_FIELDS[version]) - 1)
        if len(fields) < len(ARC_FIELDS[version]) or not fields[-1].isdigit():
            raise ValueError(f"not a version {version} record line at byte {start}: {text[:200]!r}")
        record = dict(zip(ARC_FIELDS[version], fields))
        length = int(record["length"])
        if start:
            block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"block cut short at byte {start}: {len(block)} of {length} bytes")
        position += length
        names = ("url", "ip", "archived", "content_type")
        yield {"position": start, "version": version, "block": block} | {n: record[n] for n in names}


def parse_warc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of a WARC stream: named fields in lower case, and the block."""
    while line := stream.readline():
        if not line.strip(b"\r\n"):
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        headers = {}
        while (line := stream.readline()).strip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"block cut short: {len(block)} of {length} bytes")
        yield {"headers": list(headers.items()), "block": block}


def _read(
    spark: SparkSession,
    path: str,
    parse: Callable[[io.BufferedIOBase], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                if content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b":
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
                rows, size = [], 0
                for record in parse(stream):
                    rows.append(record | {"file": name.rpartition("/")[2]})
                    size += len(record["block"])
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, from_arrow_schema(schema))


def _http_parts(block: Column) -> tuple[Column, Column]:
    """HTTP headers (with the empty line) and payload of a block; other blocks are all payload."""

    def empty_line(part: Column) -> Column:
        # one character a byte, so places in the text are places in the block
        return F.nullif(F.locate("\r\n\r\n", F.decode(part, "ISO-8859-1")), F.lit(0))

    # headers are short as a rule; the whole block is searched only if its start has no end of them
    found = F.coalesce(empty_line(F.substring(block, 1, 1 << 12)), empty_line(block))
    http = F.substring(block, 1, 5) == F.lit(b"HTTP/")
    end = F.coalesce(F.when(http, found + 3), F.lit(0))
    return F.substring(block, F.lit(1), end), F.substring(block, end + 1, F.length(block))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files in a folder, without their version blocks.

    Returns ``file``, ``position`` (of the record line, in bytes of the uncompressed
    file), ``version``, ``url``, ``ip``, ``archived`` (14 digits), ``content_type``,
    ``http_headers`` and ``payload`` (the block after them).
    """
    http_headers, payload = _http_parts(F.col("block"))
    return (
        _read(spark, path, parse_arc, _ARC_ROW)
        .where("position > 0")
        .withColumns({"http_headers": http_headers, "payload": payload})
        .drop("block")
    )


def _described(records: DataFrame) -> DataFrame:
    """ARC records with the identifier, date, type and digest that WARC wants."""
    place = F.md5(F.concat_ws("|", "file", F.col("position").cast("string")))
    uuid = F.regexp_replace(place, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    date = F.regexp_replace(
        F.rpad("archived", 14, "0"), r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z"
    )
    return records.withColumns(
        {
            "record_id": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")),
            "date": date,
            "kind": F.when(F.length("http_headers") > 0, "response").otherwise("resource"),
            "digest": F.sha2("payload", 256),
            "size": F.length("payload"),
        }
    )


def convert(records: DataFrame, order: Column) -> DataFrame:
    """WARC records for ARC records (see :func:`read_arc`): one ``record`` (binary) each.

    Of HTTP responses with equal payloads of at least ``LEAST_REVISITED`` bytes, the first
    by ``order`` keeps the payload and the others become revisits that refer to it.
    """
    described = _described(records)
    firsts = (
        described.where((F.col("kind") == "response") & (F.col("size") >= LEAST_REVISITED))
        .groupBy("digest")
        .agg(
            F.min(F.struct(order.alias("order"), "record_id", "url", "date")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where("copies > 1")
        .select("digest", "first")
    )
    revisit = F.coalesce(
        (F.col("first.record_id") != F.col("record_id")) & (F.col("kind") == "response"), F.lit(False)
    )
    block = F.when(revisit, F.col("http_headers")).otherwise(F.concat("http_headers", "payload"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.col(value) if isinstance(value, str) else value, F.lit("\r\n"))

    referring = F.concat(
        line("WARC-Profile", F.lit(REVISIT_PROFILE)),
        line("WARC-Refers-To", "first.record_id"),
        line("WARC-Refers-To-Target-URI", "first.url"),
        line("WARC-Refers-To-Date", "first.date"),
    )
    http = F.col("kind") == "response"
    headers = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("kind"))),
        line("WARC-Record-ID", "record_id"),
        line("WARC-Date", "date"),
        line("WARC-Target-URI", "url"),
        line("WARC-IP-Address", "ip"),
        F.when(revisit, referring).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("X-Payload-Length", F.col("size").cast("string")),  # revisits don't show it
        line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        line(
            "Content-Type",
            F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type")),
        ),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    return described.join(firsts, "digest", "left").select(
        F.concat(headers.cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record")
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC ``record``s into files, each record a gzip member of its own.

    Spark's text writer puts the records down as they are, with an empty gzip member
    between them, which readers skip.
    """

    @F.arrow_udf("binary")
    def compressed(blocks: pa.Array) -> pa.Array:
        return pa.array([gzip.compress(b.as_py(), 5, mtime=0) for b in blocks], pa.binary())

    records.select(compressed("record").cast("string").alias("value")).write.option(
        "encoding", "ISO-8859-1"
    ).option("lineSep", _EMPTY_MEMBER).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in a folder.

    Returns ``file``, ``headers`` (by lower-case name), ``http_headers`` and ``payload``;
    a revisit's payload is empty.
    """
    http_headers, payload = _http_parts(F.col("block"))
    return (
        _read(spark, path, parse_warc, _WARC_ROW)
        .withColumns({"http_headers": http_headers, "payload": payload})
        .drop("block")
    )


def payload_index(records: DataFrame) -> DataFrame:
    """What each WARC record (see :func:`read_warc`) holds or refers to.

    Returns ``record_id``, ``http_headers``, ``record_type``, ``refers_to_id``, and
    ``payload_bytes`` and ``payload_digest`` of the full payload: computed from the
    payload, or for revisits as the record states them.
    """
    header = F.col("headers")
    revisit = header["warc-type"] == "revisit"
    return records.select(
        header["warc-record-id"].alias("record_id"),
        F.decode("http_headers", "UTF-8").alias("http_headers"),
        header["warc-type"].alias("record_type"),
        header["warc-refers-to"].alias("refers_to_id"),
        F.when(revisit, header["x-payload-length"].cast("long"))
        .otherwise(F.length("payload").cast("long"))
        .alias("payload_bytes"),
        F.when(revisit, F.substring_index(header["warc-payload-digest"], ":", -1))
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
    )
