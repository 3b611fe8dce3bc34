"""Web archives: reading legacy ARC files, converting their records to WARC, and writing and reading WARC files."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.storage import shuffle_files_removed, stored

#: Names of the fields of an ARC header line, by version of the file.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: A line by which reading goes on after a damaged record: URL, address, instant, other fields, length.
HEADER_LINE = re.compile(rb"^\S+ [0-9A-Fa-f.:]+ \d{14} [^\n]* \d+\r?$", re.MULTILINE)
GZIP = b"\x1f\x8b"
END = b"\r\n\r\n"


def _unpacked(content: bytes, strict: bool = True) -> bytes:
    """A file's bytes; gzip files may have one member or one for each record.

    A damaged member is an error. Unless ``strict``, a line that says so stands
    in place of what can't be read of it, and the next member follows.
    """
    parts, at = [], 0
    while content[at : at + 2] == GZIP:
        member, begin = zlib.decompressobj(31), at
        try:
            while not member.eof and at < len(content):
                # What a member leaves over is copied each time, so it gets little at once.
                piece = content[at : at + (1 << 14)]
                parts.append(member.decompress(piece))
                at += len(piece) - len(member.unused_data)
        except zlib.error:
            if strict:
                raise
            parts.append(b"\ndamaged gzip member at byte %d\n" % begin)
            following = content.find(GZIP, begin + 2)
            at = len(content) if following < 0 else following
    return b"".join([*parts, content[at:]])


def arc_records(data: bytes, strict: bool = True) -> Iterator[dict[str, bytes | int]]:
    """The records of an ARC file by its own version's header line, with the ``block`` of the declared length.

    The first record describes the file and names the version. A record is
    damaged if its header line has another number of fields or a length that
    isn't a number, or if its block is cut short or runs into another line.
    That is a ValueError. Unless ``strict``, such a record comes as its
    ``damaged`` header line and the byte ``at`` which it starts, and reading
    goes on at the next line that looks like a header.
    """
    fields, at = ARC_FIELDS[b"1"], 0
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        line_end = data.find(b"\n", at)
        line_end = len(data) if line_end < 0 else line_end
        values = data[at:line_end].rstrip(b"\r").split(b" ")
        about_file = values[0].startswith(b"filedesc://")
        length = int(values[-1]) if values[-1].isdigit() and len(values[-1]) < 19 else len(data)
        begin, end = line_end + 1, line_end + 1 + length
        whole = end <= len(data) and data[end : end + 1] in (b"", b"\n", b"\r")
        version = data[begin:end].split(b" ", 1)[0] if whole and about_file else None
        if not whole or (version not in ARC_FIELDS if about_file else len(values) != len(fields)):
            if strict:
                raise ValueError(f"damaged ARC record at byte {at}: {data[at : at + 80]!r}")
            yield {"damaged": data[at : min(line_end, at + 1000)], "at": at}
            following = HEADER_LINE.search(data, line_end)
            at = following.start() if following else len(data)
            continue
        at = end
        if about_file:
            fields = ARC_FIELDS[version]
        else:
            yield dict(zip(fields, values, strict=True)) | {"block": data[begin:end]}


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields (in lower case) and block of each record of a WARC file."""
    at = 0
    while at < len(data):
        head_end = data.index(END, at)
        lines = data[at:head_end].decode().split("\r\n")
        fields = {k.lower(): v.strip() for k, v in (line.split(":", 1) for line in lines[1:])}
        begin = head_end + len(END)
        at = begin + int(fields["content-length"])
        yield fields, data[begin:at]
        at += len(END)


def read_arc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """One row per record of the ARC files in a folder: url, ip, date, http_head, payload and the payload's digest.

    A damaged record is an error, or left to ``damaged_arc_records`` unless ``strict``.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record in arc_records(_unpacked(content.as_py(), strict), strict):
                    if "damaged" in record:
                        continue
                    head, blank, payload = record["block"].partition(END)
                    if not blank or not head.startswith(b"HTTP/"):
                        head, payload = b"", record["block"]
                    rows.append((record["url"].decode(errors="replace"), record["ip"].decode(), record["date"].decode(), head.decode(errors="replace"), payload, hashlib.sha256(payload).hexdigest()))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.binary() if i == 4 else pa.string()) for i, c in enumerate(zip(*rows, strict=True))],
                        ["url", "ip", "date", "http_head", "payload", "payload_digest"],
                    )

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parsed, "url string, ip string, date string, http_head string, payload binary, payload_digest string"
    )


def damaged_arc_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files in a folder that can't be read: file, the byte of the unpacked file, and header line."""

    def damaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                found = [r for r in arc_records(_unpacked(content.as_py(), strict=False), strict=False) if "damaged" in r]
                lines = [r["damaged"].decode(errors="replace") for r in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * len(found), pa.string()), pa.array([r["at"] for r in found], pa.int64()), pa.array(lines, pa.string())],
                    ["file", "at", "header"],
                )

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(damaged, "file string, at long, header string")


def _record_id(*parts: str) -> Column:
    """An identifier that the same record always gets, in the form of a name-based UUID."""
    digest = F.sha2(F.concat_ws(" ", *parts), 256)
    cut = lambda a, n: F.substring(digest, a, n)
    return F.concat(F.lit("urn:uuid:"), F.concat_ws("-", cut(1, 8), cut(9, 4), F.concat(F.lit("8"), cut(13, 3)), F.concat(F.lit("a"), cut(16, 3)), cut(19, 12)))


def to_warc(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """WARC records equivalent to rows of ``read_arc``, with a ``key`` that numbers them.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    smallest key is a response with the payload; the others revisit it and keep
    only their HTTP head. Identifiers follow from key, URL and date, so a second
    conversion gives the same.

    Returns record: the text of each record without the blank lines after it.
    """
    named = records.withColumn("record_id", _record_id("key", "url", "date")).withColumn("n_bytes", F.octet_length("payload"))
    first = named.filter(F.col("n_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min(F.struct("key", "record_id")).alias("first"), F.count("*").alias("n")
    ).filter("n > 1").drop("n")
    told = named.join(first, "payload_digest", "left").withColumn(
        "refers_to", F.when((F.col("n_bytes") >= least_bytes) & (F.col("first.key") != F.col("key")), F.col("first.record_id"))
    )
    revisit = F.col("refers_to").isNotNull()
    head = F.when(F.col("http_head") != "", F.concat("http_head", F.lit(END.decode()))).otherwise("")
    block = F.concat(head, F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    stamp = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    fields = [
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", stamp),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        line("Payload-Length", F.col("n_bytes").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")),
    ]
    return told.select(F.concat(F.concat_ws("\r\n", *fields), F.lit(END.decode()), block).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records of ``to_warc`` as gzip WARC files, one per partition."""
    with shuffle_files_removed(records.sparkSession):
        records.write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in a folder, with the full payload's size and digest also for revisits."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(_unpacked(content.as_py())):
                    head, blank, payload = block.partition(END)
                    if not blank or not head.startswith(b"HTTP/"):
                        head, payload = b"", block
                    revisit = fields["warc-type"] == "revisit"
                    digest = fields["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                    rows.append((
                        fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-date"), head.decode(),
                        fields["payload-length"] if revisit else str(len(payload)), digest, fields.get("warc-refers-to", "").strip("<>") or None,
                    ))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows, strict=True)], names)

    names = ["record_id", "record_type", "url", "date", "http_head", "payload_bytes", "payload_digest", "refers_to_id"]
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, ", ".join(f"{n} string" for n in names)).withColumn(
        "payload_bytes", F.col("payload_bytes").cast("long")
    )


def converted(spark: SparkSession, arc_path: str, warc_path: str, key_header: str, damaged_path: str | None = None) -> DataFrame:
    """Convert a folder of ARC files to WARC files and report what the new archives hold.

    Records are numbered by the HTTP header ``key_header`` of their pages. Null
    URLs and empty payloads are kept as they come; equal pages under different
    numbers are records of their own. Without records the report is empty.
    A damaged record stops the conversion, unless ``damaged_path`` names a new
    folder for the list of damaged records (JSON); then all others are converted.

    Returns key, payload_bytes, payload_digest, record_type and refers_to, the
    key of the response that a revisit stands for.
    """
    key = F.regexp_extract("http_head", rf"(?i)(?:^|\n){key_header}: *(\d+)", 1).cast("long").alias("key")
    if damaged_path:
        damaged_arc_records(spark, arc_path).write.json(damaged_path)
    write_warc(to_warc(read_arc(spark, arc_path, strict=not damaged_path).select("*", key)), warc_path)
    held = stored(read_warc(spark, warc_path).select("record_id", "record_type", "payload_bytes", "payload_digest", "refers_to_id", key), "warc-report")
    responses = held.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("key").alias("refers_to"))
    return held.join(responses, "refers_to_id", "left").select("key", "payload_bytes", "payload_digest", "record_type", "refers_to")
