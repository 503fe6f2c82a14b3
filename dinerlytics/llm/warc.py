"""Web pages in WARC archives, written and read by Spark's text format.

Records end with two line breaks, so the text writer with that separator makes
a valid archive, on any storage that Spark reaches. Archives are compressed with
gzip: one task reads a file from its start, which alone makes it certain where
records begin. Long records lie in segments that are put together again.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import urllib.parse
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerlytics.llm.words import in_slices
from dinerlytics.session import new_run_dir

END = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SLICES = 64  # that the copies of a payload are dealt to

RECORDS = "record_id string, record_type string, refers_to string, target_uri string, digest string, origin string, segment int, total long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _lines(first: str, fields: Iterable[tuple[str, object]]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields if value is not None)]).encode()


def _chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in the chunks of HTTP's transfer encoding."""
    chunks = (payload[at : at + size] for at in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks) + b"0\r\n\r\n"


def page_records(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page without their last two line breaks: a revisit, or a response in one or more segments."""
    http = [("Content-Type", "text/html; charset=utf-8")]
    # Only line breaks and spaces could break a header line; other characters stay readable.
    target = url and "".join(urllib.parse.quote(c) if c <= " " else c for c in url)
    common = [("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    kind = ("Content-Type", "application/http; msgtype=response")
    if refers_to:
        block = _lines("HTTP/1.1 200 OK", [*http, ("Content-Length", len(payload))]) + END
        fields = [("WARC-Type", "revisit"), *common, ("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", IDENTICAL), kind, ("Content-Length", len(block))]
        yield _lines("WARC/1.1", fields) + END + block
        return
    block = _lines("HTTP/1.1 200 OK", [*http, ("Transfer-Encoding", "chunked")]) + END + _chunked(payload, chunk_bytes)
    starts = range(0, len(block), segment_bytes)
    for number, at in enumerate(starts, 1):
        part = block[at : at + segment_bytes]
        if number == 1:
            fields = [("WARC-Type", "response"), *common, kind, ("WARC-Segment-Number", 1 if len(starts) > 1 else None)]
        else:
            fields = [
                ("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{record_id}:{number}>"), ("WARC-Date", date), ("WARC-Segment-Origin-ID", f"<{record_id}>"),
                ("WARC-Segment-Number", number), ("WARC-Segment-Total-Length", len(block) if number == len(starts) else None),
            ]
        yield _lines("WARC/1.1", [*fields, ("Content-Length", len(part))]) + END + part


def write_archives(pages: DataFrame, folder: str, least_copied: int = 0, segment_bytes: int = 8192, chunk_bytes: int = 4096) -> None:
    """Writes a record for every row of ``pages`` (page_id, url, html) to gzip archives in the new folder ``folder``.

    The payload is the html in UTF-8; null counts as empty. Of rows with equal
    payloads of at least ``least_copied`` bytes, the one with the largest page_id
    is written whole and the others refer to it; rows that share that page_id are
    all written whole. A row without page_id is written whole and never referred to.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"same": F.unhex(F.sha1(F.col("html").cast("binary"))), "slice": F.pmod(F.hash("page_id"), F.lit(SLICES))})
    # A payload with very many copies is no hot key: its rows join slice by slice.
    last = rows.groupBy("same", "slice").agg(F.max("page_id").alias("last"))
    last = last.groupBy("same").agg(F.max("last").alias("last"), F.collect_list("slice").alias("slices")).select("same", "last", F.explode("slices").alias("slice"))
    joined = rows.join(last, ["same", "slice"]).select("page_id", "url", F.col("html").cast("binary"), "last")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = []
            for page_id, url, payload, last_id in zip(*(column.to_pylist() for column in batch.columns)):
                name = lambda i: f"urn:page:{'' if i is None else i}:{payload_digest(payload)}"
                refers_to = name(last_id) if page_id is not None and page_id != last_id and len(payload) >= least_copied else None
                found += page_records(name(page_id), url, payload, refers_to, date, segment_bytes, chunk_bytes)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    written = joined.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    written.write.option("lineSep", END.decode()).option("compression", "gzip").text(folder)


def split_records(pieces: Iterable[tuple[str, int, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record; ``pieces`` are (file, place in it, bytes up to two line breaks) in order.

    A block may hold such line breaks, so its length decides where it ends. What
    a damaged file lacks at its end is missing from its last block.
    """
    current, data, fields = None, bytearray(), None
    for file, start, piece in pieces:
        if start:
            raise ValueError(f"{file} is read in parts; archives have to be compressed with gzip")
        if file != current:
            if fields:
                yield fields, bytes(data)
            current, data, fields = file, bytearray(), None
        data += piece + END
        while True:
            if fields is None:
                end = data.find(END)
                if end < 0:
                    break
                lines = data[:end].decode(errors="replace").strip().split("\r\n")
                if not lines[0].startswith("WARC/"):
                    raise ValueError(f"{file} is no WARC archive: {lines[0][:80]!r} stands where a record should begin")
                fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
                del data[: end + len(END)]
            length = int(fields["content-length"])
            if len(data) < length + len(END):
                break
            yield fields, bytes(data[:length])
            del data[: length + len(END)]
            fields = None
    if fields:
        yield fields, bytes(data)


def decode_response(block: bytes) -> tuple[bytes, int | None, bool]:
    """(payload, the length that the HTTP header states, whether all chunks are there) of an HTTP response."""
    head, _, body = block.partition(END)
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])}
    if fields.get("transfer-encoding", "").lower() != "chunked":
        stated = fields.get("content-length", "")
        return body, int(stated) if stated.isdigit() else None, True
    chunks, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if not size:
            return b"".join(chunks), None, True
        chunks.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(chunks), None, False


def _read_records(spark: SparkSession, folder: str, segmented: bool) -> DataFrame:
    """Records that are whole, or those in segments, with their blocks."""
    pieces = spark.read.option("lineSep", END.decode()).text(folder)
    pieces = pieces.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    names = [field.split()[0] for field in (RECORDS + ", block binary").split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        bare = lambda value: value and value.strip("<>")
        table = lambda: pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)
        kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        for fields, block in split_records(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            number, total = (int(fields[name]) if name in fields else None for name in ("warc-segment-number", "warc-segment-total-length"))
            if (number is not None) != segmented:
                continue
            record_id = bare(fields.get("warc-record-id"))
            whole = number is not None or len(block) >= int(fields["content-length"])
            rows.append((
                record_id, fields.get("warc-type"), bare(fields.get("warc-refers-to")), fields.get("warc-target-uri"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                bare(fields.get("warc-segment-origin-id")) or record_id, number, total if whole else -1, block,
            ))
            held += len(block)
            if held > 4_000_000:
                yield table()
                rows, held = [], 0
        if rows:
            yield table()

    return pieces.mapInArrow(parse, RECORDS + ", block binary")


def join_segments(segments: DataFrame) -> DataFrame:
    """One row for each record in segments, with the blocks in order.

    Records written more than once stay apart. total is -1 unless the segments
    are numbered without a gap and have the length that the last one states.
    """
    copies = Window.partitionBy("origin", "segment").orderBy("block")
    records = segments.withColumn("copy", F.row_number().over(copies)).groupBy("origin", "copy").agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total").alias("stated"),
        F.max(F.when(F.col("segment") == 1, F.struct("record_id", "record_type", "refers_to", "target_uri", "digest"))).alias("first"),
    )
    blocks = F.transform("parts", lambda part: part["block"])
    length = F.aggregate(blocks, F.lit(0).cast("long"), lambda total, block: total + F.octet_length(block))
    complete = (length == F.col("stated")) & (F.element_at("parts", -1)["segment"] == F.size("parts"))
    return records.select("first.*", F.when(complete, length).otherwise(-1).alias("total"), blocks.alias("blocks"))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """A row for every response and revisit in the gzip archives of ``folder``.

    Returns record_id, record_type, refers_to and target_uri as written,
    payload (null for revisits, and left out unless ``payloads``), payload_bytes
    and payload_digest of the full payload, and intact: false if segments, chunks or
    bytes are missing or the payload doesn't have the digest that its header states.
    Other kinds of records are skipped.
    """
    whole = _read_records(spark, folder, False).where("record_type IN ('response', 'revisit')")
    whole = whole.select("record_id", "record_type", "refers_to", "target_uri", "digest", "total", F.array("block").alias("blocks"))
    records = whole.unionByName(join_segments(_read_records(spark, folder, True)))
    out = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string, intact boolean"
    out += ", payload binary" * payloads

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns = {name: batch[name].to_pylist() for name in ("record_type", "digest", "total", "blocks")}
            rows = []
            for kind, stated, total, blocks in zip(*columns.values()):
                payload, length, complete = decode_response(b"".join(blocks))
                if kind == "revisit":
                    rows.append((length, stated, total != -1, None))
                else:
                    digest = payload_digest(payload)
                    rows.append((len(payload), digest, complete and total != -1 and stated in (None, digest), payload))
            found = [pa.array(column, type_) for column, type_ in zip(zip(*rows), (pa.int64(), pa.string(), pa.bool_(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], *found[: 3 + payloads]], [field.split()[0] for field in out.split(", ")])

    return records.mapInArrow(decode, out)


def run_warc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every page as its record in the archives tells it, after writing them all and reading them back."""
    folder = out_dir or new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    page = lambda record: F.split_part(record, F.lit(":"), F.lit(3)).try_cast("long")
    return read_archives(spark, folder, payloads=False).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to")
    )
