"""Web archives (WARC) with random access.

Spark writes each output file as one gzip stream, so no record can be read
without inflating all before it. The normaliser reads such files once, as a
stream, and writes every record as a gzip member of its own, next to an index
of where each begins. Any record can then be read with one seek.

Spark's text reader and writer move the bytes, with the blank lines that end
each WARC record as line separator. So archives may lie wherever Spark reads,
and a task never holds a whole file.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Generator, Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.tables import column_names, read_table, spread
from bandwise.operators.sizing import broadcast_if_small
from bandwise.session import fresh_shared_path

END = b"\r\n\r\n"
#: Payloads shorter than this are stored every time.
LEAST_REVISIT = 1000
#: Bytes of payloads that a task holds before it passes them on.
PORTION = 8 << 20


def page_records(pages: DataFrame, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """A WARC record per page, as text without its closing blank lines.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest id is a response and the others revisit it, so they hold
    only headers. A null payload is empty, a null address ``about:blank``.
    """
    rows = column_names(pages, {"id": "page_id", "url": "url", "body": "html"}).select(
        "id", F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", ""), F.lit("about:blank")).alias("url"),
        F.coalesce("body", F.lit("")).alias("body"))
    rows = rows.withColumns({"size": F.octet_length("body"), "digest": F.sha1("body")})
    copies = rows.where(F.col("size") >= least_revisit).groupBy("digest") \
        .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(broadcast_if_small(spread(copies)), "digest", "left").withColumn("again", F.coalesce(F.col("first") != F.col("id"),
                                                                                      F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END.decode()))
    block = F.concat(http, F.when(F.col("again"), "").otherwise(F.col("body")))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    lines = ["WARC/1.1", F.concat(F.lit("WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), name("id")), F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
             "Content-Type: application/http; msgtype=response",
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
             F.when(F.col("again"), F.concat(F.lit("WARC-Refers-To: "), name("first"))),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    head = F.concat_ws("\r\n", *[F.lit(line) if isinstance(line, str) else line for line in lines])
    return rows.select(F.concat(head, F.lit(END.decode()), block).alias("value"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records to gzip files, each one stream."""
    records.write.option("lineSep", END.decode()).option("compression", "gzip").text(folder)


def split_records(stretches: Iterator[bytes]) -> Generator[bytes, None, bytes]:
    """Whole records from the stretches between blank lines, by the length that each record states.

    A record cut off at the end of the input is not among them; the generator returns what there is of it.
    """
    buffer, needed = bytearray(), 0
    for stretch in stretches:
        buffer += stretch + END
        while True:
            if not needed:
                del buffer[: len(buffer) - len(buffer.lstrip(b"\r\n"))]
                head = buffer.find(END)
                if head < 0:
                    break
                length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", buffer[:head])
                needed = head + len(END) + (int(length[1]) if length else 0)
            if len(buffer) < needed:
                break
            yield bytes(buffer[:needed])
            del buffer[:needed]
            needed = 0
    return bytes(buffer)


def parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and what follows them."""
    head, _, rest = data.partition(END)
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def open_uri(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a URI or a local path."""
    return FileSystem.from_uri(uri) if re.match(r"[a-z0-9]+:/", uri) else (LocalFileSystem(), uri)


def page_number(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def _file_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bool]]:
    """Records of each file and whether they are whole: one cut off does not reach into the next file."""
    rows = (row for batch in batches for row in zip(
        batch["source"].to_pylist(), batch["value"].to_pylist(), strict=True))
    for _, own in groupby(rows, key=lambda row: row[0]):
        records = split_records(value or b"" for _, value in own)
        while True:
            try:
                yield next(records), True
            except StopIteration as end:
                if end.value:
                    yield end.value, False
                break


def _normalise(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_uri(folder)
        files.create_dir(base, recursive=True)
        context = TaskContext.get()
        # A repeated task writes a file of its own; the index names the one that counted.
        name = f"part-{context.partitionId():05d}-{context.taskAttemptId()}.warc.gz"
        offset, rows = 0, []
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            for data, whole in _file_records(batches):
                record = parse_headers(data)[0].get("warc-record-id")
                if not whole:
                    rows.append((None, None, len(data), record))
                    continue
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(data + END) + packer.flush()
                out.write(member)
                rows.append((f"{folder}/{name}", offset, len(member), record))
                offset += len(member)
                if len(rows) >= 10_000:
                    yield _index_rows(rows)
                    rows = []
        yield _index_rows(rows)
    return run


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      ["file", "offset", "length", "record"])


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite gzip archives so that each record is a member of its own; returns the index.

    The index is written to ``target/index``: ``file``, ``offset`` and ``length``
    of each member, and the ``record`` id. A record cut off at the end of its
    file is not rewritten: its row has no ``file``, and the length of what is left.
    """
    stretches = spark.read.option("lineSep", END.decode()).text(source) \
        .select(F.xxhash64("_metadata.file_path").alias("source"), F.col("value").cast("binary").alias("value"))
    stretches.mapInArrow(_normalise(f"{target}/records"), "file string, offset long, length long, record string") \
        .write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def _payload_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
        ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])


def _read(payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for path, offset, length in zip(*[batch[c].to_pylist() for c in ("file", "offset", "length")], strict=True):
                if path != name:
                    files, at = open_uri(path)
                    name, file = path, files.open_input_file(at)
                data = zlib.decompress(file.read_at(length, offset), 31)
                headers, block = parse_headers(data[: -len(END)])
                http, payload = parse_headers(block)
                again = headers.get("warc-type") == "revisit"
                digest = headers["warc-payload-digest"].removeprefix("sha1:") if again else hashlib.sha1(payload).hexdigest()
                kept = payload if payloads and not again else None
                rows.append((page_number(headers.get("warc-record-id")), headers.get("warc-target-uri"),
                             int(http["content-length"]) if again else len(payload), digest, headers.get("warc-type"),
                             page_number(headers.get("warc-refers-to")), kept))
                held += len(kept or b"")
                if held >= PORTION:
                    yield _payload_rows(rows)
                    rows, held = [], 0
            yield _payload_rows(rows)
    return run


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Page records at the places an index names, each read by itself.

    Revisits have no payload, nor has any record without ``payloads``.
    """
    return index.where("file is not null").select("file", "offset", "length").mapInArrow(
        _read(payloads), "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                         "refers_to long, payload binary")


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, make the archives seekable and list what they hold."""
    folder = fresh_shared_path(spark, "archives")
    write_archives(page_records(read_table(spark, data_dir, "pages")), f"{folder}/streams")
    index = normalise_archives(spark, f"{folder}/streams", f"{folder}/seekable")
    return read_records(index, payloads=False).drop("payload", "url")
