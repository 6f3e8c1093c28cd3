"""Web pages as WARC archives with one gzip member per record, and their way back.

Archives that were compressed as one whole-file stream can only be read from the start.
``split_members`` inflates such a file once and writes every record as a gzip member of
its own, with an index of where each one starts, so a reader can fetch any record alone.

Tasks write under names of their own, and only the files of tasks that have ended well
are listed in the tables that these functions return. What a lost or repeated task has
left is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.llm.tables import stored
from tideflow.session import new_run_dir

CHUNK = 1 << 20
LEVEL = 4

_INDEX = "archive string, offset long, length long, record_id string, record_type string"
_RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_of(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record of an HTTP response; a revisit has its headers alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        # White space and control characters could end the header.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _header(stream) -> tuple[bytes, dict[str, str]]:
    """The next header block as it stands and its fields by lower-cased name; empty at the end."""
    lines = []
    while line := stream.readline():
        lines.append(line)
        if line == b"\r\n":
            if len(lines) > 1:
                break
            lines = []
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines[1:])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in fields}


def _new_archive(folder: str) -> tuple[str, pa.NativeFile]:
    """Name and stream of a new file in ``folder``."""
    name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
    store, path = fs.FileSystem.from_uri(name)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return name, store.open_output_stream(path, compression=None)


def _write_whole(folder: str, date: str, max_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        row = next(rows, None)
        while row is not None:
            (name, out), size = _new_archive(folder), 0
            with out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=LEVEL, mtime=0) as whole:
                while row is not None and size < max_bytes:
                    size += whole.write(record_of(row["page_id"], row["url"], row["payload"], row["refers_to"], row["revisit"], date))
                    row = next(rows, None)
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return run


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, date: str | None = None, max_bytes: int = 1 << 28) -> DataFrame:
    """Write every row of ``pages`` as a record of WARC files that are one gzip stream each.

    Of rows with equal html, the one with the smallest ``page_id`` is a response with the
    payload and the others are revisits that refer to it; payloads of fewer than
    ``min_revisit_bytes`` are always responses. A null html is an empty payload, a null url
    is left out of the record, and white space in urls is percent-encoded. Rows without an id are revisits if an equal row has one, and
    rows that repeat the id of a response are responses too. Columns other than page_id, url
    and html are ignored; an empty table gives no archive. Returns the paths, as
    ``archive``.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    copies = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1 AND refers_to IS NOT NULL").drop("n")
    rows = rows.join(stored(copies, "equal_pages"), "sha1", "left")
    revisit = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    rows = rows.select("page_id", "url", "payload", "refers_to", revisit.alias("revisit"))
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(_write_whole(new_run_dir(pages.sparkSession, "archives"), date, max_bytes), "archive string"), "archives")


def _split(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (name for batch in batches for name in batch.column("archive").to_pylist()):
            store, path = fs.FileSystem.from_uri(archive)
            (name, out), index, start = _new_archive(folder), [], 0
            with out, store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as whole:
                while (head := _header(whole))[0]:
                    text, fields = head
                    member = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                    out.write(member.compress(text))
                    left = int(fields["content-length"]) + 4
                    while left:
                        if not (chunk := whole.read(min(left, CHUNK))):
                            raise EOFError(f"{archive} ends within a record")
                        out.write(member.compress(chunk))
                        left -= len(chunk)
                    out.write(member.flush())
                    index.append((name, start, out.tell() - start, fields.get("warc-record-id"), fields.get("warc-type")))
                    start = out.tell()
                    if len(index) == 10_000:
                        yield _index_batch(index)
                        index = []
            yield _index_batch(index)

    return run


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64(), "record_id": pa.string(), "record_type": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def split_members(archives: DataFrame) -> DataFrame:
    """Rewrite gzipped WARC files so that every record is a gzip member of its own.

    ``archives`` lists the files, as ``archive``. Each is inflated once, a piece at a time,
    whatever its size, and may already have several members. Returns the index of the new
    files: archive, offset, length, record_id and record_type of every record.
    """
    target = new_run_dir(archives.sparkSession, "archive_members")
    # One file is one piece of work.
    files = archives.select("archive").repartition("archive")
    return stored(files.mapInArrow(_split(target), _INDEX), "archive_index")


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, archive = None, None
    for batch in batches:
        rows, size = [], 0
        for entry in batch.to_pylist():
            if entry["archive"] != name:
                name = entry["archive"]
                store, path = fs.FileSystem.from_uri(name)
                archive = store.open_input_file(path)
            archive.seek(entry["offset"])
            rows.append(_page_of(gzip.decompress(archive.read(entry["length"]))))
            size += len(rows[-1]["payload"] or b"")
            if size >= CHUNK << 4:
                yield _record_batch(rows)
                rows, size = [], 0
        yield _record_batch(rows)


def _page_of(record: bytes) -> dict:
    """Page columns of one inflated record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload": None if revisit else payload,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else _digest(payload),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To"))}


def _record_batch(rows: list[dict]) -> pa.RecordBatch:
    types = {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    return pa.RecordBatch.from_pylist(rows, pa.schema(types))


def read_archives(index: DataFrame) -> DataFrame:
    """The pages of all records in ``index``, each fetched from its own place in the archive.

    Returns page_id, url, payload (null for revisits), payload_bytes, payload_digest (SHA-1 in base 32, of the whole payload),
    record_type and refers_to, the id of the page that has a revisit's payload.
    """
    places = index.select("archive", "offset", "length").sortWithinPartitions("archive", "offset")
    return places.mapInArrow(_fetch, _RECORDS)


def archive_pages(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives, give every record its own gzip member and read the records back."""
    return read_archives(split_members(write_archives(pages, min_revisit_bytes)))
