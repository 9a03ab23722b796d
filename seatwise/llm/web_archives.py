"""Writes pages to WARC archives with an index, and reads selected records by byte range.

Every record is a gzip member of its own, so it can be read without the rest of its
archive.  The index has a row for each record: archive, offset, length, URL and
payload digest.  Reads sort the selected index rows by place and fetch neighbouring
records with one request.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import saved

#: An archive is closed once it holds this many bytes, and one read asks for at most about as many as READ_BYTES.
ARCHIVE_BYTES, READ_BYTES, GAP_BYTES = 1 << 28, 4 << 20, 1 << 14
#: A task reads about this many bytes of archives.
TASK_BYTES = 16 << 20
INDEX = ("page_id bigint, url string, archive string, offset bigint, length bigint, payload_bytes bigint, "
         "payload_digest string, record_type string, refers_to bigint")
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _record(page_id: int, url: str | None, digest: str, refers_to: int | None, size: int, payload: bytes, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, so the size of its payload too, but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of one record."""
    head, rest = record.split(b"\r\n\r\n", 1)
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    warc = {name.lower(): value for name, value in warc.items()}
    block = rest[: int(warc["content-length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return warc, {name.lower(): value for name, value in fields.items()}, payload


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root)
        name, out, at = "", None, 0
        try:
            for batch in batches:
                places = []
                for page_id, url, digest, refers_to, size, payload in zip(
                    *(column.to_pylist() for column in batch.columns), strict=True
                ):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        # A new name for each attempt: what a lost task leaves is never in the index.
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    member = packer.compress(_record(page_id, url, digest, refers_to, size, payload or b"", date)) + packer.flush()
                    out.write(member)
                    places.append((name, at, len(member)))
                    at += len(member)
                names, offsets, lengths = zip(*places, strict=True) if places else ((), (), ())
                kinds = pa.array(["response" if r is None else "revisit" for r in batch.column(3).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(offsets, pa.int64()),
                     pa.array(lengths, pa.int64()), batch.column(4), batch.column(2), kinds, batch.column(3)],
                    names=[field.split()[0] for field in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    return write


def write_archives(pages: DataFrame, folder: str, *, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record for every row of ``pages(page_id, url, html)`` and return the index.

    ``folder`` must be open to every executor.  The payload is the UTF-8 ``html``, empty
    if null.  Of records with equal payloads of ``least_bytes`` or more, the one with the
    smallest page_id is a response and the others revisit it; shorter payloads are always
    written.  Rows with a null page_id are left out; a repeated row is written again.
    """
    full = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url",
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).where("page_id is not null").withColumn("digest", F.sha2("payload", 256))
    sizes = saved(full.select("page_id", "digest", F.octet_length("payload").cast("bigint").alias("size")).distinct())
    long = sizes.where(F.col("size") >= least_bytes)
    originals = saved(long.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1"))
    decided = sizes.join(originals, "digest", "left").select(
        "page_id", "digest", "size",
        F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"))
    rows = full.join(decided, ["page_id", "digest"]).select(
        "page_id", "url", "digest", "refers_to", "size", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
    return saved(rows.mapInArrow(_write(folder, date), INDEX))


def _read(folder: str):
    def fetched(batch: pa.RecordBatch, store: fs.FileSystem, root: str) -> Iterator[bytes]:
        names, offsets, lengths = (batch.column(i).to_pylist() for i in range(3))
        first = 0
        while first < len(names):
            last, end = first, offsets[first] + lengths[first]
            while (last + 1 < len(names) and names[last + 1] == names[first] and offsets[last + 1] - end <= GAP_BYTES
                   and offsets[last + 1] + lengths[last + 1] - offsets[first] <= READ_BYTES):
                last += 1
                end = max(end, offsets[last] + lengths[last])
            with store.open_input_file(f"{root}/{names[first]}") as archive:
                data = archive.read_at(end - offsets[first], offsets[first])
            for i in range(first, last + 1):
                at = offsets[i] - offsets[first]
                yield zlib.decompress(data[at : at + lengths[i]], 31)
            first = last + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                rows = []
                for record in fetched(batch.slice(i, 512), store, root):
                    warc, http, payload = parse_record(record)
                    number = {key: int(warc[key].split(":")[-1].rstrip(">")) for key in ("warc-record-id", "warc-refers-to") if key in warc}
                    revisit = warc["warc-type"] == "revisit"
                    rows.append((number["warc-record-id"], warc.get("warc-target-uri"), warc["warc-type"],
                                 number.get("warc-refers-to"), int(http["content-length"]),
                                 warc["warc-payload-digest"].removeprefix("sha256:"), None if revisit else payload))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=[field.split()[0] for field in RECORDS.split(", ")])

    return read


def read_archives(selected: DataFrame, folder: str, *, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The records of the ``selected`` index rows, parsed; a revisit has no payload but its size and digest.

    The index is small beside the archives, so the number of tasks follows the bytes to read.
    """
    places = selected.select("archive", "offset", "length")
    tasks = -(-(places.agg(F.sum("length")).first()[0] or 1) // task_bytes)
    return (
        places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
        .mapInArrow(_read(folder), RECORDS)
    )
