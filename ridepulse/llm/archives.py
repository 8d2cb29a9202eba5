"""Web archives (WARC 1.1): written one gzip member per record, read back sequentially.

Archives are files in the shared folder, opened through the file system that
their address names. A page whose payload equals that of a page with a smaller
id becomes a revisit record that refers to it. The reader inflates one member at
a time in small steps, frames each record by its content length and checks both
digests, so a record of any size passes in constant memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import keep, new_folder

ARCHIVE_BYTES = 1 << 30  # a new archive is begun beyond this size
STEP = 1 << 16  # bytes inflated at a time
CREATED = "1970-01-01T00:00:00Z"  # for pages without a time of capture

_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"


class BrokenArchive(ValueError):
    """An archive that is cut short, badly framed or does not match its digests."""


def _digest(done) -> str:
    return base64.b32encode(done.digest()).decode()


def _open(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", address))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, created: str = CREATED) -> bytes:
    """One WARC record: the page's response, or a revisit that holds only its HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {created}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Payload-Digest: sha1:{_digest(hashlib.sha1(payload))}", f"WARC-Block-Digest: sha1:{_digest(hashlib.sha1(block))}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe='''!#$%&'()*+,/:;=?@[]~''')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_SAME}"]
    return "\r\n".join(head).encode() + _END + block + _END


def _write(folder: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root)
        name, out, records = "", None, 0

        def closed() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records], "bytes": [size]})

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:  # a new name for each attempt: a lost task leaves a file that no list names
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(zlib.compress(record(page_id, url, html, refers_to), 6, 31))
                records += 1
                if out.tell() >= limit:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()
    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   limit: int = ARCHIVE_BYTES) -> DataFrame:
    """Write each page as a record below ``folder``; returns the list of archives (archive, records, bytes).

    Of pages with equal payloads that with the smallest id is the response.
    A null page is an empty payload; a null address is left out. Pages that
    repeat an id and a payload are all responses.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("same", F.sha2("payload", 256))
    keys = rows.select("id", "same")
    first = keys.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = keys.join(first, "same").where("id > first").select("id", "same", "first").distinct()
    rows = rows.join(again, ["id", "same"], "left").select("id", "url", "payload", "first")
    return keep(rows.mapInArrow(_write(folder, limit), "archive string, records bigint, bytes bigint"), "archives")


class _Member:
    """The inflated bytes of one gzip member, read in steps."""

    def __init__(self, stream, rest: bytes):
        self.stream, self.rest, self.inflate, self.held = stream, rest, zlib.decompressobj(31), b""

    def step(self) -> bytes:
        """The next bytes, or none at the member's end."""
        while not self.held and not self.inflate.eof:
            data = self.rest or self.stream.read(STEP)
            if not data:
                raise BrokenArchive("the archive ends within a record")
            self.held = self.inflate.decompress(data, STEP)
            self.rest = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        held, self.held = self.held, b""
        return held

    def until(self, mark: bytes) -> bytes:
        """Everything up to and without ``mark``."""
        seen = b""
        while mark not in seen:
            if not (more := self.step()):
                raise BrokenArchive("a record's header has no end")
            seen += more
        found, _, self.held = seen.partition(mark)
        return found

    def exactly(self, size: int) -> Iterator[bytes]:
        while size:
            if not (data := self.step()):
                raise BrokenArchive("a record is shorter than its length")
            self.held, data = data[size:], data[:size]
            size -= len(data)
            yield data


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def records(stream, with_payload: bool = False) -> Iterator[dict]:
    """The records of one archive in order, each verified; raises ``BrokenArchive`` at the first damage."""
    rest = stream.read(STEP)
    while rest:
        member = _Member(stream, rest)
        head = _fields(member.until(_END))
        block, payload, http, kept, size = hashlib.sha1(), hashlib.sha1(), b"", [], 0
        for data in member.exactly(int(head["content-length"])):
            block.update(data)
            if http is not None:  # the payload follows the HTTP header
                http += data
                if _END not in http:
                    continue
                lines, _, data = http.partition(_END)
                length, http = int(_fields(lines)["content-length"]), None
            payload.update(data)
            size += len(data)
            if with_payload:
                kept.append(data)
        if b"".join(member.exactly(4)) != _END or member.step():
            raise BrokenArchive("a record is longer than its length")
        said = head["warc-payload-digest"].removeprefix("sha1:")
        response = head["warc-type"] == "response"
        if f"sha1:{_digest(block)}" != head["warc-block-digest"] or response and (_digest(payload) != said or size != length):
            raise BrokenArchive(f"{head['warc-record-id']} does not match its digest")
        page, first = (head.get(k, "")[10:-1] for k in ("warc-record-id", "warc-refers-to"))
        yield {"page_id": int(page) if page else None, "payload_bytes": length, "payload_digest": said,
               "record_type": head["warc-type"], "refers_to": int(first) if first else None,
               "url": head.get("warc-target-uri"), "payload": b"".join(kept) if with_payload and response else None}
        rest = member.rest or stream.read(STEP)


_SCHEMA = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column(0).to_pylist():
                system, path = _open(address)
                with system.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for row in records(stream, with_payload):
                        rows.append(row)
                        size += 1000 + len(row["payload"] or b"")
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
    return run


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Every record of the listed archives; ``payload`` is null unless asked for, and for revisits."""
    files = archives.select("archive").repartition(max(1, archives.count()))
    fields = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary"
    return files.mapInArrow(_read(with_payload), fields)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list what the archives hold."""
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), new_folder(spark, "warc"))
    return read_archives(archives).drop("url", "payload")
