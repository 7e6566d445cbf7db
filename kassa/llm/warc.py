"""Web pages in WARC archives: writing and reading them.

An archive is a sequence of gzip members with one record each. The reader goes
through it once from start to end: it inflates a member piece by piece, takes
exactly the length that the record's header states, and compares digests on the
way, so memory doesn't grow with the archive. Files are the unit of work.

A payload that was stored before isn't stored again: its record is a "revisit"
that names the page that holds the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import stored
from kassa.session import run_folder

CHUNK = 1 << 20
FILE_BYTES = 1 << 30  # a file is closed once it is this large
MOST_TASKS = 10_000
_END = b"\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "uri": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "intact": pa.bool_(),
        "payload": pa.binary(),
    }
)


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "/", path))


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, name: str, made: str, block: bytes, **more: str | None) -> bytes:
    """One record as a gzip member. ``more`` holds further header fields, with
    ``_`` for ``-``; those that are None are left out."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": made}
    fields |= {k.replace("_", "-"): v for k, v in more.items() if v is not None}
    fields |= {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return zlib.compress(head.encode() + block + _END, wbits=31)


def page_name(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def page_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, made: str) -> bytes:
    """A page as a response, or as a revisit of page ``first``. White space and
    control characters in its address are percent-encoded."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    uri = url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    more = {"WARC_Target_URI": uri, "WARC_Payload_Digest": digest(payload), "Content_Type": "application/http; msgtype=response"}
    if first is None:
        return record("response", page_name(page_id), made, block + payload, **more)
    return record("revisit", page_name(page_id), made, block, WARC_Profile=_SAME_PAYLOAD, WARC_Refers_To=f"<{page_name(first)}>", **more)


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``
    and return the files: ``path``, ``records`` and ``bytes``.

    A null ``html`` is an empty payload. Of pages with equal payloads of at
    least ``revisit_from`` bytes, the one with the smallest id is written in
    full and the others revisit it. Pages without an id are never revisited.
    Repeated rows with the smallest id are all written in full.

    A task that is run again writes new files. Only those of its successful
    run are returned, so read archives through this list.
    """
    made = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    named = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    named = named.withColumn("sha", F.unhex(F.sha2("payload", 256)))
    shared = named.where(F.length("payload") >= revisit_from).groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    placed = named.join(shared.where("copies > 1"), "sha", "left").select("page_id", "url", "payload", first.alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = _place(folder)
        store.create_dir(inside, recursive=True)
        pages = (row for batch in batches for row in zip(*batch.columns))
        page = next(pages, None)
        while page is not None:
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            with store.open_output_stream(f"{inside}/{name}", compression=None) as out:
                out.write(record("warcinfo", f"urn:uuid:{uuid.uuid4()}", made, b"format: WARC File Format 1.1\r\n", Content_Type="application/warc-fields"))
                records = 0
                while page is not None and out.tell() < file_bytes:
                    out.write(page_record(*(v.as_py() for v in page), made))
                    records += 1
                    page = next(pages, None)
                size = out.tell()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records], "bytes": [size]})

    return stored(placed.mapInArrow(run, "path string, records long, bytes long"), "archive-files")


class _Member:
    """The content of one gzip member, inflated as it is asked for."""

    def __init__(self, stream: BinaryIO, ahead: bytes):
        self.stream, self.ahead = stream, ahead
        self.held = b""
        self.inflater = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        """Inflate a further piece, unless the member has ended."""
        if self.inflater.eof:
            return False
        data = self.inflater.unconsumed_tail or self.ahead or self.stream.read(CHUNK)
        if not data:
            raise ValueError("the archive ends inside a record")
        self.ahead = b""
        self.held += self.inflater.decompress(data, CHUNK)
        if self.inflater.eof:
            self.ahead = self.inflater.unused_data
        return True

    def head(self) -> bytes:
        """Everything before the next empty line."""
        while _END not in self.held:
            if not self.more():
                raise ValueError("a record has no end of header")
        found, self.held = self.held.split(_END, 1)
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.held and not self.more():
                raise ValueError("a record is shorter than its header states")
            piece, self.held = self.held[:size], self.held[size:]
            size -= len(piece)
            yield piece

    def close(self) -> bytes:
        """Read the end of the record; returns what was read beyond it."""
        while self.more():
            pass
        if self.held != _END:
            raise ValueError("a record is longer than its header states")
        return self.ahead


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_records(stream: BinaryIO, payloads: bool = True) -> Iterator[dict[str, Any]]:
    """The records of an open archive, in order, as ``read_archives`` returns
    them. Wrong framing raises a ``ValueError``."""
    ahead = b""
    while ahead := ahead or stream.read(CHUNK):
        member = _Member(stream, ahead)
        fields = _fields(member.head())
        block, payload = hashlib.sha1(), hashlib.sha1()
        kept, size, http = [], 0, b"" if "application/http" in fields.get("content-type", "") else None
        answer: dict[str, str] = {}
        for piece in member.take(int(fields["content-length"])):
            block.update(piece)
            if http is not None:  # still in the header of the answer
                http += piece
                if _END not in http:
                    continue
                head, piece = http.split(_END, 1)
                answer, http = _fields(head), None
            payload.update(piece)
            size += len(piece)
            if payloads:
                kept.append(piece)
        ahead = member.close()
        revisit = fields["warc-type"] == "revisit"
        stated = {"warc-block-digest": block} | ({} if revisit else {"warc-payload-digest": payload})
        found = {name: "sha1:" + base64.b32encode(sha.digest()).decode() for name, sha in stated.items()}
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "uri": fields.get("warc-target-uri"),
            "payload_bytes": int(answer.get("content-length", 0)) if revisit else size,
            "payload_digest": fields.get("warc-payload-digest"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "intact": all(fields.get(name, value) == value for name, value in found.items()),
            "payload": b"".join(kept) if payloads and not revisit else None,
        }


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives named in ``path`` of ``files``: ``record_id``,
    ``record_type``, ``uri``, ``payload_bytes``, ``payload_digest``,
    ``refers_to``, ``intact`` and ``payload``.

    ``intact`` is false where a digest differs from the content. For a revisit,
    size and digest are those of the full payload, and ``payload`` is null.
    Without ``payloads``, contents are checked but not returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, inside = _place(path)
            rows, size = [], 0
            with store.open_input_stream(inside, compression=None) as stream:
                try:
                    for row in read_records(stream, payloads):
                        rows.append(row)
                        size += len(row["payload"] or b"") + 1000
                        if size > 16 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                            rows, size = [], 0
                except (ValueError, zlib.error) as error:
                    raise ValueError(f"{path}: {error}") from error
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    paths = files.select("path")
    tasks = min(max(paths.count(), 1), MOST_TASKS)
    kinds = "record_id string, record_type string, uri string, payload_bytes long, payload_digest string, refers_to string, intact boolean, payload binary"
    return paths.repartition(tasks).mapInArrow(run, kinds)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back: what each record holds, or which
    page it revisits."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    records = read_archives(write_archives(pages, run_folder(spark, "archives")), payloads=False)

    def page(name: str):
        return F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")

    return records.where("record_type <> 'warcinfo'").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        "intact",
    )
