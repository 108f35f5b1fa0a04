"""Web pages as WARC archives whose records can be read one by one.

Archives are first written as one gzip stream per file. The normaliser inflates such a stream once,
writes every record as a gzip member of its own, and notes offset and length of each member in an
index beside the archive. A page whose payload equals that of another page is a short revisit record
that refers to it."""

from __future__ import annotations

import base64
import gzip
import hashlib
import time
import uuid
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import saved
from shoplens.sources.storage import job_path
from shoplens.sources.tables import read_table

_RECORD_ID = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. The HTTP header keeps the payload's length in revisits too."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()),
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{_RECORD_ID}{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """Header fields, block and all bytes of the next record, or None at the end."""
    head = stream.readline()
    if not head:
        return None
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
        head += line
    size = int(fields["Content-Length"])
    rest = stream.read(size + 4)
    if len(rest) < size + 4:
        raise EOFError("a record is cut short")
    return fields, rest[:size], head + b"\r\n" + rest


def normalise(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[str, int, int]]:
    """Rewrite a whole-file gzip stream with one member per record; record id, offset and length of
    each member. Holds one record at a time."""
    offset = 0
    with gzip.open(source) as stream:
        while found := read_record(stream):
            member = gzip.compress(found[2], 6)
            target.write(member)
            yield found[0]["WARC-Record-ID"], offset, len(member)
            offset += len(member)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """`page_id`, `url`, `html` (null: empty) and `refers_to`: the largest page id with the same
    payload, null for that page itself and for payloads below `least_bytes`."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary")).alias("digest")
    repeated = rows.where(F.octet_length("html") >= least_bytes).groupBy(digest)
    repeated = repeated.agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    refers_to = F.when(F.coalesce(F.col("page_id") != F.col("last"), F.col("last").isNotNull()), F.col("last"))
    joined = rows.withColumn("digest", digest).join(repeated, "digest", "left")
    return joined.select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages of `with_revisits` as normalised archives with an index each; their `path`s.

    Every attempt of a task writes files of its own, and only those of finished tasks are returned,
    so a repeated task harms nothing. `folder` is a URI of storage that all executors share."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}"
        count = 0
        with files.open_output_stream(f"{path}.stream.warc.gz", compression=None) as raw, gzip.open(raw, "wb", 1) as stream:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                    stream.write(record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py()))
                    count += 1
        if count:
            yield pa.RecordBatch.from_pydict({"path": [path]})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = f"{path}-{uuid.uuid4().hex}.warc.gz"
                with (
                    files.open_input_stream(f"{path}.stream.warc.gz", compression=None) as source,
                    files.open_output_stream(name, compression=None) as target,
                    files.open_output_stream(f"{name}.idx", compression=None) as index,
                ):
                    for entry in normalise(source, target):
                        index.write("{} {} {}\n".format(*entry).encode())
                yield pa.RecordBatch.from_pydict({"path": [name]})

    streams = saved(pages.mapInArrow(write, "path string"))
    return saved(one_task_each(streams).mapInArrow(split, "path string"))


def one_task_each(files: DataFrame) -> DataFrame:
    return files.repartition(max(files.count(), 1))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Records of the archives, each read at the offset that the index gives."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with files.open_input_stream(f"{path}.idx", compression=None) as index:
                    entries = index.read().decode().splitlines()
                with files.open_input_file(path) as archive:
                    for begin in range(0, len(entries), 500):
                        rows = []
                        for entry in entries[begin : begin + 500]:
                            _, offset, length = entry.rsplit(" ", 2)
                            archive.seek(int(offset))
                            data = gzip.decompress(archive.read(int(length)))
                            rows.append(_parsed(data))
                        yield pa.RecordBatch.from_pylist(rows, schema=_ROWS)

    return one_task_each(archives).mapInArrow(read, "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


_ROWS = pa.schema({
    "page_id": pa.int64(), "record_type": pa.string(), "payload_bytes": pa.int64(),
    "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
})


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_RECORD_ID)
    return int(number) if number else None


def _parsed(data: bytes) -> dict:
    fields, block, _ = read_record(BytesIO(data))
    http, _, payload = block.partition(b"\r\n\r\n")
    is_response = fields["WARC-Type"] == "response"
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "payload_bytes": len(payload) if is_response else int(http.rpartition(b" ")[2]),
        "payload_digest": payload_digest(payload) if is_response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": _page_id(fields.get("WARC-Refers-To")),
        "payload": payload if is_response else None,
    }


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives and read back what each record says about its payload."""
    folder = job_path(spark, "archives", uuid.uuid4().hex)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    archives = write_archives(with_revisits(read_table(spark, data_dir, "pages")), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
