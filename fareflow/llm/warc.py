"""Web archives: WARC files with one gzip member for each record.

Pages whose payload is already archived are written as revisit records, which
keep the HTTP headers and the digest and refer to the response that holds the
payload.  The reader goes through an archive in order, inflates it piece by
piece, frames each record by its content length and verifies its digests.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.storage import file_system, written
from fareflow.session import run_folder

#: Payloads shorter than this are always archived in full.
LEAST_REVISIT = 100
#: An archive ends with the record that brings it to this many bytes.
ARCHIVE_BYTES = 1 << 28
#: Bytes read from an archive at a time.
PIECE = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One compressed WARC record; a revisit carries the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _page(page_id), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "WARC-Profile": PROFILE if revisit else None, "WARC-Refers-To": _page(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, content block) of each record in the open file
    ``source``.  A record that is cut short, badly framed or has a wrong block
    digest is an error."""
    data = b""
    while data := data or source.read(PIECE):
        inflate, raw = zlib.decompressobj(31), bytearray()
        while True:
            raw += inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                break
            data = source.read(PIECE)
            if not data:
                raise ValueError("the archive ends inside a record")
        head, _, rest = bytes(raw).partition(b"\r\n\r\n")
        fields = _fields(head)
        size = int(fields["content-length"])
        if not head.startswith(b"WARC/") or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"badly framed record {fields.get('warc-record-id')}")
        block = rest[:size]
        if fields["warc-block-digest"] != f"sha256:{sha256(block).hexdigest()}":
            raise ValueError(f"wrong block digest: {fields['warc-record-id']}")
        yield fields, block


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for every row of ``pages`` (page_id, url, html) under
    ``folder`` and returns the archives' paths.

    Of equal payloads of LEAST_REVISIT bytes or more, the smallest page_id is
    the response.  Rows repeating that id are responses too.  Null html is an
    empty payload; a null page_id is archived in full.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(folder)
        part, paths, out, size = TaskContext.get().partitionId(), [], None, 0
        for batch in batches:
            for digest, page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or size >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    paths.append(f"{root}/pages-{part:06d}-{uuid4().hex}.warc.gz")
                    out, size = fs.open_output_stream(paths[-1], compression=None), 0
                revisit = None not in (page_id, first) and page_id != first
                raw = record(page_id, url, html, digest, first, revisit, date)
                out.write(raw)
                size += len(raw)
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    fs, root = file_system(folder)
    fs.create_dir(root)
    typed = rows.join(shared, "digest", "left").select("digest", "page_id", "url", "payload", "first")
    return written(typed.mapInArrow(write, "path string"), "archive-index")


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of the archives in column ``path``, an archive to a task.

    payload_bytes and payload_digest describe the full payload; ``payload`` is
    null for revisits, whose payload is that of page ``refers_to``.
    """

    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def rows(path: str) -> Iterator[dict]:
        fs, _ = file_system(path)
        with fs.open_input_stream(path, compression=None) as source:
            for fields, block in read_records(source):
                head, _, payload = block.partition(b"\r\n\r\n")
                revisit = fields["warc-type"] == "revisit"
                size, digest = int(_fields(head)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
                if not revisit and (size != len(payload) or digest != sha256(payload).hexdigest()):
                    raise ValueError(f"wrong payload digest: {fields['warc-record-id']}")
                yield {
                    "page_id": number(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "payload_bytes": size,
                    "payload_digest": digest, "record_type": fields["warc-type"],
                    "refers_to": number(fields.get("warc-refers-to")), "payload": None if revisit else payload,
                }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in RECORDS.split(", "))])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += len(row["payload"] or b"")
                    if len(held) >= 1000 or size >= PIECE * 16:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return paths.select("path").repartition(max(1, paths.count())).mapInArrow(read, RECORDS)


def archived(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archives ``pages`` and reads the archives back (see ``read_archives``);
    ``folder`` is by default a new one in the work folder."""
    return read_archives(write_archives(pages, folder or run_folder(pages.sparkSession, "archives")))
