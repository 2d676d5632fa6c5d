"""WARC archives of web pages, and their deduplication by revisit records.

``write_archives`` stores one record per page; ``read_headers`` lists what archives hold.
``deduplicate`` shuffles only headers: records with equal payload digests of at least
``min_bytes`` keep one response, and the others become revisits that refer to it. Each
archive is then copied with fresh headers, without the payloads of its revisits.

A null payload is stored as an empty one, a null URL leaves its header out. Archives
count only through the manifest that the writing job returns, so a repeated task leaves
an unused file and never a doubled record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafflecast.llm.storage import prepare, stored
from rafflecast.session import shared_path

#: Compressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 64_000_000

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:rafflecast:page:"
_HEADERS = """archive string, start long, size long, page_id long, url string, record_type string,
              payload_bytes long, payload_digest string, refers_to long"""
_NAMES = [part.split()[0] for part in _HEADERS.split(",")]


def _now() -> str:
    """The time of writing, taken once for all records of a job."""
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def build_record(page_id, url, payload: bytes, payload_bytes: int, digest: str,
                 written: str, refers_to=None) -> bytes:
    """A gzip member with one record; ``refers_to`` makes it a revisit without payload."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": written,
        "WARC-Target-URI": url and "%0D%0A".join(url.split("\r\n")).replace("\n", "%0A"),
        "WARC-Profile": _REVISIT if revisit else None,
        "WARC-Refers-To": f"<{_RECORD_ID}{refers_to}>" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(payload_bytes),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(body)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(1, wbits=31)
    return (packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n")
            + packer.flush())


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


class _Writer:
    """Archives of one task; each closes once it is large enough."""

    def __init__(self, folder: str):
        self._store, self._folder = fs.FileSystem.from_uri(folder)
        self._store.create_dir(self._folder)
        self._file = None

    def add(self, member: bytes) -> tuple[str, int, int]:
        """Append a record; where it lies: archive, start and size."""
        if self._file is None:
            self._name, self._at = f"{uuid.uuid4().hex}.warc.gz", 0
            self._file = self._store.open_output_stream(f"{self._folder}/{self._name}", compression=None)
        self._file.write(member)
        place = self._name, self._at, len(member)
        self._at += len(member)
        if self._at >= ARCHIVE_BYTES:
            self.close()
        return place

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row (page_id, url, html); the manifest: archive, start, size."""
    prepare(pages.sparkSession)
    written = _now()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer(folder)
        for batch in batches:
            places = []
            for page_id, url, html in zip(*batch.columns, strict=True):
                payload = (html.as_py() or "").encode()
                places.append(writer.add(build_record(
                    page_id.as_py(), url.as_py(), payload, len(payload),
                    hashlib.sha1(payload).hexdigest(), written)))
            archive, start, size = zip(*places, strict=True) if places else ((), (), ())
            yield pa.record_batch([pa.array(archive, pa.string()), pa.array(start, pa.int64()),
                                   pa.array(size, pa.int64())], ["archive", "start", "size"])
        writer.close()

    return stored(pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        write, "archive string, start long, size long"))


def _members(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[dict, bytes]]:
    """Rows of a manifest, each with its record's bytes; rows of an archive should be together."""
    store, path = fs.FileSystem.from_uri(folder)
    name, file = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["archive"] != name:
                name, file = row["archive"], store.open_input_file(f"{path}/{row['archive']}")
            file.seek(row["start"])
            yield row, file.read(row["size"])


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(_RECORD_ID)
    return int(number) if number else None


def read_headers(manifest: DataFrame, folder: str) -> DataFrame:
    """Read records back: their place, page, type, and length and digest of the full payload.

    Digest and length of a response are computed from its payload; a revisit names them.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row, member in _members(batches, folder):
            fields, block = parse_record(member)
            response = fields["WARC-Type"] == "response"
            rows.append((
                row["archive"], row["start"], row["size"], _page(fields["WARC-Record-ID"]),
                fields.get("WARC-Target-URI"), fields["WARC-Type"],
                len(block) if response else int(fields["X-Payload-Length"]),
                hashlib.sha1(block).hexdigest() if response
                else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                _page(fields.get("WARC-Refers-To"))))
            if len(rows) == 10_000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return manifest.select("archive", "start", "size").mapInArrow(read, _HEADERS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string() if " string" in part else pa.int64() for part in _HEADERS.split(",")]
    return pa.record_batch([pa.array(column, kind) for column, kind
                            in zip(zip(*rows, strict=True), kinds, strict=True)], _NAMES)


def deduplicate(headers: DataFrame, folder: str, target: str, min_bytes: int = 1_000) -> DataFrame:
    """Copy archives to ``target``, with one response per payload of ``min_bytes`` or more.

    The response is the record of the largest page; its manifest is returned.
    """
    large = headers.where(F.col("payload_bytes") >= min_bytes)
    originals = large.groupBy("payload_digest").agg(F.max("page_id").alias("original"))
    chosen = (headers.join(originals, "payload_digest", "left")
              .withColumn("refers_to", F.when((F.col("payload_bytes") >= min_bytes)
                                              & (F.col("original") != F.col("page_id")), F.col("original")))
              .select(*_NAMES).repartition("archive").sortWithinPartitions("archive", "start"))

    written = _now()

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer(target)
        places = []
        for row, member in _members(batches, folder):
            payload = b"" if row["refers_to"] is not None else parse_record(member)[1]
            places.append(writer.add(build_record(
                row["page_id"], row["url"], payload, row["payload_bytes"], row["payload_digest"],
                written, row["refers_to"])))
        writer.close()
        if places:
            archive, start, size = zip(*places, strict=True)
            yield pa.record_batch([pa.array(archive), pa.array(start), pa.array(size)],
                                  ["archive", "start", "size"])

    return stored(chosen.mapInArrow(copy, "archive string, start long, size long"))


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write pages to archives, deduplicate these, and read the headers of the result."""
    spark = pages.sparkSession
    folder = folder or shared_path(spark, "archives", unique=True)
    crawled, kept = f"{folder}/crawled", f"{folder}/deduplicated"
    headers = stored(read_headers(write_archives(pages, crawled), crawled))
    return read_headers(deduplicate(headers, crawled, kept), kept)
