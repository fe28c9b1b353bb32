"""Web pages as seekable WARC archives.

An archive holds WARC records in independent Zstandard frames of about
``FRAME_BYTES`` each, followed by a seek table in a skippable frame, as the Zstandard
seekable format has it.  So ``zstd -d`` gives a plain WARC file, and any frame can be
read alone.  The index maps each record to its archive, its frame and its place in the
frame, and names only archives that a task has finished: files left by a lost
executor are never read.

Of pages with equal content, only the one with the smallest id is stored as a
``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.session import fresh_dir, ship_code

#: Uncompressed bytes of a frame; a larger record has a frame of its own.
FRAME_BYTES = 1 << 20
#: Shorter payloads are always stored.
SHARED_BYTES = 100

# numbers of the Zstandard seekable format
_SKIPPABLE, _SEEKABLE, _WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id bigint, archive string, frame int, offset bigint, length bigint"
_RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string"


def record_id(page_id: int | None) -> str:
    """A custom (version 8) UUID that holds the page id."""
    h = struct.pack(">q", page_id or 0).hex()
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-8{h[12:15]}-8{h[15]}00-{'000000000001' if page_id is None else '000000000000'}>"


def _page_id(record: str) -> int | None:
    h = record.removeprefix("<urn:uuid:").replace("-", "")
    return None if h[20:32] == "000000000001" else struct.unpack(">q", bytes.fromhex(h[:12] + h[13:16] + h[17]))[0]


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record.  A revisit keeps the length of its payload, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        # white space, control and non-ASCII characters can't stand in a header
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": _SAME_PAYLOAD}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of ``_RECORD``; a payload that doesn't match its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size, digest = int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    page, kind, refers_to = _page_id(fields["WARC-Record-ID"]), fields["WARC-Type"], None
    if kind == "revisit":
        payload, refers_to = None, _page_id(fields["WARC-Refers-To"])
    elif len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record of page {page}")
    return page, fields.get("WARC-Target-URI"), kind, refers_to, payload, size, digest


class ArchiveWriter:
    """Appends records to a stream, frame by frame; ``close`` adds the seek table."""

    def __init__(self, stream):
        import zstandard

        self.stream, self.compress = stream, zstandard.ZstdCompressor().compress
        self.waiting, self.size, self.frames = [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """Store a record; returns its frame and its place there."""
        if self.size and self.size + len(record) > FRAME_BYTES:
            self._end_frame()
        at = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        return at

    def _end_frame(self) -> None:
        import xxhash

        plain = b"".join(self.waiting)
        packed = self.compress(plain)
        self.stream.write(packed)
        self.frames.append(struct.pack("<III", len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), _WITH_CHECKSUMS, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


class ArchiveReader:
    """Frames of an archive by number, through the seek table at its end."""

    def __init__(self, file):
        import zstandard

        self.file, self.decompress = file, zstandard.ZstdDecompressor().decompress
        end = file.size()
        file.seek(end - 9)
        n, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != _SEEKABLE:
            raise ValueError("not a seekable archive")
        entry = struct.Struct("<III" if flags & _WITH_CHECKSUMS else "<II")
        file.seek(end - 9 - n * entry.size)
        self.places, at = [], 0
        for packed, *_ in entry.iter_unpack(file.read(n * entry.size)):
            self.places.append((at, packed))
            at += packed

    def frame(self, number: int) -> bytes:
        at, size = self.places[number]
        self.file.seek(at)
        return self.decompress(self.file.read(size))


def _write(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, writer = f"pages-{uuid.uuid4().hex}.warc.zst", None
        for batch in batches:
            if writer is None and batch.num_rows:
                store.create_dir(root, recursive=True)
                writer = ArchiveWriter(store.open_output_stream(f"{root}/{name}", compression=None))
            rows = []
            # row by row: a batch of large pages isn't copied as a whole
            for page, url, html, digest, first in zip(*batch.columns):
                record = format_record(page.as_py(), url.as_py(), html.as_py(), digest.as_py(), first.as_py(), date)
                rows.append((page.as_py(), name, *writer.add(record), len(record)))
            if rows:
                types = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["page_id", "archive", "frame", "offset", "length"])
        if writer is not None:
            writer.close()

    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", date: datetime | None = None) -> DataFrame:
    """Write ``url`` and ``html`` of all pages as archives in ``folder``, a shared store that pyarrow can reach.

    Returns the index, stored in ``folder``/index: page_id, archive (its file), frame,
    offset and length in the frame.  A null html is an empty payload, and a null url
    gives a record without one.  Repeated ids are stored each; rows that repeat the
    smallest id of equal pages are all responses.  A null id never is the smallest.
    """
    spark = pages.sparkSession
    ship_code(spark)
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    shared = rows.filter(F.length("html") >= SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # a stored table, so that Spark can split a frequent page in the join
    path = fresh_dir(spark, "shared-pages")
    shared.filter("n > 1").select("digest", "first").write.parquet(path)
    shared = spark.read.schema("digest string, first bigint").parquet(path)
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records = rows.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records.mapInArrow(_write(folder, stamp), _INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def _read(folder: str, with_payload: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string())
    names = [field.split()[0] for field in _RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        archive = number = reader = frame = None
        for batch in batches:
            rows, size = [], 0
            for name, k, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "frame", "offset", "length"))):
                if name != archive:
                    archive, number, reader = name, None, ArchiveReader(store.open_input_file(f"{root}/{name}"))
                if k != number:
                    number, frame = k, reader.frame(k)
                record = parse_record(frame[offset : offset + length])
                rows.append(record if with_payload else (*record[:4], None, *record[5:]))
                size += length if with_payload else 0
                if size > 8 * FRAME_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index``, or any rows of it, names.

    Returns for each: page_id, url, record_type (response or revisit), refers_to (the page
    with the content of a revisit), payload (null for a revisit), payload_bytes and
    payload_digest (SHA-256), both of the full payload.  Each frame is read once for
    neighbouring rows.  ``with_payload=False`` checks payloads, but leaves them out.
    """
    ship_code(index.sparkSession)
    places = index.select("archive", "frame", "offset", "length").repartitionByRange("archive", "frame").sortWithinPartitions("archive", "frame", "offset")
    return places.mapInArrow(_read(folder, with_payload), _RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisits among ``records`` the payload of the page they refer to."""
    stored = records.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload").alias("_stored")).dropDuplicates(["refers_to"])
    return records.join(stored, "refers_to", "left").withColumn("payload", F.coalesce("payload", "_stored")).select(*records.columns)
