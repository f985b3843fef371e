"""Zstandard-compressed WARC archives: a dictionary frame, then one frame per record.

An archive starts with a skippable frame that holds the compression dictionary
(magic number 0x184D2A5D), so every record can be decoded on its own.  Tasks
write whole archives and read them as streams; memory follows the largest
record, not the archive.  An archive gets a new name in every attempt, and only
names that a finished job returned are ever read, so lost executors leave at
most unused files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acuity.plans.materialize import materialize, run_dir
from acuity.sources.sinks import full_path

DICTIONARY_MAGIC = 0x184D2A5D
_SAMPLE = 200                 # records whose payloads train an archive's dictionary
_DICTIONARY_BYTES = 64 << 10
_CHUNK = 64 << 10


class BadRecord(ValueError):
    """A record whose headers or lengths contradict each other."""


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_record(data: bytes) -> Record:
    """Parse and validate one record; BadRecord says what is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        raise BadRecord("no WARC version line or end of headers")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise BadRecord(f"header line without a colon: {line[:80]!r}")
        headers[name.strip()] = value.strip()
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} - headers.keys()
    if missing:
        raise BadRecord(f"missing headers: {sorted(missing)}")
    length = headers["Content-Length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise BadRecord(f"Content-Length {length} does not fit the record's {len(rest)} bytes")
    return Record(headers, rest[:-4])


def train_dictionary(payloads: list[bytes]) -> bytes:
    """A dictionary from sample payloads; raw content where there is too little to train on."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, payloads).as_bytes()
    except zstandard.ZstdError:
        return b"".join(payloads)[:_DICTIONARY_BYTES]


def write_archive(out, records: Iterator[bytes], dictionary: bytes) -> int:
    """Write the dictionary frame and one frame per record; returns how many records."""
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
    options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    compressor, n = zstandard.ZstdCompressor(level=3, write_content_size=True, **options), 0
    for record in records:
        out.write(compressor.compress(record))
        n += 1
    return n


def read_archive(source) -> Iterator[Record]:
    """Stream an archive's records; raises BadRecord for a damaged or cut archive."""
    start = source.read(8)
    options = {}
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", start[4:])[0]
        dictionary = source.read(size)
        if len(dictionary) != size:
            raise BadRecord("the dictionary frame is cut off")
        options, start = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}, b""
    decompressor = zstandard.ZstdDecompressor(**options)
    data = start
    while data := data or source.read(_CHUNK):
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof:
                data = data or source.read(_CHUNK)
                if not data:
                    raise BadRecord("the last frame is cut off")
                parts.append(frame.decompress(data))
                data = frame.unused_data
        except zstandard.ZstdError as error:
            raise BadRecord(f"frame cannot be decoded: {error}") from error
        yield decode_record(b"".join(parts))


def _open(path: str, mode: str):
    files, inner = pyarrow.fs.FileSystem.from_uri(path)
    if mode == "r":
        return files.open_input_stream(inner)
    files.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return files.open_output_stream(inner)


def page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Pages with payload, its SHA-1 in hex, and the page that holds an equal payload.

    Of equal payloads of at least ``min_revisit_bytes``, the largest page_id is
    the response; ``refers_to`` names it for the others and is NULL for
    responses.  Repeated rows of the largest id are all responses, and so are
    equal payloads whose ids are all NULL.  Other ids than whole numbers are
    refused, as records could not name them.
    """
    if not isinstance(pages.schema["page_id"].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        raise TypeError(f"page_id must be a whole number, not {pages.schema['page_id'].dataType.simpleString()}")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = (hashed.where(F.octet_length("payload") >= min_revisit_bytes)
             .groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id"))
    return hashed.join(first, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def write_archives(records: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_records`` as archives, one per task, and return their paths and record counts.

    A folder without a scheme lies on Spark's default file system, for the tasks too.
    """
    folder = full_path(records.sparkSession, folder)

    def write(batches):
        def rows():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        def encoded(row):
            page_id, url, payload, refers_to = row
            headers = {"WARC-Type": "response" if refers_to is None else "revisit",
                       "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": captured,
                       "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
                       "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                       "Content-Type": "application/http; msgtype=response"}
            http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                    f"Content-Length: {len(payload)}\r\n\r\n").encode()
            if refers_to is None:
                return encode_record(headers, http + payload)
            profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            return encode_record(headers | {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": profile}, http)

        every = rows()
        sample = list(islice(every, _SAMPLE))
        if sample:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            with _open(path, "w") as out:
                n = write_archive(out, (encoded(r) for part in (sample, every) for r in part),
                                  train_dictionary([r[2] for r in sample if r[2]]))
            yield pa.record_batch([pa.array([path]), pa.array([n])], names=["path", "n_records"])

    return materialize(records.select("page_id", "url", "payload", "refers_to").mapInArrow(
        write, "path string, n_records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives in column ``path``, validated; every archive has a task of its own.

    Columns: page_id, url, record_type, refers_to, payload_bytes and
    payload_digest (both of the full payload, also for revisits) and payload
    (NULL for revisits).  A response whose payload does not match its digest or
    stated length raises BadRecord, as any damaged record does.
    """
    def page(uri: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
        return int(found[1]) if found else None

    def fields(record: Record) -> tuple:
        http, _, payload = record.block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?mi)^Content-Length: (\d+)\r?$", http)
        digest = record.headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
        revisit = record.headers["WARC-Type"] == "revisit"
        if not stated or not revisit and (len(payload) != int(stated[1]) or payload_digest(payload) != digest):
            raise BadRecord(f"payload of {record.headers['WARC-Record-ID']} does not match its length or digest")
        return (page(record.headers["WARC-Record-ID"]), record.headers.get("WARC-Target-URI"),
                record.headers["WARC-Type"], page(record.headers.get("WARC-Refers-To")), int(stated[1]), digest,
                None if revisit else payload)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with _open(path, "r") as source:
                    for record in read_archive(source):
                        rows.append(fields(record))
                        held += len(record.block)
                        if held > 8 << 20:
                            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                  schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # Ranges of names deal the archives out evenly, and their number keeps the tasks from being merged again.
    tasks = archives.select("path").repartitionByRange(max(1, archives.count()), "path")
    return tasks.mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the pages as archives (by default in this application's work folder) and read them back."""
    folder = folder or run_dir(pages.sparkSession, "archives", uuid.uuid4().hex)
    return read_archives(write_archives(page_records(pages), folder))
