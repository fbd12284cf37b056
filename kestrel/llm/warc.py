"""WARC archives: writing, normalising and reading.

Crawlers often compress an archive as one gzip stream, in which no record can be reached
without inflating all before it. :func:`normalise_archives` inflates such a stream once,
writes every record as a gzip member of its own and puts an index of offsets beside the
archive, so that :func:`read_archives` can fetch any record directly.

Archives lie in a folder that all executors share. Each task writes files under new names,
and only the names that finished tasks report are read, so a repeated task does no harm.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_path
from kestrel.sources.stage import stage_table

#: Bytes before compression at which a new archive begins.
ARCHIVE_BYTES = 128_000_000
CHUNK = 1 << 20
LEVEL = 6
GZIP = 31  # zlib's window setting for the gzip format
RESPONSE, REVISIT = "response", "revisit"
#: Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    headers: dict[str, str]
    body: bytes


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system and path behind a folder's address."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit holds the HTTP head alone, which still tells the payload's length."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {"WARC-Type": REVISIT if refers_to else RESPONSE, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if uri:
        headers["WARC-Target-URI"] = "".join(uri.split())
    headers["WARC-Payload-Digest"] = "sha256:" + hashlib.sha256(payload).hexdigest()
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    else:
        body += payload
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items()), "\r\n"]).encode() + body + b"\r\n\r\n"


def parse_headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def inflate(stream: BinaryIO) -> Iterator[bytes]:
    """The contents of a gzip file of any number of members, in chunks."""
    inflater, ended = zlib.decompressobj(GZIP), True
    while data := stream.read(CHUNK):
        while data:
            if inflater.eof:
                inflater = zlib.decompressobj(GZIP)
            yield inflater.decompress(data, CHUNK)
            while inflater.unconsumed_tail:
                yield inflater.decompress(inflater.unconsumed_tail, CHUNK)
            data, ended = inflater.unused_data, inflater.eof
    if not ended:
        raise EOFError("the archive ends within a gzip member")


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and full bytes of each record in a stream of inflated chunks."""
    waiting, looked = bytearray(), 0
    need = None
    headers: dict[str, str] = {}
    for chunk in chunks:
        waiting += chunk
        while True:
            if need is None:
                end = waiting.find(b"\r\n\r\n", max(0, looked - 3))
                looked = len(waiting)
                if end < 0:
                    break
                headers = parse_headers(bytes(waiting[:end]))
                need = end + 4 + int(headers["content-length"]) + 4
            if len(waiting) < need:
                break
            yield headers, bytes(waiting[:need])
            del waiting[:need]
            need, looked = None, 0
    if waiting:
        raise EOFError("the archive ends within a record")


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as records: ``record_id``, ``uri``, ``payload`` and
    ``refers_to``, the smallest page id with the same payload if that is another one and the
    payload has at least ``MIN_REVISIT_BYTES``. Null pages count as empty."""
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    long = pages.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    # Stored first, so that the join can be split where many pages hold one payload.
    repeated = stage_table(long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1"),
                           scratch_path(spark, "repeated-payloads"))
    revisits = long.join(repeated, "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    return pages.join(revisits, ["page_id", "digest"], "left").select(
        page_urn("page_id").alias("record_id"), F.col("url").alias("uri"), "payload", page_urn("refers_to").alias("refers_to"))


def page_urn(column: str):
    """A record id for a page id; null stays null where a page refers to nothing."""
    return F.concat(F.lit("urn:page:"), F.col(column).cast("string"))


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` (record_id, uri, payload, refers_to) to archives below ``folder``, each
    one gzip stream. Returns their addresses (``archive``) and numbers of records."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        out = packer = None
        name, size, count = "", 0, 0
        for row in (r for b in batches for r in b.to_pylist()):
            if out is None:
                name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                out, packer = system.open_output_stream(f"{root}/{name}", compression=None), zlib.compressobj(LEVEL, wbits=GZIP)
            data = record_bytes(row["record_id"] or "urn:page:", row["uri"], row["payload"].encode(), row["refers_to"], date)
            out.write(packer.compress(data))
            size, count = size + len(data), count + 1
            if size >= ARCHIVE_BYTES:
                out.write(packer.flush())
                out.close()
                out = None
                yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "records": count}])
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "records": count}])

    return records.select("record_id", "uri", "payload", "refers_to").mapInArrow(write, "archive string, records long")


def spread(archives: DataFrame) -> DataFrame:
    """Archives dealt out to tasks; the list itself is so small that Spark would read it in one."""
    return archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "archive")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive named in ``archives`` below ``folder`` with one gzip member a record
    and an index (JSON lines: offset, length, id, type) under the same name plus ``.index``.
    Returns the new addresses and numbers of records."""
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = open_folder(folder)
        target.create_dir(root, recursive=True)
        for archive in (a for b in batches for a in b.column("archive").to_pylist()):
            source, path = open_folder(archive)
            name, offset, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with (source.open_input_stream(path, compression=None) as stream,
                  target.open_output_stream(f"{root}/{name}", compression=None) as out,
                  target.open_output_stream(f"{root}/{name}.index", compression=None) as index):
                for headers, record in split_records(inflate(stream)):
                    packer = zlib.compressobj(LEVEL, wbits=GZIP)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    entry = {"offset": offset, "length": len(member), "id": headers["warc-record-id"], "type": headers["warc-type"]}
                    index.write(json.dumps(entry).encode() + b"\n")
                    offset, count = offset + len(member), count + 1
            yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "records": count}])

    return spread(archives).mapInArrow(normalise, "archive string, records long")


def read_record(member: bytes) -> Record:
    """The record in one gzip member."""
    data = zlib.decompress(member, GZIP)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = parse_headers(head)
    return Record(headers, rest[:int(headers["content-length"])])


def describe(record: Record, with_payload: bool) -> dict:
    """A record's row; the payload of a response is held against its digest."""
    head, _, payload = record.body.partition(b"\r\n\r\n")
    kind, digest = record.headers["warc-type"], record.headers["warc-payload-digest"].removeprefix("sha256:")
    if kind == RESPONSE and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {record.headers['warc-record-id']} doesn't match its digest")
    return {"record_id": record.headers["warc-record-id"].strip("<>"), "uri": record.headers.get("warc-target-uri"),
            "payload_bytes": len(payload) if kind == RESPONSE else int(parse_headers(head)["content-length"]),
            "payload_digest": digest, "record_type": kind,
            "refers_to": record.headers["warc-refers-to"].strip("<>") if kind == REVISIT else None,
            "payload": payload if with_payload and kind == RESPONSE else None}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of normalised archives, fetched by the offsets in their indexes:
    ``record_id``, ``uri``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload`` (null for revisits)."""
    schema = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for b in batches for a in b.column("archive").to_pylist()):
            system, path = open_folder(archive)
            rows, size = [], 0
            with system.open_input_file(path) as file, system.open_input_stream(f"{path}.index", compression=None) as index:
                for entry in map(json.loads, index.read().splitlines()):
                    rows.append(describe(read_record(file.read_at(entry["length"], entry["offset"])), with_payload))
                    size += rows[-1]["payload_bytes"] if with_payload else 1000
                    if size >= 16 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spread(archives).mapInArrow(
        read, "record_id string, uri string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")
