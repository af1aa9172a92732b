"""WARC archives of web pages with one gzip member for each record, and an index of their places.

Many tools write a whole archive as one gzip stream. To read one of its records, all before it must be
inflated. The normaliser inflates such a stream once, writes each record again as a member of its own, and
notes where it lies, so that any record can be read alone. On the way it can turn records whose payload is
known from elsewhere into revisits, which only name the record that has it.

Archives are written by the tasks themselves, through the file system that the folder's address names. Each
attempt of a task writes files of its own, and only those of finished tasks get into the tables returned
here; what a lost attempt leaves in the folder is never read. Records of any length pass through in pieces.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.shingles import map_texts
from shopwright.session import fresh_dir, materialize

#: Bytes before compression after which a writer starts a new archive.
ARCHIVE_BYTES = 1_000_000_000
#: Bytes that are copied at once.
PIECE = 1_000_000
#: Payloads that make up more than one in this many records are looked up without a shuffle.
FREQUENT = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str, how: str) -> Any:
    system, local = FileSystem.from_uri(path)
    if how == "w":
        system.create_dir(local.rsplit("/", 1)[0], recursive=True)
        return system.open_output_stream(local, compression=None)
    return system.open_input_file(local)


def _head(first: str, fields: dict[str, Any]) -> bytes:
    return "".join([first, *(f"\r\n{k}: {v}" for k, v in fields.items()), "\r\n\r\n"]).encode()


def _read_head(stream: BinaryIO) -> tuple[str, dict[str, str]] | None:
    """First line and fields of a record or of its HTTP message; none at the end of the stream."""
    first = stream.readline()
    if not first:
        return None
    fields = {}
    while (line := stream.readline().strip(b"\r\n")):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.strip()] = value.strip()
    return first.decode(errors="replace").strip(), fields


def record_name(key: int | None, archive: str, number: int) -> str:
    """Name of a page's record, unique over all archives, from which ``page_key`` reads the page's id."""
    return f"<urn:x-page:{'' if key is None else key}:{archive.rsplit('/', 1)[1].split('.')[0]}-{number}>"


def page_key(name: str | None) -> int | None:
    found = (name or "").split(":")
    return int(found[2]) if len(found) > 2 and found[2] else None


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write each page as a response record, in archives that are one gzip stream each.

    Returns (archive, number, id, payload_bytes, digest) for each record. A null text is an empty payload, a
    null address an empty one; rows that repeat an id each get a record. Ids are whole numbers or null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink = stream = None
        path, number, size = "", 0, ARCHIVE_BYTES
        for batch in batches:
            rows = []
            for key, url, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= ARCHIVE_BYTES:
                    if stream:
                        stream.close()
                        sink.close()
                    path, number, size = f"{folder}/whole/{uuid.uuid4().hex}.warc.gz", 0, 0
                    sink = _open(path, "w")
                    stream = gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=1, mtime=0)
                payload = (text or "").encode()
                digest = hashlib.sha1(payload)
                http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
                stream.write(_head("WARC/1.1", {
                    "WARC-Type": "response", "WARC-Record-ID": record_name(key, path, number), "WARC-Date": date,
                    "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
                    "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest.digest()).decode(),
                    "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(payload)}))
                for part in (http, payload, b"\r\n\r\n"):
                    stream.write(part)
                rows.append((path, number, key, len(payload), digest.hexdigest()))
                number, size = number + 1, size + len(payload)
            if rows:
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["archive", "number", "id", "payload_bytes", "digest"])
        if stream:
            stream.close()
            sink.close()

    rows = pages.select(F.col(id_col).cast("long"), url_col, text_col)
    return materialize(map_texts(rows, run, "archive string, number long, id long, payload_bytes long, digest string"), "records")


def repeated_payloads(records: DataFrame, smallest: int = 1000) -> DataFrame:
    """(archive, number, kept) of each record whose payload another one keeps: the one with the largest id.

    Only payloads of ``smallest`` bytes or more count. ``kept`` is that record's archive, number and id.
    """
    large = records.where(F.col("payload_bytes") >= smallest)
    groups = large.groupBy("digest").agg(F.max(F.struct("id", "archive", "number")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    groups = materialize(groups, "payloads")
    often = F.col("n") * FREQUENT > records.count()
    # at most FREQUENT groups can be that large, so their table is small whatever the input
    found = large.join(F.broadcast(groups.where(often)), "digest", "left")
    rest = found.where("kept is null").drop("kept", "n").join(groups.where(~often), "digest")
    both = found.where("kept is not null").select("archive", "number", "kept").unionByName(rest.select("archive", "number", "kept"))
    return both.where("archive <> kept.archive or number <> kept.number")


def _rewrite(source: BinaryIO, sink: Any, known: dict[int, str]) -> Iterator[tuple[int, int, int, str, str, str]]:
    """Write each record of a stream as its own member; yield number, offset, length, type, name and address."""
    number = offset = 0
    while head := _read_head(source):
        version, fields = head
        if not version:
            continue
        left, length = int(fields["Content-Length"]), 0
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        if number in known:
            begin = source.tell()
            http = _head(*_read_head(source))
            left -= source.tell() - begin
            fields |= {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": known[number], "Content-Length": str(len(http))}
            out = member.compress(_head(version, fields) + http)
        else:
            out = member.compress(_head(version, fields))
        while left:
            piece = source.read(min(left, PIECE))
            if not piece:
                raise EOFError(f"record {number} ends early")
            left -= len(piece)
            if number not in known:
                sink.write(out)
                length += len(out)
                out = member.compress(piece)
        source.read(4)
        out += member.compress(b"\r\n\r\n") + member.flush()
        sink.write(out)
        length += len(out)
        yield number, offset, length, fields.get("WARC-Type", ""), fields.get("WARC-Record-ID", ""), fields.get("WARC-Target-URI", "")
        number, offset = number + 1, offset + length


def normalise(archives: DataFrame, folder: str, repeats: DataFrame | None = None) -> DataFrame:
    """Rewrite archives (column ``archive``) with one gzip member for each record; return the offset index.

    The index has archive, record_offset, record_length, record_type, record_id and uri for each record, and is
    stored beside the new archives. Records in ``repeats``, as ``repeated_payloads`` finds them, become revisits.
    Archives that have a member for each record already come out the same. One that ends within a record stops
    the job with an error, so that nothing is lost unseen.
    """
    files = archives.select("archive").where("archive is not null").distinct()
    if repeats is None:
        listed = files.withColumn("repeats", F.expr("cast(null as array<struct<number:long,kept:struct<id:long,archive:string,number:long>>>)"))
    else:  # an archive is of bounded size, and so is its list
        listed = files.join(repeats.groupBy("archive").agg(F.collect_list(F.struct("number", "kept")).alias("repeats")), "archive", "left")
    listed = materialize(listed, "archive-list")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, repeats in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                known = {r["number"]: record_name(r["kept"]["id"], r["kept"]["archive"], r["kept"]["number"]) for r in repeats or ()}
                new = f"{folder}/records/{uuid.uuid4().hex}.warc.gz"
                with _open(path, "r") as raw, gzip.GzipFile(fileobj=raw) as source, _open(new, "w") as sink:
                    rows = [(new, *row[1:]) for row in _rewrite(source, sink, known)]
                if rows:
                    names = ["archive", "record_offset", "record_length", "record_type", "record_id", "uri"]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    spread = listed.repartition(max(listed.count(), 1))  # a task for each archive
    index = spread.mapInArrow(run, "archive string, record_offset long, record_length long, record_type string, record_id string, uri string")
    index.write.parquet(f"{folder}/index")
    return archives.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the indexed records, each from its own place in its archive.

    Returns (id, record_type, payload_bytes, payload_digest, refers_to) and, if asked for, the payload: null
    for revisits, whose size and SHA-1 digest are those of the payload that they name.
    """
    names = ["id", "record_type", "payload_bytes", "payload_digest", "refers_to"] + ["payload"] * payloads

    def one(file: Any, offset: int, length: int) -> tuple[Any, ...]:
        file.seek(offset)
        with gzip.GzipFile(fileobj=pa.BufferReader(file.read(length))) as record:
            _, fields = _read_head(record)
            begin = record.tell()
            http = _read_head(record)[1] if fields.get("Content-Type", "").startswith("application/http") else {}
            payload = record.read(int(fields["Content-Length"]) - (record.tell() - begin))
        key = page_key(fields.get("WARC-Record-ID"))
        if fields["WARC-Type"] == "revisit":
            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            return key, "revisit", int(http["Content-Length"]), digest, page_key(fields["WARC-Refers-To"]), None
        return key, fields["WARC-Type"], len(payload), hashlib.sha1(payload).hexdigest(), None, payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()][: len(names)]
        for batch in batches:
            places = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for path, rows in groupby(places, key=lambda r: r[0]):
                with _open(path, "r") as file:
                    found, size = [], 0
                    for _, offset, length in rows:
                        found.append(one(file, offset, length)[: len(names)])
                        size += length
                        if size > 4 * PIECE:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)
                            found, size = [], 0
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    kind = "id long, record_type string, payload_bytes long, payload_digest string, refers_to long" + ", payload binary" * payloads
    return index.select("archive", "record_offset", "record_length").mapInArrow(run, kind)


def archive_pages(pages: DataFrame, folder: str | None = None, smallest: int = 1000) -> DataFrame:
    """Archive pages under ``folder`` (or a fresh one in the shared work folder) and return the offset index.

    Equal payloads of ``smallest`` bytes or more are stored once, under the largest page id.
    """
    folder = folder or fresh_dir(pages.sparkSession, "archives")
    records = write_archives(pages, folder)
    return normalise(records, folder, repeated_payloads(records, smallest))
