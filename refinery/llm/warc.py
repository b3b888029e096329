"""Writes web pages to WARC archives in shards, and reads them back.

Pages are sorted by id and cut into shards of a fixed number of ids, so the same pages always give
the same files. A shard's task starts a new file when the compressed size is reached. Files are
written under temporary names, renamed when complete, and count only once they stand in the
manifest; a task that runs again makes the same bytes. Pages whose payload an earlier page has
too are written as revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.words import slices
from refinery.operators.ids import assign_ids
from refinery.session import new_workspace, stored

SHARD_IDS = 5_000
FILE_BYTES = 256 << 20
#: The date in all records, unless the caller gives that of the crawl.
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))

MANIFEST = "path string, shard long, number long, records long, bytes long"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, key: str, date: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a compressed member of its own; fields without a value are left out."""
    head = {"WARC-Type": kind, "WARC-Record-ID": _record_id(key), "WARC-Date": date, **fields,
            "WARC-Block-Digest": f"sha1:{_digest(block)}", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 5, mtime=0)


def _record_id(key: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}>"


def _page_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, copy: int, date: str) -> bytes:
    """``first``: the page that this one revisits. ``copy``: how many such records went before."""
    digest = _digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Target-URI": quote(url, safe=PRINTABLE) if url else f"urn:page:{page_id}", "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Page-ID": None if page_id is None else str(page_id)}
    if first is None:
        return _record("response", f"{page_id}/{digest}" + f"/{copy}" * bool(copy), date, fields, block + payload)
    fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(f"{first}/{digest}"), "Refers-To-Page-ID": str(first)}
    return _record("revisit", f"{page_id}/{digest}/revisit/{copy}", date, fields, block)


class _Files:
    """The files of one shard after another."""

    def __init__(self, folder: str, most: int, date: str):
        self.system, self.folder = fs.FileSystem.from_uri(folder)
        self.uri, self.most, self.date = folder, most, date
        self.shard, self.number, self.out = None, 0, None

    def add(self, shard: int, record: bytes) -> Iterator[tuple]:
        if self.out and (shard != self.shard or self.bytes + len(record) > self.most):
            yield self.close()
        if shard != self.shard:
            self.shard, self.number = shard, 0
        if not self.out:
            self.name = f"pages-{shard:08d}-{self.number:04d}.warc.gz"
            self.hidden = f"{self.folder}/.{self.name}.{TaskContext.get().taskAttemptId()}"
            self.out, self.records, self.bytes = self.system.open_output_stream(self.hidden), 0, 0
            self._write(_record("warcinfo", self.name, self.date, {"WARC-Filename": self.name, "Content-Type": "application/warc-fields"},
                                b"format: WARC File Format 1.1\r\n"))
        self._write(record)
        self.records += 1

    def _write(self, record: bytes) -> None:
        self.out.write(record)
        self.bytes += len(record)

    def close(self) -> tuple:
        self.out.close()
        self.out = None
        final = f"{self.folder}/{self.name}"
        if self.system.get_file_info(final).type == fs.FileType.NotFound:
            self.system.move(self.hidden, final)
        else:  # another run of this task was faster
            self.system.delete_file(self.hidden)
        self.number += 1
        return f"{self.uri}/{self.name}", self.shard, self.number - 1, self.records, self.bytes


def _write_batches(batches: Iterable[pa.RecordBatch], folder: str, most: int, date: str) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by page; those that only tell which page a payload was first on come before
    the page's own."""
    files, done = _Files(folder, most, date), []
    page, firsts, copies = None, {}, {}
    for batch in slices(batches, "html"):
        for row in batch.to_pylist():
            if (row["shard"], row["page_id"]) != page:
                page, firsts, copies = (row["shard"], row["page_id"]), {}, {}
            if row["digest"] is not None:
                firsts[row["digest"]] = row["first"]
                continue
            payload = (row["html"] or "").encode()
            key = hashlib.sha1(payload).hexdigest()
            copy, first = copies.get(key, 0), firsts.get(key)
            copies[key] = copy + 1
            if first == row["page_id"] and not copy:
                first = None
            done += files.add(row["shard"], _page_record(row["page_id"], row["url"], payload, first, copy, date))
    if files.out:
        done.append(files.close())
    yield pa.record_batch([pa.array(list(column)) for column in zip(*done)], ["path", "shard", "number", "records", "bytes"]) if done \
        else pa.RecordBatch.from_pylist([], pa.schema([("path", pa.string()), *((n, pa.int64()) for n in ("shard", "number", "records", "bytes"))]))


def _shard_batches(batches: Iterable[pa.RecordBatch], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("page_id").fill_null(np.iinfo(np.int64).min).to_numpy()
        yield batch.append_column("shard", pa.array(np.searchsorted(bounds, ids, side="right")))


def write_archives(pages: DataFrame, folder: str, least: int = 0, shard_ids: int = SHARD_IDS, file_bytes: int = FILE_BYTES,
                   date: str = DATE) -> DataFrame:
    """Writes a record for every row of ``pages`` (``page_id`` long, ``url``, ``html``; NULL html is an empty
    payload) to a new ``folder`` that all executors can reach. Returns the manifest, one row per file.

    Of the records with one payload of ``least`` bytes or more, the first of the smallest ``page_id`` is
    the response and all others revisit it. Rows without ``page_id`` are responses.
    """
    spark = pages.sparkSession
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    pages = pages.select("page_id", "url", "html")
    html = F.coalesce("html", F.lit(""))
    keys = stored(pages.dropna(subset=["page_id"]).select("page_id", F.when(F.octet_length(html) >= least, F.sha1(html)).alias("digest")), "payloads")
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).filter("pages > 1").drop("pages")
    told = keys.join(firsts, "digest").select("page_id", "digest", "first").distinct()
    ranked = assign_ids(keys.select("page_id").distinct(), "page_id", "place")
    bounds = sorted(r.page_id for r in ranked.filter((F.col("place") > 1) & (F.col("place") % shard_ids == 1)).collect())
    rows = told.unionByName(pages, allowMissingColumns=True)
    sharded = rows.mapInArrow(partial(_shard_batches, bounds=np.array(bounds, np.int64)),
                              "page_id long, digest string, first long, url string, html string, shard long")
    written = (sharded.repartition("shard").sortWithinPartitions("shard", "page_id", F.col("digest").isNull(), "url", "html")
               .mapInArrow(partial(_write_batches, folder=folder, most=file_bytes, date=date), MANIFEST))
    return stored(written, "manifest")


def _fields(stream) -> dict[str, str]:
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(": ")
        found[name] = value
    return found


def _records(path: str) -> Iterator[dict]:
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_stream(place, compression=None) as raw, gzip.open(raw) as stream:
        while fields := _fields(stream):
            block = stream.read(int(fields["Content-Length"]))
            stream.read(4)
            if fields["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
                raise ValueError(f"{path}: damaged record {fields['WARC-Record-ID']}")
            if fields["WARC-Type"] == "warcinfo":
                continue
            head, _, payload = block.partition(b"\r\n\r\n")
            size = next(int(x[16:]) for x in head.decode().split("\r\n") if x.startswith("Content-Length: "))
            response = fields["WARC-Type"] == "response"
            number = lambda name: int(fields[name]) if name in fields else None
            yield {"page_id": number("Page-ID"), "url": fields["WARC-Target-URI"], "html": payload.decode() if response else None,
                   "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                   "record_type": fields["WARC-Type"], "refers_to": number("Refers-To-Page-ID")}


READ = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("payload_bytes", pa.int64()),
                  ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows, size = [], 0
            for record in _records(path):
                rows.append(record)
                size += record["payload_bytes"]
                if size > 8 << 20 or len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, READ)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, READ)


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per page record of the files in ``manifest``; every record's digest is checked. A revisit
    has the size and digest of its full payload, but no ``html``."""
    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(
        _read_batches, "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages and lists what the archives hold."""
    manifest = write_archives(spark.read.parquet(f"{root}/pages.parquet"), new_workspace(spark, "archives"))
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
