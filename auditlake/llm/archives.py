"""Web pages as WARC archives, each record compressed alone with a dictionary that the archive carries.

A Zstandard dictionary learnt from a sample of the records leads every file
in a skippable frame, so small records compress well and any record can be read
without the others. A payload that several pages share is stored once; the other
pages refer to it.
"""

from __future__ import annotations

import hashlib
import io
import re
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.common import read_table, saved
from auditlake.plans.workspace import work_dir

LEAST_SHARED = 100  # bytes; smaller payloads are stored again, as a reference would be as large
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS, SAMPLE_CHARS = 1000, 4096
ARCHIVE_BYTES = 256 << 20
SKIPPABLE = b"\x5d\x2a\x4d\x18"  # magic number 0x184D2A5D of the frame that holds a dictionary

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESULT = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id, url, payload: bytes, digest: str, refers_to, size: int, date: str) -> bytes:
    """One WARC record; a revisit has the response's head and no payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {safe}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {name(refers_to)}"]
    return "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def records(source) -> iter:
    """``(headers, block)`` of each record in an archive opened for reading; only one record is held at a time."""
    dictionary = None
    start = source.read(8)
    if start[:4] == SKIPPABLE:
        dictionary = zstandard.ZstdCompressionDict(source.read(int.from_bytes(start[4:], "little")))
        start = b""
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(_Joined(start, source), read_across_frames=True), 1 << 20)
    while line := plain.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := plain.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().partition(":")
            headers[key.lower()] = value.strip()
        block = plain.read(int(headers["content-length"]))
        if plain.read(4) != b"\r\n\r\n":
            raise ValueError("a record is cut off")
        yield headers, block


class _Joined:
    """What was read of a file already, and then the rest."""

    def __init__(self, start: bytes, rest):
        self.start, self.rest = start, rest

    def read(self, size: int = -1) -> bytes:
        if self.start:
            out, self.start = self.start, b""
            return out
        return self.rest.read(size)


def _learnt(samples: list[bytes]) -> bytes:
    """A dictionary from sample records; few or uniform ones serve as a dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Writes ``pages(page_id, url, html)`` as ``*.warc.zst`` files into ``folder``; returns ``(path, n_records)`` of each.

    Of pages with equal payloads of ``LEAST_SHARED`` bytes or more, the one with the
    smallest id holds it. Null pages have an empty payload. A task that runs again
    writes files of other names; only the returned ones belong to the result.
    ``folder`` may be a path or a URI that pyarrow can open.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(F.encode(html, "UTF-8"), 256).alias("digest"))
    shared = saved(pages.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id"), "shared-payloads")
    sample = pages.select("page_id", "url", "digest", F.substring("html", 1, SAMPLE_CHARS).alias("html")).orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_RECORDS)
    dictionary = _learnt([record(r.page_id, r.url, r.html.encode(), r.digest, None, len(r.html), date) for r in sample.toLocalIterator()])

    def write(batches):
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        task = TaskContext.get()
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        file, paths, counts, size = None, [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if file is None or size > ARCHIVE_BYTES:
                    if file:
                        file.close()
                    paths.append(f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{len(paths)}.warc.zst")
                    counts.append(0)
                    file, size = store.open_output_stream(f"{base}/{paths[-1]}", compression=None), 0
                    file.write(SKIPPABLE + len(dictionary).to_bytes(4, "little") + dictionary)
                payload = row["html"].encode()
                refers_to = row["first_id"] if row["first_id"] != row["page_id"] else None
                frame = packer.compress(record(row["page_id"], row["url"], b"" if refers_to is not None else payload, row["digest"], refers_to, len(payload), date))
                file.write(frame)
                size += len(frame)
                counts[-1] += 1
        if file:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], names=["path", "n_records"])

    return saved(pages.join(shared, "digest", "left").select("page_id", "url", "html", "digest", "first_id").mapInArrow(write, "path string, n_records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row for each record of the archives that ``write_archives`` returned, with the payload's digest checked."""
    def read(batches):
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        number = lambda name: int(x) if (x := name.strip("<>").rpartition(":")[2]) else None
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(f"{base}/{path}", compression=None) as source:
                    for headers, block in records(source):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["warc-payload-digest"].partition(":")[2]
                        if headers["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload in {path}: {headers['warc-record-id']}")
                        rows.append((number(headers["warc-record-id"]), headers["warc-target-uri"], int(head.rpartition(b":")[2]), digest,
                                     headers["warc-type"], number(headers.get("warc-refers-to", ""))))
                if rows:
                    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                     names=[x.split()[0] for x in RESULT.split(", ")])

    tasks = max(1, min(archives.count(), 10_000))
    return archives.select("path").repartition(tasks).mapInArrow(read, RESULT)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page and lists the records as read back from the files."""
    pages = read_table(spark, data_dir, "pages")
    folder = work_dir(spark, "warc")
    return read_archives(write_archives(pages, folder), folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
