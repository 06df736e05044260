"""Archives by an exact round trip, and by the parts of the format that other readers rely on."""

from __future__ import annotations

import hashlib
import os

import zstandard

from auditlake.llm.archives import SKIPPABLE, read_archives, records, write_archives

SCHEMA = "page_id long, url string, html string, digest string, path int"


def test_round_trip(spark, scratch):
    long = "<p>é</p>" * 40
    texts = [None, "", "short", "short", long, "x" * 99, "x" * 99, "y" * 100, "y" * 100, long, long, "z" * 3_000_000, "WARC/1.1\r\n\r\n"]
    texts += [f"<html><body>{i} {'text ' * (i % 40)}</body></html>" for i in range(300)]
    rows = [(i, None if i % 7 == 0 else f"http://a.example/{i} b\r\nc", t, "x", 1) for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    archives = write_archives(pages, scratch + "/warc")
    assert archives.groupBy().sum("n_records").first()[0] == len(rows)
    got = {r.page_id: r for r in read_archives(archives, scratch + "/warc").collect()}
    assert set(got) == set(range(len(rows)))
    first = {}
    for i, t in enumerate(texts):
        payload = (t or "").encode()
        holder = first.setdefault(payload, i) if len(payload) >= 100 else i
        want = (len(payload), hashlib.sha256(payload).hexdigest(), "response" if holder == i else "revisit", None if holder == i else holder)
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == want

    path = os.path.join(scratch, "warc", archives.first().path)
    data = open(path, "rb").read()
    size = int.from_bytes(data[4:8], "little")
    assert data[:4] == SKIPPABLE and size > 0
    alone = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size])).decompressobj()
    assert alone.decompress(data[8 + size:]).endswith(b"\r\n\r\n") and alone.unused_data  # one frame is one record
    payloads = [b.partition(b"\r\n\r\n")[2].decode() for h, b in records(open(path, "rb")) if h["warc-type"] == "response"]
    assert payloads and set(payloads) <= {t or "" for t in texts}


def test_empty_table(spark, scratch):
    archives = write_archives(spark.createDataFrame([], SCHEMA), scratch + "/none")
    assert read_archives(archives, scratch + "/none").collect() == []
