"""Token files and web archives, written by the tests and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import tokenfiles, warc


@pytest.mark.parametrize("width, block", [(2, 6), (2, 1 << 20), (4, 20)])
def test_token_counts(spark, tmp_path, monkeypatch, width, block):
    monkeypatch.setattr(tokenfiles, "BLOCK_BYTES", block)
    rng, want = np.random.default_rng(0), set()
    for f in range(4):
        sizes = rng.integers(0, 15, 12) if f else []
        tokens = [x for n in sizes for x in [*rng.integers(0, 9, n), 9]] + [1] * (f * 5 % 3)
        np.array(tokens, f"<u{width}").tofile(tmp_path / f"{f}.bin")
        starts = np.cumsum([0, *(n + 1 for n in sizes)]) if f else [0]
        want |= {(f"{f}.bin", i, int(starts[i]), int(n), True) for i, n in enumerate(sizes)}
        if f * 5 % 3:
            want.add((f"{f}.bin", len(sizes), int(starts[-1]), f * 5 % 3, False))
    files = spark.read.format("binaryFile").load(str(tmp_path)).select("path", "length")
    got = tokenfiles.token_counts(files, 9, width).collect()
    assert {(r.path.rpartition("/")[2], *r[1:]) for r in got} == want and len(got) == len(want)


def test_token_file_cut_within_a_token(spark, tmp_path):
    (tmp_path / "x.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole number"):
        tokenfiles.token_counts(spark.createDataFrame([(str(tmp_path / "x.bin"), 3)], "path string, length long"), 1).collect()


def test_archive_round_trip(spark, tmp_path):
    bodies = [b"", b"<p>WARC/1.1\r\n\r\nx</p>", b"same", b"same", b"\xff\x00", b"z" * 300_000, b""]
    rows = [(i, f"http://a.example/ü {i}\r\n" if i else None, b, "x") for i, b in enumerate(bodies)]
    pages = (spark.createDataFrame(rows, "page_id long, url string, payload binary, type string")
             .withColumn("payload_digest", warc.base32_sha1(F.col("payload"))))
    archives = warc.write_archives(warc.with_revisits(pages, 1), str(tmp_path), "2026-01-01T00:00:00Z")
    found = warc.read_archives(archives)
    got = {int(r.capture_id.split(":")[2]): r for r in warc.assemble(found.union(found)).withColumn(
        "payload", warc.http_payload(F.col("response.block"))).collect()}
    assert len(got) == len(bodies)
    for i, body in enumerate(bodies):
        assert got[i].response.type == ("revisit" if i == 3 else "response")
        assert got[i].payload == (b"" if i == 3 else body)
        assert got[i].response.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert [len(got[i].requests), len(got[i].metadata)] == [1, 1]
        assert got[i].metadata[0].block == f"page-id: {i}\r\n".encode()
    assert got[3].response.refers_to == "urn:page:2:response"


def test_other_archives(spark, tmp_path):
    text = b"".join(b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <%s>\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        kind, name, link, len(body), body) for kind, name, link, body in [
            (b"warcinfo", b"i", b"", b"software: x"), (b"request", b"a", b"WARC-Concurrent-To: <gone>\r\n", b"GET /")])
    (tmp_path / "plain.warc").write_bytes(text)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(text))
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "cut.warc").write_bytes(text[:-9])
    paths = lambda *names: spark.createDataFrame([(str(tmp_path / n),) for n in names], "path string")
    found = warc.read_archives(paths("plain.warc", "whole.warc.gz", "empty.warc"))
    assert found.count() == 4
    [row] = warc.assemble(found).collect()
    assert (row.capture_id, row.response, len(row.requests)) == ("gone", None, 1)
    with pytest.raises(Exception, match="cut off"):
        warc.read_archives(paths("cut.warc")).collect()
