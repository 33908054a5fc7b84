"""Web archives: write captures as WARC records, read them back and assemble each capture.

A capture is a request, a response and metadata, separate records that name the response
in WARC-Concurrent-To.  A page whose content was archived before is a revisit: it refers
to that response instead of repeating it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.files import open_input, open_output
from tidemark.operators.storage import stage

FILE_BYTES = 1 << 27       # an archive is closed once it is larger
READ_BYTES = 1 << 20
BATCH_BYTES = 1 << 23      # record contents handed to Spark at once
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
          "payload_digest string, block binary")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as archives state digests: five hex digits make four letters."""
    code = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(code, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, null for that page itself.

    ``pages`` needs ``page_id`` and ``payload``; payloads under ``min_bytes`` never refer.
    Only ids and digests are compared across pages.
    """
    coded = stage(pages.filter(F.octet_length("payload") >= min_bytes).select("page_id", F.sha2("payload", 256).alias("code")),
                  "payload-codes")
    first = coded.groupBy("code").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    again = stage(coded.join(first, "code").filter("page_id > refers_to").select("page_id", "refers_to"), "revisits")
    return pages.join(again, "page_id", "left")


def record(kind: str, record_id: str, date: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that archives can be cut and joined at records."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, **headers, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_uri(page_id: int, part: str = "response") -> str:
    return f"urn:page:{page_id}:{part}"


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write a request, a response or revisit, and a metadata record for every page.

    Takes ``page_id, url, payload binary, payload_digest, refers_to``.  Returns the table
    ``path, n_records`` of finished archives.  A repeated or failed task leaves archives
    that the table doesn't list; only listed ones count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, path, n, size, done = None, "", 0, 0, []
        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*(c for c in batch.columns)):
                page_id, payload, refers_to = page_id.as_py(), payload.as_py(), refers_to.as_py()
                if file is None:
                    path, n, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = open_output(path)
                uri = quote(url.as_py() or page_uri(page_id), safe="!#$%&'()*+,/:;=?@[]~")
                response = page_uri(page_id)
                about = {"WARC-Target-URI": uri, "WARC-Concurrent-To": f"<{response}>"}
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                own = {"WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest.as_py()}",
                       "Content-Type": "application/http;msgtype=response"}
                if refers_to is not None:
                    own |= {"WARC-Refers-To": f"<{page_uri(refers_to)}>", "WARC-Profile": SAME_PAYLOAD}
                data = b"".join([
                    record("request", page_uri(page_id, "request"), date, about | {"Content-Type": "application/http;msgtype=request"},
                           f"GET {uri} HTTP/1.1\r\n\r\n".encode()),
                    record("response" if refers_to is None else "revisit", response, date, own,
                           head.encode() + (payload if refers_to is None else b"")),
                    record("metadata", page_uri(page_id, "metadata"), date, about | {"Content-Type": "application/warc-fields"},
                           f"page-id: {page_id}\r\n".encode())])
                file.write(data)
                n, size = n + 3, size + len(data)
                if size > FILE_BYTES:
                    file.close()
                    done.append((path, n))
                    file = None
        if file is not None:
            file.close()
            done.append((path, n))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["path", "n_records"])

    rows = pages.select("page_id", "url", "payload", "payload_digest", "refers_to")
    return stage(rows.mapInArrow(run, "path string, n_records long"), "archives")


def unzipped(path: str) -> Iterator[bytes]:
    """The content of a gzip file of any number of members, piece by piece; plain files pass as they are."""
    with open_input(path) as file:
        data = file.read(READ_BYTES)
        if data[:2] != b"\x1f\x8b":
            while data:
                yield data
                data = file.read(READ_BYTES)
            return
        member = zlib.decompressobj(31)
        while data:
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)
            data = data or file.read(READ_BYTES)


def records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record of an archive."""
    parts, held = unzipped(path), bytearray()

    def fill(done) -> int:
        while (at := done()) < 0:
            part = next(parts, None)
            if part is None:
                return -1
            held.extend(part)
        return at

    while True:
        start = fill(lambda: next((i for i in range(len(held)) if held[i] not in b"\r\n"), -1))
        if start < 0:
            return
        del held[:start]
        end = fill(lambda: held.find(b"\r\n\r\n"))
        lines = bytes(held[:max(end, 0)]).decode("utf-8", "replace").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        if end < 0 or not lines[0].startswith("WARC/") or not headers.get("content-length", "").isdigit():
            raise ValueError(f"no WARC record where one should begin: {path}")
        stop = end + 4 + int(headers["content-length"])
        if fill(lambda: len(held) - stop if len(held) >= stop else -1) < 0:
            raise ValueError(f"the last record is cut off: {path}")
        yield headers, bytes(held[end + 4:stop])
        del held[:stop]


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives in the table ``path``: see RECORD for the columns.

    Archives may be compressed by record, as a whole or not at all.  Each is read by one
    task, a record at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for headers, block in records(path):
                    named = [headers.get(f"warc-{x}", "").strip("<>") or None
                             for x in ("record-id", "type", "concurrent-to", "refers-to", "target-uri", "date")]
                    rows.append((*named, headers.get("warc-payload-digest"), block))
                    held += len(block)
                    if held > BATCH_BYTES or len(rows) >= 10_000:
                        yield packed(rows)
                        rows, held = [], 0
                if rows:
                    yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 7 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                          [field.split()[0] for field in RECORD.split(", ")])

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(run, RECORD)


def assemble(found: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit, with the requests and metadata that name it.

    Joins records on the response's id, which the others carry in ``concurrent_to``.
    Returns ``capture_id, target_uri, response, requests, metadata``; the last two are
    arrays, ordered by record id.  Records of a response that is missing still make a row,
    with ``response`` null.  Repeated records count once.  Other record types are ignored.
    """
    body = F.struct("record_id", "type", "date", "refers_to", "payload_digest", "block")
    main = F.col("type").isin("response", "revisit")
    of_type = lambda kind: F.array_sort(F.collect_set(F.when(F.col("type") == kind, body)))
    return (found.filter(main | F.col("type").isin("request", "metadata"))
            .withColumn("capture_id", F.when(main, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id")))
            .groupBy("capture_id")
            .agg(F.first("target_uri", True).alias("target_uri"), F.first(F.when(main, body), True).alias("response"),
                 of_type("request").alias("requests"), of_type("metadata").alias("metadata")))


def http_payload(block: Column) -> Column:
    """What follows the header of an HTTP message."""
    return F.substring(block, F.length(http_header(block)) + 5, 1 << 30)


def http_header(block: Column) -> Column:
    """The header of an HTTP message; its bytes are read as Latin-1, one character each."""
    return F.substring_index(F.decode(F.substring(block, 1, 1 << 16), "ISO-8859-1"), "\r\n\r\n", 1)
