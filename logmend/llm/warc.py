"""Web archives with an index that is written with them.

Every page becomes one compressed WARC/1.1 record.  The task that writes an
archive file also returns, per record, the file, byte offset, length, URL and
digest; that index is a Parquet table.  Readers choose records from the index,
sort them by place and read neighbouring byte ranges together.

Pages with equal payloads of at least ``REVISIT_BYTES`` are stored once: the
largest page id holds the payload, the others are revisit records.  Each task
attempt writes a file of its own and only files named in the index count.

Defined results: null html is an empty payload, a null url has no target URI, a
null page id an empty one; repeated rows get a record each; an empty table
gives an empty index.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.llm.common import per_row, stored
from logmend.session import work_dir
from logmend.sources.tables import read_table, spread

REVISIT_BYTES = 1000
# Ranges closer than this are read together, up to the size of one read.
MAX_GAP = 64 << 10
MAX_READ = 8 << 20
# Reading tasks divide archive files at multiples of this offset.
SHARE = 64 << 20
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, page_id long, url string, digest string, record_type string"


def record(page_id, url, payload: bytes, digest: str, response_id, date: str) -> bytes:
    """One compressed record; a revisit if ``response_id`` names another page."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    revisit = response_id is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if revisit:
        head += [f"WARC-Refers-To: <{ID}{response_id}>", f"WARC-Profile: {PROFILE}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def parse(data: bytes) -> dict:
    """Headers, HTTP headers and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    warc = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[:int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc | {"http": dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), "payload": payload}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into ``folder``,
    a new folder on shared storage, and return the index."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = spread(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                                payload.alias("payload"))).withColumn("digest", F.sha1("payload"))
    copies = stored(pages.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "copies")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id"))

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None

        def rows(inputs):
            nonlocal out
            for page_id, url, body, digest, response_id in inputs:
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data, at = record(page_id, url, body, digest, response_id, date), out.tell()
                out.write(data)
                yield (name, at, len(data), page_id, url, digest,
                       "response" if response_id is None else "revisit")
            if out is not None:
                out.close()

        yield from per_row(rows, [x.split()[0] for x in INDEX.split(", ")], [
            pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()])(batches)

    index = f"{folder.rstrip('/')}/index"
    pages.join(copies, "digest", "left").select(
        "page_id", "url", "payload", "digest", refers.alias("response_id")).mapInArrow(write, INDEX).write.parquet(index)
    return pages.sparkSession.read.parquet(index)


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload`` of the index rows in ``selected``, read from the archives.  A
    revisit has no payload; its size and digest are those of the page it
    refers to.  A payload that does not match its digest is an error."""
    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)

        def joined(rows):
            group = []
            for row in rows:
                if group and (row[0] != group[0][0] or row[1] - sum(group[-1][1:]) > MAX_GAP
                              or row[1] + row[2] - group[0][1] > MAX_READ):
                    yield group
                    group = []
                group.append(row)
            if group:
                yield group

        def rows(inputs):
            name, source = None, None
            for group in joined(inputs):
                if group[0][0] != name:
                    name = group[0][0]
                    source = store.open_input_file(f"{root}/{name}")
                first = group[0][1]
                data = source.read_at(sum(group[-1][1:]) - first, first)
                for _, offset, length in group:
                    r = parse(data[offset - first:offset - first + length])
                    digest = r["WARC-Payload-Digest"].removeprefix("sha1:")
                    whole = r["WARC-Type"] == "response"
                    if whole and hashlib.sha1(r["payload"]).hexdigest() != digest:
                        raise ValueError(f"damaged record in {name} at {offset}")
                    page, refers = (r.get(k, "")[1 + len(ID):-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    yield (int(page) if page else None, r.get("WARC-Target-URI"), r["WARC-Type"],
                           int(refers) if refers else None, int(r["http"]["Content-Length"]), digest,
                           r["payload"] if whole else None)

        yield from per_row(rows, ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest",
                                  "payload"], [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(),
                                               pa.string(), pa.binary()], 200)(batches)

    return selected.select("file", "offset", "length").repartition(
        "file", F.floor(F.col("offset") / SHARE)).sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then return what the archives hold for each."""
    folder = work_dir(spark, "archives")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
