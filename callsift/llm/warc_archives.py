"""Web pages as WARC records in ZIP packages, written and read back in parallel.

A package holds ``archive/data.warc.gz``, whose records are compressed one by
one, and ``indexes/index.jsonl`` with the offset and length of each record. Both
are stored, not deflated, so a reader finds a record's bytes from the central
directory and the index alone and reads just that range.

A page whose payload was already seen is a revisit record without payload: it
refers to the page with the smallest id of the same digest. Payloads under
LEAST_SHARED bytes are always written out. Null html is an empty payload. Rows
with the smallest id of a digest are all responses, if that id is repeated.

Packages go to a folder that all executors share, through Arrow's file systems.
Each task attempt writes packages of its own name; the list of packages names
those of the attempts that succeeded, so a lost executor does no harm.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.components import stored
from callsift.llm.zip_packages import directory, read_range, stored_start
from callsift.session import FileSystem

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
LEAST_SHARED = 100
#: A package is closed when its records reach so many bytes.
PACKAGE_BYTES = 32 << 20
#: A reading task gets about so many bytes of packages: less for few packages, so that all cores have work, and never more.
LEAST_READ, MOST_READ = 2 << 20, 128 << 20
_DATE = "1970-01-01T00:00:00Z"  # the tables don't say when a page was fetched


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, length: int, refers_to: int | None) -> bytes:
    """One compressed WARC record; ``refers_to`` makes it a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    named = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": named(page_id), "WARC-Date": _DATE,
              "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": named(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(body)}).items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n", 5, mtime=0)


def parse_record(data: bytes) -> dict:
    """Fields of a record: page_id, url, record_type, refers_to, digest, length and payload (None for revisits)."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    number = lambda name: int(v) if (v := fields.get(name, "<urn:page:>")[len("<urn:page:") : -1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "length": length, "payload": None if revisit else payload}


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Pages with ``payload_digest``, ``payload_bytes`` and ``refers_to`` (null for responses)."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    signed = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("payload_digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    # Only digests that occur again are joined; the rest of the pages meet no partner.
    firsts = (signed.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    # Small payloads get a key of their own, so that a third of all pages being empty doesn't fill one task.
    key = F.when(F.col("payload_bytes") >= LEAST_SHARED, F.col("payload_digest")).otherwise(F.concat_ws("-", F.lit("small"), "page_id", "url"))
    joined = signed.withColumn("key", key).join(firsts.withColumnRenamed("payload_digest", "key"), "key", "left")
    later = F.col("first").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") > F.col("first")))
    return joined.withColumn("refers_to", F.when(later, F.col("first"))).drop("key", "first")


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as packages in ``folder``; returns their (path, size, records)."""
    FileSystem(pages.sparkSession, folder).mkdirs(f"{folder}/packages")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pafs.FileSystem.from_uri(f"{folder}/packages")
        data, index = io.BytesIO(), []

        def close() -> pa.RecordBatch:
            name, package = f"{uuid.uuid4().hex}.wacz", io.BytesIO()
            with zipfile.ZipFile(package, "w", zipfile.ZIP_STORED) as out:
                out.writestr(DATA, data.getbuffer())
                out.writestr(INDEX, "\n".join(json.dumps({"offset": a, "length": b}) for a, b in index))
            with system.open_output_stream(f"{root}/{name}") as out:
                out.write(package.getbuffer())
            row = pa.RecordBatch.from_pydict({"path": [f"{folder}/packages/{name}"], "size": [len(package.getbuffer())], "records": [len(index)]})
            return row

        for batch in batches:
            for page in batch.to_pylist():
                made = record(page["page_id"], page["url"], (page["html"] or "").encode(), page["payload_digest"], page["payload_bytes"], page["refers_to"])
                index.append((data.tell(), len(made)))
                data.write(made)
                if data.tell() >= PACKAGE_BYTES:
                    yield close()
                    data, index = io.BytesIO(), []
        if index:
            yield close()

    return stored(with_first_copies(pages).mapInArrow(write, "path string, size long, records long"), folder, "package-list")


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of packages (path, size): the fields of the page, ``payload_sha256`` as read, and the payload if wanted."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(batch["path"].to_pylist(), batch["size"].to_pylist()):
                system, name = pafs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    members = directory(file, size)
                    start = stored_start(file, members[DATA])
                    lines = read_range(file, stored_start(file, members[INDEX]), members[INDEX].size).splitlines()
                where = [json.loads(line) for line in lines]
                yield pa.RecordBatch.from_pydict({"path": [path] * len(where), "start": [start + w["offset"] for w in where], "length": [w["length"] for w in where]})

    fields = "page_id long, url string, record_type string, refers_to long, digest string, length long, payload_sha256 string, payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (f.split() for f in fields.split(", "))])
        path, file = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for row in batch.slice(at, 256).to_pylist():
                    if row["path"] != path:
                        system, name = pafs.FileSystem.from_uri(path := row["path"])
                        file = system.open_input_file(name)
                    found = parse_record(read_range(file, row["start"], row["length"]))
                    whole = found["payload"]
                    out.append(found | {"payload_sha256": None if whole is None else hashlib.sha256(whole).hexdigest(), "payload": whole if payloads else None})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    # The rows with paths and offsets are tiny, so the number of tasks follows from the bytes that they stand for.
    total = packages.agg(F.sum("size")).first()[0] or 0
    cores = packages.sparkSession.sparkContext.defaultParallelism
    share = min(max(total // (4 * cores), LEAST_READ), MOST_READ)
    tasks = max(1, -(-total // share))
    ranges = packages.select("path", "size").repartition(tasks, "path").mapInArrow(locate, "path string, start long, length long")
    # Runs of records, not packages, are dealt to tasks, so one large package doesn't keep the others waiting.
    run = F.floor(F.col("start") / max(1, share // 8))
    return ranges.repartition(tasks, F.col("path"), run).sortWithinPartitions("path", "start").mapInArrow(read, fields)
