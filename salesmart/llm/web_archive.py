"""Web archives (WARC) in which every record can be read on its own.

Crawlers sometimes compress a whole archive as one gzip stream, of which a reader must inflate
everything before the record it wants. ``normalise_archives`` inflates such a stream once, writes
every record as a gzip member of its own and adds an index of offsets beside the archive.
"""

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared_files import open_store, written_whole
from salesmart.llm.words import slices
from salesmart.workspace import materialise, new_folder

#: Header of our own for a revisit, whose record leaves out the payload.
FULL_LENGTH = "X-Full-Payload-Length"
RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "path string, offset long, length long, record_id string, record_type string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """A response record, or a revisit of page ``original`` without the payload."""
    revisit = original is not None
    block = RESPONSE if revisit else RESPONSE + payload
    address = "".join(c for c in url or "" if c not in "\r\n")
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Target-URI: {address}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"{FULL_LENGTH}: {len(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(original)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes] | None:
    """Headers and raw bytes of the next record, or None at the end."""
    lines = [stream.readline()]
    if not lines[0]:
        return None
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    headers = {k.strip(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines[1:-1])}
    length = int(headers["Content-Length"]) + 4
    body = stream.read(length)
    if len(body) < length:
        raise EOFError("the archive ends within a record")
    return headers, b"".join(lines) + body


def _write_stream(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count, squeeze = f"{folder}/crawl-{TaskContext.get().partitionId():06d}.warc.gz", 0, zlib.compressobj(1, wbits=31)
        with written_whole(path) as put:
            for batch in slices(batches, "html"):
                for page in batch.to_pylist():
                    payload = (page["html"] or "").encode()
                    put(squeeze.compress(page_record(page["page_id"], page["url"], payload, page["original"])))
                    count += 1
            put(squeeze.flush())
        if count:
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return write


def write_archives(pages: DataFrame, folder: str | None = None, least_revisit: int = 0) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record, one gzip stream per file.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the largest
    page_id holds the payload and the others revisit it. A null html is an empty payload. Rows
    without a page_id, and repeated rows of the largest id, hold their payload themselves. Returns
    path and records per file. Other columns are ignored.
    """
    folder = folder or new_folder(pages.sparkSession, "crawl")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    held = pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_revisit).groupBy("digest").agg(F.max("page_id").alias("largest"))
    original = F.when(F.col("page_id") < F.col("largest"), F.col("largest"))
    linked = pages.join(held, "digest", "left").select("page_id", "url", "html", original.alias("original"))
    return materialise(linked.mapInArrow(_write_stream(folder), "path string, records long"))


def _normalise(folder: str):
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            target, entries, offset = f"{folder}/{path.rpartition('/')[2]}", [], 0
            store, name = open_store(path)
            with store.open_input_stream(name, compression=None) as packed, gzip.open(packed) as stream, written_whole(target) as put:
                while record := read_record(stream):
                    member = gzip.compress(record[1], 6, mtime=0)
                    put(member)
                    entries.append({"path": target, "offset": offset, "length": len(member), "record_id": record[0]["WARC-Record-ID"], "record_type": record[0]["WARC-Type"]})
                    offset += len(member)
            with written_whole(target + ".index.jsonl") as put:
                put("".join(json.dumps(e) + "\n" for e in entries).encode())
            yield pa.RecordBatch.from_pydict({"index": [target + ".index.jsonl"], "records": [len(entries)]})

    return normalise


def normalise_archives(archives: DataFrame, folder: str | None = None) -> DataFrame:
    """Rewrite each archive of ``archives`` (path) with one gzip member per record.

    A gzip stream can only be read from its start, so each archive is one task's work; it passes
    through record by record. Returns the index of all records, read from the sidecar files: path,
    offset, length, record_id and record_type. Archives may be single streams, have several members
    or be normalised already.
    """
    spark, folder = archives.sparkSession, folder or new_folder(archives.sparkSession, "archives")
    tasks = max(1, archives.count())  # a stated number keeps Spark from merging small partitions into one task
    written = materialise(archives.select("path").repartition(tasks, "path").mapInArrow(_normalise(folder), "index string, records long"))
    if written.isEmpty():
        return spark.createDataFrame([], INDEX)
    return spark.read.schema(INDEX).json(f"{folder}/*.index.jsonl")


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda value: int(n) if (n := value.removeprefix("<urn:page:").removesuffix(">")) else None
    for batch in batches:
        rows = []
        for entry in sorted(batch.to_pylist(), key=lambda e: (e["path"], e["offset"])):
            if not rows or entry["path"] != path:
                path = entry["path"]
                store, name = open_store(path)
                file = store.open_input_file(name)
            headers, raw = read_record(io.BytesIO(gzip.decompress(file.read_at(entry["length"], entry["offset"]))))
            digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
            if not revisit:
                payload = raw[-int(headers["Content-Length"]) - 4:-4].partition(b"\r\n\r\n")[2]
                if payload_digest(payload) != digest:
                    raise ValueError(f"record {headers['WARC-Record-ID']} of {path} is damaged")
            rows.append((number(headers["WARC-Record-ID"]), int(headers[FULL_LENGTH]), digest, headers["WARC-Type"], number(headers["WARC-Refers-To"]) if revisit else None))
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], PAGE)


PAGE = pa.schema({"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()})


def read_pages(index: DataFrame) -> DataFrame:
    """Per indexed record: page_id, payload_bytes and payload_digest of the full payload,
    record_type, and refers_to, the page that a revisit repeats. Payload digests are verified."""
    return index.mapInArrow(_read_pages, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
