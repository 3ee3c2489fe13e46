"""Web archives (WARC) with a two-level index of their captures.

Pages are written as WARC records, each compressed by itself, so that any record can be read
without the rest of its file. The index lists captures by URL with the host's parts reversed.
Its sorted lines lie in compressed blocks, and a sparse directory holds the first key of every
block: a look-up searches the directory by halves, reads one block and then the records.

Archives are opened by the tasks themselves, through pyarrow's file systems. Their folder
must be one that all executors share.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.graphs import stored

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
BLOCK_LINES = 3000
#: Compressed records are read in slices of an archive, and a task reads several.
SLICE_BYTES = 1 << 20
TASK_BYTES = 1 << 26

_CAPTURES = "key string, page_id long, file string, offset long, length long"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for a URL; NULL and malformed URLs keep their text or ''."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*((?s:.*))$", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.coalesce(F.when(host == "", url).otherwise(key), F.lit(""))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in lines}


def parse_record(member: bytes) -> dict:
    """The fields of one compressed record; raises ValueError if its payload was damaged.

    Size and digest are those of the payload as read. A revisit has none, and names those of
    the page that it refers to.
    """
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    told = _fields(head)
    http, _, payload = rest[:int(told["content-length"])].partition(b"\r\n\r\n")
    number = lambda name: int(told[name][10:-1]) if told.get(name, "<urn:page:>") != "<urn:page:>" else None
    size, digest = int(_fields(http)["content-length"]), told["warc-payload-digest"].removeprefix("sha256:")
    if told["warc-type"] == "response":
        named, (size, digest) = (size, digest), (len(payload), hashlib.sha256(payload).hexdigest())
        if named != (size, digest):
            raise ValueError(f"record {told['warc-record-id']} is damaged")
    return {"page_id": number("warc-record-id"), "url": told.get("warc-target-uri"), "record_type": told["warc-type"],
            "refers_to": number("warc-refers-to"), "payload_bytes": size,
            "payload_digest": digest, "payload": payload}


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row into new files in ``folder`` and return where each one lies.

    Of pages with equal payloads of 100 bytes or more, that with the smallest id is a
    response and the others are revisits of it; rows that repeat that id are responses too.
    NULL payloads are empty. A task that runs again writes a file of its own, and only files
    of finished tasks are named in the result (``key``, ``page_id``, ``file``, ``offset``,
    ``length``).
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = stored(rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
                   .groupBy(F.unhex("digest").alias("same")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "repeated-payloads")
    rows = (rows.join(first, F.unhex("digest") == F.col("same"), "left")
            .select(url_key(F.col("url")).alias("key"), "page_id", "url", "payload", "digest",
                    F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            files, offsets, lengths = [], [], []
            for values in zip(*(column for column in batch.columns[1:])):
                if out is None or at > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                member = _record(*(v.as_py() for v in values), date)
                out.write(member)
                files.append(name)
                offsets.append(at)
                lengths.append(len(member))
                at += len(member)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(files, pa.string()),
                                              pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                                             ["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(run, _CAPTURES), "captures")


def build_index(captures: DataFrame, folder: str, parts: int | None = None) -> DataFrame:
    """Write the index of ``captures`` into ``folder``: one row per part with its key range.

    Each part is a file of compressed blocks of sorted lines beside its block directory.
    Captures of one URL may span blocks and parts, so a URL with very many is no burden.
    """
    parts = parts or max(1, captures.rdd.getNumPartitions())
    rows = captures.repartitionByRange(parts, "key", "page_id", "file", "offset").sortWithinPartitions(
        "key", "page_id", "file", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name, directory, lines, last = uuid.uuid4().hex, [], [], None
        with system.open_output_stream(f"{path}/{name}.blocks", compression=None) as out:
            def close_block():
                block = gzip.compress("\n".join(json.dumps(x) for x in lines).encode(), 4, mtime=0)
                directory.append([lines[0][0], out.tell(), len(block)])
                out.write(block)
                lines.clear()

            for batch in batches:
                for line in zip(*(column.to_pylist() for column in batch.columns)):
                    lines.append(line)
                    last = line[0]
                    if len(lines) == BLOCK_LINES:
                        close_block()
            if lines:
                close_block()
        if directory:
            with system.open_output_stream(f"{path}/{name}.directory", compression=None) as out:
                out.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pylist([{"part": name, "first_key": directory[0][0], "last_key": last}])

    return stored(rows.mapInArrow(run, "part string, first_key string, last_key string"), "index-parts")


def look_up(keys: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Where all captures of the URL keys in ``keys`` (column ``key``) lie.

    The driver holds one row per index part. Repeated keys are looked up once.
    """
    parts = sorted((r["first_key"], r["last_key"], r["part"]) for r in index.collect())
    shared = keys.sparkSession.sparkContext.broadcast(parts)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, lasts = [p[0] for p in shared.value], [p[1] for p in shared.value]
        for batch in batches:
            found = [(shared.value[i][2], key) for key in batch.column(0).to_pylist()
                     for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["part", "key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        part, directory, firsts, file = None, [], [], None
        block, lines, names = None, [], []
        for batch in batches:
            found = []
            for wanted, key in zip(*(column.to_pylist() for column in batch.columns)):
                if wanted != part:
                    part, block = wanted, None
                    with system.open_input_stream(f"{path}/{part}.directory", compression=None) as told:
                        directory = json.loads(told.read())
                    firsts, file = [d[0] for d in directory], system.open_input_file(f"{path}/{part}.blocks")
                for k in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                    if k != block:
                        _, offset, length = directory[k]
                        lines = [json.loads(x) for x in gzip.decompress(file.read_at(length, offset)).split(b"\n")]
                        block, names = k, [line[0] for line in lines]
                    found += lines[bisect_left(names, key):bisect_right(names, key)]
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])],
                ["key", "page_id", "file", "offset", "length"])

    wanted = keys.select("key").where("key is not null").distinct().mapInArrow(route, "part string, key string")
    return wanted.repartition("part").sortWithinPartitions("part", "key").mapInArrow(search, _CAPTURES)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the given places.

    Archives are read in slices, forwards, by as many tasks as their bytes call for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name, file = None, None
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            records, held = [], 0
            for wanted, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if wanted != name:
                    name, file = wanted, system.open_input_file(f"{path}/{wanted}")
                records.append(parse_record(file.read_at(length, offset)))
                held += len(records[-1]["payload"])
                if held > 1 << 24:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, held = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

    places = stored(captures.select("file", "offset", "length"), "places")
    held = places.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(captures.sparkSession.sparkContext.defaultParallelism, held // TASK_BYTES)
    return places.repartition(tasks, "file", F.floor(F.col("offset") / SLICE_BYTES)).sortWithinPartitions("file", "offset").mapInArrow(run, _RECORDS)
