"""Page archives in WARC format: a deterministic sharded writer, and a reader.

Pages are sorted by id and cut into shards of similar size; each task writes its shard as
gzip files, starting a new one whenever the compressed size reaches a limit. Headers and digests
are made anew from the payload. A file is written under a temporary name and moved into place when
complete; the manifest, which Spark commits last, lists the files that count. So a lost or repeated
attempt leaves at most files that no manifest names, and the same pages give the same bytes.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.llm.tables import cut_lineage
from kibble.sources.tables import read_table, work_dir

#: Compressed size at which a file is closed, and payload bytes aimed at for each shard, which is one task.
FILE_BYTES, SHARD_BYTES = 64 << 20, 64 << 20
#: The date that every record carries, so that reruns write the same bytes.
RECORD_DATE = datetime(2000, 1, 1, tzinfo=UTC)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_text(value: str) -> str:
    """A header value on one line: white space and control characters are percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def _record_id(page_id: int | None, content: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {content}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to another page's response."""
    date = RECORD_DATE.strftime("%Y-%m-%dT%H:%M:%SZ")
    digest = payload_digest(payload)
    name = _record_id(page_id, digest) if refers_to is None else _record_id(page_id, f"revisit {url} {digest}")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": _header_text(url or "urn:unknown"),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["WARC-Refers-To-Page"] = str(refers_to)
    if page_id is not None:
        fields["WARC-Page-ID"] = str(page_id)
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write_shard(folder: str, shard: int, rows: Iterable[tuple], file_bytes: int) -> Iterator[tuple[str, int, int]]:
    """Write records as gzip members; yields each finished file's name, records and bytes."""
    store, root = fs.FileSystem.from_uri(folder)
    rows, part, pending = iter(rows), 0, None
    pending = next(rows, None)
    while pending is not None:
        name = f"pages-{shard:06d}-{part:04d}.warc.gz"
        temporary = f"{root}/_temporary-{uuid.uuid4().hex}-{name}"
        count = size = 0
        with store.open_output_stream(temporary, compression=None) as out:
            while pending is not None and size < file_bytes:
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                member = packer.compress(record(*pending)) + packer.flush()
                out.write(member)
                count, size = count + 1, size + len(member)
                pending = next(rows, None)
        store.move(temporary, f"{root}/{name}")
        yield name, count, size
        part += 1


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """For every page whose payload occurs again: the page with the largest id that holds the response."""
    large = pages.where(F.col("size") >= min_bytes)
    groups = large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    return large.join(groups, "digest").select("page_id", "digest", "holder")


def _shard_starts(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """First ids of the shards after the first: a page's shard follows from the payload bytes of all smaller ids.

    Sizes are added up within partitions in id order, and from partition to partition. Eight bytes for each
    shard reach the driver.
    """
    sized = pages.groupBy("page_id").agg(F.sum("size").alias("size")).repartitionByRange("page_id")
    sized = cut_lineage(sized.select(F.spark_partition_id().alias("part"), "page_id", "size"))

    def total_before(*order: str, within: tuple[str, ...] = ()) -> Column:
        earlier = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("size").over(earlier), F.lit(0))

    parts = sized.groupBy("part").agg(F.sum("size").alias("size")).select("part", total_before("part").alias("start"))
    placed = sized.withColumn("before", total_before("page_id", within=("part",))).join(F.broadcast(parts), "part")
    firsts = placed.groupBy(F.expr(f"(start + before) div {int(shard_bytes)}")).agg(F.min("page_id").alias("page_id"))
    return np.sort(firsts.select("page_id").toArrow()["page_id"].to_numpy())[1:]


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return the manifest.

    ``folder`` must be new and reachable from all executors. Of records with equal payloads of at
    least ``min_revisit_bytes`` bytes, the one with the largest page id holds the payload and the others
    are revisits that refer to it; of rows that repeat page id and payload, one holds it. A NULL
    html is an empty payload. Pages without an id come first and always hold their payload.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    brief = rows.select("page_id", F.unhex(F.sha1("html")).alias("digest"), F.octet_length("html").alias("size")).where("page_id is not null")
    brief.write.parquet(f"{folder}/_pages")
    brief = spark.read.parquet(f"{folder}/_pages")
    starts = _shard_starts(brief, shard_bytes)

    # a page's revisit notes travel with it and sort before it, so that payloads are shuffled once
    notes = _revisits(brief, min_revisit_bytes).distinct()
    notes = notes.select("page_id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "holder")
    whole = rows.select("page_id", F.lit(1).alias("kind"), "url", "html", F.lit(None).cast("binary").alias("digest"), F.lit(None).cast("long").alias("holder"))

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page_id.to_numpy(), "right").astype(np.int32))

    dealt = notes.union(whole).withColumn("shard", shard_of(F.coalesce("page_id", F.lit(-(1 << 63)))))
    dealt = dealt.repartitionById(len(starts) + 1, F.col("shard")).sortWithinPartitions("shard", "page_id", "kind", "url", "html")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[int, tuple]]:
            page, held = None, {}
            for batch in batches:
                columns = [batch.column(i) for i in range(batch.num_columns)]
                for i in range(batch.num_rows):
                    page_id, kind, url, text, digest, holder, shard = (c[i].as_py() for c in columns)
                    if page_id != page:
                        page, held = page_id, {}
                    if kind == 0:
                        held[digest] = holder
                        continue
                    payload = text.encode()
                    digest = hashlib.sha1(payload).digest() if held else None
                    target = held.get(digest)
                    if target == page_id:
                        held[digest], refers_to = (page_id,), None  # later rows with this id and payload revisit this one
                    else:
                        refers_to = target[0] if isinstance(target, tuple) else target
                    yield shard, (page_id, url, payload, refers_to)

        stream = records()
        ahead = next(stream, None)
        while ahead is not None:
            now = ahead[0]

            def one_shard() -> Iterator[tuple]:
                nonlocal ahead
                while ahead is not None and ahead[0] == now:
                    yield ahead[1]
                    ahead = next(stream, None)

            for name, count, size in _write_shard(folder, now, one_shard(), file_bytes):
                yield pa.RecordBatch.from_pydict({"file": [name], "records": [count], "bytes": [size]})

    dealt.mapInArrow(run, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_records(stream, chunk: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in a gzip stream of WARC records."""
    data, packer = bytearray(), zlib.decompressobj(31)

    def more() -> bool:
        nonlocal packer
        raw = packer.unused_data or stream.read(chunk)
        if packer.eof:
            raw, packer = packer.unused_data or raw, zlib.decompressobj(31)
        if not raw:
            return False
        data.extend(packer.decompress(raw))
        return True

    while True:
        while (end := data.find(b"\r\n\r\n")) < 0:
            if not more():
                return
        lines = data[:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        need = end + 4 + int(headers["Content-Length"]) + 4
        while len(data) < need:
            if not more():
                raise EOFError("the file ends inside a record")
        yield headers, bytes(data[end + 4 : need - 4])
        del data[:need]


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of all files that the manifest lists, each digest checked against its content.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` of the
    full payload, ``refers_to``, and ``html`` (NULL for revisits).
    """
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "html"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in read_records(stream):
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        http, _, payload = block.partition(b"\r\n\r\n")
                        response = headers["WARC-Type"] == "response"
                        if payload_digest(block) != headers["WARC-Block-Digest"][5:] or response and payload_digest(payload) != digest:
                            raise ValueError(f"digest of {headers['WARC-Record-ID']} in {name} does not match")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        numbers = [int(headers[k]) if k in headers else None for k in ("WARC-Page-ID", "WARC-Refers-To-Page")]
                        rows.append((numbers[0], headers["WARC-Target-URI"], headers["WARC-Type"], size, digest, numbers[1], payload.decode() if response else None))
                        held += len(payload)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string"
    # The number of tasks is fixed: left open, Spark would merge the manifest's few bytes into one task.
    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(run, schema)


def page_archive_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages in a new folder, read the archive back, and describe each page's record."""
    folder = work_dir(spark, "warc")
    manifest = write_archive(read_table(spark, base, "pages"), folder)
    return read_archive(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
