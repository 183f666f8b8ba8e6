"""Write web records as sharded WARC files, and read them back.

Records are ordered by id and cut into shards of about equal payload size at id
boundaries that depend only on the ids and sizes, so equal input always gives equal
files.  A task writes whole shards and starts a new file when the compressed size
passes a limit.  Files are written under temporary names; a manifest of the
successful tasks' files decides which of them get their final names, so files of
lost or repeated attempts never become part of an archive.

Of records with the same payload, the one with the largest id is stored as a
``response`` and the others as ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.session import fresh_path

FILE_BYTES = 16 << 20  # compressed
SHARD_BYTES = 128 << 20  # of payload
MANIFEST = "temporary string, name string, shard bigint, part int, records bigint, bytes bigint, sha256 string"
RECORDS = "record_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(record_id: int) -> str:
    """A UUID (version 8) that carries a 64-bit id."""
    value = int(record_id) & (1 << 64) - 1
    return f"urn:uuid:{uuid.UUID(int=(value >> 32) << 96 | 8 << 76 | 2 << 62 | value & 0xFFFFFFFF)}"


def record_id(uri: str) -> int:
    """The id inside a URI made by ``record_uri``."""
    value = uuid.UUID(uri.strip("<>").removeprefix("urn:uuid:")).int
    value = (value >> 96) << 32 | value & 0xFFFFFFFF
    return value - (1 << 64) if value >> 63 else value


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _block(lines: dict[str, str]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode() + b"\r\n"


def _record(row, refers_to: int | None, date: str) -> bytes:
    """One WARC record, ready for compression."""
    revisit = refers_to is not None
    payload = b"" if revisit else (row.payload or "").encode()
    http = b"HTTP/1.1 200 OK\r\n" + _block({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(row.payload_bytes)})
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{record_uri(row.record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((row.url or "about:blank").split()),
        "WARC-Payload-Digest": "sha1:" + (base64.b32encode(row.sha1).decode() if revisit else _digest(payload)),
        "WARC-Block-Digest": "sha1:" + _digest(http + payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(payload)),
    }
    if revisit:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{record_uri(refers_to)}>"}
    return b"WARC/1.1\r\n" + _block(head) + http + payload + b"\r\n\r\n"


class _Files:
    """The files one task writes: rolled by shard and compressed size."""

    def __init__(self, folder: str, file_bytes: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.file_bytes, self.out, self.shard, self.part = file_bytes, None, None, 0

    def add(self, shard: int, record: bytes) -> Iterator[tuple]:
        if self.out and (shard != self.shard or self.size >= self.file_bytes):
            yield self.close()
        if not self.out:
            self.part = self.part + 1 if shard == self.shard else 0
            self.shard, self.records, self.size, self.sha = shard, 0, 0, hashlib.sha256()
            self.temporary = f"{uuid.uuid4().hex}.tmp"
            self.out = self.store.open_output_stream(f"{self.root}/_temporary/{self.temporary}", compression=None)
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        self.out.write(packed)
        self.sha.update(packed)
        self.records, self.size = self.records + 1, self.size + len(packed)

    def close(self) -> tuple:
        self.out.close()
        self.out = None
        return (self.temporary, f"records-{self.shard:06d}-{self.part:04d}.warc.gz", self.shard, self.part,
                self.records, self.size, self.sha.hexdigest())


def _with_shard(records: DataFrame, sizes: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Give each record a shard: consecutive ids, about ``shard_bytes`` of payload each.

    Payload is added up in id order, however the ids are spread.  Only the first id of each shard
    reaches the driver.  Ids are compared as doubles, which keeps their order.
    """
    spark, path = records.sparkSession, fresh_path(records.sparkSession, "payload-sizes")
    (sizes.select(F.col("record_id").cast("double").alias("id"), (F.col("payload_bytes") + 1).alias("size"))
     .repartitionByRange("id").withColumn("range", F.spark_partition_id()).write.parquet(path))
    ranges = spark.read.parquet(path)
    before = ranges.groupBy("range").agg(F.sum("size").alias("size")).select("range", F.coalesce(  # one row per task
        F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = F.sum("size").over(Window.partitionBy("range").orderBy("id"))
    placed = ranges.withColumn("within", within).join(F.broadcast(before), "range")
    starts = placed.groupBy(F.floor((F.col("before") + F.col("within") - 1) / shard_bytes).alias("shard")).agg(F.min("id").alias("id")).toPandas()["id"]
    starts = sorted(starts)[1:]
    if not starts:
        return records.withColumn("shard", F.lit(0)), 1
    finder = Bucketizer(splits=[float("-inf"), *starts, float("inf")], inputCol="id", outputCol="found")
    found = finder.transform(records.withColumn("id", F.col("record_id").cast("double")))
    return found.withColumn("shard", F.col("found").cast("bigint")).drop("id", "found"), len(starts) + 1


def write_warc(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html", min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES,
               shard_bytes: int = SHARD_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page below ``folder``, a URI that all executors reach; returns the manifest.

    A null payload counts as empty.  Payloads shorter than ``min_revisit_bytes`` are
    always stored in full.  Rows without an id are left out, as a record needs one.
    All records carry ``date``, so that files can be compared.
    """
    spark = pages.sparkSession
    payload = F.coalesce(pages[payload_column], F.lit(""))
    records = pages.where(pages[id_column].isNotNull()).select(
        pages[id_column].cast("bigint").alias("record_id"), pages[url_column].alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"), F.unhex(F.sha1(payload.cast("binary"))).alias("sha1"))
    facts = records.select("record_id", "payload_bytes", "sha1")
    repeated = (facts.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("sha1", "payload_bytes")
                .agg(F.max("record_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisits = facts.join(repeated, ["sha1", "payload_bytes"]).where("refers_to <> record_id")
    # A revisit's reference travels as a row of its own, sorted just before its record, so payloads are shuffled once.
    rows, n_shards = _with_shard(records.unionByName(revisits, allowMissingColumns=True), facts, shard_bytes)
    ordered = rows.repartitionById(n_shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "record_id", F.col("refers_to").asc_nulls_last())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, done, reference = _Files(folder, file_bytes), [], None
        for batch in batches:
            batch = batch.astype({"refers_to": "Int64"})
            for row in batch.itertuples(index=False):
                if row.refers_to is not pd.NA:
                    reference = row.refers_to
                    continue
                done.extend(files.add(int(row.shard), _record(row, reference, date)))
                reference = None
        if files.out:
            done.append(files.close())
        yield pd.DataFrame(done, columns=[c.split()[0] for c in MANIFEST.split(", ")])

    def rename(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.itertuples(index=False):
                source = f"{root}/_temporary/{row.temporary}"
                if store.get_file_info(source).type == fs.FileType.File:  # else an earlier attempt has moved it
                    store.move(source, f"{root}/{row.name}")
            yield batch

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/_temporary", recursive=True)
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/_written")
    spark.read.parquet(f"{folder}/_written").mapInPandas(rename, MANIFEST).write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def _lines(block: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (x.partition(": ") for x in block.decode().split("\r\n")[1:])}


def _records(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The decompressed gzip members of a file, one by one."""
    data = stream.read(chunk)
    while data:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not data and not (data := stream.read(chunk)):
                raise EOFError("the archive ends inside a record")
            parts.append(member.decompress(data))
            data = member.unused_data
        yield b"".join(parts)
        data = data or stream.read(chunk)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the manifest's files, with digests recomputed from the stored bytes.

    ``payload`` is null for revisits; ``refers_to`` is null for responses.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["name"]):
            rows, size = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for record in _records(stream):
                    head, _, rest = record.partition(b"\r\n\r\n")
                    http, _, body = rest.partition(b"\r\n\r\n")
                    head, http, body = _lines(head), _lines(http), body[:-4]
                    revisit = head["warc-type"] == "revisit"
                    stored = head["warc-payload-digest"].removeprefix("sha1:")
                    if not revisit and (stored != _digest(body) or int(http["content-length"]) != len(body)):
                        raise ValueError(f"{name}: {head['warc-record-id']} does not match its digest")
                    rows.append((record_id(head["warc-record-id"]), head["warc-target-uri"], int(http["content-length"]), stored,
                                 head["warc-type"], record_id(head["warc-refers-to"]) if revisit else None, None if revisit else body))
                    size += len(body)
                    if size > 16 << 20:
                        yield _frame(rows)
                        rows, size = [], 0
            yield _frame(rows)

    manifest = spark.read.parquet(f"{folder}/_manifest").select("name")
    # A stated number of tasks: adaptive execution would merge the few bytes of file names into one.
    return manifest.repartition(max(1, manifest.count())).mapInPandas(read, RECORDS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype({"refers_to": "Int64"})


def archive_folder(spark: SparkSession) -> str:
    """A new folder URI for an archive inside the shared working folder."""
    path = fresh_path(spark, "warc")
    return path if "://" in path else path.replace("file:", "", 1).join(["file://", ""])
