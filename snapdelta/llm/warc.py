"""Web archives (WARC 1.1): records in key order, written to compressed files of bounded size, and read back.

Records are dealt into shards, each a range of keys.  The ranges follow from the keys and sizes alone, so the same
records always give the same files, however Spark splits its input.  A task writes one shard after the other under
temporary names, starts a new file when the compressed size reaches the limit, and renames each file once it is whole.
The manifest is written last and lists every file; readers read only what it lists.  A task that is repeated after a
lost executor writes the same bytes under the same names.

Files are written through Arrow, so the folder can be a path on a shared disk or the address of a common object store.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdelta.llm.staging import stage

SHARD_BYTES = 16 << 20
MOST_SHARDS = 1 << 14
FILE_BYTES = 1 << 30
CHUNK = 1 << 20
LEAST_KEY = -(1 << 63)
KEY = "urn:x-key:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "key long, target string, type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
FILES = "file string, records long, bytes long, sha256 string"


def base32_sha1(data: bytes) -> str:
    """A digest as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def find_revisits(records: DataFrame) -> DataFrame:
    """The records whose payload one with a lesser key has too: key, sha1 and refers_to (the least such key).

    Rows without a key refer to the least key; where no row of a payload has one, there is nothing to refer to.
    """
    digests = records.select("key", F.sha1("payload").alias("sha1"))
    first = digests.groupBy("sha1").agg(F.min("key").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    return digests.join(first, "sha1").where("not key <=> refers_to").select("key", F.unhex("sha1").alias("sha1"), "refers_to").distinct()


def shard_starts(sizes: DataFrame) -> list[int]:
    """The least key of every shard but the first, where ``sizes`` has key and payload_bytes.

    A shard ends where the running total of bytes passes a multiple of the shard size: ``SHARD_BYTES``, or more where
    there would be over ``MOST_SHARDS``.  The total is taken over sorted ranges, each summed by itself.
    """
    ranged = stage(sizes.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "archive-keys")
    totals = dict(ranged.groupBy("range").agg(F.sum("payload_bytes")).collect())
    shard_bytes = max(SHARD_BYTES, sum(totals.values()) // MOST_SHARDS)
    before, offsets = 0, []
    for part in sorted(totals):
        offsets.append((part, before))
        before += totals[part]
    if before < shard_bytes:
        return []
    within = Window.partitionBy("range").orderBy("key")  # equal keys share a total, so they stay together
    running = ranged.join(F.broadcast(sizes.sparkSession.createDataFrame(offsets, "range int, before long")), "range").select(
        "key", (F.floor((F.col("before") + F.sum("payload_bytes").over(within)) / shard_bytes)).alias("shard"))
    starts = running.where("key is not null").groupBy("shard").agg(F.min("key").alias("start")).orderBy("start").collect()
    return [row["start"] for row in starts if row["shard"] > 0]


def header(fields: dict[str, str | int]) -> bytes:
    """The header of an archive record."""
    return ("WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n").encode()


class Record(NamedTuple):
    """What is written of one row, with the SHA-1 of its payload."""

    key: int | None
    target: str | None
    payload: bytes
    sha1: bytes
    refers_to: int | None

    def encode(self, date: str) -> bytes:
        """The record with new headers and digests: a response, or a revisit that holds the response's headers only."""
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(self.payload)}\r\n\r\n".encode()
        fields = {"WARC-Type": "response" if self.refers_to is None else "revisit", "WARC-Record-ID": f"<{KEY}{'' if self.key is None else self.key}>",
                  "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{base64.b32encode(self.sha1).decode()}"}
        if self.target is not None:
            # A line break would end the field.
            fields["WARC-Target-URI"] = self.target.replace("\r", "%0D").replace("\n", "%0A")
        if self.refers_to is None:
            block += self.payload
        else:
            fields |= {"WARC-Refers-To": f"<{KEY}{self.refers_to}>", "WARC-Profile": PROFILE}
        fields |= {"WARC-Block-Digest": f"sha1:{base32_sha1(block)}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
        return header(fields) + block + b"\r\n\r\n"


def compress(record: bytes) -> bytes:
    """A gzip member of its own, without a time, so that equal records give equal bytes."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


class ArchiveFile:
    """A file that has a temporary name until it is whole."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str, date: str) -> None:
        self.store, self.path, self.name = store, f"{folder}/{name}", name
        self.temporary = f"{folder}/_{name}.{uuid.uuid4().hex}"
        self.out = store.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()
        about = "software: snapdelta\r\nformat: WARC File Format 1.1\r\n".encode()
        self.write(header({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:x-file:{name}>", "WARC-Date": date, "WARC-Filename": name,
                           "Content-Type": "application/warc-fields", "Content-Length": len(about)}) + about + b"\r\n\r\n")
        self.records = 0

    def write(self, record: bytes) -> None:
        packed = compress(record)
        self.out.write(packed)
        self.digest.update(packed)
        self.records += 1
        self.bytes += len(packed)

    def commit(self) -> tuple[str, int, int, str]:
        """Give the file its name; returns its row of the manifest."""
        self.out.close()
        self.store.move(self.temporary, self.path)
        return self.name, self.records, self.bytes, self.digest.hexdigest()


def write_archives(records: DataFrame, folder: str, date: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``records`` (key long, target string, payload binary) as archives below ``folder``; returns the manifest.

    Of equal payloads the least key is a response and the others are revisits that refer to it.  A null payload counts
    as empty.  Repeated rows are written as often as they occur.  Rows without a key come first.  ``date`` is the time of
    capture that all records state, such as ``2025-01-01T00:00:00Z``.  A file ends after the record with which it reaches
    ``file_bytes``.  An empty table gives an empty manifest.  A folder that has a manifest is left as it is, with an error.
    """
    records = records.select("key", "target", F.coalesce("payload", F.lit(b"")).alias("payload"))
    spark = records.sparkSession
    starts = shard_starts(records.select("key", F.octet_length("payload").cast("long").alias("payload_bytes")))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(starts, np.int64), keys, "right"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        current, rolled, file, done, revisit = None, 0, None, [], (None, None, None)
        for batch in batches:
            for shard, key, target, payload, sha1, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if payload is None:
                    revisit = key, sha1, refers_to
                    continue
                if file and (shard != current or file.bytes >= file_bytes):
                    done.append(file.commit())
                    file = None
                if shard != current:
                    current, rolled = shard, 0
                if not file:
                    file, rolled = ArchiveFile(store, path, f"{shard:05d}-{rolled:05d}.warc.gz", date), rolled + 1
                file.write(Record(key, target, payload, sha1, revisit[2] if revisit[:2] == (key, sha1) else None).encode(date))
        if file:
            done.append(file.commit())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["file", "records", "bytes", "sha256"])

    # What a record refers to travels as a row of its own, without a payload, and is sorted to stand before the record.
    # So payloads are shuffled once only.
    whole = records.select("key", "target", "payload", F.unhex(F.sha1("payload")).alias("sha1"))
    rows = whole.unionByName(find_revisits(records), allowMissingColumns=True)
    dealt = (rows.select(shard_of(F.coalesce("key", F.lit(LEAST_KEY))).alias("shard"), "key", "target", "payload", "sha1", "refers_to")
             .repartition(len(starts) + 1, "shard")
             .sortWithinPartitions("shard", F.asc_nulls_first("key"), "sha1", F.col("payload").isNotNull(), "target"))
    dealt.mapInArrow(write, FILES).write.json(f"{folder}/manifest")
    return spark.read.schema(FILES).json(f"{folder}/manifest")


def members(file: BinaryIO) -> Iterator[bytes]:
    """The decompressed records of an archive, one at a time."""
    packed = b""
    while packed or (packed := file.read(CHUNK)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not packed and not (packed := file.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(packed))
            packed = unpacker.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple | None:
    """A row of ``RECORDS``, or None for a record that describes the file; a digest that does not fit is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] == "warcinfo":
        return None
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Block-Digest"] != f"sha1:{base32_sha1(block)}" or not revisit and digest != base32_sha1(payload):
        raise ValueError(f"the content of {fields['WARC-Record-ID']} does not fit its digest")
    key_of = lambda name: int(text) if (text := fields.get(name, "").strip("<>").removeprefix(KEY)) else None
    length = int(http.rpartition(b"Content-Length: ")[2])
    return key_of("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], length, digest, key_of("WARC-Refers-To"), None if revisit else payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that the manifest in ``folder`` lists, with the columns of ``RECORDS``.

    Every digest is computed again and compared, and so is the number of records in a file.  The payload of a revisit is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("key", pa.int64()), ("target", pa.string()), ("type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        for batch in batches:
            for name, expected in zip(batch["file"].to_pylist(), batch["records"].to_pylist()):
                rows, size, count = [], 0, 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as file:
                    for row in filter(None, map(parse_record, members(file))):
                        rows.append(row)
                        count, size = count + 1, size + len(row[-1] or b"")
                        if size > CHUNK or len(rows) == 10_000:
                            yield as_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield as_batch(rows)
                if count != expected:
                    raise ValueError(f"{name} has {count} records where the manifest has {expected}")

    files = spark.read.schema(FILES).json(f"{folder}/manifest").select("file", "records")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORDS)
