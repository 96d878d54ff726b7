"""Token ids in binary files that readers can enter anywhere.

A file is a row of independent zstandard frames, one for each document, each
with its own checksum. Frames hold a document's ids as little-endian unsigned
32-bit integers, the end id last. Two skippable frames follow, which any
zstandard reader passes over: the documents' keys (signed 64-bit, the smallest
value for a null), and the seek table of zstandard's published seekable format
with every frame's compressed and plain size. So a reader finds and unpacks only
the documents it wants, and any ``zstd`` tool can unpack the whole file.

Files are written by the tasks, under names no other attempt uses. A manifest
table lists the files of the attempts that counted: after a lost executor or a
repeated task, leftover files are simply not listed.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.encoding import encoder
from adpulse.llm.tables import keep
from adpulse.session import new_output_path

END_ID = 0
NO_KEY = -(1 << 63)
KEYS_MAGIC, SEEK_MAGIC, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
LEVEL = 3
BATCH_ROWS = 2000
FRAMES_PER_TASK = 5000
MANIFEST = "part int, path string, documents long, tokens long"


class TokenFileWriter:
    """Writes one file; ``sink`` is any binary file object."""

    def __init__(self, sink, level: int = LEVEL):
        self.sink, self.keys, self.sizes = sink, [], []
        self.packer = zstandard.ZstdCompressor(level=level, write_checksum=True, write_content_size=True)

    def add(self, key: int | None, ids: bytes) -> None:
        """Add a document's ids; under 4 GiB for one document."""
        frame = self.packer.compress(ids)
        self.sink.write(frame)
        self.keys.append(NO_KEY if key is None else key)
        self.sizes.append((len(frame), len(ids)))

    def finish(self) -> None:
        keys = np.array(self.keys, "<i8").tobytes()
        table = np.array(self.sizes, "<u4").tobytes() + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.sink.write(struct.pack("<II", KEYS_MAGIC, len(keys)) + keys)
        self.sink.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)


class TokenFile:
    """Reads single documents of a file; ``source`` is a seekable binary file object."""

    def __init__(self, source):
        self.source = source
        self.source.seek(-9, os.SEEK_END)
        count, _, magic = struct.unpack("<IBI", self.source.read(9))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        self.source.seek(-(9 + 8 * count + 8 + 8 * count), os.SEEK_END)
        self.keys = np.frombuffer(self.source.read(8 * count), "<i8")
        self.source.seek(8, os.SEEK_CUR)
        sizes = np.frombuffer(self.source.read(8 * count), "<u4").reshape(-1, 2).astype(np.int64)
        self.starts = np.append(0, np.cumsum(sizes[:, 0]))
        #: Ids of all documents before each one, then of all.
        self.ids_before = np.append(0, np.cumsum(sizes[:, 1])) // 4
        self.unpacker = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.keys)

    def document(self, place: int) -> bytes:
        """Ids of the document at ``place``; fails if its checksum doesn't hold."""
        self.source.seek(int(self.starts[place]))
        return self.unpacker.decompress(self.source.read(int(self.starts[place + 1] - self.starts[place])))

    def places(self, key: int) -> list[int]:
        """Places of the documents with this key, without unpacking any."""
        return np.flatnonzero(self.keys == key).tolist()


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str | None = None, text: str = "text",
                      key: str = "doc_id", end_id: int = END_ID) -> DataFrame:
    """Encode every whole text, write the ids in ascending key order and return the manifest.

    The manifest has a row for each file: its place in the order, path,
    documents and ids. ``folder`` must be new, and shared by all executors;
    by default one is made in the session's shared storage. A null text is
    empty and has only the end id. Null keys come first, rows with equal keys
    in order of their text. The tokenizer file must be readable on executors.
    """
    spark = documents.sparkSession
    target = folder or new_output_path(spark, "token-files")
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        store, root = fs.FileSystem.from_uri(target)
        part = TaskContext.get().partitionId()
        path, writer, tokens = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.tokens.zst", None, 0
        for batch in batches:
            if writer is None:
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(path, compression=None)
                writer = TokenFileWriter(sink)
            for at in range(0, len(batch), BATCH_ROWS):
                rows = batch.slice(at, BATCH_ROWS)
                for doc, ids in zip(rows.column(0).to_pylist(), encode(rows.column(1)), strict=True):
                    writer.add(doc, ids + end)
                    tokens += len(ids) // 4 + 1
        if writer is not None:
            writer.finish()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path],
                                              "documents": [len(writer.keys)], "tokens": [tokens]})

    ordered = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange(
        F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first(), "text")
    files = keep(ordered.mapInArrow(write, MANIFEST), "token-file-manifest")
    return files.withColumn("path", F.concat(F.lit(_scheme(target)), "path"))


def _scheme(target: str) -> str:
    """``scheme://`` of a URI, so that paths within its store can be opened again."""
    return f"{target.split('://')[0]}://" if "://" in target else "file://" if target.startswith("file:") else ""


def read_token_files(spark: SparkSession, manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """What the files of a manifest say of each document: key, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id. Large files are read by several tasks, each of which
    unpacks only its own documents.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as source:
                file = TokenFile(source)
                places = range(row["first"], min(row["first"] + FRAMES_PER_TASK, len(file)))
                before = file.ids_before[places.start:places.stop + 1]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array([None if k == NO_KEY else k for k in
                                     file.keys[places.start:places.stop].tolist()], pa.int64()),
                    "start": before[:-1] + row["base"],
                    "n_tokens": np.diff(before),
                    "ids_crc32": np.array([zlib.crc32(file.document(i)) for i in places], np.int64)})

    # One row for each file: a small window however many documents there are.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    slices = based.select("path", "base", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("documents") - 1, F.lit(FRAMES_PER_TASK).cast("long"))).alias("first"))
    return slices.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)
