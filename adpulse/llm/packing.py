"""Packing documents into sequences of a fixed number of tokens, by best fit.

Documents are placed from the longest to the shortest, each into the sequence with
the least room that still holds it, or into a new one. Which sequence that is
depends on lengths alone, and there are no more lengths than a sequence has tokens.
So the plan is made from the number of documents of each length: a segment tree
over the room left finds the tightest open sequences, and documents of one length
that meet sequences with the same room are placed together. The plan is that of
placing them one by one, its size depends on the sequence length and not on the
number of documents, and every document finds its own place in it by its number
among those of its length.

Texts are encoded once, where they are read; only lengths and checksums go on.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.encoding import encoder
from adpulse.llm.tables import keep

SEQUENCE_TOKENS = 2048
END_ID = 0
BATCH_ROWS = 2000
PIECES = "part int, key long, piece int, start long, length long, ids_crc32 long, nth long"
PLACES = "length long, first long, documents long, together long, sequence_id long, offset long"


class OpenSequences:
    """Sequences with room left, as (first number, count) of neighbours that have the same room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.by_room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
        # Node n has the children 2n and 2n + 1 and says whether any sequence below it is open.
        self.tree = [False] * (2 * self.leaves)

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.tree[node] = bool(self.by_room[room])
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest room of at least ``least`` that an open sequence has."""
        node = self.leaves + least
        while not self.tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.leaves

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.by_room[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        taken = self.by_room[room].pop()
        self._mark(room)
        return taken


def best_fit(counts: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Where ``counts`` documents of each length go: rows of (length, first, documents, together, sequence, offset).

    The documents numbered from ``first`` on among those of a length go to
    neighbouring sequences from ``sequence`` on, ``together`` into each, side by
    side from ``offset`` on. A sequence's room is at least halved each time, so
    it appears in at most log2(size) + 1 rows; each length opens or parts at most
    three groups of sequences. So there are under 3 * size * (log2(size) + 1) rows.
    """
    places, opened, sequences = [], OpenSequences(size), 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = opened.tightest(length)
            each = (size if room is None else room) // length
            if room is None:
                room, start, count = size, sequences, -(-left // each)
                sequences += count
            else:
                start, count = opened.take(room)
            filled = min(count, left // each)
            for used, together in ((filled, each), (int(filled < count), left - filled * each)):
                if used and together:
                    places.append((length, first, used * together, together, start, size - room))
                    opened.put(room - together * length, start, used)
                    first, left, start, count = first + used * together, left - used * together, start + used, count - used
            opened.put(room, start, count)
    return places


def document_pieces(documents: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id",
                    size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """(part, key, piece, start, length, ids_crc32, nth) of every whole text's ids with the end id.

    Texts of up to ``size`` ids are one piece. Longer ones are cut so that all
    pieces but the first are full. ``nth`` counts the pieces of the same length
    before it in the same ``part``.
    """
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer_path).encode, TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                rows = []
                for doc, ids in zip(some.column(0).to_pylist(), encode(some.column(1)), strict=True):
                    ids += end
                    n = len(ids) // 4
                    for piece, (a, b) in enumerate(pairwise([0, *range(n % size or size, n + 1, size)])):
                        rows.append((part, doc, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), seen[b - a]))
                        seen[b - a] += 1
                columns = zip(*rows, strict=True)
                kinds = (pa.int32(), pa.int64(), pa.int32(), *[pa.int64()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                                 ["part", "key", "piece", "start", "length", "ids_crc32", "nth"])

    return documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(cut, PIECES)


def packed(documents: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id",
           size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """(key, piece, start, length, ids_crc32, sequence_id, offset) of every document piece.

    ``start`` counts the document's ids before the piece, ``offset`` the ids
    before it in its sequence. A null text is empty and has the end id only;
    repeated rows are packed each. The tokenizer file must be readable on the
    executors.
    """
    spark = documents.sparkSession
    pieces = keep(document_pieces(documents, tokenizer_path, text, key, size, end_id), "document-pieces")
    by_part = keep(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # Bounded by the sequence length, see best_fit.
    places = F.broadcast(spark.createDataFrame(best_fit(counts, size), PLACES))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    numbered = pieces.join(by_part.select("length", "part", earlier.alias("earlier")), ["length", "part"]).withColumn(
        "number", F.col("earlier") + F.col("nth"))
    number = F.col("number") - F.col("first")
    found = numbered.join(places, "length").where((number >= 0) & (number < F.col("documents")))
    return found.select(
        F.col("key").alias(key), "piece", "start", "length", "ids_crc32",
        (F.col("sequence_id") + (number - number % F.col("together")) / F.col("together")).cast("long").alias("sequence_id"),
        (F.col("offset") + number % F.col("together") * F.col("length")).alias("offset"))
