"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has one bit for each of 64 hash bits: 1 if the bit is set in over
half of the document's word shingles. Documents whose fingerprints differ in few
bits are linked, and linked documents form groups.

The links come from walking a binary trie of the distinct fingerprints against
itself: pairs of nodes go down together, their differing bits add up, and a pair
that exceeds the budget is dropped with everything below it. The upper levels of
one trie can't be pruned, as any two short prefixes are within the budget. So the
64 bits are cut into two blocks more than the budget has bits, and there is one
trie for each choice of two blocks, with these on top. Two fingerprints within the
budget agree wholly in at least two blocks, so in some trie they share the whole
top, and each walk can start below it.

Each step down is a join on the parent node. A node has at most 256 children in a
step and few partners within the budget, so no key gathers many rows, however
many near copies a text has.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tables import keep
from adpulse.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64
STEP = 8
CHUNK = 50_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of a whole text.

    Words are runs without ASCII white space, A-Z lower-cased. Repeated
    shingles count each time. A text with fewer words than a shingle has them
    all as its only shingle; one without words, or a null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    spans = len(words) - width + 1
    starts, ends = starts[:spans].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, spans, CHUNK):
        hashes = [xxhash.xxh64_intdigest(line[a:b], SEED)
                  for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK], strict=True)]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, BITS // 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(ones * 2 > spans).tobytes(), "big")


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column as a (signed) long."""
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(rate, "long")(text)


def _tops(max_bits: int) -> list[list[tuple[int, int]]]:
    """For each trie the (shift, width) of the blocks of bits in its order, the two shared ones first."""
    cuts = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(a, b - a) for a, b in itertools.pairwise(cuts)]
    return [[*top, *(b for b in blocks if b not in top)] for top in itertools.combinations(blocks, 2)]


def _reordered(fingerprint: Column, blocks: list[tuple[int, int]]) -> Column:
    """The fingerprint with its blocks of bits in another order."""
    out, at = F.lit(0).cast("long"), BITS
    for shift, width in blocks:
        at -= width
        block = F.shiftrightunsigned(fingerprint, shift).bitwiseAND(F.lit((1 << width) - 1))
        out = out.bitwiseOR(F.shiftleft(block, at))
    return out


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a != b, of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    Each pair comes once or more often; a null fingerprint has no links.
    """
    value = F.col("fingerprint")
    tries = _tops(max_bits)
    shared = min(sum(width for _, width in blocks[:2]) for blocks in tries)
    leaves = fingerprints.select("fingerprint").dropna().distinct().select("fingerprint", F.inline(F.array(*[
        F.struct(F.lit(i).alias("trie"), _reordered(value, blocks).alias("leaf"))
        for i, blocks in enumerate(tries)])))
    node = lambda depth: F.shiftrightunsigned("leaf", BITS - depth)
    top = ["trie", node(shared).alias("top")]
    crowded = leaves.groupBy(*top).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    leaves = keep(leaves.withColumn("top", node(shared)).join(crowded, ["trie", "top"], "left_semi"), "trie-leaves")
    pairs = leaves.select("trie", F.col("top").alias("a"), F.col("top").alias("b"), F.lit(0).alias("bits")).distinct()
    for depth in range(shared, BITS, STEP):
        below = min(depth + STEP, BITS)
        nodes = leaves.select("trie", node(depth).alias("parent"), node(below).alias("child")).distinct()
        left = nodes.select("trie", F.col("parent").alias("a"), F.col("child").alias("next_a"))
        right = nodes.select("trie", F.col("parent").alias("b"), F.col("child").alias("next_b"))
        step = F.lit((1 << (below - depth)) - 1)
        bits = F.col("bits") + F.bit_count(F.col("next_a").bitwiseXOR(F.col("next_b")).bitwiseAND(step))
        pairs = pairs.join(left, ["trie", "a"]).join(right, ["trie", "b"]).where(
            (bits <= max_bits) & ((F.col("a") != F.col("b")) | (F.col("next_a") <= F.col("next_b")))).select(
            "trie", F.col("next_a").alias("a"), F.col("next_b").alias("b"), bits.alias("bits"))
    pairs = pairs.where(F.col("a") != F.col("b")).select("trie", "a", "b")
    names = leaves.select("trie", F.col("leaf").alias("a"), F.col("fingerprint").alias("from"))
    others = leaves.select("trie", F.col("leaf").alias("b"), F.col("fingerprint").alias("to"))
    return pairs.join(names, ["trie", "a"]).join(others, ["trie", "b"]).select(
        F.col("from").alias("a"), F.col("to").alias("b"))


def near_duplicate_groups(documents: DataFrame, text: str = "text", key: str = "doc_id",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``documents``.

    ``component_id`` is the smallest key that links lead to, the document's
    own included. Rows with equal fingerprints are one group from the start;
    only one row for each distinct fingerprint takes part in the search.
    """
    marked = keep(documents.select(F.col(key).alias("key"), fingerprint_of(F.col(text), shingle_words).alias(
        "fingerprint")), "fingerprints")
    firsts = keep(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(firsts, max_bits), "a", "b", "group")
    grouped = firsts.join(groups, firsts["fingerprint"] == groups["id"], "left").select(
        "fingerprint", "first", F.coalesce("group", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = keep(grouped.join(smallest, "group").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(labels, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def fingerprint_text(fingerprint: Column) -> Column:
    """The fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def without_near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id",
                            shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, the one with the smallest key, with all its columns.

    Of rows with the same key one stays. Rows without a key can't be named in
    a group and are all kept.
    """
    groups = near_duplicate_groups(documents, text, key, shingle_words, max_bits)
    first = groups.where(F.col(key) == F.col("component_id")).select(key)
    chosen = documents.join(first, key, "left_semi").dropDuplicates([key])
    return chosen.unionByName(documents.where(F.col(key).isNull()))
