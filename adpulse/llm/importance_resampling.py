"""Drawing the documents that are most like a target collection.

Features are runs of neighbouring words, hashed into buckets. A bucket's gain says
how much commoner it is in the target than in the documents; a document's weight
is the sum of its features' gains, looked up in one array. With a random term of
the Gumbel distribution added to the weights, the highest scores are a draw without
replacement in proportion to the exponential of the weights.

The draw sorts no losers. A distributed quickselect finds the last score to draw:
it takes some random rows as pivots, counts exactly how many rows lie before, at
and after each, and goes on between the two pivots around the wanted place. Only
the rows up to that score are then sorted and ranked, range by range.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import keep

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
PIVOTS = 16
BATCH_ROWS = 500
FIRST_KEY = -(1 << 63)
SCALE = 1000

# Bytes of digits, letters and all characters beyond ASCII stay, A-Z in lower case; others part words.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_WEIGHED = pa.struct([("words", pa.int64()), ("features", pa.int64()), ("weight", pa.int64())])


def _features(text: bytes | None, longest: int) -> tuple[int, Iterator[bytes]]:
    """Number of words of a text, and its runs of up to ``longest`` words joined by spaces."""
    words = (text or b"").translate(_FOLD).split()
    longer = (map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False)) for n in range(2, longest + 1))
    return len(words), itertools.chain(words, *longer)


def _hashed(texts: pa.Array, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, where its features end, and the buckets of all features."""
    words, ends, hashes = [], [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        n, features = _features(text, longest)
        hashes.extend(map(zlib.crc32, features))
        words.append(n)
        ends.append(len(hashes))
    return np.array(words, np.int64), np.array(ends, np.int64), np.array(hashes, np.int64) % buckets


def bucket_counts(documents: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all whole texts fall into each bucket. At most one row a bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                counts += np.bincount(_hashed(batch.column(0).slice(at, BATCH_ROWS), buckets, longest)[2], minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    total = np.zeros(buckets, np.int64)
    for row in documents.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's smoothed log ratio of target to source frequency, in whole thousandths."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weight_of(text: Column, gain: np.ndarray, longest: int = LONGEST) -> Column:
    """A struct of a text's number of words and features and the sum of its features' gains."""
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for at in range(0, len(batch), BATCH_ROWS):
                words, ends, hashes = _hashed(batch.slice(at, BATCH_ROWS), len(gain), longest)
                sums = np.append(0, np.cumsum(gain[hashes]))[np.append(0, ends)]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(words), pa.array(np.diff(ends, prepend=0)), pa.array(np.diff(sums))], fields=list(_WEIGHED)))
            yield pa.concat_arrays(parts) if parts else pa.array([], _WEIGHED)

    return F.arrow_udf(weigh, "struct<words:long,features:long,weight:long>").asNondeterministic()(text)


def _gumbel(key: Column, seed: int) -> Column:
    """The random term of a row, from a digest of its key, in whole thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _order(loss: Column | str = "loss", tie: Column | str = "tie") -> Column:
    """The composite key that rows are drawn by, the smallest first."""
    return F.struct(loss, tie)


def _key(pivot: tuple[int, int]) -> Column:
    return _order(F.lit(pivot[0]).cast("long").alias("loss"), F.lit(pivot[1]).cast("long").alias("tie"))


def kth_key(rows: DataFrame, k: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """The k-th smallest pair (loss, tie) of ``rows``, k counted from 1; there must be k rows.

    Each step leaves about one part in ``pivots`` of the rows between two
    pivots, so the steps grow with the logarithm of the rows.
    """
    rest = rows.select("loss", "tie")
    while True:
        drawn = sorted({tuple(r) for r in rest.orderBy(F.rand()).limit(pivots).collect()})
        if not drawn:
            raise ValueError("fewer rows than the place asked for")
        marks = F.array(*map(_key, drawn))
        # Rows between two pivots and rows at a pivot, in their order.
        counts = rest.groupBy(F.size(F.filter(marks, lambda p: p < _order())).alias("passed"),
                              F.array_contains(marks, _order()).alias("at")).count().collect()
        for passed, at, n in sorted(map(tuple, counts)):
            if k <= n:
                break
            k -= n
        if at:
            return drawn[passed]
        if passed:
            rest = rest.where(_order() > _key(drawn[passed - 1]))
        if passed < len(drawn):
            rest = rest.where(_order() < _key(drawn[passed]))


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``, their place by (loss, tie) from 1, found range by range."""
    ranges = keep(rows.repartitionByRange("loss", "tie").withColumn("range", F.spark_partition_id()), "drawn-documents")
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    # One row for each range: a small window however many documents there are.
    earlier = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("loss", "tie"))
    return ranges.withColumn("place", place).join(earlier, "range").withColumn("rank", F.col("earlier") + F.col("place"))


def importance_ranks(documents: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id",
                     target_text: str = "text", percent: int = PERCENT, least_words: int = LEAST_WORDS,
                     buckets: int = BUCKETS, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """(key, n_features, weight, score, rank) of every document; undrawn ones have no rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    the highest scores first, ties by the smaller key (a whole number; nulls
    first). Rows equal in both are interchangeable. A null text has no words.
    """
    gain = gains(bucket_counts(documents, text, buckets, longest), bucket_counts(target, target_text, buckets, longest))
    weighed = documents.select(F.col(key).alias("key"), weight_of(F.col(text), gain, longest).alias("w"))
    score = F.col("w.weight") + _gumbel(F.col("key"), seed)
    scored = keep(weighed.select("key", F.col("w.words").alias("words"), F.col("w.features").alias("n_features"), F.col("w.weight").alias("weight"),
                                 (-score).alias("loss"), F.coalesce(F.col("key").cast("long"), F.lit(FIRST_KEY)).alias("tie")), "importance-scores")
    fit = F.col("words") >= least_words
    wanted = scored.where(fit).count() * percent // 100
    no_rank = scored.withColumn("rank", F.lit(None).cast("long"))
    if wanted:
        last = kth_key(scored.where(fit), wanted)
        drawn = fit & (_order() <= _key(last))
        ranks = _ranked(scored.where(drawn)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
        no_rank = no_rank.where(~drawn).unionByName(ranks.select(no_rank.columns))
    return no_rank.select(F.col("key").alias(key), "n_features", "weight", (-F.col("loss")).alias("score"), "rank")


def resampled(documents: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents whose key is drawn, with their own columns; ``options`` as for ``importance_ranks``."""
    ranks = importance_ranks(documents, target, key=key, **options)
    return documents.join(ranks.where(F.col("rank").isNotNull()).select(key), key, "left_semi").select(documents.columns)

