"""Runs of words that repeat with a period, such as a sentence copied many times in a row.

A run is a stretch of words in which each equals the one a period before it. In a
run of length n and period p, n - p words stand again p words later. So each run
holds two equal k-grams at that distance, k being the least such overlap for its
period. Periods are taken in bands from a power of two to the next. For each band
the k-grams that occur again in the same text are indexed; as k is at least the
period, an occurrence and the next one are exactly one period apart. These pairs
are the seeds. Each is extended along its diagonal, the pairs of words at the same
distance, and a table of how far each diagonal is covered skips the other seeds of
the same run. The work grows with n log n, also for a text that is one long run.

K-grams are compared exactly: the name of a k-gram is made of the names of two
shorter ones that cover it, and only those that occur again keep a name.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 6
LEAST_EXPONENT = 4
BATCH_ROWS = 500

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("strongest", _RUN), ("collapsed", pa.string())])
FOUND = ("struct<runs:array<struct<start:long,length:long,period:long>>,"
         "strongest:struct<start:long,length:long,period:long>,collapsed:string>")


def guaranteed_overlap(period: int, least_length: int, least_exponent: int) -> int:
    """Words that every run of this or a longer period repeats one period later."""
    return min(max(least_length - p, (least_exponent - 1) * p) for p in range(period, period + least_length))


def _recurring(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions ``at`` whose key occurs again, by key and position, and a number for each key."""
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    group = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
    again = np.bincount(group)[group] > 1
    return at[again], group[again]


def _joined(names: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_recurring``, for the grams made of the named one at each position and the one ``step`` later."""
    at = np.flatnonzero(names[:max(0, len(names) - step)] >= 0)
    at = at[names[at + step] >= 0]
    return _recurring(names[at] * len(names) + names[at + step], at)


def _agreement(words: np.ndarray, at: int, lag: int) -> int:
    """Where the words from ``at`` on stop to equal those ``lag`` later."""
    last, step = len(words) - lag, 64
    while at < last:
        end = min(at + step, last)
        differ = words[at:end] != words[at + lag:end + lag]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 2 * step
    return at


def _extended(words: np.ndarray, seeds: np.ndarray, lags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of the stretches around seeds, each once."""
    covered: dict[int, int] = {}
    for at, lag in sorted(zip(seeds.tolist(), lags.tolist(), strict=True)):
        if at < covered.get(lag, 0):
            continue
        covered[lag] = end = _agreement(words, at, lag)
        while at and words[at - 1] == words[at - 1 + lag]:
            at -= 1
        yield at, end - at + lag, lag


def find_runs(words: np.ndarray, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> list[tuple]:
    """(start, length, period) of every run in an array of word numbers, by start and period.

    A run has its smallest period, can't be extended, and is at least
    ``least_length`` words and ``least_exponent`` periods long. Texts can be
    searched together if none shares a word number with another.
    """
    if least_exponent < 3:
        raise ValueError("runs of fewer than three periods aren't guaranteed a seed")
    names, size, period, found = np.full(len(words), -1), 1, 1, []
    at, group = _recurring(words, np.arange(len(words)))
    names[at] = group
    while True:
        overlap = guaranteed_overlap(period, least_length, least_exponent)
        while 2 * size <= overlap:
            at, group = _joined(names, size)
            names[:] = -1
            names[at] = group
            size *= 2
        at, group = _joined(names, overlap - size)
        if not len(at):
            return sorted(found)
        gaps = np.diff(at)
        seeds = np.flatnonzero((np.diff(group) == 0) & (gaps >= period) & (gaps < 2 * period))
        found += [r for r in _extended(words, at[seeds], gaps[seeds]) if r[1] >= max(least_length, least_exponent * r[2])]
        period *= 2


def _search(texts: list[bytes | None], least_length: int, least_exponent: int) -> list[tuple[list[tuple], bytes]]:
    """Runs and collapsed text of each whole text."""
    words = [(t or b"").split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes)
    numbers: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
    flat = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(words)), np.int64, int(sizes.sum()))
    runs: list[list[tuple]] = [[] for _ in texts]
    dropped = np.zeros(len(flat) + 1, np.int64)
    for start, length, period in find_runs(
            flat + np.repeat(np.arange(len(texts)), sizes) * len(numbers), least_length, least_exponent):
        n = int(np.searchsorted(ends, start, "right"))
        runs[n].append((start - int(ends[n] - sizes[n]), length, period))
        dropped[start + period] += 1
        dropped[start + length] -= 1
    kept = np.cumsum(dropped) == 0
    return [(found, b" ".join(itertools.compress(w, kept[end - len(w):end].tolist()) if found else w))
            for w, found, end in zip(words, runs, ends.tolist(), strict=True)]


def runs_of(text: Column, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> Column:
    """A struct of all runs of a text, the strongest one and the text with each run collapsed.

    Words are runs of characters without ASCII white space, numbered from 0.
    Runs come by start, then period. The strongest has the most periods, with
    ties the smallest start, then period; it is null without runs. The
    collapsed text has one space between words and keeps of each run its first
    period only. A null text has no words and collapses to an empty one.
    """
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for at in range(0, len(batch), BATCH_ROWS):
                texts = batch.slice(at, BATCH_ROWS).cast(pa.large_binary()).to_pylist()
                rows += _search(texts, least_length, least_exponent)
            as_run = lambda r: dict(zip(("start", "length", "period"), r, strict=True))
            yield pa.array([{"runs": [as_run(r) for r in runs], "collapsed": collapsed, "strongest": as_run(
                min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))) if runs else None}
                for runs, collapsed in rows], _FOUND)

    # Marked nondeterministic so that the use of several fields doesn't run it several times.
    return F.arrow_udf(search, FOUND).asNondeterministic()(text)


def run_report(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256) of each document.

    The four numbers describe the strongest run, with its periods in
    thousandths. The digests cover all runs, as lines of start, length and
    period, and the collapsed text. Repeated rows each give theirs.
    """
    found = documents.select(F.col(key).alias(key), runs_of(F.col(text)).alias("found"))
    best = F.col("found.strongest")
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        key, F.size("found.runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * found.strongest.length div found.strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.col("found.collapsed"), 256).alias("collapsed_sha256"))
