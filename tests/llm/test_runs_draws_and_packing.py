"""Periodic runs, drawing by importance and packing against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm import importance_resampling as resampling
from adpulse.llm import packing, periodic_runs
from tests.llm.test_documents import ODD, documents, prose, vocabulary


def runs_by_hand(words, least_length=6, least_exponent=4):
    found = []
    for period in range(1, len(words) // least_exponent + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + period
                stretch = words[start:start + length]
                if length >= max(least_length, least_exponent * period) and not any(
                        stretch[p:] == stretch[:-p] for p in range(1, period)):
                    found.append((start, length, period))
                start = None
    return sorted(found)


def repetitive(rng):
    """Few different words, from some place on repeated with a period."""
    n, kinds = rng.randrange(70), rng.choice([2, 3, 8])
    words = [rng.randrange(kinds) for _ in range(n)]
    a, p = rng.randrange(n + 1), rng.randrange(1, 12)
    return [w if i < a or rng.random() < 0.01 else words[a + (i - a) % p] for i, w in enumerate(words)]


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = repetitive(rng)
        for least in ((6, 4), (20, 3), (1, 5)):
            assert periodic_runs.find_runs(np.array(words, np.int64), *least) == runs_by_hand(words, *least)
    assert periodic_runs.find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    with pytest.raises(ValueError):
        periodic_runs.find_runs(np.zeros(9, np.int64), least_exponent=2)


def test_run_report_of_whole_texts(spark):
    rng = random.Random(2)
    texts = [*ODD, *(" \t".join(f"é{w}" for w in repetitive(rng)) for _ in range(200))]
    docs = documents(spark, texts).withColumn("found", F.lit("clash"))
    got = {r.doc_id: r for r in periodic_runs.run_report(docs.union(docs)).distinct().collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_hand(words)
        dropped = {w for s, n, p in runs for w in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else None
        assert tuple(got[i]) == (
            i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(" ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_drawn_documents_match_a_sort_of_all(spark):
    rng = random.Random(3)
    texts = [*ODD, "A-b Ab9 É é", *(prose(rng, rng.choice(["aa", "bb"]), rng.randrange(1, 60)) for _ in range(300))]
    target = documents(spark, [prose(rng, "bb", 30).upper() for _ in range(9)] + [None])
    docs = documents(spark, texts)
    for longest in (1, 2):
        def buckets(text):
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            grams = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
            return len(words), [zlib.crc32(g.encode()) % 500 for g in grams]

        s = Counter(b for t in texts for b in buckets(t)[1])
        t = Counter(b for r in target.collect() for b in buckets(r.text)[1])
        gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)}
        want, order = {}, []
        for i, text in enumerate(texts):
            words, found = buckets(text)
            h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
            weight = sum(gain[b] for b in found)
            want[i] = [i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
            order += [(-want[i][3], i)] if words >= 5 else []
        for place, (_, i) in enumerate(sorted(order)[:30 * len(order) // 100], 1):
            want[i][4] = place
        got = resampling.importance_ranks(docs, target, percent=30, least_words=5, buckets=500, longest=longest, seed=7)
        assert {r.doc_id: list(r) for r in got.collect()} == want
    drawn = resampling.resampled(docs, target, percent=30, least_words=5, buckets=500, longest=2, seed=7)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {i for i, w in want.items() if w[4]}


def test_drawing_with_ties_repeats_and_empty_tables(spark):
    docs = documents(spark, ["one two three"] * 4).withColumn("doc_id", F.when(F.col("doc_id") > 1, F.lit(5)))
    ranks = resampling.importance_ranks(docs, docs.limit(0), percent=75, least_words=1).collect()
    assert sorted(r.rank or 0 for r in ranks) == [0, 1, 2, 3] and len({r.score for r in ranks if r.doc_id is None}) == 1
    assert resampling.importance_ranks(docs.limit(0), docs).count() == 0
    rows = spark.range(4000).select((F.col("id") % 7).alias("loss"), (F.col("id") % 1000).alias("tie"))
    ordered = sorted(map(tuple, rows.collect()))
    assert all(resampling.kth_key(rows, k, pivots=3) == ordered[k - 1] for k in (1, 1777, 4000))


def test_plan_is_best_fit_one_by_one():
    rng = random.Random(4)
    for _ in range(1000):
        size = rng.choice([5, 16, 33, 100])
        items = [rng.randrange(1, size + 1) for _ in range(rng.randrange(90))]
        rooms = []
        for item in sorted(items, reverse=True):
            fitting = [r for r in rooms if r >= item]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else size) - item)
        used, placed = Counter(), Counter()
        for length, first, count, together, sequence, offset in packing.best_fit(Counter(items), size):
            assert first == placed[length]
            placed[length] += count
            for i in range(count):
                assert used[sequence + i // together] == offset + i % together * length
                used[sequence + i // together] += length
        assert placed == Counter(items) and sorted(size - n for n in used.values()) == sorted(rooms)


def test_packed_sequences_hold_every_token(spark):
    rng = random.Random(5)
    texts = [*ODD, *(prose(rng, "aa", rng.randrange(120)) for _ in range(200))]
    docs = documents(spark, texts)
    rows = packing.packed(docs.union(docs).repartition(5), vocabulary(), size=64).collect()
    tokenizer, sequences, pieces = Tokenizer.from_file(vocabulary()), {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault((r.doc_id, r.piece), []).append(r)
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            both = pieces.pop((i, piece))
            crc = zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b]))
            assert [(r.start, r.length, r.ids_crc32) for r in both] == [(a, b - a, crc)] * 2
    assert not pieces
    assert packing.packed(docs.limit(0), vocabulary()).count() == 0
