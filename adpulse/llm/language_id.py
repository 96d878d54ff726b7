"""Language identification by ranked n-gram profiles.

The method of Cavnar and Trenkle ("N-Gram-Based Text Categorization", 1994):
every language has a profile, its most frequent letter n-grams in order of
frequency. A document's own most frequent n-grams are ranked the same way, and
the language whose profile puts them in the most similar places wins. The
distance is the sum of the differences in rank; an n-gram that a profile lacks
counts as far away as possible.

N-grams have one to three characters, are taken from lower-cased words with a
space on either side, and never span words.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 1000
DOCUMENT_GRAMS = 400
CHUNK = 4_000_000


@dataclass(frozen=True)
class Profiles:
    """Ranks of n-grams: ``ranks[i, j]`` is the place of ``grams[i]`` in the profile of ``languages[j]``."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


@functools.cache
def _is_letter() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)),
                       bool, sys.maxunicode + 1)


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased words, one 0 before, between and after them; empty if no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kept = np.zeros(len(points) + 2, np.int64)
    kept[1:-1] = np.where(_is_letter()[points], points, 0)
    kept = kept[np.append(True, (kept[1:] != 0) | (kept[:-1] != 0))]
    return kept if len(kept) > 1 else kept[:0]


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text, each packed into one integer, and how often each occurs."""
    letters = _letters(text)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, max(len(letters) - 1, 0), CHUNK):
        part = letters[at:at + CHUNK + 2]
        last = len(part) - 2 if at + CHUNK + 2 < len(letters) else len(part)
        one, two = part[:last], (part[:-1] << 21 | part[1:])[:last]
        three = (part[:-2] << 42 | part[1:-1] << 21 | part[2:])[part[1:-1] != 0]
        found.append(np.unique(np.concatenate([one[one != 0], two, three]), return_counts=True))
    if len(found) < 2:
        return found[0] if found else (np.empty(0, np.int64), np.empty(0, np.int64))
    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in found])).astype(np.int64)


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch and language: each n-gram with its count."""
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            found = [count_grams(t) for t in texts]
            grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)
            yield pd.DataFrame({"language": language, "gram": grams, "n": counts})


def learn_profiles(documents: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                   sample_per_language: int = 2000, profile_size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every language named in ``documents``.

    Learns from about ``sample_per_language`` whole documents of each language,
    or all if it has fewer, chosen by a hash of their key. Rows with a null
    text, language or key are left out. Ties in frequency go to the smaller n-gram.
    Only the finished profiles reach the driver.
    """
    labelled = documents.select(F.col(key).alias("key"), F.col(text).alias("text"),
                                F.col(language).alias("language")).dropna()
    rows = {r["language"]: r["count"] for r in labelled.select("key", "language").groupBy("language").count().collect()}
    share = F.coalesce(*[F.when(F.col("language") == x, F.lit(sample_per_language / n)) for x, n in rows.items()], F.lit(0.0))
    chance = F.shiftrightunsigned(F.xxhash64("key"), 11) / F.lit(float(1 << 53))
    counts = labelled.where(chance < share).select("language", "text").mapInPandas(
        _gram_counts, "language string, gram long, n long")
    totals = counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= profile_size)
    rows = ranked.select("language", "gram", "rank").toPandas()
    languages = tuple(sorted(rows["language"].unique()))
    grams = np.unique(rows["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), profile_size, np.int32)
    ranks[np.searchsorted(grams, rows["gram"]), [languages.index(x) for x in rows["language"]]] = rows["rank"] - 1
    return Profiles(languages, grams, ranks, profile_size)


def nearest_language(text: str | None, profiles: Profiles, document_grams: int = DOCUMENT_GRAMS) -> tuple[str, float]:
    """The language with the smallest out-of-place distance, and 1 minus that distance over the largest possible."""
    grams, counts = count_grams(text or "")
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    top = grams[np.lexsort((grams, -counts))[:document_grams]]
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    known = profiles.grams[at] == top
    away = np.abs(profiles.ranks[at[known]] - np.flatnonzero(known)[:, None])
    away[profiles.ranks[at[known]] == profiles.size] = profiles.size
    distance = away.sum(0) + (len(top) - known.sum()) * profiles.size
    best = int(distance.argmin())
    return profiles.languages[best], 1 - float(distance[best]) / (len(top) * profiles.size)


def language_of(text: Column, profiles: Profiles) -> Column:
    """Struct (lang, score) of a text column.

    A null text or one without a letter is ``und`` with score 0. Equal
    distances go to the language that sorts first.
    """
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([nearest_language(t, profiles) for t in texts], columns=["lang", "score"])

    # Marked nondeterministic so that a filter on the result doesn't run it a second time.
    return F.pandas_udf(rate, "lang string, score double").asNondeterministic()(text)
