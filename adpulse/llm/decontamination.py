"""Finding benchmark passages in documents.

Test items and documents are normalised alike: A-Z lower-cased, everything in
ASCII that is no letter or digit taken as a space. Every window of ten
consecutive item words is a pattern (an item with fewer words is one pattern),
and one Aho-Corasick automaton of all patterns reads each document once. Matches
are mapped back to words and characters of the original text.

Each Python worker builds the automaton once. A test set too large for one
automaton is searched for in blocks of items, each with its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
BLOCK_WORDS = 1_000_000
FOUND = ("struct<n_words: long, spans: array<struct<first_word: long, end_word: long, start: long, end: long>>, "
         "items: array<string>>")

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_automata: dict[str, ahocorasick.Automaton] = {}


def normalised(text: str | None) -> bytes:
    """A text's words in their original places, all other bytes as spaces."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES)


def windows(text: str | None, words: int = WINDOW_WORDS) -> list[bytes]:
    """Each run of ``words`` consecutive words of an item, or all its words if it has fewer."""
    found = normalised(text).split()
    return [b" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))] if found else []


def build_automaton(items: list[tuple[str | None, str]], words: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """Automaton of the items' windows; each pattern yields its number of words and its items' names."""
    owners: dict[bytes, set[str]] = {}
    for name, text in items:
        for window in windows(text, words):
            owners.setdefault(window, set()).update(() if name is None else (name,))
    automaton = ahocorasick.Automaton()
    for window, names in owners.items():
        # One character for each byte: positions in a match are then positions in the bytes.
        automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, tuple(names)))
    if owners:
        automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple], set[str]]:
    """Number of words, matched spans (first word, end word, start, end) and matched items of a whole text.

    Spans are merged where they overlap or touch, end exclusive; start and end count code points.
    """
    places = normalised(text)
    words = places.split()
    if not words or not len(automaton):
        return len(words), [], set()
    line = f" {b' '.join(words).decode('latin-1')} "
    matches = list(automaton.iter(line))
    if not matches:
        return len(words), [], set()
    breaks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    marked = np.zeros(len(words) + 1, np.int64)
    for at, (n, _) in matches:
        end = int(np.searchsorted(breaks, at))
        marked[end - n] += 1
        marked[end] -= 1
    hit = np.concatenate([[False], np.cumsum(marked) > 0])
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    raw = np.frombuffer(places, np.uint8)
    inside = np.concatenate([[False], raw != 32, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    points = np.append(0, np.cumsum((np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) & 0xC0) != 0x80))
    spans = [(int(a), int(b), int(points[starts[a]]), int(points[ends[b - 1]]))
             for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return len(words), spans, {name for _, (_, names) in matches for name in names}


def _merged(before: list[tuple], spans: list[tuple]) -> list[tuple]:
    """Spans of two searches as one list, merged where they overlap or touch."""
    out: list[tuple] = []
    for span in sorted([*before, *spans]):
        if out and span[0] <= out[-1][1]:
            last = out.pop()
            span = (last[0], max(last[1], span[1]), last[2], max(last[3], span[3]))
        out.append(span)
    return out


def _scanner(items: list[tuple[str | None, str]], words: int):
    """Column function that adds the matches of one block of items to those found before."""
    name = uuid.uuid4().hex

    def rate(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        if name not in _automata:
            _automata.clear()
            _automata[name] = build_automaton(items, words)
        for texts, before in batches:
            rows = []
            for text, old_spans, old_names in zip(texts, before["spans"], before["items"], strict=True):
                n, spans, names = scan(text, _automata[name])
                if old_spans is not None:
                    spans = _merged([tuple(x.values()) for x in old_spans], spans)
                    names |= set(old_names)
                rows.append((n, spans, sorted(names)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    # Marked nondeterministic so that a filter on the result doesn't run it a second time.
    return F.pandas_udf(rate, FOUND).asNondeterministic()


def _blocks(benchmark: DataFrame, text: str, key: str, block_words: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items, in blocks of about ``block_words`` words, read one partition at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col(key).cast("string").alias("name"), F.col(text).alias("text")).dropna(subset=["text"])
    for row in rows.toLocalIterator():
        block.append((row["name"], row["text"]))
        size += row["text"].count(" ") + 1
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_benchmark_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
                           item_key: str = "item_id", words: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS,
                           to: str = "matches") -> DataFrame:
    """``documents`` with a column ``to``: a struct of n_words, matched spans and matched items.

    Every document word inside any occurrence of a window lies in a span.
    Items are named by their key as text, sorted; one without a key marks
    words but isn't named. Null texts have no words; without items nothing
    matches. A column called ``to`` is replaced.
    """
    found = documents.withColumn(to, F.lit(None).cast(FOUND))
    for items in list(_blocks(benchmark, item_text, item_key, block_words)) or [[]]:
        found = found.withColumn(to, _scanner(items, words)(F.col(text), F.col(to)))
    return found


def match_summary(matches: Column) -> list[Column]:
    """n_words, n_hit, n_items, items_sha256 and contaminated of a column of matches."""
    hit = F.aggregate(matches["spans"], F.lit(0).cast("long"), lambda n, x: n + x["end_word"] - x["first_word"])
    return [matches["n_words"].alias("n_words"), hit.alias("n_hit"), F.size(matches["items"]).cast("long").alias("n_items"),
            F.sha2(F.array_join(matches["items"], ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated")]
