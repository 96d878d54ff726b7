"""Finding credentials in documents through a trigram index.

A pattern such as ``token\\s*=`` can only match a text that holds "tok", "oke"
and "ken". From each rule's regular expression follows which trigrams must occur
together. An inverted index lists the documents of each such trigram; the rule's
lists are intersected, and only the documents left are searched with the
expression itself. A rule without mandatory trigrams, such as a run of
hexadecimal digits, searches every document.

Only Spark's own functions touch the texts.
"""

from __future__ import annotations

import re._parser as regex_parser
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tables import keep

SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the group that holds the value."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # The runs of 24 and more are the runs of any length that are long enough.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("repository_token", r"ghp_[A-Za-z0-9]+", 0, 40),
)
BASE_KINDS = ("assign", "access", "hex")
GAP = "\0"
#: Matches whose places are summed up together.
BLOCK = 256


def _literals(items) -> set[str]:
    """Every way to spell the fixed parts of an expression, with ``GAP`` where anything may stand."""
    spelt = {""}
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            ways = {chr(value)}
        elif name == "SUBPATTERN":
            ways = _literals(value[3])
        elif name == "BRANCH":
            ways = set().union(*map(_literals, value[1]))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            ways = {"", *_literals(value[2])}
        elif name == "MAX_REPEAT" and value[0] > 0:
            ways = {way + GAP for way in _literals(value[2])}
        else:
            ways = {GAP}
        spelt = {a + b for a in spelt for b in ways}
    return spelt


def trigram_query(pattern: str) -> set[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which a text must hold wholly to match; None if any text may match."""
    clauses = {frozenset(part[i:i + 3].lower() for part in way.split(GAP) for i in range(len(part) - 2))
               for way in _literals(regex_parser.parse(pattern))}
    return None if frozenset() in clauses else {c for c in clauses if not any(other < c for other in clauses)}


def trigram_index(documents: DataFrame, trigrams: list[str], text: str = "text", key: str = "doc_id") -> DataFrame:
    """(trigram, key) for each of the given lower-case trigrams in each document."""
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("lower"), F.lit(t)), F.lit(t)) for t in trigrams]))
    lower = documents.select(F.col(key).alias("key"), F.lower(text).alias("lower"))
    return lower.select("key", F.explode(held).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
               key: str = "doc_id") -> DataFrame:
    """(key, kinds): the indexed rules that may match in each document, for documents with any."""
    clauses = [(rule.kind, f"{rule.kind}-{i}", len(clause), trigram) for rule in rules
               for i, clause in enumerate(trigram_query(rule.pattern) or ()) for trigram in clause]
    spark = documents.sparkSession
    queries = spark.createDataFrame(clauses, "kind string, clause string, size int, trigram string")
    index = keep(trigram_index(documents, sorted({c[3] for c in clauses}), text, key).distinct(), "trigram-index")
    whole = index.join(F.broadcast(queries), "trigram").groupBy("key", "kind", "clause", "size").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") == F.col("size"))
    return whole.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of a rule whose value is long enough, from left to right, in code points.

    A match starts after all text before it. These running sums are taken within
    blocks of ``BLOCK`` matches and over the blocks: adding to a list copies it,
    so one list of all matches would take time with the square of their number.
    """
    between = F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    sizes = F.zip_with(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), values, lambda whole, value: F.struct(
        F.length(whole).alias("whole"), F.length(value).alias("value")))
    steps = F.zip_with(between, sizes, lambda gap, size: F.struct(gap.alias("gap"), size.alias("size")))
    after = lambda at, step: at + step["gap"] + F.coalesce(step["size"]["whole"], F.lit(0))

    def add(done: Column, step: Column) -> Column:
        end = after(done["at"], step)
        span = F.struct((done["at"] + step["gap"]).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(step["size"]["value"] >= rule.least, F.concat(
            done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    def begin(starts: Column, block: Column) -> Column:
        return F.concat(starts, F.array(F.aggregate(block, F.element_at(starts, -1), after)))

    def spans(blocks: Column) -> Column:
        found = lambda block, at: F.aggregate(
            block, F.struct(at.alias("at"), F.array().cast(SPANS).alias("found")), add, lambda done: done["found"])
        starts = F.aggregate(blocks, F.array(F.lit(0)).cast("array<int>"), begin)
        # One more start than blocks: the end of the text.
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), found))

    return _let(_let(steps, lambda all_: F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(BLOCK)), lambda at: F.slice(all_, at, F.lit(BLOCK)))), spans)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """(key, spans) for every row: all matches of all rules in its whole text, by start and order of rules.

    Matches of one rule don't overlap, those of different rules may. A null
    text is empty. Rows that share a key are searched if any of them is a
    candidate, so none is missed.
    """
    rows = documents.select(F.col(key).alias("row_key"), F.coalesce(text, F.lit("")).alias("text"))
    found = candidates(rows, rules, "text", "row_key")
    searched = rows.join(found, rows["row_key"].eqNullSafe(found["key"]), "left")
    everywhere = {rule.kind for rule in rules if trigram_query(rule.pattern) is None}
    none = F.array().cast(SPANS)
    for rank, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, rank)
        if rule.kind not in everywhere:
            spans = F.when(F.array_contains("kinds", rule.kind), spans).otherwise(none)
        else:
            spans = F.when(F.col("text").rlike(rule.pattern), spans).otherwise(none)
        searched = searched.withColumn(f"spans_{rank}", spans)
    return searched.select(F.col("row_key").alias(key), F.array_sort(F.concat(
        *[f"spans_{rank}" for rank in range(len(rules))])).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
