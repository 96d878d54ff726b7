"""Mixing documents so that each domain gets its target share of the tokens.

No document has to belong to one domain. A classifier learned from labelled
documents gives every document a probability for each domain, so its tokens
count towards all of them in part. Then each document gets a rate, how often it
is used on average, with the rates' expected tokens per domain as close to the
targets as they can be.

The rates solve a nonnegative least-squares problem by projected gradient steps
from a rate of 1 for all. A step needs the current total of each domain, one
aggregate over all documents, and changes a document's rate by its probabilities
times the domains' weighted errors. So a rate follows from the document's own
probabilities and the few numbers of each step, and no table of rates has to be
kept between steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tables import keep

FEATURES = 1 << 14
SAMPLE_PER_DOMAIN = 2000
SMOOTHING = 0.7
MAX_STEPS = 50
TOLERANCE = 1e-4
HEADROOM = 1.01


def _words(text: Column) -> Column:
    """Lower-cased words of a text; a null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


@dataclass(frozen=True)
class DomainModel:
    """A fitted classifier and the domains it knows, in the order of its probabilities."""

    stages: PipelineModel | None
    domains: tuple[str, ...]

    def probabilities(self, documents: DataFrame, words: str = "words") -> DataFrame:
        """``documents`` with an array ``domains`` of a probability for each domain."""
        if self.stages is None:
            return documents.withColumn("domains", F.array(*[F.lit(1.0) for _ in self.domains]).cast("array<double>"))
        return self.stages.transform(documents).withColumn("domains", vector_to_array("probability"))


def learn_domains(documents: DataFrame, text: str = "text", domain: str = "lang",
                  sample_per_domain: int = SAMPLE_PER_DOMAIN) -> DomainModel:
    """Logistic regression on word frequencies, learned from documents with a known ``domain``.

    Knows every domain that any labelled document has. Learns from about
    ``sample_per_domain`` random documents of each, or all if it has fewer,
    weighted so that each domain counts as much as in the whole table. With
    fewer than two domains there is nothing to tell apart.
    """
    labelled = documents.select(F.col(text).alias("text"), F.col(domain).cast("string").alias("domain")).dropna()
    rows = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    names = tuple(sorted(rows))
    if len(names) < 2:
        return DomainModel(None, names)
    shares = {d: min(1.0, sample_per_domain / n) for d, n in rows.items()}
    weight = F.element_at(F.create_map(*[F.lit(x) for d in names for x in (d, 1 / shares[d])]), F.col("domain"))
    sample = keep(labelled.sampleBy("domain", shares, seed=1).select(
        "domain", weight.alias("weight"), _words(F.col("text")).alias("words")), "domain-sample")
    counts = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="counts")
    frequencies = Normalizer(p=1.0, inputCol="counts", outputCol="shares")
    indexer = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc")
    model = LogisticRegression(featuresCol="shares", labelCol="label", weightCol="weight", family="multinomial",
                               maxIter=25, regParam=1e-4)
    fitted = Pipeline(stages=[indexer, counts, frequencies, model]).fit(sample)
    return DomainModel(PipelineModel(fitted.stages[1:]), names)


def smoothed_targets(totals: dict[str, float], smoothing: float = SMOOTHING) -> dict[str, float]:
    """Target tokens that raise scarce domains and shrink none.

    Shares are the present ones to the power ``smoothing``, made to sum to 1;
    the total is a little above the smallest at which no domain loses tokens,
    so that documents with a small part in scarce domains aren't left out either.
    """
    powers = {d: n ** smoothing for d, n in totals.items() if n > 0}
    scale = HEADROOM * max((totals[d] / p for d, p in powers.items()), default=0.0)
    return {d: scale * powers.get(d, 0.0) for d in totals}


def _by_place(rows: DataFrame, *keys: str) -> dict[tuple[int, ...], float]:
    """Sums of ``tokens`` for each combination of the numbers ``keys``."""
    sums = rows.groupBy(*keys).agg(F.sum("tokens").alias("total")).collect()
    return {tuple(r[k] for k in keys): float(r["total"] or 0.0) for r in sums}


def _totals(scored: DataFrame, rate: Column, count: int) -> np.ndarray:
    """Expected tokens of each domain at these rates."""
    rows = scored.select((F.col("tokens") * rate).alias("used"), F.posexplode("domains").alias("a", "p"))
    sums = _by_place(rows.select("a", (F.col("used") * F.col("p")).alias("tokens")), "a")
    return np.array([sums.get((i,), 0.0) for i in range(count)])


def _overlaps(scored: DataFrame, count: int) -> np.ndarray:
    """Tokens that each two domains share: over all documents, the tokens times both probabilities."""
    rows = scored.select("tokens", "domains", F.posexplode("domains").alias("a", "p")).select(
        "a", (F.col("tokens") * F.col("p")).alias("part"), F.posexplode("domains").alias("b", "q"))
    sums = _by_place(rows.select("a", "b", (F.col("part") * F.col("q")).alias("tokens")), "a", "b")
    return np.array([[sums.get((i, j), 0.0) for j in range(count)] for i in range(count)]).reshape(count, count)


def fit_rates(scored: DataFrame, domains: tuple[str, ...], targets: dict[str, float] | None = None,
              max_steps: int = MAX_STEPS, tolerance: float = TOLERANCE) -> Column:
    """Nonnegative rates of documents with ``tokens`` and ``domains``, as an expression on these.

    Minimises the squared errors of the domains' expected tokens, weighted by
    the inverse of the tokens that domains share. In that measure the steepest
    step has length 1 and, while no rate would fall below 0, ends at the
    targets, however much domains overlap. Fitting goes on until every total is
    within ``tolerance`` of its target, as a share of the larger of target and
    present total, or until the totals stand still because no rates reach the
    targets; a fit that still moves after ``max_steps`` is an error. A domain that no document belongs to stays empty
    whatever its target.
    """
    rate = F.lit(1.0)
    now = _totals(scored, rate, len(domains))
    if not now.any():
        return rate
    wanted = targets or smoothed_targets(dict(zip(domains, now.tolist(), strict=True)))
    goal = np.where(now > 0, [float(wanted.get(d, 0.0)) for d in domains], 0.0)
    weights = np.linalg.pinv(_overlaps(scored, len(domains)), rcond=1e-9, hermitian=True)
    scale = np.where(now > 0, np.maximum(goal, now), 1.0)
    for _ in range(max_steps):
        if np.max(np.abs(now - goal) / scale) <= tolerance:
            return rate
        step = sum((F.col("domains")[i] * F.lit(float(x)) for i, x in enumerate(weights @ (now - goal))), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - step)
        before, now = now, _totals(scored, rate, len(domains))
        if np.max(np.abs(now - before) / scale) <= tolerance / 100:
            return rate
    raise RuntimeError(f"rates still change after {max_steps} steps")


def with_rates(documents: DataFrame, labelled: DataFrame | None = None, text: str = "text", key: str = "doc_id",
               domain: str = "lang", targets: dict[str, float] | None = None,
               sample_per_domain: int = SAMPLE_PER_DOMAIN) -> DataFrame:
    """(document, tokens, domains, rate, copies) for every row of ``documents``.

    ``document`` is a struct of all its columns, ``domains`` a map of
    probabilities, ``tokens`` its words. ``copies`` is how often to use it: the
    rate rounded up or down by a hash of its key, so that totals come out as
    expected. Documents without words have rate 1 at most and no effect. A
    target for a domain that no labelled document has is an error.
    """
    model = learn_domains(documents if labelled is None else labelled, text, domain, sample_per_domain)
    if unknown := sorted(set(targets or {}) - set(model.domains)):
        raise ValueError(f"targets for domains that no labelled document has: {', '.join(unknown)}")
    rows = documents.select(F.struct("*").alias("document"), _words(F.col(text)).alias("words"))
    scored = keep(model.probabilities(rows.withColumn("tokens", F.size("words").cast("long"))).select(
        "document", "tokens", "domains"), "domain-probabilities")
    rate = fit_rates(scored, model.domains, targets)
    chance = F.shiftrightunsigned(F.xxhash64(F.col(f"document.{key}")), 11) / F.lit(float(1 << 53))
    names = F.array(*[F.lit(d) for d in model.domains]).cast("array<string>")
    return scored.withColumn("rate", rate).select(
        "document", "tokens", F.map_from_arrays(names, "domains").alias("domains"), "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"))


def mixed(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with each row repeated, or left out, as its ``copies`` say."""
    rated = with_rates(documents, **options).where(F.col("copies") > 0)
    return rated.select("document", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("document.*")
