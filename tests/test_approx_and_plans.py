"""Estimates stay within their bounds; plans stay in the JVM and read only needed columns."""

from __future__ import annotations

import pytest
from adpulse.operators.tags import CLIENT_TAGS, keyword_tag_counts
from adpulse.plans import identity, profiles, quality
from adpulse.plans.common import ad_log, stopwords


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_top_keywords_guarantees(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts = {r.tag: r.occurrences for r in
              keyword_tag_counts(ad_log(spark, data_dir), stopwords(spark, data_dir)).collect()}
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c20 = ranked[19] if len(ranked) >= 20 else 0
    top = {r.tag: r.occurrences for r in profiles.approx_top_keywords(spark, data_dir).collect()}
    assert len(top) <= 20
    assert all(abs(top[t] - counts[t]) <= 0.001 * total for t in top)
    assert all(t in top for t, c in counts.items() if c > c20 + 0.002 * total)
    assert all(counts[t] >= c20 - 0.002 * total for t in top)


@pytest.mark.parametrize("job", [ profiles.event_tags,
                                 identity.identity_edges, quality.id_namespace_counts])
def test_no_python_in_plans(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [profiles.build_user_profiles, profiles.event_tags, identity.identity_vertices])
def test_tags_of_an_event_are_made_once(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(CLIENT_TAGS[-1]) == 1
