"""Streams of raw lines and of clicks against their batch jobs, with restarts, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from adpulse.plans.clicks import click_attribution
from adpulse.plans.streams import stream_click_attribution
from adpulse.streaming import clicks, versioned
from adpulse.streaming.jobs import read_log_stream
from tests.factories import log_frame


def failing_once(monkeypatch, module, name, at):
    """Let a function of ``module`` fail in its call number ``at``, as a lost node would."""
    real, calls = getattr(module, name), []

    def call(*args):
        calls.append(1)
        if len(calls) == at:
            raise OSError("lost node")
        return real(*args)
    monkeypatch.setattr(module, name, call)


def test_streamed_clicks_equal_the_batch_job(spark, scratch_dir, monkeypatch):
    rng = random.Random(4)
    rows = []
    for batch in range(6):
        for _ in range(60):
            # Days go on with the batches; some rows come days late, so that their sessions have left.
            day = max(1, 1 + 2 * batch - rng.choice([0, 0, 0, 1, 5, 9]))
            rows.append([{"sessionid": rng.choice([f"s{rng.randrange(25)}", ""]), "requestmode": rng.choice([2, 3]), "iseffective": 1,
                          "requestdate": rng.choice([f"2026-11-{day:02d} 10:00:{rng.randrange(4):02d}"] * 9 + ["x"])}, batch])
    folder = f"{scratch_dir}/ad_log.parquet"
    run = lambda: clicks.start_click_attribution(read_log_stream(spark, folder, 1), f"{scratch_dir}/ck", f"{scratch_dir}/out").awaitTermination()
    for batch in range(6):
        log_frame(spark, [r for r, b in rows if b == batch]).coalesce(1).write.mode("append").parquet(folder)
        if batch == 3:
            with monkeypatch.context() as patch:
                failing_once(patch, versioned, "write_version", 1)
                with pytest.raises(Exception, match="lost node"):
                    run()
        if batch != 2:
            run()
    got = clicks.attributed_clicks(spark, f"{scratch_dir}/out")
    assert Counter(got.collect()) == Counter(click_attribution(spark, scratch_dir).collect())
    late = clicks.late_events(spark, f"{scratch_dir}/out").collect()
    assert late and all(r.sessionid and r.batch > 0 for r in late)
    live = versioned.output_version(spark, f"{scratch_dir}/out", "live", 99)
    assert live.select("sessionid").distinct().count() < 25


def test_stored_clicks_are_streamed(spark, data_root):
    streamed, stored = (job(spark, f"{data_root}/odd").collect() for job in (stream_click_attribution, click_attribution))
    assert Counter(streamed) == Counter(stored)
