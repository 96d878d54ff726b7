"""Funnel rules, worked by hand for both rule sets."""

from __future__ import annotations

import pytest

from adpulse.operators.kpi import event_kpi_flags, kpi_by_device_code, kpi_report, kpi_report_suite
from adpulse.schema import KPI_COLUMNS
from tests.factories import log_frame

BASE = {"iseffective": 1, "isbilling": 1, "winprice": 2000.0, "adpayment": 3000.0}
# (requestmode, processnode, isbid, iswin, adorderid) -> exclusive vector, independent vector
CASES = [
    ((1, 1, 0, 0, 0), [1, 0, 0, 0, 0, 0, 0, 0, 0], [1, 0, 0, 0, 0, 0, 0, 0, 0]),
    ((1, 3, 1, 1, 5), [1, 1, 1, 1, 0, 0, 0, 0, 0], [1, 1, 1, 1, 1, 2, 3, 0, 0]),
    ((1, 2, 1, 1, 1), [1, 1, 0, 1, 1, 2, 3, 0, 0], [1, 1, 0, 1, 1, 2, 3, 0, 0]),
    ((1, 4, 1, 0, 0), [0, 0, 0, 1, 0, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0, 0, 0, 0]),
    ((2, 0, 0, 1, 5), [0, 0, 0, 1, 1, 2, 3, 1, 0], [0, 0, 0, 0, 1, 2, 3, 1, 0]),
    ((3, 0, 1, 0, 1), [0, 0, 0, 0, 0, 0, 0, 0, 1], [0, 0, 0, 1, 0, 0, 0, 0, 1]),
]


def _row(case):
    mode, node, bid, win, order = case
    return dict(BASE, requestmode=mode, processnode=node, isbid=bid, iswin=win, adorderid=order)


@pytest.mark.parametrize("case,exclusive,independent", CASES)
def test_rules(spark, case, exclusive, independent):
    log = log_frame(spark, [_row(case)])
    assert list(event_kpi_flags(log, "exclusive").first())[2:] == exclusive
    assert list(event_kpi_flags(log, "independent").first())[2:] == independent


def test_reports_share_totals(spark):
    log = log_frame(spark, [dict(_row(c), provincename=p, ispname=i, devicetype=d)
                            for c, _, _ in CASES for p, i, d in [("P1", "移动", 1), ("P2", "未知", 3)]])
    totals = {}
    for keys in (["provincename"], ["ispname"], ["devicetype"]):
        rows = kpi_report(log, keys).collect()
        totals[tuple(keys)] = [sum(r[m] for r in rows) for m in KPI_COLUMNS]
    assert len(set(map(tuple, totals.values()))) == 1
    suite = kpi_report_suite(log).collect()
    assert {r.report for r in suite} == {"region", "carrier", "network", "device"}
    for report in ("region", "carrier", "network", "device"):
        assert [sum(r[m] for r in suite if r.report == report) for m in KPI_COLUMNS] == list(totals[("ispname",)])
    assert all(r.key2 is None for r in suite if r.report != "region")


def test_device_codes_are_labelled_after_grouping(spark):
    log = log_frame(spark, [dict(BASE, devicetype=d, requestmode=2) for d in (0, 1, 2, 3, 3)])
    rows = {r.devicetype: (r.devicename, r.impressions) for r in kpi_by_device_code(log).collect()}
    assert rows == {0: ("其他", 1), 1: ("手机", 1), 2: ("平板", 1), 3: ("其他", 2)}
