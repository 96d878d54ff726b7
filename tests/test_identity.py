"""Identity edges, connected components and unified profiles."""

from __future__ import annotations

import random

from adpulse.operators import components, identity
from adpulse.operators.identity import (connected_components, hub_ids, identity_edges, identity_vertices,
                                        unified_profiles, update_components)
from tests.factories import log_frame

EDGE_SCHEMA = "src string, dst string"


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def components_of(spark, edges):
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    return {r.id: r.person_key for r in connected_components(df).collect()}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(3)
    for n, m in [(60, 40), (200, 180), (300, 600)]:
        edges = [(f"n{rng.randrange(n):04d}", f"n{rng.randrange(n):04d}") for _ in range(m)]
        assert components_of(spark, edges) == union_find(edges)


def test_long_chain_and_star(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)][::-1]
    star = [("hub", f"s{i:03d}") for i in range(200)]
    edges = chain + star + [("solo", "solo")]
    got = components_of(spark, edges)
    assert set(got.values()) == {"c0000", "hub", "solo"}
    assert got["c0300"] == "c0000" and got["s199"] == "hub" and got["solo"] == "solo"


def test_identity_cases(spark):
    rows = [{"imei": "1", "mac": "m", "sessionid": "r1"}, {"mac": "m", "idfa": "f", "sessionid": "r2"},
            {"idfa": "f", "sessionid": "r3"}, {"imei": "x"}, {"mac": "x"}, {"imei": "Aa"}, {"imei": "BB"},
            {"sessionid": "none"}]
    log = log_frame(spark, rows)
    components = {r.id: r.person_key for r in connected_components(identity_edges(log)).collect()}
    assert components["IM#1"] == components["MC#m"] == components["ID#f"] == "ID#f"
    assert components["IM#x"] != components["MC#x"]
    assert components["IM#Aa"] == "IM#Aa" and components["IM#BB"] == "IM#BB"
    assert len(components) == 7


def _total(df) -> int:
    return sum(r.weight for r in df.collect())


def test_update_keeps_earlier_links(spark):
    stored = spark.createDataFrame([("b", "a"), ("a", "a"), ("d", "c"), ("c", "c")], "id string, person_key string")
    new = spark.createDataFrame([("d", "b"), ("e", "e")], EDGE_SCHEMA)
    got = {r.id: r.person_key for r in update_components(stored, new).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}


def test_hub_ids(spark):
    rows = [{"mac": "02:00:00:00:00:00", "imei": f"d{i}"} for i in range(120)] + [{"imei": "lonely"}]
    got = [tuple(r) for r in hub_ids(log_frame(spark, rows), 100).collect()]
    assert got == [("MC#02:00:00:00:00:00", 120, 120)]


def test_hub_search_pairs_only_frequent_ids(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(identity, "keep", lambda df, name: kept.append(df) or df)
    rows = [{"mac": "02:00:00:00:00:00", "imei": f"d{i}"} for i in range(12)] + [{"mac": "m", "imei": "often"}] * 10
    assert [tuple(r) for r in identity.hub_ids(log_frame(spark, rows), 10).collect()] == [("MC#02:00:00:00:00:00", 12, 12)]
    assert {r.id for r in kept[0].collect()} == {"MC#02:00:00:00:00:00", "MC#m", "IM#often"}


def test_partitioning_changes_no_result(spark, data_root):
    from adpulse.operators.kpi import kpi_by_region
    from adpulse.sources.tables import read_ad_log
    from tests.helpers import rows_of

    log = read_ad_log(spark, f"{data_root}/odd")
    spread = log.repartition(7)
    assert rows_of(kpi_by_region(spread)) == rows_of(kpi_by_region(log))
    assert rows_of(connected_components(identity_edges(spread))) == rows_of(
        connected_components(identity_edges(log)))


def test_components_compare_numbers_instead_of_long_ids(spark, monkeypatch):
    compared, node_min = [], components.node_min
    monkeypatch.setattr(components, "node_min", lambda edges: compared.append(edges.dtypes) or node_min(edges))
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("B", "é"), ("x", "x"), (None, "y")], EDGE_SCHEMA)
    assert dict(map(tuple, connected_components(edges).collect())) == {"b": "b", "c": "b", "d": "b", "B": "B", "é": "B", "x": "x"}
    assert compared and all(kinds == [("hi", "bigint"), ("lo", "bigint")] for kinds in compared)
