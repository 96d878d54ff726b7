"""Persons taken apart, checked by the worth of single moves and mergers; all IDs and links are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from adpulse.operators.communities import linked_groups, shared_rows, split_oversized
from adpulse.operators.identity import identity_edges
from adpulse.operators.components import connected_components
from tests.factories import log_frame


def check_division(links: dict[tuple[str, str], int], group_of: dict[str, str]) -> None:
    """No move of one ID and no merger of two groups may raise the worth, and groups must hold together."""
    near, members = defaultdict(Counter), defaultdict(set)
    for (a, b), w in links.items():
        near[a][b] += w
        near[b][a] += w
    for i, group in group_of.items():
        members[group].add(i)
    between = Counter()
    for i, group in group_of.items():
        held = Counter()
        for other, w in near[i].items():
            held[group_of[other]] += w
            between[frozenset((group, group_of[other]))] += w / 2
        stay = held[group] - 0.5 * (len(members[group]) - 1)
        assert stay >= 0
        assert all(w - 0.5 * len(members[g]) <= stay for g, w in held.items() if g != group)
    for pair, w in between.items():
        if len(pair) == 2:
            a, b = pair
            assert w * 1.0 <= 0.5 * len(members[a]) * len(members[b])
    for group, ids in members.items():
        assert group == min(ids)
        seen, todo = {group}, [group]
        while todo:
            new = (near[todo.pop()].keys() & ids) - seen
            seen |= new
            todo += new
        assert seen == ids


def divided(spark, links):
    rows = [row for (a, b), w in links.items() for row in ((a, b, w), (b, a, w))]
    return {r.id: r.group_key for r in linked_groups(spark.createDataFrame(rows, "a string, b string, w long")).collect()}


def test_planted_groups_are_found_behind_a_shared_placeholder(spark):
    links = {}
    for person in range(12):
        for a, b in combinations([f"p{person:02}-{i}" for i in range(5)], 2):
            links[a, b] = 3
        links[f"p{person:02}-0", "zero"] = 1
    found = divided(spark, links)
    check_division(links, found)
    assert all(found[f"p{person:02}-{i}"] == f"p{person:02}-0" for person in range(12) for i in range(5))


def test_no_move_or_merger_improves_a_tangled_division(spark):
    rng, links = random.Random(5), {}
    for _ in range(260):
        a, b = sorted(rng.sample(range(90), 2))
        links[f"n{a}", f"n{b}"] = rng.choice([1, 1, 1, 2, 7])
    links |= {(f"n{i}", "hub"): 1 + i % 9 for i in range(90)}
    found = divided(spark, links)
    assert len(found) == 91
    check_division(links, found)


def test_only_persons_with_too_many_ids_are_taken_apart(spark):
    def row(*ids):
        return dict(zip(("imei", "mac", "idfa"), ids))
    families = [row("shared", f"m{i}", f"a{i}") for i in range(4)] + [row("", f"m{i}", f"a{i}") for i in range(4)] * 3
    log = log_frame(spark, [*families, row("other", "mx"), row("lone"), row("lone"), row()])
    persons = connected_components(identity_edges(log))
    got = {r.id: (r.person_key, r.group_key) for r in split_oversized(log, persons, most_ids=8).collect()}
    assert len(got) == persons.count() == 12
    large = {i: group for i, (person, group) in got.items() if person == got["IM#shared"][0]}
    links = {(r.a, r.b): r.w for r in shared_rows(log, persons.select("id")).collect() if r.a < r.b and r.a in large}
    assert len(large) == 9 and links[min("MC#m1", "ID#a1"), max("MC#m1", "ID#a1")] == 4
    check_division(links, large)
    assert all(person == group for i, (person, group) in got.items() if i not in large)
    assert {r.group_key for r in split_oversized(log, persons, most_ids=9).collect()} == {person for person, _ in got.values()}
    assert split_oversized(log.limit(0), persons.limit(0)).collect() == []


def test_links_are_made_of_the_numbers_that_stand_for_ids(spark):
    log = log_frame(spark, [{"imei": "1", "mac": "m"}] * 2 + [{"imei": "1", "idfa": "a"}, {"imei": "lone"}])
    ids = spark.createDataFrame([("IM#1", 7), ("MC#m", 8), ("ID#a", 9)], "id string, number long")
    links = shared_rows(log, ids, "number")
    assert links.dtypes == [("a", "bigint"), ("b", "bigint"), ("w", "bigint")]
    assert sorted(map(tuple, links.collect())) == [(7, 8, 2), (7, 9, 1), (8, 7, 2), (9, 7, 1)]
