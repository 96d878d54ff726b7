"""Persons with too many device IDs, taken apart into groups of IDs that occur together.

A placeholder or a shared device can join the IDs of many people into one person. Two
IDs are linked as often as rows carry both. A division's worth is the sum of those
numbers, each less ``APART``, over all pairs of IDs in the same group (the constant
Potts model: Traag et al., "Narrow scope for resolution-limit-free community
detection", 2011). So IDs that never occur together cost a group ``APART`` each.

All IDs look for their best move at the same time. Those moves are made that raise the
worth even if all of them are made together; the best of all is always among them, so
the worth grows in each step until no move is left. Then whole groups move in the same
way, and so on by turns. No group or person is ever gathered in one task. IDs are
numbered in their order first, as links are shuffled in every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.components import connected_components
from adpulse.operators.identity import with_all_ids
from adpulse.sources.tables import keep

#: Device IDs that a person may have without being taken apart.
MOST_IDS = 100
#: What two IDs in one group must at least occur together, on average.
APART = 0.5
#: Moves into or out of one group in a single step; further ones follow in later steps.
MOVES_AT_ONCE = 1000


def _group(name: str, new: bool = False) -> Column:
    """A group that nodes move to or from: a present one, or the new one of the node ``name``."""
    return F.struct(F.lit(new).alias("new"), F.col(name).alias("name"))


def _best_moves(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """(id, size, source, target, gain): the move of each node that raises the worth most, if any does.

    ``nodes`` are (id, size, group, total), ``total`` the size of the whole group.
    A node that does best alone gets a new group.
    """
    there = nodes.select(F.col("id").alias("b"), F.col("group").alias("target"), F.col("total").alias("room"))
    near = links.join(there, "b").groupBy(F.col("a").alias("id"), "target", "room").agg(F.sum("w").alias("w"))
    inside = F.col("target") == F.col("group")
    joining = F.struct((F.col("w") - APART * F.col("size") * F.col("room")).alias("gain"), "target")
    choices = near.join(nodes, "id").groupBy("id", "size", "group", "total").agg(
        F.coalesce(F.max(F.when(inside, F.col("w"))), F.lit(0)).alias("held"), F.max(F.when(~inside, joining)).alias("best"))
    leaving = APART * F.col("size") * (F.col("total") - F.col("size")) - F.col("held")
    joins = F.coalesce(F.col("best.gain") > 0, F.lit(False))
    return choices.select(
        "id", "size", _group("group").alias("source"),
        F.when(joins, _group("best.target")).otherwise(_group("id", new=True)).alias("target"),
        (leaving + F.when(joins, F.col("best.gain")).otherwise(0)).alias("gain")).where(F.col("gain") > 0)


def _joint_moves(moves: DataFrame) -> DataFrame:
    """(id, target) of moves that raise the worth also when all of them are made.

    A group either loses or gains nodes in one step, as the best move that
    touches it does. Two nodes that leave or join the same group take at most
    ``APART`` times both sizes from each other's gain.
    """
    rank = F.struct("gain", F.xxhash64("id").alias("tie"), "id")
    touched = moves.select(rank.alias("rank"), F.inline(F.array(
        F.struct(F.col("source").alias("group"), F.lit(False).alias("gains")),
        F.struct(F.col("target").alias("group"), F.lit(True).alias("gains")))))
    roles = keep(touched.groupBy("group").agg(F.max_by("gains", "rank").alias("gains")), "group-roles")
    fit = moves.join(roles.where("NOT gains").select(F.col("group").alias("source")), "source", "left_semi").join(
        roles.where("gains").select(F.col("group").alias("target")), "target", "left_semi").withColumn("rank", rank)
    for end in ("target", "source"):
        better = Window.partitionBy(end).orderBy(F.desc("rank")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        fit = fit.withColumn(f"{end}_place", F.row_number().over(better)).withColumn(
            f"{end}_before", F.sum("size").over(better) - F.col("size")).where(F.col(f"{end}_place") <= MOVES_AT_ONCE)
    return fit.where(F.col("gain") > APART * F.col("size") * (F.col("target_before") + F.col("source_before"))).select("id", "target")


def _with_totals(nodes: DataFrame) -> DataFrame:
    """(id, size, group) with the total size of each node's group, which is named by its smallest node; written."""
    groups = nodes.groupBy("group").agg(F.sum("size").alias("total"), F.min("id").alias("name"))
    return keep(nodes.join(groups, "group").select("id", "size", F.col("name").alias("group"), "total"), "grouped-nodes")


def _settled(links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, bool]:
    """``nodes`` after all moves that raise the worth, and whether there were any."""
    moved = False
    while True:
        moves = keep(_best_moves(links, nodes), "node-moves")
        if moves.isEmpty():
            return nodes, moved
        made = keep(_joint_moves(moves), "joint-moves")
        nodes, moved = _with_totals(nodes.join(made, "id", "left").select(
            "id", "size", F.coalesce("target", _group("group")).alias("group"))), True


def _between_groups(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links of groups as wholes."""
    of = lambda end: nodes.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}"))
    ends = links.join(of("a"), "a").join(of("b"), "b").where(F.col("group_a") != F.col("group_b"))
    return keep(ends.groupBy(F.col("group_a").alias("a"), F.col("group_b").alias("b")).agg(F.sum("w").alias("w")), "group-links")


def _connected_parts(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """(id, group_key): each group's parts that links inside it hold together, named by their smallest ID."""
    of = lambda end: nodes.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}"))
    inside = links.where(F.col("a") < F.col("b")).join(of("a"), "a").join(of("b"), "b").where(F.col("group_a") == F.col("group_b"))
    alone = nodes.select(F.col("id").alias("a"), F.col("id").alias("b"))
    return connected_components(inside.select("a", "b").unionByName(alone), "a", "b", label="group_key")


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group_key) of all IDs in ``links``, named by the smallest ID of each group.

    ``links`` has (a, b, w) in both directions, each pair once, a never equal
    to b and w positive. No move of one ID and no merger of two groups raises the
    worth of the result, and each group is held together by links inside it.
    """
    alone = lambda ids: ids.select("id", "size", F.col("id").alias("group"))
    nodes = _with_totals(alone(links.select(F.col("a").alias("id")).distinct().withColumn("size", F.lit(1).cast("long"))))
    while True:
        nodes, _ = _settled(links, nodes)
        groups = nodes.select(F.col("group").alias("id"), F.col("total").alias("size")).distinct()
        joined, merged = _settled(_between_groups(links, nodes), _with_totals(alone(groups)))
        if merged:
            names = joined.select(F.col("id").alias("group"), F.col("group").alias("whole"))
            nodes = _with_totals(nodes.join(names, "group").select("id", "size", F.col("whole").alias("group")))
            continue
        parts = _connected_parts(links, nodes)
        if parts.select("group_key").distinct().count() == groups.count():
            return parts
        # Taking unlinked parts of a group apart raises the worth as well.
        nodes = _with_totals(parts.select("id", F.lit(1).cast("long").alias("size"), F.col("group_key").alias("group")))


def shared_rows(log: DataFrame, ids: DataFrame, name: str = "id") -> DataFrame:
    """(a, b, w): on how many rows two of the ``ids`` (id) occur together, in both directions.

    The column ``name`` of ``ids`` stands for them in the result. Rows with the
    same IDs are counted before their pairs are formed, of which 15 IDs have at
    most 210.
    """
    numbered = with_all_ids(log).select("ids", F.monotonically_increasing_id().alias("row"))
    seen = numbered.select("row", F.explode(F.array_distinct("ids")).alias("id"))
    known = seen.join(ids.select("id", F.col(name).alias("name")), "id").groupBy("row").agg(F.sort_array(F.collect_list("name")).alias("ids"))
    rows = known.groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
    pairs = rows.select(F.explode("ids").alias("a"), "ids", "n").select("a", F.explode("ids").alias("b"), "n")
    return pairs.where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.sum("n").alias("w"))


def split_oversized(log: DataFrame, persons: DataFrame, most_ids: int = MOST_IDS) -> DataFrame:
    """(id, person_key, group_key) of all of ``persons`` (id, person_key), resolved from the same ``log``.

    A person with at most ``most_ids`` IDs stays one group.
    """
    large = persons.groupBy("person_key").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") > most_ids)
    # Numbers in the order of the IDs, so that the smallest number of a group stands for its smallest ID.
    ids = keep(persons.join(large, "person_key", "left_semi").select("id").orderBy("id").withColumn(
        "number", F.monotonically_increasing_id()), "oversized-ids")
    groups = linked_groups(keep(shared_rows(log, ids, "number"), "shared-rows"))
    of = lambda number, name: ids.select(F.col("number").alias(number), F.col("id").alias(name))
    named = groups.withColumnRenamed("id", "number").join(of("number", "id"), "number").withColumnRenamed(
        "group_key", "first").join(of("first", "group_key"), "first").select("id", "group_key")
    return persons.join(named, "id", "left").select("id", "person_key", F.coalesce("group_key", "person_key").alias("group_key"))
