"""Identity resolution: device IDs that co-occur on events belong to one person.

Each identified event links its primary ID to every ID it carries (a star, so
k IDs give k edges, never all pairs). Persons are the connected components of
that graph, labelled by their smallest ID in binary order.

Components are found by ``adpulse.operators.components``.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.ids import all_user_ids, primary_user_id
from adpulse.operators.components import connected_components
from adpulse.operators.tags import identified, with_event_tag_array, without_stop_tags
from adpulse.sources.tables import keep


def with_all_ids(log: DataFrame) -> DataFrame:
    """Identified rows with ``ids``: every prefixed ID, the primary one first."""
    return log.withColumn("ids", all_user_ids()).where(F.size("ids") > 0)


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct (src, dst): each row's first ID to each of its IDs, itself included."""
    rows = with_all_ids(log)
    return rows.select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst")).distinct()


def identity_vertices(log: DataFrame, app_dictionary: DataFrame, stopwords: DataFrame,
                      business: DataFrame, base_weight: int = 2) -> DataFrame:
    """(id, tag, weight): a row's event tags go to its primary ID, plus one
    weight-0 tag per ID of the row; the row's other IDs get nothing."""
    rows = identified(log)
    tagged = with_event_tag_array(rows, app_dictionary, business, base_weight, id_tags=True)
    both = tagged.select(F.col("user_key").alias("id"), F.inline_outer("_tags"))
    summed = both.groupBy("id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))
    return without_stop_tags(summed, stopwords).select("id", "tag", "weight")


def joined_persons(assignments: DataFrame, new_edges: DataFrame) -> DataFrame:
    """(id, person_key): the new label of each stored person and each new ID that new edges touch.

    A stored ID stands for its whole person: each end of a new edge is replaced
    by its stored label, and components are found on those labels and the new
    IDs only. So a person with very many IDs costs no more than any other.
    """
    edges = new_edges.select("src", "dst")
    for end in ("src", "dst"):
        labels = assignments.select(F.col("id").alias(end), F.col("person_key").alias("_label"))
        edges = edges.join(labels, end, "left").withColumn(end, F.coalesce("_label", end)).drop("_label")
    return connected_components(edges.distinct())


def component_changes(assignments: DataFrame, new_edges: DataFrame) -> DataFrame:
    """(id, person_key) of all new IDs and of the stored IDs whose label new (src, dst) edges change."""
    stored = assignments.select("id", "person_key")
    joined = joined_persons(stored, new_edges)
    renamed = joined.where(F.col("id") != F.col("person_key")).select(
        F.col("id").alias("person_key"), F.col("person_key").alias("_new"))
    moved = stored.join(renamed, "person_key").select("id", F.col("_new").alias("person_key"))
    return moved.unionByName(joined.join(stored, "id", "left_anti"))


def update_components(assignments: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Components over stored (id, person_key) assignments plus new (src, dst) edges."""
    stored = assignments.select("id", "person_key")
    joined = joined_persons(stored, new_edges)
    renamed = joined.select(F.col("id").alias("person_key"), F.col("person_key").alias("_new"))
    kept = stored.join(renamed, "person_key", "left").select("id", F.coalesce("_new", "person_key").alias("person_key"))
    return kept.unionByName(joined.join(stored, "id", "left_anti"))


def unified_profiles(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """(person_key, tag, weight): vertex tags summed over each person's IDs."""
    joined = vertices.join(components, "id", "inner")
    return joined.groupBy("person_key", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def component_size_distribution(components: DataFrame) -> DataFrame:
    """How many persons have each number of IDs."""
    sizes = components.groupBy("person_key").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy(F.col("size").cast("bigint").alias("size")).agg(
        F.count(F.lit(1)).alias("persons"))


def hub_ids(log: DataFrame, min_partners: int = 100) -> DataFrame:
    """IDs that share rows with at least ``min_partners`` distinct other IDs.

    An ID has at most as many partners as its rows carry other IDs in all. Pairs
    are formed only for IDs with enough of those, which are few.
    """
    rows = with_all_ids(log).select(F.array_distinct("ids").alias("ids"))
    carried = rows.select(F.explode("ids").alias("id"), (F.size("ids") - 1).alias("others"))
    counts = carried.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.sum("others").alias("others"))
    frequent = keep(counts.where(F.col("others") >= min_partners).select("id", "rows"), "frequent-ids")
    near = rows.select(F.explode("ids").alias("id"), "ids").join(frequent, "id", "left_semi")
    pairs = near.select("id", F.explode("ids").alias("other")).where(F.col("id") != F.col("other"))
    partners = pairs.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("partners"))
    return partners.where(F.col("partners") >= min_partners).join(frequent, "id").select(
        "id", F.col("partners").cast("bigint"), F.col("rows").cast("bigint"))


def event_person_keys(log: DataFrame, components: DataFrame) -> DataFrame:
    """(sessionid, user_key, person_key) for every identified event."""
    keyed = log.select("sessionid", primary_user_id().alias("user_key")).where(
        F.col("user_key").isNotNull())
    labels = components.select(F.col("id").alias("user_key"), "person_key")
    return keyed.join(labels, "user_key", "inner").select("sessionid", "user_key", "person_key")


def trusted_row_ids(log: DataFrame, hubs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(extra..., row, id, events): each ID that rows carry and ``hubs`` (id) lacks.

    Rows with the same IDs (and ``extra`` columns) are taken together as one
    ``row``, counted by ``events``.
    """
    rows = with_all_ids(log).groupBy(*extra, F.array_distinct("ids").alias("ids")).agg(F.count(F.lit(1)).alias("events"))
    carried = rows.select(*extra, F.sha2(F.to_json("ids"), 256).alias("row"), F.explode("ids").alias("id"), "events")
    return carried.join(hubs.select("id"), "id", "left_anti").select(*extra, "row", "id", "events")


def co_occurrence_edges(row_ids: DataFrame) -> DataFrame:
    """Distinct (src, dst): the smallest ID of each ``row`` to each of its IDs, itself included."""
    stars = row_ids.groupBy("row").agg(F.min("id").alias("src"), F.collect_set("id").alias("ids"))
    return stars.select("src", F.explode("ids").alias("dst")).distinct()


def hash_edges(ids: DataFrame) -> DataFrame:
    """(src, dst) between distinct ``ids`` (id) that stand for one hashed value.

    These are a raw ID and its MD5 or SHA-1 form, and hashes of one kind that
    differ in ASCII letter case only.
    """
    kind, value = F.substring_index("id", "#", 1), F.expr("substring(id, instr(id, '#') + 1)")
    folded = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    raw = F.array(F.concat(kind, F.lit("M#"), F.md5(value)), F.concat(kind, F.lit("S#"), F.sha1(value)))
    forms = F.when(F.length(kind) == 2, raw).otherwise(F.array(F.concat(kind, F.lit("#"), folded)))
    keyed = ids.select("id", F.explode(forms).alias("form"))
    first = F.min("id").over(Window.partitionBy("form"))
    return keyed.select(first.alias("src"), F.col("id").alias("dst")).where(F.col("src") != F.col("dst")).distinct()


def advertiser_frequencies(row_ids: DataFrame, persons: DataFrame) -> DataFrame:
    """(advertisersid, frequency, persons): how many persons have how many of an advertiser's rows.

    ``row_ids`` comes from ``trusted_row_ids`` with the column advertisersid;
    all IDs of a row belong to one person of ``persons`` (id, person_key).
    """
    # One ID per row is enough to find its person.
    rows = row_ids.groupBy("advertisersid", "row").agg(F.min("id").alias("id"), F.first("events").alias("events"))
    seen = rows.join(persons, "id").groupBy("advertisersid", "person_key").agg(F.sum("events").alias("frequency"))
    return seen.groupBy("advertisersid", "frequency").agg(F.count(F.lit(1)).alias("persons"))
