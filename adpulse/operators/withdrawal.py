"""Taking withdrawn device IDs out of the log, of profiles and of persons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import all_user_ids, prefixed_id
from adpulse.operators.components import connected_components
from adpulse.operators.identity import identity_edges
from adpulse.schema import DEVICE_ID_PREFIXES
from adpulse.sources.tables import keep


def without_ids(log: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """``log`` with every ID in ``withdrawn`` (id) blanked; all else stays.

    Only the combinations of IDs that hold a withdrawn one are gathered. They are
    written as a table: one that very many rows share, as with a placeholder, is
    then split in the join.
    """
    marked = log.withColumn("_ids", all_user_ids()).withColumn("_key", F.unhex(F.sha2(F.to_json("_ids"), 256)))
    held = marked.select("_key", F.explode("_ids").alias("id")).join(withdrawn.select("id").distinct(), "id", "left_semi")
    gone = keep(held.groupBy("_key").agg(F.collect_set("id").alias("_gone")), "withdrawn-combinations")
    blanked = {c: F.when(F.array_contains("_gone", prefixed_id(c, p)), F.lit("")).otherwise(F.col(c)) for c, p in DEVICE_ID_PREFIXES}
    return marked.join(gone, "_key", "left").withColumns(blanked).select(log.columns)


def persons_without(persons: DataFrame, withdrawn: DataFrame, log: DataFrame) -> DataFrame:
    """(id, person_key) after the withdrawal, ``log`` being the log without the IDs.

    Only persons that held a withdrawn ID are resolved anew, from the rows of
    their remaining IDs; all others keep theirs.
    """
    touched = keep(persons.join(withdrawn.select("id").distinct(), "id", "left_semi").select("person_key").distinct(), "touched-persons")
    members = keep(persons.join(touched, "person_key", "left_semi").select(F.col("id").alias("src")), "touched-ids")
    # All IDs of a row belong to one person, so its first ID tells whether the row counts.
    anew = connected_components(identity_edges(log).join(members, "src", "left_semi"))
    return persons.join(touched, "person_key", "left_anti").select("id", "person_key").unionByName(anew)
