"""Funnel (KPI) reports: the nine measures summed by any key.

Every report is one ``groupBy().agg()``: Spark aggregates partially on each
map task, so only one row per key and task crosses the shuffle, whatever the
skew of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.kpi import kpi_flag_columns, kpi_sum_columns
from adpulse.functions.text import empty_if_null
from adpulse.operators.dictionaries import resolve_app_name, resolve_app_name_stored
from adpulse.schema import KPI_COLUMNS, OTHER, PHONE, TABLET, UNKNOWN


def with_kpi_flags(log: DataFrame, rules: str = "exclusive") -> DataFrame:
    """Add the nine per-row measure columns."""
    return log.withColumns(kpi_flag_columns(rules))


def event_kpi_flags(log: DataFrame, rules: str = "exclusive") -> DataFrame:
    """Each event's own contribution to the funnel, keyed by sessionid and requestmode."""
    flags = kpi_flag_columns(rules)
    return log.select("sessionid", "requestmode", *[flags[m].alias(m) for m in KPI_COLUMNS])


def kpi_report(log: DataFrame, keys: list[str | Column], rules: str = "exclusive",
               measures: list[str] | None = None) -> DataFrame:
    """Sum the funnel measures of ``log`` per ``keys`` under ``rules``."""
    measures = measures or KPI_COLUMNS
    flags = kpi_flag_columns(rules)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    slim = log.select(*key_cols, *[flags[m].alias(m) for m in measures])
    key_names = slim.columns[: len(key_cols)]
    return slim.groupBy(*key_names).agg(*kpi_sum_columns(measures))


def merged_reports(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One report over the events of two, each with the columns of ``kpi_report``."""
    return stored.unionByName(new).groupBy(*keys).agg(*kpi_sum_columns())


def device_name(code: Column | str = "devicetype") -> Column:
    """Device class label: 1 phone, 2 tablet, anything else other."""
    code = F.col(code) if isinstance(code, str) else code
    return F.when(code == 1, F.lit(PHONE)).when(code == 2, F.lit(TABLET)).otherwise(F.lit(OTHER))


def network_label(c: Column | str = "networkmannername") -> Column:
    """Network label: the name as logged, with the unknown label folded into other."""
    name = empty_if_null(c)
    return F.when(name == UNKNOWN, F.lit(OTHER)).otherwise(name)


def carrier_label(c: Column | str = "ispname", fold_unknown: bool = False) -> Column:
    """Carrier name as logged; with ``fold_unknown`` the unknown label becomes other."""
    name = F.col(c) if isinstance(c, str) else c
    if fold_unknown:
        return F.when(name == UNKNOWN, F.lit(OTHER)).otherwise(name)
    return name


def kpi_by_region(log: DataFrame, rules: str = "exclusive") -> DataFrame:
    return kpi_report(log, ["provincename", "cityname"], rules)


def kpi_by_carrier(log: DataFrame, fold_unknown: bool = False) -> DataFrame:
    return kpi_report(log, [carrier_label("ispname", fold_unknown).alias("ispname")])


def kpi_by_network(log: DataFrame) -> DataFrame:
    return kpi_report(log, [network_label().alias("network")])


def kpi_by_device(log: DataFrame) -> DataFrame:
    return kpi_report(log, [device_name().alias("devicename")])


def kpi_by_device_code(log: DataFrame) -> DataFrame:
    """Independent-rule measures per raw device code, each code labelled afterwards."""
    report = kpi_report(log, ["devicetype"], rules="independent")
    return report.select("devicetype", device_name().alias("devicename"), *KPI_COLUMNS)


def kpi_report_suite(log: DataFrame) -> DataFrame:
    """Region, carrier, network and device reports from one scan of the log.

    One grouping-sets aggregate computes all four reports in a single pass;
    ``grouping_id`` tells which report a row belongs to.
    """
    flags = kpi_flag_columns("exclusive")
    slim = log.select(
        "provincename", "cityname", "ispname",
        network_label().alias("network"), device_name().alias("devicename"),
        *[flags[m].alias(m) for m in KPI_COLUMNS],
    )
    grouped = slim.groupingSets(
        [["provincename", "cityname"], ["ispname"], ["network"], ["devicename"]],
        "provincename", "cityname", "ispname", "network", "devicename",
    ).agg(*kpi_sum_columns(), F.grouping_id().alias("gid"))
    # grouping_id bits, most significant first: provincename, cityname, ispname, network, devicename.
    report = (
        F.when(F.col("gid") == 0b00111, F.lit("region"))
        .when(F.col("gid") == 0b11011, F.lit("carrier"))
        .when(F.col("gid") == 0b11101, F.lit("network"))
        .otherwise(F.lit("device"))
    )
    key1 = (
        F.when(F.col("gid") == 0b00111, F.col("provincename"))
        .when(F.col("gid") == 0b11011, F.col("ispname"))
        .when(F.col("gid") == 0b11101, F.col("network"))
        .otherwise(F.col("devicename"))
    )
    key2 = F.when(F.col("gid") == 0b00111, F.col("cityname"))
    return grouped.select(report.alias("report"), key1.alias("key1"), key2.alias("key2"), *KPI_COLUMNS)


def region_counts(log: DataFrame) -> DataFrame:
    """Number of log rows per province and city."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))


def app_kpi_report(log: DataFrame, names: DataFrame, extra_keys: list[str] | None = None,
                   stored: bool = False, measures: list[str] | None = None) -> DataFrame:
    """Funnel measures per resolved app name (and ``extra_keys``).

    The log is first summed per (appid, logged name, extra keys), so the name
    lookup joins one row per app instead of every event: an app holding a
    tenth of the log costs one row per map task before the shuffle, and the
    join never sees a hot key. ``names`` is the report dictionary, or with
    ``stored`` the published name store.
    """
    measures = measures or KPI_COLUMNS
    extra_keys = list(extra_keys or [])
    flags = kpi_flag_columns("exclusive")
    per_app = log.select(
        "appid", empty_if_null("appname").alias("appname"), *extra_keys,
        *[flags[m].alias(m) for m in measures],
    ).groupBy("appid", "appname", *extra_keys).agg(*kpi_sum_columns(measures))
    resolve = resolve_app_name_stored if stored else resolve_app_name
    named = resolve(per_app, names, "_resolved")
    return named.groupBy(F.col("_resolved").alias("appname"), *extra_keys).agg(*kpi_sum_columns(measures))


def kpi_report_via(log: DataFrame, local_keys: list[str | Column], lookup: DataFrame,
                   join_keys: list[str], report_keys: list[str]) -> DataFrame:
    """Funnel measures per ``report_keys`` of ``lookup``, reached through ``join_keys``.

    The log is summed per ``local_keys`` (which produce ``join_keys``) before
    the join, so the lookup joins one row per key value instead of every
    event, and hot key values never skew the join.
    """
    flags = kpi_flag_columns("exclusive")
    key_cols = [F.col(k) if isinstance(k, str) else k for k in local_keys]
    slim = log.select(*key_cols, *[flags[m].alias(m) for m in KPI_COLUMNS])
    partial = slim.groupBy(*slim.columns[: len(key_cols)]).agg(*kpi_sum_columns())
    joined = partial.join(lookup, join_keys, "inner")
    return joined.groupBy(*report_keys).agg(*kpi_sum_columns())
