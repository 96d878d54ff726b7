"""Outputs that live from run to run.

A store is a folder of tables and a list of commits. A commit says which tables
make up the newest version of each output, and names the run that published it. Its
one file appears in a single step after all tables are written: the outputs of a run
become visible together, and a run that fails leaves every output as it was. An
output that only grows keeps its earlier tables and gets a new one beside them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.sinks import write_parquet
from adpulse.sources.tables import path_exists

_COMMIT = "run string, output string, paths array<string>, rows_before long, rows_after long"


class Store:
    """The outputs kept under the folder ``root``, which all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> DataFrame:
        """All commits, with their ``version`` numbers; none before the first one."""
        schema = f"{_COMMIT}, version int"
        if not path_exists(self.spark, f"{self.root}/commits"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/commits")

    def latest(self) -> dict[str, Row]:
        """The newest commit's row for each output, empty before the first commit."""
        commits = self._commits()
        newest = commits.agg(F.max("version")).first()[0]
        return {r["output"]: r for r in commits.where(F.col("version") == newest).collect()} if newest is not None else {}

    def published(self, run: str) -> dict[str, Row]:
        """What ``run`` published, by output; empty if it didn't."""
        return {r["output"]: r for r in self._commits().where(F.col("run") == run).collect()}

    def read(self, output: str) -> DataFrame:
        """The newest version of an output."""
        return self.spark.read.parquet(*self.latest()[output]["paths"])

    def publish(self, run: str, outputs: Mapping[str, DataFrame], added: Mapping[str, DataFrame] | None = None,
                tables: Mapping[str, str] | None = None) -> None:
        """Write a new version of outputs and make them visible together.

        ``outputs`` replace earlier versions, rows ``added`` go beside them, and
        ``tables`` are paths of existing tables that become outputs as they are.
        Other outputs stay. Fails if another run publishes at the same time.
        """
        before, folder = self.latest(), f"{self.root}/tables/{uuid.uuid4().hex}"
        rows = {name: (run, name, r["paths"], r["rows_after"], r["rows_after"]) for name, r in before.items()}
        for name, df in {**outputs, **(added or {})}.items():
            write_parquet(df, f"{folder}/{name}")
        new = {name: f"{folder}/{name}" for name in [*outputs, *(added or {})]} | dict(tables or {})
        for name, path in new.items():
            count, old = self.spark.read.parquet(path).count(), before.get(name)
            kept = old if old and name in (added or {}) else None
            rows[name] = (run, name, [*(kept["paths"] if kept else []), path], old["rows_after"] if old else 0,
                          count + (kept["rows_after"] if kept else 0))
        version = max((r["version"] for r in before.values()), default=0) + 1
        commit = self.spark.createDataFrame(list(rows.values()), _COMMIT).coalesce(1)
        write_parquet(commit, f"{self.root}/commits/version={version}")

    def built(self, output: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The newest version of an output, built and published if there is none."""
        if output not in self.latest():
            try:
                self.publish("first build", {output: build()})
            except AnalysisException:
                # Another run may have built it meanwhile.
                if output not in self.latest():
                    raise
        return self.read(output)

    def updated(self, output: str, run: str, build: Callable[[], DataFrame],
                update: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The newest version of an output after ``run`` has updated it, which happens once.

        ``build`` makes the version to start from, if there is none.
        """
        if not self.published(run):
            self.publish(run, {output: update(self.built(output, build))})
        return self.read(output)


def files_key(spark: SparkSession, *paths: str) -> str:
    """A text that changes when files of the tables at ``paths`` are added, removed or rewritten."""
    files = None
    for path in paths:
        found = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = found.distinct() if files is None else files.unionByName(found.distinct())
    return files.agg(F.lower(F.hex(F.coalesce(F.bit_xor(F.xxhash64("*")), F.lit(0))))).first()[0]
