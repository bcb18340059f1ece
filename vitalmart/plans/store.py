"""Versioned Parquet tables under one run folder.

Each write goes to a new version folder and is read back with its schema, so a
job never overwrites the files it is reading and a failed write leaves the last
good version in place.  ``commit`` records which versions form the current state
in one small manifest, so tables that must change together switch together.  A
store opened on an existing folder starts from its latest manifest; versions that
were written but never committed are ignored.

A table with a text column ``part`` can also change part by part (``replace``): the
manifest then names a folder for each part, and untouched parts stay where they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalmart.session import new_run_dir


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "run"):
        self.spark = spark
        self.root = (root or new_run_dir(spark, label)).rstrip("/")
        self._versions: dict[str, str | dict] = {}
        self._commits = 0
        if root:
            self._open()

    def _open(self) -> None:
        """Take up the state of the latest manifest, if the folder has one."""
        try:
            manifests = self.spark.read.text(f"{self.root}/manifests/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        latest = max((json.loads(r[0]) for r in manifests), key=lambda m: m["commit"], default=None)
        if latest:
            self._commits, self._versions = latest["commit"], latest["versions"]

    def path(self, name: str) -> str:
        return f"{self.root}/tables/{name}/{self._versions[name]}"

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
              sort_by: Sequence[str] = ()) -> DataFrame:
        """Write the next version of ``name`` and return it read back from storage."""
        version = f"v{self._commits + 1:05d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/tables/{name}/{version}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._versions[name] = version
        return self.read(name, df.schema)

    def replace(self, name: str, rows: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
        """Make ``rows`` the whole content of ``parts`` and of every part they belong to; other parts stay."""
        version = f"v{self._commits + 1:05d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/tables/{name}/{version}"
        rows.withColumn("_part", F.col("part")).hint("rebalance", F.col("_part")).write.partitionBy("_part").parquet(path)
        written = [r[0] for r in self.spark.read.schema(rows.schema).parquet(path).select("part").distinct().collect()]
        held = dict(self._versions[name]["parts"]) if self.has(name) else {}
        held = {p: v for p, v in held.items() if p not in parts} | {p: f"{version}/_part={p}" for p in written}
        self._versions[name] = {"parts": held, "schema": rows.schema.jsonValue()}
        return self.read(name)

    @property
    def commits(self) -> int:
        return self._commits

    def parts(self, name: str) -> list[str]:
        """The parts of a table that changes part by part, in order; none if it does not exist yet."""
        return sorted(self._versions[name]["parts"]) if self.has(name) else []

    def read_parts(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """A table that changes part by part, or only the given ``parts`` of it."""
        table = self._versions[name]
        schema = T.StructType.fromJson(table["schema"])
        paths = [f"{self.root}/tables/{name}/{v}" for p, v in table["parts"].items() if parts is None or p in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str, schema=None) -> DataFrame:
        if isinstance(self._versions[name], dict):
            return self.read_parts(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def names(self, prefix: str) -> list[str]:
        """The tables whose names start with ``prefix``, in order."""
        return sorted(n for n in self._versions if n.startswith(prefix))

    def forget(self, prefix: str) -> None:
        """Leave the tables whose names start with ``prefix`` out of the current state; their files stay."""
        for name in self.names(prefix):
            del self._versions[name]

    def read_group(self, prefix: str, schema, but: str | None = None) -> DataFrame:
        """All tables whose names start with ``prefix``, except ``but``, as one."""
        paths = [self.path(n) for n in self.names(prefix) if n != but]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def has(self, name: str) -> bool:
        return name in self._versions

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables, then commit them together in one manifest."""
        out = {name: self.write(name, df) for name, df in tables.items()}
        self.commit()
        return out

    def commit(self) -> str:
        """Record the current version of every table in a new manifest file."""
        self._commits += 1
        manifest = json.dumps({"commit": self._commits, "versions": self._versions}, sort_keys=True)
        path = f"{self.root}/manifests/{self._commits:05d}-{uuid.uuid4().hex[:12]}"
        self.spark.createDataFrame([(manifest,)], "value string").coalesce(1).write.mode(
            "errorifexists").text(path)
        return path
