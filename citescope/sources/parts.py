"""A table in parts, of which a change rewrites only those that it touches.

Each change writes new versions of its parts into a folder of its own and then
a list that says which version of each part counts. Readers take the newest
complete list. So a change that stops half-way is never seen, nothing is
written over, and parts that stay the same stay where they are.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citescope.sources.store import snapshots


class PartedTable:
    """Rows of `schema` under `path`, dealt to `parts` parts by a hash of `keys`."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], parts: int = 64):
        self.spark, self.path, self.schema, self.keys, self.parts = spark, path.rstrip("/"), schema, keys, parts

    def part(self) -> Column:
        """The part of a row."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def versions(self) -> dict[int, str]:
        """The folder of each part that has rows, by the newest complete list; at most one for each part."""
        lists = snapshots(self.spark, f"{self.path}/lists")
        if not lists:
            return {}
        return {r.part: r.folder for r in self.spark.read.parquet(f"{self.path}/lists/{lists[-1]}").collect()}

    def read(self, parts: set[int] | None = None) -> DataFrame:
        """All rows, or those of the given parts."""
        folders = [folder for part, folder in self.versions().items() if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, parts: set[int]) -> None:
        """The given parts get these rows in place of their own; all rows belong to them."""
        if not parts:
            return
        before, folder = self.versions(), f"{self.path}/rows/{uuid4().hex}"
        numbered = rows.select(*self.schema.names, self.part().alias("_part"))
        numbered.repartition("_part").write.partitionBy("_part").parquet(folder)
        written = {r["_part"] for r in self.spark.read.parquet(folder).select("_part").distinct().collect()} if not rows.isEmpty() else set()
        after = {p: f for p, f in before.items() if p not in parts} | {p: f"{folder}/_part={p}" for p in written}
        number = len(snapshots(self.spark, f"{self.path}/lists"))
        self.spark.createDataFrame(sorted(after.items()), "part int, folder string").coalesce(1) \
            .write.parquet(f"{self.path}/lists/snapshot={number:08d}-{uuid4().hex[:8]}")
