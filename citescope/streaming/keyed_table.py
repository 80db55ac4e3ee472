"""A keyed result table that a streaming job adds each micro-batch to.

A micro-batch is reduced to partial rows, which `fold` can put together with
those of other batches in any order: least and greatest values, sums and sets.
Each batch only writes its own partial rows, so the work of a batch grows with
the batch and not with the table. Readers fold them to one row per key, and
after every `fold_every` batches the folded table is stored, so that readers
never meet more than that many folders of partial rows.

- A write that stops half-way has no `_SUCCESS` marker and is never read.
- A micro-batch replayed after a restart replaces its own folder, and a stored
  table names the last batch it holds, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citescope.sources.jsonio import committed

BATCH, FOLDED = "batch=", "folded="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class KeyedTable:
    """Partial rows of `schema` under `path`; `fold` makes one row per key of them."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 fold: Callable[[DataFrame], DataFrame], fold_every: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fold = fold
        self.fold_every = fold_every
        self._written: list[str] = []

    def _folders(self, kind: str) -> dict[int, str]:
        """The finished folders of one kind by the batch they are named for."""
        base, fs = _fs(self.spark, self.path)
        names = [st.getPath().getName() for st in fs.listStatus(base)] if fs.exists(base) else []
        found = {int(n.removeprefix(kind)): f"{self.path}/{n}" for n in names if n.startswith(kind)}
        return {n: found[n] for n in sorted(found) if committed(self.spark, found[n])}

    def current(self) -> list[str]:
        """The folders that together hold the table: the last folded one and the batches after it."""
        folded = self._folders(FOLDED)
        last = max(folded, default=-1)
        return [folded[n] for n in folded if n == last] + [p for n, p in self._folders(BATCH).items() if n > last]

    def read(self) -> DataFrame:
        """One row per key; an empty typed table before the first batch."""
        folders = self.current()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.fold(self.spark.read.schema(self.schema).parquet(*folders)).select(*self.schema.fieldNames())

    def add(self, partial: DataFrame, batch_id: int) -> None:
        """Store the partial rows of a micro-batch, in place of an earlier try at the same batch."""
        self._write(partial.select(*self.schema.fieldNames()), BATCH, batch_id)
        if (batch_id + 1) % self.fold_every == 0 and batch_id not in self._folders(FOLDED):
            superseded = list(self._written)
            self._write(self.read(), FOLDED, batch_id)
            self._drop(superseded[:-self.fold_every])

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{self.path}/{kind}{batch_id:012d}"
        rows.write.mode("overwrite").parquet(path)
        self._written.append(path)

    def _drop(self, paths: list[str]) -> None:
        """Remove folders that this object wrote and that a folded table replaced
        a whole round of batches ago, so that readers who began before can finish."""
        for path in paths:
            p, fs = _fs(self.spark, path)
            fs.delete(p, True)
            self._written.remove(path)
