"""An append-only change log that turns micro-batch updates into a current table.

Streaming aggregations in ``update`` mode emit, per micro-batch, the full new
value of every key that changed. Plain Parquet cannot update rows in place,
so each batch's changes are written to their own folder,
``changes/batch=<id>``, replacing whatever an earlier attempt of the same
batch left there. The current table is, per key, the row of the highest
batch.

This makes the sink idempotent: after a failure Spark replays a batch with
the same id, the same input and the same state, so the rewrite gives the
same folder and nothing is lost or counted twice. Writes are proportional to
the changed keys, not to the whole table.

Every ``snapshot_every`` batches the current table is also written whole to
``snapshots/upto=<id>``; readers then combine the newest snapshot with the
batches after it, so reads stay bounded however long the stream runs. Older
folders are left in place for the owner of the storage to expire.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from obsframe.sources.scratch import finished_tables

BATCH_COL = "batch"
PRESENT_COL = "present"
_SNAPSHOT_DIR = re.compile(r"/upto=(\d+)$")


class ChangeLog:
    """Versions of keyed rows, one folder per micro-batch, under ``path``."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType | str, partition_by: Sequence[str] = (),
                 snapshot_every: int | None = 50, merge: Mapping[str, Callable[[str], Column]] | None = None,
                 results: Sequence[Column] = ()):
        """``merge`` is for batches that hold what they add to a key, not its new value.

        It names the aggregate that puts each column's versions together, and
        ``results`` the columns that :meth:`current` computes from them.
        """
        self.merge, self.results = dict(merge or {}), list(results)
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.snapshot_every = snapshot_every

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}/snapshots"

    def write(self, changes: DataFrame, batch_id: int, present: Column | None = None) -> None:
        """Record the new value of every key in ``changes`` as of ``batch_id``.

        ``present`` marks whether the key belongs to the table after the batch;
        a false value removes the key from :meth:`current`.
        """
        out = changes.withColumn(PRESENT_COL, F.lit(True) if present is None else present)
        writer = out.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.changes_path}/{BATCH_COL}={int(batch_id)}")
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._snapshot(changes.sparkSession, batch_id)

    def _snapshot(self, spark: SparkSession, batch_id: int) -> None:
        rows = self._versions(spark, upto=batch_id)
        writer = self._latest(rows).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.snapshots_path}/upto={int(batch_id)}")

    def _finished_snapshots(self, spark: SparkSession) -> list[int]:
        """Batches whose snapshot was written to its end."""
        found = finished_tables(spark, f"{self.snapshots_path}/upto=*")
        return [int(_SNAPSHOT_DIR.search(path).group(1)) for path in found]

    def _changes(self, spark: SparkSession) -> DataFrame:
        """All recorded changes; none before the first batch."""
        full = StructType([*self.schema.fields, StructField(PRESENT_COL, BooleanType()), StructField(BATCH_COL, IntegerType())])
        try:
            return spark.read.schema(full).parquet(self.changes_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], full)

    def _versions(self, spark: SparkSession, upto: int | None = None, where: Column | None = None) -> DataFrame:
        """Snapshot rows (as of its batch) plus the change rows after it, each with ``batch``.

        With ``upto``, only an older batch's snapshot counts, so that a batch
        that runs again never builds on its own first attempt.
        """
        base = max((b for b in self._finished_snapshots(spark) if upto is None or b < upto), default=None)
        changes = self._changes(spark)
        if base is not None:
            changes = changes.where(F.col(BATCH_COL) > F.lit(base))
        if upto is not None:
            changes = changes.where(F.col(BATCH_COL) <= F.lit(upto))
        if where is not None:
            changes = changes.where(where)
        if base is None:
            return changes
        snap = spark.read.parquet(f"{self.snapshots_path}/upto={base}")
        if where is not None:
            snap = snap.where(where)
        snap = snap.withColumn(BATCH_COL, F.lit(base)).withColumn(PRESENT_COL, F.lit(True))
        return changes.unionByName(snap)

    def _latest(self, versions: DataFrame) -> DataFrame:
        if self.merge:
            return versions.groupBy(*self.keys).agg(*[put_together(c).alias(c) for c, put_together in self.merge.items()])
        values = [c for c in versions.columns if c not in self.keys and c != BATCH_COL]
        latest = versions.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("__v")
        )
        flat = latest.select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in values])
        return flat.where(F.col(PRESENT_COL)).drop(PRESENT_COL)

    def history(self, spark: SparkSession) -> DataFrame:
        """Every recorded change, with its ``batch`` number."""
        return self._changes(spark)

    def current(self, spark: SparkSession, where: Column | None = None, only: DataFrame | None = None) -> DataFrame:
        """The latest version of each key still present, without bookkeeping columns.

        ``where`` filters rows before versions are compared; filters on the
        partition columns prune whole folders. With ``only``, rows whose
        values are not among its rows are left out as early.
        """
        versions = self._versions(spark, where=where)
        latest = self._latest(versions if only is None else versions.join(only, only.columns, "left_semi"))
        return latest.select(*self.keys, *self.results) if self.results else latest
