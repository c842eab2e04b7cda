"""Versioned tables that store each row once, with the version in which it came and the one in which it went.

`changes` holds the rows that differ from the version before, partitioned by version and by a bucket of the
key, with `copies` more (or, if negative, fewer) of each row.  A version's rows are those whose copies up to it
add up to more than nothing.  `log` names the complete versions: it is written last, so a version whose
write fails is never seen, and writing it again replaces what it left.  Earlier versions are never touched,
except to erase keys.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.operators.staging import materialize

PARTITIONS = ["snapshot_id", "bucket"]
LOG_SCHEMA = "snapshot_id int, snapshot_at timestamp, operation string"
#: Buckets of keys in each version: erasing a key rewrites one of them.
BUCKETS = 8


def _append(changes: DataFrame, root: str, key: str, log: list[tuple[int, dt.datetime, str]]) -> None:
    """Add versions: their changed rows (`snapshot_id`, `copies` and the table's columns), then their log entries."""
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")
    writer = changes.select("*", bucket).repartition(*PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*PARTITIONS).parquet(f"{root}/changes")
    changes.sparkSession.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")


def write_history(rows: DataFrame, root: str, key: str, log: list[tuple[int, dt.datetime, str]]) -> None:
    """Begin a table with several versions in one pass: each row stays from its `snapshot_id` on."""
    columns = [c for c in rows.columns if c != "snapshot_id"]
    _append(rows.groupBy("snapshot_id", *columns).agg(F.count("*").alias("copies")), root, key, log)


def write_version(df: DataFrame, root: str, key: str, snapshot_id: int, snapshot_at: dt.datetime, operation: str) -> None:
    """Add `df` as the newest version, storing only what differs from the version before."""
    versions = None if snapshot_id == 1 else Versions(df.sparkSession, root)
    now = df.withColumn("copies", F.lit(1).cast("long"))
    if versions:
        now = now.unionByName(versions.changes.drop(*PARTITIONS).withColumn("copies", -F.col("copies")))
    changed = now.groupBy(*df.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    _append(changed.withColumn("snapshot_id", F.lit(snapshot_id)), root, key, [(snapshot_id, snapshot_at, operation)])


class Versions:
    """The complete versions of the table at `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = spark.read.parquet(f"{root}/log")
        self.ids = sorted(r["snapshot_id"] for r in self.log.collect())
        self.changes = spark.read.parquet(f"{root}/changes").where(F.col("snapshot_id").isin(self.ids))
        self.columns = [c for c in self.changes.columns if c not in (*PARTITIONS, "copies")]

    def _rows(self, changes: DataFrame, *more: str) -> DataFrame:
        """Every row as often as its copies add up to."""
        held = changes.groupBy(*more, *self.columns).agg(F.sum("copies").alias("copies")).where("copies > 0")
        return held.select(*more, *self.columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy")

    def history(self) -> DataFrame:
        """One row per version: when it was written, by which operation, and its row count."""
        changed = self.changes.groupBy("snapshot_id").agg(F.sum("copies").alias("copies"))
        rows = F.sum(F.coalesce("copies", F.lit(0).cast("long"))).over(Window.orderBy("snapshot_id"))
        return self.log.join(changed, "snapshot_id", "left").select("snapshot_id", "snapshot_at", "operation", rows.alias("linhas"))

    def as_of(self, version: int) -> DataFrame:
        """The table as it was at `version` (no rows for an unknown version); later changes aren't read."""
        return self._rows(self.changes.where(F.col("snapshot_id") <= (version if version in self.ids else self.ids[0] - 1)))

    def all_rows(self) -> DataFrame:
        """The rows of every version, with its `snapshot_id`."""
        later = F.filter(F.array(*map(F.lit, self.ids)), lambda v: v >= F.col("snapshot_id"))
        return self._rows(self.changes.withColumn("snapshot_id", F.explode(later)), "snapshot_id")


def restore(spark: SparkSession, root: str, key: str, version: int, run_ts: dt.datetime) -> Versions:
    """Add a version equal to `version`, marked 'RESTORE': it takes back every change made since."""
    versions = Versions(spark, root)
    if version not in versions.ids:
        raise ValueError(f"no version {version}")
    later = versions.changes.where(F.col("snapshot_id") > version).groupBy(*versions.columns).agg((-F.sum("copies")).alias("copies"))
    newest = versions.ids[-1] + 1
    # A table can't be written while the same job reads it.
    _append(materialize(later.where("copies <> 0").withColumn("snapshot_id", F.lit(newest))), root, key, [(newest, run_ts, "RESTORE")])
    return Versions(spark, root)


def erase_subjects(spark: SparkSession, root: str, erase_ids: DataFrame, key: str) -> list[tuple[int, int]]:
    """Remove every row whose `key` is in `erase_ids` from all versions; returns the rewritten partitions.

    Only partitions that hold an erased key are rewritten.  Their surviving rows are first staged in the shared
    checkpoint folder; a partition left without rows is overwritten with nothing.  Erasure is a left anti
    join, so the set of keys can be as large as the table.
    """
    changes = spark.read.parquet(f"{root}/changes")
    ids = erase_ids.select(F.col(key)).distinct()
    affected = sorted(tuple(r) for r in changes.join(ids, key, "left_semi").select(*PARTITIONS).distinct().collect())
    if not affected:
        return []
    survivors = materialize(changes.join(spark.createDataFrame(affected, "snapshot_id int, bucket int"), PARTITIONS, "left_semi").join(ids, key, "left_anti"))
    kept = {tuple(r) for r in survivors.select(*PARTITIONS).distinct().collect()}
    if kept:
        survivors.repartition(*PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(f"{root}/changes")
    emptied = [p for p in affected if p not in kept]
    if emptied:
        _empty_partitions(spark, f"{root}/changes", changes.drop(*PARTITIONS), emptied)
    return affected


def _empty_partitions(spark: SparkSession, path: str, rows: DataFrame, partitions: list[tuple[int, int]]) -> None:
    table = f"brasa_versions_{uuid.uuid4().hex}"
    spark.catalog.createTable(table, path=path, source="parquet")
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        spark.createDataFrame([], rows.schema).createOrReplaceTempView(f"{table}_empty")
        for version, bucket in partitions:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (snapshot_id={version}, bucket={bucket}) SELECT {columns} FROM {table}_empty")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def erase_from_table(df: DataFrame, erase_ids: DataFrame, key: str) -> DataFrame:
    """The rows of a plain table without the given keys."""
    return df.join(erase_ids.select(F.col(key)).distinct(), key, "left_anti")
