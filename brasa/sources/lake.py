"""The layered lake: raw, silver, quarantine and gold folders under one shared root.

The root lives in the folder the cluster names in `spark.checkpoint.dir`, which every executor can
reach; nothing is written to a machine-local folder.

A table is a folder of versions.  Each write makes a version of its own, and readers take the newest
complete one: a write that fails midway leaves the table as it was, and a DataFrame read earlier stays
readable after the table is replaced.
"""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "quarantine", "gold")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output, as configured for the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set: the jobs need a shared folder to write to")
    return configured.rstrip("/")


@dataclass(frozen=True)
class Lake:
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"


def lake_for(spark: SparkSession, source_dir: str, name: str = "brasa-lake") -> Lake:
    """The lake of one source folder, under the session's shared folder; sources never mix."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return Lake(f"{shared_dir(spark)}/{name}/{source}")


def new_version(path: str) -> str:
    """The folder for the next version of the table at `path`; later versions sort last."""
    return f"{path.rstrip('/')}/version-{time.time_ns():020d}"


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version of a table: one that Spark has marked as successful."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    if not found:
        raise FileNotFoundError(f"no complete version of {path}")
    return max(status.getPath().getParent().toString() for status in found)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write `df` as the new version of the table at `path`; returns the version's folder."""
    version = new_version(path)
    df.write.format(fmt).save(version)
    return version


def read_current(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of the table at `path`."""
    return spark.read.format(fmt).load(current_version(spark, path))


def read_layer(spark: SparkSession, lake: Lake, layer: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A table of one layer, by name."""
    return read_current(spark, lake.path(layer, table), fmt)


def write_layer(df: DataFrame, lake: Lake, layer: str, table: str, fmt: str = "parquet") -> str:
    """Write a table into one layer, replacing data and schema; returns the new version's folder."""
    return replace_table(df, lake.path(layer, table), fmt)
