"""Landing and copies: raw layer, plain columnar copies, CSV ingest, portable exports, sizes.

Row counts come from `observe` on the write itself, so a landed table is not scanned a second time
just to be counted.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brasa.sources.csv_records import csv_records
from brasa.sources.lake import Lake, current_version, new_version, read_current, replace_table

log = logging.getLogger(__name__)

# Codec of the raw layer and of the plain copy written beside it.
RAW_CODEC = "zstd"
COPY_CODEC = "snappy"


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options) -> int:
    """Write `df` as the new version of the table at `path`; returns its rows, counted during the write."""
    obs = Observation(f"rows_{abs(hash(path))}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).options(**options).save(new_version(path))
    return int(obs.get["rows"])


@dataclass
class LandingResult:
    table: str
    rows: int
    copy_rows: int
    error: str | None = None


def _opened(table: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    """A table given as such or as a function that opens it."""
    return table() if callable(table) else table


def raw_landing(tables: dict[str, DataFrame | Callable[[], DataFrame]], lake: Lake) -> list[LandingResult]:
    """Land each table unchanged in the raw layer, then a plain copy read from the landed table.

    The source is read once; a failing table is reported and the others still land.
    """
    results = []
    for name, table in tables.items():
        try:
            df = _opened(table)
            raw_path, copy_path = lake.path("bronze", name), lake.path("copy", name)
            rows = write_counted(df, raw_path, compression=RAW_CODEC)
            landed = read_current(df.sparkSession, raw_path)
            copy_rows = write_counted(landed, copy_path, compression=COPY_CODEC)
            results.append(LandingResult(name, rows, copy_rows))
        except Exception as exc:  # one failed table must not stop the rest
            log.exception("landing %s failed", name)
            results.append(LandingResult(name, 0, 0, str(exc)))
    return results


def data_file_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Total bytes of the data files under a folder, as a one-row DataFrame.

    The binaryFile source lists the files; only their length is selected, so no content is read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option(
        "recursiveFileLookup", "true"
    ).load(path)
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def storage_footprint(spark: SparkSession, lake: Lake, tables: list[str]) -> DataFrame:
    """Bytes per table in the raw layer and in its copy, and their difference in MB (2 places, half up)."""
    parts = []
    for name in tables:
        raw = data_file_bytes(spark, current_version(spark, lake.path("bronze", name))).withColumnRenamed("bytes", "bytes_bruto")
        copy = data_file_bytes(spark, current_version(spark, lake.path("copy", name))).withColumnRenamed("bytes", "bytes_copia")
        parts.append(raw.crossJoin(copy).select(F.lit(name).alias("tabela"), "bytes_bruto", "bytes_copia"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    diff = (F.col("bytes_bruto") - F.col("bytes_copia")).cast("decimal(38,0)") / F.lit(1048576)
    return out.withColumn("diferenca_mb", F.round(diff, 2).cast("double"))


def _table_name(file_name: str) -> str:
    """File stem without a leading two-digit prefix and '_' ('03_crm_customer.csv' is 'crm_customer')."""
    stem = file_name.rsplit("/", 1)[-1]
    stem = stem[: -len(".csv")] if stem.lower().endswith(".csv") else stem
    return re.sub(r"^\d{2}_", "", stem)


# CSV dialect of the exports: header row, RFC 4180 quoting, values kept exactly (no whitespace trimming
# on either side, which Spark's writer otherwise does), fields may span lines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """File paths under a folder with the given suffix.

    Only the listing's paths reach the driver (one short string per file), never file content.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder).select("path")
    return sorted(r["path"] for r in listing.collect())


def read_csv_export(spark: SparkSession, path: str, load_ts: dt.datetime) -> DataFrame:
    """One header CSV as an all-text table: empty fields are '' (no NULL inference), plus its file
    name, the load time and the layer.  The file is read in parallel."""
    columns = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path).schema
    records = csv_records(spark, path).where("not top").select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")
    fields = F.from_csv("record", ", ".join(f"`{c.replace('`', '``')}` string" for c in columns.names), CSV_OPTIONS)
    return records.select(fields.alias("fields")).select("fields.*").na.fill("").select(
        "*",
        F.lit(path.rsplit("/", 1)[-1]).alias("arquivo_origem"),
        F.lit(load_ts).cast("timestamp").alias("data_carga"),
        F.lit("bronze").alias("camada"),
    )


def csv_ingest(spark: SparkSession, folder: str, lake: Lake, load_ts: dt.datetime) -> dict[str, str]:
    """Land every CSV in a folder as a columnar table named after its file; returns table → path."""
    written = {}
    for path in list_files(spark, folder, ".csv"):
        name = _table_name(path)
        written[name] = replace_table(read_csv_export(spark, path, load_ts), lake.path("bronze", name))
    return written


def portable_names(names: list[str]) -> list[str]:
    """Column names safe for any format: [A-Za-z0-9_] only, starting with a letter or '_', unique."""
    out: list[str] = []
    for name in names:
        safe = re.sub(r"[^A-Za-z0-9_]", "_", name)
        if not re.match(r"^[A-Za-z_]", safe):
            safe = "col_" + safe
        candidate, n = safe, 0
        while candidate in out:
            n += 1
            candidate = f"{safe}_{n}"
        out.append(candidate)
    return out


def portable_export(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """All-text columns under portable names, written in `fmt`; returns the exported table."""
    names = portable_names(df.columns)
    exported = df.select(*[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(df.columns, names)])
    return df.sparkSession.read.format(fmt).load(replace_table(exported, path, fmt))


@dataclass
class CopyResult:
    table: str
    codec: str
    source_rows: int
    copy_rows: int

    @property
    def status(self) -> str:
        if self.source_rows == self.copy_rows and self.source_rows > 0:
            return "OK"
        if self.source_rows == 0 and self.copy_rows == 0:
            return "VAZIO"
        return "FALHA"


def snapshot_copy_sync(tables: dict[str, DataFrame | Callable[[], DataFrame]], root: str, codec: str, load_ts: dt.datetime) -> list[CopyResult]:
    """Copy each table to <root>/<codec>/<table> with the load time and date, then count each copy once.

    A failed copy reports 0 copied rows and the others still run.
    """
    results = []
    for name, table in tables.items():
        target = f"{root.rstrip('/')}/{codec}/{name}"
        source_rows = copy_rows = 0
        try:
            df = _opened(table)
            source_rows = df.count()
            stamped = df.select(
                "*",
                F.lit(load_ts).cast("timestamp").alias("_load_timestamp"),
                F.to_date(F.lit(load_ts).cast("timestamp")).alias("_load_date"),
            )
            source_rows = write_counted(stamped, target, compression=codec)
            copy_rows = read_current(df.sparkSession, target).count()
        except Exception:  # a failed copy is reported, the other tables continue
            log.exception("copy of %s failed", name)
        results.append(CopyResult(name, codec, source_rows, copy_rows))
    return results


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10000,
) -> DataFrame:
    """A whole source table over JDBC, read in parallel key ranges when a numeric key is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def jdbc_publish(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 5000) -> None:
    """Overwrite a serving table with a gold table, inserting in batches."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table).option(
        "batchsize", batch_size
    ).option("truncate", "true")
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
