"""Incremental interaction landing and a running per-campaign daily count.

Landing: arriving raw files are de-duplicated across all batches (an exact repeat is dropped even
when it arrives later than its original), strictly cleaned like the batch silver job, and appended
to the silver folder by the file sink.  The source's file log, the de-duplication state and the
sink's commit log live in the checkpoint folder, so a stopped query resumes from recorded progress
and never writes a batch twice.

De-duplication state is keyed by the row's id and a SHA-256 of the whole raw row (NULL and '' hash
differently), not by the row itself, so long free-text columns do not bloat the state store.  No
watermark is used: rows arriving months late are kept, as the batch job keeps them.

Daily counts: per (campaign, day) the number of interactions and of distinct leads.  Distinct leads
come from a second de-duplication on (campaign, day, lead) whose rows are unioned with the plain
counts before one streaming aggregation, so a late row updates its old day.  Each batch writes the
complete result, replacing the previous one; a batch that is retried after a failure rewrites the
same result, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brasa.operators.cleanse import strict_clean
from brasa.plans.marketing import silver_interaction_spec

RAW_INTERACTION_SCHEMA = (
    "id_interacao bigint, id_lead bigint, id_campanha bigint, tipo string, canal string, data_hora string, descricao string"
)
SILVER_INTERACTION_SCHEMA = (
    "id_interacao bigint, id_lead bigint, id_campanha bigint, tipo string, canal string, data_hora timestamp, "
    "descricao string"
)
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def clean_interaction_stream(raw: DataFrame) -> DataFrame:
    """De-duplicate raw rows across batches, then clean them strictly (no load-time column)."""
    row_digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns])), 256)
    deduped = raw.withColumn("__row", row_digest).dropDuplicates(["id_interacao", "__row"]).drop("__row")
    spec, checks = silver_interaction_spec()
    return strict_clean(deduped, spec, None, checks, deduplicate=False)


def land_interactions(
    spark: SparkSession, landing_dir: str, silver_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Process every file that has arrived in `landing_dir` and stop (availableNow trigger)."""
    _use_rocksdb(spark)
    reader = spark.readStream.schema(RAW_INTERACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = clean_interaction_stream(reader.parquet(landing_dir))
    return (
        cleaned.writeStream.format("parquet")
        .option("path", silver_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def daily_campaign_counts(silver: DataFrame) -> DataFrame:
    """Streaming aggregate: interactions and distinct non-null leads per (campaign, day)."""
    rows = silver.select("id_campanha", F.to_date("data_hora").alias("dia"), "id_lead")
    touches = rows.select("id_campanha", "dia", F.lit(1).alias("interacoes"), F.lit(0).alias("leads"))
    first_seen = (
        rows.filter(F.col("id_lead").isNotNull())
        .dropDuplicates(["id_campanha", "dia", "id_lead"])
        .select("id_campanha", "dia", F.lit(0).alias("interacoes"), F.lit(1).alias("leads"))
    )
    return touches.unionByName(first_seen).groupBy("id_campanha", "dia").agg(
        F.sum("interacoes").cast("bigint").alias("interacoes"), F.sum("leads").cast("bigint").alias("leads")
    )


def run_daily_campaign_counts(spark: SparkSession, silver_dir: str, result_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Bring the daily result up to date with every silver file written so far, then stop."""
    _use_rocksdb(spark)
    silver = spark.readStream.schema(SILVER_INTERACTION_SCHEMA).parquet(silver_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    return (
        daily_campaign_counts(silver)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
