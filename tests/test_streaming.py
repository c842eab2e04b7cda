"""Incremental interaction landing and daily counts on small made-up arriving files."""

import datetime as dt


from brasa.plans import marketing
from brasa.streaming import interactions

SCHEMA = interactions.RAW_INTERACTION_SCHEMA
FIRST = [
    (1, 10, 7, "Clique", "app", "2024-03-01 10:00:00", "d"),
    (2, 11, 7, "reserva_feita", "Presencial mesmo", "2024-03-01 11:00:00", "d"),
    (3, 10, 7, "clique", "app", "2024-03-02 09:00:00", None),
]
SECOND = [
    (1, 10, 7, "Clique", "app", "2024-03-01 10:00:00", "d"),
    (4, 12, 8, "visita", "site", "2023-11-05 08:00:00", "d"),
    (5, 10, 7, "clique", "app", "01/03/2024 12:00:00", "d"),
]


def test_stream_equals_batch_after_restart(spark, scratch):
    landing, silver, daily = f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/daily"
    for i, rows in enumerate((FIRST, SECOND)):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{landing}/wave={i}")
        interactions.land_interactions(spark, f"{landing}/wave=*", silver, f"{scratch}/ck_land").awaitTermination()
        interactions.run_daily_campaign_counts(spark, silver, daily, f"{scratch}/ck_daily").awaitTermination()
    got = spark.read.schema(interactions.SILVER_INTERACTION_SCHEMA).parquet(silver)
    expected = marketing.silver_interaction(spark.createDataFrame(FIRST + SECOND, SCHEMA), dt.datetime(2024, 1, 1)).drop(
        "ingest_timestamp"
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert {r.id_interacao for r in got.collect()} == {1, 2, 4, 5}
    counts = {(r.id_campanha, str(r.dia)): (r.interacoes, r.leads) for r in spark.read.parquet(daily).collect()}
    assert counts == {(7, "2024-03-01"): (3, 2), (8, "2023-11-05"): (1, 1)}
