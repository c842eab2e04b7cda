"""Versioned tables: history, time travel, restore and erasure on made-up customers."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brasa.plans import versions
from brasa.plans.versions import Versions

SCHEMA = "id_cliente bigint, nome string"
#: Version 2 changes a name, drops a row and repeats another; version 3 is empty but for a null row.
TABLES = {
    1: [(1, "a"), (2, "b"), (3, "c"), (None, "x")],
    2: [(1, "A"), (2, "b"), (2, "b"), (None, "x"), (4, None)],
    3: [(None, None)],
}


@pytest.fixture()
def root(spark, scratch):
    for version, rows in TABLES.items():
        versions.write_version(spark.createDataFrame(rows, SCHEMA), f"{scratch}/t", "id_cliente", version, dt.datetime(2021 + version, 1, 1), "WRITE")
    return f"{scratch}/t"


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_every_version_can_be_read_and_unchanged_rows_are_stored_once(spark, root):
    found = Versions(spark, root)
    assert {v: counted(found.as_of(v)) for v in TABLES} == {v: Counter(rows) for v, rows in TABLES.items()}
    assert found.as_of(9).count() == found.as_of(0).count() == 0
    assert counted(found.all_rows()) == Counter((v, *r) for v, rows in TABLES.items() for r in rows)
    assert {r.snapshot_id: (r.snapshot_at.year, r.operation, r.linhas) for r in found.history().collect()} == {1: (2022, "WRITE", 4), 2: (2023, "WRITE", 5), 3: (2024, "WRITE", 1)}
    # (2, b) came once, then got a second copy; (None, x) came once and went.
    assert sorted(r.copies for r in found.changes.where("id_cliente = 2").collect()) == [-2, 1, 1]
    assert sorted(r.copies for r in found.changes.where("nome = 'x'").collect()) == [-1, 1]


def test_history_written_in_one_pass(spark, scratch):
    rows = spark.createDataFrame([(1, 1, "a"), (3, 2, "b"), (3, 2, "b")], f"snapshot_id int, {SCHEMA}")
    versions.write_history(rows, f"{scratch}/h", "id_cliente", [(v, dt.datetime(2021, 1, v), "WRITE") for v in (1, 2, 3)])
    assert {r.snapshot_id: r.linhas for r in Versions(spark, f"{scratch}/h").history().collect()} == {1: 1, 2: 1, 3: 3}


def test_restore_adds_a_version_and_leaves_the_others(spark, root):
    found = versions.restore(spark, root, "id_cliente", 2, dt.datetime(2030, 1, 1))
    assert {v: counted(found.as_of(v)) for v in (1, 2, 3, 4)} == {v: Counter(rows) for v, rows in (TABLES | {4: TABLES[2]}).items()}
    assert found.history().where("snapshot_id = 4").first().operation == "RESTORE"
    with pytest.raises(ValueError):
        versions.restore(spark, root, "id_cliente", 9, dt.datetime(2030, 1, 1))


def test_an_unfinished_write_is_not_seen_and_can_be_repeated(spark, root):
    left = spark.createDataFrame([(9, "half")], SCHEMA).select("*", F.lit(4).alias("snapshot_id"), F.lit(0).alias("bucket"), F.lit(1).cast("long").alias("copies"))
    left.write.mode("append").partitionBy("snapshot_id", "bucket").parquet(f"{root}/changes")
    assert Versions(spark, root).ids == [1, 2, 3]
    assert counted(Versions(spark, root).all_rows()) == Counter((v, *r) for v, rows in TABLES.items() for r in rows)


def test_erased_keys_are_gone_everywhere_and_other_partitions_stay(spark, root):
    before = {r.f for r in Versions(spark, root).changes.select(F.input_file_name().alias("f")).distinct().collect()}
    touched = versions.erase_subjects(spark, root, spark.createDataFrame([(2,), (3,), (77,)], "id_cliente bigint"), "id_cliente")
    found = Versions(spark, root)
    assert counted(found.all_rows()) == Counter((v, *r) for v, rows in TABLES.items() for r in rows if r[0] not in (2, 3))
    assert spark.read.parquet(f"{root}/changes").where("id_cliente in (2, 3)").count() == 0
    after = {r.f for r in found.changes.select(F.input_file_name().alias("f")).distinct().collect()}
    untouched = {f for f in before if not any(f"snapshot_id={v}/bucket={b}/" in f for v, b in touched)}
    assert untouched and untouched <= after
    assert versions.erase_subjects(spark, root, spark.createDataFrame([(77,)], "id_cliente bigint"), "id_cliente") == []
