"""Landing, CSV ingest, exports and copies on made-up rows."""

import datetime as dt
import os

import pytest

from brasa.sources import landing
from brasa.sources.lake import Lake


def test_portable_names():
    assert landing.portable_names(["a b", "a_b", "1x", "_ok", "ç", "a b"]) == ["a_b", "a_b_1", "col_1x", "_ok", "_", "a_b_2"]


def test_csv_round_trip(spark, scratch):
    rows = [(1, 'texto, com "aspas"', None), (2, "linha\nquebrada", ""), (3, "", "z")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    df.coalesce(1).write.options(**landing.CSV_OPTIONS).csv(f"{scratch}/stage")
    part = [f for f in os.listdir(f"{scratch}/stage") if f.startswith("part-")][0]
    os.makedirs(f"{scratch}/in")
    os.rename(f"{scratch}/stage/{part}", f"{scratch}/in/07_tabela.csv")
    written = landing.csv_ingest(spark, f"{scratch}/in", Lake(f"{scratch}/lake"), dt.datetime(2024, 1, 1))
    out = spark.read.parquet(written["tabela"])
    assert set(out.columns) >= {"id", "a", "b", "arquivo_origem", "data_carga", "camada"}
    got = sorted((r.id, r.a, r.b, r.arquivo_origem) for r in out.collect())
    assert got == [("1", 'texto, com "aspas"', "", "07_tabela.csv"), ("2", "linha\nquebrada", "", "07_tabela.csv"), ("3", "", "z", "07_tabela.csv")]


@pytest.mark.parametrize("block", [64, 1000, 1 << 27])
def test_csv_files_are_read_in_blocks(spark, scratch, block):
    # Made-up values with marks, line ends and empty lines in quoted fields, some longer than a block.
    values = ["a", "", None, ' b "c", d', "e\nf", '"\n"', "\n\n", "g,\nh\r\ni", 'j""', "k\n" * 60, "é, ü", "x" * 90, '"']
    rows = [(i, values[i % 13], values[i * 7 % 11]) for i in range(300)]
    spark.createDataFrame(rows, "id bigint, a string, `b c` string").coalesce(1).write.options(**landing.CSV_OPTIONS).csv(f"{scratch}/in")
    (path,) = landing.list_files(spark, f"{scratch}/in", ".csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        df = landing.read_csv_export(spark, path, dt.datetime(2024, 1, 1))
        assert df.rdd.getNumPartitions() > 5 or block > 1000
        assert sorted((int(r[0]), r[1], r[2]) for r in df.collect()) == [(i, a or "", b or "") for i, a, b in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_raw_landing_and_footprint(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    df = spark.createDataFrame([(i, f"v{i % 3}") for i in range(100)] + [(1, "v1")], "id bigint, v string")
    res = landing.raw_landing({"t": df}, lake)
    assert [(r.table, r.rows, r.copy_rows) for r in res] == [("t", 101, 101)]
    fp = landing.storage_footprint(spark, lake, ["t"]).first()
    assert fp.bytes_bruto > 0 and fp.bytes_copia > 0
    assert fp.diferenca_mb == round((fp.bytes_bruto - fp.bytes_copia) / 1048576, 2)


def test_copy_sync_status(spark, scratch):
    full = spark.createDataFrame([(1,)], "id bigint")
    empty = full.limit(0)
    res = {r.table: r.status for r in landing.snapshot_copy_sync({"a": full, "b": empty}, scratch, "snappy", dt.datetime(2024, 1, 1))}
    assert res == {"a": "OK", "b": "VAZIO"}


def test_portable_export_all_text(spark, scratch):
    df = spark.createDataFrame([(1, None, 2.5)], "`id x` bigint, nome string, `3v` double")
    out = landing.portable_export(df, f"{scratch}/exp")
    assert out.columns == ["id_x", "nome", "col_3v"]
    assert [tuple(r) for r in out.collect()] == [("1", None, "2.5")]
