"""Quarantine validation, flags and contract gates on small made-up rows."""

import datetime as dt
from pyspark.sql import functions as F

from brasa.operators.contracts import Contract, gated_publish, violations
from brasa.sources.lake import read_current
from brasa.operators.relational import align_metrics, first_by


def test_first_by_breaks_ties_by_order_columns(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2), 5, 70), (1, dt.datetime(2024, 1, 1), 9, 80), (1, dt.datetime(2024, 1, 1), 3, 90)],
        "k bigint, t timestamp, id bigint, v bigint",
    )
    assert first_by(df, ["k"], ["t", "id"], "v").first()["v"] == 90


def test_align_metrics_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, m bigint")
    b = spark.createDataFrame([(None, 5)], "k string, n bigint")
    out = {(r["k"], r["m"], r["n"]) for r in align_metrics([a, b], ["k"], ["m", "n"]).collect()}
    assert out == {(None, 1, 5), ("x", 2, None)}


CONTRACT = Contract("p", (("k", "bigint"), ("v", "double")), key=("k",), non_negative=("v",))


def test_each_check_blocks(spark, scratch):
    good = spark.createDataFrame([(1, 1.0)], "k bigint, v double")
    assert violations(good, CONTRACT).count() == 0
    extra = good.withColumn("x", F.lit(1))
    null_key = spark.createDataFrame([(None, 1.0)], "k bigint, v double")
    empty = good.limit(0)
    negative = spark.createDataFrame([(1, -1.0), (2, None)], "k bigint, v double")
    found = {
        "extra": [tuple(r[1:]) for r in violations(extra, CONTRACT).collect()],
        "null": [tuple(r[1:]) for r in violations(null_key, CONTRACT).collect()],
        "empty": [tuple(r[1:]) for r in violations(empty, CONTRACT).collect()],
        "negative": [tuple(r[1:]) for r in violations(negative, CONTRACT).collect()],
    }
    assert found == {
        "extra": [("coluna_extra", "x", 1)],
        "null": [("chave_nula", "k", 1)],
        "empty": [("vazio", "", 0)],
        "negative": [("negativo", "v", 1)],
    }


def test_gated_publish_keeps_previous_table(spark, scratch):
    path = f"{scratch}/p"
    first = gated_publish(spark.createDataFrame([(1, 1.0)], "k bigint, v double"), CONTRACT, path)
    assert first.published
    bad = gated_publish(spark.createDataFrame([(2, -5.0)], "k bigint, v double"), CONTRACT, path)
    assert not bad.published and bad.failures == [("negativo", "v", 1)]
    assert [tuple(r) for r in read_current(spark, path).collect()] == [(1, 1.0)]


def test_normalize_strings_and_remap(spark):
    from brasa.operators.cleanse import normalize_strings, remap_values

    df = spark.createDataFrame([(1, " a ", "N/A"), (2, "--", "pagos")], "id bigint, x string, y string")
    assert [tuple(r) for r in normalize_strings(df).orderBy("id").collect()] == [(1, "a", None), (2, None, "pagos")]
    out = [r[0] for r in df.select(remap_values("y", {"pagos": "pago", "N/A": None})).orderBy(F.col("y")).collect()]
    assert sorted(out, key=str) == sorted([None, "pago"], key=str)
    strict = [r[0] for r in df.select(remap_values("x", {"--": "x"}, keep_unmatched=False)).collect()]
    assert strict == [None, "x"]


def test_layer_helpers(spark, scratch):
    from brasa.sources.lake import Lake, read_layer, write_layer

    lake = Lake(scratch)
    write_layer(spark.createDataFrame([(1,)], "a bigint"), lake, "silver", "t")
    write_layer(spark.createDataFrame([("x",)], "b string"), lake, "silver", "t")
    assert read_layer(spark, lake, "silver", "t").columns == ["b"]


def test_failed_write_keeps_the_table_and_earlier_reads_stay_readable(spark, scratch):
    import pytest

    from brasa.sources.lake import replace_table

    path = f"{scratch}/t"
    with pytest.raises(FileNotFoundError):
        read_current(spark, path)
    replace_table(spark.range(3), path)
    before = read_current(spark, path)
    failing = spark.range(0, 100, 1, 4).selectExpr("if(id = 99, cast(raise_error('stop') as bigint), id) as id")
    with pytest.raises(Exception, match="stop"):
        replace_table(failing, path)
    assert read_current(spark, path).count() == 3
    replace_table(spark.range(5), path)
    assert (before.count(), read_current(spark, path).count()) == (3, 5)
