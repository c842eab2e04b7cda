"""Column functions on hand-computed vectors (inputs are our own)."""

import datetime as dt
from decimal import Decimal

import pytest

from brasa.functions import (
    clean_text,
    date_key,
    digits_only,
    mask_email,
    mask_email_hidden,
    mask_middle,
    month_expand,
    null_tokens,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_int,
    parse_signed_count,
    parse_time,
    parse_timestamp,
    row_hash,
    slugify,
    state_code,
    surrogate_key,
    tax_id_format,
)
from brasa.functions.parse import PEOPLE_DATE_FORMATS


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("value,expected", [(" N/A ", None), ("NaN", None), ("", None), (" ok ", "ok"), ("???", None)])
def test_null_tokens(spark, value, expected):
    assert one(spark, value, null_tokens("v")) == expected


def test_clean_text_collapses_whitespace_and_keeps_accents(spark):
    assert one(spark, "  São   Paulo\t x ", clean_text("v")) == "São Paulo x"
    assert one(spark, " ATIVO ", clean_text("v", lower=True)) == "ativo"


@pytest.mark.parametrize(
    "value,expected",
    [(" Pão de Açúcar ", "pao_de_acucar"), ("Dia das Mães 2025 #5", "dia_das_maes_2025_#5"), ("a  b", "a__b"), ("", "")],
)
def test_slugify(spark, value, expected):
    assert one(spark, value, slugify("v")) == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        ("2022-05-21", dt.date(2022, 5, 21)),
        ("21-05-2022", dt.date(2022, 5, 21)),
        ("21/05/2022", dt.date(2022, 5, 21)),
        ("2022/05/21", None),
        ("31/02/2022", None),
        ("2022-5-1", None),
        ("NaT", None),
        (" 2022-05-21", None),
    ],
)
def test_parse_date_commerce(spark, value, expected):
    assert one(spark, value, parse_date("v")) == expected


def test_parse_date_people_accepts_slash_iso(spark):
    assert one(spark, "2022/05/21", parse_date("v", PEOPLE_DATE_FORMATS)) == dt.date(2022, 5, 21)


@pytest.mark.parametrize(
    "value,expected",
    [
        ("2022-05-21T08:30:00", dt.datetime(2022, 5, 21, 8, 30)),
        ("21/05/2022 08:30:00", dt.datetime(2022, 5, 21, 8, 30)),
        (" 2022-05-21 08:30:00 ", dt.datetime(2022, 5, 21, 8, 30)),
        ("2022-05-21 08:30:00.250", dt.datetime(2022, 5, 21, 8, 30, 0, 250000)),
        ("2022-05-21", None),
    ],
)
def test_parse_timestamp(spark, value, expected):
    assert one(spark, value, parse_timestamp("v")) == expected


@pytest.mark.parametrize("value,expected", [
        ("08:30", "08:30:00"),
        ("1970-01-01 08:30:00", "08:30:00"),
        ("2024-01-02 08:00", "08:00:00"),
        ("2024-01-02T08:00:00", None),
        ("2024-01-02 08:00:00.000", None),
        ("2024-02-31 08:00", None),
        ("25:00", None),
        ("late", None),
    ])
def test_parse_time(spark, value, expected):
    assert one(spark, value, parse_time("v")) == expected


@pytest.mark.parametrize("value,expected", [("1.200 un", 1200), ("12.5", 125), ("-7", -7), ("many", None)])
def test_parse_int(spark, value, expected):
    assert one(spark, value, parse_int("v")) == expected


@pytest.mark.parametrize("value,expected", [("12", 12), ("-3", -3), ("12.5", None), ("muitos", None), (" 4", None)])
def test_parse_signed_count(spark, value, expected):
    assert one(spark, value, parse_signed_count("v")) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("R$ 12,50", Decimal("12.50")), ("1.005", Decimal("1.01")), ("1.234,56", None), ("N/A", None), ("-3,5", Decimal("-3.50"))],
)
def test_parse_decimal(spark, value, expected):
    assert one(spark, value, parse_decimal("v")) == expected


@pytest.mark.parametrize("value,expected", [("Sim", True), ("1", True), ("nao", False), ("não", None), (" YES ", True)])
def test_parse_boolean(spark, value, expected):
    assert one(spark, value, parse_boolean("v")) == expected


def test_documents(spark):
    assert one(spark, "000.111.222-33", digits_only("v")) == "00011122233"
    assert one(spark, None, digits_only("v", null_as_empty=True)) == ""
    assert one(spark, "00011122233", tax_id_format("v")) == "000.111.222-33"
    assert one(spark, "12345678000199", tax_id_format("v")) == "12.345.678/0001-99"
    assert one(spark, "123", tax_id_format("v")) is None
    assert one(spark, "00011122233", mask_middle("v", 3, 2, 5)) == "000*****33"
    assert one(spark, "00011122233", mask_middle("v", 3, 2, 3)) == "000***33"
    assert one(spark, "12345", mask_middle("v", 3, 2, 5)) == "*****"
    assert one(spark, None, mask_middle("v")) is None


def test_email_masks(spark):
    assert one(spark, "alex@example.com", mask_email("v")) == "al***@example.com"
    assert one(spark, "alex", mask_email("v")) is None
    assert one(spark, "a@b@c", mask_email("v")) == "a***@b"
    assert one(spark, "alex@example.com", mask_email_hidden("v")) == "al****@example.com"
    assert one(spark, "al@example.com", mask_email_hidden("v")) == "****@example.com"
    assert one(spark, None, mask_email_hidden("v")) is None


def test_state_code(spark):
    assert one(spark, " s.p. ", state_code("v")) == "SP"
    assert one(spark, "--", state_code("v")) is None


def test_keys(spark):
    import hashlib

    assert one(spark, 7, surrogate_key("unidade", "v"), "v bigint") == hashlib.sha256(b"unidade||7").hexdigest()
    assert one(spark, None, surrogate_key("unidade", "v"), "v bigint") is None
    row = spark.createDataFrame([(1, None, "x")], "a bigint, b string, c string").select(row_hash("a", "b", "c")).first()[0]
    assert row == hashlib.sha256(b"1||||x").hexdigest()
    assert one(spark, dt.date(2024, 3, 9), date_key("v"), "v date") == 20240309


def test_month_expand(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15), dt.date(2024, 3, 10)), (dt.date(2024, 5, 1), dt.date(2024, 4, 1))], "s date, e date")
    out = [r[0] for r in df.select(month_expand("s", "e")).collect()]
    assert out[0] == [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    assert out[1] == []
