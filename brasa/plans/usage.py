"""Platform usage analytics: table accesses from an audit log and billed usage per product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Layers recognised in a table's full name, in the order they are looked for.
LAYER_ORDER = ["bronze", "silver", "gold"]
OTHER_LAYER = "other"
WINDOW_DAYS = 30


def _recent(df: DataFrame, date_col: str, as_of: dt.date, days: int) -> DataFrame:
    d = F.col(date_col)
    return df.filter((d >= F.date_sub(F.lit(as_of), days)) & (d <= F.lit(as_of)))


def table_name(audit: DataFrame) -> F.Column:
    return F.col("request_params").getItem("full_name_arg")


def access_by_table(audit: DataFrame, prefix: str, as_of: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """Accesses per table name starting with `prefix` over the last `days` days, most accessed first."""
    recent = _recent(audit, "event_date", as_of, days).select(table_name(audit).alias("tabela"))
    return (
        recent.filter(F.col("tabela").startswith(prefix))
        .groupBy("tabela")
        .agg(F.count(F.lit(1)).alias("acessos"))
        .orderBy(F.col("acessos").desc(), F.col("tabela"))
    )


def access_by_layer(audit: DataFrame, prefix: str, as_of: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """The same accesses grouped by the first of bronze, silver, gold found in the name, else 'other'."""
    recent = _recent(audit, "event_date", as_of, days).select(table_name(audit).alias("tabela"))
    layer = None
    for name in LAYER_ORDER:
        cond = F.col("tabela").contains(name)
        layer = F.when(cond, name) if layer is None else layer.when(cond, name)
    return (
        recent.filter(F.col("tabela").startswith(prefix))
        .groupBy(layer.otherwise(OTHER_LAYER).alias("camada"))
        .agg(F.count(F.lit(1)).alias("acessos"))
        .orderBy(F.col("acessos").desc(), F.col("camada"))
    )


def usage_by_day(usage: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """Billed quantity per day and product code over the last `days` days, newest first."""
    return (
        _recent(usage, "usage_date", as_of, days)
        .groupBy("usage_date", "sku_name")
        .agg(F.sum("usage_quantity").alias("quantidade"))
        .orderBy(F.col("usage_date").desc(), F.col("sku_name"))
    )
