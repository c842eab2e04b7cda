"""Reading the operational tables as they are landed: one Parquet dataset per source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The source tables, by domain.
MARKETING_TABLES = ["crm_customer", "crm_campaign", "crm_lead", "crm_interaction", "crm_ad", "crm_email_send"]
FINANCE_TABLES = ["fin_cash_flow"]
PEOPLE_TABLES = ["hr_site", "hr_department", "hr_role", "hr_employee", "hr_absence"]
ALL_TABLES = MARKETING_TABLES + FINANCE_TABLES + PEOPLE_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


class Sources:
    """Lazy access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
