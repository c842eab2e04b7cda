"""Whole people jobs: validation into silver and quarantine, the star schema, and the indicators.

Each stage reads what the previous stage wrote, so every table is computed once per run and the
plans stay short; each new version is complete (checkpointed) before it replaces the old one.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.contracts import PublishResult, gated_publish
from brasa.operators.staging import materialize
from brasa.operators.validate import REASON_COLUMN, stamp_quarantine, stamp_silver
from brasa.plans import people_gold as gold
from brasa.plans import people_silver as ps
from brasa.sources.landing import write_counted
from brasa.sources.lake import Lake, read_current, replace_table

log = logging.getLogger(__name__)

LINEAGE_COLUMNS = ["hash_linha", "data_ingestao", "fonte_origem", "camada"]
SILVER_STAMPS = ["data_processamento", "tabela_origem", "camada"]


@dataclass
class ValidationCount:
    table: str
    valid: int
    quarantined: int


def publish_validated(validated: DataFrame, table: str, lake: Lake, run_ts: dt.datetime) -> tuple[ValidationCount, DataFrame]:
    """Write a validated table's valid rows to silver and the others to quarantine.

    The validated table is complete (checkpointed) before either write; returns the counts and the
    checkpointed table.
    """
    staged = materialize(validated)
    counts = staged.agg(
        F.count_if(F.col(REASON_COLUMN).isNull()).alias("v"), F.count_if(F.col(REASON_COLUMN).isNotNull()).alias("q")
    ).first()
    valid, rejected = ps.valid_rows(staged), staged.filter(F.col(REASON_COLUMN).isNotNull())
    replace_table(stamp_silver(valid, table, run_ts), lake.path("silver", table))
    replace_table(stamp_quarantine(rejected, table, run_ts), lake.path("quarantine", table))
    log.info("%s: %s valid, %s quarantined", table, counts["v"], counts["q"])
    return ValidationCount(table, counts["v"], counts["q"]), staged


def _publish_validated(validated: DataFrame, table: str, lake: Lake, run_ts: dt.datetime) -> ValidationCount:
    return publish_validated(validated, table, lake, run_ts)[0]


def read_valid(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """A silver people table without its processing stamps."""
    return read_current(spark, lake.path("silver", table)).drop(*SILVER_STAMPS)


def people_silver_refresh(raw: dict[str, DataFrame], lake: Lake, run_ts: dt.datetime) -> list[ValidationCount]:
    """Land with lineage, then validate sites, roles, departments, employees and absences in order.

    A failure raises and stops the run before later tables are rewritten.
    """
    spark = next(iter(raw.values())).sparkSession
    bronze = {}
    for table, source in ps.PEOPLE_TABLE_NAMES.items():
        replace_table(ps.lineage_landing(raw[source], table, run_ts), lake.path("bronze", table))
        bronze[table] = read_current(spark, lake.path("bronze", table)).drop(*LINEAGE_COLUMNS)

    counts = [
        _publish_validated(ps.validate_site(bronze["unidade_restaurante"]), "unidade_restaurante", lake, run_ts),
        _publish_validated(ps.validate_role(bronze["cargo"]), "cargo", lake, run_ts),
    ]
    department = ps.validate_department(bronze["departamento"], read_valid(spark, lake, "unidade_restaurante"))
    counts.append(_publish_validated(department, "departamento", lake, run_ts))
    employee = ps.validate_employee(
        bronze["colaborador"], read_valid(spark, lake, "cargo"), read_valid(spark, lake, "departamento")
    )
    counts.append(_publish_validated(employee, "colaborador", lake, run_ts))
    absence = ps.validate_absence(bronze["ausencia"], read_valid(spark, lake, "colaborador"))
    counts.append(_publish_validated(absence, "ausencia", lake, run_ts))
    return counts


STAR_TABLES = ["dim_date", "dim_site", "dim_department", "dim_role", "dim_employee", "fact_workforce_monthly", "fact_absence"]


def people_star_refresh(spark: SparkSession, lake: Lake, as_of: dt.date) -> list[tuple[str, int]]:
    """Build five dimensions and two facts from the valid silver rows and write them to gold.

    Every fact key is checked against its dimension first; a dangling key raises and nothing is written.
    """
    v = {t: read_valid(spark, lake, t) for t in ps.PEOPLE_TABLE_NAMES}
    builds = {
        "dim_date": gold.dim_date(v["colaborador"], v["ausencia"], as_of),
        "dim_site": gold.dim_site(v["unidade_restaurante"]),
        "dim_department": gold.dim_department(v["departamento"], v["unidade_restaurante"]),
        "dim_role": gold.dim_role(v["cargo"]),
        "dim_employee": gold.dim_employee(v["colaborador"], v["cargo"], v["departamento"]),
        "fact_workforce_monthly": gold.fact_workforce_monthly(v["colaborador"], as_of),
        "fact_absence": gold.fact_absence(v["ausencia"], v["colaborador"]),
    }
    g = {name: materialize(df) for name, df in builds.items()}
    checks = [
        ("fact_workforce_monthly", "data_sk", "dim_date", "data_sk"),
        ("fact_workforce_monthly", "colaborador_sk", "dim_employee", "colaborador_sk"),
        ("fact_workforce_monthly", "cargo_sk", "dim_role", "cargo_sk"),
        ("fact_workforce_monthly", "departamento_sk", "dim_department", "departamento_sk"),
        ("fact_absence", "data_inicio_sk", "dim_date", "data_sk"),
        ("fact_absence", "data_fim_sk", "dim_date", "data_sk"),
        ("fact_absence", "colaborador_sk", "dim_employee", "colaborador_sk"),
        ("fact_absence", "aprovador_sk", "dim_employee", "colaborador_sk"),
        ("fact_absence", "cargo_sk", "dim_role", "cargo_sk"),
        ("fact_absence", "departamento_sk", "dim_department", "departamento_sk"),
    ]
    dangling = None
    for fact, key, dim, dim_key in checks:
        keys = g[dim].select(F.col(dim_key).alias(key))
        missing = g[fact].filter(F.col(key).isNotNull()).select(key).join(keys, key, "left_anti")
        part = missing.agg(F.count(F.lit(1)).alias("n")).select(F.lit(f"{fact}.{key}").alias("fk"), "n")
        dangling = part if dangling is None else dangling.unionByName(part)
    bad = [(r["fk"], r["n"]) for r in dangling.filter("n > 0").collect()]
    if bad:
        raise ValueError(f"fact keys without a dimension row: {bad}")
    return [(name, write_counted(df, lake.path("gold", name))) for name, df in g.items()]


KPI_CONTRACTS = [gold.HEADCOUNT_CONTRACT, gold.TURNOVER_CONTRACT, gold.ABSENTEEISM_CONTRACT, gold.COST_CONTRACT]


def people_kpi_refresh(spark: SparkSession, lake: Lake) -> list[PublishResult]:
    """Indicators from the published facts and dimensions, each checked before it replaces its table."""
    g = {name: read_current(spark, lake.path("gold", name)) for name in STAR_TABLES}
    context = gold.context_from_dimensions(g["dim_employee"], g["dim_department"], g["dim_role"])
    months = gold.months_from_fact(g["fact_workforce_monthly"], context)
    products = {
        "headcount_monthly": gold.headcount_from_months(months),
        "personnel_cost": gold.cost_from_months(months),
        "absenteeism_monthly": gold.absenteeism_monthly(g["fact_absence"], context),
    }
    results = [gated_publish(products["headcount_monthly"], gold.HEADCOUNT_CONTRACT, lake.path("gold", "headcount_monthly"))]
    headcount = read_current(spark, lake.path("gold", "headcount_monthly")) if results[0].published else products["headcount_monthly"]
    products["turnover_monthly"] = gold.turnover_monthly(headcount, context)
    for contract in KPI_CONTRACTS[1:]:
        results.append(gated_publish(products[contract.product], contract, lake.path("gold", contract.product)))
    panel = gold.executive_panel(
        headcount,
        read_current(spark, lake.path("gold", "turnover_monthly")) if results[1].published else products["turnover_monthly"],
        read_current(spark, lake.path("gold", "absenteeism_monthly")) if results[2].published else products["absenteeism_monthly"],
    )
    results.append(gated_publish(panel, gold.PANEL_CONTRACT, lake.path("gold", "executive_panel")))
    return results
