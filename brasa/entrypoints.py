"""Runnable jobs: each reads the source tables of one folder and returns its result DataFrame.

Every function takes (spark, source_dir).  Jobs that publish tables write under the lake in the
session's shared folder (`spark.checkpoint.dir`).  Parameters that a scheduler would pass (reporting
date, preview size, reader role) have the documented defaults below and can be given as keywords.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brasa.plans import finance, hierarchy, marketing, people_gold, people_jobs, people_silver, privacy, quality, reports
from brasa.sources import landing
from brasa.sources.tables import ALL_TABLES, MARKETING_TABLES
from brasa.session import configure
from brasa.operators.contracts import Contract
from brasa.sources.lake import lake_for, read_current, replace_table
from brasa.sources.tables import read_table

log = logging.getLogger(__name__)

# The close of the reporting period covered by the landed data; people indicators run "as of" it.
REPORTING_AS_OF = dt.date(2025, 12, 31)


def run_time() -> dt.datetime:
    """One load time for a whole run, in UTC."""
    return dt.datetime.now(dt.timezone.utc)


def _session(spark: SparkSession) -> SparkSession:
    return configure(spark)


def read_published(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """The published table at `path`, or an empty table of the contract's shape if none was ever published."""
    try:
        return read_current(spark, path)
    except FileNotFoundError:
        return spark.createDataFrame([], contract.schema())


# ---------------------------------------------------------------- finance


def silver_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed cash ledger keeping every de-duplicated row, written to the silver layer (replacing it)."""
    _session(spark)
    path = lake_for(spark, source_dir).path("silver", "fin_cash_flow")
    replace_table(finance.silver_cash_flow(read_table(spark, source_dir, "fin_cash_flow"), run_time()), path)
    return read_current(spark, path)


def _ledger_for_products(spark: SparkSession, source_dir: str) -> DataFrame:
    _session(spark)
    return finance.silver_cash_flow(read_table(spark, source_dir, "fin_cash_flow"), run_time())


def cash_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash movements classified into income-statement groups with signed amounts."""
    return finance.cash_movements(_ledger_for_products(spark, source_dir))


def income_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cash-basis income statement."""
    _session(spark)
    ledger = finance.silver_cash_flow(read_table(spark, source_dir, "fin_cash_flow"), run_time(), ["data_movimento", "tipo_referencia", "valor"])
    return finance.income_statement(finance.statement_amounts(ledger))


def dim_cash_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day calendar spanning the cash ledger."""
    _session(spark)
    dates = read_table(spark, source_dir, "fin_cash_flow").select("data_movimento")
    return finance.dim_cash_calendar(finance.silver_cash_flow(dates, run_time()))


def cleanse_required_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict ledger: required fields present and parsed, amounts unsigned."""
    _session(spark)
    return finance.cleanse_required_ledger(read_table(spark, source_dir, "fin_cash_flow"))


def cash_movements_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The latest n cash movements."""
    return finance.movements_preview(cash_movements(spark, source_dir), n)


def finance_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract violations of the calendar, movements and statement; products without one are written."""
    silver = _ledger_for_products(spark, source_dir)
    movements = finance.cash_movements(silver)
    return finance.publish_checked_products(
        finance.dim_cash_calendar(silver), movements, finance.income_statement(movements), lake_for(spark, source_dir, "brasa-checked")
    )


def cash_statement_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole gated finance job; returns this run's monthly statement and whether it was published."""
    _session(spark)
    return finance.cash_statement_refresh(read_table(spark, source_dir, "fin_cash_flow"), lake_for(spark, source_dir), run_time()).statement


def cash_position_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money in, money out and the running balance of every day of the cash ledger."""
    ledger = _ledger_for_products(spark, source_dir)
    return reports.cash_position_daily(ledger, finance.dim_cash_calendar(ledger))


def campaign_roi_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ad spend, leads, conversions and cost per conversion of each campaign."""
    _session(spark)
    leads = marketing.silver_lead(read_table(spark, source_dir, "crm_lead"), run_time(), ["id_lead", "status", "data_conversao"])
    silver = [_marketing_silver(spark, source_dir, t) for t in ("crm_campaign", "crm_ad")]
    return reports.campaign_roi_monthly(*silver, interactions_for_products(spark, source_dir), leads)


def campaign_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted leads credited to campaigns by first, last and all contacts."""
    _session(spark)
    leads = marketing.silver_lead(read_table(spark, source_dir, "crm_lead"), run_time(), ["id_lead", "status", "data_conversao"])
    return reports.campaign_attribution(leads, interactions_for_products(spark, source_dir))


def contract_sla(spark: SparkSession, source_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Completeness and freshness warnings for the published finance products."""
    silver = _ledger_for_products(spark, source_dir)
    statement = finance.income_statement(finance.cash_movements(silver))
    return finance.contract_sla(statement, silver, now or run_time())


# ---------------------------------------------------------------- marketing


def _marketing_silver(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    _session(spark)
    return marketing.MARKETING_SOURCES[table](read_table(spark, source_dir, table), run_time())


def _customers_for_products(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    _session(spark)
    return marketing.silver_customer(read_table(spark, source_dir, "crm_customer"), run_time(), columns)


def leads_for_products(spark: SparkSession, source_dir: str) -> DataFrame:
    _session(spark)
    return marketing.silver_lead(read_table(spark, source_dir, "crm_lead"), run_time(), ["id_lead", "id_cliente", "data_entrada", "fonte", "status"])


def interactions_for_products(spark: SparkSession, source_dir: str) -> DataFrame:
    _session(spark)
    return marketing.silver_interaction(read_table(spark, source_dir, "crm_interaction"), run_time(), ["id_interacao", "id_lead", "id_campanha", "data_hora"])


def silver_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly cleaned customers."""
    return _marketing_silver(spark, source_dir, "crm_customer")


def silver_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly cleaned leads."""
    return _marketing_silver(spark, source_dir, "crm_lead")


def silver_interaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly cleaned interactions."""
    return _marketing_silver(spark, source_dir, "crm_interaction")


def silver_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly cleaned campaigns."""
    return _marketing_silver(spark, source_dir, "crm_campaign")


def silver_ad(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly cleaned ads."""
    return _marketing_silver(spark, source_dir, "crm_ad")


def silver_email_blast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly cleaned e-mail sends."""
    return _marketing_silver(spark, source_dir, "crm_email_send")


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-campaign ad, e-mail and interaction performance."""
    return marketing.campaign_performance(
        silver_campaign(spark, source_dir),
        silver_ad(spark, source_dir),
        silver_email_blast(spark, source_dir),
        interactions_for_products(spark, source_dir),
    )


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily lead funnel by source and attributed campaign."""
    return marketing.conversion_funnel(
        leads_for_products(spark, source_dir),
        _customers_for_products(spark, source_dir, ["id_cliente", "data_cadastro"]),
        interactions_for_products(spark, source_dir),
    )


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profile with first-lead source and reached interactions."""
    return marketing.customer_profile(
        _customers_for_products(spark, source_dir), leads_for_products(spark, source_dir), interactions_for_products(spark, source_dir)
    )


def role_masked_view(spark: SparkSession, source_dir: str, privileged: bool = False) -> DataFrame:
    """Customer e-mails as a non-privileged reader sees them (privileged=True shows them whole)."""
    return marketing.role_masked_view(_customers_for_products(spark, source_dir, ["id_cliente", "email"]), privileged)


def approx_leads_per_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct leads per campaign and month."""
    return marketing.approx_leads_per_campaign(interactions_for_products(spark, source_dir))


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of rows breaking source-system rules."""
    _session(spark)
    t = {n: read_table(spark, source_dir, n) for n in ("crm_ad", "crm_email_send", "crm_campaign", "crm_customer", "hr_employee")}
    return marketing.constraint_audit(t["crm_ad"], t["crm_email_send"], t["crm_campaign"], t["crm_customer"], t["hr_employee"])


def marketing_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole marketing job; returns one row per product: rows and whether it was published."""
    _session(spark)
    raw = {name: read_table(spark, source_dir, name) for name in marketing.MARKETING_SOURCES}
    results = marketing.marketing_refresh(raw, lake_for(spark, source_dir), run_time())
    return spark.createDataFrame(
        [(r.product, int(r.rows), bool(r.published)) for r in results], "produto string, linhas bigint, publicado boolean"
    )


# ---------------------------------------------------------------- people


def _people_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    _session(spark)
    return {name: read_table(spark, source_dir, name) for name in people_silver.PEOPLE_TABLE_NAMES.values()}


def validated_people(spark: SparkSession, source_dir: str, materialize: bool = True) -> people_silver.PeopleSilver:
    """The validated people tables, parents first; with `materialize` each is computed once into the
    shared folder (for jobs that read several of them)."""
    return people_silver.validate_people(_people_raw(spark, source_dir), materialize)


def hr_value_typing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee table with its raw text typed."""
    _session(spark)
    return people_silver.hr_value_typing(read_table(spark, source_dir, "hr_employee"))


def publish_rows(spark: SparkSession, source_dir: str, validated: DataFrame, table: str) -> DataFrame:
    """Write valid rows to silver and the others to quarantine; return every row with its reasons."""
    counts, staged = people_jobs.publish_validated(validated, table, lake_for(spark, source_dir), run_time())
    log.info("%s: %s valid, %s quarantined", counts.table, counts.valid, counts.quarantined)
    return staged


def silver_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated sites with reasons for rejected rows; valid rows to silver, the others to quarantine."""
    _session(spark)
    return publish_rows(spark, source_dir, people_silver.validate_site(read_table(spark, source_dir, "hr_site")), "unidade_restaurante")


def silver_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated job roles with reasons; valid rows to silver, the others to quarantine."""
    _session(spark)
    return publish_rows(spark, source_dir, people_silver.validate_role(read_table(spark, source_dir, "hr_role")), "cargo")


def silver_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated departments (a department of a rejected site is rejected); written like the others."""
    return publish_rows(spark, source_dir, validated_people(spark, source_dir, materialize=False).department, "departamento")


def silver_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated employees with all reasons; valid rows to silver, the others to quarantine."""
    return publish_rows(spark, source_dir, validated_people(spark, source_dir, materialize=False).employee, "colaborador")


def silver_absence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated absences with inclusive day counts; valid rows to silver, the others to quarantine."""
    return publish_rows(spark, source_dir, validated_people(spark, source_dir, materialize=False).absence, "ausencia")


def _valid(spark: SparkSession, source_dir: str, materialize: bool = True) -> people_silver.PeopleSilver:
    """Valid people rows by table name, built on first use."""
    return validated_people(spark, source_dir, materialize)


def dim_date(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Day calendar of whole years covering the people dates and the as-of year."""
    v = _valid(spark, source_dir)
    return people_gold.dim_date(v["colaborador"], v["ausencia"], as_of)


def dim_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site dimension."""
    return people_gold.dim_site(_valid(spark, source_dir, materialize=False)["unidade_restaurante"])


def dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department dimension with its site's name, city and state."""
    v = _valid(spark, source_dir, materialize=False)
    return people_gold.dim_department(v["departamento"], v["unidade_restaurante"])


def dim_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job role dimension."""
    return people_gold.dim_role(_valid(spark, source_dir, materialize=False)["cargo"])


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension with names of role, department and manager, masked documents."""
    v = _valid(spark, source_dir)
    return people_gold.dim_employee(v["colaborador"], v["cargo"], v["departamento"])


def fact_workforce_monthly(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Monthly workforce snapshot."""
    return people_gold.fact_workforce_monthly(_valid(spark, source_dir, materialize=False)["colaborador"], as_of)


def fact_absence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absence fact."""
    v = _valid(spark, source_dir)
    return people_gold.fact_absence(v["ausencia"], v["colaborador"])


def _context(v: dict[str, DataFrame]) -> DataFrame:
    return people_gold.employee_context(v["colaborador"], v["cargo"], v["departamento"], v["unidade_restaurante"])


def headcount_monthly(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Monthly headcount and salary by site, department, role and status."""
    return people_gold.headcount_monthly(_context(_valid(spark, source_dir)), as_of)


def personnel_cost(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Estimated monthly personnel cost by site, department and role."""
    return people_gold.personnel_cost(_context(_valid(spark, source_dir)), as_of)


def turnover_monthly(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Monthly turnover by site and department."""
    context = _context(_valid(spark, source_dir))
    return people_gold.turnover_monthly(people_gold.headcount_monthly(context, as_of), context)


def absenteeism_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly absences by start month, site, department and type."""
    v = _valid(spark, source_dir)
    return people_gold.absenteeism_monthly(people_gold.fact_absence(v["ausencia"], v["colaborador"]), _context(v))


def executive_panel(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Monthly people dashboard."""
    v = _valid(spark, source_dir)
    context = _context(v)
    headcount = people_gold.headcount_monthly(context, as_of)
    return people_gold.executive_panel(
        headcount,
        people_gold.turnover_monthly(headcount, context),
        people_gold.absenteeism_monthly(people_gold.fact_absence(v["ausencia"], v["colaborador"]), context),
    )


def manager_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top manager and depth of every valid employee's management chain."""
    return hierarchy.manager_chain(_valid(spark, source_dir, materialize=False)["colaborador"])


def layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each people table in bronze, silver and quarantine."""
    return quality.layer_counts(validated_people(spark, source_dir))


def duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated ids per silver people table."""
    return quality.duplicate_audit(validated_people(spark, source_dir))


def fk_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows per people foreign key."""
    return quality.fk_audit(validated_people(spark, source_dir))


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per required column of the silver people tables."""
    return quality.null_audit(validated_people(spark, source_dir))


def quarantine_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows per table and reason."""
    return quality.quarantine_reasons(validated_people(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined people data-quality report, written as a gold table."""
    path = lake_for(spark, source_dir).path("gold", "quality_report")
    replace_table(quality.quality_report(validated_people(spark, source_dir), run_time()), path)
    return read_current(spark, path)


def people_silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole validation job: bronze with lineage, then silver and quarantine, parents first."""
    counts = people_jobs.people_silver_refresh(_people_raw(spark, source_dir), lake_for(spark, source_dir), run_time())
    return spark.createDataFrame(
        [(c.table, int(c.valid), int(c.quarantined)) for c in counts], "tabela string, validos bigint, quarentena bigint"
    )


def people_star_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Validation, then the people dimensions and facts written to gold; one row per written table."""
    people_silver_refresh(spark, source_dir)
    written = people_jobs.people_star_refresh(spark, lake_for(spark, source_dir), as_of)
    return spark.createDataFrame([(n, int(c)) for n, c in written], "tabela string, linhas bigint")


def people_kpi_refresh(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_AS_OF) -> DataFrame:
    """Validation, star schema and the gated indicators; returns the published executive panel."""
    people_star_refresh(spark, source_dir, as_of)
    lake = lake_for(spark, source_dir)
    people_jobs.people_kpi_refresh(spark, lake)
    return read_published(spark, lake.path("gold", "executive_panel"), people_gold.PANEL_CONTRACT)


# ---------------------------------------------------------------- privacy


def staff_tax_id_masking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finance-style tax-id treatment of the employee table."""
    _session(spark)
    return privacy.staff_tax_id_masking(read_table(spark, source_dir, "hr_employee"))


# ---------------------------------------------------------------- landing and copies


def raw_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all source tables unchanged with a plain copy; rows written per table."""
    _session(spark)
    results = landing.raw_landing({n: partial(read_table, spark, source_dir, n) for n in ALL_TABLES}, lake_for(spark, source_dir))
    return spark.createDataFrame(
        [(r.table, int(r.rows), int(r.copy_rows)) for r in results], "tabela string, linhas bigint, linhas_copia bigint"
    )


def lineage_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee table landed with row hash, load time, source and layer."""
    _session(spark)
    lake = lake_for(spark, source_dir)
    landed = people_silver.lineage_landing(read_table(spark, source_dir, "hr_employee"), "colaborador", run_time())
    rows = landing.write_counted(landed, lake.path("bronze", "colaborador"))
    log.info("landed colaborador: %s rows", rows)
    return read_current(spark, lake.path("bronze", "colaborador"))


def portable_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign table exported as all-text columns under portable names."""
    _session(spark)
    return landing.portable_export(read_table(spark, source_dir, "crm_campaign"), lake_for(spark, source_dir).path("export", "crm_campaign"))


SYNC_TABLES = ["fin_cash_flow"] + MARKETING_TABLES


def snapshot_copy_sync(spark: SparkSession, source_dir: str, codec: str = "snappy") -> DataFrame:
    """Compressed copies of the finance and marketing tables, reconciled with their sources."""
    _session(spark)
    results = landing.snapshot_copy_sync(
        {n: partial(read_table, spark, source_dir, n) for n in SYNC_TABLES}, lake_for(spark, source_dir).path("copies", ""), codec, run_time()
    )
    return spark.createDataFrame(
        [(r.table, r.codec, int(r.source_rows), int(r.copy_rows), r.status) for r in results],
        "tabela string, codec string, linhas_origem bigint, linhas_copia bigint, status string",
    )


FOOTPRINT_TABLES = ["fin_cash_flow", "crm_interaction", "crm_customer"]


def storage_footprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of the raw layer and of its copy for the largest tables, after landing them."""
    _session(spark)
    lake = lake_for(spark, source_dir)
    landing.raw_landing({n: read_table(spark, source_dir, n) for n in FOOTPRINT_TABLES}, lake)
    return landing.storage_footprint(spark, lake, FOOTPRINT_TABLES)
