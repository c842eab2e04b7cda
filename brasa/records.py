"""Jobs over tables that hold the records of several source systems: finance documents, people
events, social posts and segments.  Each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from brasa import entrypoints as jobs
from brasa.operators.validate import REASON_COLUMN
from brasa.plans import finance_documents, marketing, people_gold, people_reports, reports
from brasa.plans import people_events as events
from brasa.plans.people_silver import valid_rows
from brasa.session import configure
from brasa.sources.lake import lake_for
from brasa.sources.tables import read_table

#: The columns of each kind of record, in order.
RECORD_COLUMNS = {
    "crm_social_post": "id id_campanha plataforma tipo_conteudo descricao url_midia data_publicacao curtidas comentarios compartilhamentos alcance",
    "crm_segment": "id nome descricao criterio",
    "fin_supplier": "id nome_empresa cnpj tipo telefone email",
    "fin_expense_category": "id nome tipo descricao",
    "fin_staff": "id nome cpf cargo salario_base data_admissao status",
    "fin_payroll": "id id_funcionario mes_referencia salario_bruto descontos bonus salario_liquido data_pagamento status",
    "fin_supply_purchase": "id id_fornecedor data_compra descricao quantidade unidade_medida valor_unitario valor_total data_vencimento status_pagamento",
    "fin_goods_purchase": "id id_fornecedor data_compra descricao quantidade valor_unitario valor_total data_vencimento status_pagamento",
    "fin_expense": "id id_categoria descricao valor data_gasto tipo_pagamento comprovante observacoes",
    "fin_payable": "id id_fornecedor id_categoria descricao valor data_emissao data_vencimento data_pagamento status tipo_origem",
    "fin_receivable": "id descricao valor data_emissao data_vencimento data_recebimento status forma_pagamento",
    "hr_shift": "id nome_turno hora_inicio hora_fim descricao ativo carga_horaria_semanal",
    "hr_course": "id nome_treinamento tipo_treinamento obrigatorio validade_meses descricao ativo",
    "hr_candidate": "id nome email telefone data_cadastro",
    "hr_job_change": "id tipo_movimentacao data_movimentacao data_efetivacao salario_novo salario_anterior motivo observacao colaborador_id cargo_anterior_id cargo_novo_id departamento_origem_id departamento_destino_id",
    "hr_training": "id status data_validade nota data_realizacao observacao colaborador_id treinamento_id",
    "hr_vacancy": "id titulo descricao requisitos data_abertura data_fechamento status quantidade_vagas tipo_vinculo salario_ofertado departamento_id turno_id",
    "hr_application": "id data_candidatura origem_candidatura status_candidatura etapa_atual observacao pretensao_salarial vaga_id candidato_id",
}
#: The table that holds each kind of record, by its prefix; small reference tables share one.
_HOLDERS = {"crm": "base_record", "fin": "fin_record", "hr": "hr_record"}
_BASE_KINDS = {"fin_supplier", "fin_expense_category"}


def read_records(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """The records of one kind with their own columns."""
    table = read_table(spark, source_dir, "base_record" if kind in _BASE_KINDS else _HOLDERS[kind.split("_")[0]])
    return table.where(table["registro"] == kind).select(*RECORD_COLUMNS[kind].split())


class PeopleEvents:
    """Validated people events, each checked against its parents' valid rows and built on first use."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = jobs.REPORTING_AS_OF):
        self.people_tables = lambda: jobs.validated_people(spark, source_dir)
        self.raw = lambda kind: read_records(spark, source_dir, kind)
        self.as_of = as_of

    @cached_property
    def people(self):
        """The validated people tables that most events refer to."""
        return self.people_tables()

    @cached_property
    def shift(self) -> DataFrame:
        return events.validate_shift(self.raw("hr_shift"))

    @cached_property
    def course(self) -> DataFrame:
        return events.validate_course(self.raw("hr_course"))

    @cached_property
    def candidate(self) -> DataFrame:
        return events.validate_candidate(self.raw("hr_candidate"))

    @cached_property
    def job_change(self) -> DataFrame:
        return events.validate_job_change(self.raw("hr_job_change"), self.people["colaborador"], self.people["cargo"], self.people["departamento"])

    @cached_property
    def attendance(self) -> DataFrame:
        return events.validate_attendance(self.raw("hr_training"), self.people["colaborador"], valid_rows(self.course), self.as_of)

    @cached_property
    def vacancy(self) -> DataFrame:
        return events.validate_vacancy(self.raw("hr_vacancy"), self.people["departamento"], valid_rows(self.shift), self.as_of)

    @cached_property
    def application(self) -> DataFrame:
        return events.validate_application(self.raw("hr_application"), valid_rows(self.vacancy), valid_rows(self.candidate))


def _validated(spark: SparkSession, source_dir: str, table: str, name: str) -> DataFrame:
    """Write one validated table to silver and quarantine; return all its rows, reasons last."""
    rows = getattr(PeopleEvents(spark, source_dir), table)
    return jobs.publish_rows(spark, source_dir, rows.select(*[c for c in rows.columns if c != REASON_COLUMN], REASON_COLUMN), name)


def silver_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated work shifts with reasons for rejected rows."""
    return _validated(spark, source_dir, "shift", "turno")


def silver_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated training courses with reasons for rejected rows."""
    return _validated(spark, source_dir, "course", "treinamento")


def silver_candidate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated job candidates with reasons for rejected rows."""
    return _validated(spark, source_dir, "candidate", "candidato")


def silver_job_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated job changes with their salary difference."""
    return _validated(spark, source_dir, "job_change", "movimentacao")


def silver_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated training attendance, expired training flagged."""
    return _validated(spark, source_dir, "attendance", "participacao_treinamento")


def silver_vacancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated vacancies with the days they were open."""
    return _validated(spark, source_dir, "vacancy", "vaga")


def silver_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated job applications with reasons for rejected rows."""
    return _validated(spark, source_dir, "application", "candidatura")


def dim_candidate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate dimension with masked e-mail and phone."""
    return events.dim_candidate(valid_rows(PeopleEvents(spark, source_dir).candidate))


def dim_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Work shift dimension."""
    return events.dim_shift(valid_rows(PeopleEvents(spark, source_dir).shift))


def dim_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training course dimension."""
    return events.dim_course(valid_rows(PeopleEvents(spark, source_dir).course))


def dim_vacancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vacancy dimension with names of department and shift."""
    e = PeopleEvents(spark, source_dir)
    return events.dim_vacancy(valid_rows(e.vacancy), e.people["departamento"], valid_rows(e.shift))


def fact_job_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job change fact."""
    return events.fact_job_change(valid_rows(PeopleEvents(spark, source_dir).job_change))


def fact_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training attendance fact."""
    e = PeopleEvents(spark, source_dir)
    return events.fact_training(valid_rows(e.attendance), e.people["colaborador"])


def fact_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job application fact."""
    e = PeopleEvents(spark, source_dir)
    return events.fact_application(valid_rows(e.application), valid_rows(e.vacancy))


def fact_vacancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vacancy fact."""
    return events.fact_vacancy(valid_rows(PeopleEvents(spark, source_dir).vacancy))


def training_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training attendance by site, department, role, course and status."""
    e = PeopleEvents(spark, source_dir)
    context = people_gold.employee_context(*[e.people[t] for t in ("colaborador", "cargo", "departamento", "unidade_restaurante")])
    return events.training_compliance(valid_rows(e.attendance), context, valid_rows(e.course))


def recruitment_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications and hires per vacancy, origin, stage and status."""
    e = PeopleEvents(spark, source_dir)
    return events.recruitment_funnel(valid_rows(e.application), valid_rows(e.vacancy), e.people["departamento"])


def payroll_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll rows whose net pay differs from gross minus deductions plus bonus."""
    return finance_documents.payroll_balance_check(finance_documents.silver_payroll(read_records(spark, source_dir, "fin_payroll"), jobs.run_time()))


def _written(spark: SparkSession, source_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write cleaned tables to silver; one row per table with its number of rows."""
    lake = lake_for(spark, source_dir)
    rows = [(name, jobs.landing.write_counted(df, lake.path("silver", name))) for name, df in tables.items()]
    return spark.createDataFrame(rows, "tabela string, linhas bigint")


def finance_documents_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean suppliers, categories, staff, payroll, purchases, expenses, payables and receivables; rows written per table."""
    kinds = ("supplier", "expense_category", "staff", "payroll", "supply_purchase", "goods_purchase", "expense", "payable", "receivable")
    now = jobs.run_time()
    return _written(spark, source_dir, {f"fin_{k}": _document(spark, source_dir, k, now) for k in kinds})


def _document(spark: SparkSession, source_dir: str, kind: str, now: dt.datetime | None = None) -> DataFrame:
    """One kind of finance documents, cleaned."""
    configure(spark)
    return getattr(finance_documents, f"silver_{kind}")(read_records(spark, source_dir, f"fin_{kind}"), now or jobs.run_time())


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier dimension with digits-only company tax id and its validity."""
    return finance_documents.dim_supplier(_document(spark, source_dir, "supplier").withColumnRenamed("id", "id_fornecedor"))


def dim_expense_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense category dimension with its statement group."""
    return finance_documents.dim_expense_category(_document(spark, source_dir, "expense_category").withColumnRenamed("id", "id_categoria"))


def cash_outlook_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected cash by due month from open receivables and payables."""
    return reports.cash_outlook_monthly(_document(spark, source_dir, "payable"), _document(spark, source_dir, "receivable"))


def supplier_spend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly purchases from each supplier, split into supplies and goods."""
    purchases = [_document(spark, source_dir, k) for k in ("supply_purchase", "goods_purchase")]
    return reports.supplier_spend_monthly(*purchases, dim_supplier(spark, source_dir))


def expense_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly expenses by category, statement group and means of payment."""
    return reports.expense_monthly(_document(spark, source_dir, "expense"), dim_expense_category(spark, source_dir), finance_documents.UNCLASSIFIED_GROUP)


def social_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Social media results by campaign and platform."""
    configure(spark)
    return reports.social_engagement(marketing.silver_social_post(read_records(spark, source_dir, "crm_social_post"), jobs.run_time()))


def segment_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members, leads, conversions and interactions of each customer segment."""
    now = jobs.run_time()
    segments = marketing.silver_segment(read_records(spark, source_dir, "crm_segment"), now)
    memberships = marketing.silver_customer_segment(read_table(spark, source_dir, "crm_customer_segment"), now)
    return reports.segment_response(segments, memberships, jobs.leads_for_products(spark, source_dir), jobs.interactions_for_products(spark, source_dir))


def segments_and_posts_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean social posts, segments and segment memberships; rows written per table."""
    now = jobs.run_time()
    return _written(
        spark,
        source_dir,
        {
            "crm_social_post": marketing.silver_social_post(read_records(spark, source_dir, "crm_social_post"), now),
            "crm_segment": marketing.silver_segment(read_records(spark, source_dir, "crm_segment"), now),
            "crm_customer_segment": marketing.silver_customer_segment(read_table(spark, source_dir, "crm_customer_segment"), now),
        },
    )


def employee_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Role, department and salary of each employee over time."""
    return people_reports.employee_timeline(valid_rows(PeopleEvents(spark, source_dir).job_change))


def mandatory_training_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mandatory trainings that active employees lack."""
    e = PeopleEvents(spark, source_dir)
    return people_reports.mandatory_training_gaps(e.people["colaborador"], valid_rows(e.course), valid_rows(e.attendance))


def people_rule_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid absences and job changes that break the rules on approvers and required columns."""
    e = PeopleEvents(spark, source_dir)
    return people_reports.people_rule_breaches(e.people["ausencia"], valid_rows(e.job_change), e.people["colaborador"])


def training_recruitment_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trainings, applications and hires."""
    e = PeopleEvents(spark, source_dir)
    return people_reports.training_recruitment_monthly(valid_rows(e.attendance), valid_rows(e.application))
