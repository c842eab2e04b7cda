"""Reports over validated people tables: career timelines, missing trainings, broken rules, monthly figures.

Every function takes the valid rows of the tables that it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Columns that a job change must fill, by its type.
REQUIRED_BY_CHANGE = {
    "admissao": ["cargo_novo_id", "departamento_destino_id"],
    "promocao": ["cargo_anterior_id", "cargo_novo_id"],
    "transferencia": ["departamento_origem_id", "departamento_destino_id"],
    "desligamento": ["cargo_anterior_id", "departamento_origem_id"],
}


def employee_timeline(job_changes: DataFrame) -> DataFrame:
    """Role, department and salary of each employee from each day on which a job change takes effect.

    A value stays until a later change gives a new one.  Periods of an employee have no gaps, and the last
    one is open.
    """
    latest = {"cargo_id": "cargo_novo_id", "departamento_id": "departamento_destino_id", "salario": "salario_novo"}
    days = job_changes.groupBy("colaborador_id", F.coalesce("data_efetivacao", "data_movimentacao").alias("valido_desde")).agg(
        F.max_by("tipo_movimentacao", "id").alias("tipo_movimentacao"),
        *[F.expr(f"max_by({source}, id) FILTER (WHERE {source} IS NOT NULL)").alias(name) for name, source in latest.items()],
    )
    order = Window.partitionBy("colaborador_id").orderBy("valido_desde")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = {name: F.last(name, ignorenulls=True).over(so_far).alias(name) for name in latest}
    return days.select(
        "colaborador_id",
        "valido_desde",
        F.date_sub(F.lead("valido_desde").over(order), 1).alias("valido_ate"),
        "tipo_movimentacao",
        kept["cargo_id"],
        kept["departamento_id"],
        kept["salario"].cast("decimal(10,2)").alias("salario"),
    )


def mandatory_training_gaps(employees: DataFrame, courses: DataFrame, attendance: DataFrame) -> DataFrame:
    """Active employees and the mandatory courses that they never completed or whose completion has expired.

    The course catalogue is a small reference table: it travels to the employees as a single row.
    """
    catalogue = courses.where("obrigatorio AND ativo").agg(F.collect_list(F.struct(F.col("id").alias("treinamento_id"), "nome_treinamento")).alias("cursos"))
    active = employees.where("status = 'ativo'").select(F.col("id").alias("colaborador_id"), "departamento_id")
    needed = active.crossJoin(F.broadcast(catalogue)).select("colaborador_id", "departamento_id", F.inline("cursos"))
    completed = attendance.where("status = 'concluido'").groupBy("colaborador_id", "treinamento_id").agg(
        F.max("data_realizacao").alias("ultima_conclusao"), F.bool_or(~F.col("flag_treinamento_vencido")).alias("em_dia")
    )
    return needed.join(completed, ["colaborador_id", "treinamento_id"], "left").where("em_dia IS NOT TRUE").select(
        "colaborador_id",
        "treinamento_id",
        "departamento_id",
        "nome_treinamento",
        F.when(F.col("em_dia").isNull(), "nunca_concluido").otherwise("vencido").alias("motivo"),
        "ultima_conclusao",
    )


def people_rule_breaches(absences: DataFrame, job_changes: DataFrame, employees: DataFrame) -> DataFrame:
    """Decided absences without the employee's manager as approver, and job changes without a column they need."""
    managers = employees.select(F.col("id").alias("colaborador_id"), "gerente_id")
    approver = F.expr(
        "CASE WHEN aprovador_id IS NULL THEN 'aprovador_id obrigatorio'"
        " WHEN NOT aprovador_id <=> gerente_id THEN 'aprovador_id nao e o gerente' END"
    )
    decided = absences.where("status_aprovacao IN ('aprovada', 'recusada')").join(managers, "colaborador_id", "left")
    absent = decided.select(F.lit("ausencia").alias("tabela"), "id", approver.alias("regra"), "colaborador_id").where("regra IS NOT NULL")
    missing = [
        F.when((F.col("tipo_movimentacao") == kind) & F.col(column).isNull(), f"{column} obrigatorio")
        for kind, columns in REQUIRED_BY_CHANGE.items()
        for column in columns
    ]
    changed = job_changes.select(F.lit("movimentacao_colaborador").alias("tabela"), "id", F.explode(F.array_compact(F.array(*missing))).alias("regra"), "colaborador_id")
    return absent.unionByName(changed)


def training_recruitment_monthly(attendance: DataFrame, applications: DataFrame) -> DataFrame:
    """Completed and expired trainings, applications and hires of each month that has any of these records."""
    measures = ["qtd_treinamentos_concluidos", "qtd_treinamentos_vencidos", "qtd_candidaturas", "qtd_contratacoes"]

    def counted(rows: DataFrame, day: str, *conditions: str) -> DataFrame:
        month = F.date_format(day, "yyyy-MM").alias("ano_mes")
        return rows.where(F.col(day).isNotNull()).groupBy(month).agg(*[F.expr(f"count_if({c})").alias(m) for c, m in zip(conditions, measures, strict=True)])

    trained = counted(attendance, "data_realizacao", "status = 'concluido'", "flag_treinamento_vencido", "false", "false")
    applied = counted(applications, "data_candidatura", "false", "false", "true", "status_candidatura = 'contratada'")
    return trained.unionByName(applied).groupBy("ano_mes").agg(*[F.sum(m).alias(m) for m in measures])
