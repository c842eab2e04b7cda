"""People star schema and indicators, built from the valid silver rows.

Dimensions carry SHA-256 surrogate keys; facts are an absence fact and a monthly workforce snapshot
(one row per employee and month employed).  Headcount and cost need no such rows: they are running
sums over the months in which employees come and go.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasa.functions.calendar import date_parts, day_spine, month_expand
from brasa.functions.keys import date_key, surrogate_key
from brasa.operators.contracts import Contract
from brasa.operators.relational import align_metrics


def dim_date(valid_employee: DataFrame, valid_absence: DataFrame, as_of: dt.date) -> DataFrame:
    """Every day of the whole years spanned by the people dates and the as-of year."""
    emp = valid_employee.agg(
        F.min(F.least("data_admissao", "data_desligamento")).alias("lo"),
        F.max(F.greatest("data_admissao", "data_desligamento")).alias("hi"),
    )
    absn = valid_absence.agg(
        F.min(F.least("data_solicitacao", "data_inicio", "data_fim")).alias("lo"),
        F.max(F.greatest("data_solicitacao", "data_inicio", "data_fim")).alias("hi"),
    )
    year = F.lit(as_of.year)
    bounds = emp.unionByName(absn).agg(
        F.make_date(F.least(F.year(F.min("lo")), year), F.lit(1), F.lit(1)).alias("start"),
        F.make_date(F.greatest(F.year(F.max("hi")), year), F.lit(12), F.lit(31)).alias("end"),
    )
    days = day_spine(bounds, "start", "end", "data")
    p = date_parts("data", weekday="short")
    return days.select(
        date_key("data").alias("data_sk"),
        "data",
        p["dia"].alias("dia"),
        p["mes"].alias("mes"),
        p["nome_mes"].alias("nome_mes"),
        p["trimestre"].alias("trimestre"),
        p["ano"].alias("ano"),
        p["ano_mes"].alias("ano_mes"),
        p["dia_semana"].alias("dia_semana"),
    )


def dim_site(valid_site: DataFrame) -> DataFrame:
    return valid_site.select(
        surrogate_key("unidade", "id").alias("unidade_sk"),
        F.col("id").alias("unidade_id"),
        "nome_unidade",
        "tipo_unidade",
        "cidade",
        "estado",
        "status",
    )


def dim_department(valid_department: DataFrame, valid_site: DataFrame) -> DataFrame:
    site = valid_site.select(F.col("id").alias("unidade_id"), "nome_unidade", "cidade", "estado")
    return valid_department.join(site, "unidade_id", "left").select(
        surrogate_key("departamento", "id").alias("departamento_sk"),
        F.col("id").alias("departamento_id"),
        "nome_departamento",
        "tipo_departamento",
        "ativo",
        "unidade_id",
        "nome_unidade",
        "cidade",
        "estado",
    )


def dim_role(valid_role: DataFrame) -> DataFrame:
    return valid_role.select(
        surrogate_key("cargo", "id").alias("cargo_sk"),
        F.col("id").alias("cargo_id"),
        "nome_cargo",
        "nivel",
        "tipo_cargo",
        "ativo",
        F.col("salario_base").cast("double").alias("salario_base"),
        F.col("faixa_salarial_min").cast("double").alias("faixa_salarial_min"),
        F.col("faixa_salarial_max").cast("double").alias("faixa_salarial_max"),
    )


def dim_employee(valid_employee: DataFrame, valid_role: DataFrame, valid_department: DataFrame) -> DataFrame:
    """Employees with role, department and manager names; tax id and e-mail masked; no salary."""
    roles = valid_role.select(F.col("id").alias("cargo_id"), "nome_cargo")
    depts = valid_department.select(F.col("id").alias("departamento_id"), "nome_departamento")
    managers = valid_employee.select(F.col("id").alias("gerente_id"), F.col("nome").alias("nome_gerente"))
    cpf, email = F.col("cpf"), F.col("email")
    user = F.split_part(email, F.lit("@"), F.lit(1))
    domain = F.split_part(email, F.lit("@"), F.lit(2))
    return (
        valid_employee.join(roles, "cargo_id", "left")
        .join(depts, "departamento_id", "left")
        .join(managers, "gerente_id", "left")
        .select(
            surrogate_key("colaborador", "id").alias("colaborador_sk"),
            F.col("id").alias("colaborador_id"),
            "nome",
            "matricula",
            "status",
            "tipo_vinculo",
            "data_admissao",
            "data_desligamento",
            "cargo_id",
            "nome_cargo",
            "departamento_id",
            "nome_departamento",
            "gerente_id",
            "nome_gerente",
            F.concat(F.substring(cpf, 1, 3), F.lit("***"), F.right(cpf, F.lit(2))).alias("cpf_mascarado"),
            F.when(email.contains("@"), F.concat(F.substring(user, 1, 2), F.lit("***@"), domain)).alias(
                "email_mascarado"
            ),
        )
    )


def employee_months(valid_employee: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per valid employee and month from the hire month to the exit (or as-of) month."""
    end = f"coalesce(data_desligamento, DATE'{as_of.isoformat()}')"
    exploded = valid_employee.select("*", F.explode(month_expand("data_admissao", end)).alias("mes_inicio"))
    exit_ = F.col("data_desligamento")
    return exploded.select(
        "*",
        F.date_format("mes_inicio", "yyyy-MM").alias("ano_mes"),
        F.when(exit_.isNull() | (exit_ >= F.last_day("mes_inicio")), 1).otherwise(0).alias("flag_ativo"),
        F.when(F.trunc(exit_, "month") == F.col("mes_inicio"), 1).otherwise(0).alias("flag_desligado"),
    )


def fact_workforce_monthly(valid_employee: DataFrame, as_of: dt.date) -> DataFrame:
    keyed = valid_employee.select(
        "data_admissao",
        "data_desligamento",
        "salario_atual",
        surrogate_key("colaborador", "id").alias("colaborador_sk"),
        surrogate_key("cargo", "cargo_id").alias("cargo_sk"),
        surrogate_key("departamento", "departamento_id").alias("departamento_sk"),
    )
    months = employee_months(keyed, as_of)
    return months.select(
        date_key("mes_inicio").alias("data_sk"),
        "ano_mes",
        "colaborador_sk",
        "cargo_sk",
        "departamento_sk",
        F.lit(1).alias("qtd_colaborador"),
        F.col("salario_atual").cast("double").alias("salario_atual"),
        F.col("flag_ativo").cast("int").alias("flag_ativo"),
        F.col("flag_desligado").cast("int").alias("flag_desligado"),
    )


def fact_absence(valid_absence: DataFrame, valid_employee: DataFrame) -> DataFrame:
    emp = valid_employee.select(F.col("id").alias("colaborador_id"), "departamento_id", "cargo_id")
    status = F.col("status_aprovacao")
    return valid_absence.join(emp, "colaborador_id", "left").select(
        F.col("id").alias("ausencia_id"),
        date_key("data_inicio").alias("data_inicio_sk"),
        date_key("data_fim").alias("data_fim_sk"),
        surrogate_key("colaborador", "colaborador_id").alias("colaborador_sk"),
        surrogate_key("colaborador", "aprovador_id").alias("aprovador_sk"),
        surrogate_key("departamento", "departamento_id").alias("departamento_sk"),
        surrogate_key("cargo", "cargo_id").alias("cargo_sk"),
        "tipo_ausencia",
        "status_aprovacao",
        F.lit(1).alias("qtd_ausencia"),
        "dias_ausencia",
        (status == "aprovada").cast("int").alias("flag_aprovada"),
        F.coalesce((status == "recusada").cast("int"), F.lit(0)).alias("flag_recusada"),
        F.coalesce((status == "pendente").cast("int"), F.lit(0)).alias("flag_pendente"),
    ).withColumn("flag_aprovada", F.coalesce("flag_aprovada", F.lit(0)))


# ------------------------------------------------------------------ indicators


def employee_context(valid_employee: DataFrame, valid_role: DataFrame, valid_department: DataFrame, valid_site: DataFrame) -> DataFrame:
    """Valid employees with their current site, department and role names (all dimension lookups)."""
    depts = dim_department(valid_department, valid_site).select(
        "departamento_id", "nome_unidade", "nome_departamento"
    )
    roles = valid_role.select(F.col("id").alias("cargo_id"), "nome_cargo")
    return valid_employee.join(depts, "departamento_id", "left").join(roles, "cargo_id", "left")


def _salary_mean(total: F.Column, count: F.Column) -> F.Column:
    return F.when(count > 0, total.cast("double") / count)


def monthly_staff(employees: DataFrame, groups: list[str], as_of: dt.date) -> DataFrame:
    """Employees of each group and month, from the hire month to the exit (or as-of) month, and their salaries.

    An employee counts twice, however long employed: in the hire month, and negatively in the month after the
    last one.  Running sums over these changes give the staff; months without a change repeat the one before.
    """
    first, last = "trunc(data_admissao, 'MM')", f"trunc(coalesce(data_desligamento, DATE'{as_of.isoformat()}'), 'MM')"
    changes = employees.where(f"{first} <= {last}").select(
        *groups, "salario_atual", F.expr(f"explode(map({first}, 1, add_months({last}, 1), -1))").alias("__month", "__sign")
    )
    net = changes.groupBy(*groups, "__month").agg(
        F.sum("__sign").alias("headcount"),
        F.expr("sum(if(__sign > 0, salario_atual, -salario_atual))").alias("__total"),
        F.expr("sum(if(salario_atual is null, 0, __sign))").alias("__n"),
    )
    by_month = Window.partitionBy(*groups).orderBy("__month")
    staff = net.select(
        *groups, "__month", F.lead("__month").over(by_month).alias("__next"),
        *[F.sum(c).over(by_month).alias(c) for c in ("headcount", "__total", "__n")],
    ).where("headcount > 0")
    return staff.select(
        F.expr("explode(transform(sequence(__month, add_months(__next, -1), interval 1 month), m -> date_format(m, 'yyyy-MM')))").alias("ano_mes"),
        *groups, "headcount", F.expr("if(__n > 0, __total, null)").alias("__total"), "__n",
    )


STAFF_GROUPS = ["nome_unidade", "nome_departamento", "nome_cargo"]


def headcount_monthly(context: DataFrame, as_of: dt.date) -> DataFrame:
    """Employee-months by month, site, department, role and current status, with salary totals."""
    return _headcount(monthly_staff(context, [*STAFF_GROUPS, "status"], as_of))


def headcount_from_months(months: DataFrame) -> DataFrame:
    """Headcount from employee-month rows carrying names, current status and the decimal salary."""
    return _headcount(_counted_months(months, [*STAFF_GROUPS, "status"]))


def _counted_months(months: DataFrame, groups: list[str]) -> DataFrame:
    return months.groupBy("ano_mes", *groups).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salario_atual").alias("__total"),
        F.count("salario_atual").alias("__n"),
    )


def _headcount(g: DataFrame) -> DataFrame:
    return g.select(
        "ano_mes", "nome_unidade", "nome_departamento", "nome_cargo", "status", "headcount",
        F.col("__total").cast("double").alias("salario_total"),
        _salary_mean(F.col("__total"), F.col("__n")).alias("salario_medio"),
    )


def personnel_cost(context: DataFrame, as_of: dt.date) -> DataFrame:
    """Estimated monthly cost by site, department and role: employee-months and current salaries."""
    return _cost(monthly_staff(context, STAFF_GROUPS, as_of))


def cost_from_months(months: DataFrame) -> DataFrame:
    """Personnel cost from employee-month rows carrying names and the decimal salary."""
    return _cost(_counted_months(months, STAFF_GROUPS))


def _cost(g: DataFrame) -> DataFrame:
    return g.select(
        "ano_mes", "nome_unidade", "nome_departamento", "nome_cargo", "headcount",
        F.col("__total").cast("double").alias("salario_total_estimado"),
        _salary_mean(F.col("__total"), F.col("__n")).alias("salario_medio"),
    )


def context_from_dimensions(dim_emp: DataFrame, dim_dept: DataFrame, dim_role_: DataFrame) -> DataFrame:
    """The employee context rebuilt from published dimensions (current names, status and dates)."""
    depts = dim_dept.select("departamento_id", "nome_unidade", "nome_departamento")
    roles = dim_role_.select("cargo_id", "nome_cargo")
    return (
        dim_emp.select(
            F.col("colaborador_id").alias("id"), "status", "departamento_id", "cargo_id", "data_admissao", "data_desligamento"
        )
        .join(depts, "departamento_id", "left")
        .join(roles, "cargo_id", "left")
    )


def months_from_fact(fact: DataFrame, context: DataFrame) -> DataFrame:
    """Employee-month rows of the published workforce fact with the employee's current names.

    The fact's double salary converts back to the exact two-place decimal it was made from.
    """
    emp = context.select(
        surrogate_key("colaborador", "id").alias("colaborador_sk"), "nome_unidade", "nome_departamento", "nome_cargo", "status"
    )
    return fact.join(emp, "colaborador_sk", "left").select(
        "ano_mes", "nome_unidade", "nome_departamento", "nome_cargo", "status",
        F.col("salario_atual").cast("decimal(10,2)").alias("salario_atual"),
    )


TURNOVER_KEYS = ["ano_mes", "nome_unidade", "nome_departamento"]


def turnover_monthly(headcount: DataFrame, context: DataFrame) -> DataFrame:
    """Employee-months, distinct hires and exits per month, site and department; exits over employee-months."""
    hc = headcount.groupBy(*TURNOVER_KEYS).agg(F.sum("headcount").alias("headcount_medio"))
    hires = (
        context.filter(F.col("data_admissao").isNotNull())
        .groupBy(F.date_format("data_admissao", "yyyy-MM").alias("ano_mes"), "nome_unidade", "nome_departamento")
        .agg(F.count_distinct("id").alias("admissoes"))
    )
    exits = (
        context.filter(F.col("data_desligamento").isNotNull())
        .groupBy(F.date_format("data_desligamento", "yyyy-MM").alias("ano_mes"), "nome_unidade", "nome_departamento")
        .agg(F.count_distinct("id").alias("desligamentos"))
    )
    measures = ["headcount_medio", "admissoes", "desligamentos"]
    aligned = align_metrics([hc, hires, exits], TURNOVER_KEYS, measures)
    filled = aligned.select(*TURNOVER_KEYS, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])
    return filled.withColumn(
        "turnover",
        F.when(F.col("headcount_medio") != 0, F.col("desligamentos") / F.col("headcount_medio")),
    )


def absenteeism_monthly(absence_fact: DataFrame, context: DataFrame) -> DataFrame:
    """Absences by start month, site, department and type: count, total and mean days."""
    emp = context.select(surrogate_key("colaborador", "id").alias("colaborador_sk"), "nome_unidade", "nome_departamento")
    rows = absence_fact.join(emp, "colaborador_sk", "left").withColumn(
        "ano_mes",
        F.date_format(F.to_date(F.col("data_inicio_sk").cast("string"), "yyyyMMdd"), "yyyy-MM"),
    )
    return rows.groupBy("ano_mes", "nome_unidade", "nome_departamento", "tipo_ausencia").agg(
        F.count(F.lit(1)).alias("qtd_ausencias"),
        F.sum("dias_ausencia").cast("bigint").alias("dias_ausencia"),
        F.avg("dias_ausencia").alias("media_dias_por_ausencia"),
    )


def executive_panel(headcount: DataFrame, turnover: DataFrame, absenteeism: DataFrame) -> DataFrame:
    """Monthly dashboard: headcount, hires, exits, turnover and absences; gaps are 0, turnover NULL."""
    hc = headcount.select("ano_mes", F.col("headcount").cast("bigint").alias("headcount"))
    to = turnover.select(
        "ano_mes", "admissoes", "desligamentos", F.col("headcount_medio").alias("__turnover_base")
    )
    ab = absenteeism.select("ano_mes", "qtd_ausencias", "dias_ausencia")
    measures = ["headcount", "admissoes", "desligamentos", "__turnover_base", "qtd_ausencias", "dias_ausencia"]
    aligned = align_metrics([hc, to, ab], ["ano_mes"], measures)
    base = F.col("__turnover_base")
    return aligned.select(
        "ano_mes",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ("headcount", "admissoes", "desligamentos")],
        F.when(base.isNotNull() & (base != 0), F.coalesce(F.col("desligamentos"), F.lit(0)) / base).alias("turnover"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ("qtd_ausencias", "dias_ausencia")],
    )


HEADCOUNT_CONTRACT = Contract(
    "headcount_monthly",
    (("ano_mes", "string"), ("nome_unidade", "string"), ("nome_departamento", "string"), ("nome_cargo", "string"),
     ("status", "string"), ("headcount", "bigint"), ("salario_total", "double"), ("salario_medio", "double")),
    key=("ano_mes", "nome_unidade", "nome_departamento", "nome_cargo", "status"),
    non_negative=("headcount", "salario_total", "salario_medio"),
)
TURNOVER_CONTRACT = Contract(
    "turnover_monthly",
    (("ano_mes", "string"), ("nome_unidade", "string"), ("nome_departamento", "string"),
     ("headcount_medio", "bigint"), ("admissoes", "bigint"), ("desligamentos", "bigint"), ("turnover", "double")),
    key=("ano_mes", "nome_unidade", "nome_departamento"),
    non_negative=("headcount_medio", "admissoes", "desligamentos", "turnover"),
)
ABSENTEEISM_CONTRACT = Contract(
    "absenteeism_monthly",
    (("ano_mes", "string"), ("nome_unidade", "string"), ("nome_departamento", "string"), ("tipo_ausencia", "string"),
     ("qtd_ausencias", "bigint"), ("dias_ausencia", "bigint"), ("media_dias_por_ausencia", "double")),
    key=("ano_mes", "nome_unidade", "nome_departamento", "tipo_ausencia"),
    non_negative=("qtd_ausencias", "dias_ausencia", "media_dias_por_ausencia"),
)
COST_CONTRACT = Contract(
    "personnel_cost",
    (("ano_mes", "string"), ("nome_unidade", "string"), ("nome_departamento", "string"), ("nome_cargo", "string"),
     ("headcount", "bigint"), ("salario_total_estimado", "double"), ("salario_medio", "double")),
    key=("ano_mes", "nome_unidade", "nome_departamento", "nome_cargo"),
    non_negative=("headcount", "salario_total_estimado", "salario_medio"),
)
PANEL_CONTRACT = Contract(
    "executive_panel",
    (("ano_mes", "string"), ("headcount", "bigint"), ("admissoes", "bigint"), ("desligamentos", "bigint"),
     ("turnover", "double"), ("qtd_ausencias", "bigint"), ("dias_ausencia", "bigint")),
    key=("ano_mes",),
    non_negative=("headcount", "admissoes", "desligamentos", "turnover", "qtd_ausencias", "dias_ausencia"),
)
