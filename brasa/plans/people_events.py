"""People events: shifts, courses, candidates, job changes, training attendance, vacancies and
applications, validated with quarantine like the core people tables, plus their dimensions, facts
and the training-compliance and recruitment-funnel indicators.

Foreign keys are checked against the parents' valid rows; values that depend on "today" take an
explicit `as_of`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions.calendar import date_span
from brasa.functions.documents import mask_email, mask_middle
from brasa.functions.keys import date_key, surrogate_key
from brasa.operators.validate import duplicate_flag, enum_check, fk_flag, with_reasons
from brasa.plans.people_silver import CONTRACT_TYPES, Typing, type_columns

# Allowed values of the event enums.
CHANGE_TYPES = ["admissao", "promocao", "transferencia", "alteracao_salarial", "desligamento", "afastamento", "retorno_afastamento"]
VACANCY_STATUS = ["aberta", "pausada", "encerrada", "cancelada"]
APPLICATION_ORIGINS = ["site", "indicacao", "redes_sociais", "presencial", "agencia", "outro"]
APPLICATION_STATUS = ["em_analise", "aprovada", "recusada", "desistente", "contratada"]
APPLICATION_STAGES = ["triagem", "entrevista", "teste", "documentacao", "finalizada"]
COURSE_TYPES = ["integracao", "seguranca", "atendimento", "boas_praticas", "operacional"]
ATTENDANCE_STATUS = ["pendente", "concluido", "vencido", "cancelado"]

SHIFT_TYPING = Typing(text=("nome_turno", "descricao"), booleans=("ativo",), times=("hora_inicio", "hora_fim"), hours=("carga_horaria_semanal",))
COURSE_TYPING = Typing(
    text=("nome_treinamento", "descricao"), enums=("tipo_treinamento",), booleans=("obrigatorio", "ativo"), integers=("validade_meses",)
)
CANDIDATE_TYPING = Typing(text=("nome",), enums=("email",), digits=("telefone",), dates=("data_cadastro",))
CHANGE_TYPING = Typing(
    text=("motivo", "observacao"),
    enums=("tipo_movimentacao",),
    dates=("data_movimentacao", "data_efetivacao"),
    money=("salario_novo", "salario_anterior"),
)
ATTENDANCE_TYPING = Typing(text=("observacao",), enums=("status",), dates=("data_validade", "data_realizacao"), money=("nota",))
VACANCY_TYPING = Typing(
    text=("titulo", "descricao", "requisitos"),
    enums=("status", "tipo_vinculo"),
    dates=("data_abertura", "data_fechamento"),
    money=("salario_ofertado",),
    integers=("quantidade_vagas",),
)
APPLICATION_TYPING = Typing(
    text=("observacao",),
    enums=("origem_candidatura", "status_candidatura", "etapa_atual"),
    dates=("data_candidatura",),
    money=("pretensao_salarial",),
)


def _present(c: str) -> F.Column:
    return F.col(c).isNotNull()


def _null_or_non_negative(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) >= 0)


def _id_rules(df: DataFrame):
    flagged = duplicate_flag(df, ["id"], "__dup")
    return flagged, [("id obrigatorio", _present("id")), ("id duplicado", ~F.col("__dup"))], ["__dup"]


def _required_fk(df: DataFrame, column: str, parent: DataFrame):
    flag = f"__ok_{column}"
    return fk_flag(df, column, parent, "id", flag), [
        (f"{column} obrigatorio", _present(column)),
        (f"{column} nao encontrado", F.col(flag)),
    ], [flag]


def _optional_fk(df: DataFrame, column: str, parent: DataFrame):
    flag = f"__ok_{column}"
    return fk_flag(df, column, parent, "id", flag), [(f"{column} nao encontrado", F.col(column).isNull() | F.col(flag))], [flag]


def validate_shift(raw: DataFrame) -> DataFrame:
    df, rules, helpers = _id_rules(type_columns(raw, SHIFT_TYPING))
    rules += [
        ("nome_turno obrigatorio", _present("nome_turno")),
        ("hora_inicio obrigatoria ou invalida", _present("hora_inicio")),
        ("hora_fim obrigatoria ou invalida", _present("hora_fim")),
        ("ativo obrigatorio", _present("ativo")),
        ("carga_horaria_semanal deve ser maior que zero", F.col("carga_horaria_semanal").isNull() | (F.col("carga_horaria_semanal") > 0)),
    ]
    return with_reasons(df, rules, drop=helpers)


def validate_course(raw: DataFrame) -> DataFrame:
    df, rules, helpers = _id_rules(type_columns(raw, COURSE_TYPING))
    rules += [
        ("nome_treinamento obrigatorio", _present("nome_treinamento")),
        ("tipo_treinamento invalido", enum_check(F.col("tipo_treinamento"), COURSE_TYPES)),
        ("obrigatorio obrigatorio", _present("obrigatorio")),
        ("validade_meses negativo", _null_or_non_negative("validade_meses")),
        ("ativo obrigatorio", _present("ativo")),
    ]
    return with_reasons(df, rules, drop=helpers)


def validate_candidate(raw: DataFrame) -> DataFrame:
    df, rules, helpers = _id_rules(type_columns(raw, CANDIDATE_TYPING))
    rules += [
        ("nome obrigatorio", _present("nome")),
        ("email obrigatorio", _present("email")),
        ("data_cadastro obrigatoria ou invalida", _present("data_cadastro")),
    ]
    return with_reasons(df, rules, drop=helpers)


def validate_job_change(raw: DataFrame, valid_employee: DataFrame, valid_role: DataFrame, valid_department: DataFrame) -> DataFrame:
    typed = type_columns(raw, CHANGE_TYPING).withColumn("variacao_salarial", F.col("salario_novo") - F.col("salario_anterior"))
    df, rules, helpers = _id_rules(typed)
    rules += [
        ("tipo_movimentacao invalido", enum_check(F.col("tipo_movimentacao"), CHANGE_TYPES)),
        ("data_movimentacao obrigatoria ou invalida", _present("data_movimentacao")),
        ("salario_anterior negativo", _null_or_non_negative("salario_anterior")),
        ("salario_novo negativo", _null_or_non_negative("salario_novo")),
    ]
    for column, parent, required in (
        ("colaborador_id", valid_employee, True),
        ("cargo_anterior_id", valid_role, False),
        ("cargo_novo_id", valid_role, False),
        ("departamento_origem_id", valid_department, False),
        ("departamento_destino_id", valid_department, False),
    ):
        df, more, extra = (_required_fk if required else _optional_fk)(df, column, parent)
        rules += more
        helpers += extra
    return with_reasons(df, rules, drop=helpers)


def validate_attendance(raw: DataFrame, valid_employee: DataFrame, valid_course: DataFrame, as_of: dt.date) -> DataFrame:
    """Training attendance, with the expiry flag (validity date before `as_of`; false without a date)."""
    typed = type_columns(raw, ATTENDANCE_TYPING).withColumn("nota", F.expr("try_cast(nota as decimal(5, 2))")).withColumn(
        "flag_treinamento_vencido", F.coalesce(F.col("data_validade") < F.lit(as_of), F.lit(False))
    )
    df, rules, helpers = _id_rules(typed)
    df = duplicate_flag(df, ["colaborador_id", "treinamento_id", "data_realizacao"], "__dup_visit")
    helpers.append("__dup_visit")
    rules += [
        ("status invalido", enum_check(F.col("status"), ATTENDANCE_STATUS)),
        ("data_realizacao obrigatoria ou invalida", _present("data_realizacao")),
        ("nota fora de 0 a 100", F.col("nota").isNull() | F.col("nota").between(0, 100)),
    ]
    for column, parent in (("colaborador_id", valid_employee), ("treinamento_id", valid_course)):
        df, more, extra = _required_fk(df, column, parent)
        rules += more
        helpers += extra
    rules.append(("participacao duplicada por colaborador, treinamento e data", ~F.col("__dup_visit")))
    return with_reasons(df, rules, drop=helpers)


def validate_vacancy(raw: DataFrame, valid_department: DataFrame, valid_shift: DataFrame, as_of: dt.date) -> DataFrame:
    """Vacancies with inclusive days open (up to `as_of` while open)."""
    typed = type_columns(raw, VACANCY_TYPING)
    typed = typed.withColumn(
        "dias_aberta", date_span("data_abertura", f"coalesce(data_fechamento, DATE'{as_of.isoformat()}')")
    )
    df, rules, helpers = _id_rules(typed)
    close, open_ = F.col("data_fechamento"), F.col("data_abertura")
    rules += [
        ("titulo obrigatorio", _present("titulo")),
        ("data_abertura obrigatoria ou invalida", _present("data_abertura")),
        ("data_fechamento menor que data_abertura", close.isNull() | (close >= open_)),
        ("status invalido", enum_check(F.col("status"), VACANCY_STATUS)),
        ("quantidade_vagas deve ser maior que zero", F.col("quantidade_vagas") > 0),
        ("tipo_vinculo invalido", enum_check(F.col("tipo_vinculo"), CONTRACT_TYPES)),
        ("salario_ofertado negativo", _null_or_non_negative("salario_ofertado")),
    ]
    df, more, extra = _required_fk(df, "departamento_id", valid_department)
    rules += more
    helpers += extra
    df, more, extra = _optional_fk(df, "turno_id", valid_shift)
    rules += more
    helpers += extra
    return with_reasons(df, rules, drop=helpers)


def validate_application(raw: DataFrame, valid_vacancy: DataFrame, valid_candidate: DataFrame) -> DataFrame:
    df, rules, helpers = _id_rules(type_columns(raw, APPLICATION_TYPING))
    df = duplicate_flag(df, ["vaga_id", "candidato_id"], "__dup_pair")
    helpers.append("__dup_pair")
    rules += [
        ("data_candidatura obrigatoria ou invalida", _present("data_candidatura")),
        ("origem_candidatura invalida", enum_check(F.col("origem_candidatura"), APPLICATION_ORIGINS)),
        ("status_candidatura invalido", enum_check(F.col("status_candidatura"), APPLICATION_STATUS)),
        ("etapa_atual invalida", enum_check(F.col("etapa_atual"), APPLICATION_STAGES)),
        ("pretensao_salarial negativa", _null_or_non_negative("pretensao_salarial")),
    ]
    for column, parent in (("vaga_id", valid_vacancy), ("candidato_id", valid_candidate)):
        df, more, extra = _required_fk(df, column, parent)
        rules += more
        helpers += extra
    rules.append(("candidatura duplicada por vaga e candidato", ~F.col("__dup_pair")))
    return with_reasons(df, rules, drop=helpers)


# ------------------------------------------------------------------ dimensions and facts


def dim_shift(valid_shift: DataFrame) -> DataFrame:
    return valid_shift.select(
        surrogate_key("turno", "id").alias("turno_sk"),
        F.col("id").alias("turno_id"),
        "nome_turno",
        "hora_inicio",
        "hora_fim",
        F.col("carga_horaria_semanal").cast("double").alias("carga_horaria_semanal"),
    )


def dim_course(valid_course: DataFrame) -> DataFrame:
    return valid_course.select(
        surrogate_key("treinamento", "id").alias("treinamento_sk"),
        F.col("id").alias("treinamento_id"),
        "nome_treinamento",
        "tipo_treinamento",
        "obrigatorio",
        "validade_meses",
        "ativo",
    )


def dim_candidate(valid_candidate: DataFrame) -> DataFrame:
    return valid_candidate.select(
        surrogate_key("candidato", "id").alias("candidato_sk"),
        F.col("id").alias("candidato_id"),
        "nome",
        mask_email("email").alias("email_mascarado"),
        F.coalesce(mask_middle("telefone", 2, 2, 3), F.lit("***")).alias("telefone_mascarado"),
        "data_cadastro",
    )


def dim_vacancy(valid_vacancy: DataFrame, valid_department: DataFrame, valid_shift: DataFrame) -> DataFrame:
    depts = valid_department.select(F.col("id").alias("departamento_id"), "nome_departamento")
    shifts = valid_shift.select(F.col("id").alias("turno_id"), "nome_turno")
    return valid_vacancy.join(depts, "departamento_id", "left").join(shifts, "turno_id", "left").select(
        surrogate_key("vaga", "id").alias("vaga_sk"),
        F.col("id").alias("vaga_id"),
        "titulo",
        "status",
        "tipo_vinculo",
        "departamento_id",
        "nome_departamento",
        "turno_id",
        "nome_turno",
        "quantidade_vagas",
        F.col("salario_ofertado").cast("double").alias("salario_ofertado"),
    )


def fact_job_change(valid_change: DataFrame) -> DataFrame:
    return valid_change.select(
        F.col("id").alias("movimentacao_id"),
        date_key("data_movimentacao").alias("data_movimentacao_sk"),
        date_key("data_efetivacao").alias("data_efetivacao_sk"),
        surrogate_key("colaborador", "colaborador_id").alias("colaborador_sk"),
        surrogate_key("cargo", "cargo_anterior_id").alias("cargo_anterior_sk"),
        surrogate_key("cargo", "cargo_novo_id").alias("cargo_novo_sk"),
        surrogate_key("departamento", "departamento_origem_id").alias("departamento_origem_sk"),
        surrogate_key("departamento", "departamento_destino_id").alias("departamento_destino_sk"),
        "tipo_movimentacao",
        F.lit(1).alias("qtd_movimentacao"),
        F.col("salario_anterior").cast("double").alias("salario_anterior"),
        F.col("salario_novo").cast("double").alias("salario_novo"),
        F.col("variacao_salarial").cast("double").alias("variacao_salarial"),
    )


def _flag(c: str, value: str) -> F.Column:
    return F.coalesce((F.col(c) == value).cast("int"), F.lit(0))


def fact_training(valid_attendance: DataFrame, valid_employee: DataFrame) -> DataFrame:
    """Attendance fact; completed and pending come from the status, expired from the validity date."""
    emp = valid_employee.select(F.col("id").alias("colaborador_id"), "departamento_id", "cargo_id")
    return valid_attendance.join(emp, "colaborador_id", "left").select(
        F.col("id").alias("participacao_treinamento_id"),
        date_key("data_realizacao").alias("data_realizacao_sk"),
        date_key("data_validade").alias("data_validade_sk"),
        surrogate_key("colaborador", "colaborador_id").alias("colaborador_sk"),
        surrogate_key("treinamento", "treinamento_id").alias("treinamento_sk"),
        surrogate_key("departamento", "departamento_id").alias("departamento_sk"),
        surrogate_key("cargo", "cargo_id").alias("cargo_sk"),
        F.col("status").alias("status_participacao"),
        F.lit(1).alias("qtd_participacao"),
        F.col("nota").cast("double").alias("nota"),
        _flag("status", "concluido").alias("flag_concluido"),
        F.col("flag_treinamento_vencido").cast("int").alias("flag_vencido"),
        _flag("status", "pendente").alias("flag_pendente"),
    )


def fact_application(valid_application: DataFrame, valid_vacancy: DataFrame) -> DataFrame:
    vac = valid_vacancy.select(F.col("id").alias("vaga_id"), "departamento_id")
    return valid_application.join(vac, "vaga_id", "left").select(
        F.col("id").alias("candidatura_id"),
        date_key("data_candidatura").alias("data_candidatura_sk"),
        surrogate_key("vaga", "vaga_id").alias("vaga_sk"),
        surrogate_key("candidato", "candidato_id").alias("candidato_sk"),
        surrogate_key("departamento", "departamento_id").alias("departamento_sk"),
        "origem_candidatura",
        "etapa_atual",
        "status_candidatura",
        F.lit(1).alias("qtd_candidatura"),
        F.col("pretensao_salarial").cast("double").alias("pretensao_salarial"),
        *[_flag("status_candidatura", s).alias(f"flag_{s}") for s in APPLICATION_STATUS],
    )


def fact_vacancy(valid_vacancy: DataFrame) -> DataFrame:
    return valid_vacancy.select(
        F.col("id").alias("vaga_id"),
        date_key("data_abertura").alias("data_abertura_sk"),
        date_key("data_fechamento").alias("data_fechamento_sk"),
        surrogate_key("vaga", "id").alias("vaga_sk"),
        surrogate_key("departamento", "departamento_id").alias("departamento_sk"),
        surrogate_key("turno", "turno_id").alias("turno_sk"),
        F.col("status").alias("status_vaga"),
        "quantidade_vagas",
        F.col("salario_ofertado").cast("double").alias("salario_ofertado"),
        "dias_aberta",
        _flag("status", "aberta").alias("flag_aberta"),
        _flag("status", "encerrada").alias("flag_encerrada"),
        _flag("status", "cancelada").alias("flag_cancelada"),
    )


def training_compliance(valid_attendance: DataFrame, context: DataFrame, valid_course: DataFrame) -> DataFrame:
    """By site, department, role, course and status: attendances, completed, expired, pending, mean grade.

    `context` is the employee context of `people_gold.employee_context` (names of the current site,
    department and role).
    """
    emp = context.select(F.col("id").alias("colaborador_id"), "nome_unidade", "nome_departamento", "nome_cargo")
    courses = valid_course.select(F.col("id").alias("treinamento_id"), "nome_treinamento")
    rows = valid_attendance.join(emp, "colaborador_id", "left").join(courses, "treinamento_id", "left")
    return rows.groupBy(
        "nome_unidade", "nome_departamento", "nome_cargo", "nome_treinamento", F.col("status").alias("status_participacao")
    ).agg(
        F.count(F.lit(1)).alias("qtd_participacoes"),
        F.count_if(F.col("status") == "concluido").alias("qtd_concluidos"),
        F.count_if(F.col("flag_treinamento_vencido")).alias("qtd_vencidos"),
        F.count_if(F.col("status") == "pendente").alias("qtd_pendentes"),
        F.avg(F.col("nota").cast("double")).alias("nota_media"),
    )


def recruitment_funnel(valid_application: DataFrame, valid_vacancy: DataFrame, valid_department: DataFrame) -> DataFrame:
    """By vacancy, title, department, origin, stage and status: applications, hires and hire rate.

    Status is part of the grain, so the rate of a group is 0 or 1; a coarser grain drops it.
    """
    vac = valid_vacancy.select(F.col("id").alias("vaga_id"), "titulo", "departamento_id")
    depts = valid_department.select(F.col("id").alias("departamento_id"), "nome_departamento")
    rows = valid_application.join(vac, "vaga_id", "left").join(depts, "departamento_id", "left")
    g = rows.groupBy("vaga_id", "titulo", "nome_departamento", "origem_candidatura", "etapa_atual", "status_candidatura").agg(
        F.count(F.lit(1)).alias("qtd_candidaturas"),
        F.count_if(F.col("status_candidatura") == "contratada").alias("qtd_contratadas"),
    )
    return g.withColumn(
        "taxa_contratacao", F.when(F.col("qtd_candidaturas") > 0, F.col("qtd_contratadas") / F.col("qtd_candidaturas"))
    )
