"""People data: typing raw text and validating each table with quarantine, parents before children.

Typing follows one rule set for every people table (`type_columns`).  Validation adds `motivo_erro`
to every row (NULL when valid); foreign keys are checked against the parent's *valid* rows, so a
rejected site rejects its departments, and those their employees.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions._util import sql
from brasa.functions.calendar import date_span
from brasa.functions.documents import digits_only_sql
from brasa.functions.keys import row_hash
from brasa.functions.parse import PEOPLE_DATE_FORMATS, parse_boolean_sql, parse_date_sql, parse_decimal_sql, parse_time_sql
from brasa.functions.text import clean_text_sql, null_tokens_sql, state_code_sql
from brasa.operators.staging import materialize
from brasa.operators.validate import REASON_COLUMN, duplicate_flag, enum_check, fk_flag, with_reasons

# Allowed values of the people enums.
EMPLOYEE_STATUS = ["ativo", "afastado", "ferias", "desligado"]
CONTRACT_TYPES = ["clt", "temporario", "freelancer", "estagio", "pj"]
ROLE_TYPES = ["operacional", "lideranca", "administrativo"]
DEPARTMENT_TYPES = ["cozinha", "salao", "bar", "delivery", "limpeza", "estoque", "administrativo", "rh", "financeiro"]
SITE_TYPES = ["restaurante", "cozinha_central", "delivery", "administrativo"]
SITE_STATUS = ["ativa", "inativa", "em_reforma"]
ABSENCE_TYPES = ["falta", "atestado", "ferias", "licenca", "afastamento", "atraso"]
APPROVAL_STATUS = ["pendente", "aprovada", "recusada"]

# Source table of each people table name used in reports.
PEOPLE_TABLE_NAMES = {
    "unidade_restaurante": "hr_site",
    "cargo": "hr_role",
    "departamento": "hr_department",
    "colaborador": "hr_employee",
    "ausencia": "hr_absence",
}

MONEY_PRECISION, MONEY_SCALE = 10, 2


@dataclass(frozen=True)
class Typing:
    """How each column of a people table is typed; unlisted columns (ids) pass through."""

    text: tuple[str, ...] = ()
    enums: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    money: tuple[str, ...] = ()
    digits: tuple[str, ...] = ()
    booleans: tuple[str, ...] = ()
    states: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    hours: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()

    def column_sql(self, name: str) -> str:
        """The typed value of one column as a Spark SQL expression."""
        x = sql(name)
        if name in self.text:
            return clean_text_sql(x)
        if name in self.enums:
            return clean_text_sql(x, lower=True)
        if name in self.dates:
            return parse_date_sql(null_tokens_sql(x), PEOPLE_DATE_FORMATS)
        if name in self.money:
            return parse_decimal_sql(null_tokens_sql(x), MONEY_PRECISION, MONEY_SCALE)
        if name in self.digits:
            return digits_only_sql(null_tokens_sql(x), null_as_empty=True)
        if name in self.booleans:
            return parse_boolean_sql(null_tokens_sql(x))
        if name in self.states:
            return state_code_sql(x)
        if name in self.times:
            return parse_time_sql(null_tokens_sql(x))
        if name in self.hours:
            return parse_decimal_sql(null_tokens_sql(x), 5, 2)
        if name in self.integers:
            return f"try_cast({null_tokens_sql(x)} AS INT)"
        return x


def type_columns(df: DataFrame, typing: Typing) -> DataFrame:
    return df.selectExpr(*[f"{typing.column_sql(c)} AS `{c}`" for c in df.columns])


SITE_TYPING = Typing(text=("nome_unidade", "cidade"), enums=("tipo_unidade", "status"), states=("estado",))
ROLE_TYPING = Typing(
    text=("nome_cargo", "nivel", "descricao"),
    enums=("tipo_cargo",),
    booleans=("ativo",),
    money=("salario_base", "faixa_salarial_min", "faixa_salarial_max"),
)
DEPARTMENT_TYPING = Typing(
    text=("nome_departamento", "descricao"), enums=("tipo_departamento",), booleans=("ativo",)
)
EMPLOYEE_TYPING = Typing(
    text=("nome", "matricula", "observacao"),
    enums=("status", "tipo_vinculo", "email"),
    dates=("data_admissao", "data_nascimento", "data_desligamento"),
    money=("salario_atual",),
    digits=("telefone", "cpf"),
)
ABSENCE_TYPING = Typing(
    text=("motivo", "observacao"),
    enums=("tipo_ausencia", "status_aprovacao"),
    dates=("data_aprovacao", "data_solicitacao", "data_inicio", "data_fim"),
)


def hr_value_typing(employee_raw: DataFrame) -> DataFrame:
    """The typed employee table, as every people silver table types its text."""
    return type_columns(employee_raw, EMPLOYEE_TYPING)


def valid_rows(validated: DataFrame) -> DataFrame:
    """Rows that passed every rule, without the reason column."""
    return validated.filter(F.col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def _id_rules(df: DataFrame) -> tuple[DataFrame, list[tuple[str, F.Column]]]:
    flagged = duplicate_flag(df, ["id"], "__dup")
    return flagged, [("id obrigatorio", F.col("id").isNotNull()), ("id duplicado", ~F.col("__dup"))]


def _present(c: str) -> F.Column:
    return F.col(c).isNotNull()


def _null_or_non_negative(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) >= 0)


def validate_site(raw: DataFrame) -> DataFrame:
    df, rules = _id_rules(type_columns(raw, SITE_TYPING))
    rules += [
        ("nome_unidade obrigatorio", _present("nome_unidade")),
        ("tipo_unidade invalido", enum_check(F.col("tipo_unidade"), SITE_TYPES)),
        ("cidade obrigatoria", _present("cidade")),
        ("estado deve ter 2 letras maiusculas", F.col("estado").rlike("^[A-Z]{2}$")),
        ("status invalido", enum_check(F.col("status"), SITE_STATUS)),
    ]
    return with_reasons(df, rules, drop=["__dup"])


def validate_role(raw: DataFrame) -> DataFrame:
    df, rules = _id_rules(type_columns(raw, ROLE_TYPING))
    lo, hi = F.col("faixa_salarial_min"), F.col("faixa_salarial_max")
    rules += [
        ("nome_cargo obrigatorio", _present("nome_cargo")),
        ("tipo_cargo invalido", enum_check(F.col("tipo_cargo"), ROLE_TYPES)),
        ("ativo obrigatorio", _present("ativo")),
        ("salario_base negativo", _null_or_non_negative("salario_base")),
        ("faixa_salarial_min negativa", _null_or_non_negative("faixa_salarial_min")),
        ("faixa_salarial_max negativa", _null_or_non_negative("faixa_salarial_max")),
        ("faixa_salarial_min maior que faixa_salarial_max", lo.isNull() | hi.isNull() | (lo <= hi)),
    ]
    return with_reasons(df, rules, drop=["__dup"])


def validate_department(raw: DataFrame, valid_sites: DataFrame) -> DataFrame:
    df, rules = _id_rules(type_columns(raw, DEPARTMENT_TYPING))
    df = fk_flag(df, "unidade_id", valid_sites, "id", "__site_ok")
    rules += [
        ("nome_departamento obrigatorio", _present("nome_departamento")),
        ("ativo obrigatorio", _present("ativo")),
        ("tipo_departamento invalido", enum_check(F.col("tipo_departamento"), DEPARTMENT_TYPES)),
        ("unidade_id obrigatorio", _present("unidade_id")),
        ("unidade_id nao encontrado", F.col("__site_ok")),
    ]
    return with_reasons(df, rules, drop=["__dup", "__site_ok"])


def validate_employee(raw: DataFrame, valid_roles: DataFrame, valid_departments: DataFrame) -> DataFrame:
    """Employees; the manager must exist among the input employees (valid or not)."""
    df, rules = _id_rules(hr_value_typing(raw))
    df = fk_flag(df, "cargo_id", valid_roles, "id", "__role_ok")
    df = fk_flag(df, "departamento_id", valid_departments, "id", "__dept_ok")
    df = fk_flag(df, "gerente_id", raw.select("id"), "id", "__manager_ok")
    exit_, hire = F.col("data_desligamento"), F.col("data_admissao")
    rules += [
        ("nome obrigatorio", _present("nome")),
        ("data_admissao obrigatoria ou invalida", _present("data_admissao")),
        ("status invalido", enum_check(F.col("status"), EMPLOYEE_STATUS)),
        ("tipo_vinculo invalido", enum_check(F.col("tipo_vinculo"), CONTRACT_TYPES)),
        ("cpf obrigatorio", F.col("cpf") != ""),
        ("cpf deve ter 11 digitos", F.length("cpf") == 11),
        ("matricula obrigatoria", _present("matricula")),
        ("salario_atual negativo", _null_or_non_negative("salario_atual")),
        ("data_desligamento menor que data_admissao", exit_.isNull() | (exit_ >= hire)),
        ("gerente_id igual ao id do colaborador", F.col("gerente_id").isNull() | (F.col("gerente_id") != F.col("id"))),
        ("cargo_id obrigatorio", _present("cargo_id")),
        ("cargo_id nao encontrado", F.col("__role_ok")),
        ("departamento_id obrigatorio", _present("departamento_id")),
        ("departamento_id nao encontrado", F.col("__dept_ok")),
        ("gerente_id nao encontrado", F.col("gerente_id").isNull() | F.col("__manager_ok")),
    ]
    return with_reasons(df, rules, drop=["__dup", "__role_ok", "__dept_ok", "__manager_ok"])


def validate_absence(raw: DataFrame, valid_employees: DataFrame) -> DataFrame:
    """Absences with their inclusive day count; employee and approver must be valid employees."""
    typed = type_columns(raw, ABSENCE_TYPING).withColumn("dias_ausencia", date_span("data_inicio", "data_fim"))
    df, rules = _id_rules(typed)
    df = fk_flag(df, "colaborador_id", valid_employees, "id", "__emp_ok")
    df = fk_flag(df, "aprovador_id", valid_employees, "id", "__approver_ok")
    status = F.col("status_aprovacao")
    rules += [
        ("tipo_ausencia invalido", enum_check(F.col("tipo_ausencia"), ABSENCE_TYPES)),
        ("status_aprovacao invalido", enum_check(status, APPROVAL_STATUS)),
        ("data_solicitacao obrigatoria ou invalida", _present("data_solicitacao")),
        ("data_inicio obrigatoria ou invalida", _present("data_inicio")),
        ("data_fim obrigatoria ou invalida", _present("data_fim")),
        ("data_fim menor que data_inicio", F.col("data_fim") >= F.col("data_inicio")),
        (
            "data_aprovacao obrigatoria quando status_aprovacao aprovada",
            (status != "aprovada") | _present("data_aprovacao"),
        ),
        ("colaborador_id obrigatorio", _present("colaborador_id")),
        ("colaborador_id nao encontrado", F.col("__emp_ok")),
        ("aprovador_id nao encontrado", F.col("aprovador_id").isNull() | F.col("__approver_ok")),
    ]
    return with_reasons(df, rules, drop=["__dup", "__emp_ok", "__approver_ok"])


class PeopleSilver:
    """The five validated people tables (every input row, with `motivo_erro`), built on first use.

    Each table is validated against its parents' valid rows.  With `materialize`, a table is
    checkpointed to the shared folder when first used, so it is computed once and the plans built on
    top of it stay shallow; without it every table stays one lazy plan (best for a single output).
    """

    def __init__(self, raw: dict[str, DataFrame], materialize: bool = False):
        self._raw = raw
        self._materialize = materialize

    def _done(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._materialize else df

    @cached_property
    def site(self) -> DataFrame:
        return self._done(validate_site(self._raw["hr_site"]))

    @cached_property
    def role(self) -> DataFrame:
        return self._done(validate_role(self._raw["hr_role"]))

    @cached_property
    def department(self) -> DataFrame:
        return self._done(validate_department(self._raw["hr_department"], valid_rows(self.site)))

    @cached_property
    def employee(self) -> DataFrame:
        return self._done(
            validate_employee(self._raw["hr_employee"], valid_rows(self.role), valid_rows(self.department))
        )

    @cached_property
    def absence(self) -> DataFrame:
        return self._done(validate_absence(self._raw["hr_absence"], valid_rows(self.employee)))

    _ATTRIBUTES = {
        "unidade_restaurante": "site",
        "cargo": "role",
        "departamento": "department",
        "colaborador": "employee",
        "ausencia": "absence",
    }

    def valid(self, table: str) -> DataFrame:
        """The valid rows of one table by its report name (only that table and its parents are built)."""
        return valid_rows(getattr(self, self._ATTRIBUTES[table]))

    def __getitem__(self, table: str) -> DataFrame:
        return self.valid(table)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "unidade_restaurante": self.site,
            "cargo": self.role,
            "departamento": self.department,
            "colaborador": self.employee,
            "ausencia": self.absence,
        }


def validate_people(raw: dict[str, DataFrame], materialize: bool = False) -> PeopleSilver:
    """Validate the five tables in dependency order, each against its parents' valid rows."""
    return PeopleSilver(raw, materialize)


def lineage_landing(raw: DataFrame, source: str, run_ts: dt.datetime) -> DataFrame:
    """Raw rows unchanged plus a row hash over the input columns, load time, source name and layer."""
    return raw.select(
        "*",
        row_hash(*raw.columns).alias("hash_linha"),
        F.lit(run_ts).cast("timestamp").alias("data_ingestao"),
        F.lit(source).alias("fonte_origem"),
        F.lit("bronze").alias("camada"),
    )
