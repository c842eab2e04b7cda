"""Data-quality audits over the validated people tables, and the combined quality report.

Each audit is a handful of aggregates over tables that are already validated; the report is their
union, so one run gives layer counts, repeated keys, orphans, required NULLs and quarantine reasons.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.operators.relational import orphan_rows
from brasa.operators.validate import REASON_COLUMN
from brasa.plans.people_silver import PeopleSilver, valid_rows

AUDIT_SCHEMA = ["tabela", "regra", "quantidade"]

# Required columns of each validated people table.
REQUIRED_COLUMNS = {
    "unidade_restaurante": ["id", "nome_unidade", "tipo_unidade", "cidade", "estado", "status"],
    "cargo": ["id", "nome_cargo", "tipo_cargo", "ativo"],
    "departamento": ["id", "nome_departamento", "ativo", "tipo_departamento", "unidade_id"],
    "colaborador": ["id", "nome", "data_admissao", "status", "tipo_vinculo", "cpf", "matricula", "cargo_id", "departamento_id"],
    "ausencia": ["id", "tipo_ausencia", "status_aprovacao", "data_solicitacao", "data_inicio", "data_fim", "colaborador_id"],
}

# Foreign keys among the people tables: (child, column, parent, NULL allowed).
RELATIONSHIPS = [
    ("departamento", "unidade_id", "unidade_restaurante", False),
    ("colaborador", "cargo_id", "cargo", False),
    ("colaborador", "departamento_id", "departamento", False),
    ("colaborador", "gerente_id", "colaborador", True),
    ("ausencia", "colaborador_id", "colaborador", False),
    ("ausencia", "aprovador_id", "colaborador", True),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def layer_counts(people: PeopleSilver) -> DataFrame:
    """Rows per table in bronze (every input row), silver (valid) and quarantine (rejected)."""
    parts = []
    for table, validated in people.by_name().items():
        reason = F.col(REASON_COLUMN)
        counts = validated.agg(
            F.count(F.lit(1)).alias("bronze"),
            F.count_if(reason.isNull()).alias("silver"),
            F.count_if(reason.isNotNull()).alias("quarantine"),
        )
        parts.append(
            counts.select(
                F.lit(table).alias("tabela"),
                F.inline(
                    F.array(
                        *[F.struct(F.lit(layer).alias("camada"), F.col(layer).cast("bigint").alias("quantidade"))
                          for layer in ("bronze", "silver", "quarantine")]
                    )
                ),
            )
        )
    return _union(parts)


def duplicate_audit(people: PeopleSilver) -> DataFrame:
    """Distinct ids occurring in more than one silver row, per table (0 for a correct silver layer)."""
    parts = []
    for table, validated in people.by_name().items():
        repeated = valid_rows(validated).groupBy("id").count().filter(F.col("count") > 1)
        parts.append(
            repeated.agg(F.count(F.lit(1)).cast("bigint").alias("quantidade")).select(
                F.lit(table).alias("tabela"), F.lit("id").alias("regra"), "quantidade"
            )
        )
    return _union(parts)


def fk_audit(people: PeopleSilver) -> DataFrame:
    """Silver child rows whose key is not a silver parent id, per relationship."""
    tables = {name: valid_rows(v) for name, v in people.by_name().items()}
    parts = []
    for child, column, parent, allow_null in RELATIONSHIPS:
        orphans = orphan_rows(tables[child], column, tables[parent], "id", allow_null)
        parts.append(
            orphans.agg(F.count(F.lit(1)).cast("bigint").alias("quantidade")).select(
                F.lit(child).alias("tabela"), F.lit(f"{column}->{parent}").alias("regra"), "quantidade"
            )
        )
    return _union(parts)


def null_audit(people: PeopleSilver) -> DataFrame:
    """NULLs per required column of each silver table (one aggregate per table)."""
    parts = []
    for table, validated in people.by_name().items():
        cols = REQUIRED_COLUMNS[table]
        counts = valid_rows(validated).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.select(
                F.lit(table).alias("tabela"),
                F.inline(F.array(*[F.struct(F.lit(c).alias("regra"), F.col(c).cast("bigint").alias("quantidade")) for c in cols])),
            )
        )
    return _union(parts)


def quarantine_reasons(people: PeopleSilver) -> DataFrame:
    """Quarantined rows per table and whole reason string."""
    parts = []
    for table, validated in people.by_name().items():
        parts.append(
            validated.filter(F.col(REASON_COLUMN).isNotNull())
            .groupBy(F.col(REASON_COLUMN).alias("regra"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("quantidade"))
            .select(F.lit(table).alias("tabela"), "regra", "quantidade")
        )
    return _union(parts)


def quality_report(people: PeopleSilver, run_ts: dt.datetime) -> DataFrame:
    """All audits in one table: (tipo_checagem, tabela, regra, quantidade, data_validacao)."""
    sections = [
        ("contagem_registros", layer_counts(people).withColumnRenamed("camada", "regra")),
        ("duplicados", duplicate_audit(people)),
        ("fk_invalidas", fk_audit(people)),
        ("nulos_obrigatorios", null_audit(people)),
        ("motivos_quarentena", quarantine_reasons(people)),
    ]
    return _union(
        [
            frame.select(F.lit(kind).alias("tipo_checagem"), "tabela", "regra", "quantidade")
            for kind, frame in sections
        ]
    ).withColumn("data_validacao", F.lit(run_ts).cast("timestamp"))
