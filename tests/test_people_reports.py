"""Career timelines, missing trainings, broken rules, monthly figures and campaign credit on made-up rows."""

import datetime as dt
from decimal import Decimal

from brasa.plans import people_reports as pr


def day(text):
    return dt.date.fromisoformat(text)


CHANGES = "id bigint, colaborador_id bigint, tipo_movimentacao string, data_movimentacao date, data_efetivacao date, salario_novo decimal(18,2), cargo_anterior_id bigint, cargo_novo_id bigint, departamento_origem_id bigint, departamento_destino_id bigint"
ATTENDANCE = "colaborador_id bigint, treinamento_id bigint, status string, data_realizacao date, flag_treinamento_vencido boolean"


def changes(spark):
    return spark.createDataFrame(
        [
            (1, 7, "admissao", day("2021-01-05"), None, Decimal("1000.00"), None, 1, None, 5),
            (2, 7, "promocao", day("2021-06-01"), day("2021-07-01"), Decimal("1500.00"), 1, 2, None, None),
            (3, 7, "outro", day("2021-07-01"), None, None, None, None, None, None),
            (4, 8, "transferencia", day("2022-01-01"), None, None, None, None, 5, None),
        ],
        CHANGES,
    )


def test_timeline_keeps_values_until_they_change(spark):
    found = sorted(tuple(r) for r in pr.employee_timeline(changes(spark)).collect())
    assert found == [
        (7, day("2021-01-05"), day("2021-06-30"), "admissao", 1, 5, Decimal("1000.00")),
        (7, day("2021-07-01"), None, "outro", 2, 5, Decimal("1500.00")),
        (8, day("2022-01-01"), None, "transferencia", None, None, None),
    ]


def test_training_gaps_and_monthly_figures(spark):
    employees = spark.createDataFrame([(1, "ativo", 5), (2, "ativo", None), (3, "ferias", 5)], "id bigint, status string, departamento_id bigint")
    courses = spark.createDataFrame([(1, "NR", True, True), (2, "Vinhos", False, True), (3, "Gas", True, False), (4, "Fogo", True, True)], "id bigint, nome_treinamento string, obrigatorio boolean, ativo boolean")
    attendance = spark.createDataFrame(
        [
            (1, 1, "concluido", day("2021-01-01"), True),
            (1, 1, "concluido", day("2020-01-01"), False),
            (1, 4, "concluido", day("2021-01-01"), True),
            (2, 1, "pendente", day("2021-02-01"), False),
        ],
        ATTENDANCE,
    )
    gaps = {tuple(r) for r in pr.mandatory_training_gaps(employees, courses, attendance).collect()}
    assert gaps == {(1, 4, 5, "Fogo", "vencido", day("2021-01-01")), (2, 1, None, "NR", "nunca_concluido", None), (2, 4, None, "Fogo", "nunca_concluido", None)}
    assert pr.mandatory_training_gaps(employees, courses.limit(0), attendance).count() == 0

    applications = spark.createDataFrame([(day("2021-02-03"), "contratada"), (day("2021-03-03"), None)], "data_candidatura date, status_candidatura string")
    months = {tuple(r) for r in pr.training_recruitment_monthly(attendance, applications).collect()}
    assert months == {("2020-01", 1, 0, 0, 0), ("2021-01", 2, 2, 0, 0), ("2021-02", 0, 0, 1, 1), ("2021-03", 0, 0, 1, 0)}


def test_rule_breaches(spark):
    employees = spark.createDataFrame([(7, 1), (8, None)], "id bigint, gerente_id bigint")
    absences = spark.createDataFrame(
        [(1, "aprovada", 7, 1), (2, "aprovada", 7, 2), (3, "recusada", 7, None), (4, "pendente", 7, None), (5, "recusada", 8, 1)],
        "id bigint, status_aprovacao string, colaborador_id bigint, aprovador_id bigint",
    )
    found = {tuple(r) for r in pr.people_rule_breaches(absences, changes(spark), employees).collect()}
    assert found == {
        ("ausencia", 2, "aprovador_id nao e o gerente", 7),
        ("ausencia", 3, "aprovador_id obrigatorio", 7),
        ("ausencia", 5, "aprovador_id nao e o gerente", 8),
        ("movimentacao_colaborador", 4, "departamento_destino_id obrigatorio", 8),
    }
