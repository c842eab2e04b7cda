"""Shifts, courses, candidates, job changes, attendance, vacancies and applications on made-up rows.

Names, e-mails and phones below are invented for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from brasa.plans import people_events as pe

AS_OF = dt.date(2025, 12, 31)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_event_chain(spark):
    shifts = pe.validate_shift(
        frame(spark, [(1, "Manhã", "08:00", "1970-01-01 16:00:00", None, "sim", "44,00"), (2, "Noite", "late", "23:00", None, "s", "0")],
              "id bigint, nome_turno string, hora_inicio string, hora_fim string, descricao string, ativo string, carga_horaria_semanal string")
    )
    s = {r.id: (r.hora_inicio, r.hora_fim, r.motivo_erro) for r in shifts.collect()}
    assert s == {1: ("08:00:00", "16:00:00", None), 2: (None, "23:00:00", "hora_inicio obrigatoria ou invalida | carga_horaria_semanal deve ser maior que zero")}

    courses = pe.validate_course(
        frame(spark, [(1, "NR", "Seguranca", "sim", "12", None, "1"), (2, "X", "outro", None, "-1", None, "1")],
              "id bigint, nome_treinamento string, tipo_treinamento string, obrigatorio string, validade_meses string, descricao string, ativo string")
    )
    c = {r.id: r.motivo_erro for r in courses.collect()}
    assert c == {1: None, 2: "tipo_treinamento invalido | obrigatorio obrigatorio | validade_meses negativo"}

    employees = frame(spark, [(10, 1, 1), (11, 1, 1)], "id bigint, departamento_id bigint, cargo_id bigint")
    departments = frame(spark, [(1, "Salão")], "id bigint, nome_departamento string")
    attendance = pe.validate_attendance(
        frame(spark, [(1, "Concluido", "2024-01-01", "95", "2023-01-01", None, 10, 1), (2, "pendente", "2026-06-01", "101", "2023-01-01", None, 11, 1),
                      (3, "pendente", None, None, "2023-01-01", None, 11, 1), (4, "pendente", None, None, "2023-02-01", None, 99, 2)],
              "id bigint, status string, data_validade string, nota string, data_realizacao string, observacao string, colaborador_id bigint, treinamento_id bigint"),
        employees, courses.filter("motivo_erro IS NULL").drop("motivo_erro"), AS_OF,
    )
    a = {r.id: (r.flag_treinamento_vencido, r.motivo_erro) for r in attendance.collect()}
    assert a[1] == (True, None)
    assert a[2] == (False, "nota fora de 0 a 100 | participacao duplicada por colaborador, treinamento e data")
    assert a[3] == (False, "participacao duplicada por colaborador, treinamento e data")
    assert a[4][1] == "colaborador_id nao encontrado | treinamento_id nao encontrado"

    vacancies = pe.validate_vacancy(
        frame(spark, [(1, "Garçom", None, None, "2025-12-01", None, "Aberta", "2", "CLT", "2000", 1, 1),
                      (2, "Caixa", None, None, "2025-12-10", "2025-12-01", "aberta", "0", "clt", "10", 1, 9)],
              "id bigint, titulo string, descricao string, requisitos string, data_abertura string, data_fechamento string, status string, quantidade_vagas string, tipo_vinculo string, salario_ofertado string, departamento_id bigint, turno_id bigint"),
        departments, shifts.filter("motivo_erro IS NULL").drop("motivo_erro"), AS_OF,
    )
    v = {r.id: (r.dias_aberta, r.motivo_erro) for r in vacancies.collect()}
    assert v[1] == (31, None)
    assert v[2][1] == "data_fechamento menor que data_abertura | quantidade_vagas deve ser maior que zero | turno_id nao encontrado"

    candidates = pe.validate_candidate(frame(spark, [(5, "Lia", "LIA@X.TEST", "(11) 98888-7777", "01/12/2025")], "id bigint, nome string, email string, telefone string, data_cadastro string"))
    apps = pe.validate_application(
        frame(spark, [(1, "2025-12-02", "site", "contratada", "finalizada", None, "1500", 1, 5), (2, "2025-12-03", "site", "em_analise", "triagem", None, "1", 1, 5)],
              "id bigint, data_candidatura string, origem_candidatura string, status_candidatura string, etapa_atual string, observacao string, pretensao_salarial string, vaga_id bigint, candidato_id bigint"),
        vacancies.filter("motivo_erro IS NULL").drop("motivo_erro"), candidates.filter("motivo_erro IS NULL").drop("motivo_erro"),
    )
    assert {r.motivo_erro for r in apps.collect()} == {"candidatura duplicada por vaga e candidato"}

    dim = pe.dim_candidate(candidates.drop("motivo_erro")).first()
    assert (dim.email_mascarado, dim.telefone_mascarado) == ("li***@x.test", "11***77")
    valid_apps = apps.drop("motivo_erro")
    funnel = {r.status_candidatura: (r.qtd_candidaturas, r.qtd_contratadas, r.taxa_contratacao) for r in pe.recruitment_funnel(valid_apps, vacancies.drop("motivo_erro"), departments).collect()}
    assert funnel == {"contratada": (1, 1, 1.0), "em_analise": (1, 0, 0.0)}
    flags = pe.fact_application(valid_apps, vacancies.drop("motivo_erro")).filter(F.col("candidatura_id") == 1).first()
    assert (flags.flag_contratada, flags.flag_em_analise) == (1, 0)
    vac_fact = pe.fact_vacancy(vacancies.filter("motivo_erro IS NULL").drop("motivo_erro")).first()
    assert (vac_fact.flag_aberta, vac_fact.dias_aberta, vac_fact.data_abertura_sk) == (1, 31, 20251201)


def test_job_change_variation(spark):
    roles = spark.createDataFrame([(1,), (2,)], "id bigint")
    employees = spark.createDataFrame([(10,)], "id bigint")
    departments = spark.createDataFrame([(1,)], "id bigint")
    raw = spark.createDataFrame(
        [(1, "Promoção", "2025-01-01", None, "3.000,00", "2500", None, None, 10, 1, 2, 1, None)],
        "id bigint, tipo_movimentacao string, data_movimentacao string, data_efetivacao string, salario_novo string, salario_anterior string, motivo string, observacao string, colaborador_id bigint, cargo_anterior_id bigint, cargo_novo_id bigint, departamento_origem_id bigint, departamento_destino_id bigint",
    )
    out = pe.validate_job_change(raw, employees, roles, departments).first()
    assert out.motivo_erro == "tipo_movimentacao invalido"
    raw_ok = raw.withColumn("tipo_movimentacao", F.lit("promocao")).withColumn("salario_novo", F.lit("3000,00"))
    ok = pe.validate_job_change(raw_ok, employees, roles, departments).first()
    assert ok.motivo_erro is None and float(ok.variacao_salarial) == 500.0
    fact = pe.fact_job_change(pe.validate_job_change(raw_ok, employees, roles, departments).drop("motivo_erro")).first()
    assert fact.variacao_salarial == 500.0 and fact.departamento_destino_sk is None
