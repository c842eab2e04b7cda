"""People validation, star schema, indicators and management chains on small made-up tables.

Names, tax ids and e-mails below are invented for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from brasa.plans import hierarchy, people_gold, people_silver

SITE = "id bigint, nome_unidade string, tipo_unidade string, cidade string, estado string, status string"
ROLE = "id bigint, nome_cargo string, nivel string, descricao string, tipo_cargo string, ativo string, salario_base string, faixa_salarial_min string, faixa_salarial_max string"
DEPT = "id bigint, nome_departamento string, ativo string, tipo_departamento string, descricao string, unidade_id bigint"
EMP = "id bigint, nome string, telefone string, data_admissao string, status string, tipo_vinculo string, email string, cpf string, matricula string, data_nascimento string, salario_atual string, data_desligamento string, observacao string, gerente_id bigint, cargo_id bigint, departamento_id bigint"
ABS = "id bigint, tipo_ausencia string, status_aprovacao string, motivo string, observacao string, data_aprovacao string, data_solicitacao string, data_inicio string, data_fim string, colaborador_id bigint, aprovador_id bigint"


def emp_row(i, hire="2024-01-15", exit_=None, manager=None, cpf="123.456.789-01", dept=1, salary="1000,00", status="Ativo "):
    return (i, f"Pessoa {i}", "(11) 90000-0000", hire, status, "clt", f"p{i}@x.test", cpf, f"M{i}", None, salary, exit_, None, manager, 1, dept)


def raw_tables(spark, employees, absences=()):
    return {
        "hr_site": spark.createDataFrame([(1, "Unidade A", "Restaurante", "Cidade", "s.p.", "ativa"), (2, "Unidade B", "restaurante", "Cidade", "SP", "fechada")], SITE),
        "hr_role": spark.createDataFrame([(1, "Caixa", "I", None, "operacional", "Sim", "1000", "900", "1100")], ROLE),
        "hr_department": spark.createDataFrame([(1, "Salão", "true", "salao", None, 1), (2, "Bar", "S", "bar", None, 2)], DEPT),
        "hr_employee": spark.createDataFrame(list(employees), EMP),
        "hr_absence": spark.createDataFrame(list(absences), ABS),
    }


def test_validation_cascades_and_collects_all_reasons(spark):
    raw = raw_tables(spark, [emp_row(1), emp_row(2, cpf="NULL"), emp_row(3, dept=2), emp_row(4, manager=4), emp_row(5, manager=77)])
    people = people_silver.validate_people(raw)
    sites = {r.id: (r.estado, r.motivo_erro) for r in people.site.collect()}
    assert sites == {1: ("SP", None), 2: ("SP", "status invalido")}
    depts = {r.id: r.motivo_erro for r in people.department.collect()}
    assert depts == {1: None, 2: "unidade_id nao encontrado"}
    emps = {r.id: r.motivo_erro for r in people.employee.collect()}
    assert emps[1] is None
    assert emps[2] == "cpf obrigatorio | cpf deve ter 11 digitos"
    assert emps[3] == "departamento_id nao encontrado"
    assert emps[4] == "gerente_id igual ao id do colaborador"
    assert emps[5] == "gerente_id nao encontrado"


def test_repeated_id_quarantines_every_copy(spark):
    raw = raw_tables(spark, [emp_row(1), emp_row(1)])
    reasons = [r.motivo_erro for r in people_silver.validate_people(raw).employee.collect()]
    assert reasons == ["id duplicado", "id duplicado"]


def test_workforce_months_and_flags(spark):
    raw = raw_tables(spark, [emp_row(1, "2024-01-15", "2024-03-10"), emp_row(2, "2024-01-15", "2024-03-31"), emp_row(3, "2026-02-01")])
    valid = people_silver.valid_rows(people_silver.validate_people(raw).employee)
    fact = people_gold.fact_workforce_monthly(valid, dt.date(2025, 12, 31))
    sk1 = fact.sparkSession.range(1).select(F.sha2(F.lit("colaborador||1"), 256)).first()[0]
    rows = sorted((r.ano_mes, r.flag_ativo, r.flag_desligado) for r in fact.filter(F.col("colaborador_sk") == sk1).collect())
    assert rows == [("2024-01", 1, 0), ("2024-02", 1, 0), ("2024-03", 0, 1)]
    sk2 = fact.sparkSession.range(1).select(F.sha2(F.lit("colaborador||2"), 256)).first()[0]
    last = [r for r in fact.filter(F.col("colaborador_sk") == sk2).collect() if r.ano_mes == "2024-03"][0]
    assert (last.flag_ativo, last.flag_desligado, last.data_sk) == (1, 1, 20240301)
    assert fact.count() == 6


def test_running_headcount_equals_counted_months(spark):
    # Gaps between employees, same-month exits, hires after the as-of date, null salaries, names and dates.
    d = dt.date
    rows = [
        (1, "A", "x", d(2024, 1, 31), d(2024, 3, 1), "10.10"), (2, "A", "x", d(2024, 3, 5), d(2024, 3, 6), None),
        (3, "A", "x", d(2024, 8, 1), None, "0.01"), (4, "A", "y", d(2024, 2, 29), d(2024, 6, 30), None),
        (5, None, "x", d(2023, 12, 31), d(2024, 2, 1), "7.00"), (6, None, "x", d(2024, 2, 1), d(2024, 4, 1), "7.00"),
        (7, "A", "x", d(2025, 2, 1), None, "5.00"), (8, "A", "x", None, None, "5.00"), (9, "B", None, d(2024, 5, 2), d(2024, 4, 1), "5.00"),
    ]
    schema = "id long, nome_unidade string, status string, data_admissao date, data_desligamento date, salary string"
    staff = spark.createDataFrame(rows, schema).selectExpr("*", "cast(salary as decimal(10,2)) salario_atual", "'d' nome_departamento", "'c' nome_cargo")
    months = people_gold.employee_months(staff, d(2024, 12, 31))
    for running, counted in (
        (people_gold.headcount_monthly(staff, d(2024, 12, 31)), people_gold.headcount_from_months(months)),
        (people_gold.personnel_cost(staff, d(2024, 12, 31)), people_gold.cost_from_months(months)),
    ):
        assert running.schema.simpleString() == counted.schema.simpleString()
        found = sorted(map(str, running.collect()))
        assert found == sorted(map(str, counted.collect())) and len(found) > 12


def test_absence_counts_in_start_month(spark):
    absences = [(10, "ferias", "aprovada", None, None, "2024-01-20", "2024-01-10", "2024-01-30", "2024-02-02", 1, None)]
    raw = raw_tables(spark, [emp_row(1)], absences)
    people = people_silver.validate_people(raw)
    v = {n: people_silver.valid_rows(df) for n, df in people.by_name().items()}
    fact = people_gold.fact_absence(v["ausencia"], v["colaborador"])
    context = people_gold.employee_context(v["colaborador"], v["cargo"], v["departamento"], v["unidade_restaurante"])
    out = people_gold.absenteeism_monthly(fact, context).collect()
    assert [(r.ano_mes, r.qtd_ausencias, r.dias_ausencia, r.media_dias_por_ausencia) for r in out] == [("2024-01", 1, 4, 4.0)]


def test_turnover_and_panel(spark):
    raw = raw_tables(spark, [emp_row(1, "2025-10-05", "2025-11-20"), emp_row(2, "2025-11-01")])
    v = {n: people_silver.valid_rows(df) for n, df in people_silver.validate_people(raw).by_name().items()}
    context = people_gold.employee_context(v["colaborador"], v["cargo"], v["departamento"], v["unidade_restaurante"])
    hc = people_gold.headcount_monthly(context, dt.date(2025, 12, 31))
    to = {r.ano_mes: r for r in people_gold.turnover_monthly(hc, context).collect()}
    assert (to["2025-11"].headcount_medio, to["2025-11"].admissoes, to["2025-11"].desligamentos) == (2, 1, 1)
    assert to["2025-11"].turnover == 0.5 and to["2025-12"].turnover == 0.0
    empty_abs = people_gold.absenteeism_monthly(people_gold.fact_absence(v["ausencia"], v["colaborador"]), context)
    panel = {r.ano_mes: r for r in people_gold.executive_panel(hc, people_gold.turnover_monthly(hc, context), empty_abs).collect()}
    assert (panel["2025-10"].headcount, panel["2025-10"].admissoes, panel["2025-10"].qtd_ausencias) == (1, 1, 0)


def _brute_chain(parents):
    out = {}
    for e in parents:
        seen, node, depth = {e}, e, 0
        while parents.get(node) is not None:
            node = parents[node]
            depth += 1
            if node in seen:
                node = depth = None
                break
            seen.add(node)
        out[e] = (node, depth)
    return out


def test_manager_chain_matches_brute_force(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 1, 7: 8, 8: 7, 9: 7, 10: 99, 11: 10}
    valid = spark.createDataFrame([(k, v) for k, v in parents.items()], "id bigint, gerente_id bigint")
    known = {k: (v if v in parents else None) for k, v in parents.items()}
    expected = _brute_chain(known)
    got = {r.colaborador_id: (r.gerente_topo_id, r.profundidade) for r in hierarchy.manager_chain(valid).collect()}
    assert got == expected


def test_dim_date_covers_whole_years(spark):
    raw = raw_tables(spark, [emp_row(1, "2023-06-01")])
    v = {n: people_silver.valid_rows(df) for n, df in people_silver.validate_people(raw).by_name().items()}
    cal = people_gold.dim_date(v["colaborador"], v["ausencia"], dt.date(2025, 12, 31))
    bounds = cal.agg(F.min("data"), F.max("data"), F.count(F.lit(1))).first()
    assert (bounds[0], bounds[1], bounds[2]) == (dt.date(2023, 1, 1), dt.date(2025, 12, 31), 1096)
    assert cal.filter(F.col("data") == F.lit(dt.date(2024, 1, 1))).first().dia_semana == "Mon"


def test_lineage_landing_hash(spark):
    import hashlib

    raw = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (2, "a", None)], "id bigint, a string, b string")
    rows = people_silver.lineage_landing(raw, "colaborador", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)).collect()
    expected = [hashlib.sha256(b"1||||x").hexdigest(), hashlib.sha256(b"1||||x").hexdigest(), hashlib.sha256(b"2||a||").hexdigest()]
    assert [r.hash_linha for r in rows] == expected
    assert {(r.fonte_origem, r.camada) for r in rows} == {("colaborador", "bronze")}
    assert len({r.data_ingestao for r in rows}) == 1
