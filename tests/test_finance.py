"""Finance plans on small made-up ledgers."""

import datetime as dt

from brasa.plans import finance

RUN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LEDGER = "id_fluxo bigint, data_movimento string, tipo_movimento string, categoria string, valor string, saldo_anterior string, saldo_atual string, descricao string, id_referencia bigint, tipo_referencia string"


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def test_silver_keeps_rows_and_nulls_failures(spark):
    raw = ledger(
        spark,
        [
            (1, "2022-05-21", " Entrada ", "Vendas Salão", "R$ 12,50", "1.234,56", "ERRO", "N/A", 7, "Conta Receber"),
            (1, "2022-05-21", " Entrada ", "Vendas Salão", "R$ 12,50", "1.234,56", "ERRO", "N/A", 7, "Conta Receber"),
            (2, "2022-5-1", "NULL", "", "-3", None, None, None, None, None),
        ],
    )
    rows = {r["id_fluxo"]: r for r in finance.silver_cash_flow(raw, RUN).collect()}
    assert len(rows) == 2
    one = rows[1]
    assert (one.data_movimento, one.tipo_movimento, one.categoria, str(one.valor)) == (dt.date(2022, 5, 21), "entrada", "vendas_salao", "12.50")
    assert one.saldo_anterior is None and one.saldo_atual is None and one.descricao is None
    assert one.tipo_referencia == "conta_receber"
    two = rows[2]
    assert two.data_movimento is None and two.tipo_movimento is None and two.categoria == "" and str(two.valor) == "-3.00"


def _revenue_rows(n, month, start_id):
    return [(start_id + i, f"{month}-01", "entrada", "x", "10.00", None, None, None, None, "conta_receber") for i in range(n)]


def test_statement_completeness_margin_and_groups(spark):
    rows = _revenue_rows(29, "2024-01", 0) + _revenue_rows(30, "2024-02", 100)
    rows += [
        (500, "2024-01-05", "saida", "x", "100.00", None, None, None, None, "compra_insumo"),
        (501, "2024-01-05", "saida", "x", "1.00", None, None, None, None, "transferencia"),
        (502, "2024-03-05", "saida", "x", "5.00", None, None, None, None, "gasto_empresa"),
    ]
    silver = finance.silver_cash_flow(ledger(spark, rows), RUN)
    out = {r["ano_mes"]: r for r in finance.income_statement(finance.cash_movements(silver)).collect()}
    jan, feb, mar = out["2024-01"], out["2024-02"], out["2024-03"]
    assert (jan.receita, jan.custo, jan.total_despesas, jan.resultado_liquido) == (290.0, 100.0, 100.0, 190.0)
    assert jan.margem_liquida_pct == 65.52 and jan.mes_completo == "false"
    assert feb.mes_completo == "true" and feb.margem_liquida_pct == 100.0
    assert mar.receita == 0.0 and mar.margem_liquida_pct is None and mar.despesa_operacional == 5.0


def test_signed_amount_and_null_type(spark):
    rows = [
        (1, "2024-01-01", "entrada", "x", "5", None, None, None, None, "conta_receber"),
        (2, "2024-01-01", None, "x", "5", None, None, None, None, "conta_pagar"),
        (3, "2024-01-01", "saida", "x", "5", None, None, None, None, None),
    ]
    mov = {r["id_fluxo"]: r for r in finance.cash_movements(finance.silver_cash_flow(ledger(spark, rows), RUN)).collect()}
    assert set(mov) == {1, 2}
    assert mov[1].valor_sinalizado == 5.0 and mov[2].valor_sinalizado == -5.0 and mov[2].grupo_dre == "4_despesa_operacional"


def test_calendar_spans_ledger_and_empty_ledger_has_no_days(spark):
    rows = [(1, "2024-02-27", "entrada", "x", "5", None, None, None, None, "conta_receber"), (2, "2024-03-02", "saida", "x", "5", None, None, None, None, None)]
    cal = finance.dim_cash_calendar(finance.silver_cash_flow(ledger(spark, rows), RUN)).orderBy("data").collect()
    assert [r.data for r in cal] == [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(5)]
    assert cal[0].dia_semana == "Tuesday" and cal[0].nome_mes == "February"
    empty = finance.dim_cash_calendar(finance.silver_cash_flow(ledger(spark, [(1, "junk", None, None, None, None, None, None, None, None)]), RUN))
    assert empty.count() == 0


def test_required_ledger_drops_and_unsigns(spark):
    rows = [
        (1, "2024-01-01", "saida", "x", "-5,10", None, None, None, None, None),
        (2, "2024-01-01", "n/a", "x", "5", None, None, None, None, None),
        (3, "junk", "saida", "x", "5", None, None, None, None, None),
    ]
    out = finance.cleanse_required_ledger(ledger(spark, rows)).collect()
    assert [(r.id_fluxo, str(r.valor)) for r in out] == [(1, "5.10")]


def test_preview_order(spark):
    rows = [
        (1, "2024-01-01", "entrada", "x", "1", None, None, None, None, "conta_receber"),
        (2, None, "entrada", "x", "1", None, None, None, None, "conta_receber"),
        (3, "2024-01-02", "entrada", "x", "1", None, None, None, None, "conta_receber"),
    ]
    mov = finance.cash_movements(finance.silver_cash_flow(ledger(spark, rows), RUN))
    assert [r.id_fluxo for r in finance.movements_preview(mov, 2).collect()] == [3, 1]


def test_sla_warnings(spark):
    statement = spark.createDataFrame([("2024-01",), (None,)], "ano_mes string")
    silver = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0),)], "ingest_timestamp timestamp")
    out = {r.checagem: (r.valor, r.ok) for r in finance.contract_sla(statement, silver, dt.datetime(2024, 1, 2, 1, 0)).collect()}
    assert out == {"completeness": (50.0, False), "freshness": (25.0, False)}
    empty = {r.checagem: (r.valor, r.ok) for r in finance.contract_sla(statement.limit(0), silver, dt.datetime(2024, 1, 1, 6, 0)).collect()}
    assert empty == {"completeness": (None, False), "freshness": (6.0, True)}


def test_refresh_publishes_then_keeps_previous_statement(spark, scratch):
    from brasa.sources.lake import Lake, read_current

    lake = Lake(scratch)
    good = _revenue_rows(30, "2024-01", 0) + [(500, "2024-01-05", "saida", "x", "100.00", None, None, None, None, "compra_insumo")]
    run = finance.cash_statement_refresh(ledger(spark, good), lake, RUN)
    assert all(r.published for r in run.results)
    first = [tuple(r) for r in read_current(spark, run.statement_path).collect()]
    assert first == [tuple(r) for r in finance.income_statement(finance.cash_movements(finance.silver_cash_flow(ledger(spark, good), RUN))).collect()]

    bad = good + [(501, "2024-02-05", "saida", "x", "-7,00", None, None, None, None, "compra_insumo")]
    rerun = finance.cash_statement_refresh(ledger(spark, bad), lake, RUN)
    by_product = {r.product: r for r in rerun.results}
    assert by_product["cash_movements"].failures == [("negativo", "valor", 1)]
    assert not by_product["income_statement"].published
    assert by_product["dim_cash_calendar"].published
    assert [tuple(r) for r in read_current(spark, rerun.statement_path).collect()] == first
    assert [tuple(r) for r in run.statement.collect()] == [(*r, True) for r in first]
    months = {r.ano_mes: r.publicado for r in rerun.statement.collect()}
    assert months == {"2024-01": False, "2024-02": False}
