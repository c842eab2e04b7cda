"""Finance: the cash ledger from raw text to a monthly cash-basis income statement.

raw ledger -> lenient clean -> silver ledger -> classify -> movements -> one aggregate -> statement
silver ledger -> min/max -> day calendar
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions.calendar import date_parts, day_spine
from brasa.functions.text import SLUG_NULL_TOKENS_FINANCE
from brasa.operators.cleanse import ColumnSpec, lenient_clean, required_clean
from brasa.operators.contracts import VIOLATION_SCHEMA, Contract, PublishResult, gated_publish, violations
from brasa.sources.lake import Lake, read_current, replace_table

log = logging.getLogger(__name__)

LEDGER_SPEC = ColumnSpec(
    dates=("data_movimento",),
    decimals=("valor", "saldo_anterior", "saldo_atual"),
    slugs=("tipo_movimento", "categoria", "descricao", "tipo_referencia"),
    slug_null_tokens=tuple(SLUG_NULL_TOKENS_FINANCE),
)

# Income-statement group of each reference type; any other value (including '') is '9_outros'.
STATEMENT_GROUPS = {
    "conta_receber": "1_receita",
    "compra_insumo": "2_custo",
    "compra_mercadoria": "2_custo",
    "pagamento_funcionario": "3_despesa_pessoal",
    "gasto_empresa": "4_despesa_operacional",
    "conta_pagar": "4_despesa_operacional",
}
OTHER_GROUP = "9_outros"
REVENUE_GROUP = "1_receita"
# A month counts as complete with at least this many revenue rows.
COMPLETE_MONTH_REVENUE_ROWS = 30

MOVEMENTS_CONTRACT = Contract(
    "cash_movements",
    (
        ("id_fluxo", "bigint"),
        ("data", "date"),
        ("ano_mes", "string"),
        ("tipo_movimento", "string"),
        ("tipo_referencia", "string"),
        ("categoria", "string"),
        ("grupo_dre", "string"),
        ("valor", "double"),
        ("valor_sinalizado", "double"),
        ("descricao", "string"),
    ),
    key=("id_fluxo",),
    non_negative=("valor",),
)
STATEMENT_CONTRACT = Contract(
    "income_statement",
    (
        ("ano_mes", "string"),
        ("receita", "double"),
        ("custo", "double"),
        ("despesa_pessoal", "double"),
        ("despesa_operacional", "double"),
        ("total_despesas", "double"),
        ("resultado_liquido", "double"),
        ("margem_liquida_pct", "double"),
        ("mes_completo", "string"),
    ),
    key=("ano_mes",),
)
CALENDAR_CONTRACT = Contract(
    "dim_cash_calendar",
    (
        ("data", "date"),
        ("ano", "int"),
        ("mes", "int"),
        ("dia", "int"),
        ("ano_mes", "string"),
        ("trimestre", "int"),
        ("nome_mes", "string"),
        ("dia_semana", "string"),
    ),
    key=("data",),
    non_negative=("ano", "mes", "dia", "trimestre"),
)


def silver_cash_flow(raw: DataFrame, run_ts: dt.datetime, columns: list[str] | None = None) -> DataFrame:
    """Typed ledger: every de-duplicated row kept, values that do not parse become NULL.

    Products that read only some ledger columns name them in `columns`; the others are never shuffled.
    """
    return lenient_clean(raw, LEDGER_SPEC, run_ts, columns=columns)


def statement_group(reference_type) -> F.Column:
    expr = None
    for ref, group in STATEMENT_GROUPS.items():
        expr = F.when(reference_type == ref, group) if expr is None else expr.when(reference_type == ref, group)
    return expr.otherwise(OTHER_GROUP)


def cash_movements(silver: DataFrame) -> DataFrame:
    """One row per ledger row with a reference type: statement group and signed amount.

    The amount is + for 'entrada' and − for anything else, NULL type included.
    """
    amount = F.col("valor").cast("double")
    return silver.filter(F.col("tipo_referencia").isNotNull()).select(
        "id_fluxo",
        F.col("data_movimento").alias("data"),
        F.date_format("data_movimento", "yyyy-MM").alias("ano_mes"),
        "tipo_movimento",
        "tipo_referencia",
        "categoria",
        statement_group(F.col("tipo_referencia")).alias("grupo_dre"),
        amount.alias("valor"),
        F.when(F.col("tipo_movimento") == "entrada", amount).otherwise(-amount).alias("valor_sinalizado"),
        "descricao",
    )


def statement_amounts(silver: DataFrame) -> DataFrame:
    """The movements' columns that the statement reads: month, statement group and amount."""
    return silver.filter(F.col("tipo_referencia").isNotNull()).select(
        F.date_format("data_movimento", "yyyy-MM").alias("ano_mes"), statement_group(F.col("tipo_referencia")).alias("grupo_dre"), "valor"
    )


def income_statement(movements: DataFrame) -> DataFrame:
    """Monthly statement in one aggregate over the movements.

    Amounts are summed exactly as decimals (the double amounts of the movements convert back to
    cents exactly) and turned into doubles at the end; the margin is rounded half up from the exact
    sums.  '9_outros' adds nothing anywhere.
    """
    cents = F.col("valor").cast("decimal(18,2)")
    group = F.col("grupo_dre")

    def total(g: str) -> F.Column:
        return F.coalesce(F.sum(F.when(group == g, cents)), F.lit(0).cast("decimal(28,2)"))

    sums = (
        movements.filter(F.col("ano_mes").isNotNull())
        .groupBy("ano_mes")
        .agg(
            total("1_receita").cast("decimal(20,2)").alias("r"),
            total("2_custo").cast("decimal(20,2)").alias("c"),
            total("3_despesa_pessoal").cast("decimal(20,2)").alias("p"),
            total("4_despesa_operacional").cast("decimal(20,2)").alias("o"),
            F.count_if(group == REVENUE_GROUP).alias("n_revenue"),
        )
    )
    expenses = F.col("c") + F.col("p") + F.col("o")
    net = F.col("r") - expenses
    margin = F.when(F.col("r") != 0, F.round(net * 100 / F.col("r"), 2))
    return sums.select(
        "ano_mes",
        F.col("r").cast("double").alias("receita"),
        F.col("c").cast("double").alias("custo"),
        F.col("p").cast("double").alias("despesa_pessoal"),
        F.col("o").cast("double").alias("despesa_operacional"),
        expenses.cast("double").alias("total_despesas"),
        net.cast("double").alias("resultado_liquido"),
        margin.cast("double").alias("margem_liquida_pct"),
        F.when(F.col("n_revenue") >= COMPLETE_MONTH_REVENUE_ROWS, "true").otherwise("false").alias("mes_completo"),
    )


def dim_cash_calendar(silver: DataFrame) -> DataFrame:
    """Every day from the first to the last parsed movement date, with reporting date parts."""
    bounds = silver.agg(F.min("data_movimento").alias("lo"), F.max("data_movimento").alias("hi"))
    days = day_spine(bounds, "lo", "hi", "data")
    parts = date_parts("data", weekday="full")
    return days.select(
        "data",
        parts["ano"].alias("ano"),
        parts["mes"].alias("mes"),
        parts["dia"].alias("dia"),
        parts["ano_mes"].alias("ano_mes"),
        parts["trimestre"].alias("trimestre"),
        parts["nome_mes"].alias("nome_mes"),
        parts["dia_semana"].alias("dia_semana"),
    )


def cleanse_required_ledger(raw: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Strict ledger: rows missing a required value after parsing are dropped; amounts lose their sign."""
    spec = ColumnSpec(
        dates=("data_movimento",),
        decimals=("valor",),
        slugs=("tipo_movimento", "tipo_referencia", "categoria"),
        slug_null_tokens=tuple(SLUG_NULL_TOKENS_FINANCE),
    )
    return required_clean(
        raw,
        spec,
        required=required or ["id_fluxo", "data_movimento", "valor", "tipo_movimento"],
        unsigned=["valor"],
        columns=["id_fluxo", "data_movimento", "tipo_movimento", "categoria", "valor", "tipo_referencia"],
    )


def movements_preview(movements: DataFrame, n: int = 20) -> DataFrame:
    """The latest n movements: date descending (NULL last), then id and amount descending.

    A top-n sort: each partition keeps its own n best rows and only those are merged.
    """
    return movements.orderBy(
        F.col("data").desc_nulls_last(), F.col("id_fluxo").desc(), F.col("valor").desc_nulls_last()
    ).limit(n)


def finance_contract_check(calendar: DataFrame, movements: DataFrame, statement: DataFrame) -> DataFrame:
    """Contract violations of the three finance products; no rows when all pass."""
    return (
        violations(calendar, CALENDAR_CONTRACT)
        .unionByName(violations(movements, MOVEMENTS_CONTRACT))
        .unionByName(violations(statement, STATEMENT_CONTRACT))
    )


def publish_checked_products(calendar: DataFrame, movements: DataFrame, statement: DataFrame, lake: Lake) -> DataFrame:
    """Check the three finance products and write each to gold only when no violation concerns it.

    Returns the violations (one row per failing product, check and column; none when all pass).
    """
    spark = calendar.sparkSession
    rows = []
    for df, contract in ((calendar, CALENDAR_CONTRACT), (movements, MOVEMENTS_CONTRACT), (statement, STATEMENT_CONTRACT)):
        result = gated_publish(df, contract, lake.path("gold", contract.product))
        rows += [(contract.product, check, column, int(quantity)) for check, column, quantity in result.failures]
    return spark.createDataFrame(rows, VIOLATION_SCHEMA)


@dataclass
class FinanceRun:
    results: list[PublishResult]
    statement_path: str
    statement: DataFrame


def cash_statement_refresh(raw: DataFrame, lake: Lake, run_ts: dt.datetime) -> FinanceRun:
    """Whole finance job: land, clean, build, check and publish; the statement reads this run's movements.

    Each gold table is written only after its contract passes; a failing table keeps its previous
    version and is reported, and the others still run.  The statement is published only from a movement
    table that passed in this run; the run's own statement is returned either way, with `publicado`.
    """
    spark = raw.sparkSession
    replace_table(raw, lake.path("bronze", "fin_cash_flow"))
    bronze = read_current(spark, lake.path("bronze", "fin_cash_flow"))
    replace_table(silver_cash_flow(bronze, run_ts), lake.path("silver", "fin_cash_flow"))
    silver = read_current(spark, lake.path("silver", "fin_cash_flow"))

    results = []
    for contract, build in ((CALENDAR_CONTRACT, dim_cash_calendar), (MOVEMENTS_CONTRACT, cash_movements)):
        try:
            results.append(gated_publish(build(silver), contract, lake.path("gold", contract.product)))
        except Exception as exc:  # one failed table must not hide the others
            log.exception("building %s failed", contract.product)
            results.append(PublishResult(contract.product, 0, False, error=str(exc)))
    movements_ok = next(r for r in results if r.product == MOVEMENTS_CONTRACT.product).published
    statement_path = lake.path("gold", STATEMENT_CONTRACT.product)
    statement = income_statement(cash_movements(silver))
    if movements_ok:
        statement = income_statement(read_current(spark, lake.path("gold", MOVEMENTS_CONTRACT.product)))
        results.append(gated_publish(statement, STATEMENT_CONTRACT, statement_path))
    else:
        results.append(PublishResult(STATEMENT_CONTRACT.product, 0, False, error="movements did not publish"))
    for r in results:
        log.info("%s: rows=%s published=%s failures=%s error=%s", r.product, r.rows, r.published, r.failures, r.error)
    return FinanceRun(results, statement_path, statement.withColumn("publicado", F.lit(results[-1].published)))


def contract_sla(statement: DataFrame, silver: DataFrame, now: dt.datetime) -> DataFrame:
    """Completeness of the statement's month and freshness of the silver ledger, as warnings.

    Completeness is the percentage of rows with a month (2 places, half up) against 100; freshness is
    the hours since the latest load against 24 (daily).  Failures warn and never block.
    """
    completeness = statement.agg(
        F.when(
            F.count(F.lit(1)) > 0,
            F.round(F.count("ano_mes").cast("decimal(20,0)") * 100 / F.count(F.lit(1)), 2),
        ).cast("double").alias("valor")
    ).select(
        F.lit("income_statement").alias("produto"),
        F.lit("completeness").alias("checagem"),
        F.lit("ano_mes").alias("coluna"),
        "valor",
        F.lit(100.0).alias("limite"),
        F.coalesce(F.col("valor") >= 100.0, F.lit(False)).alias("ok"),
    )
    hours = (F.lit(now).cast("timestamp").cast("double") - F.max("ingest_timestamp").cast("double")) / 3600.0
    freshness = silver.agg(hours.alias("valor")).select(
        F.lit("silver_cash_flow").alias("produto"),
        F.lit("freshness").alias("checagem"),
        F.lit("ingest_timestamp").alias("coluna"),
        "valor",
        F.lit(24.0).alias("limite"),
        F.coalesce(F.col("valor") <= 24.0, F.lit(False)).alias("ok"),
    )
    return completeness.unionByName(freshness)
