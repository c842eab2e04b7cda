"""Marketing: strict silver cleaning of the CRM tables and the campaign, funnel and customer products.

Strict cleaning drops a row on any problem (see `brasa.operators.cleanse.strict_clean`).  The products
reduce every child table to the parent's key before joining (aggregate-then-join), so measures never
multiply, and each reduction is a partial aggregate that combines map-side; a campaign that draws a
large share of the interactions is pre-aggregated before any shuffle.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions.documents import mask_email_hidden, mask_email_hidden_sql
from brasa.functions.parse import COMMERCE_DATE_FORMATS, parse_date, parse_signed_count
from brasa.functions.ratios import round_half_up
from brasa.functions.text import replace_literal, slugify
from brasa.operators.cleanse import ColumnSpec, dedup_exact, strict_clean
from brasa.operators.contracts import Contract, PublishResult, gated_publish
from brasa.operators.relational import first_by
from brasa.sources.lake import Lake, read_current, replace_table

log = logging.getLogger(__name__)

EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$"
# Acquisition-channel synonyms mapped to their canonical value; '999' is a placeholder that drops the row.
ORIGIN_SYNONYMS = {"face": "facebook", "insta": "instagram"}
ORIGIN_PLACEHOLDER = "999"
# Interaction type and channel synonyms (matched on the slug).
INTERACTION_TYPE_SYNONYMS = {"reserva_feita": "reserva"}
INTERACTION_CHANNEL_SYNONYMS = {"presencial_mesmo": "presencial"}
NO_SOURCE = "Não Informado"
NO_PROFILE_SOURCE = "Não Informada"
NO_CAMPAIGN = 0


def _remap(value: F.Column, mapping: dict[str, str]) -> F.Column:
    """Synonyms of an already parsed value mapped to their canonical form; others stay."""
    out = value
    for old, new in mapping.items():
        out = F.when(value == old, F.lit(new)).otherwise(out)
    return out


def _lower_trim(name: str) -> F.Column:
    return F.lower(F.trim(F.col(name)))


def silver_customer(raw: DataFrame, run_ts: dt.datetime, columns: list[str] | None = None) -> DataFrame:
    """Customers with a real registration date, a valid e-mail and phone, and a canonical channel."""
    spec = ColumnSpec(
        dates=("data_cadastro",),
        overrides={
            "nome": _lower_trim("nome"),
            "cidade": _lower_trim("cidade"),
            "origem": _remap(_lower_trim("origem"), ORIGIN_SYNONYMS),
            "email": _lower_trim("email"),
            "telefone": F.regexp_replace("telefone", r"[()\s-]", ""),
        },
    )
    checks = {
        "email": F.col("email").rlike(EMAIL_PATTERN),
        "telefone": F.length("telefone").between(10, 11),
        "origem": F.col("origem") != ORIGIN_PLACEHOLDER,
    }
    return strict_clean(raw, spec, run_ts, checks, columns=columns)


def silver_lead(raw: DataFrame, run_ts: dt.datetime, columns: list[str] | None = None) -> DataFrame:
    """Leads with parsed entry and conversion dates and slugged status, stage and source.

    Products that read a few columns name them in `columns`.
    """
    spec = ColumnSpec(dates=("data_entrada", "data_conversao"), slugs=("status", "etapa_funil", "fonte"))
    return strict_clean(raw, spec, run_ts, columns=columns)


def silver_interaction_spec() -> tuple[ColumnSpec, dict]:
    """Parsing of interactions, shared by the batch job and the stream."""
    spec = ColumnSpec(
        timestamps=("data_hora",),
        slugs=("tipo", "canal"),
        copy_key=("id_interacao",),
        overrides={
            "tipo": _remap(slugify("tipo"), INTERACTION_TYPE_SYNONYMS),
            "canal": _remap(slugify("canal"), INTERACTION_CHANNEL_SYNONYMS),
        },
    )
    return spec, {}


def silver_interaction(raw: DataFrame, run_ts: dt.datetime, columns: list[str] | None = None) -> DataFrame:
    """Interactions with a parsed event time and slugged type and channel, synonyms merged."""
    spec, checks = silver_interaction_spec()
    return strict_clean(raw, spec, run_ts, checks, columns=columns)


def silver_campaign(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Campaigns with ' -' removed from the name, parsed dates and money, slugged text."""
    named = raw.withColumn("nome", replace_literal("nome", " -", ""))
    spec = ColumnSpec(
        dates=("data_inicio", "data_fim"),
        decimals=("orcamento", "gasto_real"),
        slugs=("nome", "tipo", "objetivo", "status"),
        copy_key=("id_campanha",),
    )
    return strict_clean(named, spec, run_ts)


def silver_ad(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Ads with slugged platform, format and title, parsed impressions and cost."""
    spec = ColumnSpec(
        ints=("impressoes",), decimals=("custo",), slugs=("plataforma", "formato", "titulo"), copy_key=("id_anuncio",)
    )
    return strict_clean(raw, spec, run_ts)


def silver_email_blast(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """E-mail sends with slugged subject and template, parsed send time and sent count."""
    spec = ColumnSpec(
        timestamps=("data_envio",), ints=("total_enviados",), slugs=("assunto", "template"), copy_key=("id_email",)
    )
    return strict_clean(raw, spec, run_ts)


def campaign_performance(campaign: DataFrame, ad: DataFrame, email: DataFrame, interaction: DataFrame) -> DataFrame:
    """Per silver campaign row: ad, e-mail and interaction totals, distinct leads and three ratios.

    Text counts add only when they read as an optional '-' then digits.  Ratios are 0.0 unless the
    denominator is positive.
    """
    ads = ad.groupBy("id_campanha").agg(
        F.sum("impressoes").cast("bigint").alias("total_impressoes"),
        F.sum(parse_signed_count("cliques")).alias("total_cliques"),
        F.sum("custo").alias("custo_anuncios"),
    )
    sends = email.groupBy("id_campanha").agg(
        F.sum("total_enviados").cast("bigint").alias("total_emails_enviados"),
        F.sum(parse_signed_count("total_abertos")).alias("total_emails_abertos"),
        F.sum(parse_signed_count("total_cliques")).alias("total_cliques_emails"),
        F.sum(parse_signed_count("descadastros")).alias("total_emails_descadastrados"),
    )
    per_lead = interaction.groupBy("id_campanha", "id_lead").agg(F.count(F.lit(1)).alias("n"))
    touches = per_lead.groupBy("id_campanha").agg(
        F.sum("n").alias("total_interacoes"), F.count("id_lead").alias("leads_gerados")
    )
    joined = campaign.join(ads, "id_campanha", "left").join(sends, "id_campanha", "left").join(
        touches, "id_campanha", "left"
    )

    def zero(name: str, kind: str = "bigint") -> F.Column:
        return F.coalesce(F.col(name).cast(kind), F.lit(0).cast(kind)).alias(name)

    def ratio(num: str, den: str, scale: float = 1.0) -> F.Column:
        n, d = F.col(num).cast("double"), F.col(den).cast("double")
        return F.when(d > 0, n / d * scale).otherwise(F.lit(0.0))

    measures = joined.select(
        "id_campanha",
        "nome",
        "tipo",
        "objetivo",
        F.col("orcamento").cast("double").alias("orcamento"),
        F.col("gasto_real").cast("double").alias("gasto_real"),
        "status",
        "ingest_timestamp",
        "data_inicio",
        "data_fim",
        zero("total_impressoes"),
        zero("total_cliques"),
        zero("custo_anuncios", "double"),
        zero("total_emails_enviados"),
        zero("total_emails_abertos"),
        zero("total_cliques_emails"),
        zero("total_emails_descadastrados"),
        zero("total_interacoes"),
        zero("leads_gerados"),
    )
    return measures.select(
        "*",
        ratio("total_cliques", "total_impressoes", 100.0).alias("ctr_porcentagem"),
        ratio("total_emails_abertos", "total_emails_enviados", 100.0).alias("taxa_abertura_email"),
        ratio("gasto_real", "leads_gerados").alias("custo_por_lead"),
    )


def campaign_attribution(interaction: DataFrame) -> DataFrame:
    """Each lead's campaign: that of its earliest interaction with a campaign, by (time, id)."""
    with_campaign = interaction.filter(F.col("id_campanha").isNotNull())
    return first_by(with_campaign, ["id_lead"], ["data_hora", "id_interacao"], "id_campanha")


def conversion_funnel(lead: DataFrame, customer: DataFrame, interaction: DataFrame) -> DataFrame:
    """Daily funnel by traffic source and attributed campaign."""
    attribution = campaign_attribution(interaction)
    registered = customer.select("id_cliente", F.col("data_cadastro").alias("__registered"))
    rows = (
        lead.join(attribution, "id_lead", "left")
        .join(registered, "id_cliente", "left")
        .select(
            F.col("data_entrada").alias("data_referencia"),
            F.coalesce("fonte", F.lit(NO_SOURCE)).alias("fonte_trafego"),
            F.coalesce("id_campanha", F.lit(NO_CAMPAIGN).cast("bigint")).alias("id_campanha"),
            "status",
            F.datediff("__registered", "data_entrada").alias("__days"),
        )
    )
    grouped = rows.groupBy("data_referencia", "fonte_trafego", "id_campanha").agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.count_if(F.col("status") == "perdido").alias("leads_perdidos"),
        F.count_if(F.col("status") == "convertido").alias("leads_convertidos"),
        F.sum("__days").alias("__days_sum"),
        F.count("__days").alias("__matched"),
    )
    day_total = "sum(total_leads) OVER (PARTITION BY data_referencia)"
    return grouped.select(
        "data_referencia",
        "fonte_trafego",
        "id_campanha",
        "total_leads",
        "leads_perdidos",
        "leads_convertidos",
        round_half_up("__days_sum", "__matched", 1).alias("tempo_medio_conversao_dias"),
        round_half_up("total_leads * 100", day_total, 2).alias("porcentagem_representacao_fonte"),
        round_half_up("leads_convertidos * 100", "total_leads", 2).alias("taxa_conversao_fonte_porcentagem"),
    )


def customer_profile(customer: DataFrame, lead: DataFrame, interaction: DataFrame) -> DataFrame:
    """One row per silver customer row: source of the first lead and interactions reached through leads."""
    first_source = first_by(lead, ["id_cliente"], ["data_entrada", "id_lead"], "fonte")
    per_lead = interaction.groupBy("id_lead").agg(F.count(F.lit(1)).alias("n"))
    reached = (
        lead.select("id_lead", "id_cliente")
        .join(per_lead, "id_lead")
        .groupBy("id_cliente")
        .agg(F.sum("n").alias("total_interacoes"))
    )
    return (
        customer.join(first_source, "id_cliente", "left")
        .join(reached, "id_cliente", "left")
        .select(
            "id_cliente",
            "nome",
            "email",
            "telefone",
            "cidade",
            "origem",
            "ingest_timestamp",
            "data_cadastro",
            F.coalesce("fonte", F.lit(NO_PROFILE_SOURCE)).alias("fonte"),
            F.coalesce("total_interacoes", F.lit(0).cast("bigint")).alias("total_interacoes"),
        )
    )


def role_masked_view(customer: DataFrame, privileged: bool) -> DataFrame:
    """Customer e-mails as a reader sees them: whole when privileged, masked otherwise.

    The mask is presentation, not access control: whoever can read the base files sees the addresses.
    """
    email = F.col("email") if privileged else mask_email_hidden("email")
    return customer.select("id_cliente", email.alias("email"))


def register_email_mask(spark, name: str = "email_mask") -> None:
    """Register a session SQL function `name(email, privileged)` with the same masking as the view.

    It is a SQL function, so Spark inlines its body into each query; no Python runs per row.
    """
    body = mask_email_hidden_sql("email")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(email STRING, privileged BOOLEAN) RETURNS STRING "
        f"RETURN CASE WHEN privileged THEN email ELSE {body} END"
    )


def approx_leads_per_campaign(interaction: DataFrame, precision: int = 12) -> DataFrame:
    """Per campaign and month: exact interaction count and a sketched count of distinct leads.

    The sketch has 2**precision registers: nearly exact for small groups, within about 2% for large ones.
    """
    return interaction.groupBy("id_campanha", F.date_format("data_hora", "yyyy-MM").alias("ano_mes")).agg(
        F.count(F.lit(1)).alias("interacoes"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id_lead", precision)), F.lit(0)).cast("bigint").alias("leads_aprox"),
    )


def _violating(df: DataFrame, table: str, rule: str, ok: F.Column) -> DataFrame:
    """Rows where a comparison is false (NULL passes, as in SQL)."""
    return df.agg(F.count_if(~ok).cast("bigint").alias("quantidade")).select(
        F.lit(table).alias("tabela"), F.lit(rule).alias("regra"), "quantidade"
    )


def _shared_values(df: DataFrame, value: F.Column, id_col: str, table: str, rule: str) -> DataFrame:
    """Non-null values held by more than one distinct id (two-level aggregate, skew-safe)."""
    pairs = df.select(value.alias("__v"), F.col(id_col).alias("__id")).where(F.col("__v").isNotNull()).distinct()
    shared = pairs.groupBy("__v").agg(F.count(F.lit(1)).alias("ids")).filter(F.col("ids") > 1)
    return shared.agg(F.count(F.lit(1)).cast("bigint").alias("quantidade")).select(
        F.lit(table).alias("tabela"), F.lit(rule).alias("regra"), "quantidade"
    )


def constraint_audit(ad: DataFrame, email: DataFrame, campaign: DataFrame, customer: DataFrame, employee: DataFrame) -> DataFrame:
    """Rows breaking source-system rules that no cleaning step rechecks; one row per rule."""
    # Copies share their id in these three tables; uniqueness rules count distinct (value, id) pairs,
    # which repeats do not change, so customers and employees need no de-duplication.
    ad, email, campaign = dedup_exact(ad, ("id_anuncio",)), dedup_exact(email, ("id_email",)), dedup_exact(campaign, ("id_campanha",))
    n = parse_signed_count
    start = parse_date("data_inicio", COMMERCE_DATE_FORMATS)
    end = parse_date("data_fim", COMMERCE_DATE_FORMATS)
    parts = [
        _violating(ad, "crm_ad", "cliques<=impressoes", n("cliques") <= n("impressoes")),
        _violating(email, "crm_email_send", "cliques<=abertos", n("total_cliques") <= n("total_abertos")),
        _violating(email, "crm_email_send", "abertos<=enviados", n("total_abertos") <= n("total_enviados")),
        _violating(email, "crm_email_send", "descadastros<=enviados", n("descadastros") <= n("total_enviados")),
        _violating(campaign, "crm_campaign", "fim>=inicio", end >= start),
        _shared_values(customer, F.lower(F.trim("email")), "id_cliente", "crm_customer", "email_unico"),
        _shared_values(employee, F.regexp_replace("cpf", "[^0-9]", ""), "id", "hr_employee", "cpf_unico"),
        _shared_values(employee, F.trim("matricula"), "id", "hr_employee", "matricula_unica"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ the whole job

# In the CRM, interactions, campaigns, ads and e-mail sends that share their id are exact copies
# (repeated deliveries), so those tables are de-duplicated by id.

MARKETING_SOURCES = {
    "crm_customer": silver_customer,
    "crm_lead": silver_lead,
    "crm_interaction": silver_interaction,
    "crm_campaign": silver_campaign,
    "crm_ad": silver_ad,
    "crm_email_send": silver_email_blast,
}

_PERFORMANCE_COLUMNS = (
    ("id_campanha", "bigint"), ("nome", "string"), ("tipo", "string"), ("objetivo", "string"),
    ("orcamento", "double"), ("gasto_real", "double"), ("status", "string"), ("ingest_timestamp", "timestamp"),
    ("data_inicio", "date"), ("data_fim", "date"), ("total_impressoes", "bigint"), ("total_cliques", "bigint"),
    ("custo_anuncios", "double"), ("total_emails_enviados", "bigint"), ("total_emails_abertos", "bigint"),
    ("total_cliques_emails", "bigint"), ("total_emails_descadastrados", "bigint"), ("total_interacoes", "bigint"),
    ("leads_gerados", "bigint"), ("ctr_porcentagem", "double"), ("taxa_abertura_email", "double"),
    ("custo_por_lead", "double"),
)
PERFORMANCE_CONTRACT = Contract(
    "campaign_performance",
    _PERFORMANCE_COLUMNS,
    key=("id_campanha",),
    non_negative=tuple(c for c, _ in _PERFORMANCE_COLUMNS if c.startswith("total_")),
)
FUNNEL_CONTRACT = Contract(
    "conversion_funnel",
    (
        ("data_referencia", "date"), ("fonte_trafego", "string"), ("id_campanha", "bigint"),
        ("total_leads", "bigint"), ("leads_perdidos", "bigint"), ("leads_convertidos", "bigint"),
        ("tempo_medio_conversao_dias", "double"), ("porcentagem_representacao_fonte", "double"),
        ("taxa_conversao_fonte_porcentagem", "double"),
    ),
    key=("data_referencia", "fonte_trafego", "id_campanha"),
    non_negative=("total_leads",),
)
PROFILE_CONTRACT = Contract(
    "customer_profile",
    (
        ("id_cliente", "bigint"), ("nome", "string"), ("email", "string"), ("telefone", "string"),
        ("cidade", "string"), ("origem", "string"), ("ingest_timestamp", "timestamp"), ("data_cadastro", "date"),
        ("fonte", "string"), ("total_interacoes", "bigint"),
    ),
    key=("id_cliente",),
    non_negative=("total_interacoes",),
)


def marketing_refresh(raw: dict[str, DataFrame], lake: Lake, run_ts: dt.datetime) -> list[PublishResult]:
    """Land six raw tables, write six silver tables, build the three products from that silver and
    publish each only when its contract passes."""
    spark = next(iter(raw.values())).sparkSession
    silver = {}
    for name, clean in MARKETING_SOURCES.items():
        replace_table(raw[name], lake.path("bronze", name))
        bronze = read_current(spark, lake.path("bronze", name))
        replace_table(clean(bronze, run_ts), lake.path("silver", name))
        silver[name] = read_current(spark, lake.path("silver", name))
    builds = (
        (PERFORMANCE_CONTRACT, lambda: campaign_performance(
            silver["crm_campaign"], silver["crm_ad"], silver["crm_email_send"], silver["crm_interaction"])),
        (FUNNEL_CONTRACT, lambda: conversion_funnel(
            silver["crm_lead"], silver["crm_customer"], silver["crm_interaction"])),
        (PROFILE_CONTRACT, lambda: customer_profile(
            silver["crm_customer"], silver["crm_lead"], silver["crm_interaction"])),
    )
    results = []
    for contract, build in builds:
        try:
            results.append(gated_publish(build(), contract, lake.path("gold", contract.product)))
        except Exception as exc:  # one failed product must not hide the others
            log.exception("building %s failed", contract.product)
            results.append(PublishResult(contract.product, 0, False, error=str(exc)))
    return results


# ------------------------------------------------------------------ posts and segments

SEGMENT_PREFIX = "segmento:_"


def silver_social_post(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Social posts with slugged platform, content type and description, parsed counts and time."""
    spec = ColumnSpec(
        timestamps=("data_publicacao",),
        ints=("curtidas", "comentarios", "compartilhamentos", "alcance"),
        slugs=("plataforma", "tipo_conteudo", "descricao"),
    )
    return strict_clean(raw, spec, run_ts)


def silver_segment(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Segments with slugged name, description and criterion; '/' becomes '_' and the 'Segmento: '
    prefix is removed from the name (matched on the slug)."""
    name = F.regexp_replace(F.replace(slugify("nome"), F.lit("/"), F.lit("_")), "^" + SEGMENT_PREFIX, "")
    spec = ColumnSpec(slugs=("nome", "descricao", "criterio"), overrides={"nome": name})
    return strict_clean(raw, spec, run_ts)


def silver_customer_segment(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Customer-segment memberships with a parsed inclusion date."""
    return strict_clean(raw, ColumnSpec(dates=("data_inclusao",)), run_ts)
