"""Marketing cleaning and products on small made-up rows (people, e-mails and phones are invented)."""

import datetime as dt

from brasa.plans import marketing

RUN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
CUSTOMER = "id_cliente bigint, nome string, email string, telefone string, cidade string, data_cadastro string, origem string"
LEAD = "id_lead bigint, id_cliente bigint, status string, etapa_funil string, data_entrada string, data_conversao string, fonte string, observacoes string"
INTER = "id_interacao bigint, id_lead bigint, id_campanha bigint, tipo string, canal string, data_hora string, descricao string"
CAMPAIGN = "id_campanha bigint, nome string, tipo string, objetivo string, data_inicio string, data_fim string, orcamento string, gasto_real string, status string"
AD = "id_anuncio bigint, id_campanha bigint, plataforma string, formato string, titulo string, link_destino string, impressoes string, cliques string, custo string"
EMAIL = "id_email bigint, id_campanha bigint, assunto string, template string, data_envio string, total_enviados string, total_abertos string, total_cliques string, descadastros string"


def test_silver_customer_rules(spark):
    rows = [
        (1, " Ana ", " ANA@X.TEST ", "(11) 91234-5678", "SP", "2024-01-02", "face"),
        (2, "Bia", "bia at x.test", "11912345678", "SP", "2024-01-02", "site"),
        (3, "Cid", "cid@x.test", "123", "SP", "2024-01-02", "site"),
        (4, "Duda", "duda@x.test", "11912345678", "SP", "2024-01-02", "999"),
        (5, "Eva", "eva@x.test", "11912345678", "SP", "31/02/2024", "site"),
        (6, "Fê", "fê@x.test", "11912345678", "SP", "2024-01-02", "site"),
        (7, "Gil", "gil@x.test", "11912345678", None, "2024-01-02", "site"),
        (8, "Hugo", "hugo@x.test", "1191234567x", "Rio", "02/01/2024", ""),
    ]
    out = {r.id_cliente: r for r in marketing.silver_customer(spark.createDataFrame(rows, CUSTOMER), RUN).collect()}
    assert set(out) == {1, 8}
    assert (out[1].nome, out[1].email, out[1].telefone, out[1].origem) == ("ana", "ana@x.test", "11912345678", "facebook")
    assert out[8].origem == "" and out[8].data_cadastro == dt.date(2024, 1, 2)


def test_silver_campaign_name_and_placeholders(spark):
    rows = [
        (1, "Dia das Mães - 2025 #5", "Digital", "Conversão", "2024-01-01", "2024-02-01", "R$ 1.000", "500,5", "Ativa"),
        (2, "X", "n/a", "y", "2024-01-01", "2024-02-01", "1", "1", "a"),
        (3, "X", "t", "y", "2024-01-01", "2024-02-01", "-1", "1", "a"),
    ]
    out = marketing.silver_campaign(spark.createDataFrame(rows, CAMPAIGN), RUN).collect()
    assert [(r.id_campanha, r.nome, r.objetivo, str(r.orcamento), str(r.gasto_real)) for r in out] == [
        (1, "dia_das_maes_2025_#5", "conversao", "1.00", "500.50")
    ]


def test_campaign_without_activity_has_zero_measures(spark):
    camp = marketing.silver_campaign(
        spark.createDataFrame([(1, "c", "t", "o", "2024-01-01", "2024-02-01", "100", "50", "a"), (2, "d", "t", "o", "2024-01-01", "2024-02-01", "100", "50", "a")], CAMPAIGN),
        RUN,
    )
    ads = marketing.silver_ad(spark.createDataFrame([(1, 1, "g", "f", "t", "l", "200", "10", "5,00"), (2, 1, "g", "f", "t", "l", "100", "muitos", "1")], AD), RUN)
    sends = marketing.silver_email_blast(spark.createDataFrame([(1, 1, "a", "b", "2024-01-01 10:00:00", "100", "40", "5", "x")], EMAIL), RUN)
    inter = marketing.silver_interaction(
        spark.createDataFrame([(1, 7, 1, "clique", "app", "2024-01-01 10:00:00", "d"), (2, 7, 1, "clique", "app", "2024-01-02 10:00:00", "d"), (3, 8, 1, "clique", "app", "2024-01-02 10:00:00", "d")], INTER),
        RUN,
    )
    out = {r.id_campanha: r for r in marketing.campaign_performance(camp, ads, sends, inter).collect()}
    one, two = out[1], out[2]
    assert (one.total_impressoes, one.total_cliques, one.custo_anuncios) == (300, 10, 6.0)
    assert (one.total_emails_enviados, one.total_emails_abertos, one.total_cliques_emails, one.total_emails_descadastrados) == (100, 40, 5, 0)
    assert (one.total_interacoes, one.leads_gerados, one.custo_por_lead) == (3, 2, 25.0)
    assert abs(one.ctr_porcentagem - 10 / 300 * 100) < 1e-12 and one.taxa_abertura_email == 40.0
    zeros = [two[c] for c in ("total_impressoes", "total_cliques", "custo_anuncios", "total_interacoes", "leads_gerados", "ctr_porcentagem", "taxa_abertura_email", "custo_por_lead")]
    assert zeros == [0, 0, 0.0, 0, 0, 0.0, 0.0, 0.0]


def test_funnel_attribution_and_rates(spark):
    leads = marketing.silver_lead(
        spark.createDataFrame(
            [
                (1, 10, "Convertido", "topo", "2024-01-01", "2024-01-05", "Google Ads", "n"),
                (2, 11, "perdido", "topo", "2024-01-01", "2024-01-05", "Google Ads", "n"),
                (3, 99, "novo", "topo", "2024-01-01", "2024-01-05", "site", "n"),
            ],
            LEAD,
        ),
        RUN,
    )
    customers = marketing.silver_customer(
        spark.createDataFrame([(10, "a", "a@x.test", "11912345678", "c", "2024-01-04", "site"), (11, "b", "b@x.test", "11912345678", "c", "2023-12-31", "site")], CUSTOMER),
        RUN,
    )
    inter = marketing.silver_interaction(
        spark.createDataFrame([(1, 1, 5, "clique", "app", "2024-01-03 10:00:00", "d"), (2, 1, 6, "clique", "app", "2024-01-02 10:00:00", "d"), (3, 2, 5, "clique", "app", "2024-01-02 10:00:00", "d")], INTER),
        RUN,
    )
    out = {(r.fonte_trafego, r.id_campanha): r for r in marketing.conversion_funnel(leads, customers, inter).collect()}
    assert set(out) == {("google_ads", 6), ("google_ads", 5), ("site", 0)}
    a = out[("google_ads", 6)]
    assert (a.total_leads, a.leads_convertidos, a.tempo_medio_conversao_dias, a.porcentagem_representacao_fonte, a.taxa_conversao_fonte_porcentagem) == (1, 1, 3.0, 33.33, 100.0)
    assert out[("google_ads", 5)].tempo_medio_conversao_dias == -1.0
    assert out[("site", 0)].tempo_medio_conversao_dias is None


def test_profile_one_row_per_customer(spark):
    customers = marketing.silver_customer(spark.createDataFrame([(10, "a", "a@x.test", "11912345678", "c", "2024-01-04", "site"), (11, "b", "b@x.test", "11912345678", "c", "2024-01-04", "site")], CUSTOMER), RUN)
    leads = marketing.silver_lead(
        spark.createDataFrame([(1, 10, "novo", "t", "2024-01-02", "2024-01-05", "Google", "n"), (2, 10, "novo", "t", "2024-01-01", "2024-01-05", "Site", "n")], LEAD), RUN
    )
    inter = marketing.silver_interaction(spark.createDataFrame([(1, 1, 5, "c", "app", "2024-01-03 10:00:00", "d"), (2, 2, 5, "c", "app", "2024-01-03 10:00:00", "d"), (3, 2, 5, "c", "app", "2024-01-04 10:00:00", "d")], INTER), RUN)
    out = {r.id_cliente: (r.fonte, r.total_interacoes) for r in marketing.customer_profile(customers, leads, inter).collect()}
    assert out == {10: ("site", 3), 11: ("Não Informada", 0)}


def test_role_masked_view(spark):
    customers = spark.createDataFrame([(1, "alex@x.test"), (2, "al@x.test"), (3, None)], "id_cliente bigint, email string")
    masked = {r.id_cliente: r.email for r in marketing.role_masked_view(customers, False).collect()}
    assert masked == {1: "al****@x.test", 2: "****@x.test", 3: None}
    assert {r.email for r in marketing.role_masked_view(customers, True).collect()} == {"alex@x.test", "al@x.test", None}


def test_key_deduplicated_tables_combine_with_except_all(spark, data_root):
    import os

    from brasa import entrypoints

    source = os.path.join(data_root, "sf0.001")
    left = entrypoints.silver_interaction(spark, source).drop("ingest_timestamp")
    right = entrypoints.silver_interaction(spark, source).drop("ingest_timestamp")
    assert left.exceptAll(right).count() == 0


def test_email_mask_sql_function(spark):
    marketing.register_email_mask(spark)
    rows = spark.sql(
        "SELECT email_mask('alex@x.test', false) AS a, email_mask('al@x.test', false) AS b, "
        "email_mask('alex@x.test', true) AS c, email_mask(CAST(NULL AS STRING), false) AS d"
    ).first()
    assert tuple(rows) == ("al****@x.test", "****@x.test", "alex@x.test", None)
