-- Rows per marketing product and whether it passes its contract and is published.
WITH lead_raw AS (
    SELECT DISTINCT * FROM crm_lead
), lead_parsed AS (
    SELECT id_lead, id_cliente, replace(translate(trim(lower(status)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS status, replace(translate(trim(lower(etapa_funil)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS etapa_funil,
           COALESCE(CASE WHEN regexp_full_match(data_entrada, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_entrada, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(data_entrada, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(data_entrada, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(data_entrada, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(data_entrada, '%d/%m/%Y') AS DATE) END) AS data_entrada, COALESCE(CASE WHEN regexp_full_match(data_conversao, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_conversao, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(data_conversao, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(data_conversao, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(data_conversao, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(data_conversao, '%d/%m/%Y') AS DATE) END) AS data_conversao, replace(translate(trim(lower(fonte)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS fonte
    FROM lead_raw
    WHERE id_lead IS NOT NULL AND id_cliente IS NOT NULL AND status IS NOT NULL AND etapa_funil IS NOT NULL
      AND data_entrada IS NOT NULL AND data_conversao IS NOT NULL AND fonte IS NOT NULL AND observacoes IS NOT NULL
), leads AS (
    SELECT * FROM lead_parsed
    WHERE data_entrada IS NOT NULL AND data_conversao IS NOT NULL
      AND status NOT IN ('n/a', 'na', '--', '???') AND etapa_funil NOT IN ('n/a', 'na', '--', '???') AND fonte NOT IN ('n/a', 'na', '--', '???')
), customer_raw AS (
    SELECT DISTINCT * FROM crm_customer
), customer_parsed AS (
    SELECT id_cliente, lower(trim(email)) AS email, regexp_replace(telefone, '[()\s-]', '', 'g') AS telefone,
           COALESCE(CASE WHEN regexp_full_match(data_cadastro, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_cadastro, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(data_cadastro, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(data_cadastro, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(data_cadastro, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(data_cadastro, '%d/%m/%Y') AS DATE) END) AS data_cadastro, lower(trim(origem)) AS origem
    FROM customer_raw
    WHERE id_cliente IS NOT NULL AND nome IS NOT NULL AND email IS NOT NULL AND telefone IS NOT NULL
      AND cidade IS NOT NULL AND data_cadastro IS NOT NULL AND origem IS NOT NULL
), customers AS (
    SELECT id_cliente, data_cadastro FROM customer_parsed
    WHERE data_cadastro IS NOT NULL
      AND regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
      AND length(telefone) BETWEEN 10 AND 11
      AND origem <> '999'
), interaction_raw AS (
    SELECT DISTINCT * FROM crm_interaction
), interaction_parsed AS (
    SELECT id_interacao, id_lead, id_campanha, replace(translate(trim(lower(tipo)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS tipo, replace(translate(trim(lower(canal)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS canal, COALESCE(CASE WHEN regexp_full_match(trim(data_hora), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(data_hora), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(data_hora), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(data_hora), '%d/%m/%Y %H:%M:%S') END, CASE WHEN regexp_full_match(trim(data_hora), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(trim(data_hora), '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(trim(data_hora), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(trim(data_hora), '%Y-%m-%d %H:%M:%S.%g') END) AS data_hora
    FROM interaction_raw
    WHERE id_interacao IS NOT NULL AND id_lead IS NOT NULL AND id_campanha IS NOT NULL AND tipo IS NOT NULL
      AND canal IS NOT NULL AND data_hora IS NOT NULL AND descricao IS NOT NULL
), interactions AS (
    SELECT * FROM interaction_parsed
    WHERE data_hora IS NOT NULL AND tipo NOT IN ('n/a', 'na', '--', '???') AND canal NOT IN ('n/a', 'na', '--', '???')
), ranked AS (
    SELECT id_lead, id_campanha,
           row_number() OVER (PARTITION BY id_lead ORDER BY data_hora, id_interacao, id_campanha) AS rn
    FROM interactions
    WHERE id_campanha IS NOT NULL
), attribution AS (
    SELECT id_lead, id_campanha FROM ranked WHERE rn = 1
), paired AS (
    SELECT
        l.data_entrada AS data_referencia,
        COALESCE(l.fonte, 'Não Informado') AS fonte_trafego,
        COALESCE(a.id_campanha, 0) AS id_campanha,
        l.status,
        datediff('day', l.data_entrada, c.data_cadastro) AS dias
    FROM leads l
    LEFT JOIN attribution a ON a.id_lead = l.id_lead
    LEFT JOIN customers c ON c.id_cliente = l.id_cliente
), grouped AS (
    SELECT
        data_referencia, fonte_trafego, id_campanha,
        COUNT(*) AS total_leads,
        COUNT(*) FILTER (WHERE status = 'perdido') AS leads_perdidos,
        COUNT(*) FILTER (WHERE status = 'convertido') AS leads_convertidos,
        CAST(SUM(dias) AS HUGEINT) AS dias_soma,
        COUNT(dias) AS casados
    FROM paired
    GROUP BY data_referencia, fonte_trafego, id_campanha
), with_day AS (
    SELECT *, SUM(total_leads) OVER (PARTITION BY data_referencia) AS total_dia FROM grouped
), funnel AS (
    SELECT data_referencia, fonte_trafego, id_campanha, total_leads FROM with_day
), campaign_raw AS (
    SELECT * FROM crm_campaign QUALIFY row_number() OVER (PARTITION BY id_campanha) = 1
), campaign_parsed AS (
    SELECT id_campanha, replace(translate(trim(lower(replace(nome, ' -', ''))), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS nome, replace(translate(trim(lower(tipo)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS tipo, replace(translate(trim(lower(objetivo)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS objetivo,
           COALESCE(CASE WHEN regexp_full_match(data_inicio, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_inicio, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(data_inicio, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(data_inicio, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(data_inicio, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(data_inicio, '%d/%m/%Y') AS DATE) END) AS data_inicio, COALESCE(CASE WHEN regexp_full_match(data_fim, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_fim, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(data_fim, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(data_fim, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(data_fim, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(data_fim, '%d/%m/%Y') AS DATE) END) AS data_fim,
           TRY_CAST(replace(regexp_replace(orcamento, '[^0-9,.-]', '', 'g'), ',', '.') AS DECIMAL(18, 2)) AS orcamento, TRY_CAST(replace(regexp_replace(gasto_real, '[^0-9,.-]', '', 'g'), ',', '.') AS DECIMAL(18, 2)) AS gasto_real, replace(translate(trim(lower(status)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS status
    FROM campaign_raw
    WHERE id_campanha IS NOT NULL AND nome IS NOT NULL AND tipo IS NOT NULL AND objetivo IS NOT NULL AND data_inicio IS NOT NULL
      AND data_fim IS NOT NULL AND orcamento IS NOT NULL AND gasto_real IS NOT NULL AND status IS NOT NULL
), campaigns AS (
    SELECT * FROM campaign_parsed
    WHERE data_inicio IS NOT NULL AND data_fim IS NOT NULL AND orcamento >= 0 AND gasto_real >= 0
      AND nome NOT IN ('n/a', 'na', '--', '???') AND tipo NOT IN ('n/a', 'na', '--', '???') AND objetivo NOT IN ('n/a', 'na', '--', '???') AND status NOT IN ('n/a', 'na', '--', '???')
), ad_raw AS (
    SELECT * FROM crm_ad QUALIFY row_number() OVER (PARTITION BY id_anuncio) = 1
), ads AS (
    SELECT id_campanha, TRY_CAST(regexp_replace(impressoes, '[^0-9-]', '', 'g') AS INTEGER) AS impressoes, cliques FROM ad_raw
    WHERE id_anuncio IS NOT NULL AND id_campanha IS NOT NULL AND plataforma IS NOT NULL AND formato IS NOT NULL AND titulo IS NOT NULL
      AND link_destino IS NOT NULL AND impressoes IS NOT NULL AND cliques IS NOT NULL AND custo IS NOT NULL
      AND TRY_CAST(regexp_replace(impressoes, '[^0-9-]', '', 'g') AS INTEGER) >= 0 AND TRY_CAST(replace(regexp_replace(custo, '[^0-9,.-]', '', 'g'), ',', '.') AS DECIMAL(18, 2)) >= 0
      AND replace(translate(trim(lower(plataforma)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') NOT IN ('n/a', 'na', '--', '???') AND replace(translate(trim(lower(formato)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') NOT IN ('n/a', 'na', '--', '???') AND replace(translate(trim(lower(titulo)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') NOT IN ('n/a', 'na', '--', '???')
), email_raw AS (
    SELECT * FROM crm_email_send QUALIFY row_number() OVER (PARTITION BY id_email) = 1
), emails AS (
    SELECT id_campanha, TRY_CAST(regexp_replace(total_enviados, '[^0-9-]', '', 'g') AS INTEGER) AS enviados, total_abertos, total_cliques, descadastros FROM email_raw
    WHERE id_email IS NOT NULL AND id_campanha IS NOT NULL AND assunto IS NOT NULL AND template IS NOT NULL AND data_envio IS NOT NULL
      AND total_enviados IS NOT NULL AND total_abertos IS NOT NULL AND total_cliques IS NOT NULL AND descadastros IS NOT NULL
      AND COALESCE(CASE WHEN regexp_full_match(trim(data_envio), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(data_envio), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(data_envio), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(data_envio), '%d/%m/%Y %H:%M:%S') END, CASE WHEN regexp_full_match(trim(data_envio), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(trim(data_envio), '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(trim(data_envio), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(trim(data_envio), '%Y-%m-%d %H:%M:%S.%g') END) IS NOT NULL AND TRY_CAST(regexp_replace(total_enviados, '[^0-9-]', '', 'g') AS INTEGER) >= 0
      AND replace(translate(trim(lower(assunto)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') NOT IN ('n/a', 'na', '--', '???') AND replace(translate(trim(lower(template)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') NOT IN ('n/a', 'na', '--', '???')
), ad_totals AS (
    SELECT id_campanha, SUM(impressoes) AS ti, SUM(CASE WHEN regexp_full_match(cliques, '-?[0-9]+') THEN TRY_CAST(cliques AS BIGINT) END) AS tc FROM ads GROUP BY id_campanha
), email_totals AS (
    SELECT id_campanha, SUM(enviados) AS te, SUM(CASE WHEN regexp_full_match(total_abertos, '-?[0-9]+') THEN TRY_CAST(total_abertos AS BIGINT) END) AS ta, SUM(CASE WHEN regexp_full_match(total_cliques, '-?[0-9]+') THEN TRY_CAST(total_cliques AS BIGINT) END) AS tce,
           SUM(CASE WHEN regexp_full_match(descadastros, '-?[0-9]+') THEN TRY_CAST(descadastros AS BIGINT) END) AS td
    FROM emails GROUP BY id_campanha
), touch_totals AS (
    SELECT id_campanha, COUNT(*) AS tin FROM interactions GROUP BY id_campanha
), performance AS (
    SELECT c.id_campanha,
           coalesce(a.ti, 0) AS ti, coalesce(a.tc, 0) AS tc, coalesce(e.te, 0) AS te, coalesce(e.ta, 0) AS ta,
           coalesce(e.tce, 0) AS tce, coalesce(e.td, 0) AS td, coalesce(t.tin, 0) AS tin
    FROM campaigns c
    LEFT JOIN ad_totals a ON a.id_campanha = c.id_campanha
    LEFT JOIN email_totals e ON e.id_campanha = c.id_campanha
    LEFT JOIN touch_totals t ON t.id_campanha = c.id_campanha
), profile AS (
    SELECT c.id_cliente FROM customers c
)
SELECT 'campaign_performance' AS produto, COUNT(*) AS linhas,
       COUNT(*) > 0 AND COUNT(*) FILTER (WHERE id_campanha IS NULL) = 0
       AND COUNT(*) FILTER (WHERE ti < 0 OR tc < 0 OR te < 0 OR ta < 0 OR tce < 0 OR td < 0 OR tin < 0) = 0 AS publicado
FROM performance
UNION ALL
SELECT 'conversion_funnel', COUNT(*),
       COUNT(*) > 0 AND COUNT(*) FILTER (WHERE data_referencia IS NULL OR fonte_trafego IS NULL OR id_campanha IS NULL) = 0
       AND COUNT(*) FILTER (WHERE total_leads < 0) = 0
FROM funnel
UNION ALL
SELECT 'customer_profile', COUNT(*), COUNT(*) > 0 AND COUNT(*) FILTER (WHERE id_cliente IS NULL) = 0
FROM profile
