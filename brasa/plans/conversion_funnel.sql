-- Daily lead funnel by traffic source and attributed campaign over the strictly cleaned tables.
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
)
SELECT
    data_referencia,
    fonte_trafego,
    id_campanha,
    total_leads,
    leads_perdidos,
    leads_convertidos,
    CASE WHEN casados = 0 THEN NULL
         ELSE sign(dias_soma) * ((2 * abs(dias_soma) * 10 + casados) // (2 * casados)) / 10.0
    END AS tempo_medio_conversao_dias,
    ((2 * CAST(total_leads AS HUGEINT) * 10000 + total_dia) // (2 * total_dia)) / 100.0 AS porcentagem_representacao_fonte,
    ((2 * CAST(leads_convertidos AS HUGEINT) * 10000 + total_leads) // (2 * total_leads)) / 100.0 AS taxa_conversao_fonte_porcentagem
FROM with_day
