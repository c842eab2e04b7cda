-- Rows breaking source-system rules (comparisons with NULL pass) and values shared by several ids.
WITH ad AS (SELECT DISTINCT * FROM crm_ad),
em AS (SELECT DISTINCT * FROM crm_email_send),
camp AS (SELECT DISTINCT * FROM crm_campaign),
cust AS (SELECT DISTINCT * FROM crm_customer),
emp AS (SELECT DISTINCT * FROM hr_employee),
emails AS (SELECT DISTINCT lower(trim(email)) AS v, id_cliente AS i FROM cust WHERE email IS NOT NULL),
cpfs AS (SELECT DISTINCT regexp_replace(cpf, '[^0-9]', '', 'g') AS v, id AS i FROM emp WHERE cpf IS NOT NULL),
badges AS (SELECT DISTINCT trim(matricula) AS v, id AS i FROM emp WHERE matricula IS NOT NULL)
SELECT 'crm_ad' AS tabela, 'cliques<=impressoes' AS regra, COUNT(*) FILTER (WHERE NOT (CASE WHEN regexp_full_match(cliques, '-?[0-9]+') THEN TRY_CAST(cliques AS BIGINT) END <= CASE WHEN regexp_full_match(impressoes, '-?[0-9]+') THEN TRY_CAST(impressoes AS BIGINT) END)) AS quantidade FROM ad
UNION ALL
SELECT 'crm_email_send', 'cliques<=abertos', COUNT(*) FILTER (WHERE NOT (CASE WHEN regexp_full_match(total_cliques, '-?[0-9]+') THEN TRY_CAST(total_cliques AS BIGINT) END <= CASE WHEN regexp_full_match(total_abertos, '-?[0-9]+') THEN TRY_CAST(total_abertos AS BIGINT) END)) FROM em
UNION ALL
SELECT 'crm_email_send', 'abertos<=enviados', COUNT(*) FILTER (WHERE NOT (CASE WHEN regexp_full_match(total_abertos, '-?[0-9]+') THEN TRY_CAST(total_abertos AS BIGINT) END <= CASE WHEN regexp_full_match(total_enviados, '-?[0-9]+') THEN TRY_CAST(total_enviados AS BIGINT) END)) FROM em
UNION ALL
SELECT 'crm_email_send', 'descadastros<=enviados', COUNT(*) FILTER (WHERE NOT (CASE WHEN regexp_full_match(descadastros, '-?[0-9]+') THEN TRY_CAST(descadastros AS BIGINT) END <= CASE WHEN regexp_full_match(total_enviados, '-?[0-9]+') THEN TRY_CAST(total_enviados AS BIGINT) END)) FROM em
UNION ALL
SELECT 'crm_campaign', 'fim>=inicio', COUNT(*) FILTER (WHERE NOT (COALESCE(CASE WHEN regexp_full_match(data_fim, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_fim, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(data_fim, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(data_fim, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(data_fim, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(data_fim, '%d/%m/%Y') AS DATE) END) >= COALESCE(CASE WHEN regexp_full_match(data_inicio, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_inicio, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(data_inicio, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(data_inicio, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(data_inicio, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(data_inicio, '%d/%m/%Y') AS DATE) END))) FROM camp
UNION ALL
SELECT 'crm_customer', 'email_unico', COUNT(*) FROM (SELECT v FROM emails GROUP BY v HAVING COUNT(*) > 1)
UNION ALL
SELECT 'hr_employee', 'cpf_unico', COUNT(*) FROM (SELECT v FROM cpfs GROUP BY v HAVING COUNT(*) > 1)
UNION ALL
SELECT 'hr_employee', 'matricula_unica', COUNT(*) FROM (SELECT v FROM badges GROUP BY v HAVING COUNT(*) > 1)
