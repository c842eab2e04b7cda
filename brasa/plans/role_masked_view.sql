-- Customer e-mails as a non-privileged reader sees them, over the strictly cleaned customers.
WITH raw AS (
    SELECT DISTINCT * FROM crm_customer
), complete AS (
    SELECT * FROM raw
    WHERE id_cliente IS NOT NULL AND nome IS NOT NULL AND email IS NOT NULL AND telefone IS NOT NULL
      AND cidade IS NOT NULL AND data_cadastro IS NOT NULL AND origem IS NOT NULL
), parsed AS (
    SELECT
        id_cliente,
        lower(trim(email)) AS email,
        regexp_replace(telefone, '[()\s-]', '', 'g') AS telefone,
        COALESCE(CASE WHEN regexp_full_match(data_cadastro, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_cadastro, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(data_cadastro, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(data_cadastro, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(data_cadastro, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(data_cadastro, '%d/%m/%Y') AS DATE) END) AS data_cadastro,
        lower(trim(origem)) AS origem
    FROM complete
), silver AS (
    SELECT id_cliente, email FROM parsed
    WHERE data_cadastro IS NOT NULL
      AND regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
      AND length(telefone) BETWEEN 10 AND 11
      AND origem <> '999'
), parts AS (
    SELECT
        id_cliente,
        email,
        CASE WHEN instr(email, '@') > 0 THEN substr(email, 1, instr(email, '@') - 1) ELSE email END AS usuario,
        CASE WHEN instr(email, '@') > 0 THEN substr(email, instr(email, '@') + 1) ELSE '' END AS dominio
    FROM silver
)
SELECT
    id_cliente,
    CASE WHEN email IS NULL THEN NULL
         ELSE (CASE WHEN length(usuario) <= 2 THEN '' ELSE substr(usuario, 1, 2) END) || '****@' || dominio
    END AS email
FROM parts
