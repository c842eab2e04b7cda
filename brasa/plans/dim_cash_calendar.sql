-- Day calendar from the first to the last parsed movement date.
WITH raw AS (
    SELECT DISTINCT * FROM fin_cash_flow
), slugged AS (
    SELECT
        id_fluxo,
        COALESCE(
            CASE WHEN regexp_full_match(data_movimento, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_movimento, '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(data_movimento, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(data_movimento, '%d-%m-%Y') AS DATE) END,
            CASE WHEN regexp_full_match(data_movimento, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(data_movimento, '%d/%m/%Y') AS DATE) END
        ) AS data_movimento,
        replace(translate(trim(lower(tipo_movimento)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS tipo_movimento,
        replace(translate(trim(lower(categoria)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS categoria,
        TRY_CAST(replace(regexp_replace(valor, '[^0-9,.-]', '', 'g'), ',', '.') AS DECIMAL(18, 2)) AS valor,
        replace(translate(trim(lower(descricao)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS descricao,
        replace(translate(trim(lower(tipo_referencia)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS tipo_referencia
    FROM raw
), silver AS (
    SELECT
        id_fluxo,
        data_movimento,
        CASE WHEN tipo_movimento IN ('n/a', 'na', '--', '???', 'null') THEN NULL ELSE tipo_movimento END AS tipo_movimento,
        CASE WHEN categoria IN ('n/a', 'na', '--', '???', 'null') THEN NULL ELSE categoria END AS categoria,
        valor,
        CASE WHEN descricao IN ('n/a', 'na', '--', '???', 'null') THEN NULL ELSE descricao END AS descricao,
        CASE WHEN tipo_referencia IN ('n/a', 'na', '--', '???', 'null') THEN NULL ELSE tipo_referencia END AS tipo_referencia
    FROM slugged
), days AS (
    SELECT CAST(unnest(generate_series(CAST(MIN(data_movimento) AS TIMESTAMP), CAST(MAX(data_movimento) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM silver
)
SELECT
    d AS data,
    CAST(year(d) AS INTEGER) AS ano,
    CAST(month(d) AS INTEGER) AS mes,
    CAST(day(d) AS INTEGER) AS dia,
    strftime(d, '%Y-%m') AS ano_mes,
    CAST(quarter(d) AS INTEGER) AS trimestre,
    strftime(d, '%B') AS nome_mes,
    strftime(d, '%A') AS dia_semana
FROM days
