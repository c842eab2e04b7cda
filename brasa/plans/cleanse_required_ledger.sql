-- Strict ledger: parsed date and amount, slugged text, required fields present, amounts unsigned.
WITH raw AS (
    SELECT DISTINCT * FROM fin_cash_flow
), parsed AS (
    SELECT
        id_fluxo,
        COALESCE(
            CASE WHEN regexp_full_match(data_movimento, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_movimento, '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(data_movimento, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(data_movimento, '%d-%m-%Y') AS DATE) END,
            CASE WHEN regexp_full_match(data_movimento, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(data_movimento, '%d/%m/%Y') AS DATE) END
        ) AS data_movimento,
        replace(translate(trim(lower(tipo_movimento)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS tipo_movimento,
        replace(translate(trim(lower(categoria)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS categoria,
        abs(TRY_CAST(replace(regexp_replace(valor, '[^0-9,.-]', '', 'g'), ',', '.') AS DECIMAL(18, 2))) AS valor,
        replace(translate(trim(lower(tipo_referencia)), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc'), ' ', '_') AS tipo_referencia
    FROM raw
), cleaned AS (
    SELECT
        id_fluxo,
        data_movimento,
        CASE WHEN tipo_movimento IN ('n/a', 'na', '--', '???', 'null') THEN NULL ELSE tipo_movimento END AS tipo_movimento,
        CASE WHEN categoria IN ('n/a', 'na', '--', '???', 'null') THEN NULL ELSE categoria END AS categoria,
        valor,
        CASE WHEN tipo_referencia IN ('n/a', 'na', '--', '???', 'null') THEN NULL ELSE tipo_referencia END AS tipo_referencia
    FROM parsed
)
SELECT id_fluxo, data_movimento, tipo_movimento, categoria, valor, tipo_referencia
FROM cleaned
WHERE id_fluxo IS NOT NULL AND data_movimento IS NOT NULL AND valor IS NOT NULL AND tipo_movimento IS NOT NULL
