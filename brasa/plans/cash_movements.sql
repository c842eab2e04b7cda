-- Cash movements: the lenient silver ledger classified into income-statement groups.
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
)
SELECT
    id_fluxo,
    data_movimento AS data,
    strftime(data_movimento, '%Y-%m') AS ano_mes,
    tipo_movimento,
    tipo_referencia,
    categoria,
    CASE tipo_referencia
        WHEN 'conta_receber' THEN '1_receita'
        WHEN 'compra_insumo' THEN '2_custo'
        WHEN 'compra_mercadoria' THEN '2_custo'
        WHEN 'pagamento_funcionario' THEN '3_despesa_pessoal'
        WHEN 'gasto_empresa' THEN '4_despesa_operacional'
        WHEN 'conta_pagar' THEN '4_despesa_operacional'
        ELSE '9_outros'
    END AS grupo_dre,
    CAST(valor AS DOUBLE) AS valor,
    CASE WHEN tipo_movimento = 'entrada' THEN CAST(valor AS DOUBLE) ELSE -CAST(valor AS DOUBLE) END AS valor_sinalizado,
    descricao
FROM silver
WHERE tipo_referencia IS NOT NULL
