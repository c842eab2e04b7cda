-- Job role dimension over the valid roles, keyed by SHA-256 of 'cargo||id'; salaries as doubles.
WITH validated AS (
WITH typed AS (
        SELECT
            id,
            regexp_replace(CASE WHEN lower(trim(nome_cargo)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(nome_cargo) END, '\s+', ' ', 'g') AS nome_cargo,
            regexp_replace(CASE WHEN lower(trim(nivel)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(nivel) END, '\s+', ' ', 'g') AS nivel,
            regexp_replace(CASE WHEN lower(trim(descricao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(descricao) END, '\s+', ' ', 'g') AS descricao,
            lower(regexp_replace(CASE WHEN lower(trim(tipo_cargo)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(tipo_cargo) END, '\s+', ' ', 'g')) AS tipo_cargo,
            CASE WHEN lower(trim(CASE WHEN lower(trim(ativo)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(ativo) END)) IN ('true', 't', '1', 'sim', 's', 'yes', 'y') THEN true WHEN lower(trim(CASE WHEN lower(trim(ativo)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(ativo) END)) IN ('false', 'f', '0', 'nao', 'n', 'no') THEN false END AS ativo,
            TRY_CAST(replace(regexp_replace(CASE WHEN lower(trim(salario_base)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(salario_base) END, '[^0-9,.-]', '', 'g'), ',', '.') AS DECIMAL(10, 2)) AS salario_base,
            TRY_CAST(replace(regexp_replace(CASE WHEN lower(trim(faixa_salarial_min)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(faixa_salarial_min) END, '[^0-9,.-]', '', 'g'), ',', '.') AS DECIMAL(10, 2)) AS faixa_salarial_min,
            TRY_CAST(replace(regexp_replace(CASE WHEN lower(trim(faixa_salarial_max)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(faixa_salarial_max) END, '[^0-9,.-]', '', 'g'), ',', '.') AS DECIMAL(10, 2)) AS faixa_salarial_max,
            COUNT(*) OVER (PARTITION BY id) AS n_id
        FROM hr_role
    )
    SELECT
        id, nome_cargo, nivel, descricao, tipo_cargo, ativo, salario_base, faixa_salarial_min, faixa_salarial_max,
        NULLIF(concat_ws(' | ',
            CASE WHEN coalesce(id IS NOT NULL, false) THEN NULL ELSE 'id obrigatorio' END,
            CASE WHEN coalesce(n_id <= 1, false) THEN NULL ELSE 'id duplicado' END,
            CASE WHEN coalesce(nome_cargo IS NOT NULL, false) THEN NULL ELSE 'nome_cargo obrigatorio' END,
            CASE WHEN coalesce(tipo_cargo IN ('operacional', 'lideranca', 'administrativo'), false) THEN NULL ELSE 'tipo_cargo invalido' END,
            CASE WHEN coalesce(ativo IS NOT NULL, false) THEN NULL ELSE 'ativo obrigatorio' END,
            CASE WHEN coalesce(salario_base IS NULL OR salario_base >= 0, false) THEN NULL ELSE 'salario_base negativo' END,
            CASE WHEN coalesce(faixa_salarial_min IS NULL OR faixa_salarial_min >= 0, false) THEN NULL ELSE 'faixa_salarial_min negativa' END,
            CASE WHEN coalesce(faixa_salarial_max IS NULL OR faixa_salarial_max >= 0, false) THEN NULL ELSE 'faixa_salarial_max negativa' END,
            CASE WHEN coalesce(faixa_salarial_min IS NULL OR faixa_salarial_max IS NULL OR faixa_salarial_min <= faixa_salarial_max, false) THEN NULL ELSE 'faixa_salarial_min maior que faixa_salarial_max' END
        ), '') AS motivo_erro
    FROM typed
    )
SELECT
    sha256('cargo||' || CAST(id AS VARCHAR)) AS cargo_sk,
    id AS cargo_id, nome_cargo, nivel, tipo_cargo, ativo,
    CAST(salario_base AS DOUBLE) AS salario_base,
    CAST(faixa_salarial_min AS DOUBLE) AS faixa_salarial_min,
    CAST(faixa_salarial_max AS DOUBLE) AS faixa_salarial_max
FROM validated
WHERE motivo_erro IS NULL
