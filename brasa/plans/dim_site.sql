-- Site dimension over the valid sites, keyed by SHA-256 of 'unidade||id'.
WITH validated AS (
WITH typed AS (
        SELECT
            id,
            regexp_replace(CASE WHEN lower(trim(nome_unidade)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(nome_unidade) END, '\s+', ' ', 'g') AS nome_unidade,
            lower(regexp_replace(CASE WHEN lower(trim(tipo_unidade)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(tipo_unidade) END, '\s+', ' ', 'g')) AS tipo_unidade,
            regexp_replace(CASE WHEN lower(trim(cidade)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(cidade) END, '\s+', ' ', 'g') AS cidade,
            upper(regexp_replace(regexp_replace(CASE WHEN lower(trim(estado)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(estado) END, '\s+', ' ', 'g'), '[^A-Za-z]', '', 'g')) AS estado,
            lower(regexp_replace(CASE WHEN lower(trim(status)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(status) END, '\s+', ' ', 'g')) AS status,
            COUNT(*) OVER (PARTITION BY id) AS n_id
        FROM hr_site
    )
    SELECT
        id, nome_unidade, tipo_unidade, cidade, estado, status,
        NULLIF(concat_ws(' | ',
            CASE WHEN coalesce(id IS NOT NULL, false) THEN NULL ELSE 'id obrigatorio' END,
            CASE WHEN coalesce(n_id <= 1, false) THEN NULL ELSE 'id duplicado' END,
            CASE WHEN coalesce(nome_unidade IS NOT NULL, false) THEN NULL ELSE 'nome_unidade obrigatorio' END,
            CASE WHEN coalesce(tipo_unidade IN ('restaurante', 'cozinha_central', 'delivery', 'administrativo'), false) THEN NULL ELSE 'tipo_unidade invalido' END,
            CASE WHEN coalesce(cidade IS NOT NULL, false) THEN NULL ELSE 'cidade obrigatoria' END,
            CASE WHEN coalesce(regexp_full_match(estado, '[A-Z]{2}'), false) THEN NULL ELSE 'estado deve ter 2 letras maiusculas' END,
            CASE WHEN coalesce(status IN ('ativa', 'inativa', 'em_reforma'), false) THEN NULL ELSE 'status invalido' END
        ), '') AS motivo_erro
    FROM typed
    )
SELECT
    sha256('unidade||' || CAST(id AS VARCHAR)) AS unidade_sk,
    id AS unidade_id, nome_unidade, tipo_unidade, cidade, estado, status
FROM validated
WHERE motivo_erro IS NULL
