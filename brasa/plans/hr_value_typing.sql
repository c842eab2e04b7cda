-- Employee text typed as every people silver table types it.
SELECT
        id AS id,
        regexp_replace(CASE WHEN lower(trim(nome)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(nome) END, '\s+', ' ', 'g') AS nome,
        coalesce(regexp_replace(CASE WHEN lower(trim(telefone)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(telefone) END, '[^0-9]', '', 'g'), '') AS telefone,
        COALESCE(CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_admissao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_admissao) END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_admissao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_admissao) END, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_admissao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_admissao) END, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_admissao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_admissao) END, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_admissao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_admissao) END, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_admissao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_admissao) END, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_admissao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_admissao) END, '\d{4}/\d{2}/\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_admissao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_admissao) END, '%Y/%m/%d') AS DATE) END) AS data_admissao,
        lower(regexp_replace(CASE WHEN lower(trim(status)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(status) END, '\s+', ' ', 'g')) AS status,
        lower(regexp_replace(CASE WHEN lower(trim(tipo_vinculo)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(tipo_vinculo) END, '\s+', ' ', 'g')) AS tipo_vinculo,
        lower(regexp_replace(CASE WHEN lower(trim(email)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(email) END, '\s+', ' ', 'g')) AS email,
        coalesce(regexp_replace(CASE WHEN lower(trim(cpf)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(cpf) END, '[^0-9]', '', 'g'), '') AS cpf,
        regexp_replace(CASE WHEN lower(trim(matricula)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(matricula) END, '\s+', ' ', 'g') AS matricula,
        COALESCE(CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_nascimento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_nascimento) END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_nascimento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_nascimento) END, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_nascimento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_nascimento) END, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_nascimento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_nascimento) END, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_nascimento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_nascimento) END, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_nascimento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_nascimento) END, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_nascimento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_nascimento) END, '\d{4}/\d{2}/\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_nascimento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_nascimento) END, '%Y/%m/%d') AS DATE) END) AS data_nascimento,
        TRY_CAST(replace(regexp_replace(CASE WHEN lower(trim(salario_atual)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(salario_atual) END, '[^0-9,.-]', '', 'g'), ',', '.') AS DECIMAL(10, 2)) AS salario_atual,
        COALESCE(CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_desligamento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_desligamento) END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_desligamento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_desligamento) END, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_desligamento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_desligamento) END, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_desligamento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_desligamento) END, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_desligamento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_desligamento) END, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_desligamento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_desligamento) END, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_desligamento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_desligamento) END, '\d{4}/\d{2}/\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_desligamento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_desligamento) END, '%Y/%m/%d') AS DATE) END) AS data_desligamento,
        regexp_replace(CASE WHEN lower(trim(observacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(observacao) END, '\s+', ' ', 'g') AS observacao,
        gerente_id AS gerente_id,
        cargo_id AS cargo_id,
        departamento_id AS departamento_id
FROM hr_employee
