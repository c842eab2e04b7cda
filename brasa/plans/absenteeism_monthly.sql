-- Absences by start month, site, department and type.
WITH site_typed AS (
    SELECT
        id AS id,
        regexp_replace(CASE WHEN lower(trim(nome_unidade)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(nome_unidade) END, '\s+', ' ', 'g') AS nome_unidade,
        lower(regexp_replace(CASE WHEN lower(trim(tipo_unidade)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(tipo_unidade) END, '\s+', ' ', 'g')) AS tipo_unidade,
        regexp_replace(CASE WHEN lower(trim(cidade)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(cidade) END, '\s+', ' ', 'g') AS cidade,
        upper(regexp_replace(regexp_replace(CASE WHEN lower(trim(estado)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(estado) END, '\s+', ' ', 'g'), '[^A-Za-z]', '', 'g')) AS estado,
        lower(regexp_replace(CASE WHEN lower(trim(status)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(status) END, '\s+', ' ', 'g')) AS status,
        COUNT(*) OVER (PARTITION BY id) AS n_id
    FROM hr_site
), site_checked AS (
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
    FROM site_typed
), site_valid AS (
    SELECT * EXCLUDE (motivo_erro) FROM site_checked WHERE motivo_erro IS NULL
),
role_typed AS (
    SELECT
        id AS id,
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
), role_checked AS (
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
    FROM role_typed
), role_valid AS (
    SELECT * EXCLUDE (motivo_erro) FROM role_checked WHERE motivo_erro IS NULL
),
dept_typed AS (
    SELECT
        id AS id,
        regexp_replace(CASE WHEN lower(trim(nome_departamento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(nome_departamento) END, '\s+', ' ', 'g') AS nome_departamento,
        CASE WHEN lower(trim(CASE WHEN lower(trim(ativo)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(ativo) END)) IN ('true', 't', '1', 'sim', 's', 'yes', 'y') THEN true WHEN lower(trim(CASE WHEN lower(trim(ativo)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(ativo) END)) IN ('false', 'f', '0', 'nao', 'n', 'no') THEN false END AS ativo,
        lower(regexp_replace(CASE WHEN lower(trim(tipo_departamento)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(tipo_departamento) END, '\s+', ' ', 'g')) AS tipo_departamento,
        regexp_replace(CASE WHEN lower(trim(descricao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(descricao) END, '\s+', ' ', 'g') AS descricao,
        unidade_id AS unidade_id,
        COUNT(*) OVER (PARTITION BY id) AS n_id
    FROM hr_department
), dept_checked AS (
    SELECT
        id, nome_departamento, ativo, tipo_departamento, descricao, unidade_id,
        NULLIF(concat_ws(' | ',
            CASE WHEN coalesce(id IS NOT NULL, false) THEN NULL ELSE 'id obrigatorio' END,
            CASE WHEN coalesce(n_id <= 1, false) THEN NULL ELSE 'id duplicado' END,
            CASE WHEN coalesce(nome_departamento IS NOT NULL, false) THEN NULL ELSE 'nome_departamento obrigatorio' END,
            CASE WHEN coalesce(ativo IS NOT NULL, false) THEN NULL ELSE 'ativo obrigatorio' END,
            CASE WHEN coalesce(tipo_departamento IN ('cozinha', 'salao', 'bar', 'delivery', 'limpeza', 'estoque', 'administrativo', 'rh', 'financeiro'), false) THEN NULL ELSE 'tipo_departamento invalido' END,
            CASE WHEN coalesce(unidade_id IS NOT NULL, false) THEN NULL ELSE 'unidade_id obrigatorio' END,
            CASE WHEN coalesce(unidade_id IN (SELECT id FROM site_valid), false) THEN NULL ELSE 'unidade_id nao encontrado' END
        ), '') AS motivo_erro
    FROM dept_typed
), dept_valid AS (
    SELECT * EXCLUDE (motivo_erro) FROM dept_checked WHERE motivo_erro IS NULL
),
emp_typed AS (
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
        departamento_id AS departamento_id,
        COUNT(*) OVER (PARTITION BY id) AS n_id
    FROM hr_employee
), emp_checked AS (
    SELECT
        id, nome, telefone, data_admissao, status, tipo_vinculo, email, cpf, matricula, data_nascimento, salario_atual, data_desligamento, observacao, gerente_id, cargo_id, departamento_id,
        NULLIF(concat_ws(' | ',
            CASE WHEN coalesce(id IS NOT NULL, false) THEN NULL ELSE 'id obrigatorio' END,
            CASE WHEN coalesce(n_id <= 1, false) THEN NULL ELSE 'id duplicado' END,
            CASE WHEN coalesce(nome IS NOT NULL, false) THEN NULL ELSE 'nome obrigatorio' END,
            CASE WHEN coalesce(data_admissao IS NOT NULL, false) THEN NULL ELSE 'data_admissao obrigatoria ou invalida' END,
            CASE WHEN coalesce(status IN ('ativo', 'afastado', 'ferias', 'desligado'), false) THEN NULL ELSE 'status invalido' END,
            CASE WHEN coalesce(tipo_vinculo IN ('clt', 'temporario', 'freelancer', 'estagio', 'pj'), false) THEN NULL ELSE 'tipo_vinculo invalido' END,
            CASE WHEN coalesce(cpf <> '', false) THEN NULL ELSE 'cpf obrigatorio' END,
            CASE WHEN coalesce(length(cpf) = 11, false) THEN NULL ELSE 'cpf deve ter 11 digitos' END,
            CASE WHEN coalesce(matricula IS NOT NULL, false) THEN NULL ELSE 'matricula obrigatoria' END,
            CASE WHEN coalesce(salario_atual IS NULL OR salario_atual >= 0, false) THEN NULL ELSE 'salario_atual negativo' END,
            CASE WHEN coalesce(data_desligamento IS NULL OR data_desligamento >= data_admissao, false) THEN NULL ELSE 'data_desligamento menor que data_admissao' END,
            CASE WHEN coalesce(gerente_id IS NULL OR gerente_id <> id, false) THEN NULL ELSE 'gerente_id igual ao id do colaborador' END,
            CASE WHEN coalesce(cargo_id IS NOT NULL, false) THEN NULL ELSE 'cargo_id obrigatorio' END,
            CASE WHEN coalesce(cargo_id IN (SELECT id FROM role_valid), false) THEN NULL ELSE 'cargo_id nao encontrado' END,
            CASE WHEN coalesce(departamento_id IS NOT NULL, false) THEN NULL ELSE 'departamento_id obrigatorio' END,
            CASE WHEN coalesce(departamento_id IN (SELECT id FROM dept_valid), false) THEN NULL ELSE 'departamento_id nao encontrado' END,
            CASE WHEN coalesce(gerente_id IS NULL OR gerente_id IN (SELECT id FROM hr_employee), false) THEN NULL ELSE 'gerente_id nao encontrado' END
        ), '') AS motivo_erro
    FROM emp_typed
), emp_valid AS (
    SELECT * EXCLUDE (motivo_erro) FROM emp_checked WHERE motivo_erro IS NULL
),
abs_typed AS (
    SELECT
        id AS id,
        lower(regexp_replace(CASE WHEN lower(trim(tipo_ausencia)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(tipo_ausencia) END, '\s+', ' ', 'g')) AS tipo_ausencia,
        lower(regexp_replace(CASE WHEN lower(trim(status_aprovacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(status_aprovacao) END, '\s+', ' ', 'g')) AS status_aprovacao,
        regexp_replace(CASE WHEN lower(trim(motivo)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(motivo) END, '\s+', ' ', 'g') AS motivo,
        regexp_replace(CASE WHEN lower(trim(observacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(observacao) END, '\s+', ' ', 'g') AS observacao,
        COALESCE(CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_aprovacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_aprovacao) END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_aprovacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_aprovacao) END, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_aprovacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_aprovacao) END, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_aprovacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_aprovacao) END, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_aprovacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_aprovacao) END, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_aprovacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_aprovacao) END, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_aprovacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_aprovacao) END, '\d{4}/\d{2}/\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_aprovacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_aprovacao) END, '%Y/%m/%d') AS DATE) END) AS data_aprovacao,
        COALESCE(CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_solicitacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_solicitacao) END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_solicitacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_solicitacao) END, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_solicitacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_solicitacao) END, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_solicitacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_solicitacao) END, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_solicitacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_solicitacao) END, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_solicitacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_solicitacao) END, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_solicitacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_solicitacao) END, '\d{4}/\d{2}/\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_solicitacao)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_solicitacao) END, '%Y/%m/%d') AS DATE) END) AS data_solicitacao,
        COALESCE(CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_inicio)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_inicio) END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_inicio)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_inicio) END, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_inicio)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_inicio) END, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_inicio)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_inicio) END, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_inicio)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_inicio) END, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_inicio)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_inicio) END, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_inicio)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_inicio) END, '\d{4}/\d{2}/\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_inicio)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_inicio) END, '%Y/%m/%d') AS DATE) END) AS data_inicio,
        COALESCE(CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_fim)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_fim) END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_fim)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_fim) END, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_fim)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_fim) END, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_fim)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_fim) END, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_fim)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_fim) END, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_fim)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_fim) END, '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(CASE WHEN lower(trim(data_fim)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_fim) END, '\d{4}/\d{2}/\d{2}') THEN CAST(try_strptime(CASE WHEN lower(trim(data_fim)) IN ('', 'null', 'none', 'nan', 'na', 'n/a', '--', '???') THEN NULL ELSE trim(data_fim) END, '%Y/%m/%d') AS DATE) END) AS data_fim,
        colaborador_id AS colaborador_id,
        aprovador_id AS aprovador_id,
        COUNT(*) OVER (PARTITION BY id) AS n_id
    FROM hr_absence
), abs_checked AS (
    SELECT
        id, tipo_ausencia, status_aprovacao, motivo, observacao, data_aprovacao, data_solicitacao, data_inicio, data_fim, colaborador_id, aprovador_id,
        CAST(datediff('day', data_inicio, data_fim) + 1 AS INTEGER) AS dias_ausencia,
        NULLIF(concat_ws(' | ',
            CASE WHEN coalesce(id IS NOT NULL, false) THEN NULL ELSE 'id obrigatorio' END,
            CASE WHEN coalesce(n_id <= 1, false) THEN NULL ELSE 'id duplicado' END,
            CASE WHEN coalesce(tipo_ausencia IN ('falta', 'atestado', 'ferias', 'licenca', 'afastamento', 'atraso'), false) THEN NULL ELSE 'tipo_ausencia invalido' END,
            CASE WHEN coalesce(status_aprovacao IN ('pendente', 'aprovada', 'recusada'), false) THEN NULL ELSE 'status_aprovacao invalido' END,
            CASE WHEN coalesce(data_solicitacao IS NOT NULL, false) THEN NULL ELSE 'data_solicitacao obrigatoria ou invalida' END,
            CASE WHEN coalesce(data_inicio IS NOT NULL, false) THEN NULL ELSE 'data_inicio obrigatoria ou invalida' END,
            CASE WHEN coalesce(data_fim IS NOT NULL, false) THEN NULL ELSE 'data_fim obrigatoria ou invalida' END,
            CASE WHEN coalesce(data_fim >= data_inicio, false) THEN NULL ELSE 'data_fim menor que data_inicio' END,
            CASE WHEN coalesce(status_aprovacao <> 'aprovada' OR data_aprovacao IS NOT NULL, false) THEN NULL ELSE 'data_aprovacao obrigatoria quando status_aprovacao aprovada' END,
            CASE WHEN coalesce(colaborador_id IS NOT NULL, false) THEN NULL ELSE 'colaborador_id obrigatorio' END,
            CASE WHEN coalesce(colaborador_id IN (SELECT id FROM emp_valid), false) THEN NULL ELSE 'colaborador_id nao encontrado' END,
            CASE WHEN coalesce(aprovador_id IS NULL OR aprovador_id IN (SELECT id FROM emp_valid), false) THEN NULL ELSE 'aprovador_id nao encontrado' END
        ), '') AS motivo_erro
    FROM abs_typed
), abs_valid AS (
    SELECT * EXCLUDE (motivo_erro) FROM abs_checked WHERE motivo_erro IS NULL
), context AS (
    SELECT e.*, d.nome_departamento, s.nome_unidade, r.nome_cargo
    FROM emp_valid e
    LEFT JOIN dept_valid d ON d.id = e.departamento_id
    LEFT JOIN site_valid s ON s.id = d.unidade_id
    LEFT JOIN role_valid r ON r.id = e.cargo_id
), months AS (
    SELECT c.*, CAST(m AS DATE) AS mes_inicio, strftime(CAST(m AS DATE), '%Y-%m') AS ano_mes
    FROM context c, unnest(generate_series(date_trunc('month', c.data_admissao), date_trunc('month', coalesce(c.data_desligamento, DATE '2025-12-31')), INTERVAL 1 MONTH)) AS t(m)
), absn AS (
    SELECT strftime(a.data_inicio, '%Y-%m') AS ano_mes, c.nome_unidade, c.nome_departamento, a.tipo_ausencia,
           COUNT(*) AS qtd_ausencias, CAST(SUM(a.dias_ausencia) AS BIGINT) AS dias_ausencia, AVG(a.dias_ausencia) AS media_dias_por_ausencia
    FROM abs_valid a LEFT JOIN context c ON c.id = a.colaborador_id
    GROUP BY ALL
)
SELECT * FROM absn
