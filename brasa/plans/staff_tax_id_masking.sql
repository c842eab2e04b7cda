-- Finance-style tax-id treatment of employees: digits only, validity, punctuation and a five-star mask.
WITH digits AS (
    SELECT id, NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS cpf FROM hr_employee
)
SELECT
    id,
    cpf,
    COALESCE(cpf IS NOT NULL AND length(cpf) = 11, false) AS cpf_valido,
    CASE WHEN length(cpf) = 11 THEN substr(cpf, 1, 3) || '.' || substr(cpf, 4, 3) || '.' || substr(cpf, 7, 3) || '-' || substr(cpf, 10, 2) END AS cpf_formatado,
    CASE WHEN cpf IS NULL THEN NULL
         WHEN length(cpf) <= 5 THEN '*****'
         ELSE substr(cpf, 1, 3) || '*****' || right(cpf, 2)
    END AS cpf_mascarado
FROM digits
