"""Shared DuckDB CTEs that implement the load rules for the jobs' reference queries.

The queries are deliberately simple, use whole-table windows and share no code with the Spark
plans, so they serve as an independent test oracle.
"""

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"

BASE_CTES = f"""
WITH RECURSIVE
named_natures AS (
    SELECT * FROM feed_natures WHERE id_natureza_divida IS NOT NULL AND nom_natureza_divida <> ''
),
natures AS (
    SELECT row_number() OVER (ORDER BY min(line_no))::INT AS id_natureza,
        nom_natureza_divida AS natureza,
        strip_accents(lower(nom_natureza_divida)) AS plain_nature
    FROM named_natures GROUP BY nom_natureza_divida
),
grouped_natures AS (
    SELECT *, CASE
        WHEN plain_nature LIKE 'iptu%' THEN 'IPTU'
        WHEN plain_nature LIKE 'iss%' THEN 'ISS'
        WHEN plain_nature LIKE 'taxa%' THEN 'Taxas'
        WHEN plain_nature LIKE 'multa%' THEN 'Multas'
        WHEN plain_nature LIKE 'itbi%' THEN 'ITBI'
    END AS tax_group
    FROM natures
),
crosswalk AS (
    SELECT id_natureza_divida AS old_id, id_natureza, natureza
    FROM named_natures JOIN natures ON natureza = nom_natureza_divida
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id_natureza_divida)
),
status_lines AS (
    SELECT *, CASE
        WHEN cod_situacao_cda IS NULL THEN 'cod_situacao_cda'
        WHEN coalesce(nom_situacao_cda, '') = '' THEN 'nom_situacao_cda'
        WHEN count(nullif(nom_situacao_cda, ''))
            OVER (PARTITION BY cod_situacao_cda ORDER BY line_no) > 1 THEN 'cod_situacao_cda'
    END AS bad_column
    FROM feed_statuses
),
statuses AS (
    SELECT cod_situacao_cda AS id_situacao, nom_situacao_cda AS situacao,
        nullif(tipo_situacao, '') AS tipo_situacao,
        strip_accents(lower(nom_situacao_cda)) AS plain_status,
        CASE
            WHEN plain_status LIKE 'cobranca%' OR plain_status IN
                ('parcelada', 'leilao', 'arrematacao', 'negociada', 'parcelamento irregular')
                THEN 'Em cobranca'
            WHEN plain_status LIKE 'cancelada%' OR plain_status = 'migracao cancelamento'
                THEN 'Cancelada'
            WHEN plain_status LIKE 'paga%' OR plain_status = 'migracao pagos' THEN 'Quitada'
        END AS status_group
    FROM status_lines WHERE bad_column IS NULL
),
debt_lines AS (
    SELECT *, round(val_saldo, 2) AS cents,
        CASE WHEN regexp_full_match(dat_cadastramento, '{TIMESTAMP_PATTERN}')
            AND dat_cadastramento NOT LIKE '0000%'
            THEN try_cast(dat_cadastramento AS TIMESTAMP) END AS entered,
        num_cda IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY num_cda) AS is_repeat
    FROM feed_debts
),
judged_debts AS (
    SELECT debt_lines.*, id_natureza, CASE
        WHEN num_cda IS NULL THEN 'num_cda'
        WHEN ano_inscricao IS NULL THEN 'ano_inscricao'
        WHEN id_natureza IS NULL THEN 'id_natureza_divida'
        WHEN cod_situacao_cda IS NULL THEN 'cod_situacao_cda'
        WHEN cents IS NULL OR abs(cents) >= 10000000000000 THEN 'val_saldo'
    END AS bad_column
    FROM debt_lines LEFT JOIN crosswalk ON old_id = id_natureza_divida WHERE NOT is_repeat
),
staged_debts AS (
    SELECT line_no, num_cda, ano_inscricao,
        CASE WHEN year(entered) < 1980 THEN TIMESTAMP '1980-01-01' ELSE entered END
            AS dat_cadastramento,
        id_natureza AS id_natureza_divida, cod_situacao_cda, dat_situacao, cod_fase_cobranca,
        try_cast(cents AS DECIMAL(15, 2)) AS val_saldo
    FROM judged_debts WHERE bad_column IS NULL
),
staged_scores AS (
    SELECT num_cda, if(isnan(prob_recuperacao), NULL, prob_recuperacao) AS prob_recuperacao
    FROM feed_scores WHERE num_cda IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY num_cda)
),
judged_facts AS (
    SELECT staged_debts.*, CASE
        WHEN id_situacao IS NULL THEN 'cod_situacao_cda'
        WHEN dat_situacao IS NULL THEN 'dat_situacao'
    END AS bad_column
    FROM staged_debts LEFT JOIN statuses ON id_situacao = cod_situacao_cda WHERE val_saldo >= 0
),
facts AS (
    SELECT num_cda, ano_inscricao, dat_cadastramento AS data_cadastramento,
        dat_situacao AS data_situacao, val_saldo AS valor_saldo, prob_recuperacao,
        id_natureza_divida AS fk_natureza, cod_situacao_cda AS fk_situacao
    FROM judged_facts LEFT JOIN staged_scores USING (num_cda) WHERE bad_column IS NULL
),
classified AS (
    SELECT facts.*, natureza, plain_nature, tax_group, situacao, status_group,
        if(prob_recuperacao BETWEEN 0 AND 1, prob_recuperacao, NULL) AS usable_score
    FROM facts
    JOIN grouped_natures ON id_natureza = fk_natureza
    JOIN statuses ON id_situacao = fk_situacao
),
person_lines AS (
    SELECT 'PF' AS tipo_pessoa, line_no, id_pessoa, nullif(desc_nome, '') AS desc_nome,
        nullif(num_cpf, '') AS tax_id
    FROM feed_individuals
    UNION ALL
    SELECT 'PJ', line_no, id_pessoa, nullif(desc_nome, ''), nullif(num_cnpj, '') FROM feed_companies
),
first_persons AS (
    SELECT *, if(line_no = min(line_no) OVER (PARTITION BY tipo_pessoa, tax_id), tax_id, NULL)
        AS kept_tax_id
    FROM (
        SELECT * FROM person_lines WHERE id_pessoa IS NOT NULL
        QUALIFY line_no = min(line_no) OVER (PARTITION BY tipo_pessoa, id_pessoa)
    )
),
judged_persons AS (
    SELECT *, CASE
        WHEN desc_nome IS NULL OR length(desc_nome) > 255 THEN 'desc_nome'
        WHEN tipo_pessoa = 'PF' AND length(kept_tax_id) > 14 THEN 'num_cpf'
        WHEN tipo_pessoa = 'PJ' AND length(kept_tax_id) > 18 THEN 'num_cnpj'
    END AS bad_column
    FROM first_persons
),
individuals AS (SELECT * FROM judged_persons WHERE tipo_pessoa = 'PF' AND bad_column IS NULL),
companies AS (SELECT * FROM judged_persons WHERE tipo_pessoa = 'PJ' AND bad_column IS NULL),
companies_with_own_id AS (SELECT * FROM companies ANTI JOIN individuals USING (id_pessoa)),
debtors AS (
    SELECT id_pessoa AS id_devedor, desc_nome AS nome, kept_tax_id AS cpf_cnpj, tipo_pessoa
    FROM (
        SELECT * FROM individuals
        UNION ALL
        SELECT * FROM companies_with_own_id ANTI JOIN individuals USING (kept_tax_id)
    )
),
staged_links AS (
    SELECT num_cda, id_pessoa FROM feed_links WHERE num_cda IS NOT NULL AND id_pessoa IS NOT NULL
),
link_pairs AS (SELECT num_cda, id_pessoa, count(*) AS line_count FROM staged_links GROUP BY ALL),
owed AS (
    SELECT classified.*, debtors.*
    FROM link_pairs JOIN classified USING (num_cda) JOIN debtors ON id_devedor = id_pessoa
)
"""
