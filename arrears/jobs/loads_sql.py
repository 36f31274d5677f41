"""DuckDB reference queries for the expected output of the load jobs."""

from arrears.jobs.shared_sql import BASE_CTES

STAGED_DEBTS = f"{BASE_CTES} SELECT * EXCLUDE (line_no) FROM staged_debts"
STAGED_SCORES = f"{BASE_CTES} SELECT * FROM staged_scores"
STAGED_LINKS = f"{BASE_CTES} SELECT * FROM staged_links"
STAGED_INDIVIDUALS = (
    f"{BASE_CTES} SELECT id_pessoa, desc_nome, kept_tax_id AS num_cpf FROM individuals"
)
STAGED_COMPANIES = (
    f"{BASE_CTES} SELECT id_pessoa, desc_nome, kept_tax_id AS num_cnpj FROM companies"
)
NATURES = f"{BASE_CTES} SELECT id_natureza, natureza AS descricao_natureza FROM natures"
CROSSWALK = f"{BASE_CTES} SELECT old_id, id_natureza, natureza AS descricao_natureza FROM crosswalk"
STATUSES = f"""{BASE_CTES}
SELECT id_situacao, situacao AS descricao_situacao, tipo_situacao FROM statuses
"""
DEBTORS = f"{BASE_CTES} SELECT * FROM debtors"
FACTS = f"{BASE_CTES} SELECT * FROM facts"

BRIDGE = f"""{BASE_CTES}
SELECT row_number() OVER (ORDER BY num_cda, id_devedor) AS id_juncao,
    num_cda AS fk_cda, id_devedor AS fk_devedor
FROM owed
"""

_LOAD_AUDIT_CTES = f"""{BASE_CTES},
verdicts(feed, line_no, target, bad_column) AS (
    SELECT 'feed_debts', line_no, 'cda', bad_column FROM judged_debts
    UNION ALL SELECT 'feed_debts', line_no, 'fatos_cdas', bad_column FROM judged_facts
    UNION ALL SELECT 'feed_natures', line_no, 'naturezas_divida',
        if(id_natureza_divida IS NULL, 'id_natureza_divida', 'nom_natureza_divida')
        FROM feed_natures ANTI JOIN named_natures USING (line_no)
    UNION ALL SELECT 'feed_statuses', line_no, 'situacoes_cda', bad_column FROM status_lines
    UNION ALL SELECT 'feed_scores', line_no, 'probabilidades', 'num_cda'
        FROM feed_scores WHERE num_cda IS NULL
    UNION ALL SELECT 'feed_links', line_no, 'cda_devedores',
        CASE WHEN num_cda IS NULL THEN 'num_cda' WHEN id_pessoa IS NULL THEN 'id_pessoa' END
        FROM feed_links
    UNION ALL SELECT if(tipo_pessoa = 'PF', 'feed_individuals', 'feed_companies'), line_no,
        'devedores_' || lower(tipo_pessoa), if(p.id_pessoa IS NULL, 'id_pessoa', bad_column)
        FROM person_lines p LEFT JOIN judged_persons USING (tipo_pessoa, line_no)
    UNION ALL SELECT 'feed_companies', line_no, 'dim_devedores', 'num_cnpj'
        FROM companies_with_own_id SEMI JOIN individuals USING (kept_tax_id)
),
rejected AS (SELECT * FROM verdicts WHERE bad_column IS NOT NULL),
counted(table_name, layer, read_rows, dropped_rows, stored_rows) AS (
    SELECT 'cda', 'staging', count(*), count(num_cda) - count(DISTINCT num_cda),
        (SELECT count(*) FROM staged_debts) FROM feed_debts
    UNION ALL SELECT 'naturezas_divida', 'staging', count(*),
        (SELECT count(*) - count(DISTINCT nom_natureza_divida) FROM named_natures),
        (SELECT count(*) FROM natures) FROM feed_natures
    UNION ALL SELECT 'situacoes_cda', 'staging', count(*), 0,
        (SELECT count(*) FROM statuses) FROM feed_statuses
    UNION ALL SELECT 'probabilidades', 'staging', count(*),
        count(num_cda) - count(DISTINCT num_cda),
        (SELECT count(*) FROM staged_scores) FROM feed_scores
    UNION ALL SELECT 'cda_devedores', 'staging', count(*), 0,
        (SELECT count(*) FROM staged_links) FROM feed_links
    UNION ALL SELECT 'devedores_pf', 'staging', count(*),
        count(id_pessoa) - count(DISTINCT id_pessoa),
        (SELECT count(*) FROM individuals) FROM feed_individuals
    UNION ALL SELECT 'devedores_pj', 'staging', count(*),
        count(id_pessoa) - count(DISTINCT id_pessoa),
        (SELECT count(*) FROM companies) FROM feed_companies
    UNION ALL SELECT 'dim_naturezas', 'warehouse', count(*), 0, count(*) FROM natures
    UNION ALL SELECT 'dim_situacoes', 'warehouse', count(*), 0, count(*) FROM statuses
    UNION ALL SELECT 'dim_devedores', 'warehouse', count(*), count(*) - count(DISTINCT id_pessoa),
        (SELECT count(*) FROM debtors) FROM judged_persons WHERE bad_column IS NULL
    UNION ALL SELECT 'fatos_cdas', 'warehouse', count(*), count(*) FILTER (val_saldo < 0),
        (SELECT count(*) FROM facts) FROM staged_debts
    UNION ALL SELECT 'jun_cdas_devedores', 'warehouse', count(*),
        count(*) - (SELECT count(*) FROM owed), (SELECT count(*) FROM owed) FROM staged_links
),
account AS (
    SELECT *, (SELECT count(*) FROM rejected WHERE target = table_name) AS rejected_rows,
        CASE table_name
            WHEN 'cda' THEN (SELECT coalesce(sum(val_saldo), 0) FROM staged_debts)
            WHEN 'fatos_cdas' THEN (SELECT coalesce(sum(valor_saldo), 0) FROM facts)
        END::DECIMAL(25, 2) AS balance
    FROM counted
)
"""
_ROW_COUNT_COLUMNS = "table_name, read_rows, dropped_rows, rejected_rows, stored_rows"

REJECTED_ROWS = f"{_LOAD_AUDIT_CTES} SELECT * FROM rejected"
STORED_TOTALS = (
    f"{_LOAD_AUDIT_CTES} SELECT table_name, layer, stored_rows, balance FROM account"
)
STAGING_ROW_COUNTS = f"{_LOAD_AUDIT_CTES} SELECT {_ROW_COUNT_COLUMNS} FROM account WHERE layer = 'staging'"
STAR_ROW_COUNTS = f"{_LOAD_AUDIT_CTES} SELECT {_ROW_COUNT_COLUMNS} FROM account WHERE layer = 'warehouse'"

VIOLATIONS = f"""{_LOAD_AUDIT_CTES}
SELECT table_name, rejected_rows AS violations, max(rejected_rows) OVER () = 0 AS published
FROM account
"""

FIRST_LOAD = f"""{BASE_CTES}
SELECT 'loaded' AS outcome, true AS completed, count(*) AS fact_rows,
    (SELECT count(*) FROM owed) AS bridge_rows,
    coalesce(sum(valor_saldo), 0)::DECIMAL(25, 2) AS balance
FROM facts
"""

RESTARTED_LOAD = f"""
WITH loaded AS ({FIRST_LOAD})
SELECT 2 AS attempt, * FROM loaded
UNION ALL SELECT 1, 'stopped', false, 0, 0, 0
UNION ALL SELECT 3, * REPLACE ('skipped' AS outcome) FROM loaded
"""

DATABASE_COPY = f"""{_LOAD_AUDIT_CTES}
SELECT table_name, stored_rows,
    CASE table_name
        WHEN 'dim_situacoes' THEN (SELECT count(*) - count(tipo_situacao) FROM statuses)
        WHEN 'dim_devedores' THEN (SELECT count(*) - count(cpf_cnpj) FROM debtors)
        WHEN 'fatos_cdas' THEN
            (SELECT 2 * count(*) - count(data_cadastramento) - count(prob_recuperacao) FROM facts)
        ELSE 0
    END AS null_values,
    balance, 0::BIGINT AS differing_rows
FROM account WHERE layer = 'warehouse'
"""

STAGING_DATABASE_COPY = f"""{BASE_CTES},
copied AS (
    SELECT 'cda' AS table_name, count(*) AS stored_rows,
        3 * count(*) - count(dat_cadastramento) - count(dat_situacao) - count(cod_fase_cobranca)
            AS null_values,
        coalesce(sum(val_saldo), 0)::DECIMAL(25, 2) AS balance
    FROM staged_debts
    UNION ALL SELECT 'naturezas_divida', count(*), 0, NULL FROM natures
    UNION ALL SELECT 'situacoes_cda', count(*), count(*) - count(tipo_situacao), NULL FROM statuses
    UNION ALL SELECT 'probabilidades', count(*), count(*) - count(prob_recuperacao), NULL
        FROM staged_scores
    UNION ALL SELECT 'cda_devedores', count(*), 0, NULL FROM staged_links
    UNION ALL SELECT 'devedores_pf', count(*), count(*) - count(kept_tax_id), NULL FROM individuals
    UNION ALL SELECT 'devedores_pj', count(*), count(*) - count(kept_tax_id), NULL FROM companies
)
SELECT *, 0::BIGINT AS differing_rows FROM copied
"""
