"""DuckDB reference queries for the search jobs."""

from arrears.jobs.shared_sql import BASE_CTES

_RESULT_COLUMNS = """
    c.num_cda::VARCHAR AS numCDA, valor_saldo::DOUBLE AS valor_saldo_atualizado,
    2025 - ano_inscricao AS qtde_anos_idade_cda, fk_situacao AS agrupamento_situacao,
    c.natureza, prob_recuperacao AS score
"""

OLDEST_DEBTS = f"""{BASE_CTES}
SELECT row_number() OVER (ORDER BY ano_inscricao, num_cda) AS row_no, {_RESULT_COLUMNS}
FROM classified c QUALIFY row_no <= 100
"""

SERVICE_TAX_PAGE = f"""{BASE_CTES}
SELECT row_number() OVER (ORDER BY valor_saldo DESC, num_cda) AS row_no, {_RESULT_COLUMNS}
FROM classified c
WHERE valor_saldo BETWEEN 100 AND 50000 AND ano_inscricao BETWEEN 2000 AND 2023
    AND contains(plain_nature, 'iss')
QUALIFY row_no BETWEEN 51 AND 100
"""

ALL_PAGES = f"""{BASE_CTES}
SELECT row_number() OVER (ORDER BY valor_saldo DESC, num_cda) AS row_no,
    (row_no + 99) // 100 AS page_no, {_RESULT_COLUMNS}
FROM classified c
"""

SEARCH_ERRORS = """
SELECT search_id, error IS NULL AS valid, error
FROM (
    SELECT search_id, CASE
        WHEN min_saldo > max_saldo THEN 'saldo_range'
        WHEN min_ano > max_ano THEN 'ano_range'
        WHEN sort_by NOT IN ('ano', 'valor') THEN 'sort_by'
        WHEN sort_order NOT IN ('asc', 'desc') THEN 'sort_order'
        WHEN skip_rows < 0 THEN 'skip'
        WHEN limit_rows < 1 THEN 'limit'
    END AS error
    FROM saved_searches
)
"""

SAVED_SEARCH_PAGES = rf"""{BASE_CTES},
asked AS (
    SELECT *, strip_accents(lower(coalesce(natureza, ''))) AS wanted,
        if(ends_with(replace(wanted, '\\', ''), '\'), wanted || '\', wanted) AS pattern
    FROM saved_searches JOIN ({SEARCH_ERRORS}) USING (search_id) WHERE valid
)
SELECT search_id,
    row_number() OVER (
        PARTITION BY search_id
        ORDER BY if(sort_by = 'valor', valor_saldo, ano_inscricao) * if(sort_order = 'desc', -1, 1),
            c.num_cda
    ) AS row_no,
    {_RESULT_COLUMNS}
FROM asked s JOIN classified c ON plain_nature LIKE '%' || pattern || '%' ESCAPE '\'
WHERE (coalesce(s.num_cda, '') = ''
        OR regexp_full_match(s.num_cda, ' *\d+ *') AND try_cast(s.num_cda AS BIGINT) = c.num_cda)
    AND (valor_saldo < min_saldo OR valor_saldo > max_saldo OR ano_inscricao < min_ano
        OR ano_inscricao > max_ano OR fk_situacao <> s.agrupamento_situacao) IS NOT TRUE
QUALIFY row_no - coalesce(skip_rows, 0) BETWEEN 1 AND coalesce(limit_rows, 100)
"""

REQUESTED_DEBTS = rf"""{BASE_CTES}
SELECT DISTINCT request_id, {_RESULT_COLUMNS}
FROM lookup_requests r JOIN classified c ON try_cast(r.num_cda AS BIGINT) = c.num_cda
WHERE regexp_full_match(r.num_cda, ' *\d+ *')
"""

DEBTOR_DETAILS = f"""{BASE_CTES}
SELECT min(nome) AS name, tipo_pessoa, cpf_cnpj
FROM owed GROUP BY strip_accents(lower(nome)), tipo_pessoa, cpf_cnpj
"""

REQUESTED_DEBTORS = f"""{BASE_CTES}
SELECT DISTINCT request_id, id_devedor, nome AS name, tipo_pessoa, cpf_cnpj
FROM lookup_requests JOIN debtors USING (id_devedor) SEMI JOIN owed USING (id_devedor)
"""
