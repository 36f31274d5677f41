"""DuckDB reference queries for the expected output of the extract jobs."""

from arrears.jobs import loads_sql
from arrears.jobs.shared_sql import BASE_CTES
from arrears.model import DEBT_RECORD_SCHEMA

_DEBT_COLUMNS = "num_cda, ano_inscricao, valor_saldo"

FIRST_DEBT_LINES = """
SELECT * FROM feed_debts WHERE num_cda IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY num_cda)
"""

PARSED_ENTRY_TIMES = (
    f"{BASE_CTES} SELECT line_no, dat_cadastramento, entered FROM debt_lines"
)

REPAIRED_ENTRY_TIMES = f"""
SELECT *, if(year(entered) < 1980, TIMESTAMP '1980-01-01', entered) AS stored
FROM ({PARSED_ENTRY_TIMES})
"""

NATURE_CODE_USAGE = f"""{BASE_CTES}
SELECT old_id, id_natureza AS new_id, natureza AS nom_natureza_divida, count(line_no) AS debt_lines
FROM crosswalk LEFT JOIN feed_debts ON id_natureza_divida = old_id GROUP BY ALL
"""

REMAPPED_DEBT_LINES = f"""{BASE_CTES}
SELECT line_no, num_cda, id_natureza AS id_natureza_divida
FROM feed_debts d LEFT JOIN crosswalk ON d.id_natureza_divida = old_id
"""

INDIVIDUAL_TAX_IDS = f"""{BASE_CTES}
SELECT id_pessoa, line_no, desc_nome, kept_tax_id AS num_cpf
FROM first_persons WHERE tipo_pessoa = 'PF'
"""

PERSON_REGISTER = f"""{BASE_CTES}
SELECT id_pessoa, desc_nome, tipo_pessoa
FROM (SELECT * FROM individuals UNION ALL SELECT * FROM companies_with_own_id)
"""

LINKS_AS_BRIDGE_KEYS = (
    "SELECT num_cda AS fk_cda, id_pessoa AS fk_devedor FROM feed_links"
)
DISTINCT_LINKS = "SELECT DISTINCT num_cda, id_pessoa FROM feed_links"
MATCHED_LINKS = f"{BASE_CTES} SELECT num_cda, id_devedor FROM owed"

STAGED_DEBTS_WITH_SCORES = f"""{BASE_CTES}
SELECT num_cda, val_saldo, prob_recuperacao
FROM staged_debts LEFT JOIN staged_scores USING (num_cda)
"""

STAGED_DEBTS_WITHOUT_CREDITS = (
    f"{BASE_CTES} SELECT * FROM staged_debts WHERE val_saldo >= 0"
)

DEBTS_IN_FIRST_PHASE = f"""{BASE_CTES}
SELECT {_DEBT_COLUMNS} FROM facts
WHERE num_cda IN (SELECT num_cda FROM staged_debts WHERE cod_fase_cobranca = 1)
"""

MID_SIZED_DEBTS = f"{BASE_CTES} SELECT {_DEBT_COLUMNS} FROM facts WHERE valor_saldo BETWEEN 100 AND 50000"

DEBTS_WITH_NAMES = f"""{BASE_CTES}
SELECT {_DEBT_COLUMNS}, natureza AS descricao_natureza, situacao AS descricao_situacao FROM classified
"""

DEBTS_NAMED_AS_FINES = f"{DEBTS_WITH_NAMES} WHERE contains(plain_nature, 'multa')"
REAL_ESTATE_DEBTS = f"{DEBTS_WITH_NAMES} WHERE tax_group IN ('IPTU', 'ITBI')"
DEBT_TAX_GROUPS = f"{BASE_CTES} SELECT num_cda, natureza, tax_group FROM classified"
DEBT_STATUS_GROUPS = (
    f"{BASE_CTES} SELECT num_cda, situacao, status_group FROM classified"
)

CLOSED_DEBTS = f"""{BASE_CTES}
SELECT {_DEBT_COLUMNS}, status_group FROM classified WHERE status_group IN ('Quitada', 'Cancelada')
"""

DEBT_AGES = (
    f"{BASE_CTES} SELECT {_DEBT_COLUMNS}, 2025 - ano_inscricao AS age_years FROM facts"
)

DEBTS_FOR_SPREADSHEETS = f"""{BASE_CTES}
SELECT num_cda::VARCHAR AS num_cda, ano_inscricao, valor_saldo::DOUBLE AS valor_saldo FROM facts
"""

COUNT_BY_STATUS = (
    f"{BASE_CTES} SELECT fk_situacao, count(*) AS debts FROM facts GROUP BY ALL"
)

BALANCE_BY_YEAR = f"""{BASE_CTES}
SELECT ano_inscricao, sum(valor_saldo)::DECIMAL(25, 2) AS valor_saldo FROM facts GROUP BY ALL
"""

MISSING_VALUES_BY_YEAR = f"""{BASE_CTES}
SELECT ano_inscricao,
    round(1e7 * count(*) FILTER (prob_recuperacao IS NULL) / count(*)) / 1e5 AS unscored,
    round(1e7 * count(*) FILTER (data_cadastramento IS NULL) / count(*)) / 1e5 AS undated,
    round(1e7 * count(*) FILTER (valor_saldo = 0) / count(*)) / 1e5 AS zero_balance
FROM facts GROUP BY ano_inscricao
"""

_MEAN_BALANCE_EXPRS = ", ".join(
    f"coalesce(avg(valor_saldo) FILTER (tax_group = '{group}'), 0) AS {group}"
    for group in ("IPTU", "ISS", "Taxas", "Multas", "ITBI")
)
MEAN_BALANCE_BY_YEAR = f"{BASE_CTES} SELECT ano_inscricao, {_MEAN_BALANCE_EXPRS} FROM classified GROUP BY 1"

NUMBERED_DEBTS = f"""{BASE_CTES}
SELECT {_DEBT_COLUMNS}, row_number() OVER (ORDER BY ano_inscricao, num_cda) AS entry_no FROM facts
"""

BALANCE_DECILES = f"""{BASE_CTES}
SELECT fk_natureza, {_DEBT_COLUMNS},
    ntile(10) OVER (PARTITION BY fk_natureza ORDER BY valor_saldo, num_cda)::INT AS bucket
FROM facts
"""

CUMULATIVE_BALANCE = f"""{BASE_CTES}
SELECT fk_natureza, {_DEBT_COLUMNS},
    sum(valor_saldo) OVER (PARTITION BY fk_natureza ORDER BY ano_inscricao, num_cda)::DECIMAL(36, 2)
        AS running_sum
FROM facts
"""

SHARE_OF_NATURE = f"""{BASE_CTES}
SELECT fk_natureza, {_DEBT_COLUMNS},
    100 * valor_saldo::DOUBLE / nullif(sum(valor_saldo) OVER (PARTITION BY fk_natureza), 0) AS share
FROM facts
"""

DEBTORS_WITH_DEBTS = (
    f"{BASE_CTES} SELECT * FROM debtors SEMI JOIN owed USING (id_devedor)"
)
DEBTOR_DIRECTORY = f"""{BASE_CTES}
SELECT row_number() OVER (ORDER BY strip_accents(lower(nome)), id_devedor) AS position, *
FROM debtors
"""

LARGEST_DEBTORS = f"""{BASE_CTES}
SELECT *, row_number() OVER (ORDER BY balance DESC, id_devedor) AS row_no
FROM (SELECT id_devedor, sum(valor_saldo)::DECIMAL(25, 2) AS balance FROM owed GROUP BY ALL)
JOIN debtors USING (id_devedor) QUALIFY row_no <= 100
"""

REDELIVERED_CHANGES = """
SELECT change_id, count(*) AS occurrences FROM debt_changes GROUP BY ALL HAVING occurrences > 1
"""

MISSING_VALUES_IN_CHANGES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS total_rows,
        count(*) FILTER (coalesce({column}::VARCHAR, '') = '') AS missing_rows,
        min(change_id) FILTER (coalesce({column}::VARCHAR, '') = '') AS first_change_id
    FROM debt_changes""" for column in DEBT_RECORD_SCHEMA
)

CHANGES_TO_NEW_DEBTS = """
SELECT num_cda AS missing_key, count(*) AS child_rows, min(change_id) AS first_change_id
FROM debt_changes ANTI JOIN feed_debts USING (num_cda) WHERE num_cda IS NOT NULL GROUP BY ALL
"""

OVERSIZED_CHANGES = """
SELECT change_id, val_saldo, 'val_saldo' AS column_name,
    length(floor(abs(round(val_saldo, 2)))::VARCHAR)::INT AS actual_size, 13 AS allowed_size
FROM debt_changes WHERE actual_size > 13
"""

PERSON_ARCHIVE = (
    "SELECT * FROM feed_individuals UNION ALL BY NAME SELECT * FROM feed_companies"
)
ARCHIVED_SCORE_NUMBERS = (
    "SELECT DISTINCT num_cda FROM feed_scores WHERE num_cda IS NOT NULL"
)

STAGING_PREVIEW = f"""
SELECT 'cda' AS table_name, * FROM ({loads_sql.STAGED_DEBTS})
UNION ALL BY NAME SELECT 'naturezas_divida' AS table_name, *
    FROM ({loads_sql.NATURES}) n(id_natureza_divida, nom_natureza_divida)
UNION ALL BY NAME SELECT 'situacoes_cda' AS table_name, *
    FROM ({loads_sql.STATUSES}) s(cod_situacao_cda, nom_situacao_cda, tipo_situacao)
UNION ALL BY NAME SELECT 'probabilidades' AS table_name, * FROM ({loads_sql.STAGED_SCORES})
UNION ALL BY NAME SELECT 'cda_devedores' AS table_name, * FROM ({loads_sql.STAGED_LINKS})
UNION ALL BY NAME SELECT 'devedores_pf' AS table_name, * FROM ({loads_sql.STAGED_INDIVIDUALS})
UNION ALL BY NAME SELECT 'devedores_pj' AS table_name, * FROM ({loads_sql.STAGED_COMPANIES})
"""

STAR_PREVIEW = f"""
SELECT 'dim_naturezas' AS table_name, * FROM ({loads_sql.NATURES})
UNION ALL BY NAME SELECT 'dim_situacoes' AS table_name, * FROM ({loads_sql.STATUSES})
UNION ALL BY NAME SELECT 'dim_devedores' AS table_name, * FROM ({loads_sql.DEBTORS})
UNION ALL BY NAME SELECT 'fatos_cdas' AS table_name, * FROM ({loads_sql.FACTS})
UNION ALL BY NAME SELECT 'jun_cdas_devedores' AS table_name, * FROM ({loads_sql.BRIDGE})
"""
