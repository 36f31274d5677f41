"""DuckDB reference queries for the data quality and audit jobs."""

from arrears.jobs.shared_sql import BASE_CTES

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{key}' AS key_name,
        ({key.replace(",", " || ',' || ")})::VARCHAR AS key_value,
        count(*) AS occurrences, min(line_no) AS first_line_no
    FROM {feed} WHERE key_value <> '' GROUP BY key_value HAVING count(*) > 1"""
    for feed, keys in {
        "feed_debts": "num_cda",
        "feed_natures": "id_natureza_divida",
        "feed_statuses": "cod_situacao_cda",
        "feed_scores": "num_cda",
        "feed_links": "num_cda,id_pessoa",
        "feed_individuals": "id_pessoa num_cpf",
        "feed_companies": "id_pessoa num_cnpj",
    }.items()
    for key in keys.split()
)

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS total_rows,
        count(*) FILTER (coalesce({column}::VARCHAR, '') = '') AS missing_rows,
        min(line_no) FILTER (coalesce({column}::VARCHAR, '') = '') AS first_line_no
    FROM {feed}"""
    for feed, columns in {
        "feed_debts": (
            "num_cda ano_inscricao id_natureza_divida cod_situacao_cda dat_situacao val_saldo"
        ),
        "feed_natures": "id_natureza_divida nom_natureza_divida",
        "feed_statuses": "cod_situacao_cda nom_situacao_cda",
        "feed_scores": "num_cda",
        "feed_links": "num_cda id_pessoa",
        "feed_individuals": "id_pessoa desc_nome",
        "feed_companies": "id_pessoa desc_nome",
    }.items()
    for column in columns.split()
)

ORPHANED_REFERENCES = BASE_CTES + " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{column}' AS column_name, {column} AS missing_key,
        count(*) AS child_rows, min(line_no) AS first_line_no
    FROM {feed} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for feed, column, parent in (
        ("feed_debts", "id_natureza_divida", "feed_natures"),
        ("feed_debts", "cod_situacao_cda", "feed_statuses"),
        ("feed_scores", "num_cda", "feed_debts"),
        ("feed_links", "num_cda", "feed_debts"),
        ("feed_links", "id_pessoa", "person_lines"),
    )
)

OVERSIZED_VALUES = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, line_no, '{column}' AS column_name,
        length({value_sql or column})::INT AS actual_size, {limit} AS allowed_size
    FROM {feed} WHERE actual_size > allowed_size"""
    for feed, column, limit, value_sql in (
        ("feed_debts", "val_saldo", 13, "floor(abs(round(val_saldo, 2)))::VARCHAR"),
        ("feed_natures", "nom_natureza_divida", 255, None),
        ("feed_statuses", "nom_situacao_cda", 255, None),
        ("feed_statuses", "tipo_situacao", 1, None),
        ("feed_individuals", "desc_nome", 255, None),
        ("feed_individuals", "num_cpf", 14, None),
        ("feed_companies", "desc_nome", 255, None),
        ("feed_companies", "num_cnpj", 18, None),
    )
)

FREQUENT_PERSONS = """
SELECT id_pessoa, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM feed_links WHERE id_pessoa IS NOT NULL GROUP BY id_pessoa
QUALIFY estimated_rows * 1000 >= total_rows
"""

DEBT_FEED_RECONCILIATION = f"""{BASE_CTES},
fated AS (
    SELECT l.line_no, l.val_saldo, l.cents, CASE
        WHEN l.num_cda IS NULL THEN 'no_number'
        WHEN l.is_repeat THEN 'repeat'
        WHEN d.bad_column IS NOT NULL THEN 'rejected_in_staging'
        WHEN l.cents < 0 THEN 'negative'
        WHEN f.bad_column IS NOT NULL THEN 'rejected_in_warehouse'
        ELSE 'loaded'
    END AS fate
    FROM debt_lines l
    LEFT JOIN judged_debts d USING (line_no)
    LEFT JOIN judged_facts f USING (line_no)
)
SELECT fate, count(line_no) AS line_count,
    coalesce(sum(val_saldo), 0)::DECIMAL(28, 4) AS raw_total,
    coalesce(sum(cents), 0)::DECIMAL(25, 2) AS rounded_total
FROM unnest(
    ['no_number', 'repeat', 'rejected_in_staging', 'negative', 'rejected_in_warehouse', 'loaded']
) AS fates(fate)
LEFT JOIN fated USING (fate) GROUP BY fate
"""

_DEBT_VALUE_COLUMNS = (
    "ano_inscricao dat_cadastramento id_natureza_divida cod_situacao_cda dat_situacao "
    "cod_fase_cobranca val_saldo"
).split()
_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in _DEBT_VALUE_COLUMNS
)

CONFLICTING_DUPLICATES = f"""
SELECT num_cda, count(*) AS line_count, count(DISTINCT ({", ".join(_DEBT_VALUE_COLUMNS)})) AS versions,
    min(line_no) AS kept_line_no, max(line_no) AS last_line_no,
    first(val_saldo ORDER BY line_no) AS kept_saldo, last(val_saldo ORDER BY line_no) AS last_saldo,
    concat_ws(',', {_CONFLICTING_COLUMN_EXPRS}) AS differing_columns
FROM feed_debts WHERE num_cda IS NOT NULL GROUP BY num_cda HAVING versions > 1
"""

ENTRY_DATE_REPAIRS = f"""{BASE_CTES}
SELECT ano_inscricao AS ano, count(*) AS debts,
    count(*) FILTER (year(entered) >= 1980) AS kept,
    count(*) FILTER (year(entered) < 1980) AS floored,
    count(*) FILTER (dat_cadastramento <> '' AND entered IS NULL) AS unreadable,
    count(*) FILTER (coalesce(dat_cadastramento, '') = '') AS missing,
    count(*) FILTER (year(entered) >= 1980 AND year(entered) <> ano_inscricao) AS other_year
FROM judged_debts WHERE num_cda IS NOT NULL GROUP BY ano_inscricao
"""

NULLIFIED_TAX_IDS = f"""{BASE_CTES}
SELECT p.tipo_pessoa, p.id_pessoa, p.tax_id, holder.id_pessoa AS holder_id,
    count(*) OVER (PARTITION BY p.tipo_pessoa, p.tax_id) + 1 AS claimants,
    (strip_accents(lower(p.desc_nome)) = strip_accents(lower(holder.desc_nome))) IS TRUE
        AS same_name
FROM first_persons p
JOIN first_persons holder ON holder.tipo_pessoa = p.tipo_pessoa AND holder.kept_tax_id = p.tax_id
WHERE p.kept_tax_id IS NULL
"""

PERSON_ID_COLLISIONS = f"""{BASE_CTES}
SELECT id_pessoa, i.desc_nome AS individual_name, c.desc_nome AS company_name,
    i.kept_tax_id AS num_cpf, c.kept_tax_id AS num_cnpj, count(num_cda) AS debts,
    coalesce(sum(valor_saldo), 0)::DECIMAL(25, 2) AS balance
FROM individuals i JOIN companies c USING (id_pessoa) LEFT JOIN owed ON id_devedor = id_pessoa
GROUP BY ALL
"""

DROPPED_LINKS = f"""{BASE_CTES}
SELECT * FROM (
    SELECT *,
        CASE WHEN num_cda IN (SELECT num_cda FROM facts) THEN 'loaded'
            WHEN num_cda IN (SELECT num_cda FROM feed_debts) THEN 'not_loaded'
            ELSE 'unknown' END AS debt_state,
        CASE WHEN id_pessoa IN (SELECT id_devedor FROM debtors) THEN 'loaded'
            WHEN id_pessoa IN (SELECT id_pessoa FROM person_lines) THEN 'not_loaded'
            ELSE 'unknown' END AS debtor_state
    FROM link_pairs
)
WHERE debt_state <> 'loaded' OR debtor_state <> 'loaded'
"""

DEBTS_WITHOUT_DEBTOR = f"""{BASE_CTES}
SELECT num_cda, ano_inscricao, valor_saldo, count(id_pessoa) AS lost_debtors
FROM facts ANTI JOIN owed USING (num_cda) LEFT JOIN link_pairs USING (num_cda) GROUP BY ALL
"""

INVALID_TAX_IDS = """
WITH given AS (
    SELECT 'feed_individuals' AS feed, line_no, id_pessoa, num_cpf AS tax_id, 11 AS width,
        [11, 10, 9, 8, 7, 6, 5, 4, 3, 2] AS weights
    FROM feed_individuals
    UNION ALL
    SELECT 'feed_companies', line_no, id_pessoa, num_cnpj, 14,
        [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    FROM feed_companies
),
summed AS (
    SELECT *, translate(tax_id, './-', '') AS bare, lpad(bare, width, '0') AS plain,
        [ascii(c) - 48 FOR c IN string_split(plain, '')] AS d,
        list_sum([d[i] * weights[i + 1] FOR i IN range(1, width - 1)]) % 11 AS first_rest,
        list_sum([d[i] * weights[i] FOR i IN range(1, width)]) % 11 AS second_rest
    FROM given WHERE tax_id <> ''
)
SELECT feed, line_no, id_pessoa, tax_id, CASE
    WHEN NOT regexp_full_match(bare, '[0-9]+') OR length(bare) > width OR list_unique(d) = 1
        THEN 'unusable'
    WHEN d[width - 1] <> if(first_rest < 2, 0, 11 - first_rest)
        OR d[width] <> if(second_rest < 2, 0, 11 - second_rest) THEN 'check digits'
    WHEN plain <> tax_id THEN 'format'
END AS fault
FROM summed WHERE fault IS NOT NULL
"""
