"""DuckDB reference queries for the debtor reports."""

from arrears.jobs.shared_sql import BASE_CTES

EXPOSURE = f"""{BASE_CTES}
SELECT id_devedor, nome, tipo_pessoa, count(*) AS debts,
    count(*) FILTER (sharers > 1) AS shared_debts, sum(valor_saldo)::DECIMAL(25, 2) AS balance,
    sum(valor_saldo::DOUBLE / sharers) AS apportioned_balance, min(ano_inscricao) AS oldest_year
FROM (SELECT *, count(*) OVER (PARTITION BY num_cda) AS sharers FROM owed)
GROUP BY ALL
"""

STATEMENTS = f"""{BASE_CTES}
SELECT id_devedor, row_number() OVER items AS item_no,
    num_cda, ano_inscricao, natureza, valor_saldo,
    (sum(valor_saldo) OVER items)::DECIMAL(25, 2) AS running_balance,
    (sum(valor_saldo) OVER (PARTITION BY id_devedor))::DECIMAL(25, 2) AS total_balance
FROM owed WINDOW items AS (PARTITION BY id_devedor ORDER BY ano_inscricao, num_cda)
"""

TOP_BY_TAX_GROUP = f"""{BASE_CTES}
SELECT tax_group,
    row_number() OVER (PARTITION BY tax_group ORDER BY sum(valor_saldo) DESC, id_devedor)::INT
        AS rank_no,
    id_devedor, nome, count(*) AS debts, sum(valor_saldo)::DECIMAL(25, 2) AS balance
FROM owed WHERE tax_group IS NOT NULL AND status_group = 'Em cobranca'
GROUP BY tax_group, id_devedor, nome QUALIFY rank_no <= 20
"""

CONCENTRATION = f"""{BASE_CTES},
totals AS (SELECT id_devedor, sum(valor_saldo)::DECIMAL(25, 2) AS balance FROM owed GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER down AS rank_no, sum(balance) OVER down AS so_far,
        sum(balance) OVER () AS in_all
    FROM totals WINDOW down AS (ORDER BY balance DESC, id_devedor)
)
SELECT id_devedor, balance, rank_no, 100 * so_far::DOUBLE / nullif(in_all, 0) AS cumulative_percent,
    CASE WHEN so_far - balance < 0.80 * in_all THEN 'A'
        WHEN so_far - balance < 0.95 * in_all THEN 'B' ELSE 'C' END AS size_class
FROM ranked
"""

CO_DEBTOR_PAIRS = f"""{BASE_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY id_devedor) AS debts FROM owed)
SELECT a.id_devedor AS debtor_a, b.id_devedor AS debtor_b, count(*) AS shared_debts,
    sum(a.valor_saldo)::DECIMAL(25, 2) AS shared_balance,
    count(*) / (a.debts + b.debts - count(*)) AS overlap
FROM counted a JOIN counted b ON a.num_cda = b.num_cda AND a.id_devedor < b.id_devedor
GROUP BY a.id_devedor, b.id_devedor, a.debts, b.debts
"""

COMPANY_GROUP_EXPOSURE = rf"""{BASE_CTES},
branches AS (
    SELECT id_devedor, lpad(translate(cpf_cnpj, './-', ''), 14, '0') AS cnpj
    FROM debtors
    WHERE tipo_pessoa = 'PJ' AND regexp_full_match(translate(cpf_cnpj, './-', ''), '\d{{1,14}}')
)
SELECT left(cnpj, 8) AS cnpj_root, count(DISTINCT id_devedor) AS debtors,
    count(DISTINCT cnpj) AS branches, count(DISTINCT num_cda) AS debts,
    coalesce(sum(valor_saldo) FILTER (mention = 1), 0)::DECIMAL(25, 2) AS balance
FROM (
    SELECT *, row_number() OVER (PARTITION BY left(cnpj, 8), num_cda) AS mention
    FROM branches LEFT JOIN owed USING (id_devedor) WHERE cnpj <> repeat(left(cnpj, 1), 14)
)
GROUP BY cnpj_root
"""
