"""DuckDB reference queries for the exact portfolio reports."""

from arrears.jobs.shared_sql import BASE_CTES

CLASSIFIED_DEBTS = f"""{BASE_CTES}
SELECT num_cda, ano_inscricao, valor_saldo, 2025 - ano_inscricao AS age_years, natureza, situacao,
    tax_group, status_group
FROM classified
"""

CUBE = f"""{BASE_CTES}
SELECT tax_group, status_group, ano, count(*) AS debts,
    coalesce(sum(valor_saldo), 0)::DECIMAL(25, 2) AS balance
FROM (
    SELECT coalesce(tax_group, 'Outros') AS tax_group,
        coalesce(status_group, 'Outros') AS status_group, ano_inscricao AS ano, valor_saldo
    FROM classified
)
GROUP BY CUBE (tax_group, status_group, ano)
"""

AGING = f"""{BASE_CTES},
aged AS (
    SELECT coalesce(tax_group, 'Outros') AS tax_group, valor_saldo, usable_score,
        CASE WHEN ano_inscricao >= 2024 THEN '0-1' WHEN ano_inscricao >= 2020 THEN '2-5'
            WHEN ano_inscricao >= 2015 THEN '6-10' WHEN ano_inscricao >= 2005 THEN '11-20'
            ELSE '21+' END AS age_band
    FROM classified WHERE status_group = 'Em cobranca'
)
SELECT tax_group, age_band, count(*) AS debts, sum(valor_saldo)::DECIMAL(25, 2) AS balance,
    100 * balance::DOUBLE / nullif(sum(balance) OVER (PARTITION BY tax_group), 0)
        AS balance_percent,
    count(usable_score) AS scored_debts,
    coalesce(sum(valor_saldo * usable_score), 0) AS expected_recovery
FROM aged GROUP BY tax_group, age_band
"""

PERCENTILE_BUCKETS = f"""{BASE_CTES}
SELECT num_cda, tax_group, valor_saldo, row_number() OVER up AS rank_no,
    (ntile(100) OVER up)::INT AS bucket,
    (sum(valor_saldo) OVER up)::DECIMAL(25, 2) AS running_balance,
    100 * running_balance::DOUBLE / nullif(sum(valor_saldo) OVER (PARTITION BY tax_group), 0)
        AS running_percent
FROM classified WHERE tax_group IS NOT NULL
WINDOW up AS (PARTITION BY tax_group ORDER BY valor_saldo, num_cda)
"""

BALANCE_SPREAD = f"""{BASE_CTES},
ranked AS (
    SELECT natureza, valor_saldo AS x, count(*) OVER (PARTITION BY natureza) AS n,
        row_number() OVER (PARTITION BY natureza ORDER BY valor_saldo) AS i
    FROM classified
),
quartiles AS (
    SELECT natureza, min(x) FILTER (i = ceil(0.25 * n)) AS p25,
        min(x) FILTER (i = ceil(0.5 * n)) AS p50, min(x) FILTER (i = ceil(0.75 * n)) AS p75
    FROM ranked GROUP BY natureza
)
SELECT natureza, n AS debts, p25, p50, p75, max(x) AS largest,
    count(*) FILTER (x > p75 + 3 * (p75 - p25)) AS extreme_debts,
    sum((2 * i - n - 1) * x)::DOUBLE / nullif(n * sum(x), 0) AS gini
FROM ranked JOIN quartiles USING (natureza) GROUP BY natureza, n, p25, p50, p75
"""

COLLECTION_WORKLIST = f"""{BASE_CTES},
candidates AS (
    SELECT num_cda, valor_saldo,
        (valor_saldo::DECIMAL(30, 2) * usable_score::VARCHAR::DECIMAL(7, 6))::DECIMAL(23, 8)
            AS expected_recovery
    FROM classified WHERE status_group = 'Em cobranca' AND usable_score IS NOT NULL
)
SELECT row_number() OVER down AS rank_no, *,
    100 * (sum(expected_recovery) OVER down)::DOUBLE / nullif(sum(expected_recovery) OVER (), 0)
        AS cumulative_percent
FROM candidates WINDOW down AS (ORDER BY expected_recovery DESC, num_cda)
QUALIFY 5 * (sum(expected_recovery) OVER down - expected_recovery)
    < 4 * sum(expected_recovery) OVER ()
"""

AUDIT_SAMPLE = f"""{BASE_CTES},
laid_out AS (
    SELECT num_cda, valor_saldo, sum(valor_saldo) OVER (ORDER BY num_cda) AS so_far FROM facts
),
points AS (
    SELECT (SELECT sum(valor_saldo) FROM facts) AS in_all, 2 * k - 1 AS halves
    FROM range(1, 501) AS numbers(k)
)
SELECT num_cda, valor_saldo, count(*)::INT AS hits, sum(in_all)::DOUBLE / 500 AS represented_balance
FROM laid_out JOIN points
    ON in_all * halves > (so_far - valor_saldo) * 1000 AND in_all * halves <= so_far * 1000
GROUP BY num_cda, valor_saldo
"""
