"""DuckDB reference queries for the statistical jobs that have an exact expected result."""

from arrears.jobs.shared_sql import BASE_CTES

SCORE_CALIBRATION = f"""{BASE_CTES},
closed AS (
    SELECT usable_score AS score, (status_group = 'Quitada')::INT AS paid
    FROM classified WHERE status_group IN ('Quitada', 'Cancelada') AND usable_score IS NOT NULL
)
SELECT len([tenth FOR tenth IN range(1, 10) IF tenth / 10 <= score])::INT AS band,
    count(*) AS closed_debts, sum(paid)::BIGINT AS paid_debts, avg(score) AS mean_score,
    avg(paid) AS paid_rate, avg((score - paid) ** 2) AS brier
FROM closed GROUP BY 1
"""

TIME_TO_PAYMENT = f"""{BASE_CTES},
durations AS (
    SELECT coalesce(tax_group, 'Outros') AS tax_group, status_group,
        greatest(
            if(status_group IN ('Quitada', 'Cancelada'), year(data_situacao), 2024) - ano_inscricao,
            0
        )::INT AS years
    FROM classified
),
counted AS (
    SELECT tax_group, years,
        (sum(count(*)) OVER (PARTITION BY tax_group ORDER BY years DESC))::BIGINT AS at_risk,
        count(*) FILTER (status_group = 'Quitada') AS paid,
        count(*) FILTER (status_group = 'Cancelada') AS cancelled
    FROM durations GROUP BY tax_group, years
),
survival AS (
    SELECT *, product(1 - (paid + cancelled) / at_risk) OVER onwards AS still_open,
        product(1 - (paid + cancelled) / at_risk)
            OVER (onwards ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_before
    FROM counted WINDOW onwards AS (PARTITION BY tax_group ORDER BY years)
)
SELECT * EXCLUDE (open_before),
    sum(paid / at_risk * coalesce(open_before, 1)) OVER (PARTITION BY tax_group ORDER BY years)
        AS paid_share
FROM survival
"""

REGISTRATION_FORECAST = f"""{BASE_CTES},
observed_years AS (
    SELECT DISTINCT natureza, unnest(range(2015, 2025)) AS ano_inscricao
    FROM classified WHERE classified.ano_inscricao BETWEEN 2015 AND 2024
),
yearly AS (
    SELECT natureza, ano_inscricao, count(num_cda) AS debts
    FROM observed_years LEFT JOIN classified USING (natureza, ano_inscricao) GROUP BY ALL
),
trends AS (
    SELECT natureza, unnest([2025, 2026, 2027]) AS ano, sum(debts)::BIGINT AS observed_debts,
        regr_slope(debts, ano_inscricao) AS rise, regr_intercept(debts, ano_inscricao) AS base
    FROM yearly GROUP BY natureza
)
SELECT natureza, ano, observed_debts, round(rise, 6) AS slope,
    round(greatest(base + rise * ano, 0), 6) AS forecast
FROM trends
"""
