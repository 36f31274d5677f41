"""DuckDB reference queries for the summary jobs."""

from arrears.jobs.shared_sql import BASE_CTES

COUNT_BY_NATURE = f"""{BASE_CTES}
SELECT min(natureza) AS name, count(*) AS Quantidade
FROM classified GROUP BY plain_nature ORDER BY plain_nature
"""

BALANCE_BY_NATURE = f"""{BASE_CTES}
SELECT min(natureza) AS name, sum(valor_saldo)::DOUBLE AS Saldo
FROM classified GROUP BY plain_nature ORDER BY plain_nature
"""

REGISTRATIONS_BY_YEAR = f"""{BASE_CTES}
SELECT ano_inscricao AS ano, count(*) AS Quantidade FROM facts GROUP BY ALL ORDER BY ano
"""

STATUS_DISTRIBUTION = f"""{BASE_CTES}
SELECT min(natureza) AS name,
    round(1e7 * count(*) FILTER (status_group = 'Em cobranca') / count(*)) / 1e5 AS em_cobranca,
    round(1e7 * count(*) FILTER (status_group = 'Cancelada') / count(*)) / 1e5 AS Cancelada,
    round(1e7 * count(*) FILTER (status_group = 'Quitada') / count(*)) / 1e5 AS Quitada
FROM classified GROUP BY plain_nature ORDER BY plain_nature
"""

BALANCE_CONCENTRATION = f"""{BASE_CTES},
bucketed AS (
    SELECT tax_group, valor_saldo,
        ntile(100) OVER (PARTITION BY tax_group ORDER BY valor_saldo) AS bucket
    FROM classified WHERE tax_group IS NOT NULL
    QUALIFY sum(valor_saldo) OVER (PARTITION BY tax_group) > 0
),
curve AS (
    SELECT tax_group, bucket,
        100 * sum(valor_saldo) OVER (PARTITION BY tax_group ORDER BY bucket)
            / sum(valor_saldo) OVER (PARTITION BY tax_group) AS share
    FROM bucketed
)
SELECT bucket::INT AS Percentual,
    max(if(tax_group = 'IPTU', share, 0))::DOUBLE AS IPTU,
    max(if(tax_group = 'ISS', share, 0))::DOUBLE AS ISS,
    max(if(tax_group = 'Taxas', share, 0))::DOUBLE AS Taxas,
    max(if(tax_group = 'Multas', share, 0))::DOUBLE AS Multas,
    max(if(tax_group = 'ITBI', share, 0))::DOUBLE AS ITBI
FROM curve WHERE bucket = 1 OR bucket % 5 = 0 GROUP BY bucket ORDER BY bucket
"""

PUBLISHED_FIGURES = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, {key}::VARCHAR AS row_key, field, amount::DOUBLE AS amount
    FROM ({statement}) UNPIVOT (amount FOR field IN ({fields}))"""
    for report, statement, key, fields in (
        (
            "distribuicao_cdas",
            STATUS_DISTRIBUTION,
            "name",
            "em_cobranca AS 'Em cobranca', Cancelada, Quitada",
        ),
        ("inscricoes", REGISTRATIONS_BY_YEAR, "ano", "Quantidade"),
        (
            "montante_acumulado",
            BALANCE_CONCENTRATION,
            "Percentual",
            "IPTU, ISS, Taxas, Multas, ITBI",
        ),
        ("quantidade_cdas", COUNT_BY_NATURE, "name", "Quantidade"),
        ("saldo_cdas", BALANCE_BY_NATURE, "name", "Saldo"),
    )
)
