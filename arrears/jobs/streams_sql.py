"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from arrears.jobs.shared_sql import BASE_CTES
from arrears.jobs.updates_sql import MERGE_CTES

LIVE_FACTS = f"""{BASE_CTES}
SELECT num_cda, ano_inscricao, data_situacao, valor_saldo, fk_natureza, fk_situacao,
    prob_recuperacao
FROM facts
"""

DEBTOR_BALANCES = f"""{BASE_CTES}
SELECT id_devedor, tipo_pessoa, count(*) AS debts, sum(valor_saldo)::DECIMAL(25, 2) AS balance
FROM owed GROUP BY ALL
"""

CURRENT_DEBTS = """
SELECT num_cda, change_id, dat_situacao, cod_situacao_cda, val_saldo,
    count(DISTINCT change_id) OVER (PARTITION BY num_cda) AS changes
FROM debt_changes WHERE num_cda IS NOT NULL AND dat_situacao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY num_cda ORDER BY dat_situacao DESC, change_id DESC) = 1
"""

NATURE_TOTALS = f"""{MERGE_CTES}
SELECT id_natureza, natureza, count(*) AS debts, sum(valor_saldo)::DECIMAL(25, 2) AS balance
FROM merged JOIN natures ON id_natureza = fk_natureza GROUP BY ALL
"""

DAILY_STATUS_CHANGES = """
SELECT dat_situacao::DATE AS status_day, cod_situacao_cda,
    count(DISTINCT change_id) FILTER (NOT is_late) AS changes,
    count(DISTINCT num_cda) FILTER (NOT is_late) AS debts,
    count(DISTINCT change_id) FILTER (is_late) AS late_changes
FROM (SELECT *, received_at > dat_situacao + INTERVAL 168 HOURS AS is_late FROM debt_changes)
WHERE num_cda IS NOT NULL AND cod_situacao_cda IS NOT NULL AND dat_situacao IS NOT NULL
GROUP BY ALL
"""

REOPENED_DEBTS = f"""{BASE_CTES}
SELECT change_id, num_cda, dat_situacao AS reopened_at,
    lag(change_id) OVER onwards AS closed_change_id, lag(dat_situacao) OVER onwards AS closed_at,
    lag(status_group) OVER onwards AS closed_as
FROM (SELECT DISTINCT * FROM debt_changes) JOIN statuses ON id_situacao = cod_situacao_cda
WHERE num_cda IS NOT NULL AND dat_situacao IS NOT NULL AND status_group IS NOT NULL
WINDOW onwards AS (PARTITION BY num_cda ORDER BY dat_situacao, change_id)
QUALIFY status_group = 'Em cobranca' AND closed_as IN ('Quitada', 'Cancelada')
"""
