"""DuckDB reference queries for the debt file and debt change jobs."""

from arrears.jobs.shared_sql import BASE_CTES, TIMESTAMP_PATTERN

_INTEGER_PATTERN = r"-?\d+"
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_FIELD_FORMATS = {
    "num_cda": (_INTEGER_PATTERN, "BIGINT"),
    "ano_inscricao": (_INTEGER_PATTERN, "INT"),
    "dat_cadastramento": (TIMESTAMP_PATTERN, "TIMESTAMP"),
    "id_natureza_divida": (_INTEGER_PATTERN, "BIGINT"),
    "cod_situacao_cda": (_INTEGER_PATTERN, "BIGINT"),
    "dat_situacao": (TIMESTAMP_PATTERN, "TIMESTAMP"),
    "cod_fase_cobranca": (_INTEGER_PATTERN, "INT"),
    "val_saldo": (_INTEGER_PATTERN + r"(\.\d+)?", "DECIMAL(15, 2)"),
}
_EXTRACT_EXPRS = ", ".join(
    f"""if(malformed, NULL, nullif(l.fields[list_position(names, '{name.replace("_", "")}')], ''))
        AS {name}"""
    for name in _FIELD_FORMATS
)
_CAST_EXPRS = ", ".join(
    f"""if(regexp_full_match({name}, '{pattern}')
        AND ('{data_type}' <> 'TIMESTAMP' OR {name} NOT LIKE '0000%'),
        try_cast({name} AS {data_type}), NULL) AS {name}"""
    for name, (pattern, data_type) in _FIELD_FORMATS.items()
)
_CAST_FAILURE_EXPRS = ", ".join(
    f"if(r.{name} IS NOT NULL AND t.{name} IS NULL, '{name}', NULL)"
    for name in _FIELD_FORMATS
    if name != "dat_cadastramento"
)

_FILE_CTES = f"""{BASE_CTES},
split_lines AS (
    SELECT file_id, line_no,
        if(line_no = 1 AND unicode(line_text) = 65279, line_text[2:], line_text) AS line,
        if(regexp_full_match(line || ',', '(?:{_FIELD_PATTERN})+'), [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN}', 1)
        ], NULL) AS fields
    FROM debt_file_lines WHERE line <> ''
),
headers AS (SELECT *, [lower(f) FOR f IN fields] AS names FROM split_lines WHERE line_no = 1),
read_lines AS (
    SELECT file_id, l.line_no, (len(l.fields) = len(names)) IS NOT TRUE AS malformed, {_EXTRACT_EXPRS}
    FROM split_lines l LEFT JOIN headers h USING (file_id) WHERE l.line IS DISTINCT FROM h.line
),
typed_lines AS (SELECT file_id, line_no, {_CAST_EXPRS} FROM read_lines WHERE NOT malformed),
conformed AS (
    SELECT t.* REPLACE (
            if(year(t.dat_cadastramento) < 1980, TIMESTAMP '1980-01-01', t.dat_cadastramento)
                AS dat_cadastramento
        ),
        concat_ws(',', {_CAST_FAILURE_EXPRS}) AS bad_columns
    FROM typed_lines t JOIN read_lines r USING (file_id, line_no)
)
"""
_FACT_COLUMNS = (
    "num_cda, ano_inscricao, data_situacao, valor_saldo, fk_natureza, fk_situacao"
)
_CODE_LOOKUP_JOINS = """
    JOIN crosswalk ON old_id = id_natureza_divida JOIN statuses ON id_situacao = cod_situacao_cda
"""

FILE_FIELDS = f"{_FILE_CTES} SELECT * FROM read_lines"
CONFORMED_FILE_FIELDS = f"{_FILE_CTES} SELECT * FROM conformed"

FACTS_WITH_FILES = f"""{_FILE_CTES}
SELECT {_FACT_COLUMNS}, NULL::BIGINT AS file_id FROM facts
UNION ALL
SELECT num_cda, ano_inscricao, dat_situacao, val_saldo, id_natureza, id_situacao, file_id
FROM (
    SELECT * FROM conformed WHERE num_cda IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY num_cda ORDER BY file_id, line_no) = 1
)
{_CODE_LOOKUP_JOINS} ANTI JOIN facts USING (num_cda)
WHERE bad_columns = '' AND ano_inscricao IS NOT NULL AND dat_situacao IS NOT NULL AND val_saldo >= 0
"""

MERGE_CTES = f"""{BASE_CTES},
versions AS (
    SELECT {_FACT_COLUMNS}, NULL::BIGINT AS change_id FROM facts
    UNION ALL
    SELECT num_cda, ano_inscricao, dat_situacao, try_cast(round(val_saldo, 2) AS DECIMAL(15, 2)),
        id_natureza, id_situacao, change_id
    FROM debt_changes {_CODE_LOOKUP_JOINS}
    WHERE num_cda IS NOT NULL AND ano_inscricao IS NOT NULL AND dat_situacao IS NOT NULL
        AND abs(round(val_saldo, 2)) < 10000000000000
),
merged AS (
    SELECT * FROM versions
    QUALIFY valor_saldo >= 0 AND row_number()
        OVER (PARTITION BY num_cda ORDER BY data_situacao DESC, change_id DESC NULLS LAST) = 1
)
"""

FACTS_WITH_CHANGES = f"{MERGE_CTES} SELECT * FROM merged"

BALANCE_MOVEMENT = f"""{MERGE_CTES},
compared AS (
    SELECT f.fk_natureza AS was, m.fk_natureza AS now, f.valor_saldo AS old, m.valor_saldo AS new,
        unnest(list_distinct([was, now])) AS id_natureza
    FROM facts f FULL JOIN merged m USING (num_cda)
)
SELECT id_natureza, natureza,
    sum(if(was = id_natureza, old, 0))::DECIMAL(25, 2) AS opening,
    sum(if(was IS NULL, new, 0))::DECIMAL(25, 2) AS inserted,
    sum(if(now IS NULL, old, 0))::DECIMAL(25, 2) AS removed,
    sum(if(now = id_natureza AND was <> now, new, 0))::DECIMAL(25, 2) AS moved_in,
    sum(if(was = id_natureza AND was <> now, old, 0))::DECIMAL(25, 2) AS moved_out,
    sum(if(was = now, new - old, 0))::DECIMAL(25, 2) AS revalued,
    sum(if(now = id_natureza, new, 0))::DECIMAL(25, 2) AS closing
FROM compared JOIN natures USING (id_natureza) GROUP BY id_natureza, natureza
"""

_HISTORY_CTES = f"""{BASE_CTES},
states AS (
    SELECT * FROM (
        SELECT num_cda, cod_situacao_cda, dat_situacao, cents, NULL AS change_id FROM judged_debts
        UNION ALL
        SELECT num_cda, cod_situacao_cda, dat_situacao, round(val_saldo, 2), change_id
        FROM debt_changes
    )
    WHERE num_cda IS NOT NULL AND cod_situacao_cda IS NOT NULL AND dat_situacao IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY num_cda, dat_situacao ORDER BY change_id DESC NULLS LAST) = 1
),
runs AS (
    SELECT num_cda, cod_situacao_cda, min(dat_situacao) AS valid_from, count(*) AS states
    FROM (
        SELECT *, row_number() OVER (PARTITION BY num_cda ORDER BY dat_situacao)
            - row_number() OVER (PARTITION BY num_cda, cod_situacao_cda ORDER BY dat_situacao)
            AS run
        FROM states
    )
    GROUP BY num_cda, cod_situacao_cda, run
),
periods AS (
    SELECT num_cda, (row_number() OVER onwards)::INT AS period_no, cod_situacao_cda, valid_from,
        lead(valid_from) OVER onwards AS valid_to, states,
        lead(cod_situacao_cda) OVER onwards AS to_status
    FROM runs WINDOW onwards AS (PARTITION BY num_cda ORDER BY valid_from)
)
"""

STATUS_HISTORY = f"{_HISTORY_CTES} SELECT * EXCLUDE (to_status) FROM periods"

STATUS_TRANSITIONS = f"""{_HISTORY_CTES}
SELECT cod_situacao_cda AS from_status, to_status, count(*) AS moves,
    count(DISTINCT num_cda) AS debts,
    count(*) / sum(count(*)) OVER (PARTITION BY cod_situacao_cda) AS share,
    avg((epoch_us(valid_to) - epoch_us(valid_from)) / 86400e6) AS mean_days
FROM periods WHERE to_status IS NOT NULL GROUP BY cod_situacao_cda, to_status
"""

MONTH_END_PORTFOLIO = f"""{_HISTORY_CTES},
months AS (SELECT last_day(make_date(2025, month, 1)) AS month_end FROM range(1, 13) AS m(month)),
standing AS (
    SELECT * FROM states JOIN months ON dat_situacao::DATE <= month_end
    QUALIFY dat_situacao = max(dat_situacao) OVER (PARTITION BY num_cda, month_end)
)
SELECT month_end, cod_situacao_cda, count(*) AS debts, sum(cents)::DECIMAL(25, 2) AS balance
FROM standing WHERE cents >= 0 AND cents < 10000000000000 GROUP BY ALL
"""

CLOSURES_BY_MONTH = f"""{BASE_CTES},
states AS (
    FROM (
        SELECT change_id, num_cda, cod_situacao_cda, dat_situacao, round(val_saldo, 2) AS cents
        FROM debt_changes
        UNION ALL
        SELECT NULL, num_cda, fk_situacao, data_situacao, valor_saldo FROM facts
    )
    WHERE num_cda IS NOT NULL AND cod_situacao_cda IS NOT NULL AND dat_situacao IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY num_cda, dat_situacao ORDER BY change_id DESC) = 1
),
steps AS (
    SELECT dat_situacao, status_group,
        coalesce(status_group IN ('Quitada', 'Cancelada'), false) AS closed,
        lag(closed) OVER in_time AS was_closed, lag(cents) OVER in_time AS earlier
    FROM states LEFT JOIN statuses ON id_situacao = cod_situacao_cda
    WINDOW in_time AS (PARTITION BY num_cda ORDER BY dat_situacao)
)
SELECT date_trunc('month', dat_situacao)::DATE AS month, status_group AS closed_as,
    count(*) AS closures,
    sum(if(earlier >= 0 AND earlier < 10000000000000, earlier, 0))::DECIMAL(25, 2) AS balance,
    count(*) - count(was_closed) AS unknown_balances
FROM steps WHERE closed AND was_closed IS NOT TRUE GROUP BY ALL
"""

STATUSES_AS_OF_REQUEST = f"""{BASE_CTES}
SELECT request_id, f.num_cda, requested_at, fk_situacao AS loaded_status,
    coalesce(c.cod_situacao_cda, fk_situacao) AS known_status,
    known_status <> loaded_status AS stale
FROM lookup_requests r
JOIN facts f ON f.num_cda = try_cast(regexp_extract(r.num_cda, '^ *([0-9]+) *$', 1) AS BIGINT)
LEFT JOIN debt_changes c ON c.num_cda = f.num_cda AND received_at <= requested_at
    AND dat_situacao >= data_situacao AND cod_situacao_cda IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY dat_situacao DESC, change_id DESC) = 1
"""

MERGED_DEBTORS = rf"""{BASE_CTES},
taxed AS (
    SELECT d.id_devedor, d.tipo_pessoa, nome, line_no,
        translate(tax_id, './-', '') AS bare, if(d.tipo_pessoa = 'PF', 11, 14) AS width,
        lpad(bare, width, '0') AS padded,
        if(regexp_full_match(bare, '\d+') AND length(bare) <= width
            AND padded <> repeat(left(padded, 1), width), padded, NULL) AS usable
    FROM debtors d JOIN first_persons p ON id_pessoa = id_devedor AND p.tipo_pessoa = d.tipo_pessoa
),
moves AS (
    SELECT *, if(usable IS NULL, id_devedor,
        first(id_devedor) OVER (PARTITION BY tipo_pessoa, usable ORDER BY line_no)) AS survivor
    FROM taxed
),
passed AS (SELECT DISTINCT survivor, num_cda, valor_saldo FROM owed JOIN moves USING (id_devedor))
SELECT id_devedor, tipo_pessoa, nome, usable AS cpf_cnpj,
    (SELECT count(*) FROM moves m WHERE m.survivor = s.id_devedor) AS merged_ids,
    (SELECT count(*) FROM passed p WHERE p.survivor = s.id_devedor) AS debts,
    (SELECT coalesce(sum(valor_saldo), 0) FROM passed p WHERE p.survivor = s.id_devedor)
        ::DECIMAL(25, 2) AS balance
FROM moves s WHERE id_devedor = survivor
"""
