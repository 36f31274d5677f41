"""DuckDB reference queries for the network jobs that have an exact expected result."""

from arrears.jobs.shared_sql import BASE_CTES

DEBTOR_GROUPS = f"""{BASE_CTES},
labels(id_pessoa, group_id) USING KEY (id_pessoa) AS (
    SELECT DISTINCT id_pessoa, id_pessoa FROM link_pairs
    UNION ALL
    SELECT b.id_pessoa, min(changed.group_id)
    FROM labels changed
    JOIN link_pairs a ON a.id_pessoa = changed.id_pessoa
    JOIN link_pairs b ON b.num_cda = a.num_cda
    JOIN recurring.labels known ON known.id_pessoa = b.id_pessoa
    WHERE changed.group_id < known.group_id GROUP BY b.id_pessoa
),
sizes AS (
    SELECT group_id, count(DISTINCT id_pessoa) AS group_persons,
        count(DISTINCT num_cda) AS group_debts
    FROM labels JOIN link_pairs USING (id_pessoa) GROUP BY group_id
)
SELECT id_pessoa, group_id, group_persons, group_debts FROM labels JOIN sizes USING (group_id)
"""

LIABILITY_REACH = f"""{BASE_CTES},
sources AS (
    SELECT id_pessoa FROM link_pairs GROUP BY id_pessoa ORDER BY count(*) DESC, id_pessoa LIMIT 10
),
reached(id_pessoa, hops, source_id) USING KEY (id_pessoa) AS (
    SELECT id_pessoa, 0, id_pessoa FROM sources
    UNION ALL
    SELECT b.id_pessoa, min(ring.hops) + 1, min(ring.source_id)
    FROM reached ring
    JOIN link_pairs a ON a.id_pessoa = ring.id_pessoa
    JOIN link_pairs b ON b.num_cda = a.num_cda
    ANTI JOIN recurring.reached known ON known.id_pessoa = b.id_pessoa
    GROUP BY b.id_pessoa
)
SELECT * FROM reached
"""

IDENTITIES = rf"""{BASE_CTES},
claims AS (
    SELECT DISTINCT tipo_pessoa, id_pessoa,
        if(regexp_full_match(bare, '\d+') AND length(bare) <= width
            AND padded <> repeat(left(padded, 1), width), padded, NULL) AS tax_id
    FROM (
        SELECT *, translate(tax_id, './-', '') AS bare, if(tipo_pessoa = 'PF', 11, 14) AS width,
            lpad(bare, width, '0') AS padded
        FROM person_lines WHERE id_pessoa IS NOT NULL
    )
),
labels(tipo_pessoa, id_pessoa, identity_id) USING KEY (tipo_pessoa, id_pessoa) AS (
    SELECT DISTINCT tipo_pessoa, id_pessoa, id_pessoa FROM claims
    UNION ALL
    SELECT b.tipo_pessoa, b.id_pessoa, min(changed.identity_id)
    FROM labels changed
    JOIN claims a ON a.tipo_pessoa = changed.tipo_pessoa AND a.id_pessoa = changed.id_pessoa
    JOIN claims b ON b.tipo_pessoa = a.tipo_pessoa AND b.tax_id = a.tax_id
    JOIN recurring.labels known
        ON known.tipo_pessoa = b.tipo_pessoa AND known.id_pessoa = b.id_pessoa
    WHERE changed.identity_id < known.identity_id GROUP BY b.tipo_pessoa, b.id_pessoa
),
sizes AS (
    SELECT tipo_pessoa, identity_id, count(DISTINCT id_pessoa) AS identity_size,
        count(DISTINCT tax_id) AS tax_ids
    FROM labels JOIN claims USING (tipo_pessoa, id_pessoa) GROUP BY ALL
)
SELECT * FROM labels JOIN sizes USING (tipo_pessoa, identity_id)
"""

SIMILAR_NAMES = f"""{BASE_CTES},
names AS (
    SELECT tipo_pessoa,
        trim(regexp_replace(strip_accents(lower(desc_nome)), ' +', ' ', 'g'), ' ') AS name,
        count(*) AS uses
    FROM person_lines WHERE name <> '' GROUP BY ALL
),
shortened AS (
    SELECT DISTINCT tipo_pessoa, name, uses,
        hash(left(name, place) || substr(name, place + 2)) AS rest
    FROM (SELECT *, unnest(range(length(name) + 1)) AS place FROM names)
)
SELECT DISTINCT tipo_pessoa, a.name AS name_a, b.name AS name_b, a.uses AS rows_a, b.uses AS rows_b
FROM shortened a JOIN shortened b USING (tipo_pessoa, rest)
WHERE a.name < b.name AND (
    length(a.name) <> length(b.name)
    OR len([i FOR i IN range(1, length(a.name) + 1) IF a.name[i] <> b.name[i]]) = 1
)
"""
