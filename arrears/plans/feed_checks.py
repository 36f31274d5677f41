"""Data quality checks on the raw feeds, before any deduplication or cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr, when

from arrears import model
from arrears.functions.values import has_valid_check_digits, normalize_tax_id
from arrears.operators.constraints import (
    check_column_types,
    check_foreign_key,
    check_not_null,
    check_unique,
)
from arrears.operators.dedup import union_all
from arrears.operators.sizing import coalesce_scan
from arrears.sources.inputs import Tables

UNIQUE_KEYS = (
    ("feed_debts", ["num_cda"]),
    ("feed_natures", ["id_natureza_divida"]),
    ("feed_statuses", ["cod_situacao_cda"]),
    ("feed_scores", ["num_cda"]),
    ("feed_links", ["num_cda", "id_pessoa"]),
    ("feed_individuals", ["id_pessoa"]),
    ("feed_individuals", ["num_cpf"]),
    ("feed_companies", ["id_pessoa"]),
    ("feed_companies", ["num_cnpj"]),
)

# (child feed, foreign key column, parent feeds). The column has the same name in the parents.
FOREIGN_KEYS = (
    ("feed_debts", "id_natureza_divida", ["feed_natures"]),
    ("feed_debts", "cod_situacao_cda", ["feed_statuses"]),
    ("feed_scores", "num_cda", ["feed_debts"]),
    ("feed_links", "num_cda", ["feed_debts"]),
    ("feed_links", "id_pessoa", ["feed_individuals", "feed_companies"]),
)

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14


def find_duplicate_keys(feeds: Tables) -> DataFrame:
    """Return each duplicate key value with its ``occurrences`` and first line number."""
    return union_all(
        check_unique(feeds[feed], key, "line_no").selectExpr(
            f"'{feed}' AS feed",
            f"'{','.join(key)}' AS key_name",
            f"concat_ws(',', {', '.join(f'string({column})' for column in key)}) AS key_value",
            "occurrences",
            "first_line_no",
        )
        for feed, key in UNIQUE_KEYS
    )


def count_missing_values(feeds: Tables) -> DataFrame:
    """Count missing values in each feed column required by a target table."""
    required_columns = {
        feed: table.required for table, feed in model.STAGING_TABLE_FEEDS.items()
    }
    required_columns["feed_debts"].append("dat_situacao")
    return union_all(
        check_not_null(feeds[feed], columns, "line_no").selectExpr(
            f"'{feed}' AS feed", "*"
        )
        for feed, columns in required_columns.items()
    )


def find_undefined_references(feeds: Tables) -> DataFrame:
    """Return foreign key values (codes, debts or persons) missing from their parent feeds."""

    def find_orphan_keys(feed: str, column: str, parents: list[str]) -> DataFrame:
        parent_keys = union_all(feeds[parent].select(column) for parent in parents)
        orphans = check_foreign_key(feeds[feed], column, parent_keys, column, "line_no")
        return orphans.selectExpr(
            f"'{feed}' AS feed", f"'{column}' AS column_name", "*"
        )

    return union_all(find_orphan_keys(*foreign_key) for foreign_key in FOREIGN_KEYS)


def find_oversized_values(feeds: Tables) -> DataFrame:
    """Return strings and amounts that exceed the length or precision of their target column."""
    violations = []
    for table, feed in model.STAGING_TABLE_FEEDS.items():
        sized_types = {
            name: sql_type for name, sql_type in table.types.items() if "(" in sql_type
        }
        if sized_types:
            violations.append(
                check_column_types(feeds[feed], sized_types).selectExpr(
                    f"'{feed}' AS feed",
                    "line_no",
                    "column_name",
                    "actual_size",
                    "allowed_size",
                )
            )
    return union_all(violations)


def find_invalid_tax_ids(feeds: Tables) -> DataFrame:
    """Return lines whose tax id is invalid or not normalized, with the reason in ``fault``."""

    def check_tax_ids(kind: model.PersonKind) -> DataFrame:
        is_valid = has_valid_check_digits(
            "plain", kind.tax_id_digits, kind.top_check_weight
        )
        failure_reason = (
            when(col("plain").isNull(), "unusable")
            .when(~is_valid, "check digits")
            .when(col("plain") != col("tax_id"), "format")
        )
        # explode() blocks predicate pushdown, which would inline the parsing once per digit.
        return (
            feeds[kind.feed]
            .withColumnRenamed(kind.tax_id, "tax_id")
            .selectExpr(f"'{kind.feed}' AS feed", "line_no", "id_pessoa", "tax_id")
            .where("tax_id <> ''")
            .withColumn("plain", normalize_tax_id("tax_id", kind.tax_id_digits))
            .withColumn("fault", explode(array(failure_reason)))
            .where("fault IS NOT NULL")
            .drop("plain")
        )

    return union_all(map(check_tax_ids, model.PERSON_KINDS))


def profile_columns(feeds: Tables) -> DataFrame:
    """Compute each column's row count, null count, max length and HLL cardinality in one scan."""

    def build_profile_sql(feed: str, column: str, data_type: str) -> str:
        max_length = f"max(length({column}))" if data_type == "string" else "int(NULL)"
        sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return f"""struct(
            '{feed}' AS feed, '{column}' AS column_name, count(*) AS total_rows,
            count_if({column} IS NULL) AS null_rows, {max_length} AS longest,
            hll_sketch_estimate({sketch}) AS distinct_values
        )"""

    return union_all(
        coalesce_scan(feeds[feed])
        .selectExpr(
            f"array({', '.join(build_profile_sql(feed, *c) for c in schema.items())}) AS profiles"
        )
        .selectExpr("inline(profiles)")
        for feed, schema in model.FEED_SCHEMAS.items()
    )


def find_frequent_persons(links: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find persons on at least ``min_support`` of link lines, e.g. placeholders and large debtors.

    The first scan uses a fixed number of counters and yields at most ``2 / min_support``
    candidates, with no false negatives. The second counts only those, so the feed is never shuffled.
    """
    persons = links.select("id_pessoa").where("id_pessoa IS NOT NULL")
    frequent_items = coalesce_scan(persons).freqItems(["id_pessoa"], min_support / 2)
    candidates = frequent_items.selectExpr("explode(id_pessoa_freqItems) AS candidate")
    joined = persons.join(broadcast(candidates), expr("id_pessoa = candidate"), "left")
    counts = joined.groupBy("candidate").count()
    return (
        counts.selectExpr(
            "collect_list(struct(candidate AS id_pessoa, count AS estimated_rows)) AS persons",
            "sum(count) AS total_rows",
        )
        .selectExpr("inline(persons)", "total_rows")
        .where(
            f"id_pessoa IS NOT NULL AND estimated_rows >= total_rows * {min_support:.10f}"
        )
    )
