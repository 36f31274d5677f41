"""Entity resolution for person records. Individuals and companies are resolved separately."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    expr,
    lit,
    log10,
    regexp_extract_all,
    size,
)

from arrears import model
from arrears.functions.text import empty_to_null, fold_name
from arrears.functions.values import normalize_tax_id
from arrears.operators.aggregates import count_by
from arrears.operators.dedup import union_all
from arrears.operators.graph import find_connected_groups
from arrears.operators.pairs import find_one_edit_pairs
from arrears.operators.skew import (
    distinct_with_totals,
    find_column_hot_keys,
    salted_join,
    with_group_totals,
)
from arrears.parallel import map_concurrently, run_concurrently
from arrears.plans.networks import filter_complete_links
from arrears.sources.inputs import Tables
from arrears.sources.scratch import materialize

# Match scoring: each informative token in the shared name adds one point. A typo between the two
# spellings costs half a point. A name from any line but an id's first costs two, because those
# lines often belong to someone else. A shared co-debtor group adds two points if it has no other
# members, and one point less for each tenfold increase in size.
MIN_MATCH_SCORE = 2.5
TYPO_POINTS = 0.5
ALTERNATE_NAME_POINTS = 2.0
CO_DEBTOR_GROUP_POINTS = 2.0
# Normalized tokens with no identifying value: name particles, legal forms and placeholder words.
NAME_STOP_WORDS = (
    "das dos cia eireli epp ltda desconhecido ignorado informado nao nome sem".split()
)


def _normalize_person_lines(feeds: Tables, kind: model.PersonKind) -> DataFrame:
    """Return each person feed line with normalized ``name`` and ``tax_id`` (null if unusable)."""
    return feeds[kind.feed].select(
        lit(kind.tag).alias("tipo_pessoa"),
        "line_no",
        "id_pessoa",
        empty_to_null(fold_name("desc_nome")).alias("name"),
        normalize_tax_id(kind.tax_id, kind.tax_id_digits).alias("tax_id"),
    )


def resolve_identities(feeds: Tables) -> DataFrame:
    """Map each person id to an identity: its connected component over shared tax ids."""

    def resolve_kind(kind: model.PersonKind) -> DataFrame:
        lines = _normalize_person_lines(feeds, kind).where("id_pessoa IS NOT NULL")
        edges = lines.selectExpr("id_pessoa", "bigint(tax_id) AS tax_id")
        return find_connected_groups(edges, "id_pessoa", "tax_id").selectExpr(
            f"'{kind.tag}' AS tipo_pessoa",
            "id_pessoa",
            "group_id AS identity_id",
            "members AS identity_size",
            "keys AS tax_ids",
        )

    spark = feeds[model.INDIVIDUAL.feed].sparkSession
    return union_all(map_concurrently(spark, resolve_kind, model.PERSON_KINDS))


def _count_names(lines: DataFrame) -> DataFrame:
    counts = count_by(lines, ["tipo_pessoa", "name"], "uses")
    return materialize(counts).where("name IS NOT NULL")


def find_similar_names(feeds: Tables) -> DataFrame:
    """Return all pairs of normalized names at edit distance 1, with each name's line count."""
    names = _count_names(
        union_all(_normalize_person_lines(feeds, kind) for kind in model.PERSON_KINDS)
    )
    return find_one_edit_pairs(names, "name", within="tipo_pessoa").selectExpr(
        "a.tipo_pessoa",
        "a.name AS name_a",
        "b.name AS name_b",
        "a.uses AS rows_a",
        "b.uses AS rows_b",
    )


def _build_name_blocking_keys(records: DataFrame) -> DataFrame:
    """Return each ``name`` with its blocking keys (``spelling``) and their scores (``points``).

    A name that appears on multiple lines gets an exact-match key. Each pair of names at edit
    distance 1 also shares a key.
    """
    tokens = regexp_extract_all("name", lit(r"\p{L}{3,}"), 0)
    name_score = size(array_except(tokens, lit(NAME_STOP_WORDS))).cast("double")
    names = _count_names(records).withColumn("points", name_score).where("points > 0")
    fuzzy_keys = find_one_edit_pairs(names, "name", within="tipo_pessoa").selectExpr(
        "explode(array(a.name, b.name)) AS name",
        "xxhash64(a.name, b.name) AS spelling",
        f"least(a.points, b.points) - {TYPO_POINTS} AS points",
    )
    exact_keys = names.where("uses > 1").selectExpr("name", "xxhash64(name)", "points")
    return materialize(fuzzy_keys.union(exact_keys))


def _find_co_debtor_groups(links: DataFrame) -> DataFrame:
    """Return each person's co-debtor groups of two or more members, with their ``circle_size``.

    A group (``circle``) is either the debtors of one debt or everyone who owes a debt with the same
    set of co-debtors. Each set is fingerprinted by the XOR of its hashes to avoid enumerating pairs.
    """
    shared_links = distinct_with_totals(
        links,
        "num_cda",
        sharers=count("*"),
        everyone=expr("bit_xor(xxhash64(id_pessoa))"),
    ).where("sharers > 1")
    group_keys = """stack(2,
        'shared debt', xxhash64('debt', num_cda),
        'shared co-debtors', everyone ^ xxhash64(id_pessoa)
    ) AS (evidence, circle)"""
    members = materialize(shared_links.selectExpr("id_pessoa", group_keys))
    members_with_size = distinct_with_totals(members, "circle", circle_size=count("*"))
    return materialize(members_with_size.where("circle_size > 1"))


def _build_name_variant_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ids without a tax id, each with its earliest name, and all ids' name variants.

    Each line contributes a name variant with that line's tax id, falling back to the id's earliest.
    """
    lines = lines.where("id_pessoa IS NOT NULL")
    first_value_aggs = {
        f"first_{column}": expr(
            f"min_by({column}, if({column} IS NULL, NULL, line_no))"
        )
        for column in ("name", "tax_id")
    }
    lines = materialize(
        with_group_totals(
            lines,
            "id_pessoa",
            find_column_hot_keys(lines, "id_pessoa"),
            **first_value_aggs,
        ).selectExpr(
            "tipo_pessoa",
            "id_pessoa",
            "name",
            "name = first_name AS is_first",
            "coalesce(tax_id, first_tax_id) AS tax_id",
            "first_tax_id IS NULL AND name <=> first_name AS is_record",
        )
    )
    records = (
        lines.where("is_record").select("tipo_pessoa", "id_pessoa", "name").distinct()
    )
    named_lines = lines.where("name IS NOT NULL")
    hot_keys = find_column_hot_keys(lines, "name")
    named_lines = salted_join(
        named_lines,
        _build_name_blocking_keys(lines),
        "name",
        "inner",
        hot=hot_keys,
        spread_by="id_pessoa",
    )
    adjusted_score = f"points - if(is_first, 0, {ALTERNATE_NAME_POINTS}) AS points"
    variants = named_lines.selectExpr(
        "id_pessoa", "tax_id", "spelling", adjusted_score
    ).distinct()
    return records, materialize(variants)


def _select_match_evidence(
    variants: DataFrame, co_debtor_groups: DataFrame, min_score: float
) -> DataFrame:
    """Return ids by match key (``clue``) where the score reaches ``min_score``.

    A key is kept only if it links multiple ids and has no conflicting tax ids.
    """
    name_matches = variants.where(col("points") >= min_score).withColumn(
        "evidence", lit("name")
    )
    hot_keys = find_column_hot_keys(co_debtor_groups, "id_pessoa")
    score = col("points") + CO_DEBTOR_GROUP_POINTS - log10(col("circle_size") - 1)
    group_matches = salted_join(
        co_debtor_groups,
        variants,
        "id_pessoa",
        "inner",
        hot=hot_keys,
        spread_by="circle",
    )
    candidates = materialize(
        union_all([name_matches, group_matches.where(score >= min_score)]).selectExpr(
            "id_pessoa", "tax_id", "evidence", "xxhash64(spelling, circle) AS clue"
        )
    )
    min_max_aggs = {
        f"{agg}_{column}": expr(f"{agg}({column})")
        for agg in ("min", "max")
        for column in ("id_pessoa", "tax_id")
    }
    with_bounds = with_group_totals(
        candidates, "clue", find_column_hot_keys(candidates, "clue"), **min_max_aggs
    )
    valid_matches = with_bounds.where(
        "min_id_pessoa < max_id_pessoa AND min_tax_id <=> max_tax_id"
    )
    return materialize(valid_matches.select("id_pessoa", "evidence", "clue"))


def _assign_person_ids(records: DataFrame, match_keys: DataFrame) -> DataFrame:
    evidence = match_keys.groupBy("id_pessoa").agg(
        expr("array_join(sort_array(collect_set(evidence)), ', ') AS evidence")
    )
    matched = find_connected_groups(match_keys, "id_pessoa", "clue").join(
        evidence, "id_pessoa"
    )
    return records.join(matched, "id_pessoa", "left").selectExpr(
        "tipo_pessoa",
        "id_pessoa",
        "name",
        "coalesce(group_id, id_pessoa) AS person_id",
        "coalesce(members, 1) AS person_records",
        "evidence",
    )


def match_records(feeds: Tables, min_score: float = MIN_MATCH_SCORE) -> DataFrame:
    """Resolve each id without a usable tax id to a canonical ``person_id``.

    Two records match if any of their names are within edit distance 1 and their score reaches
    ``min_score``. The score depends only on the pair and their shared co-debtor groups, not on name
    frequency or unrelated records. Match keys with conflicting tax ids are discarded.
    ``person_id`` is the smallest id in the connected component, which may be one with a tax id.
    """
    links = filter_complete_links(feeds["feed_links"])
    spark = links.sparkSession
    co_debtor_groups, *inputs_by_kind = run_concurrently(
        spark,
        partial(_find_co_debtor_groups, links),
        *(
            partial(_build_name_variant_records, _normalize_person_lines(feeds, kind))
            for kind in model.PERSON_KINDS
        ),
    )

    def match_kind(inputs: tuple[DataFrame, DataFrame]) -> DataFrame:
        records, variants = inputs
        return _assign_person_ids(
            records, _select_match_evidence(variants, co_debtor_groups, min_score)
        )

    return union_all(map_concurrently(spark, match_kind, inputs_by_kind))
