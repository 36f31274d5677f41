"""Graph and entity resolution jobs that link persons by shared debts, tax ids and similar names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.plans import identities, networks
from arrears.sources.inputs import InputFolder, read_input


def debtor_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of persons linked by shared debts.

    Each group is best pursued as a single case. Returns one row per linked person, with the group's
    minimum id, person count and debt count. There is no limit on path length.
    """
    return networks.find_debtor_groups(read_input(spark, source, "feed_links"))


def liability_reach(spark: SparkSession, source: str, sources: int = 10) -> DataFrame:
    """Compute shortest-path distances from the persons with the most debts.

    Traverses the graph from the top debtors to others who may be liable for their debts. Returns
    one row per person reachable through shared debts, with the minimum ``hops`` and nearest source.
    """
    return networks.compute_liability_reach(
        read_input(spark, source, "feed_links"), sources
    )


def resolve_debtor_identities(spark: SparkSession, source: str) -> DataFrame:
    """Group the ids that belong to the same individual or company, based on shared tax ids.

    Splitting a debtor across several ids understates what they owe. Matching ignores punctuation
    and missing leading zeros, excludes placeholder tax ids, and is fully transitive. Returns one
    row per id.
    """
    return identities.resolve_identities(InputFolder(spark, source))


def similar_debtor_names(spark: SparkSession, source: str) -> DataFrame:
    """Find all pairs of names with an edit distance of 1.

    These are candidate duplicate registrations. Names are normalized for case, accents and extra
    spaces. Individuals and companies are compared separately.
    """
    return identities.find_similar_names(InputFolder(spark, source))


def match_debtor_records(
    spark: SparkSession, source: str, least_score: float = identities.MIN_MATCH_SCORE
) -> DataFrame:
    """Match each record without a usable tax id to a person and report the match evidence.

    Complements ``resolve_debtor_identities``. Records whose names differ by at most one typo match
    if their score reaches ``least_score``. The default requires a name with three informative
    tokens, or a shorter name plus a shared debt or shared co-debtors. Raise the threshold for
    larger populations. An unmatched record has its own id as ``person_id`` and no evidence.
    """
    return identities.match_records(InputFolder(spark, source), least_score)
