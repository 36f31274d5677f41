"""Graph analysis of persons connected by shared debts, built directly from the link feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from arrears.operators.aggregates import count_by
from arrears.operators.graph import find_connected_groups, find_nearest_source
from arrears.operators.skew import distinct_with_totals
from arrears.sources.scratch import materialize


def filter_complete_links(link_feed: DataFrame) -> DataFrame:
    """Select ``num_cda`` and ``id_pessoa`` from the lines where both are non-null."""
    return link_feed.select("num_cda", "id_pessoa").where(
        "num_cda IS NOT NULL AND id_pessoa IS NOT NULL"
    )


def find_debtor_groups(link_feed: DataFrame) -> DataFrame:
    """Return each linked person's connected component, with its person and debt counts."""
    return find_connected_groups(
        filter_complete_links(link_feed), "id_pessoa", "num_cda"
    ).selectExpr(
        "id_pessoa", "group_id", "members AS group_persons", "keys AS group_debts"
    )


def compute_liability_reach(link_feed: DataFrame, num_sources: int = 10) -> DataFrame:
    """Return persons reachable from the top debtors by debt count, with ``hops`` to the nearest."""
    links = filter_complete_links(link_feed)
    edges = materialize(distinct_with_totals(links, "num_cda", sharers=count("*")))
    top_debtors = (
        count_by(edges, ["id_pessoa"])
        .orderBy(desc("count"), "id_pessoa")
        .limit(num_sources)
    )
    shared_edges = materialize(edges.where("sharers > 1").drop("sharers"))
    return find_nearest_source(shared_edges, "id_pessoa", "num_cda", top_debtors)
