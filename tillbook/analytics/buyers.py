"""Find buyer accounts that are linked by transferred purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_aggregate
from tillbook.sources.workspace import materialize


def find_linked_buyer_groups(purchase_events: DataFrame) -> DataFrame:
    """Return each buyer who shares a purchase with another buyer, with their connected component.

    The group ID is the component's minimum buyer ID. Each buyer of a purchase is linked to that
    purchase's minimum buyer ID rather than to every other buyer, which yields the same components
    with one edge per buyer.
    """
    purchase_buyers_df = purchase_events.select("purchase_id", "buyer_id").dropna()
    purchases_df = materialize(
        purchase_buyers_df.groupBy("purchase_id").agg(
            F.min("buyer_id").alias("node"),
            (F.min("buyer_id") < F.max("buyer_id")).alias("transferred"),
        )
    )
    edges_df = join_aggregate(
        purchase_buyers_df, purchases_df.filter("transferred"), ["purchase_id"]
    )
    members_df = connected_components(edges_df, "buyer_id", "node")
    # All buyers of a purchase are in the same group, so count it only for its minimum buyer ID.
    group_stats_df = (
        members_df.join(purchases_df.groupBy("node").count(), "node", "left")
        .groupBy("component")
        .agg(
            F.count("*").alias("group_buyers"), F.sum("count").alias("group_purchases")
        )
    )
    return join_aggregate(members_df, group_stats_df, ["component"]).withColumnsRenamed(
        {"node": "buyer_id", "component": "group_id"}
    )
