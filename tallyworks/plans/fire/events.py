"""Group calls that report the same event."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyworks.operators.components import connected_components, build_star_edges
from tallyworks.sources.scratch import materialize


def group_linked_calls(raw_calls: DataFrame) -> DataFrame:
    """Return each call with its group ID (the group's smallest call number) and group size.

    Calls are linked if they share an incident number, or both an address and a date string. Each
    group is a connected component, so links are transitive. Only linked calls are added to the
    graph, and pairwise combinations of calls are never enumerated.
    """
    link_keys = raw_calls.select(
        "call_number", "incident_number", "address", "call_date"
    ).distinct()
    link_keys = materialize(link_keys, "call-ties")
    node = col("call_number").alias("node")
    address_keys = link_keys.filter((col("address") != "") & (col("call_date") != ""))
    by_address = address_keys.select(node, struct("address", "call_date").alias("hub"))
    by_incident = link_keys.select(node, col("incident_number").alias("hub"))
    components = connected_components(
        build_star_edges(by_incident).union(build_star_edges(by_address))
    )
    return (
        link_keys.select(node)
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("call_number"),
            coalesce("component", "node").alias("group_id"),
            coalesce("size", lit(1)).alias("group_calls"),
        )
    )
