"""Connected components of the bipartite user-business rating graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.skew import lookup
from starweave.sides import Side
from starweave.sources.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Reusing priorities lets a high-degree node merge with all its neighbours; reseeding them
# periodically keeps long paths contracting.
_PASSES_PER_DRAW = 3


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return ``side, id, component, n_users, n_businesses`` for every user and business.

    A component is identified by its minimum business id. Each user is first contracted into one of
    the businesses they rated, which leaves a business-only graph.
    """
    user_nodes = materialize(
        ratings.groupBy("user_id").agg(F.min("business_id").alias("node"))
    )
    edges = lookup(ratings.select("user_id", "business_id"), {"user_id": user_nodes})
    edges = materialize(edges.selectExpr("business_id AS a", "node AS b").distinct())

    labelled = label_components(edges.selectExpr("a AS node").distinct(), edges)
    user_counts = user_nodes.groupBy("node").agg(F.count("*").alias("n_anchored"))
    businesses = materialize(labelled.join(user_counts, "node", "left"))
    sizes = businesses.groupBy("label").agg(
        F.min("node").alias("component"),
        F.sum("n_anchored").alias("n_users"),
        F.count("*").alias("n_businesses"),
    )
    members = user_nodes.selectExpr(
        f"'{Side.USER.value}' AS side", "user_id AS id", "node"
    ).union(
        businesses.selectExpr(f"'{Side.BUSINESS.value}' AS side", "node AS id", "node")
    )
    node_components = materialize(lookup(businesses, {"label": materialize(sizes)}))
    return lookup(members, {"node": node_components}).select(
        "side", "id", "component", "n_users", "n_businesses"
    )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for every node; nodes connected by edges ``a, b`` share a label.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). The number of passes is
    logarithmic in a component's size, regardless of its diameter.
    """
    return _relabel(nodes.selectExpr("node", "node AS label"), _contract(edges))


def _contract(edges: DataFrame) -> DataFrame | None:
    """Contract the graph and return ``node, label``, with one label per component.

    Self-loops are ignored. Returns None if there are no other edges.
    """
    merges: list[DataFrame] = []
    while True:
        canonical = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = materialize_with_metrics(
            canonical.distinct(), n_links=F.count("*")
        )
        logger.info(
            "components, pass %d: %d links left", len(merges), metrics["n_links"]
        )
        if not metrics["n_links"]:
            break
        mapping = materialize(
            _choose_representatives(edges, draw=len(merges) // _PASSES_PER_DRAW)
        )
        merges.append(mapping)
        endpoints = {
            end: mapping.selectExpr(f"node AS {end}", f"label AS {end}_label")
            for end in "ab"
        }
        edges = lookup(edges, endpoints).selectExpr("a_label AS a", "b_label AS b")

    labels = merges.pop() if merges else None
    for earlier_labels in reversed(merges):
        labels = materialize(_relabel(earlier_labels, labels))
    return labels


def _choose_representatives(edges: DataFrame, draw: int) -> DataFrame:
    """Label each node with the lowest-priority node among itself and its neighbours."""
    a, b = (
        f"struct(xxhash64({end}, {draw}) AS priority, {end} AS node)" for end in "ab"
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS leader"
    )
    return endpoints.groupBy("node").agg(F.min("leader")["node"].alias("label"))


def _relabel(nodes: DataFrame, later_labels: DataFrame | None) -> DataFrame:
    """Remap each ``label`` using later contraction passes, leaving unmatched labels unchanged."""
    if later_labels is None:
        return nodes
    mapping = {
        "label": later_labels.selectExpr("node AS label", "label AS later_label")
    }
    return lookup(nodes, mapping, "left").selectExpr(
        "node", "coalesce(later_label, label) AS label"
    )
