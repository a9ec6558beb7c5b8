"""K-core extraction for the bipartite user-business rating graph."""

from __future__ import annotations

import logging
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.limits import HOT_KEY_ROWS
from starweave.operators.graph import label_components
from starweave.operators.overlap import alias_for_pair_join
from starweave.operators.skew import Salting, lookup
from starweave.sides import Side
from starweave.sources.scratch import (
    drop_materialized,
    frees_intermediates,
    materialize,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)

# Most graphs converge within this many passes and avoid the cost of cascading removals.
_SIMPLE_PEEL_PASSES = 5


def find_k_core(ratings: DataFrame, min_partners: int = 3) -> DataFrame:
    """Return ``side, id, n_partners`` for each node in the k-core, where k is ``min_partners``.

    Nodes with degree below k are removed along with their edges until no such nodes remain. Each
    pass processes only the remaining edges. Slow convergence means that each removal triggers the
    next, so later passes propagate these cascades within a single pass.
    """
    endpoints = (
        f"struct('{side.value}' AS side, {side.key} AS id) AS {alias}"
        for side, alias in zip(Side, "ab")
    )
    edges = materialize(
        ratings.select("user_id", "business_id").distinct().selectExpr(*endpoints)
    )
    is_below_k = F.col("n_partners") < min_partners
    for iteration in count():
        degrees = edges.selectExpr("explode(array(a, b)) AS node").groupBy("node")
        degrees = degrees.agg(F.count("*").alias("n_partners"))
        fragile, metrics = materialize_with_metrics(
            degrees.filter(F.col("n_partners") < 2 * min_partners),
            n_weak=F.count_if(is_below_k),
        )
        logger.info(
            "dense core, pass %d: %d ids are too weak", iteration, metrics["n_weak"]
        )
        if not metrics["n_weak"]:
            return degrees.select("node.*", "n_partners")
        if iteration < _SIMPLE_PEEL_PASSES:
            to_remove = materialize(fragile.filter(is_below_k))
        else:
            to_remove = _cascade_removals(edges, fragile, min_partners)
        prev_edges = edges
        edges = materialize(
            lookup(prev_edges, alias_for_pair_join(to_remove, "node"), "left_anti")
        )
        drop_materialized(prev_edges, fragile, to_remove)


@frees_intermediates
def _cascade_removals(
    links: DataFrame, fragile: DataFrame, min_partners: int
) -> DataFrame:
    """Return the nodes whose degree is below ``min_partners`` or drops below it as removals cascade.

    Only the low-degree nodes in ``fragile`` are considered. Each connected component of these nodes
    is peeled by one task, or salted across several if it is large. A task assumes that all edges
    outside its group remain, so it never removes a node that belongs to the core.
    """

    def peel(group: pa.Table) -> pa.Table:
        adjacency, degrees = defaultdict(list), {}
        for edge in group.to_pylist():
            a, b = (tuple(edge[endpoint].values()) for endpoint in "ab")
            adjacency[a].append(b)
            adjacency[b].append(a)
            degrees |= {a: edge["a_n_partners"], b: edge["b_n_partners"]}
        removed = [node for node, degree in degrees.items() if degree < min_partners]
        for node in removed:
            for neighbour in adjacency[node]:
                degrees[neighbour] -= 1
                if degrees[neighbour] == min_partners - 1:
                    removed.append(neighbour)
        return pa.table({"node": pa.array(removed, group["a"].type)})

    subgraph_edges = materialize(
        lookup(links, alias_for_pair_join(fragile, "node", "n_partners"))
    )
    labels = label_components(
        subgraph_edges.selectExpr("a AS node").distinct(), subgraph_edges
    )
    labelled_edges = materialize(subgraph_edges.join(labels.toDF("a", "label"), "a"))
    salting = Salting(labelled_edges, ["label"], HOT_KEY_ROWS.default)
    salted_groups = salting.spread(labelled_edges, by=F.xxhash64("a")).groupBy(
        *salting.keys
    )
    nodes_below_k = fragile.filter(F.col("n_partners") < min_partners).select("node")
    return materialize(
        nodes_below_k.union(salted_groups.applyInArrow(peel, nodes_below_k.schema))
    )
