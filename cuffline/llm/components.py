"""Scalable connected components that never collect a node's full adjacency list.

The iterations follow Kiveris et al., "Connected components in MapReduce and beyond" (2014). Edges
point from the larger node to the smaller. A node's outgoing edges are grouped into one task, where
union-find contracts all of the task's edges into stars. Pointer jumping then redirects each edge to
its parent's minimum parent. A high-degree node has many incoming edges, but these are only
co-located in a join, where Spark splits skewed partitions.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, pmod, xxhash64

from cuffline.llm.union_find import UnionFind
from cuffline.storage import pin

EDGES_PER_TASK = 500_000
EDGE_SCHEMA = "node long, parent long"


def roots(links: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Given edges between `node` and `parent`, return each non-root `node` with the minimum node
    of its connected component as `parent`."""
    endpoint_cols = ("node", "parent")
    directed_edges = links.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    links = pin(directed_edges.where("node != parent").distinct())
    while True:
        num_tasks = max(math.ceil(links.count() / links_per_task), 1)
        bucketed_edges = links.withColumn(
            "share", pmod(xxhash64("node"), lit(num_tasks))
        )
        links = pin(
            bucketed_edges.groupBy("share").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        min_parents = pin(
            links.groupBy("node").agg(F.min("parent")).toDF("parent", "ahead")
        )
        joined_edges = pin(links.join(min_parents, "parent", "left"))
        if (
            joined_edges.where("ahead IS NOT NULL").isEmpty()
            and min_parents.count() == links.count()
        ):
            return links
        links = pin(
            joined_edges.selectExpr(
                "node", "coalesce(ahead, parent) AS parent"
            ).distinct()
        )


def label(
    nodes: DataFrame, links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label `nodes`, which has `node` and `id` columns, by connected component. Return `node`, its
    `root`, and the component's minimum id as `component_id`."""
    nodes_with_roots = pin(
        nodes.join(roots(links, links_per_task), "node", "left").selectExpr(
            "node", "id", "coalesce(parent, node) AS root"
        )
    )
    component_ids = pin(
        nodes_with_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    return nodes_with_roots.drop("id").join(component_ids, "root")


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    node_ids, node_indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(len(node_ids))
    union_find.link(*node_indices.reshape(2, -1))
    return union_find.stars(node_ids)
