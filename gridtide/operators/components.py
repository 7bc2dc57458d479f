"""Connected components of a graph given as an edge table."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtide.sinks.scratch import materialize

# Number of Arrow batches a task labels at a time: one million edges at Spark's default batch size.
BATCHES_PER_BLOCK = 100


def _label_blocks(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` in each ``block`` of edges with its ``root``, the lowest-hash node in its local component."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = itertools.count(TaskContext.get().partitionId() << 32)
        while block := list(itertools.islice(batches, BATCHES_PER_BLOCK)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(block).columns
            ]
            nodes, first_indices, inverse = np.unique(
                np.hstack(columns[:2]), return_index=True, return_inverse=True
            )
            hash_order = np.argsort(np.hstack(columns[2:])[first_indices])
            nodes, (a, b) = nodes[hash_order], np.argsort(hash_order)[inverse].reshape(
                2, -1
            )
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch(
                {
                    "block": np.full(len(nodes), next(block_ids)),
                    "node": nodes,
                    "root": nodes[root],
                }
            )

    hashed = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(endpoint, F.lit(seed)).alias(f"hash_{endpoint}")
            for endpoint in "ab"
        ),
    )
    return hashed.mapInArrow(label_partition, "block bigint, node bigint, root bigint")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Label the blocks and add each node's ``leader``, its lowest-hash root across blocks.

    Even a high-degree node has only one row per block.
    """
    node_window = Window.partitionBy("node").orderBy(
        F.xxhash64("root", F.lit(seed)), "block"
    )
    return _label_blocks(edges, seed).withColumns(
        {
            "leader": F.first("root").over(node_window),
            "is_first": F.row_number().over(node_window) == 1,
        }
    )


def _contract_edges(labeled: DataFrame) -> DataFrame:
    """Build the contracted graph by linking each node's leader to the leader of its root in each block."""
    leaders = labeled.groupBy("block", "root", "leader").agg(
        F.bool_or(F.col("node") == F.col("root")).alias("leads_root")
    )
    root_leader = F.max(F.when(F.col("leads_root"), F.col("leader"))).over(
        Window.partitionBy("block", "root")
    )
    return leaders.select(F.col("leader").alias("a"), root_leader.alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` linked by an edge (``a``, ``b``) with its ``component``, the id of one member node.

    Each iteration labels edges within their partitions, merges every node into a leader and keeps the edges between
    distinct leaders, until no edges remain. Reseeding the hash order in each iteration shrinks any graph, even a long
    path, by a constant fraction (randomized contraction, Bögeholz, Brand and Todor 2020). Iterations read
    materialized tables, so a retried task sees the same blocks.
    """
    leader_mappings = []
    for seed in itertools.count():
        labeled = materialize(
            _elect_leaders(
                materialize(edges.select("a", "b").filter(F.col("a") != F.col("b"))),
                seed,
            )
        )
        leader_mappings.append(labeled.filter("is_first").select("node", "leader"))
        if labeled.filter(F.col("leader") != F.col("root")).isEmpty():
            break
        edges = _contract_edges(labeled)
    labels = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        joined = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def with_component(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add each node's ``component``. An isolated node forms its own component."""
    labels = connected_components(edges).withColumnRenamed("node", key)
    return nodes.join(labels, key, "left").withColumn(
        "component", F.coalesce("component", key)
    )


def build_star_edges(members: DataFrame, key: str, group_keys: list[str]) -> DataFrame:
    """Connect every node to the minimum node id in its group, which avoids generating all pairs."""
    id_ranges = members.groupBy(*group_keys).agg(
        F.min(key).alias("b"), F.max(key).alias("highest")
    )
    centers = materialize(
        id_ranges.filter(F.col("b") < F.col("highest")).drop("highest")
    )
    return members.join(centers, group_keys).select(F.col(key).alias("a"), "b")
