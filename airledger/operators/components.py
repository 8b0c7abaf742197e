"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.skew import has_hot_keys, lookup_join
from airledger.scratch import MaterializedResult, materialize, materialize_with_count

ENDPOINT_COLUMNS = ("a", "b")


def connected_components(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Label each `node` on an edge (`a`, `b`) with a `component`. `group_cols` identify independent graphs.

    While any graph is too large for one task, every node is mapped to the lowest-hash node in its neighbourhood, and
    the edges are contracted onto these representatives. Each iteration removes a constant fraction of the nodes, so
    even a chain takes a logarithmic number of iterations. Each remaining graph is then labelled in a single task.
    """
    group_cols = list(group_cols)
    mappings = []
    edges = materialize(edges.select(*group_cols, *ENDPOINT_COLUMNS))
    while has_hot_keys(edges, group_cols):
        mappings.append(
            materialize_with_count(
                _choose_representatives(edges, group_cols, seed=len(mappings))
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1], group_cols))

    output_template = edges.select(
        *group_cols, F.col("a").alias("node"), F.col("b").alias("component")
    )
    labels = edges.groupBy(*group_cols).applyInArrow(
        _label_local_components, output_template.schema
    )
    for mapping, _ in reversed(mappings):
        representative_labels = labels.select(
            *group_cols,
            F.col("node").alias("component"),
            F.col("component").alias("later")
        )
        joined = lookup_join(
            mapping, representative_labels, [*group_cols, "component"], "left"
        )
        labels = joined.select(
            *group_cols, "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def _choose_representatives(
    edges: DataFrame, group_cols: list[str], seed: int
) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ENDPOINT_COLUMNS
    ]
    return (
        edges.select(
            *group_cols,
            F.least(*hashed_endpoints).alias("lowest"),
            F.explode(F.array(*ENDPOINT_COLUMNS)).alias("node")
        )
        .groupBy(*group_cols, "node")
        .agg(F.min("lowest")["name"].alias("component"))
    )


def _contract_edges(
    edges: DataFrame, mapping: MaterializedResult, group_cols: list[str]
) -> DataFrame:
    for endpoint in ENDPOINT_COLUMNS:
        endpoint_mapping = MaterializedResult(
            mapping.rows.withColumnRenamed("node", endpoint), mapping.count
        )
        edges = (
            lookup_join(edges, endpoint_mapping, [*group_cols, endpoint])
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        *group_cols,
        F.least(*ENDPOINT_COLUMNS).alias("a"),
        F.greatest(*ENDPOINT_COLUMNS).alias("b")
    ).distinct()


def _label_local_components(edges: pa.Table) -> pa.Table:
    """Label the components of one small graph in memory, using vectorised union-find with path compression."""
    nodes = pa.concat_arrays(
        [edges[endpoint].combine_chunks() for endpoint in ENDPOINT_COLUMNS]
    ).dictionary_encode()
    endpoints = nodes.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(nodes.dictionary))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    group_keys = edges.drop_columns(list(ENDPOINT_COLUMNS)).take(
        np.zeros(len(root), int)
    )
    return group_keys.append_column("node", nodes.dictionary).append_column(
        "component", nodes.dictionary.take(root)
    )
