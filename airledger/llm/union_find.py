"""Incremental connected components of documents, merged as edges are added."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.components import ENDPOINT_COLUMNS, connected_components
from airledger.operators.skew import lookup_join
from airledger.schemas import LONG, nullable_schema
from airledger.scratch import MaterializedResult, materialize, materialize_with_count
from airledger.sources.frames import empty_dataframe


@dataclass(frozen=True)
class Components:
    """A fully compressed union-find forest: maps each non-root `node` to its `root`, the component's minimum id."""

    roots: MaterializedResult

    @classmethod
    def singletons(cls, spark: SparkSession) -> "Components":
        return cls(
            MaterializedResult(
                empty_dataframe(spark, nullable_schema(node=LONG, root=LONG)), 0
            )
        )

    def label(
        self, df: DataFrame, node_col: str = "doc_id", output_col: str = "component"
    ) -> DataFrame:
        """Set `output_col` to the root of the node in `node_col`."""
        joined = lookup_join(
            df,
            MaterializedResult(
                self.roots.rows.toDF(node_col, "found"), self.roots.count
            ),
            [node_col],
            "left",
        )
        return joined.withColumn(output_col, F.coalesce("found", node_col)).drop(
            "found"
        )

    def joined_by(self, edges: DataFrame) -> "Components":
        """Return the components after adding `edges` (`a`, `b`). Only roots are merged, so old edges are not revisited."""
        edges = materialize(edges)
        for endpoint in ENDPOINT_COLUMNS:
            edges = self.label(edges, endpoint, endpoint)
        root_edges, n_edges = materialize_with_count(
            edges.where("a != b").select(*ENDPOINT_COLUMNS).distinct()
        )
        if not n_edges:
            return self
        labels = materialize(
            connected_components(root_edges.withColumn("graph", F.lit(0)), ["graph"])
        )
        with_roots = lookup_join(
            labels,
            labels.groupBy("component").agg(F.min("node").alias("root")),
            ["component"],
        )
        merged = Components(
            materialize_with_count(
                with_roots.where("node != root").select("node", "root")
            )
        )
        relabelled = merged.label(self.roots.rows, "root", "root")
        return (
            Components(
                materialize_with_count(merged.roots.rows.unionByName(relabelled))
            )
            if self.roots.count
            else merged
        )
