"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al. (2014), "Connected Components in MapReduce and Beyond". Adjacency lists are never
collected: each step is a per-node minimum with map-side aggregation, plus a join that Spark can split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from panelcast.llm.tables import materialise
from panelcast.operators.joins import aggregate_for_join

# The iteration count grows logarithmically with component size, so a correct run never reaches this limit.
_MAX_ITERATIONS = 200


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its connected component, returned as `component_id`.

    The first two columns of `pairs_df` are the edge endpoints. Direction, duplicates, self-loops and nulls are ignored.
    The output omits isolated nodes and the smallest node of each component.
    """
    endpoint_cols = pairs_df.columns[:2]
    edges_df = pairs_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges_df = materialise(
        edges_df.filter(col("high") != col("low")).distinct(), "links"
    )
    for _ in range(_MAX_ITERATIONS):
        edges_df = materialise(_small_star(_large_star(edges_df)), "stars")
        if not edges_df.agg(F.max("moved")).first()[0]:
            return edges_df.select(
                col("high").alias("node"), col("low").alias("component_id")
            )
    raise RuntimeError(f"the components did not settle in {_MAX_ITERATIONS} steps")


def label_components(
    df: DataFrame, components_df: DataFrame, node_col: str
) -> DataFrame:
    """Add `component_id` by joining on `node_col`, defaulting to the node's own id when unmatched."""
    labelled_df = df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return labelled_df.withColumn("component_id", coalesce("component_id", node_col))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges_df.join(
        _smallest_neighbours(edges_df).withColumnRenamed("high", "low"), "low", "left"
    ).select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    needs_relink = col("low") != col("smallest")
    relinked_df = edges_df.join(_smallest_neighbours(edges_df), "high").select(
        when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
        (col("moved") | needs_relink).alias("moved"),
    )
    return relinked_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def _smallest_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate_for_join(edges_df, "high", F.min("low").alias("smallest"))
