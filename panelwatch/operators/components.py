"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from panelwatch.operators.skew import join_summary
from panelwatch.runtime import ScratchSpace, materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. Each iteration is materialized to shared storage to truncate the
    lineage and tolerate executor loss, and is deleted once the next iteration has been written.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    with ScratchSpace() as scratch:
        edges_df = scratch.materialize(edges_df.distinct())
        while not _is_star_forest(edges_df):
            prev_edges_df, large_star_df = edges_df, scratch.materialize(
                _large_star(edges_df)
            )
            edges_df = scratch.materialize(_small_star(large_star_df))
            scratch.discard(prev_edges_df, large_star_df)
        return materialize(edges_df)


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_summary(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    joined_df = join_summary(edges_df, _min_neighbours(edges_df), ["node"])
    return joined_df.select(
        relinked_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints_df = edges_df.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees_df = endpoints_df.groupBy("id").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees_df.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()
